"""Tests for the physical plan properties needed to scale to large and skewed tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from promotide.plans import (
    base_set,
    baselines,
    evaluation,
    features,
    monitoring,
    requests,
    runs,
    sales,
    uncertainty,
)
from promotide.sources.batches import BatchTable
from promotide.streaming import jobs as streams
from tests.support.tables import (
    SHOPS,
    add_file,
    make_predecessor_row,
    make_run_log_row,
    make_plan_item_row,
    make_request_row,
    make_sale_row,
    target,
)

SKEWED_ITEM_ID = 0


@pytest.fixture
def executed_plans(spark, monkeypatch):
    """Return a function that runs a job and returns its final AQE plans as text, including checkpoint plans."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    def run_and_get_plans(job, *args, **kwargs):
        result_df = job(*args, **kwargs)
        result_df.collect()
        plans = [
            df._jdf.queryExecution().executedPlan().toString()
            for df in (*checkpointed_dfs, result_df)
        ]
        return "\n".join(plan.split("== Initial Plan ==")[0] for plan in plans)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return run_and_get_plans


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast disabled and skew thresholds low enough to split the test hot keys."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.maxMetadataStringLength": "10000",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def skewed_dir(make_tables):
    """Write test data where half the rows of each skew-prone table share one item, family, run or null version."""

    def skew_key(item):
        return SKEWED_ITEM_ID if item % 2 else item

    items = range(6000)
    target_fields = {"promo_sale_start_dt": date(2019, 1, 1), "sum_from_n_days": 7}
    data_dir = make_tables(
        shops=SHOPS,
        plan_items=[
            make_plan_item_row(
                item,
                src_familygrp_cd=f"F{skew_key(item)}",
                mdm_item_sid=skew_key(item) or None,
                cutoff_time=date.max,
            )
            for item in items
        ],
        family_stats=[
            {"wshop_cd": "DE", "range_plan_cd": 2001, "src_familygrp_cd": f"F{item}"}
            for item in items
        ],
        sales_targets=[target(item, 1.0, **target_fields) for item in items],
        shop_sales=[make_sale_row(item) for item in items],
        predecessors=[make_predecessor_row(item, skew_key(item)) for item in items],
        forecast_requests=[
            make_request_row(item, wt=[(skew_key(item), 2001)]) for item in items
        ],
    )
    # AQE splits a skewed partition by map task, so a table joined directly after its scan needs multiple files.
    versions = [
        {"mdm_item_sid": item, "item_ian": skew_key(item), "range_plan_cd": 2101}
        for item in items
    ]
    metrics = '{"model": {"test_mae": 1, "test_rmse": 2}}'
    log_rows = [
        make_run_log_row(
            item, skew_key(item), metrics, tags={"wshop_cd": "DE", "tuned": "False"}
        )
        for item in items
    ]
    for file_index in range(3):
        add_file(data_dir, "item_master", versions[file_index::3])
        add_file(data_dir, "run_logs", log_rows[file_index::3])
    return data_dir


@pytest.mark.parametrize(
    ("job", "hot_keys"),
    [
        (features.training_set_build, ["src_familygrp_cd", "mdm_item_sid"]),
        (baselines.promo_baseline, ["pre_item_ian", "src_familygrp_cd"]),
        (baselines.predecessor_history, ["pre_item_ian"]),
        (baselines.predecessor_chain_sales, ["next", "found"]),
        (requests.request_features, ["item_ian"]),
        (requests.request_promo_type_pivot, ["item_ian"]),
        (requests.request_validation, ["item_ian"]),
        (runs.run_search, ["run_id"]),
        (sales.sales_before_cutoff, ["cutoff_time"]),
    ],
)
def test_hot_keys_trigger_skew_joins(
    executed_plans, cluster, skewed_dir, job, hot_keys
):
    skew_join_keys = re.findall(
        r"Join\(skew=true\) \[(.*?)\]", executed_plans(job, cluster, skewed_dir)
    )
    for key in hot_keys:
        assert any(key in join_keys for join_keys in skew_join_keys)


def test_stream_salts_hot_key_within_micro_batch(cluster, skewed_dir, monkeypatch):
    recorded_joins = []
    original_salted_join = requests.salted_join

    def salted_join_spy(*args):
        joined_df = original_salted_join(*args)
        sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
        recorded_joins.append(
            (
                joined_df._jdf.queryExecution().executedPlan().toString(),
                [size for _, size in sizes],
            )
        )
        return joined_df

    monkeypatch.setattr(requests, "salted_join", salted_join_spy)
    assert streams.stream_request_features(cluster, skewed_dir).count() == 6000
    [(plan, rows_per_partition)] = recorded_joins
    assert re.search(r"SortMergeJoin \[[^\]]*_salt", plan)
    assert max(rows_per_partition) < 2 * 6000 / len(rows_per_partition)


@pytest.mark.parametrize(
    "job", [requests.request_features, streams.stream_request_features]
)
def test_requests_are_exploded_once_with_settings_pruned(
    executed_plans, cluster, messy_dir, calls_of, job
):
    append_calls = calls_of(BatchTable, "append")
    plan = executed_plans(job, cluster, messy_dir)
    plan += "".join(
        batch_df._jdf.queryExecution().executedPlan().toString()
        for _, batch_df, _ in append_calls
    )
    [generate_node] = [node for node in plan.splitlines() if "Generate inline" in node]
    assert "sell_off_horizon" not in generate_node
    assert not re.search(r"Exchange .*(item_ian_used|sell_off_horizon)", plan)


def test_base_set_shuffles_by_version_once_and_uses_skew_join(
    executed_plans, cluster, skewed_dir, calls_of
):
    store_calls = calls_of(base_set, "store_partitioned")
    base_set.base_set_export(cluster, skewed_dir)
    [(df, *_)] = store_calls
    downstream_plan = re.split(
        r"Join.* \[wshop_cd#\d+, item_ian#", executed_plans(lambda: df)
    )[0]
    assert downstream_plan.count("Exchange") == 1
    assert "Join(skew=true) [mdm_item_sid" in downstream_plan


def test_store_sales_and_embedding_joins_share_one_shuffle(
    executed_plans, cluster, messy_dir, calls_of
):
    store_calls = calls_of(base_set, "store_partitioned")
    base_set.base_set_export(cluster, messy_dir)
    [(df, *_)] = store_calls
    downstream_plan = re.split(
        r"Join.* \[wshop_cd#\d+, item_ian#", executed_plans(lambda: df)
    )[0]
    assert downstream_plan.count("Exchange") == 1


def test_reference_predictors_semi_join_predecessors_to_test_items(
    executed_plans, cluster, messy_dir
):
    plan = executed_plans(evaluation.reference_predictor_report, cluster, messy_dir)
    [_, upstream_plan] = re.split(r"Join.* \[wshop_cd#\d+, pre_item_ian#", plan)
    assert re.search(r"Join.*LeftSemi", upstream_plan.split("predecessors.parquet")[0])


@pytest.mark.parametrize(
    "job",
    [
        evaluation.modelling_rows,
        evaluation.time_folds,
        monitoring.relative_error_density,
        monitoring.tv_rank_test,
    ],
)
def test_plan_avoids_cross_joins_and_single_partition_shuffles(
    executed_plans, spark, messy_dir, job
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition",
        executed_plans(job, spark, messy_dir),
    )


def test_sales_scan_uses_predicate_pushdown_and_column_pruning(
    executed_plans, spark, messy_dir
):
    plan = executed_plans(features.training_spine, spark, messy_dir, shop="DE")
    [scan] = [node for node in plan.splitlines() if "shop_sales" in node]
    assert "EqualTo(wshop_cd,DE)" in scan
    assert re.findall(r"(\w+)#", scan.split("]")[0]) == [
        "item_ian",
        "wshop_cd",
        "sales_type",
        "continuous_sales_price",
    ]


def test_sales_are_aggregated_before_join_when_item_master_size_is_underestimated(
    executed_plans, spark, messy_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    plan_nodes = executed_plans(
        sales.daily_sales_means, session, messy_dir
    ).splitlines()
    [agg_index] = [
        index for index, node in enumerate(plan_nodes) if "partial_avg" in node
    ]
    [scan_index] = [
        index
        for index, node in enumerate(plan_nodes)
        if "FileScan" in node and "order_qty" in node
    ]
    assert agg_index < scan_index
    assert not re.search(
        "Join|Exchange|Sort", "\n".join(plan_nodes[agg_index:scan_index])
    )


def test_worst_forecasts_applies_group_limit_before_shuffle(
    executed_plans, spark, messy_dir
):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial",
        executed_plans(monitoring.worst_forecasts, spark, messy_dir),
    )


def test_ensemble_member_arrays_are_not_shuffled(executed_plans, spark, messy_dir):
    plan = executed_plans(uncertainty.forecast_intervals, spark, messy_dir)
    assert plan.count("Exchange") == 1
    assert "member_means" not in plan.split("Exchange")[0]
