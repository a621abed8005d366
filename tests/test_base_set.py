"""Tests for base set exports, incremental upserts and forecast request processing."""

from datetime import UTC, datetime

import pandas as pd
import pytest

from promotide.plans import base_set, requests
from promotide.plans.base_set import BaseSet
from promotide.sources.tables import Tables
from tests.support.compare import assert_same_rows, index_by_key, values
from tests.support.tables import (
    SHOPS,
    make_plan_item_row,
    make_request_row,
    make_sale_row,
    target,
)


def make_history_tables(make_tables, sales_multiplier, **tables):
    plan_item_keys = [
        (item, plan, shop)
        for item, plan in ((1, 1901), (2, 2001), (3, 2101))
        for shop in ("DE", "PL")
    ]
    return make_tables(
        shops=SHOPS,
        item_master=[{"mdm_item_sid": 2, "item_ian": 2}],
        plan_items=[make_plan_item_row(*key) for key in plan_item_keys],
        sales_targets=[
            target(item, sales_multiplier * item, plan, shop)
            for item, plan, shop in plan_item_keys
        ],
        **tables,
    )


def test_single_shop_rerun_preserves_other_partitions(spark, make_tables, tmp_path):
    base_set.base_set_export(
        spark, make_history_tables(make_tables, 1.0), path=str(tmp_path)
    )
    base_set.base_set_export(
        spark, make_history_tables(make_tables, 5.0), path=str(tmp_path), shop="PL"
    )
    base_set_df = BaseSet(spark, str(tmp_path)).read()
    assert values(base_set_df.groupBy("wshop_cd").sum("sales_wt")) == [
        ("DE", 6),
        ("PL", 30),
    ]
    assert spark.read.parquet(f"{tmp_path}/wshop_cd=PL").count() == 3


def test_store_sales_and_embeddings_join_independently(spark, make_tables):
    sid_by_item = {1: 10, 2: 20, 3: 30, 4: 40, 5: None}
    plan_items = [
        make_plan_item_row(item, shop=shop, mdm_item_sid=sid_by_item[item])
        for item in sid_by_item
        for shop in ("DE", "PL")
    ]
    store_sales = [
        (10, 1, 2.0),
        (10, 1, 2.0),
        (10, 1, 8.0),
        (10, 3, 9.0),
        (30, 1, None),
        (30, 2, 7.0),
        (40, 77, 1.0),
    ]
    data_dir = make_tables(
        shops=SHOPS,
        plan_items=plan_items * 2,
        sales_targets=[
            target(item, 1.0, shop=shop)
            for item in sid_by_item
            for shop in ("DE", "PL")
        ],
        item_master=[
            {"mdm_item_sid": item_sid, "item_name_embeddings_0": item_sid / 40}
            for item_sid in (10, 20)
        ],
        store_item_sales=[
            {
                "mdm_item_sid": item_sid,
                "client_id": client_id,
                "d7_qty_sales_sum": units,
            }
            for item_sid, client_id, units in [*store_sales, (None, 1, 5.0)]
        ],
    )
    base_set_df = base_set.base_set_export(spark, data_dir)
    assert values(
        base_set_df, "item_ian", "wshop_cd", "store_sales_wt", "item_name_embeddings_0"
    ) == [
        (1, "DE", 4, 0.25),
        (1, "PL", None, 0.25),
        (2, "DE", None, 0.5),
        (2, "PL", None, 0.5),
        (3, "DE", None, None),
        (3, "PL", 7, None),
        *[(item, shop, None, None) for item in (4, 5) for shop in ("DE", "PL")],
    ]


def test_request_features_raises_when_base_set_is_missing(spark, make_tables, tmp_path):
    data_dir = make_history_tables(make_tables, 1.0)
    path = str(tmp_path / "base")
    with pytest.raises(FileNotFoundError, match="No base set"):
        requests.request_features(spark, data_dir, base_set_path=path)
    base_set.base_set_export(spark, data_dir, shop="DE", path=path)
    with pytest.raises(FileNotFoundError, match="shop 'PL'"):
        requests.request_features(spark, data_dir, shop="PL", base_set_path=path)


def test_incremental_batches_match_full_export(spark, messy_dir, tmp_path):
    tables = Tables(spark, messy_dir)
    store = BaseSet(spark, str(tmp_path))
    first_df, second_df, third_df = (
        tables.read("shop_sales").where(f"day(time_index) % 3 = {batch_index}")
        for batch_index in range(3)
    )
    with pytest.raises(FileNotFoundError, match="no sales history"):
        store.apply_delivery(tables, second_df, "second")
    store.load_history(tables, first_df)
    for batch_name, batch_df in (
        ("second", second_df),
        ("third", third_df),
        ("second", second_df),
    ):
        store.apply_delivery(tables, batch_df, batch_name)
    store.load_history(tables, first_df)
    assert_same_rows(store.read(), base_set.base_set_export(spark, messy_dir))


def test_upsert_applies_changed_sales_and_rewrites_only_affected_partitions(
    spark, make_tables, tmp_path
):
    late_arrival = {"loaded_at": datetime(2023, 5, 1, tzinfo=UTC)}
    initial_sales = [make_sale_row(2, 9.0, 1), make_sale_row(2, 4.0, 3, **late_arrival)]

    def upsert(*sales):
        data_dir = make_history_tables(make_tables, 1.0, shop_sales=sales)
        existing_files = set(tmp_path.glob("wshop_cd=*/*/part-*"))
        result_df = base_set.base_set_late_sales_upsert(
            spark, data_dir, path=str(tmp_path)
        )
        assert_same_rows(
            result_df.drop("new_rows"), base_set.base_set_export(spark, data_dir)
        )
        written_partitions = {
            file.parent.relative_to(tmp_path)
            for file in set(tmp_path.glob("wshop_cd=*/*/part-*")) - existing_files
        }
        return values(
            result_df.where("new_rows != 0"), "daily_sales", "nl_price", "new_rows"
        ), set(map(str, written_partitions))

    affected_partitions = {"wshop_cd=DE/range_plan_cd=2001"}
    assert upsert(*initial_sales)[0] == [(2, 4, 1)]
    assert upsert(*initial_sales) == ([(2, 4, 1)], set())
    assert upsert(*initial_sales, make_sale_row(2, 9.0, 101, **late_arrival)) == (
        [(35, 9, 2)],
        affected_partitions,
    )
    assert upsert(*initial_sales, make_sale_row(2, 1.0, 5)) == (
        [(3, 1, 2)],
        affected_partitions,
    )


def test_upsert_rejects_existing_export_path(spark, make_tables, tmp_path):
    base_set.base_set_export(
        spark, make_history_tables(make_tables, 1.0), path=str(tmp_path)
    )
    with pytest.raises(FileExistsError, match="needs a new path"):
        base_set.base_set_late_sales_upsert(
            spark, make_history_tables(make_tables, 1.0), path=str(tmp_path)
        )


def test_batch_retry_recovers_from_interrupted_partition_overwrite(
    spark, make_tables, tmp_path, monkeypatch
):
    tables = Tables(
        spark,
        make_history_tables(
            make_tables,
            1.0,
            shop_sales=[make_sale_row(2, 9.0, 1), make_sale_row(2, 4.0, 5)],
        ),
    )
    sales_df = tables.read("shop_sales")
    store = BaseSet(spark, str(tmp_path))
    store.load_history(tables, sales_df.where("order_qty = 1"))
    original_write = base_set.store_partitioned

    def fail_after_partial_write(df, *args):
        original_write(df.limit(1).withColumn("item_ian", df.item_ian + 50), *args)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(base_set, "store_partitioned", fail_after_partial_write)
        with pytest.raises(InterruptedError):
            store.apply_delivery(tables, sales_df.where("order_qty = 5"), "late")
    store.apply_delivery(tables, sales_df.where("order_qty = 5"), "late")
    expected = [(1, None, None), (2, 3, 4), (3, None, None)]
    assert values(store.read("DE"), "item_ian", "daily_sales", "nl_price") == expected


def test_request_pairs_preserves_item_plan_alignment(spark, make_tables):
    request_row = make_request_row(
        1, wt=[(7, 5), (8, 3), (9, 3), (6, None)], nl=[(6, 1.5), (7, 2), (8, 3)]
    )
    pairs_df = requests.request_pairs(
        spark,
        make_tables(forecast_requests=[request_row, request_row, make_request_row(2)]),
    )
    assert values(pairs_df, "item_ian_used", "plan_used", "wt_flag", "nl_flag") == [
        (6, 1.5, 1, 1),
        (7, 2, 1, 1),
        (7, 5, 1, 1),
        (8, 3, 1, 1),
        (9, 3, 1, 0),
    ]


@pytest.mark.parametrize(("rank_per_request", "expected"), [(False, 260), (True, 233)])
def test_recency_is_ranked_across_or_within_requests(
    spark, make_tables, rank_per_request, expected
):
    request_rows = [
        make_request_row(1, wt=[(1, 1901), (3, 2101)]),
        make_request_row(2, nl=[(2, 2001)]),
    ]
    data_dir = make_history_tables(make_tables, 100.0, forecast_requests=request_rows)
    features_by_request = index_by_key(
        requests.request_features(spark, data_dir, rank_per_request=rank_per_request),
        "request_id",
    )
    assert features_by_request[1].decay_50_wt_avg_sum_sales == expected
    assert (
        features_by_request[2].item_ian_used_wt,
        features_by_request[2].item_ian_used_nl,
    ) == ([], [2])
    assert features_by_request[2].decay_50_wt_avg_sum_sales is None


@pytest.mark.parametrize("rank_per_request", [False, True])
def test_edge_case_requests_preserve_input_attributes(
    spark, make_tables, rank_per_request
):
    duplicate_request = make_request_row(
        0, wt=[(1, 1901), (1, 1901)], item_ian=7, price=5.0, promotion_medium_type="OHZ"
    )
    request_rows = [
        duplicate_request,
        duplicate_request,
        make_request_row(
            None, wt=[(2, 2001)], item_ian=8, price=6.0, promotion_medium_type=""
        ),
        make_request_row(2, wt=[(3, 2101), (None, 2101)], wshop_cd="PL"),
        make_request_row(3, wt=[(3, 2101)], wshop_cd=None),
        make_request_row(4, price=9.0),
    ]
    data_dir = make_history_tables(make_tables, 100.0, forecast_requests=request_rows)
    base_set_df = base_set.base_set_export(spark, data_dir)
    features_df = requests.build_request_features(
        Tables(spark, data_dir).read("forecast_requests"), base_set_df, rank_per_request
    )
    columns = [
        "request_id",
        "wshop_cd",
        "item_ian",
        "price",
        "promotion_medium_type",
        "decay_50_wt_avg_sum_sales",
    ]
    assert values(features_df, *columns) == [
        (None, "DE", 8, 6, None, 200),
        (0, "DE", 7, 5, 2, 100),
        (2, "PL", None, None, None, 300),
    ]


def test_builds_request_features_from_pandas_input(spark, make_tables):
    requests_pdf = pd.DataFrame(
        {
            "wshop_cd": ["DE", "PL"],
            "item_ian_used_wt": [[1, 3], None],
            "range_plan_cd_wt": [[1901, 2101.0], None],
            "tv_fg": [1, None],
            "price": [12, 3],
        }
    )
    base_set_df = base_set.base_set_export(
        spark, make_history_tables(make_tables, 100.0)
    )
    features_df = requests.build_request_features(
        requests.create_requests_df(spark, requests_pdf), base_set_df
    )
    assert values(
        features_df, "request_id", "tv_fg", "price", "decay_50_wt_avg_sum_sales"
    ) == [(1, 1, 12, 233)]


def test_invalid_requests_are_quarantined_with_first_validation_error(
    spark, make_tables, tmp_path
):
    request_rows = [
        make_request_row(1, wt=[(1, 1901)]),
        make_request_row(2, wshop_cd="de", range_plan_cd_nl=[1.0]),
        make_request_row(
            3, wt=[(1, 1901)], item_ian_used_nl=None, range_plan_cd_nl=[1.0]
        ),
        make_request_row(4, wt=[(None, 1901)]),
        make_request_row(5, wt=[(1, 1901.5)]),
    ]
    data_dir = make_history_tables(make_tables, 1.0, forecast_requests=request_rows)
    path = str(tmp_path / "quarantine")
    validated_df = requests.request_validation(spark, data_dir, quarantine_path=path)
    expected_errors = [
        (2, "unknown_shop"),
        (3, "unequal_lists"),
        (4, "no_pairs"),
        (5, "no_history"),
    ]
    assert values(validated_df, "request_id", "status") == [(1, "ok"), *expected_errors]
    assert values(spark.read.parquet(path), "request_id", "status") == expected_errors
