"""Streaming jobs. Each processes all available input files and returns its output table.

Rerunning a job with the same ``path`` resumes from its checkpoint. No job uses a watermark: sales arrive
months late, duplicates may be resent at any time, and results must be exact in both cases.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promotide.domain import CONFIDENCE, ITEM, LINE, PLAN, SHOP, WIDTH_THRESHOLDS
from promotide.functions.dates import utc_month
from promotide.operators.intervals import WidthCuts, uncertainty_class
from promotide.plans.base_set import open_base_set
from promotide.plans.monitoring import MODEL
from promotide.plans.requests import REQUEST, build_request_features
from promotide.plans.runs import (
    RUN_METRIC_KEYS,
    get_latest_metrics,
    flatten_entry_metrics,
)
from promotide.plans.sales import summarise_lines, compute_partial_aggregates
from promotide.plans.uncertainty import logged_intervals
from promotide.sources.batches import BatchTable
from promotide.sources.lookups import actual_sales
from promotide.sources.tables import Tables
from promotide.sources.workspace import checkpoint, new_scratch_path
from promotide.streaming.runner import catch_up, upsert_stream, upsert_stream_rollup

# Lead the key with the plan so that a batch of recent sales skips the partial aggregates of older plans.
_BY_PLAN = [PLAN, SHOP, ITEM]


def _line_sales(tallies: DataFrame) -> DataFrame:
    summary_df = summarise_lines(tallies, F.max("last_day").alias("last_day"))
    return summary_df.select(
        *LINE, "n_rows", "last_day", "daily_sales", "daily_sales_nl", "nl_price"
    )


def stream_sales_aggregates(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each line's mean daily sales and typical post-promotion price.

    State is a few sums per line and price, so even a line with many distinct prices is distributed across tasks.
    """
    sales_df = Tables(spark, data_dir).stream("shop_sales", files_per_batch)
    partials_df = compute_partial_aggregates(
        sales_df, F.max("time_index").alias("last_day")
    )
    return upsert_stream_rollup(
        partials_df,
        path or new_scratch_path(spark, "sales_aggregates"),
        _BY_PLAN,
        "price",
        _line_sales,
    )


def stream_request_features(
    spark: SparkSession,
    data_dir: str,
    *,
    base_set_path: str | None = None,
    path: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Build model features from the stored base set, processing each request independently and exactly once."""
    tables = Tables(spark, data_dir)
    path = path or new_scratch_path(spark, "request_features")
    base_set_df = open_base_set(tables, base_set_path).read()
    schema = build_request_features(
        tables.read("forecast_requests"), base_set_df, rank_per_request=True
    ).schema
    features_table = BatchTable(spark, f"{path}/table", schema)

    def write_features(requests_df: DataFrame, batch_id: int) -> bool:
        features_table.append(
            build_request_features(
                checkpoint(requests_df), base_set_df, rank_per_request=True
            ),
            batch_id,
        )
        return True

    catch_up(
        tables.stream("forecast_requests", files_per_batch).dropDuplicates([REQUEST]),
        path,
        "append",
        write_features,
    )
    return features_table.read()


def stream_interval_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    confidence: float = CONFIDENCE,
    cuts: WidthCuts = WIDTH_THRESHOLDS,
    path: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count incoming forecasts by uncertainty class and interval coverage per model, shop and month."""
    tables = Tables(spark, data_dir)
    forecasts_df = tables.stream("model_outputs", files_per_batch).where(
        "scenario = 'planned'"
    )
    key_columns = [MODEL, SHOP, "month"]
    counts_df = (
        logged_intervals(forecasts_df, confidence)
        .join(checkpoint(actual_sales(tables)), LINE, "left")
        .withColumns(
            {
                "month": utc_month(F.col("scored_at")),
                "class": uncertainty_class(F.col("width"), cuts),
            }
        )
        .groupBy(*key_columns)
        .agg(
            F.expr("count(*) AS n"),
            *[
                F.expr(f"count_if(class = '{name}') AS n_{name}")
                for name in ("good", "ok", "bad")
            ],
            F.expr("count_if(class IS NULL) AS n_unclassed"),
            F.expr("count_if(width IS NOT NULL AND target IS NOT NULL) AS n_known"),
            F.expr("count_if(target BETWEEN lower AND upper) AS n_covered"),
        )
    )
    return upsert_stream(
        counts_df, path or new_scratch_path(spark, "interval_monitor"), key_columns
    )


def stream_run_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest metrics for each run, handling late, duplicate and out-of-order log entries."""
    entries_df = (
        Tables(spark, data_dir)
        .stream("run_logs", files_per_batch)
        .dropDuplicates(["entry_id"])
    )
    metrics_df = get_latest_metrics(flatten_entry_metrics(entries_df))
    return upsert_stream(
        metrics_df, path or new_scratch_path(spark, "run_metrics"), RUN_METRIC_KEYS
    )


def _aggregate_promo_progress(days: DataFrame, planned: DataFrame) -> DataFrame:
    """Aggregate daily units into promotion progress per line. ``days`` has at most one row per line and date."""
    return (
        days.join(planned.select(*LINE, "promo_qty").distinct(), LINE)
        .withColumn(
            "sold_so_far",
            F.sum("day_units").over(Window.partitionBy(*LINE).orderBy("time_index")),
        )
        .groupBy(*LINE, "promo_qty")
        .agg(
            F.expr("sum(day_units) AS units"),
            F.expr("min(time_index) AS first_day"),
            F.expr("max(time_index) AS last_day"),
            F.expr(
                "min(time_index) FILTER (WHERE promo_qty > 0 AND sold_so_far >= promo_qty) AS reached_on"
            ),
        )
        .withColumn("sold_share", F.expr("if(promo_qty > 0, units / promo_qty, NULL)"))
        .select(
            *LINE,
            "units",
            "first_day",
            "last_day",
            "promo_qty",
            "sold_share",
            "reached_on",
        )
    )


def stream_promo_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track promotion sales against the manager's planned quantity, and the date it was reached.

    A late-arriving sale or return can change that date, so units are stored per day and each updated line is
    re-aggregated from its daily totals.
    """
    tables = Tables(spark, data_dir)
    path = path or new_scratch_path(spark, "promo_progress")
    daily_units_df = (
        tables.stream("shop_sales", files_per_batch)
        .where(
            "sales_type = 'wt' AND order_qty IS NOT NULL AND range_plan_cd IS NOT NULL"
        )
        .groupBy(*LINE, "time_index")
        .agg(F.sum("order_qty").alias("day_units"))
    )
    return upsert_stream_rollup(
        daily_units_df,
        path,
        _BY_PLAN,
        "time_index",
        _aggregate_promo_progress,
        tables.read("plan_items"),
    )
