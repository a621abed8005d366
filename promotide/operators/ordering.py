"""Running totals, row numbers and top-N selection that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promotide.operators.joins import GroupSummary
from promotide.sources.workspace import checkpoint


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column | str,
    near_quantiles: Sequence[float] = (),
) -> DataFrame:
    """Add each group's exclusive running sum of ``weight`` as ``before`` and its overall sum as ``total``.

    Rows are range-partitioned so that a large group spans many tasks. Each partition computes a local
    running sum, offset by the totals of the preceding partitions. ``order_by`` must be unique within a
    group for deterministic results. If ``near_quantiles`` is given, only the ranges around those
    fractions of the group total are accumulated and returned.
    """
    # Range boundaries are resampled on every evaluation; checkpoint so both consumers see the same partitions.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {
                "_group": F.struct(*keys) if keys else F.lit(0),
                "_range": F.spark_partition_id(),
            }
        )
    )
    group_window = Window.partitionBy("_group")
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_group",
            "_range",
            "_weight",
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    if near_quantiles:
        is_near = " OR ".join(
            f"{q} * total BETWEEN _offset - 2 AND _offset + _weight + 2"
            for q in near_quantiles
        )
        joined_df = GroupSummary(
            offsets_df.where(is_near), ["_group", "_range"]
        ).attach(partitioned_df)
    else:
        joined_df = partitioned_df.join(offsets_df, ["_group", "_range"])
    sum_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sum = F.col("_offset") + F.coalesce(
        F.sum(weight).over(sum_window), F.lit(0)
    )
    return joined_df.withColumn("before", running_sum).drop(
        "_group", "_range", "_weight", "_offset"
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], first: int = 0
) -> DataFrame:
    """Add a global row number starting at ``first`` as ``position``, and the row count as ``total``."""
    running_count_df = with_running_total(df, [], order_by, F.lit(1))
    return running_count_df.withColumn("position", F.col("before") + first).drop(
        "before"
    )


def rank_within(keys: Sequence[str], *order_by: Column | str) -> Column:
    """Return the 1-based row number within small, fixed-size groups, such as a model's features."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep the first ``n`` rows per group, numbered from 1 as ``position``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task applies the limit
    before the shuffle, so large groups don't cause skew.
    """
    return df.withColumn("position", rank_within(keys, *order_by)).where(
        F.col("position") <= n
    )
