"""Reproducible sampling from weighted discrete distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promotide.functions.hashing import seeded_hash
from promotide.operators.joins import GroupSummary
from promotide.operators.ordering import with_running_total

_BLOCK_SIZE = 25_000


def explode_into_blocks(df: DataFrame, count: int, first: int) -> DataFrame:
    """Split ``count`` indices starting at ``first`` into blocks and repeat each row once per block.

    Adds the inclusive bounds ``block_first`` and ``block_last``. The result is repartitioned so that
    generating many indices runs in parallel even when there are few input rows.
    """
    if count < 1:
        raise ValueError(
            f"The number of rows to generate must be positive, not {count}"
        )
    last = first + count - 1
    return (
        df.selectExpr(
            "*", f"explode(sequence({first}, {last}, {_BLOCK_SIZE})) AS block_first"
        )
        .selectExpr(
            "*", f"least(block_first + {_BLOCK_SIZE - 1}, {last}) AS block_last"
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )


def replicate_rows(df: DataFrame, index_col: str, count: int, first: int) -> DataFrame:
    """Repeat each row ``count`` times, numbering the copies from ``first`` in ``index_col``."""
    blocks_df = explode_into_blocks(df, count, first)
    return blocks_df.selectExpr(
        *df.columns, f"explode(sequence(block_first, block_last)) AS {index_col}"
    )


def cumulative_weight_ranges(
    weights_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Assign each distinct value the cumulative range ``[before, before + weight)``. Weights must be integers.

    Also adds ``total``, the group's total weight, and ``prob``, the value's sampling probability.
    """
    return with_running_total(weights_df, keys, [value_col], "weight").withColumn(
        "prob", F.expr("weight / total")
    )


def draw_weighted_sample(
    ranges_df: DataFrame, keys: Sequence[str], value_col: str, draws: int, seed: int
) -> DataFrame:
    """Sample ``draws`` values per group with replacement, returning one row per ``draw``.

    ``ranges_df`` is the output of ``cumulative_weight_ranges``. Each group's total weight is split into
    as many equal-width buckets as the group has values. Each draw is then matched to its value by an
    equi-join on the bucket (``slot``), with about two candidates on average regardless of the weights.
    """
    bucket_sizes_df = ranges_df.groupBy(*keys, "total").agg(
        F.expr("total div count(*) AS slot_size")
    )
    bucketed_ranges_df = ranges_df.join(
        bucket_sizes_df.drop("total"), list(keys)
    ).selectExpr(
        *keys,
        value_col,
        "before",
        "weight",
        "explode(sequence(before div slot_size, (before + weight - 1) div slot_size)) AS slot",
    )
    draws_df = (
        replicate_rows(bucket_sizes_df, "draw", draws, first=1)
        .withColumn("ticket", F.pmod(seeded_hash(seed, *keys, "draw"), F.col("total")))
        .selectExpr(*keys, "draw", "ticket", "ticket div slot_size AS slot")
    )
    return (
        GroupSummary(bucketed_ranges_df, [*keys, "slot"])
        .attach(draws_df)
        .where("ticket BETWEEN before AND before + weight - 1")
        .select(*keys, "draw", value_col)
    )
