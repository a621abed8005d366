"""Split records into shards of nearly equal byte size by range partitioning with sampled splitters.

Records are sorted by ``key`` and then by ``tie``, a tiebreaker hashed from their id. A splitter is a (key, tie)
pair encoded as one unsigned 128-bit integer. Splitters define ranges much smaller than a shard, and each shard
consists of consecutive ranges, so no task ever sorts a whole shard.
"""

from collections.abc import Iterator, Sequence
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from promotide.functions.hashing import seeded_hash, seeded_uniform
from promotide.llm.corpus import broadcast_if_small, stored_size
from promotide.llm.staging import scratch_tables, materialize
from promotide.sources.memory import create_local_df

_SAMPLES_PER_RANGE = 8
_BYTES_PER_RANGE = 64
_SIGN_BIT = 2**63


def _join_range_metadata(
    ranged_df: DataFrame,
    metadata: Sequence[dict],
    metadata_schema: str,
    how: str = "inner",
) -> DataFrame:
    """Join per-range metadata onto the records. It grows with the data, so it is broadcast only if small."""
    metadata_df = create_local_df(
        ranged_df.sparkSession, metadata, f"range bigint, {metadata_schema}"
    )
    return ranged_df.join(
        broadcast_if_small(metadata_df, _BYTES_PER_RANGE * len(metadata)), "range", how
    )


def _range_index(splitters: Sequence[int]) -> Column:
    """Return each record's range index: the number of splitters at or before it."""
    boundaries = np.array(
        [splitter.to_bytes(16, "big") for splitter in splitters], "S16"
    )

    @F.arrow_udf("bigint")
    def find_range(keys: pa.Array, ties: pa.Array) -> pa.Array:
        unsigned = np.column_stack([keys.to_numpy(), ties.to_numpy()]).view(
            np.uint64
        ) ^ np.uint64(_SIGN_BIT)
        return pa.array(
            np.searchsorted(
                boundaries, unsigned.astype(">u8").view("S16").ravel(), "right"
            )
        )

    return find_range("key", "tie")


def _encode_splitter(key: int, tie: int | None) -> int:
    """Encode the splitter that precedes a record, or all records with ``key`` if ``tie`` is None."""
    return (key + _SIGN_BIT) << 64 | (0 if tie is None else tie + _SIGN_BIT)


def _sample_quantile_splitters(
    ranged_df: DataFrame,
    oversized_ranges: Sequence[Row],
    target_bytes: float,
    seed: int,
) -> Iterator[int]:
    """Yield a splitter about every ``target_bytes`` from a size-weighted sample of the oversized ranges.

    Multi-key ranges are split only between keys; single-key ranges are split between records.
    """
    stride = target_bytes / _SAMPLES_PER_RANGE
    range_metadata = [
        {"range": stats["range"], "one_key": stats.first_key == stats.last_key}
        for stats in oversized_ranges
    ]
    sample = (
        _join_range_metadata(ranged_df, range_metadata, "one_key boolean")
        .where(seeded_uniform(seed, "key", "tie") * stride < F.col("size"))
        .groupBy("range", "key", F.when(F.col("one_key"), F.col("tie")).alias("tie"))
        .agg(F.sum(F.greatest("size", F.lit(stride).cast("long"))).alias("weight"))
        .collect()
    )
    for _, points in groupby(sorted(sample), lambda point: point["range"]):
        cumulative_weight = 0
        for _, key, tie, weight in points:
            if cumulative_weight + weight > target_bytes:
                cumulative_weight = 0
                yield _encode_splitter(key, tie)
            cumulative_weight += weight
            if weight > target_bytes:
                cumulative_weight = 0
                yield min(
                    _encode_splitter(key, tie) + (2**64 if tie is None else 1),
                    2**128 - 1,
                )
    # Split off the last key or record to guarantee progress even if the sample missed a range.
    for stats in oversized_ranges:
        yield _encode_splitter(
            stats.last_key,
            stats.last_tie if stats.first_key == stats.last_key else None,
        )


def _plan_ranges(
    records: DataFrame, range_share: float, group_share: float, max_range_bytes: int
) -> tuple[list[int], list[Row], set[int]]:
    """Add splitters until no splittable range exceeds its size limit.

    Returns the splitters, the sorted range statistics, and the keys of ranges that remain oversized
    because they hold duplicates of a single record.
    """
    agg_exprs = [
        "sum(size) AS bytes",
        "count(*) AS records",
        "max(size) AS largest",
        *(f"min({name}) AS first_{name}" for name in ("key", "tie")),
        *(f"max({name}) AS last_{name}" for name in ("key", "tie")),
    ]
    splitters = []
    for attempt in count():
        ranged_df = records.withColumn("range", _range_index(splitters))
        range_stats = sorted(
            ranged_df.groupBy("range").agg(*map(F.expr, agg_exprs)).collect()
        )
        total_bytes = sum(stats.bytes for stats in range_stats)
        range_limit = min(range_share * total_bytes, max_range_bytes)
        group_limit = max(
            [
                range_limit,
                min(group_share * total_bytes, max_range_bytes),
                *(stats.largest for stats in range_stats),
            ]
        )
        oversized_ranges = [
            stats
            for stats in range_stats
            if (stats.first_key != stats.last_key and stats.bytes > range_limit)
            or (stats.first_tie != stats.last_tie and stats.bytes > group_limit)
        ]
        if not oversized_ranges:
            return (
                splitters,
                range_stats,
                {stats.first_key for stats in range_stats if stats.bytes > group_limit},
            )
        splitters = sorted(
            {
                *splitters,
                *_sample_quantile_splitters(
                    ranged_df, oversized_ranges, range_limit / 3, attempt
                ),
            }
        )


def _assign_ranges_to_shards(
    range_stats: Sequence[Row], num_shards: int
) -> Iterator[dict[str, int]]:
    """Assign each range to the shard that contains its byte midpoint."""
    total_bytes = sum(stats.bytes for stats in range_stats)
    byte_offset = 0
    shard_row_counts = [0] * num_shards
    for stats in range_stats:
        shard = (2 * byte_offset + stats.bytes) * num_shards // (2 * total_bytes)
        yield {
            "range": stats["range"],
            "shard": shard,
            "first_slot": shard_row_counts[shard],
        }
        byte_offset += stats.bytes
        shard_row_counts[shard] += stats.records


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.01,
    max_group_share: float = 0.05,
    max_range_bytes: int = 2 << 30,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard``, and ``slot``, the zero-based row index within the shard in key order.

    ``key`` is a bigint and defaults to a hash of the text. ``size`` defaults to the text's byte length plus one.
    Rows with the same key, such as duplicate texts, go to the same shard unless they exceed ``max_group_share``
    of it. A shard's size deviates from the mean by at most the fraction ``tolerance``, the largest row or the
    largest unsplit group. Multi-key ranges are capped at the smaller of ``tolerance`` times the shard size and
    ``max_range_bytes``, and about 24 keys are sampled per range of that size.

    Null texts form one group of rows of size 1, null keys sort first, and sizes below 1 are clamped to 1. Rows
    with the same key and id, null or not, get adjacent slots; if they alone exceed ``max_group_share``, their
    key is split in input order. Texts are never split, so few or very long texts leave some shards empty.
    Existing columns with the output names are overwritten, and empty input produces empty output.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("There must be at least one shard and a tolerance above zero")
    spark = docs.sparkSession
    records = docs.select(
        F.coalesce(
            F.xxhash64("text") if key is None else key.cast("long"), F.lit(-_SIGN_BIT)
        ).alias("key"),
        seeded_hash(0, "doc_id").alias("tie"),
        F.greatest(
            stored_size() if size is None else size.cast("long"), F.lit(1)
        ).alias("size"),
        F.struct("*").alias("row"),
    )
    limits = (tolerance / num_shards, max_group_share / num_shards, max_range_bytes)
    with scratch_tables(spark, "shard-keys") as store:
        splitters, range_stats, repeated_keys = _plan_ranges(
            store(records.drop("row")), *limits
        )
        if repeated_keys:
            # Splitters cannot separate duplicates, so assign unique tiebreakers and materialize to keep them stable.
            is_repeated = F.col("key").isin(repeated_keys)
            numbered_df = records.where(is_repeated).withColumn(
                "tie", F.monotonically_increasing_id()
            )
            records = records.where(~is_repeated).unionByName(
                materialize(numbered_df, "repeated-records")
            )
            splitters, range_stats, _ = _plan_ranges(
                store(records.drop("row")), *limits
            )
    index_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("key", "tie")) - 1
    )
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in docs.drop("size", "shard", "slot").columns
    ]
    ranged_df = records.withColumn("range", _range_index(splitters)).withColumn(
        "earlier", index_in_range
    )
    sharded_df = _join_range_metadata(
        ranged_df,
        list(_assign_ranges_to_shards(range_stats, num_shards)),
        "shard int, first_slot bigint",
        "left",
    )
    return sharded_df.select(
        *passthrough_columns, "size", "shard", F.expr("first_slot + earlier AS slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
