"""Skew-resistant joins that broadcast a side only when its row count is known to be small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promotide.sources.workspace import checkpoint

# Summary rows have only a few numeric columns, so this caps a broadcast at tens of megabytes.
MAX_BROADCAST_ROWS = 200_000


class GroupSummary:
    """Narrow per-group aggregates, checkpointed and counted for joining to a large DataFrame."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ):
        self.rows = checkpoint(rows)
        self.keys = list(keys)
        self._is_small = self.rows.count() <= max_broadcast_rows

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the summary to ``rows``. As in any equi-join, null keys never match.

        A small summary is broadcast to avoid shuffling the rows on low-cardinality keys. A large
        summary uses a shuffle join, where adaptive query execution (AQE) handles skew.
        """
        return rows.join(
            F.broadcast(self.rows) if self._is_small else self.rows, self.keys, how
        )


class KeyFilter:
    """Semi-join filter that restricts large tables to the distinct keys of a DataFrame, such as changed rows."""

    def __init__(self, keys_df: DataFrame, keys: Sequence[str]):
        self._keys = GroupSummary(keys_df.select(*keys).distinct(), keys)
        first_key = F.col(keys[0])
        self._in_range = first_key.between(
            *self._keys.rows.agg(F.min(first_key), F.max(first_key)).first()
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Keep rows with a matching key. A range predicate on the first key enables Parquet data skipping."""
        return self._keys.attach(rows.where(self._in_range), "left_semi").select(
            *rows.columns
        )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Column | str
) -> DataFrame:
    """Join a small ``rows`` DataFrame to a large ``lookup``, salting hot keys instead of relying on AQE.

    The lookup is first filtered to the keys in ``rows``. Keys with more than a quarter of an average shuffle
    partition's rows are salted by a hash of ``spread_by``, and their lookup rows are replicated for each salt.
    ``rows`` is scanned twice.
    """
    num_buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts_df = checkpoint(rows.groupBy(*keys).count())
    total_rows = key_counts_df.agg(F.sum("count")).first()[0] or 1
    # Fewer than ``num_buckets`` keys can need multiple salts, which bounds the broadcast size.
    num_salts = F.least(
        F.ceil(F.col("count") * num_buckets / total_rows), "count"
    ).alias("_salts")
    hot_keys_df = F.broadcast(
        key_counts_df.select(*keys, num_salts).where("_salts > 1")
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys_df, list(keys), "left")
            .fillna({"_salts": 1})
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = with_salt(rows, F.pmod(F.xxhash64(spread_by), "_salts"))
    replicated_df = with_salt(
        KeyFilter(key_counts_df, keys)(lookup),
        F.expr("explode(sequence(0L, _salts - 1))"),
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")
