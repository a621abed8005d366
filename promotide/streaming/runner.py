"""Run streaming queries over all available input, writing each micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from promotide.operators.joins import KeyFilter
from promotide.sources.batches import KeyedTable
from promotide.sources.workspace import is_local_mode, session_settings

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for a bounded-memory RocksDB state store, omitting any the session already defines.

    In local mode, state partitions are capped at one per core: each commits its own files in every
    micro-batch, and adaptive query execution can't coalesce them. Clusters keep their configured partition count.
    """
    settings = {
        name: value
        for name, value in _ROCKSDB_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    if is_local_mode(spark):
        settings[_SHUFFLE_PARTITIONS_KEY] = str(
            min(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
                spark.sparkContext.defaultParallelism,
            )
        )
    return settings


def catch_up(
    stream_df: DataFrame,
    path: str,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], bool],
) -> None:
    """Pass all input that arrived since the last call with this ``path`` to ``write_batch``, then stop.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID. ``write_batch`` must be
    idempotent per batch ID, and return False if it skipped reading a batch that was already written.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id):
            # Force evaluation: the state store only advances when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{path}/checkpoint")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with session_settings(
        stream_df.sparkSession, _state_settings(stream_df.sparkSession)
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    aggregates_df: DataFrame, path: str, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into the table at ``path``, and return the table."""
    table = KeyedTable(
        aggregates_df.sparkSession, f"{path}/table", aggregates_df.schema, key_columns
    )
    catch_up(aggregates_df, path, "update", table.upsert)
    return table.read()


def upsert_stream_rollup(
    partials_df: DataFrame,
    path: str,
    key_columns: Sequence[str],
    subkey_column: str,
    rollup_fn: Callable[..., DataFrame],
    *lookup_dfs: DataFrame,
) -> DataFrame:
    """Roll up streaming partial aggregates per key and subkey, upsert one row per key, and return the table.

    Use this when a result needs all of a key's partial aggregates, which shouldn't be collected in one state value.
    The partials are stored, and ``rollup_fn`` receives them and ``lookup_dfs``, filtered to each batch's changed keys.
    """
    partials_table = KeyedTable(
        partials_df.sparkSession,
        f"{path}/parts",
        partials_df.schema,
        [*key_columns, subkey_column],
    )
    rollup_table = KeyedTable(
        partials_df.sparkSession,
        f"{path}/table",
        rollup_fn(partials_table.read(), *lookup_dfs).schema,
        key_columns,
    )

    def upsert_batch(changes_df: DataFrame, batch_id: int) -> bool:
        batch_consumed = partials_table.upsert(changes_df, batch_id)
        # Every key is new in the first batch, so no filter is needed.
        key_filter = (
            KeyFilter(partials_table.changes(batch_id), key_columns)
            if batch_id
            else lambda df: df
        )
        rollup_table.upsert(
            rollup_fn(
                partials_table.read(only=key_filter), *map(key_filter, lookup_dfs)
            ),
            batch_id,
        )
        return batch_consumed

    catch_up(partials_df, path, "update", upsert_batch)
    return rollup_table.read()
