"""Stage intermediate tables in the cluster's shared storage so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from promotide.sources.workspace import (
    new_scratch_path,
    scratch_folder,
    session_settings,
)

Store = Callable[[DataFrame], DataFrame]

_WRITE_CONF = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def write_table(df: DataFrame, path: str, **options: object) -> DataFrame:
    """Write Parquet to a path that must not exist yet, clean up the shuffle files, and read the table back."""
    with session_settings(df.sparkSession, _WRITE_CONF):
        df.write.options(**{"compression": "zstd", **options}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to a table that is retained so the caller can read it later."""
    return write_table(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames to temporary tables, which are deleted on exit."""
    with scratch_folder(spark, label) as folder:
        table_ids = count()
        yield lambda df: write_table(df, f"{folder}/{next(table_ids)}")
