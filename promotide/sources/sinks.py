"""Output tables partitioned by shop or plan, so each partition can be read and overwritten independently.

A rerun replaces all requested partitions. Dynamic partition overwrite handles those with new rows. A partition
with no new rows keeps its files and gets an ``_EMPTIED`` marker. The readers here skip marked partitions, and
other readers should do the same. The marker is removed when the partition is next overwritten.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promotide.domain import PLAN, SHOP
from promotide.sources import files
from promotide.sources.tables import Shops

# Options that let all strings, nulls and numbers round-trip unchanged.
_FILE_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {},
    "parquet": {},
}
FILE_TYPES = tuple(_FILE_OPTIONS)
_SHOP_FOLDER = "shop"
_EMPTY_PARTITION_MARKER = "_EMPTIED"
# Spark's directory name for a null or empty partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _file_options(file_type: str) -> dict[str, str | bool]:
    """Return the reader and writer options for a supported file type."""
    if file_type not in _FILE_OPTIONS:
        raise ValueError(
            f"Unsupported file type {file_type!r}; choose one of {', '.join(FILE_TYPES)}"
        )
    return _FILE_OPTIONS[file_type]


def _parse_partition_values(partition_dir: str, depth: int) -> dict[str, str]:
    """Parse partition values as strings from the last ``depth`` path segments."""
    pairs = (segment.split("=", 1) for segment in partition_dir.split("/")[-depth:])
    return {
        column: "" if value == _NULL_PARTITION_VALUE else unquote(value)
        for column, value in pairs
    }


def _folders(spark: SparkSession, path: str, depth: int, marker: str = "") -> list[str]:
    """List a table's partition directories, optionally only those containing ``marker``."""
    suffix = marker and f"/{marker}"
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
    return [
        matched_path.removesuffix(suffix)
        for matched_path in files.glob(
            spark, f"{escaped_path}{'/[^_.]*=*' * depth}{suffix}"
        )
    ]


def _replace(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    by: Sequence[str],
    should_replace: Callable[[dict[str, str]], bool],
) -> None:
    """Overwrite partitions that have new rows, and mark any others matching ``should_replace`` as empty."""
    pending_marker = f"_REPLACING-{uuid.uuid4().hex}"
    for partition_dir in set(_folders(spark, path, len(by))) - set(
        _folders(spark, path, len(by), _EMPTY_PARTITION_MARKER)
    ):
        if should_replace(_parse_partition_values(partition_dir, len(by))):
            files.create_text_file(spark, f"{partition_dir}/{pending_marker}")
    writer.partitionBy(*by).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).save(path)
    for partition_dir in _folders(spark, path, len(by), pending_marker):
        files.create_text_file(spark, f"{partition_dir}/{_EMPTY_PARTITION_MARKER}")


def _exclude_emptied_partitions(rows: DataFrame, path: str, depth: int) -> DataFrame:
    empty_partitions = [
        _parse_partition_values(partition_dir, depth)
        for partition_dir in _folders(
            rows.sparkSession, path, depth, _EMPTY_PARTITION_MARKER
        )
    ]
    if not empty_partitions:
        return rows
    partition_key = F.concat_ws(
        "/",
        *[
            F.coalesce(F.col(column).cast("string"), F.lit(""))
            for column in empty_partitions[0]
        ],
    )
    return rows.where(
        ~partition_key.isin(
            ["/".join(partition.values()) for partition in empty_partitions]
        )
    )


def store_partitioned(
    rows: DataFrame,
    path: str,
    by: Sequence[str] = (SHOP,),
    shops: Shops = None,
    plans: range | None = None,
) -> DataFrame:
    """Overwrite the Parquet partitions for ``shops`` and ``plans`` (all by default) and return the stored table.

    If ``shops`` is an empty list, only the partitions present in ``rows`` are overwritten.
    """
    shops = [shops] if isinstance(shops, str) else shops

    def should_replace(partition: dict[str, str]) -> bool:
        return (shops is None or partition[SHOP] in shops) and (
            plans is None or int(partition[PLAN]) in plans
        )

    _replace(rows.sparkSession, rows.write.format("parquet"), path, by, should_replace)
    return read_partitioned(rows.sparkSession, path, rows.schema, by)


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    by: Sequence[str] = (SHOP,),
) -> DataFrame:
    """Read a table written by ``store_partitioned``. Pass its ``schema`` to restore the original column order."""
    if schema is None:
        schema = (
            spark.read.parquet(path).withColumn(SHOP, F.col(SHOP).cast("string")).schema
        )
    df = _exclude_emptied_partitions(
        spark.read.schema(schema).parquet(path), path, len(by)
    )
    # Spark writes an empty partition value as null. Stored rows always have a shop, so restore the empty string.
    return df.select(*schema.names).fillna({SHOP: ""})


def store_new(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a path that must not exist yet, and return the stored table."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def export_by_shop(rows: DataFrame, path: str, file_type: str) -> None:
    """Export rows partitioned by shop, replacing any previous export. The data files retain all columns."""
    options = _file_options(file_type)
    partitioned_df = rows.withColumn(_SHOP_FOLDER, F.url_encode(SHOP)).hint(
        "rebalance", _SHOP_FOLDER
    )
    _replace(
        rows.sparkSession,
        partitioned_df.write.format(file_type).options(**options),
        path,
        [_SHOP_FOLDER],
        lambda _: True,
    )


def read_export(
    spark: SparkSession, path: str, file_type: str, schema: str
) -> DataFrame:
    """Read an export written by ``export_by_shop``."""
    # An empty CSV field is null for any nullValue; a non-empty nullValue preserves quoted empty strings.
    reader = spark.read.format(file_type).options(
        **_file_options(file_type), nullValue="\0"
    )
    if _folders(spark, path, 1):
        schema = f"{schema}, {_SHOP_FOLDER} string"
    return _exclude_emptied_partitions(reader.schema(schema).load(path), path, 1).drop(
        _SHOP_FOLDER
    )
