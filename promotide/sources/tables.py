"""Batch and streaming readers for the input tables.

``data_dir`` is either a directory with one ``<name>.parquet`` file or directory per table, or
``catalog:<database>`` to read the tables by name from the Spark catalog.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promotide.domain import SHOP
from promotide.sources import files
from promotide.sources.schemas import DEDUP_KEYS, SCHEMAS

Shops = str | Sequence[str] | None

_CATALOG_PREFIX = "catalog:"


def filter_by_shops(df: DataFrame, shops: Shops) -> DataFrame:
    """Filter to one shop or a list of shops; ``None`` keeps all rows."""
    if shops is None:
        return df
    return df.where(
        F.col(SHOP).isin([shops] if isinstance(shops, str) else list(shops))
    )


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    return df.to(StructType.fromDDL(SCHEMAS[name]))


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in ``data_dir``. ``shops`` filters every table with a shop column at scan time."""

    spark: SparkSession
    data_dir: str
    shops: Shops = None

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if self._in_catalog:
            df = _conform_to_schema(self.spark.table(self._location(name)), name)
        else:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(self._location(name))
        return filter_by_shops(df, self.shops) if SHOP in df.columns else df

    def read_once(self, name: str, condition: Column | None = None) -> DataFrame:
        """Read the rows that satisfy ``condition`` and deduplicate them on the table's key."""
        df = self.read(name)
        if condition is not None:
            df = df.where(condition)
        return df.dropDuplicates(DEDUP_KEYS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._in_catalog:
            df = _conform_to_schema(reader.table(self._location(name)), name)
        elif files.exists(self.spark, self._location(name)):
            # The file source rejects a direct path to a single file but accepts a glob that matches it.
            df = reader.schema(SCHEMAS[name]).parquet(self._location(f"{{{name}}}"))
        else:
            raise FileNotFoundError(f"There is no table at {self._location(name)}")
        return filter_by_shops(df, self.shops) if SHOP in df.columns else df

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name for ad hoc SQL."""
        for name in SCHEMAS:
            self.read(name).createOrReplaceTempView(name)

    def schema_problems(self, name: str) -> list[str]:
        """Report declared columns that have a type mismatch, or are missing and would be read as null."""
        read_raw = self.spark.table if self._in_catalog else self.spark.read.parquet
        actual_types = dict(read_raw(self._location(name)).dtypes)
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(SCHEMAS[name])
        }
        return [
            f"{name}.{column}: expected {data_type}, found {actual_types.get(column, 'no such column')}"
            for column, data_type in expected_types.items()
            if actual_types.get(column) != data_type
        ]

    @property
    def _in_catalog(self) -> bool:
        return str(self.data_dir).startswith(_CATALOG_PREFIX)

    def _location(self, name: str) -> str:
        if self._in_catalog:
            return f"{self.data_dir.removeprefix(_CATALOG_PREFIX)}.{name}"
        return f"{self.data_dir}/{name}.parquet"
