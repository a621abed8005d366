"""Parquet tables with idempotent batch writes, so a replayed batch is committed exactly once.

Each write attempt uses its own directory and ends with a commit marker. Readers only see committed
directories, so partial writes are ignored and nothing is ever overwritten or deleted.
Each table supports only one writer at a time.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promotide.sources import files
from promotide.sources.memory import create_local_df

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class BatchTable:
    """An append-only table of named batches."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def batches(self, only: str | int = "*") -> dict[str, str]:
        """Map committed batch IDs to their directories; ``only`` restricts the result to one batch."""
        markers = files.glob(
            self.spark, f"{self.path}/batch={only}/attempt=*/{_COMMIT_MARKER}"
        )
        batch_dirs = [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]
        return {
            batch_dir.split("/")[-2].removeprefix("batch="): batch_dir
            for batch_dir in batch_dirs
        }

    def append(self, df: DataFrame, batch_id: str | int) -> bool:
        """Append a batch unless it is already committed. Return whether it was written."""
        if not re.fullmatch(r"[\w.-]+", str(batch_id), re.ASCII):
            raise ValueError(
                f"A batch name may hold letters, digits, '_', '.' and '-', not {batch_id!r}"
            )
        if self.batches(batch_id):
            return False
        attempt_dir = f"{self.path}/batch={batch_id}/attempt={uuid.uuid4().hex}"
        df.write.parquet(attempt_dir)
        files.create_text_file(self.spark, f"{attempt_dir}/{_COMMIT_MARKER}")
        return True

    def read(self, batch_ids: Iterable[str | int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_dirs = (
            self.batches().values()
            if batch_ids is None
            else [self.batches(batch_id)[str(batch_id)] for batch_id in batch_ids]
        )
        if not batch_dirs:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*batch_dirs)


class KeyedTable:
    """A merge-on-read table with one current row per key, updated by versioned upserts.

    An upsert writes only the changed rows, and reads return the latest row for each key. After
    ``snapshot_every`` upserts the current rows are compacted into a snapshot. Changes are grouped by their
    preceding snapshot, so older changes are never read or listed again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        snapshot_every: int = 20,
    ):
        self._spark, self._path = spark, path
        self._schema = StructType(list(schema.fields)).add("_version", "long")
        self._snapshots = BatchTable(spark, f"{path}/snapshots", self._schema)
        self._key = list(key)
        self._snapshot_every = snapshot_every

    def latest_version(self) -> int:
        """Return the version of the latest upsert, or -1 if there is none."""
        snapshot_version, change_versions = self._since_snapshot()
        return max(change_versions, default=snapshot_version)

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert rows unless this version is already applied, and return whether it was new. Keys must be unique."""
        applied = self._changes_for(version).append(
            df.withColumn("_version", F.lit(version).cast("long")), version
        )
        _, change_versions = self._since_snapshot()
        if len(change_versions) >= self._snapshot_every:
            # Sort by key so that filters on the leading key column can skip most snapshot files.
            self._snapshots.append(
                self._current().orderBy(*self._key), change_versions[-1]
            )
        return applied

    def changes(self, version: int) -> DataFrame:
        """Read the rows written by the given upsert version."""
        return self._changes_for(version).read([version]).drop("_version")

    def superseded(self) -> list[str]:
        """List directories no longer needed for reads or replays, which the table's owner can delete."""
        expired_versions = [-1, *sorted(map(int, self._snapshots.batches()))][:-2]
        expired_dirs = [
            self._changes_after(version).path for version in expired_versions
        ]
        expired_dirs += [
            f"{self._snapshots.path}/batch={version}" for version in expired_versions
        ]
        return [
            directory
            for directory in expired_dirs
            if files.exists(self._spark, directory)
        ]

    def read(self, only: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Read the current rows; ``only`` is a filter on key columns, applied before versions are merged."""
        return self._current(only).drop("_version")

    def _last_snapshot(self, before: float = math.inf) -> int:
        return max(
            (
                version
                for version in map(int, self._snapshots.batches())
                if version < before
            ),
            default=-1,
        )

    def _changes_after(self, snapshot_version: int) -> BatchTable:
        return BatchTable(
            self._spark, f"{self._path}/changes/after-{snapshot_version}", self._schema
        )

    def _changes_for(self, version: int) -> BatchTable:
        return self._changes_after(self._last_snapshot(before=version))

    def _since_snapshot(self) -> tuple[int, list[int]]:
        snapshot_version = self._last_snapshot()
        return snapshot_version, sorted(
            map(int, self._changes_after(snapshot_version).batches())
        )

    def _current(
        self, only: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        snapshot_version, change_versions = self._since_snapshot()
        df = self._changes_after(snapshot_version).read(change_versions)
        if snapshot_version >= 0:
            df = df.unionByName(self._snapshots.read([snapshot_version]))
        if only is not None:
            df = only(df)
        if len(change_versions) + (snapshot_version >= 0) <= 1:
            return df
        version_window = Window.partitionBy(*self._key).orderBy(F.desc("_version"))
        return (
            df.withColumn("_age", F.row_number().over(version_window))
            .where("_age = 1")
            .drop("_age")
        )
