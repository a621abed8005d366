"""Encode and partition training data for Spark ML tree estimators."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.domain import LINE
from promotide.models.inputs import Encoder
from promotide.sources.workspace import checkpoint

FEATURES = "_features"
LABEL = "_label"

# Tasks should be large enough to amortize scheduling overhead and small enough to fit in memory.
_MIN_ROWS_PER_TASK = 3_000
_MAX_ROWS_PER_TASK = 100_000


class NotEnoughRows(ValueError):
    """Raised when there are too few rows to fit or evaluate a model."""


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks to use for scoring ``row_count`` rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _MIN_ROWS_PER_TASK)
    )
    return max(parallelism, math.ceil(row_count / _MAX_ROWS_PER_TASK), 1)


@dataclass(frozen=True)
class TreeData:
    """Encoded features with the label centered on its ``mean``."""

    rows: DataFrame
    mean: float

    @classmethod
    def prepare(cls, df: DataFrame, encoder: Encoder, label: Column) -> "TreeData":
        """Encode the features, center the label and checkpoint the result.

        Partitioning and sort order depend only on the line keys and row count, so a seeded fit is
        reproducible on any cluster.
        """
        row_count, label_mean = df.agg(F.count("*"), F.round(F.avg(label), 6)).first()
        if not row_count:
            raise NotEnoughRows("There are no training rows")
        training_df = (
            df.repartition(math.ceil(row_count / _MAX_ROWS_PER_TASK), *LINE)
            .sortWithinPartitions(*LINE)
            .select(encoder.vector(FEATURES), (label - label_mean).alias(LABEL))
        )
        return cls(checkpoint(training_df), label_mean)
