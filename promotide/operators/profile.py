"""Descriptive statistics for numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from promotide.operators.quantiles import exact_quantiles
from promotide.sources.memory import create_local_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def moments(value_col: Column | str) -> list[Column]:
    """Return aggregate expressions for ``n``, ``mean``, sample ``std``, ``min`` and ``max``, ignoring nulls."""
    return [
        F.count(value_col).alias("n"),
        F.avg(value_col).alias("mean"),
        F.stddev_samp(value_col).alias("std"),
        F.min(value_col).cast("double").alias("min"),
        F.max(value_col).cast("double").alias("max"),
    ]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of summary statistics and exact quartiles per column, including empty or all-null columns."""
    numeric_df = df.selectExpr(*[f"double({name}) AS {name}" for name in columns])
    values_df = numeric_df.unpivot([], list(columns), "feature", "value")
    features_df = create_local_df(
        df.sparkSession, [{"feature": name} for name in columns], "feature string"
    )
    return (
        values_df.unionByName(features_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(*moments("value"))
        .join(
            exact_quantiles(values_df, ["feature"], "value", QUARTILES),
            "feature",
            "left",
        )
        .select("feature", "n", "mean", "std", "min", *QUARTILES, "max")
    )
