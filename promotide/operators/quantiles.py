"""Exact and approximate quantiles per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promotide.operators.ordering import with_running_total

# The relative rank error of an approximate quantile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 5_000


def value_counts(
    df: DataFrame, keys: Sequence[str], column: str = "value"
) -> DataFrame:
    """Count the occurrences of each non-null value per group, as ``weight``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.count("*").alias("weight"))
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group, one column per named probability. All-null groups are omitted.

    Quantile p is interpolated linearly at zero-based position p * (n - 1) of the sorted values.
    Unlike ``percentile``, this never buffers all of a group's distinct values in a single task.
    """
    ranked_df = with_running_total(
        value_counts(df, keys, column),
        keys,
        [column],
        "weight",
        list(probabilities.values()),
    )

    def build_value_expr(index: str) -> str:
        return f"max({column}) FILTER (WHERE {index} BETWEEN before AND before + weight - 1)"

    def interpolate_quantile(probability: float) -> Column:
        # Use decimal arithmetic so an integer position returns its exact value, without floating-point error.
        position = f"({probability!r}BD * (total - 1))"
        low = build_value_expr(f"floor{position}")
        high = build_value_expr(f"ceil{position}")
        return F.expr(f"{low} + double({position} % 1) * ({high} - {low})")

    quantile_cols = [
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked_df.groupBy(*keys, "total").agg(*quantile_cols).drop("total")


def estimated_quantiles(
    column: Column | str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return aggregate expressions that approximate the named quantiles from one bounded-size, mergeable sketch."""
    estimates = F.percentile_approx(
        column, list(probabilities.values()), _SKETCH_ACCURACY
    )
    return [
        estimates[index].cast("double").alias(name)
        for index, name in enumerate(probabilities)
    ]
