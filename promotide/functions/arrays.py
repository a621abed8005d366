"""Arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_drop_nulls(values: Column) -> Column:
    """Remove null elements from an array. A null array becomes an empty array."""
    return F.coalesce(F.array_compact(values), F.array())


def array_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty. The array must not contain nulls."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
    )


def array_variance(values: Column) -> Column:
    """Return the population variance of an array, or null if it is empty. The array must not contain nulls.

    Values are shifted by the first element, which avoids catastrophic cancellation and gives exactly 0
    when all elements are equal.
    """
    shift, size = F.get(values, 0), F.size(values)
    shifted_sum = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + (x - shift))
    shifted_sum_sq = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - shift) * (x - shift)
    )
    return F.try_divide(shifted_sum_sq, size) - F.pow(
        F.try_divide(shifted_sum, size), 2
    )


def array_difference(left: Column, right: Column) -> Column:
    """Subtract two arrays element-wise. A null or missing element yields null."""
    return F.zip_with(left, right, lambda a, b: a - b)


def dot_product(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
