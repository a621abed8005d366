"""Recency-weighted means with weights that decay exponentially from newer to older plans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promotide.domain import DECAY_RATES, PLAN
from promotide.operators.joins import GroupSummary


def _add_decay_weights(df: DataFrame, within: Sequence[str]) -> DataFrame:
    age = F.dense_rank().over(Window.partitionBy(*within).orderBy(F.desc(PLAN))) - 1
    weight_exprs = [f"pow({rate} / 100, _age) AS weight_{rate}" for rate in DECAY_RATES]
    return df.withColumn("_age", age).selectExpr("*", *weight_exprs).drop("_age")


def with_recency_weights(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``weight_<rate>`` = (rate / 100) ^ (rank - 1), using a dense rank where the newest plan is 1.

    The ranking is global by default. It scans only the plan column and sorts only the distinct plans,
    whose count is bounded by the calendar. Pass ``within`` to rank inside small groups instead, such as
    a single request.
    """
    if within:
        return _add_decay_weights(df, within)
    return GroupSummary(
        _add_decay_weights(df.select(PLAN).distinct(), ()), [PLAN]
    ).attach(df)


def decayed_mean(
    value_expr: str, rate: int, condition: str = "true", nulls_keep_weight: bool = True
) -> str:
    """Return a SQL aggregate for the recency-weighted mean of ``value_expr`` over rows matching ``condition``.

    By default, the weights of null values still count in the denominator, which biases the mean towards zero.
    The mean is null if there are no non-null values.
    """
    if not nulls_keep_weight:
        condition = f"({condition}) AND {value_expr} IS NOT NULL"
    weighted_sum = f"sum(weight_{rate} * {value_expr}) FILTER (WHERE {condition})"
    return f"try_divide({weighted_sum}, sum(weight_{rate}) FILTER (WHERE {condition}))"
