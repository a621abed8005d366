"""Error metrics for point forecasts."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ERROR_METRICS = ["mae", "rmse", "blend", "mape", "mae_perc", "rmse_perc"]


def error_report(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Compute error metrics and the count ``n`` per group, over rows with non-null ``prediction`` and ``target``.

    ``blend`` is the average of ``mae`` and ``rmse``; ``mae_perc`` and ``rmse_perc`` normalize them by
    the mean target. ``mape`` is a fraction, and a zero target makes it very large rather than undefined.
    """
    # Avoid filtering first: predicate pushdown would evaluate the model's prediction twice.
    return (
        df.withColumn("miss", F.expr("abs(prediction - target)"))
        .groupBy(*keys)
        .agg(
            F.expr("count(miss) AS n"),
            F.expr("avg(target) FILTER (WHERE miss IS NOT NULL) AS mean_target"),
            F.expr("avg(miss) AS mae"),
            F.expr("sqrt(avg(miss * miss)) AS rmse"),
            F.expr(
                f"avg(miss / greatest(abs(target), {sys.float_info.epsilon})) AS mape"
            ),
            *extra_aggs,
        )
        .where("n > 0")
        .selectExpr(
            "*",
            "(mae + rmse) / 2 AS blend",
            "try_divide(mae, mean_target) AS mae_perc",
            "try_divide(rmse, mean_target) AS rmse_perc",
        )
    )


def compare_predictors(
    df: DataFrame, keys: Sequence[str], prediction_cols: Sequence[str]
) -> DataFrame:
    """Compute ``error_report`` for several prediction columns in one scan, identifying each in ``predictor``."""
    predictions_df = df.unpivot(
        [*keys, "target"], list(prediction_cols), "predictor", "prediction"
    )
    return error_report(predictions_df, [*keys, "predictor"])


def relative_error(prediction_col: str, target_col: str = "target") -> Column:
    """Return the signed error as a fraction of the target; 1 means the prediction is twice the target."""
    return F.try_divide(F.col(prediction_col) - F.col(target_col), F.col(target_col))


def share_within(count_col: str, keys: Sequence[str]) -> Column:
    """Return an aggregated count as a fraction of its group total. Uses a window, so groups must be small."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))
