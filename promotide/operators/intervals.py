"""Build prediction intervals from ensemble member outputs and evaluate their quality."""

import math
from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promotide.domain import CONFIDENCE, WIDTH_THRESHOLDS
from promotide.functions.arrays import array_mean, array_variance, array_drop_nulls
from promotide.functions.normal import LOG_SQRT_2PI, NUMPY, normal_crps, normal_log_pdf
from promotide.operators.quantiles import exact_quantiles
from promotide.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

WidthCuts = tuple[float, float] | None

# Forecasts at or below this variance are treated as point masses, which have no density to score.
MIN_SCORED_VARIANCE = 1e-12

# Quantiles of the interval widths that split forecasts into three classes of about equal size.
CLASS_SHARES = (0.33, 0.66)

# Generate samples in chunks of this size so they fit in the CPU cache.
_DRAWS_PER_CHUNK = 16_000


def with_ensemble_moments(df: DataFrame) -> DataFrame:
    """Replace the ``member_means`` and ``member_vars`` arrays with the ensemble's predictive moments.

    ``members``, ``output_mean`` and ``knowledge_var`` are the count, mean and variance (epistemic
    uncertainty) of the member means. ``data_var`` is the mean member variance (aleatoric uncertainty).
    ``total_var`` is the sum of both variances, or null if negative. Nulls are dropped from each array
    independently.
    """
    means = F.col("member_means")
    variances = F.col("member_vars")
    return (
        df.withColumns(
            {
                "member_means": array_drop_nulls(means),
                "member_vars": array_drop_nulls(variances),
            }
        )
        .withColumns(
            {
                "members": F.size(means),
                "output_mean": array_mean(means),
                "knowledge_var": array_variance(means),
                "data_var": array_mean(variances),
            }
        )
        .withColumn(
            "total_var",
            F.expr("if(knowledge_var + data_var >= 0, knowledge_var + data_var, NULL)"),
        )
        .drop("member_means", "member_vars")
    )


def with_interval(
    df: DataFrame, confidence: float = CONFIDENCE, logarithmic: bool = True
) -> DataFrame:
    """Add ``sales_mean`` and ``sales_sd`` in sales units, and a normal prediction interval around the mean.

    For a ``logarithmic`` model, sales are lognormal and their moments have a closed form. The
    interval's ``lower`` and ``upper`` bounds and its ``width`` are not clipped.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"The confidence must lie between 0 and 1, not {confidence}")
    z = round(NormalDist().inv_cdf((1 + confidence) / 2), 9)
    mean_expr = "exp(output_mean + total_var / 2)" if logarithmic else "output_mean"
    sd_expr = (
        "sales_mean * sqrt(expm1(total_var))" if logarithmic else "sqrt(total_var)"
    )
    return (
        df.selectExpr("*", f"{mean_expr} AS sales_mean")
        .selectExpr("*", f"{sd_expr} AS sales_sd")
        .selectExpr(
            "*",
            f"sales_mean - {z}D * sales_sd AS lower",
            f"sales_mean + {z}D * sales_sd AS upper",
            f"2 * {z}D * sales_sd AS width",
        )
    )


def uncertainty_class(
    width: Column, thresholds: WidthCuts = WIDTH_THRESHOLDS
) -> Column:
    """Classify an interval width as 'good' below the first threshold, 'ok' below the second, otherwise 'bad'.

    Returns null if the width is null or ``thresholds`` is None.
    """
    if thresholds is None:
        return F.lit(None).cast("string")
    good_limit, ok_limit = thresholds
    if good_limit > ok_limit:
        raise ValueError(f"The class cut points must not descend: {thresholds}")
    return (
        F.when(width < good_limit, "good")
        .when(width < ok_limit, "ok")
        .when(width >= ok_limit, "bad")
    )


def forecast_schema(prefix: str) -> str:
    """Return the DDL schema string for ``forecast_columns``."""
    numeric_cols = (
        "point_prediction",
        "lower_bound",
        "upper_bound",
        "confidence_interval",
    )
    return ", ".join(
        [
            *(f"{prefix}_{name} double" for name in numeric_cols),
            f"{prefix}_uncertainty_class string",
        ]
    )


def forecast_columns(
    prefix: str, point_prediction: Column, thresholds: WidthCuts = WIDTH_THRESHOLDS
) -> list[Column]:
    """Return the five planner-facing output columns. The lower bound is clipped at 0; the width is not."""
    return [
        point_prediction.alias(f"{prefix}_point_prediction"),
        F.expr("if(lower < 0, 0D, lower)").alias(f"{prefix}_lower_bound"),
        F.col("upper").alias(f"{prefix}_upper_bound"),
        F.col("width").alias(f"{prefix}_confidence_interval"),
        uncertainty_class(F.col("width"), thresholds).alias(
            f"{prefix}_uncertainty_class"
        ),
    ]


def interval_quality(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Evaluate each group's prediction intervals against ``target``; ``df`` is scanned twice.

    Returns the coverage percentage, the mean width (``sharpness``), the errors of the predictive mean
    and exact width quantiles suitable as uncertainty class thresholds.
    """
    intervals_df = df.where("width IS NOT NULL")
    probabilities = {
        f"quantile_{round(probability * 100)}": probability
        for probability in CLASS_SHARES
    }
    return (
        intervals_df.groupBy(*keys)
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                "100 * count_if(target BETWEEN lower AND upper) / count(*) AS coverage"
            ),
            F.expr("avg(width) AS sharpness"),
            F.expr("avg(abs(sales_mean - target)) AS mae"),
            F.expr("sqrt(avg(pow(sales_mean - target, 2))) AS rmse"),
        )
        .join(exact_quantiles(intervals_df, keys, "width", probabilities), list(keys))
    )


def distribution_scores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's mean negative log-likelihood and CRPS of ``target`` under the normal forecast."""
    sd, z = F.col("sales_sd"), F.col("z")
    return (
        df.where(F.col("total_var") > MIN_SCORED_VARIANCE)
        .withColumn("z", F.expr("try_divide(target - sales_mean, sales_sd)"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.avg(F.log(sd) - normal_log_pdf(z)).alias("nll"),
            F.avg(sd * normal_crps(z)).alias("crps"),
        )
    )


def standard_normal_draws(num_draws: int, seed: int) -> np.ndarray:
    """Draw one standard normal sample from each of ``num_draws`` equiprobable strata.

    Stratified sampling stabilizes the moments of small samples.
    """
    probabilities = (
        np.arange(num_draws) + np.random.default_rng(seed).random(num_draws)
    ) / num_draws
    return np.array(
        [NormalDist().inv_cdf(probability) for probability in probabilities]
    )


def _summarize_draws(log_sd: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Return the mean, standard deviation and in-sample CRPS of exp(log_sd * z), one row per ``log_sd``."""
    samples = np.exp(log_sd[:, None] * z)
    mean = samples.mean(axis=1)
    sd = samples.std(axis=1, ddof=1)
    crps = sd * normal_crps((samples - mean[:, None]) / sd[:, None], NUMPY).mean(axis=1)
    return np.column_stack([mean, sd, crps])


def with_draw_scores(df: DataFrame, draws: int, seed: int) -> DataFrame:
    """Sample lognormal sales for each non-degenerate forecast and score them against a normal fitted to the samples.

    Adds ``draw_mean``, ``draw_sd``, ``self_nll`` (summed) and ``self_crps`` (averaged). All rows use
    the same standard normal draws, so results don't depend on row order. Samples are aggregated within
    each task and never shuffled.
    """
    if draws < 2:
        raise ValueError(f"A spread needs at least two draws, not {draws}")
    z = standard_normal_draws(draws, seed)

    @F.pandas_udf("mean double, sd double, crps double")
    def compute_draw_stats(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for log_sd in batches:
            chunks = np.array_split(
                log_sd.to_numpy(), math.ceil(len(log_sd) * draws / _DRAWS_PER_CHUNK)
            )
            stats = np.concatenate([_summarize_draws(chunk, z) for chunk in chunks])
            yield pd.DataFrame(stats, columns=["mean", "sd", "crps"])

    return (
        df.where(F.col("total_var") > MIN_SCORED_VARIANCE)
        .withColumn("_unit", compute_draw_stats(F.sqrt("total_var")))
        .selectExpr(
            *df.columns,
            "exp(output_mean) * _unit.mean AS draw_mean",
            "exp(output_mean) * _unit.sd AS draw_sd",
            # Squared z-scores based on the sample mean and standard deviation always sum to draws - 1.
            f"{draws} * (output_mean + ln(_unit.sd) + {LOG_SQRT_2PI}D) + {draws - 1} / 2 AS self_nll",
            "exp(output_mean) * _unit.crps AS self_crps",
        )
    )
