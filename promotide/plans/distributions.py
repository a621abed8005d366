"""Histograms, fitted distributions and samples of prices, quantities and costs for scenario planning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.distributions.families import FAMILIES
from promotide.distributions.fitting import (
    CLOSED_FORM_FAMILIES,
    Samples,
    fit_closed_form,
)
from promotide.distributions.generation import sample_from_fits, compute_density_curves
from promotide.domain import SHOP
from promotide.operators.density import histogram
from promotide.operators.ordering import rank_within
from promotide.operators.sampling import draw_weighted_sample, cumulative_weight_ranges
from promotide.sources.sinks import store_new
from promotide.sources.tables import Tables
from promotide.sources.workspace import checkpoint, new_scratch_path
from promotide.tasks import run_concurrently

SAMPLE_SIZE = 150_000
SAMPLE_SEED = 42
HISTOGRAM_BINS = 50

VARIABLE = "variable"
_POOLED_FIT_KEYS = [VARIABLE, "family"]

# Source column for each variable, in shop_sales and plan_items respectively.
_SALES_VARIABLES = {"price": "continuous_sales_price", "quantity": "order_qty"}
_PLAN_VARIABLES = {
    "price": "wt_price",
    "quantity": "promo_qty",
    "var_cost": "var_cost",
    "fix_cost": "fix_cost",
}

_PEARSON3_VARIABLES = ["price", "fix_cost"]
# Pearson type III is a shifted, possibly reflected gamma distribution; these are its conventional parameters.
_PEARSON3_MOMENTS = [
    "loc + shapes[0] * scale AS mean",
    "sqrt(shapes[0]) * abs(scale) AS sd",
    "sign(scale) * 2 / sqrt(shapes[0]) AS skew",
]


def _unpivot_positive_values(df: DataFrame, variables: Mapping[str, str]) -> DataFrame:
    numeric_df = df.selectExpr(
        SHOP, *[f"double({column}) AS {name}" for name, column in variables.items()]
    )
    return numeric_df.unpivot(SHOP, list(variables), VARIABLE, "value").where(
        "value > 0"
    )


def _read_sales_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _unpivot_positive_values(
        Tables(spark, data_dir).read("shop_sales"), _SALES_VARIABLES
    )


def _planned_samples(
    spark: SparkSession, data_dir: str, variables: Sequence[str], keys: Sequence[str]
) -> Samples:
    lines_df = Tables(spark, data_dir).read_once("plan_items")
    return Samples(
        _unpivot_positive_values(
            lines_df, {name: _PLAN_VARIABLES[name] for name in variables}
        ),
        keys,
    )


def _fit_per_shop(
    spark: SparkSession, data_dir: str, variables: Sequence[str], family: str
) -> DataFrame:
    samples = _planned_samples(spark, data_dir, variables, [SHOP, VARIABLE])
    return samples.with_nll(samples.fit([family]), [family])


def price_histogram(
    spark: SparkSession, data_dir: str, *, bins: float | Sequence[float] = 10
) -> DataFrame:
    """Compute a density histogram of sales prices per shop. ``bins`` is a bin width or a list of bin edges."""
    return histogram(
        Tables(spark, data_dir).read("shop_sales"),
        [SHOP],
        _SALES_VARIABLES["price"],
        bins,
    )


def weighted_price_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    draws: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    path: str | None = None,
) -> DataFrame:
    """Sample and store prices per shop, weighted by units sold. Return each price's probability and draw count."""
    weights_df = (
        Tables(spark, data_dir)
        .read("shop_sales")
        .where("continuous_sales_price IS NOT NULL AND order_qty > 0")
        .groupBy(SHOP, F.col("continuous_sales_price").alias("price"))
        .agg(F.sum("order_qty").alias("weight"))
    )
    ranges_df = checkpoint(cumulative_weight_ranges(weights_df, [SHOP], "price"))
    sample_df = store_new(
        draw_weighted_sample(ranges_df, [SHOP], "price", draws, seed),
        path or new_scratch_path(spark, "price_sample"),
    )
    counts_df = ranges_df.join(
        sample_df.groupBy(SHOP, "price").count(), [SHOP, "price"], "left"
    )
    return counts_df.selectExpr(SHOP, "price", "prob", "coalesce(count, 0) AS drawn")


def likelihood_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four distribution families to each shop's sales prices and quantities, and rank them by likelihood."""
    keys = [SHOP, VARIABLE]
    return (
        fit_closed_form(_read_sales_values(spark, data_dir), keys)
        .selectExpr(
            *keys, "family", "n", "loc", "scale", "get(shapes, 0) AS shape", "nll"
        )
        .withColumn("position", rank_within(keys, "nll", "family"))
    )


def histogram_fit_ranking(
    spark: SparkSession, data_dir: str, *, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Rank the four fits of each shop's sales prices and quantities by histogram residual sum of squares (RSS)."""
    keys = [SHOP, VARIABLE]
    values_df = _read_sales_values(spark, data_dir)
    samples, fits_df = run_concurrently(
        spark,
        [
            lambda: Samples(values_df, keys),
            lambda: checkpoint(fit_closed_form(values_df, keys)),
        ],
    )
    rss_df = samples.with_rss(fits_df, CLOSED_FORM_FAMILIES, bins)
    return rss_df.select(
        *keys,
        "family",
        "n",
        "rss",
        rank_within(keys, "rss", "family").alias("position"),
    )


def pearson3_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Pearson type III, with skewness from -2 to 2, to each shop's promotion prices and fixed costs."""
    fits_df = _fit_per_shop(spark, data_dir, _PEARSON3_VARIABLES, "pearson3")
    return fits_df.selectExpr(SHOP, VARIABLE, "n", *_PEARSON3_MOMENTS, "nll")


def beta_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a beta distribution, with both shape parameters at least 1, to each shop's planned promotion quantities."""
    fits_df = _fit_per_shop(spark, data_dir, ["quantity"], "beta")
    return fits_df.selectExpr(
        SHOP, "n", "shapes[0] AS a", "shapes[1] AS b", "loc", "scale", "nll"
    )


def burr_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Burr type III distribution, with c * d at least 1, to each shop's variable costs."""
    fits_df = _fit_per_shop(spark, data_dir, ["var_cost"], "burr")
    return fits_df.selectExpr(
        SHOP, "n", "shapes[0] AS c", "shapes[1] AS d", "loc", "scale", "nll"
    )


def fitted_distribution_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    draws: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample synthetic promotion prices and fixed costs from Pearson type III fits pooled across all shops."""
    fits_df = _planned_samples(spark, data_dir, _PEARSON3_VARIABLES, [VARIABLE]).fit(
        ["pearson3"]
    )
    return sample_from_fits(fits_df, [VARIABLE], draws, seed).selectExpr(
        VARIABLE, "draw", "n", *_PEARSON3_MOMENTS, "value"
    )


def fitted_density_curve(
    spark: SparkSession, data_dir: str, *, points: int = SAMPLE_SIZE
) -> DataFrame:
    """Evaluate the Pearson type III densities of promotion prices and fixed costs from the 1st to 99th percentile."""
    fits_df = _planned_samples(spark, data_dir, _PEARSON3_VARIABLES, [VARIABLE]).fit(
        ["pearson3"]
    )
    curves_df = compute_density_curves(fits_df, ["pearson3"], points)
    return curves_df.selectExpr(
        VARIABLE, "point", "n", *_PEARSON3_MOMENTS, "x", "density"
    )


def _write_samples_and_curves(
    fits_df: DataFrame, path: str, draws: int, seed: int
) -> DataFrame:
    """Write a synthetic sample and a density curve for each fit, and return one row of summary statistics per fit."""
    families = [row.family for row in fits_df.select("family").distinct().collect()]
    sample_df = sample_from_fits(fits_df, [VARIABLE], draws, seed).select(
        *_POOLED_FIT_KEYS, "draw", "value"
    )
    curves_df = compute_density_curves(fits_df, families, draws).select(
        *_POOLED_FIT_KEYS, "point", "x", "density"
    )
    moment_aggs = [
        F.avg("value").alias("sample_mean"),
        F.stddev("value").alias("sample_sd"),
    ]
    quantile_aggs = [F.min("x").alias("quantile_01"), F.max("x").alias("quantile_99")]
    sample_stats_df = (
        store_new(sample_df, f"{path}/sample")
        .groupBy(*_POOLED_FIT_KEYS)
        .agg(*moment_aggs)
    )
    return sample_stats_df.join(
        store_new(curves_df, f"{path}/curve")
        .groupBy(*_POOLED_FIT_KEYS)
        .agg(*quantile_aggs),
        _POOLED_FIT_KEYS,
    )


def best_fit_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    families: Sequence[str] = tuple(FAMILIES),
    prefer: Mapping[str, str] | None = None,
    draws: int = SAMPLE_SIZE,
    bins: int = HISTOGRAM_BINS,
    seed: int = SAMPLE_SEED,
    path: str | None = None,
) -> DataFrame:
    """Fit each distribution family to planned price, quantity, variable cost and fixed cost, and rank the fits.

    Fits are ranked by likelihood and by RSS against the histogram. Each variable's ``chosen`` fit is the
    one with the highest likelihood, unless overridden by ``prefer``. Its synthetic ``sample`` and
    density ``curve`` are written under ``path`` and summarised in the last four columns.
    """
    samples = _planned_samples(spark, data_dir, list(_PLAN_VARIABLES), [VARIABLE])
    fits_df = samples.fit(families)
    is_chosen = F.col("nll_position") == 1
    for variable, family in (prefer or {}).items():
        is_chosen = F.when(
            F.col(VARIABLE) == variable, F.col("family") == family
        ).otherwise(is_chosen)
    ranking_df = checkpoint(
        samples.with_nll(fits_df, families)
        .join(
            samples.with_rss(fits_df, families, bins).select(*_POOLED_FIT_KEYS, "rss"),
            _POOLED_FIT_KEYS,
        )
        .withColumns(
            {
                f"{metric}_position": rank_within([VARIABLE], metric, "family")
                for metric in ("nll", "rss")
            }
        )
        .withColumn("chosen", is_chosen)
    )
    summary_df = _write_samples_and_curves(
        ranking_df.where("chosen"),
        path or new_scratch_path(spark, "best_fits"),
        draws,
        seed,
    )
    output_cols = [
        "n",
        "loc",
        "scale",
        "shapes",
        "nll",
        "nll_position",
        "rss",
        "rss_position",
        "chosen",
    ]
    return ranking_df.select(*_POOLED_FIT_KEYS, *output_cols).join(
        summary_df, _POOLED_FIT_KEYS, "left"
    )
