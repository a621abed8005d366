"""Monitoring of logged point forecasts: error metrics, forecast value added and significance tests for TV uplift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.domain import (
    ALL_SHOPS,
    DEFAULT_BACKTEST,
    FORECAST_SHOPS,
    ITEM,
    LINE,
    PLAN,
    SHOP,
    Backtest,
)
from promotide.operators.density import kernel_density
from promotide.operators.errors import ERROR_METRICS, error_report, relative_error
from promotide.operators.ordering import top_n_per_group
from promotide.operators.significance import rank_sum_test, welch_test
from promotide.plans.baselines import promo_baseline
from promotide.sources.lookups import actual_sales
from promotide.sources.tables import Shops, Tables
from promotide.sources.workspace import checkpoint

MODEL = "model_name"
PRODUCTION = "production"

# The (model, scenario) of sample a and of sample b in each comparison.
_COMPARISONS = {
    "production_tv": ((PRODUCTION, "planned"), (PRODUCTION, "no_tv")),
    "candidate_tv": (("candidate", "planned"), ("candidate", "no_tv")),
    "production_candidate": ((PRODUCTION, "planned"), ("candidate", "planned")),
}


def _forecasts_with_actuals(tables: Tables) -> DataFrame:
    """Join each model's ``prediction`` for the planned scenario, in units, to actual sales."""
    return (
        tables.read_once(
            "model_outputs", F.expr("scenario = 'planned' AND log_point IS NOT NULL")
        )
        .join(actual_sales(tables), LINE)
        .selectExpr(MODEL, *LINE, "target", "exp(log_point) AS prediction")
    )


def _compare_with_baseline(tables: Tables, model: str) -> DataFrame:
    baselines = promo_baseline(tables.spark, tables.data_dir, shops=tables.shops)
    return (
        _forecasts_with_actuals(tables)
        .where(F.col(MODEL) == model)
        .join(baselines, LINE, "left")
        .selectExpr(*LINE, "target", "prediction", "baseline_wt AS baseline")
    )


def model_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per logged model and shop, for all lines and those with and without predecessors."""
    tables = Tables(spark, data_dir)
    lines_with_predecessor = (
        tables.read("item_stats")
        .where("basis = 'pred' AND wt_avg_sum_sales IS NOT NULL")
        .select(*LINE, "basis")
    )
    segmented_forecasts = (
        _forecasts_with_actuals(tables)
        .join(lines_with_predecessor, LINE, "left")
        .selectExpr(
            "*",
            "explode(array('all', if(basis IS NULL, 'no_predecessor', 'predecessor'))) AS segment",
        )
    )
    group_cols = [MODEL, SHOP, "segment"]
    return error_report(segmented_forecasts, group_cols).select(
        *group_cols, "n", *ERROR_METRICS
    )


def worst_forecasts(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Return the ``count`` lines with the largest absolute forecast error per model and shop."""
    errors = _forecasts_with_actuals(Tables(spark, data_dir)).selectExpr(
        "*", "prediction - target AS error"
    )
    top_errors = top_n_per_group(
        errors, [MODEL, SHOP], [F.abs("error").desc(), ITEM, PLAN], count
    )
    return top_errors.select(
        MODEL, SHOP, "position", ITEM, PLAN, "target", "prediction", "error"
    )


def relative_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = PRODUCTION,
    shops: Shops = FORECAST_SHOPS,
) -> DataFrame:
    """Compute the signed relative errors of a model and the rule-based baseline for each forecast line."""
    return _compare_with_baseline(Tables(spark, data_dir, shops), model).withColumns(
        {
            "model_bias": relative_error("prediction"),
            "baseline_bias": relative_error("baseline"),
        }
    )


def bias_densities(errors: DataFrame, points: int = 500) -> DataFrame:
    """Estimate kernel densities of ``model_bias`` and ``baseline_bias`` per shop. Scans ``errors`` twice."""
    series = errors.unpivot(SHOP, ["model_bias", "baseline_bias"], "series", "bias")
    return kernel_density(series, [SHOP, "series"], "bias", points)


def relative_error_density(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = PRODUCTION,
    shops: Shops = FORECAST_SHOPS,
    points: int = 500,
) -> DataFrame:
    """Estimate kernel densities of the model's and the baseline's relative errors, to show bias and tails."""
    errors = relative_errors(spark, data_dir, model=model, shops=shops)
    return bias_densities(
        checkpoint(errors.select(SHOP, "model_bias", "baseline_bias")), points
    )


def forecast_value_added(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = PRODUCTION,
    shops: Shops = FORECAST_SHOPS,
) -> DataFrame:
    """Compare model, rule-based baseline and manager errors per shop and plan, on lines with all three forecasts."""
    tables = Tables(spark, data_dir, shops)
    return (
        _compare_with_baseline(tables, model)
        .where("baseline IS NOT NULL")
        .join(tables.read_once("plan_items", F.col("promo_qty").isNotNull()), LINE)
        .selectExpr(
            SHOP,
            PLAN,
            "abs(prediction - target) AS model",
            "abs(baseline - target) AS baseline",
            "abs(promo_qty - target) AS manager",
        )
        .groupBy(SHOP, PLAN)
        .agg(
            F.count("*").alias("n"),
            *[
                F.expr(f"avg({error_col}) AS mae_{error_col}")
                for error_col in ("model", "baseline", "manager")
            ],
            *[
                F.expr(f"count_if(model < {benchmark}) AS beats_{benchmark}")
                for benchmark in ("baseline", "manager")
            ],
        )
    )


def _tv_promo_forecasts(
    spark: SparkSession, data_dir: str, backtest: Backtest
) -> DataFrame:
    """Return all logged forecasts, in units, for test lines that had an HHZ promotion with TV advertising."""
    tables = Tables(spark, data_dir, backtest.shops)
    is_test_plan = F.col(PLAN).between(
        backtest.first_test_plan, backtest.last_test_plan
    )
    tv_lines = tables.read_once(
        "plan_items", is_test_plan & F.expr("tv_fg = 1 AND sale_promo_type_cd = 'HHZ'")
    )
    return (
        tables.read_once("model_outputs", is_test_plan)
        .join(tv_lines, LINE, "left_semi")
        .selectExpr(MODEL, "scenario", *LINE, "exp(log_point) AS forecast")
    )


def _per_shop_and_pooled(pairs: DataFrame) -> DataFrame:
    complete_pairs = pairs.where("a IS NOT NULL AND b IS NOT NULL")
    return complete_pairs.withColumn(SHOP, F.explode(F.array(SHOP, F.lit(ALL_SHOPS))))


def tv_welch_test(
    spark: SparkSession, data_dir: str, *, backtest: Backtest = DEFAULT_BACKTEST
) -> DataFrame:
    """Run one-sided Welch's t-tests on the forecasts: TV > no TV, and production > candidate."""

    def forecast_expr(model: str, scenario: str) -> str:
        return f"max(forecast) FILTER (WHERE model_name = '{model}' AND scenario = '{scenario}')"

    comparisons = ", ".join(
        f"struct('{name}' AS comparison, {forecast_expr(*a)} AS a, {forecast_expr(*b)} AS b)"
        for name, (a, b) in _COMPARISONS.items()
    )
    pairs = (
        _tv_promo_forecasts(spark, data_dir, backtest)
        .groupBy(*LINE)
        .agg(F.expr(f"array({comparisons}) AS comparisons"))
        .select(SHOP, F.inline("comparisons"))
    )
    return welch_test(_per_shop_and_pooled(pairs), ["comparison", SHOP]).selectExpr(
        "comparison",
        SHOP,
        "n_a AS n",
        "mean_a",
        "sd_a",
        "mean_b",
        "sd_b",
        "t",
        "df",
        "p_value",
    )


def tv_rank_test(
    spark: SparkSession, data_dir: str, *, backtest: Backtest = DEFAULT_BACKTEST
) -> DataFrame:
    """Run a Mann-Whitney U test of whether each model's forecasts are higher with TV than without."""
    pairs = (
        _tv_promo_forecasts(spark, data_dir, backtest)
        .groupBy(MODEL, *LINE)
        .agg(
            F.expr("max(forecast) FILTER (WHERE scenario = 'planned') AS a"),
            F.expr("max(forecast) FILTER (WHERE scenario = 'no_tv') AS b"),
        )
    )
    results = rank_sum_test(_per_shop_and_pooled(pairs), [MODEL, SHOP])
    return results.selectExpr(MODEL, SHOP, "n_a AS n", "u", "z", "p_value")
