"""Monitoring of logged forecast uncertainty: prediction intervals, uncertainty classes and calibration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.domain import CONFIDENCE, LINE, PLAN, SHOP, WIDTH_THRESHOLDS
from promotide.operators import intervals
from promotide.operators.errors import share_within
from promotide.operators.intervals import WidthCuts
from promotide.operators.quantiles import estimated_quantiles
from promotide.plans.monitoring import MODEL
from promotide.sources.lookups import actual_sales
from promotide.sources.schemas import DEDUP_KEYS
from promotide.sources.sinks import store_partitioned
from promotide.sources.tables import Tables
from promotide.sources.workspace import checkpoint, new_scratch_path

_FORECAST_KEYS = DEDUP_KEYS["model_outputs"]


def logged_intervals(outputs: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Return one row per logged forecast with its moments and interval. Supports batch and streaming input."""
    # Reduce the ensemble member arrays to moments before deduplicating, so the arrays are never shuffled.
    moments = intervals.with_ensemble_moments(outputs).dropDuplicates(_FORECAST_KEYS)
    return intervals.with_interval(moments, confidence)


def _planned_intervals(tables: Tables, confidence: float = CONFIDENCE) -> DataFrame:
    return logged_intervals(
        tables.read("model_outputs").where("scenario = 'planned'"), confidence
    )


def _intervals_with_actuals(
    tables: Tables, confidence: float = CONFIDENCE
) -> DataFrame:
    return _planned_intervals(tables, confidence).join(actual_sales(tables), LINE)


def ensemble_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each forecast's log-scale variance into ensemble disagreement and data noise."""
    return logged_intervals(Tables(spark, data_dir).read("model_outputs")).selectExpr(
        *_FORECAST_KEYS,
        "members",
        "output_mean AS log_mean",
        "knowledge_var",
        "data_var",
        "sqrt(total_var) AS total_sd"
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    confidence: float = CONFIDENCE,
    cuts: WidthCuts = WIDTH_THRESHOLDS
) -> DataFrame:
    """Convert logged model outputs to unit sales forecasts, each with an interval and a good, ok or bad class."""
    forecasts = logged_intervals(
        Tables(spark, data_dir).read("model_outputs"), confidence
    )
    return forecasts.select(
        *_FORECAST_KEYS, *intervals.forecast_columns("wt", F.exp("log_point"), cuts)
    )


def interval_report(
    spark: SparkSession,
    data_dir: str,
    *,
    confidence: float = CONFIDENCE,
    path: str | None = None
) -> DataFrame:
    """Compute and save interval coverage, sharpness and width quantiles per model and shop."""
    with_actuals = _intervals_with_actuals(Tables(spark, data_dir), confidence).where(
        "width IS NOT NULL"
    )
    report_input = checkpoint(
        with_actuals.select(
            MODEL, SHOP, "target", "sales_mean", "lower", "upper", "width"
        )
    )
    report = intervals.interval_quality(report_input, [MODEL, SHOP])
    return store_partitioned(report, path or new_scratch_path(spark, "interval_report"))


def probabilistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model's full predictive distributions against actual sales, per shop."""
    return intervals.distribution_scores(
        _intervals_with_actuals(Tables(spark, data_dir)), [MODEL, SHOP]
    )


def forecast_draw_scores(
    spark: SparkSession, data_dir: str, *, draws: int = 1000, seed: int = 42
) -> DataFrame:
    """Sample sales for each forecast and return the samples' mean, standard deviation and normal fit scores."""
    scored = intervals.with_draw_scores(
        _planned_intervals(Tables(spark, data_dir)), draws, seed
    )
    return scored.select(MODEL, *LINE, "draw_mean", "draw_sd", "self_nll", "self_crps")


def uncertainty_class_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    confidence: float = CONFIDENCE,
    cuts: WidthCuts = WIDTH_THRESHOLDS
) -> DataFrame:
    """Report MAE and interval coverage per model, plan and uncertainty class to check the classes' calibration."""
    keys = [MODEL, PLAN, "wt_uncertainty_class"]
    return (
        _intervals_with_actuals(Tables(spark, data_dir), confidence)
        .where("width IS NOT NULL AND log_point IS NOT NULL")
        .select(
            MODEL,
            PLAN,
            "target",
            *intervals.forecast_columns("wt", F.exp("log_point"), cuts)
        )
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(target < wt_lower_bound) AS n_below"),
            F.expr("count_if(target > wt_upper_bound) AS n_above"),
            F.expr("avg(wt_confidence_interval) AS mean_width"),
            F.expr("avg(abs(wt_point_prediction - target)) AS mae"),
        )
        .withColumns(
            {
                "share": share_within("n", [MODEL, PLAN]),
                "coverage": F.expr("100 * (n - n_below - n_above) / n"),
            }
        )
        .select(
            *keys, "n", "share", "n_below", "n_above", "coverage", "mean_width", "mae"
        )
    )


def approx_width_cut_points(
    spark: SparkSession, data_dir: str, *, confidence: float = CONFIDENCE
) -> DataFrame:
    """Estimate the interval width thresholds that split each model's forecasts into three roughly equal classes."""
    quantiles = dict(
        zip(("good_below", "ok_below"), intervals.CLASS_SHARES, strict=True)
    )
    return (
        _planned_intervals(Tables(spark, data_dir), confidence)
        .where("width IS NOT NULL")
        .groupBy(MODEL)
        .agg(F.count("*").alias("n"), *estimated_quantiles("width", quantiles))
    )
