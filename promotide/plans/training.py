"""Train the sales models and save them to a model store. A new version is served only if ``release`` is set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.domain import (
    DEFAULT_BACKTEST,
    LINE_SCHEMA,
    SHOP,
    TEST,
    TRAIN,
    WIDTH_THRESHOLDS,
    Backtest,
)
from promotide.models.forecaster import (
    AFTER_PROMOTION_MODEL,
    PROMOTION_MODEL,
    Forecaster,
    ModelSpec,
)
from promotide.models.inputs import Encoder
from promotide.operators import intervals
from promotide.operators.errors import relative_error
from promotide.operators.intervals import WidthCuts, forecast_schema
from promotide.operators.profile import column_profile, numeric_columns
from promotide.plans.evaluation import labelled_rows, predictor_errors
from promotide.plans.experiment import Experiment, errors_by_shop, output_schema
from promotide.plans.monitoring import bias_densities
from promotide.sources.tables import Tables
from promotide.sources.workspace import checkpoint
from promotide.tasks import run_concurrently


def _fit_with_profile(experiment: Experiment) -> Forecaster:
    """Fit the point and uncertainty models while concurrently saving a profile of the training inputs."""
    inputs = experiment.train.select(*experiment.spec.inputs.names)
    model, _ = run_concurrently(
        experiment.spark,
        [
            lambda: experiment.fit(uncertainty=True),
            lambda: experiment.report(
                "input_profile", column_profile(inputs, numeric_columns(inputs))
            ),
        ],
    )
    return model


def _train_and_test(
    tables: Tables,
    spec: ModelSpec,
    backtest: Backtest,
    store_path: str | None,
    release: bool,
) -> DataFrame:
    """Fit and save a model with all its reports; return the rows with ``prediction`` and interval columns.

    No report needs intervals for the training rows, so they are computed only if the caller selects them.
    """
    experiment = Experiment(tables, spec, backtest, store_path, baselines=True)
    model = _fit_with_profile(experiment)
    scored = checkpoint(model.with_prediction(experiment.rows))
    scored_test = checkpoint(model.with_interval(scored.where(F.col("split") == TEST)))

    def record_run() -> None:
        experiment.record(
            model,
            predictor_errors(
                scored.withColumnRenamed("prediction", "model"), ["model"]
            ),
            release,
        )

    def report_intervals() -> None:
        scores = intervals.distribution_scores(scored_test, [SHOP]).drop("n")
        experiment.report(
            "intervals",
            intervals.interval_quality(scored_test, [SHOP]).join(scores, SHOP, "left"),
        )

    def report_bias() -> None:
        errors = {
            "model_bias": relative_error("prediction"),
            "baseline_bias": relative_error("baseline"),
        }
        experiment.report(
            "bias_density", bias_densities(scored_test.withColumns(errors))
        )

    run_concurrently(tables.spark, [record_run, report_intervals, report_bias])
    return model.with_interval(scored.where(F.col("split") == TRAIN)).unionByName(
        scored_test
    )


@output_schema(f"{LINE_SCHEMA}, split string, target double, prediction double")
def promo_model_train(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ModelSpec = PROMOTION_MODEL,
    backtest: Backtest = DEFAULT_BACKTEST,
    store_path: str | None = None,
    release: bool = False,
) -> DataFrame:
    """Train the promotion sales model on all shops, test it on later plans, and save it with its reports.

    The run includes an input profile, model and baseline errors by shop and segment,
    prediction interval quality metrics and relative error densities.
    """
    return _train_and_test(Tables(spark, data_dir), spec, backtest, store_path, release)


@output_schema(f"{LINE_SCHEMA}, split string, target double, {forecast_schema('nl')}")
def after_promo_model_train(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ModelSpec = AFTER_PROMOTION_MODEL,
    backtest: Backtest = DEFAULT_BACKTEST,
    cuts: WidthCuts = WIDTH_THRESHOLDS,
    store_path: str | None = None,
    release: bool = False,
) -> DataFrame:
    """Train, test and save the weekly after-promotion sales model, and return its forecasts with intervals."""
    scored = _train_and_test(
        Tables(spark, data_dir), spec, backtest, store_path, release
    )
    return scored.select(
        "*", *intervals.forecast_columns("nl", F.col("prediction"), cuts)
    )


@output_schema(f"{LINE_SCHEMA}, target double, prediction double")
def final_model_on_all_data(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ModelSpec = PROMOTION_MODEL,
    backtest: Backtest = DEFAULT_BACKTEST,
    store_path: str | None = None,
    release: bool = False,
) -> DataFrame:
    """Refit a model for release on the training and test plans of all shops, with no holdout set."""
    experiment = Experiment(
        Tables(spark, data_dir), spec, backtest.without_test(), store_path
    )
    model = _fit_with_profile(experiment).with_provenance(fitted_on_all_data=True)
    scored = checkpoint(model.with_prediction(experiment.rows))
    experiment.record(model, errors_by_shop(scored), release)
    return scored


@output_schema(
    f"{LINE_SCHEMA}, target double, log_mean double, knowledge_var double, data_var double, total_sd double"
)
def uncertainty_model(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ModelSpec = PROMOTION_MODEL,
    backtest: Backtest = DEFAULT_BACKTEST,
) -> DataFrame:
    """Fit an ensemble and estimate knowledge (epistemic) and data (aleatoric) variance of log sales per test line."""
    experiment = Experiment(Tables(spark, data_dir), spec, backtest)
    encoder = Encoder.fit(experiment.train, spec.inputs)
    ensemble = spec.uncertainty.fit(experiment.train, encoder, F.log("target"))
    moments = intervals.with_ensemble_moments(
        ensemble.with_members(experiment.test, encoder)
    )
    return moments.withColumns(
        {"log_mean": F.col("output_mean"), "total_sd": F.sqrt("total_var")}
    )
