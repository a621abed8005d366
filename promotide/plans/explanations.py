"""Explainability jobs for the promotion model: feature importance, feature effects and TV advertising uplift.

Each job loads the given model ``version`` from ``store_path``, defaulting to the latest, or fits a model if none is
stored. Versions trained on the test plans are rejected to prevent data leakage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.domain import (
    DEFAULT_BACKTEST,
    LINE,
    LINE_SCHEMA,
    PROMOTION_NUMBERS,
    SHOP,
    TRAIN,
    Backtest,
)
from promotide.models import what_if
from promotide.models.forecaster import PROMOTION_MODEL, Forecaster, ModelSpec
from promotide.models.shapley import with_contributions
from promotide.models.store import ModelStore
from promotide.models.training_data import task_count
from promotide.operators.ordering import rank_within, top_n_per_group
from promotide.operators.significance import rank_sum_test, welch_test
from promotide.plans.evaluation import with_segments
from promotide.plans.experiment import Experiment, output_schema
from promotide.sources.memory import create_local_df
from promotide.sources.tables import Tables
from promotide.sources.workspace import checkpoint
from promotide.tasks import run_concurrently

SHUFFLE_SEED = 42

_IMPORTANCE_SCHEMA = "feature string, n_train bigint, importance double, position int"


def _load_or_fit_model(
    tables: Tables,
    spec: ModelSpec,
    backtest: Backtest,
    store_path: str | None,
    version: int | None,
    extra_columns: Sequence[str] = (),
) -> tuple[Forecaster, Experiment]:
    store = ModelStore(tables.spark, store_path)
    should_load = version is not None or store.versions(spec.name)
    model = (
        store.load_for_test(spec.name, backtest.first_test_plan, version)
        if should_load
        else None
    )
    experiment = Experiment(
        tables,
        model.spec if model else spec,
        backtest,
        store.path,
        extra_columns=extra_columns,
    )
    experiment.require(TRAIN)
    return model or experiment.fit(), experiment


@output_schema(
    f"{LINE_SCHEMA}, target double, prediction_tv double, prediction_no_tv double, uplift double"
)
def tv_ablation(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ModelSpec = PROMOTION_MODEL,
    backtest: Backtest = DEFAULT_BACKTEST,
    store_path: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Estimate TV uplift by scoring the advertised HHZ test lines with the TV flag on and off.

    The run stores the mean and dispersion of both forecasts, and one-sided Welch and Mann-Whitney test results.
    """
    filter_columns = ["tv_fg", "promotion_medium_type"]
    model, experiment = _load_or_fit_model(
        Tables(spark, data_dir), spec, backtest, store_path, version, filter_columns
    )
    advertised_df = experiment.test.where(
        f"tv_fg = 1 AND promotion_medium_type = {PROMOTION_NUMBERS['HHZ']}"
    )
    no_tv_df = model.with_prediction(advertised_df, "prediction_tv").withColumn(
        "tv_fg", F.lit(0)
    )
    prediction_columns = ["prediction_tv", "prediction_no_tv"]
    scored_df = checkpoint(
        model.with_prediction(no_tv_df, "prediction_no_tv").select(
            *LINE, "target", *prediction_columns
        )
    )
    run_concurrently(
        spark,
        [
            lambda: experiment.report(
                "tv_welch_test", welch_test(scored_df, [], *prediction_columns)
            ),
            lambda: experiment.report(
                "tv_rank_test", rank_sum_test(scored_df, [], *prediction_columns)
            ),
        ],
    )
    return scored_df.withColumn("uplift", F.expr("prediction_tv - prediction_no_tv"))


@output_schema(_IMPORTANCE_SCHEMA)
def feature_model_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ModelSpec = PROMOTION_MODEL,
    backtest: Backtest = DEFAULT_BACKTEST,
    store_path: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Compute each feature's importance as its percentage of the squared change in model output across tree splits."""
    model, experiment = _load_or_fit_model(
        Tables(spark, data_dir), spec, backtest, store_path, version
    )
    importances = zip(
        model.spec.inputs.names,
        100 * model.point_model.trees.featureImportances.toArray(),
        strict=True,
    )
    rows = [
        {
            "feature": name,
            "n_train": experiment.n_train,
            "importance": importance,
            "position": rank,
        }
        for rank, (name, importance) in enumerate(
            sorted(importances, key=lambda pair: (-pair[1], pair[0])), start=1
        )
    ]
    return create_local_df(spark, rows, _IMPORTANCE_SCHEMA)


@output_schema(
    "wshop_cd string, feature string, n_test bigint, base_loss double, loss_change double, position int"
)
def feature_loss_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = SHUFFLE_SEED,
    spec: ModelSpec = PROMOTION_MODEL,
    backtest: Backtest = DEFAULT_BACKTEST,
    store_path: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Rank features per shop by permutation importance: the increase in test loss when a feature is permuted."""
    model, experiment = _load_or_fit_model(
        Tables(spark, data_dir), spec, backtest, store_path, version
    )
    importance_df = what_if.permutation_importance(model, experiment.test, seed)
    return importance_df.withColumn(
        "position", rank_within([SHOP], F.desc("loss_change"), "feature")
    )


@output_schema(
    "wshop_cd string, position int, feature_a string, feature_b string, n_test bigint, strength double"
)
def feature_interactions(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 20,
    weakest_first: bool = False,
    seed: int = SHUFFLE_SEED,
    spec: ModelSpec = PROMOTION_MODEL,
    backtest: Backtest = DEFAULT_BACKTEST,
    store_path: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Return the strongest or weakest pairwise feature interactions in the model's test forecasts, per shop."""
    model, experiment = _load_or_fit_model(
        Tables(spark, data_dir), spec, backtest, store_path, version
    )
    interactions_df = what_if.interaction_strength(model, experiment.test, seed)
    sort_order = F.asc("strength") if weakest_first else F.desc("strength")
    return top_n_per_group(
        interactions_df, [SHOP], [sort_order, "feature_a", "feature_b"], count
    )


@output_schema(
    f"{LINE_SCHEMA}, feature string, log_prediction double, base_value double, contribution double"
)
def forecast_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ModelSpec = PROMOTION_MODEL,
    backtest: Backtest = DEFAULT_BACKTEST,
    store_path: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Decompose each test forecast into the mean training forecast plus one Shapley value per feature.

    The run stores the mean absolute contribution by shop, segment and feature.
    """
    model, experiment = _load_or_fit_model(
        Tables(spark, data_dir), spec, backtest, store_path, version
    )
    feature_names = model.spec.inputs.names
    scoring_model = model.for_rescoring(spark)
    train_df = experiment.train.repartition(task_count(spark, experiment.n_train))
    test_df = experiment.test.repartition(
        task_count(spark, experiment.n_test * model.spec.learner.depth)
    )
    base_value, attributions_df = run_concurrently(
        spark,
        [
            lambda: scoring_model.with_output(train_df).agg(F.avg("output")).first()[0],
            lambda: with_contributions(model, test_df, train_df),
        ],
    )
    attributions_df = checkpoint(
        scoring_model.with_output(attributions_df, "log_prediction")
    )
    contributions_expr = F.explode(
        F.map_from_arrays(F.lit(feature_names), "contributions")
    ).alias("feature", "contribution")
    summary_df = (
        with_segments(attributions_df)
        .select(SHOP, "segment", contributions_expr)
        .groupBy(SHOP, "segment", "feature")
        .agg(
            F.count("*").alias("n"),
            F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
        )
    )
    experiment.report("attributions", summary_df)
    return attributions_df.select(
        *LINE,
        "log_prediction",
        F.lit(base_value).alias("base_value"),
        contributions_expr,
    )


@output_schema(
    """bin int, n bigint, min_x double, mean_x double, max_x double, mean_target double,
    mean_prediction double, varied_prediction double"""
)
def sales_feature_response(
    spark: SparkSession,
    data_dir: str,
    *,
    feature: str = "decay_50_wt_avg_sum_sales",
    bins: int = 10,
    spec: ModelSpec = PROMOTION_MODEL,
    backtest: Backtest = DEFAULT_BACKTEST,
    store_path: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Report training sales, forecasts and what-if forecasts for each bin of the main sales feature."""
    model, experiment = _load_or_fit_model(
        Tables(spark, data_dir), spec, backtest, store_path, version
    )
    return what_if.response_by_bin(model, experiment.train, feature, bins)
