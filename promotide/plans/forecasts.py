"""Forecasts from stored models.

Planner requests are always served by a model's released version. Bulk scoring of past plans accepts any version
that was not trained on them. A job without a ``store_path`` first trains, saves and releases its own models.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.domain import (
    UPCOMING_PLAN,
    DEFAULT_BACKTEST,
    LINE_SCHEMA,
    PLAN,
    PROMOTION_NUMBERS,
    WIDTH_THRESHOLDS,
    Backtest,
)
from promotide.models.forecaster import (
    AFTER_PROMOTION_MODEL,
    PROMOTION_MODEL,
    Forecaster,
    ModelSpec,
)
from promotide.models.store import ModelStore
from promotide.models.training_data import task_count
from promotide.operators.intervals import WidthCuts, forecast_schema
from promotide.plans.evaluation import labelled_rows, training_set
from promotide.plans.experiment import Experiment, output_schema
from promotide.plans.features import open_predict_set, planned_features
from promotide.plans.requests import as_model_inputs, request_features
from promotide.sources.tables import Tables
from promotide.sources.workspace import checkpoint
from promotide.tasks import run_concurrently

# Default sell-off horizon, in weeks, for items that have no planned horizon yet.
ASSUMED_HORIZON = 52

_REQUEST_SCHEMA = (
    "request_id bigint, wshop_cd string, item_ian bigint, range_plan_cd_predict int"
)


def _open_store(
    tables: Tables, spec: ModelSpec, backtest: Backtest, store_path: str | None
) -> ModelStore:
    store = ModelStore(tables.spark, store_path)
    if store_path is None:
        store.release(
            spec.name,
            store.save(Experiment(tables, spec, backtest).fit(uncertainty=True)),
        )
    return store


def _load_released_model(
    tables: Tables, spec: ModelSpec, backtest: Backtest, store_path: str | None
) -> Forecaster:
    return _open_store(tables, spec, backtest, store_path).load_released(spec.name)


def _load_released_models(
    tables: Tables,
    specs: Sequence[ModelSpec],
    backtest: Backtest,
    store_path: str | None,
) -> list[Forecaster]:
    """Load several released models. If they need training first, build the training set once and reuse it."""
    spark = tables.spark
    if store_path is not None:
        return run_concurrently(
            spark,
            [
                partial(_load_released_model, tables, spec, backtest, store_path)
                for spec in specs
            ],
        )
    kinds = list(dict.fromkeys(spec.kind for spec in specs))
    feature_cols = [name for spec in specs for name in spec.inputs.names]
    train_df = checkpoint(
        labelled_rows(tables, kinds, backtest, feature_cols).where(
            F.col(PLAN) < backtest.first_test_plan
        )
    )

    def train_and_release(spec: ModelSpec) -> Forecaster:
        store = ModelStore(spark)
        kind_train_df = train_df.where(F.col("kind") == spec.kind.name)
        store.release(
            spec.name, store.save(Forecaster.fit(kind_train_df, spec, uncertainty=True))
        )
        return store.load_released(spec.name)

    return run_concurrently(spark, [partial(train_and_release, spec) for spec in specs])


@output_schema(f"{LINE_SCHEMA}, target double, {forecast_schema('wt')}")
def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ModelSpec = PROMOTION_MODEL,
    backtest: Backtest = DEFAULT_BACKTEST,
    cuts: WidthCuts = WIDTH_THRESHOLDS,
    store_path: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Score the test lines with a stored promotion model: point forecast, interval and uncertainty class."""
    store = _open_store(Tables(spark, data_dir), spec, backtest, store_path)
    model = store.load_for_test(spec.name, backtest.first_test_plan, version)
    df = labelled_rows(
        Tables(spark, data_dir, backtest.shops),
        [spec.kind],
        backtest,
        model.spec.inputs.names,
    )
    return model.forecast(df.where(F.col(PLAN) >= backtest.first_test_plan), cuts)


@output_schema(f"{LINE_SCHEMA}, target double, {forecast_schema('nl')}")
def after_promo_bulk_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ModelSpec = AFTER_PROMOTION_MODEL,
    backtest: Backtest = DEFAULT_BACKTEST,
    cuts: WidthCuts = WIDTH_THRESHOLDS,
    store_path: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Score all shops' lines from the first test plan onward with a stored after-promotion model."""
    tables = Tables(spark, data_dir)
    model = _open_store(tables, spec, backtest, store_path).load_for_test(
        spec.name, backtest.first_test_plan, version
    )
    df = training_set(tables, backtest, model.spec.inputs.names).where(
        F.col(PLAN) >= backtest.first_test_plan
    )
    return model.forecast(df.withColumn("target", F.col(model.spec.kind.target)), cuts)


def forecast_requests(
    model: Forecaster, features: DataFrame, cuts: WidthCuts = WIDTH_THRESHOLDS
) -> DataFrame:
    """Add forecasts from a promotion or after-promotion model to request features."""
    return model.forecast(as_model_inputs(features), cuts)


@output_schema(f"{_REQUEST_SCHEMA}, {forecast_schema('wt')}")
def request_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: str | None = None,
    base_set_path: str | None = None,
    spec: ModelSpec = PROMOTION_MODEL,
    backtest: Backtest = DEFAULT_BACKTEST,
    cuts: WidthCuts = WIDTH_THRESHOLDS,
    store_path: str | None = None,
) -> DataFrame:
    """Score planner requests using the stored base set and the released promotion model."""
    load_model = partial(
        _load_released_model, Tables(spark, data_dir), spec, backtest, store_path
    )
    build_features = partial(
        request_features, spark, data_dir, shop=shop, base_set_path=base_set_path
    )
    return forecast_requests(
        *run_concurrently(spark, [load_model, build_features]), cuts
    )


@output_schema(
    f"{_REQUEST_SCHEMA}, avg_weekly_sales_nl double, {forecast_schema('nl')}"
)
def after_promo_request_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: str | None = None,
    base_set_path: str | None = None,
    spec: ModelSpec = AFTER_PROMOTION_MODEL,
    backtest: Backtest = DEFAULT_BACKTEST,
    cuts: WidthCuts = WIDTH_THRESHOLDS,
    store_path: str | None = None,
) -> DataFrame:
    """Forecast weekly sales for planner requests using the stored base set and the released after-promotion model."""
    load_model = partial(
        _load_released_model, Tables(spark, data_dir), spec, backtest, store_path
    )
    build_features = partial(
        request_features, spark, data_dir, shop=shop, base_set_path=base_set_path
    )
    return forecast_requests(
        *run_concurrently(spark, [load_model, build_features]), cuts
    )


@output_schema(
    f"""stage int, request_id bigint, served_version int, latest_version int, n_fit bigint, last_fit_plan int,
    {forecast_schema("wt")}"""
)
def released_model_serving(
    spark: SparkSession,
    data_dir: str,
    *,
    base_set_path: str | None = None,
    spec: ModelSpec = PROMOTION_MODEL,
    backtest: Backtest = DEFAULT_BACKTEST,
    cuts: WidthCuts = WIDTH_THRESHOLDS,
    store_path: str | None = None,
) -> DataFrame:
    """Roll out the promotion model in three stages and return the forecasts served to planners after each.

    Stage 1 releases the backtested model, stage 2 only saves the model trained on all data, and stage 3 releases it.
    """
    tables = Tables(spark, data_dir)
    store = ModelStore(spark, store_path)

    def fit_versions() -> list[Forecaster]:
        full_df = Experiment(tables, spec, backtest.without_test()).train
        train_df = full_df.where(F.col(PLAN) < backtest.first_test_plan)
        return run_concurrently(
            spark,
            [
                partial(Forecaster.fit, df, spec, uncertainty=True)
                for df in (train_df, full_df)
            ],
        )

    (backtest_model, final_model), features = run_concurrently(
        spark,
        [
            fit_versions,
            lambda: checkpoint(
                request_features(spark, data_dir, base_set_path=base_set_path)
            ),
        ],
    )

    def serve(stage: int) -> DataFrame:
        version = store.released_version(spec.name)
        model = store.load(spec.name, version)
        metadata_cols = {
            "stage": F.lit(stage),
            "served_version": F.lit(version),
            "latest_version": F.lit(store.versions(spec.name)[-1]),
            "n_fit": F.lit(model.provenance.n_fit).cast("long"),
            "last_fit_plan": F.lit(model.provenance.last_fit_plan),
        }
        return forecast_requests(model, features, cuts).withColumns(metadata_cols)

    store.release(spec.name, store.save(backtest_model))
    stage_forecasts = [serve(1)]
    final_version = store.save(final_model.with_provenance(fitted_on_all_data=True))
    stage_forecasts.append(serve(2))
    store.release(spec.name, final_version)
    return reduce(DataFrame.unionByName, [*stage_forecasts, serve(3)])


@output_schema(
    f"""{LINE_SCHEMA}, promotion_medium_type int, tv_fg int, wt_avg_based_on int, nl_avg_based_on int,
    wt_avg_sum_sales double, nl_avg_weekly_sales double, wt_diff_in_sales_price double,
    {forecast_schema("wt")}, {forecast_schema("nl")}"""
)
def coming_plan_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_plan: int = UPCOMING_PLAN,
    last_plan: int | None = None,
    shop: str | None = None,
    promo_spec: ModelSpec = PROMOTION_MODEL,
    after_promo_spec: ModelSpec = AFTER_PROMOTION_MODEL,
    backtest: Backtest = DEFAULT_BACKTEST,
    promo_cuts: WidthCuts = WIDTH_THRESHOLDS,
    after_promo_cuts: WidthCuts = WIDTH_THRESHOLDS,
    store_path: str | None = None,
) -> DataFrame:
    """Forecast promotion and weekly after-promotion sales for every planned line, with both released models."""
    promo_model, after_promo_model = _load_released_models(
        Tables(spark, data_dir), [promo_spec, after_promo_spec], backtest, store_path
    )
    features = planned_features(Tables(spark, data_dir, shop), first_plan, last_plan)
    return after_promo_model.forecast(
        promo_model.forecast(features, promo_cuts), after_promo_cuts
    )


@output_schema(
    f"""{LINE_SCHEMA}, mdm_item_sid bigint, promotion_medium_type int, tv_fg int, wt_avg_based_on int,
    wt_avg_sum_sales double, avg_wt_price double, {forecast_schema("wt")}"""
)
def promo_scenario_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    plan: int = UPCOMING_PLAN,
    shop: str | None = None,
    sell_off_horizon: int = ASSUMED_HORIZON,
    predict_set_path: str | None = None,
    spec: ModelSpec = PROMOTION_MODEL,
    backtest: Backtest = DEFAULT_BACKTEST,
    cuts: WidthCuts = WIDTH_THRESHOLDS,
    store_path: str | None = None,
) -> DataFrame:
    """Score each orderable item in a plan for every promotion type, with and without TV, at its historical price."""
    model, predict_set = run_concurrently(
        spark,
        [
            partial(
                _load_released_model,
                Tables(spark, data_dir),
                spec,
                backtest,
                store_path,
            ),
            partial(
                open_predict_set, Tables(spark, data_dir, shop), plan, predict_set_path
            ),
        ],
    )
    # Repartition to avoid skew: the set is partitioned by shop, so a few tasks would score the entire largest shop.
    scenarios = (
        predict_set.repartition(task_count(spark, predict_set.count()))
        .withColumn("sell_off_horizon", F.lit(sell_off_horizon))
        .withColumn("wt_diff_in_sales_price", F.expr("avg_wt_price - avg_wt_price"))
        .withColumn(
            "promotion_medium_type", F.explode(F.lit(list(PROMOTION_NUMBERS.values())))
        )
        .withColumn("tv_fg", F.explode(F.lit([0, 1])))
    )
    return model.forecast(scenarios, cuts)
