"""Comparisons of promotion model configurations: per-shop vs. pooled models, and a decay rate grid search."""

import json
from dataclasses import replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.domain import (
    AFTER_PROMOTION,
    ALL_SHOPS,
    DECAY_RATES,
    DEFAULT_BACKTEST,
    EMBEDDINGS,
    LINE_SCHEMA,
    PROMOTION,
    SHOP,
    TEST,
    TRAIN,
    Backtest,
    decayed_name,
)
from promotide.models.forecaster import COMPARISON_MODEL, Forecaster, ModelSpec
from promotide.models.inputs import Encoder, Inputs
from promotide.models.linear import compare_input_sets
from promotide.operators.errors import compare_predictors
from promotide.operators.ordering import rank_within
from promotide.plans.experiment import Experiment, output_schema
from promotide.sources.memory import create_local_df
from promotide.sources.tables import Tables
from promotide.sources.workspace import checkpoint
from promotide.tasks import run_concurrently

# For each swept feature, maps a decay rate to its column name. Every combination also includes _FIXED_INPUTS.
_DECAYED_INPUTS = {
    "sales_decay": partial(decayed_name, PROMOTION.mean_sales),
    "price_decay": PROMOTION.price_gap,
    "nl_decay": partial(decayed_name, AFTER_PROMOTION.mean_sales),
    "daily_decay": partial(decayed_name, "daily_sales"),
}
_FIXED_INPUTS = Inputs(
    categorical=(
        "promotion_medium_type",
        "brand_type_cd",
        "tv_fg",
        "wt_avg_based_on",
        "wt_avg_promo_type",
        "nl_avg_based_on",
    ),
    numeric=("sell_off_horizon", *EMBEDDINGS, "store_sales_wt"),
)
_RATES_SCHEMA = ", ".join(f"{name} int" for name in _DECAYED_INPUTS)


@output_schema(
    f"{LINE_SCHEMA}, target double, n_shop_train bigint, pooled_prediction double, shop_prediction double"
)
def shop_vs_pooled_models(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ModelSpec = COMPARISON_MODEL,
    backtest: Backtest = DEFAULT_BACKTEST,
    store_path: str | None = None,
) -> DataFrame:
    """Score each test line with the pooled model and its per-shop model, and store error metrics for both."""
    experiment = Experiment(Tables(spark, data_dir), spec, backtest, store_path)
    train_counts = {
        shop: count
        for shop, count in experiment.lines_per_shop[TRAIN].items()
        if shop in backtest.shops
    }
    shop_spec = replace(spec, inputs=spec.inputs.without(SHOP))

    def filter_by_shop(df: DataFrame, shop: str) -> DataFrame:
        return df.where(F.col(SHOP) == shop)

    def score(model: Forecaster | None, df: DataFrame, output_col: str) -> DataFrame:
        return (
            model.with_prediction(df, output_col)
            if model
            else df.withColumn(output_col, F.lit(None).cast("double"))
        )

    fit_tasks = {
        shop: partial(Forecaster.fit, filter_by_shop(experiment.train, shop), shop_spec)
        for shop in train_counts
    }
    if experiment.n_train:
        fit_tasks[ALL_SHOPS] = experiment.fit
    models = dict(
        zip(fit_tasks, run_concurrently(spark, fit_tasks.values()), strict=True)
    )
    shop_dfs = [
        score(
            models.get(shop), filter_by_shop(experiment.test, shop), "shop_prediction"
        ).withColumn("n_shop_train", F.lit(train_counts.get(shop, 0)).cast("long"))
        for shop in backtest.shops
    ]
    scored_df = checkpoint(
        score(
            models.get(ALL_SHOPS),
            reduce(DataFrame.unionByName, shop_dfs),
            "pooled_prediction",
        )
    )
    pivot_exprs = [
        F.expr(
            f"max({metric}) FILTER (WHERE predictor = '{model}_prediction') AS {model}_{metric}"
        )
        for metric in ("mae", "rmse")
        for model in ("pooled", "shop")
    ]
    metrics_df = compare_predictors(
        scored_df, [SHOP], ["pooled_prediction", "shop_prediction"]
    )
    experiment.report("shop_vs_pooled", metrics_df.groupBy(SHOP).agg(*pivot_exprs))
    return scored_df


@output_schema(
    f"{_RATES_SCHEMA}, n_train bigint, n_test bigint, test_mae double, test_rmse double, position int"
)
def decay_variant_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    backtest: Backtest = DEFAULT_BACKTEST,
    store_path: str | None = None,
) -> DataFrame:
    """Fit a linear model for every combination of four features' decay rates, and rank them by test error.

    Each combination is logged as a run with its input features and error metrics.
    """
    decayed_cols = [
        get_col_name(rate)
        for get_col_name in _DECAYED_INPUTS.values()
        for rate in DECAY_RATES
    ]
    inputs = replace(_FIXED_INPUTS, numeric=(*_FIXED_INPUTS.numeric, *decayed_cols))
    experiment = Experiment(
        Tables(spark, data_dir),
        ModelSpec("decay_sweep", PROMOTION, inputs),
        backtest,
        store_path,
    )
    experiment.require(TRAIN, TEST)

    rate_combinations = product(DECAY_RATES, repeat=len(_DECAYED_INPUTS))
    param_grid = [
        dict(zip(_DECAYED_INPUTS, rates, strict=True)) for rates in rate_combinations
    ]
    input_sets = [
        [
            *_FIXED_INPUTS.names,
            *(_DECAYED_INPUTS[name](rate) for name, rate in rates.items()),
        ]
        for rates in param_grid
    ]
    param_rows = [
        {
            **rates,
            "input_set": index,
            "params_json": json.dumps({**rates, "inputs": input_sets[index]}),
        }
        for index, rates in enumerate(param_grid)
    ]
    metrics_df = compare_input_sets(
        experiment.train,
        experiment.test,
        Encoder.fit(experiment.train, inputs),
        input_sets,
    )
    results_df = checkpoint(
        metrics_df.join(
            create_local_df(
                spark, param_rows, f"input_set int, {_RATES_SCHEMA}, params_json string"
            ),
            "input_set",
        )
    )
    runs_df = results_df.selectExpr(
        f"{experiment.run_id}L + input_set AS run_id",
        "params_json",
        "map('model.test_mae', test_mae, 'model.test_rmse', test_rmse) AS metrics",
    )
    experiment.store.log_runs(runs_df, experiment.spec.name, experiment.tags)
    return results_df.withColumns(
        {
            "n_train": F.lit(experiment.n_train).cast("long"),
            "n_test": F.lit(experiment.n_test).cast("long"),
            "position": rank_within(
                [], F.expr("(test_mae + test_rmse) / 2"), *_DECAYED_INPUTS
            ),
        }
    )
