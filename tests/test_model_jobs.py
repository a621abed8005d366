"""End-to-end tests for model jobs. The production model is fitted once; other jobs use a fast model spec."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from promotide.cli import find_jobs
from promotide.domain import FORECAST_SHOPS, LINE, Backtest
from promotide.models.boosting import TreeEnsemble
from promotide.models.forecaster import PROMOTION_MODEL, Forecaster
from promotide.models.store import ModelStore
from promotide.plans import (
    comparisons,
    evaluation,
    explanations,
    forecasts,
    requests,
    runs,
    training,
)
from promotide.plans.features import training_set_build
from tests.support.compare import assert_same_rows, index_by_key, values
from tests.support.forecasts import assert_valid_forecasts, log_error_ratio
from tests.support.messy import generate_messy_rows

FAST_MODEL_SPEC = PROMOTION_MODEL.with_settings(
    iterations=5, depth=3, learning_rate=0.2
)


def report(spark, store_path, name):
    [report_dir] = store_path.glob(f"runs/*/{name}")
    return spark.read.parquet(str(report_dir))


def read_run_logs(store_path):
    return pd.read_parquet(store_path / "run_logs.parquet")


@pytest.fixture(scope="module")
def store_path(tmp_path_factory):
    return tmp_path_factory.mktemp("store")


@pytest.fixture(scope="module")
def trained(spark, sample_dir, store_path):
    return training.promo_model_train(
        spark, sample_dir, store_path=str(store_path), release=True
    )


@pytest.fixture
def with_stored_model(spark, sample_dir, store_path, trained):
    return lambda job: job(spark, sample_dir, store_path=str(store_path))


def test_promotion_model_beats_mean_baseline_on_holdout(spark, sample_dir, trained):
    expected_df = evaluation.modelling_rows(spark, sample_dir).where("kind = 'wt'")
    assert_same_rows(
        trained.drop("prediction"), expected_df.select(*LINE, "split", "target")
    )
    scored_pdf = trained.toPandas()
    assert (
        log_error_ratio(
            scored_pdf,
            "prediction",
            scored_pdf["split"] == "TRAIN",
            scored_pdf["split"] == "TEST",
        )
        < 0.7
    )


def test_training_run_is_recorded(spark, sample_dir, store_path, trained):
    metrics_df = report(spark, store_path, "metrics")
    reference_df = evaluation.reference_predictor_report(spark, sample_dir).where(
        "kind = 'wt'"
    )
    assert_same_rows(
        metrics_df.where("split = 'TEST' AND predictor != 'model'").select(
            *reference_df.columns
        ),
        reference_df,
    )
    assert_same_rows(
        report(spark, store_path, "input_profile"),
        evaluation.input_profile(spark, sample_dir),
    )
    coverage = dict(
        values(report(spark, store_path, "intervals"), "wshop_cd", "coverage")
    )
    assert coverage.keys() == set(FORECAST_SHOPS)
    assert min(coverage.values()) > 80

    [params] = read_run_logs(store_path)["params_json"].map(json.loads)
    assert [
        params["learner"][name] for name in ("iterations", "depth", "learning_rate")
    ] == [311, 6, 0.0872]
    gbt_model = ModelStore(spark, str(store_path)).load("promo").point_model.trees
    assert (
        gbt_model.treeWeights,
        gbt_model.getMaxDepth(),
        gbt_model.getLossType(),
    ) == ([1] + [0.0436] * 310, 6, "squared")
    logged_metrics = index_by_key(
        runs.run_metrics_merge(spark, str(store_path)), "metric"
    )
    mae_df = trained.where("wshop_cd = 'DE' AND split = 'TEST'").selectExpr(
        "avg(abs(prediction - target))"
    )
    assert logged_metrics["DE.model.test_mae"].value == pytest.approx(mae_df.first()[0])
    assert "PL.manager.test_rmse_no_predecessor" in logged_metrics


def test_stored_model_reproduces_training_run_predictions(with_stored_model, trained):
    scored_df = with_stored_model(forecasts.saved_model_scoring)
    assert_same_rows(
        scored_df.selectExpr(*LINE, "target", "wt_point_prediction AS prediction"),
        trained.where("split = 'TEST'").drop("split"),
    )
    assert_valid_forecasts(scored_df.toPandas(), "wt")


def test_every_matched_request_gets_a_forecast(spark, sample_dir, with_stored_model):
    forecast_pdf = with_stored_model(forecasts.request_forecast).toPandas()
    assert sorted(forecast_pdf["request_id"]) == sorted(
        index_by_key(requests.request_features(spark, sample_dir), "request_id")
    )
    assert_valid_forecasts(forecast_pdf, "wt")


def test_tv_advertising_increases_forecasts(
    spark, store_path, with_stored_model, trained
):
    ablation_pdf = (
        with_stored_model(explanations.tv_ablation).toPandas().merge(trained.toPandas())
    )
    assert np.allclose(ablation_pdf["prediction_tv"], ablation_pdf["prediction"])
    assert ablation_pdf["uplift"].mean() > 0
    welch_test, rank_test = (
        report(spark, store_path, name).first()
        for name in ("tv_welch_test", "tv_rank_test")
    )
    assert (welch_test.mean_a, welch_test.sd_b) == pytest.approx(
        (ablation_pdf["prediction_tv"].mean(), ablation_pdf["prediction_no_tv"].std())
    )
    assert rank_test.u > len(ablation_pdf) ** 2 / 2


def test_feature_importance_ranks_past_sales_first(with_stored_model):
    importance_pdf = (
        with_stored_model(explanations.feature_model_importance)
        .toPandas()
        .sort_values("position")
    )
    assert set(importance_pdf["feature"]) == set(PROMOTION_MODEL.inputs.names)
    assert importance_pdf["importance"].sum() == pytest.approx(100)
    assert importance_pdf["importance"].is_monotonic_decreasing
    assert importance_pdf["feature"].iloc[0].endswith("_sales")

    loss_pdf = (
        with_stored_model(explanations.feature_loss_importance)
        .toPandas()
        .sort_values("position")
    )
    assert len(loss_pdf) == 14 * len(FORECAST_SHOPS)
    for _, shop_pdf in loss_pdf.groupby("wshop_cd"):
        assert shop_pdf["base_loss"].nunique() == 1
        assert shop_pdf["loss_change"].is_monotonic_decreasing
        assert shop_pdf["loss_change"].iloc[0] > 0


def test_reports_top_twenty_interactions_per_shop(with_stored_model):
    interactions_pdf = (
        with_stored_model(explanations.feature_interactions)
        .toPandas()
        .sort_values("position")
    )
    assert interactions_pdf.groupby("wshop_cd").size().to_dict() == dict.fromkeys(
        FORECAST_SHOPS, 20
    )
    assert interactions_pdf.groupby("wshop_cd")[
        "strength"
    ].is_monotonic_decreasing.all()


def test_attributions_and_base_value_sum_to_log_prediction(
    spark, store_path, with_stored_model, trained
):
    attributions_pdf = with_stored_model(explanations.forecast_attributions).toPandas()
    [base_value] = attributions_pdf["base_value"].unique()
    log_predictions = np.log(
        trained.toPandas().set_index(["split", *LINE])["prediction"]
    ).sort_index()
    assert base_value == pytest.approx(log_predictions["TRAIN"].mean())
    assert np.allclose(
        base_value + attributions_pdf.groupby(LINE)["contribution"].sum(),
        log_predictions["TEST"],
        rtol=0,
        atol=1e-9,
    )
    assert (
        report(spark, store_path, "attributions").where("wshop_cd = 'DE'").count()
        == 5 * 14
    )


def test_attributions_avoid_row_by_row_tree_traversal(spark, messy_dir, monkeypatch):
    monkeypatch.delattr(TreeEnsemble, "with_output")
    attributions_pdf = explanations.forecast_attributions(
        spark, messy_dir, spec=FAST_MODEL_SPEC.with_settings(min_leaf_rows=2)
    ).toPandas()
    per_line_pdf = attributions_pdf.groupby(LINE).agg(
        {"base_value": "max", "contribution": "sum", "log_prediction": "max"}
    )
    assert per_line_pdf["log_prediction"].nunique() > 1
    assert np.allclose(
        per_line_pdf["base_value"] + per_line_pdf["contribution"],
        per_line_pdf["log_prediction"],
        rtol=0,
        atol=1e-9,
    )


def test_forecasts_increase_with_sales_feature(with_stored_model, trained):
    bins = index_by_key(with_stored_model(explanations.sales_feature_response), "bin")
    assert (
        sum(row.n for row in bins.values()) == trained.where("split = 'TRAIN'").count()
    )
    assert bins[0].varied_prediction < bins[9].varied_prediction


def test_holdout_targets_do_not_leak_into_forecasts(spark, make_tables):
    def score_with_scaled_targets(factor):
        rows_by_table = generate_messy_rows(seed=3)
        rows_by_table["sales_targets"] = [
            (
                row | {"target_sales": factor * row["target_sales"]}
                if row["range_plan_cd"] > 2100
                else row
            )
            for row in rows_by_table["sales_targets"]
            if row["target_sales"] is not None
        ]
        return forecasts.saved_model_scoring(
            spark, make_tables(**rows_by_table), spec=FAST_MODEL_SPEC
        ).drop("target")

    expected_df = score_with_scaled_targets(1)
    assert not expected_df.isEmpty()
    assert_same_rows(score_with_scaled_targets(1000), expected_df)


def test_run_search_finds_single_shop_run(spark, sample_dir, tmp_path):
    poland_backtest = Backtest(shops=("PL",), pooled=False)
    scored_df = training.promo_model_train(
        spark,
        sample_dir,
        spec=FAST_MODEL_SPEC,
        backtest=poland_backtest,
        store_path=str(tmp_path),
    )
    assert set(values(scored_df, "wshop_cd")) == {("PL",)}
    [matched_run] = runs.run_search(
        spark, str(tmp_path), shop="PL", max_mae=1e6, max_rmse=1e6
    ).collect()
    [mae] = (
        scored_df.where("split = 'TEST'")
        .selectExpr("avg(abs(prediction - target))")
        .first()
    )
    assert (matched_run.run_name, matched_run.test_mae) == ("promo", pytest.approx(mae))


def test_training_computes_intervals_only_for_holdout(
    spark, messy_dir, tmp_path, monkeypatch
):
    original_with_interval = Forecaster.with_interval
    test_only_width = F.expr(
        "if(split = 'TEST', width, raise_error('The interval of a training line was computed'))"
    )
    monkeypatch.setattr(
        Forecaster,
        "with_interval",
        lambda *args: original_with_interval(*args).withColumn(
            "width", test_only_width
        ),
    )
    scored_pdf = training.promo_model_train(
        spark, messy_dir, spec=FAST_MODEL_SPEC, store_path=str(tmp_path)
    ).toPandas()
    assert set(scored_pdf["split"]) == {"TRAIN", "TEST"}
    assert (
        report(spark, tmp_path, "intervals").toPandas()["n"].sum()
        == (scored_pdf["split"] == "TEST").sum()
    )


def test_final_model_trains_on_all_data(spark, sample_dir, tmp_path):
    scored_pdf = training.final_model_on_all_data(
        spark, sample_dir, spec=FAST_MODEL_SPEC, store_path=str(tmp_path)
    ).toPandas()
    assert (
        scored_pdf.loc[scored_pdf["wshop_cd"] == "SK", "range_plan_cd"].max()
        == scored_pdf["range_plan_cd"].max()
        == 2110
    )
    assert set(values(report(spark, tmp_path, "metrics"), "split")) == {("TRAIN",)}
    assert read_run_logs(tmp_path)["tags"][0]["fitted_on_all_data"] == "True"
    assert (
        log_error_ratio(scored_pdf, "prediction", scored_pdf.index, scored_pdf.index)
        < 0.8
    )
    rescored_df = (
        ModelStore(spark, str(tmp_path))
        .load("promo")
        .with_prediction(training_set_build(spark, sample_dir))
    )
    assert len(
        scored_pdf.merge(rescored_df.select(*LINE, "prediction").toPandas())
    ) == len(scored_pdf)


def test_final_model_lookup_scoring_matches_tree_traversal(
    spark, messy_dir, tmp_path, calls_of
):
    spec = FAST_MODEL_SPEC.with_settings(min_leaf_rows=2)
    traversal_calls = calls_of(TreeEnsemble, "with_output")
    scored_df = training.final_model_on_all_data(
        spark, messy_dir, spec=spec, store_path=str(tmp_path)
    )
    saved_model = ModelStore(spark, str(tmp_path)).load("promo")
    rescored_df = saved_model.with_prediction(
        training_set_build(spark, messy_dir).join(scored_df, LINE), "reloaded"
    )
    assert not traversal_calls
    traversal_df = saved_model.point_model.with_output(
        rescored_df, saved_model.encoder, "walked"
    )
    comparison_pdf = traversal_df.select("prediction", "reloaded", "walked").toPandas()
    assert (
        len(comparison_pdf) == scored_df.count()
        and comparison_pdf["prediction"].nunique() > 5
    )
    assert comparison_pdf["prediction"].equals(comparison_pdf["reloaded"])
    assert np.allclose(
        np.log(comparison_pdf["prediction"]),
        comparison_pdf["walked"],
        rtol=0,
        atol=1e-12,
    )


def test_holdout_interval_coverage_is_about_90_percent(spark, large_dir):
    scored_pdf = training.uncertainty_model(spark, large_dir).toPandas()
    assert (
        0.85
        < (
            (np.log(scored_pdf["target"]) - scored_pdf["log_mean"]).abs()
            <= 1.644854 * scored_pdf["total_sd"]
        ).mean()
        < 0.96
    )
    assert np.allclose(
        scored_pdf["total_sd"] ** 2,
        scored_pdf["knowledge_var"] + scored_pdf["data_var"],
    )
    scored_pdf = forecasts.saved_model_scoring(
        spark, large_dir, spec=FAST_MODEL_SPEC
    ).toPandas()
    assert (
        0.85
        < scored_pdf["target"]
        .between(scored_pdf["wt_lower_bound"], scored_pdf["wt_upper_bound"])
        .mean()
        < 0.97
    )


@pytest.fixture(scope="module")
def spoiled(spark, sample_dir, tmp_path_factory):
    """Return a backtest with outliers: a few dozen early targets are multiplied by one million."""
    path = str(tmp_path_factory.mktemp("spoiled") / "training_set")
    target_with_outliers = F.expr(
        "if(range_plan_cd < 1807 AND item_ian % 4 = 0, 1e6 * target_wt, target_wt)"
    )
    training_set_build(spark, sample_dir).withColumn(
        "target_wt", target_with_outliers
    ).write.parquet(path)
    return Backtest(training_set_path=path)


def test_shop_models_train_only_on_their_own_shop(
    spark, make_tables, messy_dir, tmp_path
):
    rows_by_table = generate_messy_rows(seed=1)
    rows_by_table["plan_items"] = [
        row
        for row in rows_by_table["plan_items"]
        if row["wshop_cd"] == "DE" or row["range_plan_cd"] > 2100
    ]
    spec = FAST_MODEL_SPEC.with_settings(min_leaf_rows=2)
    single_shop_df = comparisons.shop_vs_pooled_models(
        spark, make_tables(**rows_by_table), spec=spec
    )
    all_shops_df = comparisons.shop_vs_pooled_models(
        spark, messy_dir, spec=spec, store_path=str(tmp_path)
    )
    assert_same_rows(
        *(
            df.where("wshop_cd = 'DE'").drop("pooled_prediction")
            for df in (single_shop_df, all_shops_df)
        )
    )
    assert set(
        values(
            single_shop_df.where("wshop_cd = 'PL'"), "n_shop_train", "shop_prediction"
        )
    ) == {(0, None)}
    assert report(spark, tmp_path, "shop_vs_pooled").dropna().count() == 2


def test_predictions_are_null_when_no_shop_has_training_rows(spark, make_tables):
    rows_by_table = generate_messy_rows(seed=1)
    rows_by_table["plan_items"] = [
        row for row in rows_by_table["plan_items"] if row["range_plan_cd"] > 2100
    ]
    scored_df = comparisons.shop_vs_pooled_models(spark, make_tables(**rows_by_table))
    assert set(
        values(scored_df, "n_shop_train", "pooled_prediction", "shop_prediction")
    ) == {(0, None, None)}


def test_decay_sweep_ranks_and_logs_all_combinations(spark, sample_dir, tmp_path):
    sweep_pdf = (
        comparisons.decay_variant_sweep(spark, sample_dir, store_path=str(tmp_path))
        .sort("position")
        .toPandas()
    )
    assert (
        len(sweep_pdf.filter(like="_decay").drop_duplicates())
        == sweep_pdf["test_mae"].nunique()
        == 256
    )
    assert (sweep_pdf["test_mae"] + sweep_pdf["test_rmse"]).is_monotonic_increasing
    run_logs_pdf = read_run_logs(tmp_path)
    assert run_logs_pdf["run_id"].nunique() == 256
    assert {
        len(json.loads(params)["inputs"]) for params in run_logs_pdf["params_json"]
    } == {15}
