"""Tests for serving forecasts from released models and measuring input drift."""

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from promotide.cli import main
from promotide.domain import DEFAULT_BACKTEST, LINE
from promotide.models.boosting import TreeEnsemble
from promotide.models.forecaster import (
    AFTER_PROMOTION_MODEL,
    PROMOTION_MODEL,
    Forecaster,
)
from promotide.models.inputs import Inputs
from promotide.models.store import ModelStore
from promotide.plans import (
    base_set,
    drift,
    evaluation,
    explanations,
    features,
    forecasts,
    requests,
    training,
)
from promotide.plans.experiment import Experiment
from promotide.sources.tables import Tables
from tests.support.compare import assert_same_rows, index_by_key, values
from tests.support.forecasts import assert_valid_forecasts, log_error_ratio

FAST_MODEL_SPEC = PROMOTION_MODEL.with_settings(
    iterations=12, depth=4, learning_rate=0.3
)


def rank_correlation(pdf, x_col, y_col):
    return pdf[[x_col, y_col]].dropna().rank().corr().iloc[0, 1]


@pytest.fixture(scope="module")
def paths(spark, sample_dir, tmp_path_factory):
    output_dirs = {
        name: str(tmp_path_factory.mktemp(name))
        for name in ("store_path", "base_set_path")
    }
    base_set.base_set_export(spark, sample_dir, path=output_dirs["base_set_path"])
    return output_dirs


@pytest.fixture(scope="module")
def rollout(spark, sample_dir, paths):
    return forecasts.released_model_serving(
        spark, sample_dir, spec=FAST_MODEL_SPEC, **paths
    ).toPandas()


@pytest.fixture(scope="module")
def after_promo(spark, sample_dir, paths):
    return training.after_promo_model_train(
        spark, sample_dir, store_path=paths["store_path"], release=True
    )


def test_served_forecasts_change_only_after_release(spark, sample_dir, rollout):
    stage_forecasts = [
        stage_pdf.sort_values("request_id").filter(like="wt_").to_numpy()
        for _, stage_pdf in rollout.groupby("stage")
    ]
    assert (stage_forecasts[0] == stage_forecasts[1]).all() and (
        stage_forecasts[1][:, 0] != stage_forecasts[2][:, 0]
    ).any()
    assert_valid_forecasts(rollout, "wt")
    eligible_df = features.training_set_build(spark, sample_dir).where(
        "target_wt > 0 AND wt_avg_promo_type IS NOT NULL"
    )
    backtest_fit_count, final_fit_count = eligible_df.selectExpr(
        "count_if(range_plan_cd < 2101)", "count_if(range_plan_cd <= 2110)"
    ).first()
    metadata_pdf = rollout[
        ["stage", "served_version", "latest_version", "n_fit", "last_fit_plan"]
    ].drop_duplicates()
    expected = [
        [1, 1, 1, backtest_fit_count, 2010],
        [2, 1, 2, backtest_fit_count, 2010],
        [3, 2, 2, final_fit_count, 2110],
    ]
    assert sorted(metadata_pdf.to_numpy().tolist()) == expected


def test_training_set_is_built_once_for_both_model_versions(
    spark, messy_dir, tmp_path, calls_of
):
    build_calls = calls_of(evaluation, "training_features")
    spec = FAST_MODEL_SPEC.with_settings(iterations=2, min_leaf_rows=2)
    forecasts.released_model_serving(
        spark, messy_dir, spec=spec, store_path=str(tmp_path)
    )
    assert len(build_calls) == 1
    experiment = Experiment(Tables(spark, messy_dir), spec, DEFAULT_BACKTEST)
    saved_model = ModelStore(spark, str(tmp_path)).load("promo", 1)
    expected_model = experiment.fit()
    assert saved_model.provenance == expected_model.provenance
    assert_same_rows(
        saved_model.with_prediction(experiment.rows),
        expected_model.with_prediction(experiment.rows),
    )


def test_cli_rolls_back_release(spark, sample_dir, paths, rollout):
    assert main(["release", paths["store_path"], "promo", "1"]) == 0
    forecast_pdf = forecasts.request_forecast(
        spark.newSession(), sample_dir, **paths
    ).toPandas()
    assert (
        len(forecast_pdf.merge(rollout[rollout["stage"] == 1]))
        == len(forecast_pdf)
        == len(rollout) / 3
    )


def test_holdout_reports_reject_model_fitted_on_all_data(
    spark, sample_dir, paths, rollout
):
    assert (
        ModelStore(spark, paths["store_path"])
        .load("promo")
        .provenance.fitted_on_all_data
    )
    for job in (explanations.tv_ablation, forecasts.saved_model_scoring):
        with pytest.raises(ValueError, match="Version 2 .* up to plan 2110"):
            job(spark, sample_dir, store_path=paths["store_path"])
    assert not explanations.tv_ablation(
        spark, sample_dir, store_path=paths["store_path"], version=1
    ).isEmpty()


def test_after_promotion_model_beats_mean_baseline(spark, paths, after_promo):
    scored_pdf = after_promo.toPandas()
    assert (
        log_error_ratio(
            scored_pdf,
            "nl_point_prediction",
            scored_pdf["split"] == "TRAIN",
            scored_pdf["split"] == "TEST",
        )
        < 0.75
    )
    assert_valid_forecasts(scored_pdf, "nl")
    assert ModelStore(spark, paths["store_path"]).versions("after_promo") == [1]


def test_reloaded_after_promotion_model_scores_all_lines_after_training_period(
    spark, sample_dir, paths, after_promo
):
    scored_df = forecasts.after_promo_bulk_scoring(
        spark, sample_dir, store_path=paths["store_path"]
    ).cache()
    later_lines_df = features.training_spine(spark, sample_dir).where(
        "range_plan_cd >= 2101"
    )
    assert_same_rows(
        scored_df.select(*LINE, "target"),
        later_lines_df.selectExpr(*LINE, "target_nl AS target"),
    )
    test_df = after_promo.where("split = 'TEST'").drop("split")
    assert_same_rows(scored_df.join(test_df, LINE, "left_semi"), test_df)
    assert_valid_forecasts(scored_df.toPandas(), "nl")


def test_requests_get_weekly_forecasts_correlated_with_past_sales(
    spark, sample_dir, paths, after_promo, rollout
):
    forecast_pdf = forecasts.after_promo_request_forecast(
        spark, sample_dir, **paths
    ).toPandas()
    assert sorted(forecast_pdf["request_id"]) == sorted(set(rollout["request_id"]))
    assert_valid_forecasts(forecast_pdf, "nl")
    assert (
        rank_correlation(forecast_pdf, "avg_weekly_sales_nl", "nl_point_prediction")
        > 0.6
    )


def test_every_planned_line_gets_both_forecasts(
    spark, sample_dir, paths, after_promo, rollout
):
    forecast_pdf = forecasts.coming_plan_forecast(
        spark, sample_dir, store_path=paths["store_path"]
    ).toPandas()
    planned_keys = values(
        features.lines_to_predict(spark, sample_dir).select(*LINE).distinct()
    )
    assert sorted(forecast_pdf[LINE].itertuples(index=False)) == planned_keys
    for kind, past_sales_col in (
        ("wt", "wt_avg_sum_sales"),
        ("nl", "nl_avg_weekly_sales"),
    ):
        assert_valid_forecasts(forecast_pdf, kind)
        assert (
            rank_correlation(forecast_pdf, past_sales_col, f"{kind}_point_prediction")
            > 0.6
        )


def test_training_set_is_built_once_for_both_model_kinds(spark, messy_dir, calls_of):
    tables = Tables(spark, messy_dir)
    build_calls = calls_of(evaluation, "training_features")
    specs = [
        spec.with_settings(iterations=2, min_leaf_rows=2)
        for spec in (FAST_MODEL_SPEC, AFTER_PROMOTION_MODEL)
    ]
    options = {
        "first_plan": 2101,
        "last_plan": 2310,
        "promo_spec": specs[0],
        "after_promo_spec": specs[1],
    }
    forecast_df = forecasts.coming_plan_forecast(spark, messy_dir, **options)
    assert len(build_calls) == 1
    expected_df = features.planned_features(tables, 2101, 2310)
    assert not expected_df.isEmpty()
    for spec in specs:
        expected_df = (
            Experiment(tables, spec, DEFAULT_BACKTEST)
            .fit(uncertainty=True)
            .forecast(expected_df)
        )
    assert_same_rows(forecast_df, expected_df.select(*forecast_df.columns))


def test_planned_features_match_training_features(spark, messy_dir):
    columns = list(
        dict.fromkeys(
            [
                *LINE,
                *PROMOTION_MODEL.inputs.names,
                *AFTER_PROMOTION_MODEL.inputs.categorical,
            ]
        )
    )
    planned_df = features.planned_features(Tables(spark, messy_dir), 1801, 2310).select(
        *columns
    )
    training_df = features.training_set_build(spark, messy_dir).select(*columns)
    matched_df = planned_df.join(training_df, LINE, "left_semi")
    assert not matched_df.isEmpty()
    assert_same_rows(matched_df, training_df.join(planned_df, LINE, "left_semi"))


def test_each_stored_item_version_is_scored_in_ten_scenarios(
    spark, sample_dir, empty_dir, paths, rollout, tmp_path
):
    item_versions_df = features.predict_set_build(
        spark, sample_dir, last_plan=2310, path=str(tmp_path)
    )
    path_options = {
        "store_path": paths["store_path"],
        "predict_set_path": str(tmp_path),
    }
    forecast_pdf = forecasts.promo_scenario_forecast(
        spark, empty_dir, **path_options
    ).toPandas()
    scenario_counts = (
        forecast_pdf.groupby(["promotion_medium_type", "tv_fg"]).size().to_dict()
    )
    expected_count = item_versions_df.where("range_plan_cd = 2307").count()
    assert scenario_counts == {
        (medium, tv): expected_count for medium in range(1, 6) for tv in (0, 1)
    }
    assert (
        forecast_pdf.groupby(["wshop_cd", "mdm_item_sid"])["wt_point_prediction"]
        .nunique()
        .max()
        > 1
    )
    assert (
        rank_correlation(forecast_pdf, "wt_avg_sum_sales", "wt_point_prediction") > 0.6
    )
    assert_valid_forecasts(forecast_pdf, "wt")


def test_scenario_lookup_scoring_matches_row_by_row_scoring(
    spark, messy_dir, tmp_path, monkeypatch
):
    spec = FAST_MODEL_SPEC.with_settings(iterations=3, min_leaf_rows=2)
    path_options = {"store_path": str(tmp_path)}
    training.final_model_on_all_data(
        spark, messy_dir, spec=spec, release=True, **path_options
    )
    with monkeypatch.context() as row_by_row_patch:
        row_by_row_patch.setattr(Forecaster, "for_rescoring", lambda self, spark: self)
        expected_df = forecasts.promo_scenario_forecast(
            spark, messy_dir, **path_options
        )
    assert expected_df.select("wt_point_prediction").distinct().count() > 1
    monkeypatch.delattr(TreeEnsemble, "with_output")
    assert_same_rows(
        forecasts.promo_scenario_forecast(spark, messy_dir, **path_options), expected_df
    )


def test_single_large_shop_scenarios_are_evenly_partitioned(
    spark, messy_dir, tmp_path, monkeypatch
):
    path_options = {
        "store_path": f"{tmp_path}/store",
        "predict_set_path": f"{tmp_path}/versions",
    }
    spec = FAST_MODEL_SPEC.with_settings(iterations=1)
    training.final_model_on_all_data(
        spark, messy_dir, spec=spec, release=True, store_path=path_options["store_path"]
    )
    template_df = features.predict_set_build(spark, messy_dir).limit(1)
    item_versions_df = template_df.withColumn(
        "mdm_item_sid", F.expr("explode(sequence(1L, 6000L))")
    )
    item_versions_df.write.partitionBy("range_plan_cd", "wshop_cd").parquet(
        path_options["predict_set_path"]
    )
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    scenarios_df = forecasts.promo_scenario_forecast(spark, messy_dir, **path_options)
    assert values(scenarios_df.groupBy(F.spark_partition_id()).count(), "count") == [
        (30_000,),
        (30_000,),
    ]


def test_numeric_and_categorical_drift_match_hand_computed_values(spark):
    def make_df(*rows):
        return spark.createDataFrame(rows, "kind string, size double")

    training_df = make_df(("1", 1.0), ("1", 2.0), ("2", 3.0), ("2", 4.0), (None, None))
    populations = {
        "same": training_df.union(training_df).selectExpr(
            "int(kind) AS kind", "size + 0.00001 AS size"
        ),
        "moved": make_df(("2", 3.0), ("3", 3.5), ("3", 9.0), ("3", 0.0)),
        "blank": make_df((None, None)),
    }
    assert values(
        drift.input_drift(training_df, populations, Inputs(("kind",), ("size",)))
    ) == [
        ("blank", "kind", 5, 1, 1, 1, None, None),
        ("blank", "size", 5, 1, 1, 1, None, None),
        ("moved", "kind", 5, 4, 1, 0, 0.75, 3),
        ("moved", "size", 5, 4, 1, 0, 0.25, 2),
        ("same", "kind", 5, 10, 1, 2, 0, 0),
        ("same", "size", 5, 10, 1, 2, 0, 0),
    ]


def test_drift_report_covers_all_inputs_of_both_populations(
    spark, sample_dir, empty_dir, paths
):
    path_options = {"base_set_path": paths["base_set_path"]}
    report = index_by_key(
        drift.input_drift_report(spark, sample_dir, **path_options),
        "population",
        "feature",
    )
    assert len(report) == 28
    training_df = evaluation.modelling_rows(spark, sample_dir).where(
        "kind = 'wt' AND split = 'TRAIN'"
    )
    training_weeks_df = (
        features.training_set_build(spark, sample_dir)
        .join(training_df, LINE, "left_semi")
        .select("promo_date")
    )
    request_weeks_df = requests.request_features(
        spark, sample_dir, **path_options
    ).select("wt_pred_promo_date")
    training_weeks, request_weeks = (
        df.toPandas().iloc[:, 0] for df in (training_weeks_df, request_weeks_df)
    )
    ks_statistic = max(
        abs(
            (training_weeks.dropna() <= x).mean() - (request_weeks.dropna() <= x).mean()
        )
        for x in np.arange(60)
    )
    expected = (
        len(training_weeks),
        len(request_weeks),
        pd.isna(training_weeks).sum(),
        pd.isna(request_weeks).sum(),
        ks_statistic,
    )
    assert report["requests", "promo_date"][2:7] == pytest.approx(expected)
    assert [row[2:] for row in values(drift.input_drift_report(spark, empty_dir))] == [
        (0, 0, 0, 0, None, None)
    ] * 28
