"""Check that jobs with reference SQL match DuckDB's results on realistic, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from promotide.plans import (
    base_set,
    base_set_sql,
    baselines,
    baselines_sql,
    distributions,
    distributions_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    monitoring,
    monitoring_sql,
    requests,
    requests_sql,
    runs,
    runs_sql,
    sales,
    sales_sql,
    uncertainty,
    uncertainty_sql,
)
from promotide.streaming import jobs as streams
from promotide.streaming import jobs_sql as streams_sql
from tests.support.compare import assert_matches_sql

SQL_BY_TRANSFORM = {
    sales.modal_after_promo_price: sales_sql.MODAL_AFTER_PROMO_PRICE,
    sales.daily_sales_means: sales_sql.DAILY_SALES_MEANS,
    sales.store_sales_means: sales_sql.STORE_SALES_MEANS,
    sales.sales_before_cutoff: sales_sql.SALES_BEFORE_CUTOFF,
    features.training_spine: features_sql.TRAINING_SPINE,
    features.training_exclusions: features_sql.TRAINING_EXCLUSIONS,
    features.training_set_build: features_sql.TRAINING_SET,
    features.training_set_export: baselines_sql.TRAINING_SET_WITH_BASELINES,
    features.training_set_by_level: features_sql.TRAINING_SET_BY_LEVEL,
    features.price_gaps_by_level: features_sql.PRICE_GAPS_BY_LEVEL,
    features.predict_spine: features_sql.PREDICT_SPINE,
    features.predict_set_build: features_sql.PREDICT_SET,
    features.predict_set_by_level: features_sql.PREDICT_SET_BY_LEVEL,
    features.lines_to_predict: features_sql.LINES_TO_PREDICT,
    baselines.predecessor_history: baselines_sql.PREDECESSOR_HISTORY,
    baselines.promo_baseline: baselines_sql.PROMO_BASELINE,
    baselines.after_promo_baseline: baselines_sql.AFTER_PROMO_BASELINE,
    baselines.predecessor_chain_sales: baselines_sql.PREDECESSOR_CHAIN_SALES,
    base_set.base_set_export: base_set_sql.BASE_SET,
    base_set.base_set_late_sales_upsert: base_set_sql.BASE_SET_AFTER_LATE_SALES,
    requests.request_pairs: requests_sql.REQUEST_PAIRS,
    requests.request_features: requests_sql.REQUEST_FEATURES,
    requests.request_promo_type_pivot: requests_sql.REQUEST_PROMO_TYPE_PIVOT,
    requests.request_validation: requests_sql.REQUEST_VALIDATION,
    requests.decayed_sales_by_type: requests_sql.DECAYED_SALES_BY_TYPE,
    evaluation.modelling_rows: evaluation_sql.MODELLING_ROWS,
    evaluation.evaluation_segments: evaluation_sql.EVALUATION_SEGMENTS,
    evaluation.reference_predictor_report: evaluation_sql.YARDSTICK_ERRORS,
    evaluation.input_profile: evaluation_sql.INPUT_PROFILE,
    evaluation.time_folds: evaluation_sql.TIME_FOLDS,
    evaluation.fallback_level_usage: evaluation_sql.FALLBACK_LEVEL_USAGE,
    evaluation.decay_variant_backtest: evaluation_sql.DECAY_VARIANT_BACKTEST,
    monitoring.model_error_report: monitoring_sql.MODEL_ERROR_REPORT,
    monitoring.worst_forecasts: monitoring_sql.WORST_FORECASTS,
    monitoring.relative_errors: monitoring_sql.RELATIVE_ERRORS,
    monitoring.forecast_value_added: monitoring_sql.FORECAST_VALUE_ADDED,
    monitoring.tv_welch_test: monitoring_sql.TV_WELCH_TEST,
    monitoring.tv_rank_test: monitoring_sql.TV_RANK_TEST,
    uncertainty.ensemble_uncertainty: uncertainty_sql.ENSEMBLE_UNCERTAINTY,
    uncertainty.forecast_intervals: uncertainty_sql.FORECAST_INTERVALS,
    uncertainty.interval_report: uncertainty_sql.INTERVAL_REPORT,
    uncertainty.probabilistic_scores: uncertainty_sql.PROBABILISTIC_SCORES,
    uncertainty.uncertainty_class_calibration: uncertainty_sql.UNCERTAINTY_CLASS_CALIBRATION,
    runs.run_metrics_flatten: runs_sql.RUN_METRICS_FLATTENED,
    runs.run_metrics_merge: runs_sql.RUN_METRICS_MERGED,
    runs.run_search: runs_sql.RUN_SEARCH,
    runs.run_metric_tables: runs_sql.RUN_METRIC_TABLES,
    distributions.price_histogram: distributions_sql.PRICE_HISTOGRAM,
    distributions.likelihood_ranking: distributions_sql.LIKELIHOOD_RANKING,
    distributions.histogram_fit_ranking: distributions_sql.HISTOGRAM_FIT_RANKING,
    streams.stream_sales_aggregates: streams_sql.SALES_AGGREGATES,
    streams.stream_request_features: requests_sql.REQUEST_FEATURES_RANKED_PER_REQUEST,
    streams.stream_interval_monitor: streams_sql.INTERVAL_MONITOR,
    streams.stream_run_metrics: runs_sql.RUN_METRICS_MERGED,
    streams.stream_promo_progress: streams_sql.PROMO_PROGRESS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently; on small tables each mostly waits for short Spark jobs."""

    def compare(job, data_dir):
        return assert_matches_sql(job(spark, data_dir), SQL_BY_TRANSFORM[job], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(
            compare, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_BY_TRANSFORM, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, tables):
    row_count = comparisons[job, tables].result()
    assert row_count > 0 or tables == "empty_dir"
