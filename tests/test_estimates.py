"""Check that approximate and sampling-based jobs match exact results within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from promotide.plans import evaluation, monitoring, sales, uncertainty
from tests.support.compare import index_by_key


@pytest.fixture(params=["large_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantile(estimate, sample, probability):
    assert sample.min() <= estimate <= sample.max()
    assert (sample < estimate).sum() <= (probability + 0.001) * len(sample) + 1
    assert (sample <= estimate).sum() >= (probability - 0.001) * len(sample) - 1


def test_sales_profile(spark, data_dir):
    profile = index_by_key(
        sales.approx_sales_profile(spark, data_dir), "wshop_cd", "kind"
    )
    sales_pdf = pd.read_parquet(f"{data_dir}/shop_sales.parquet")
    groups = sales_pdf.groupby(
        [
            "wshop_cd",
            sales_pdf["sales_type"].where(
                sales_pdf["sales_type"].isin(["wt", "nl"]), "other"
            ),
        ]
    )
    assert len(profile) == len(groups)
    for key, group in groups:
        row = profile[key]
        units = group["order_qty"].dropna()
        assert row[2:8] == pytest.approx(
            (
                len(group),
                len(units),
                units.mean(),
                units.std(),
                units.min(),
                units.max(),
            )
        )
        assert row.n_items == pytest.approx(group["item_ian"].nunique(), rel=0.03)
        for estimate, probability in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
            assert_quantile(estimate, units, probability)


def test_segment_thresholds(spark, data_dir):
    thresholds = index_by_key(
        evaluation.approx_segment_cuts(spark, data_dir), "kind", "split"
    )
    modelling_pdf = (
        evaluation.modelling_rows(spark, data_dir)
        .toPandas()
        .dropna(subset="sales_level")
    )
    assert len(thresholds) == 4
    for key, levels in modelling_pdf.groupby(["kind", "split"])["sales_level"]:
        row = thresholds[key]
        assert_quantile(row.low_cut, levels, 0.15)
        assert_quantile(row.high_cut, levels, 0.85)
        assert (row.n, row.n_least, row.n_most) == (
            len(levels),
            sum(levels < row.low_cut),
            sum(levels > row.high_cut),
        )


def test_interval_width_thresholds(spark, data_dir):
    thresholds = index_by_key(
        uncertainty.approx_width_cut_points(spark, data_dir), "model_name"
    )
    forecasts_pdf = (
        uncertainty.forecast_intervals(spark, data_dir)
        .where("scenario = 'planned'")
        .toPandas()
    )
    assert len(thresholds) == 2
    for model, widths in forecasts_pdf.groupby("model_name")["wt_confidence_interval"]:
        assert thresholds[model].n == widths.count()
        assert_quantile(thresholds[model].good_below, widths.dropna(), 0.33)
        assert_quantile(thresholds[model].ok_below, widths.dropna(), 0.66)


def test_sample_moments_match_forecast_distribution(spark, data_dir):
    forecasts_df = uncertainty.ensemble_uncertainty(spark, data_dir).where(
        "scenario = 'planned' AND total_sd > 1e-6"
    )
    scores_pdf = uncertainty.forecast_draw_scores(spark, data_dir).toPandas()
    joined_pdf = scores_pdf.merge(forecasts_df.toPandas())
    assert len(joined_pdf) == len(scores_pdf) == forecasts_df.count() > 0
    mean = np.exp(joined_pdf["log_mean"] + joined_pdf["total_sd"] ** 2 / 2)
    sd = mean * np.sqrt(np.expm1(joined_pdf["total_sd"] ** 2))
    has_moderate_variance = joined_pdf["total_sd"] ** 2 <= 0.4
    assert ((joined_pdf["draw_mean"] - mean).abs() < 0.02 * sd)[
        has_moderate_variance
    ].all()
    assert (joined_pdf["draw_sd"] / sd).between(0.9, 1.1)[has_moderate_variance].all()
    assert (joined_pdf["self_crps"] / joined_pdf["draw_sd"]).between(0.23, 0.61).all()


def test_relative_error_density(spark, data_dir):
    curves = (
        monitoring.relative_error_density(spark, data_dir)
        .toPandas()
        .groupby(["wshop_cd", "series"])
    )
    errors_pdf = monitoring.relative_errors(spark, data_dir).toPandas()
    assert len(curves) == 2 * errors_pdf["wshop_cd"].nunique()
    for (shop, series), curve in curves:
        sample = (
            errors_pdf.loc[errors_pdf["wshop_cd"] == shop, series].dropna().to_numpy()
        )
        bandwidth = sample.std(ddof=1) * len(sample) ** -0.2
        z = (curve[["x"]].to_numpy() - sample) / bandwidth
        exact_density = (
            np.exp(-z * z / 2).mean(axis=1) / bandwidth / math.sqrt(math.tau)
        )
        assert sorted(curve["point"]) == list(range(500))
        assert (
            np.abs(curve["density"] - exact_density).max()
            <= 0.001 * exact_density.max()
        )


@pytest.mark.parametrize(
    "job",
    [
        sales.approx_sales_profile,
        evaluation.approx_segment_cuts,
        uncertainty.approx_width_cut_points,
        uncertainty.forecast_draw_scores,
        monitoring.relative_error_density,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
