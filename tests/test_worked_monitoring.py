"""Tests for the monitoring and distribution jobs against hand-calculated results on small datasets."""

import math
from datetime import UTC, date, datetime
from statistics import NormalDist, fmean

import pytest
from pytest import approx

from promotide.plans import distributions, monitoring, uncertainty
from promotide.streaming.jobs import stream_interval_monitor
from tests.support.compare import index_by_key, values
from tests.support.tables import (
    SHOPS,
    make_item_row,
    make_plan_item_row,
    make_sale_row,
    target,
)

Z_SCORE_95 = 1.644853627

# Per item: the forecast with and without TV, the units sold and the manager's estimate.
ITEMS = {1: (100, 50, 50, 60), 2: (200, 200, 800, 0), 3: (600, 350, 500, None)}
FORECAST_ERRORS = [50, -600, 100]


def output(item, units, scenario="planned", **columns):
    """Build a model output row whose predicted sales have mean and standard deviation equal to ``units``."""
    members = {
        "member_means": [math.log(units / math.sqrt(2)), None],
        "member_vars": [math.log(2)],
    }
    metadata = {
        "model_name": "production",
        "scenario": scenario,
        "scored_at": datetime(2021, 1, 31, 23, tzinfo=UTC),
    }
    return make_item_row(
        item, 2101, log_point=math.log(units), **(members | metadata | columns)
    )


@pytest.fixture(scope="module")
def logged_dir(make_tables):
    """Create tables for ``ITEMS`` and a fourth item with no ensemble members and zero sales.

    Every model output and sales target row is duplicated.
    """
    outputs = [
        output(item, *forecast)
        for item, row in ITEMS.items()
        for forecast in zip(row, ["planned", "no_tv"])
    ]
    family = {"wshop_cd": "DE", "range_plan_cd": 2101, "src_familygrp_cd": "F"}
    return make_tables(
        shops=SHOPS,
        plan_items=[
            make_plan_item_row(item, tv_fg=1, promo_qty=row[3]) | family
            for item, row in ITEMS.items()
        ],
        sales_targets=[
            *(target(item, row[2], 2101) for item, row in ITEMS.items()),
            target(4, 0.0, 2101),
        ]
        * 2,
        item_stats=[
            make_item_row(1, 2101, basis="pred", wt_avg_sum_sales=1.0),
            make_item_row(2, 2101, basis="pred"),
        ],
        family_stats=[family | {"wt_avg_sum_sales": 480.0, "wt_all_sum_sales": 480.0}],
        model_outputs=[*outputs, output(4, 9, member_means=[])] * 2,
    )


def test_errors_by_segment(spark, logged_dir):
    report = index_by_key(monitoring.model_error_report(spark, logged_dir), "segment")
    rmse = math.sqrt(fmean(error**2 for error in FORECAST_ERRORS))
    assert report["all"][3:] == approx(
        (3, 250, rmse, (250 + rmse) / 2, (1 + 0.75 + 0.2) / 3, 250 / 450, rmse / 450)
    )
    assert (report["predecessor"].mae, report["no_predecessor"].mae) == approx(
        (50, 350)
    )


def test_worst_forecasts_are_ranked_by_absolute_error(spark, logged_dir):
    worst = values(
        monitoring.worst_forecasts(spark, logged_dir), "position", "item_ian", "error"
    )
    assert worst == [(1, 2, approx(-600)), (2, 3, approx(100)), (3, 1, approx(50))]


def test_value_added_requires_all_three_forecasts(spark, logged_dir):
    [row] = monitoring.forecast_value_added(spark, logged_dir).collect()
    assert row[1:] == approx(
        (2101, 2, (50 + 600) / 2, (430 + 320) / 2, (10 + 800) / 2, 1, 1)
    )


def test_welch_statistic(spark, logged_dir):
    rows = index_by_key(
        monitoring.tv_welch_test(spark, logged_dir), "comparison", "wshop_cd"
    )
    assert rows.keys() == {("production_tv", "DE"), ("production_tv", "ALL")}
    a, b = 70_000 / 3, 22_500 / 3
    expected = (
        3,
        300,
        math.sqrt(70_000),
        200,
        150,
        100 / math.sqrt(a + b),
        2 * (a + b) ** 2 / (a**2 + b**2),
    )
    assert rows["production_tv", "ALL"][2:-1] == approx(expected)
    assert rows["production_tv", "ALL"].p_value == approx(0.303, abs=0.001)


def test_mann_whitney_u_counts_ties_as_half(spark, logged_dir):
    u = 1 + 1.5 + 3
    z = (u - 4.5 - 0.5) / math.sqrt(9 / 12 * (7 - 6 / 30))
    row = index_by_key(monitoring.tv_rank_test(spark, logged_dir), "wshop_cd")["DE"]
    assert row[2:] == approx((3, u, z, 1 - NormalDist().cdf(z)))


def test_prediction_interval_metrics(spark, logged_dir):
    [row] = uncertainty.interval_report(spark, logged_dir).collect()
    assert row[2:6] == approx((3, 200 / 3, 2 * Z_SCORE_95 * 300, 250))
    assert (row.quantile_33, row.quantile_66) == approx(
        (2 * Z_SCORE_95 * (100 + 0.66 * 100), 2 * Z_SCORE_95 * (200 + 0.32 * 400))
    )


def test_probabilistic_scores(spark, logged_dir):
    forecasts = [
        (NormalDist(mean, mean), actual) for mean, _, actual, _ in ITEMS.values()
    ]
    # Compute CRPS from its definition: the integral of the squared difference between the forecast and observed CDFs.
    crps = [
        sum((normal.cdf(x + 0.5) - (x >= actual)) ** 2 for x in range(-5000, 6000))
        for normal, actual in forecasts
    ]
    [row] = uncertainty.probabilistic_scores(spark, logged_dir).collect()
    nll = [-math.log(normal.pdf(actual)) for normal, actual in forecasts]
    assert row[2:] == approx((3, fmean(nll), fmean(crps)), rel=1e-5)


def test_calibration_by_uncertainty_class(spark, logged_dir):
    rows = index_by_key(
        uncertainty.uncertainty_class_calibration(spark, logged_dir),
        "wt_uncertainty_class",
    )
    assert rows.keys() == {"good", "ok"}
    assert rows["good"][3:] == approx((2, 2 / 3, 0, 1, 50, 2 * Z_SCORE_95 * 150, 325))
    assert rows["ok"][3:] == approx((1, 1 / 3, 0, 0, 100, 2 * Z_SCORE_95 * 600, 100))


def test_stream_deduplicates_forecasts_and_counts_by_utc_month(spark, logged_dir):
    counts = stream_interval_monitor(spark, logged_dir)
    assert values(counts) == [
        ("production", "DE", date(2021, 1, 1), 4, 2, 1, 0, 1, 3, 2)
    ]


@pytest.fixture(scope="module")
def prices_dir(make_tables):
    return make_tables(
        shop_sales=[
            make_sale_row(1, price) for price in (-0.5, 0.0, 10.0, 10.0, 60.0, None)
        ]
    )


def fitted_densities():
    """Return the PDFs of the four distribution families fitted to the positive prices 10, 10 and 60."""
    log_price_dist = NormalDist(math.log(6000) / 3, math.log(6) * math.sqrt(2) / 3)
    shape = 3 / math.log(6)
    return {
        "norm": NormalDist(80 / 3, 50 * math.sqrt(2) / 3).pdf,
        "expon": lambda x: math.exp(-(x - 10) * 3 / 50) * 3 / 50,
        "lognorm": lambda x: log_price_dist.pdf(math.log(x)) / x,
        "pareto": lambda x: shape * 10**shape / x ** (shape + 1),
    }


def assert_ranked(result, score_col, expected):
    assert dict(values(result, "family", score_col)) == approx(expected)
    assert values(result, "position", "family") == list(
        enumerate(sorted(expected, key=expected.get), start=1)
    )


def test_price_bin_lower_bound_is_inclusive(spark, prices_dir):
    histogram = values(
        distributions.price_histogram(spark, prices_dir).drop("wshop_cd")
    )
    assert histogram == [
        (-10, 1, approx(0.02)),
        (0, 1, approx(0.02)),
        (10, 2, approx(0.04)),
        (60, 1, approx(0.02)),
    ]


def test_distributions_are_ranked_by_likelihood(spark, prices_dir):
    expected = {
        name: -math.log(pdf(10) ** 2 * pdf(60))
        for name, pdf in fitted_densities().items()
    }
    assert_ranked(distributions.likelihood_ranking(spark, prices_dir), "nll", expected)


def test_distributions_are_ranked_by_histogram_rss(spark, prices_dir):
    observed = [2 / 3, *[0] * 48, 1 / 3]
    expected = {
        name: sum(
            (density - pdf(10.5 + bin_index)) ** 2
            for bin_index, density in enumerate(observed)
        )
        for name, pdf in fitted_densities().items()
    }
    assert_ranked(
        distributions.histogram_fit_ranking(spark, prices_dir), "rss", expected
    )
