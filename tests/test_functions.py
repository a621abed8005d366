import math
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from promotide.functions import arrays, dates
from promotide.functions.codes import own_brand_flag, promotion_number
from promotide.functions.hashing import seeded_uniform
from promotide.functions.json_leaves import fast_path_leaves_sql, with_numeric_leaves
from promotide.functions.normal import NUMPY, normal_cdf, normal_crps, normal_log_cdf
from promotide.functions.student import with_student_tail


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on input values loaded into column ``x``."""

    def evaluate_expression(expression, data_type, inputs):
        df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
        return [result for (result,) in df.select(expression).collect()]

    return evaluate_expression


def test_codes_require_exact_string_match(evaluate):
    codes = ["HHZ", "OHZ", "EU", "ED", "BM", "hhz", "OHZ ", "", None]
    assert evaluate(promotion_number("x"), "string", codes) == [
        1,
        2,
        3,
        4,
        5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(own_brand_flag("x"), "string", ["EM", "em", None]) == [
        "1",
        "0",
        "0",
    ]


def test_plan_start_is_null_for_invalid_plan_codes(evaluate):
    start_dates = evaluate(
        dates.plan_start(F.col("x")),
        "int",
        [2101, 9912, 2113, 2100, 901, 0, -2101, 202101, None],
    )
    assert start_dates == [date(2021, 1, 1), date(2099, 12, 1), *[None] * 7]


def test_repeat_items_have_earlier_selection_cutoff(evaluate):
    cutoffs = evaluate(
        dates.selection_cutoff(F.lit(2003), F.col("x")), "string", ["WDH", "wdh", None]
    )
    assert cutoffs == [date(2020, 1, 31), date(2020, 2, 23), date(2020, 2, 23)]


def test_next_possible_cutoff_for_every_day_of_two_years(evaluate):
    days = [date(2019, 1, 1) + timedelta(offset) for offset in range(731)]
    month_starts = [
        date(year, month, 1) for year in range(2019, 2022) for month in range(1, 13)
    ]
    cutoffs = [
        start - timedelta(lead_days) for start in month_starts for lead_days in (7, 30)
    ]
    expected = [min(cutoff for cutoff in cutoffs if cutoff >= day) for day in days]
    assert evaluate(dates.next_possible_cutoff(F.col("x")), "date", days) == expected


def test_month_truncation_uses_utc(evaluate):
    timestamps = [
        datetime(2022, 1, 31, 23, 59, 59, tzinfo=UTC),
        datetime(2022, 2, 1, tzinfo=UTC),
    ]
    assert evaluate(dates.utc_month(F.col("x")), "timestamp", timestamps) == [
        date(2022, 1, 1),
        date(2022, 2, 1),
    ]


def test_array_mean_and_variance_of_non_null_values_are_numerically_stable(evaluate):
    inputs = [[1.0, None, 3.0], [0.1] * 7, [1e9 + 1, 1e9 + 3], [None], [], None]
    non_null_values = arrays.array_drop_nulls(F.col("x"))
    means = evaluate(arrays.array_mean(non_null_values), "array<double>", inputs)
    assert means == [2, pytest.approx(0.1), 1e9 + 2, None, None, None]
    assert evaluate(
        arrays.array_variance(non_null_values), "array<double>", inputs
    ) == [1, 0, 1, None, None, None]


def test_array_difference_is_elementwise(evaluate):
    difference = arrays.array_difference(F.lit([5.0, 5.0, 5.0]), F.col("x"))
    assert evaluate(difference, "array<double>", [[1.0, None]]) == [[4.0, None, None]]


def test_normal_cdf_preserves_precision_in_tail(evaluate):
    z = np.linspace(-35, 8, 431)
    expected = [math.erfc(-value / math.sqrt(2)) / 2 for value in z]
    assert evaluate(normal_cdf(F.col("x")), "double", z.tolist()) == pytest.approx(
        expected, rel=1e-10, abs=0
    )
    assert normal_log_cdf(z, NUMPY) == pytest.approx(np.log(expected), abs=1e-10)
    assert normal_log_cdf(np.array(-1e3), NUMPY) == pytest.approx(
        -5e5 - math.log(1e3 * math.sqrt(2 * math.pi))
    )


@pytest.mark.parametrize("outcome", [-3.0, 0.0, 0.7])
def test_normal_crps_matches_numerical_integration(outcome):
    x = np.arange(-12, 12, 1e-4) + 5e-5
    integral = np.sum((normal_cdf(x, NUMPY) - (x >= outcome)) ** 2) * 1e-4
    assert normal_crps(np.array(outcome), NUMPY) == pytest.approx(integral)


def test_student_tail_matches_closed_forms(spark):
    t_values = [-4.0, 0.0, 0.3, 1.7, 1.8, 6.0]

    def compute_tail_probabilities(dof, t_values=t_values):
        df = spark.createDataFrame([(t, dof) for t in t_values], "t double, df double")
        return [row.p for row in with_student_tail(df, "t", "df", "p").collect()]

    assert compute_tail_probabilities(1.0) == pytest.approx(
        [0.5 - math.atan(t) / math.pi for t in t_values], rel=1e-12
    )
    assert compute_tail_probabilities(2.0) == pytest.approx(
        [0.5 - t / 2 / math.sqrt(2 + t * t) for t in t_values], rel=1e-12
    )
    for large_dof in (1e8, 1e12):
        assert compute_tail_probabilities(large_dof) == pytest.approx(
            [math.erfc(t / math.sqrt(2)) / 2 for t in t_values], rel=1e-5
        )
    assert compute_tail_probabilities(3.0, [None, 0.0]) == [None, 0.5]


def test_seeded_samples_are_uniform_and_uncorrelated(spark):
    samples = (
        spark.range(20_000)
        .select(seeded_uniform(1, "id"), seeded_uniform(2, "id"))
        .toPandas()
        .to_numpy()
    )
    assert np.abs(np.sort(samples[:, 0]) - np.linspace(0, 1, 20_000)).max() < 0.015
    assert abs(np.corrcoef(samples.T)[0, 1]) < 0.03
    assert abs(np.corrcoef(samples[1:, 0], samples[:-1, 0])[0, 1]) < 0.03


def test_extracts_numeric_leaves_from_json(spark):
    # The malformed JSON documents are synthetic test cases.
    cases = {
        '{"a": {"b": {"c": {"d": 1}}}, "e": -2.5e1}': {"a.b.c.d": 1, "e": -25},
        '{"a": null, "b": "3", "c": true, "d": [1, {"e": 2}], "f": {}}': {},
        '{"a.b": 1, "a": {"b": 2}}': {"a.b": 2},
        '{"a": {"x": 1}, "a": {"y": 2}, "z": 3, "z": null}': {
            "a.x": 1,
            "a.y": 2,
            "z": 3,
        },
        '{"": {"": 1}, "\\ud800": 2}': {".": 1, "?": 2},
        '{"a": 1, "b": NaN}': {},
        '{"a": 1} {"b": 2}': {},
        '{"a": 1, "b"': {},
        '[{"a": 1}]': {},
        '{"a": 1}, "x"] junk': {},
        '{"a": 1}}': {},
        '{"a": [1}, "b": 2]': {},
        '{"a": 01}': {},
        "{'a': 1}": {},
        ' {"big": 123456789012345678901234567890123456789012, "tiny": 1e-320}\n': {
            "big": 1.23456789012345678901e41,
            "tiny": 1e-320,
        },
        '{"x": 1, "x": 2, "q\\"{[": 0.1}': {"x": 2, 'q"{[': 0.1},
        '{"top": 1, "a": ' + '{"a": ' * 4 + "2" + "}" * 5: {"top": 1, "a.a.a.a.a": 2},
        '{"top": 1, "a": '
        + '{"a": ' * 20_000
        + "2"
        + "}" * 20_001: {"top": 1, ".".join("a" * 20_001): 2},
        "7": {},
        "": {},
        None: {},
    }
    json_df = spark.createDataFrame([(text,) for text in cases], "x string")
    results = (
        with_numeric_leaves(json_df, "x")
        .selectExpr("leaves", fast_path_leaves_sql("x"))
        .collect()
    )
    assert [sorted(map(tuple, leaves)) for leaves, _ in results] == [
        sorted(leaves.items()) for leaves in cases.values()
    ]
    assert [fast_path_leaves is not None for _, fast_path_leaves in results[:4]] == [
        True,
        True,
        False,
        False,
    ]
