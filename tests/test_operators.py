"""Tests for the generic operators against brute-force reference implementations."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from promotide.operators import intervals
from promotide.operators.density import histogram, kernel_density
from promotide.operators.errors import error_report
from promotide.operators.joins import GroupSummary
from promotide.operators.ladder import FallbackHierarchy
from promotide.operators.ordering import (
    top_n_per_group,
    with_global_row_number,
    with_running_total,
)
from promotide.operators.profile import column_profile
from promotide.operators.quantiles import exact_quantiles
from promotide.operators.reachability import find_nearest_marked_nodes
from promotide.operators.recency import decayed_mean, with_recency_weights
from promotide.operators.sampling import (
    draw_weighted_sample,
    replicate_rows,
    cumulative_weight_ranges,
)
from promotide.operators.significance import rank_sum_test, welch_test
from tests.support.compare import index_by_key, values


def make_grouped_df(spark, samples):
    rows = [
        (name, None if x is None else float(x))
        for name, sample in samples.items()
        for x in sample
    ]
    return spark.createDataFrame(rows, "name string, x double")


def test_running_total_handles_multiple_ranges_and_null_keys(spark):
    samples = {"hot": range(3000), "one": [5], None: [2, 1]}
    totals_df = with_running_total(
        make_grouped_df(spark, samples), ["name"], ["x"], "x"
    )
    assert {
        (row.name, row.x, row.before, row.total) for row in totals_df.collect()
    } == {
        (name, x, sum(other for other in sample if other < x), sum(sample))
        for name, sample in samples.items()
        for x in sample
    }


def test_global_row_number_respects_descending_and_secondary_sort_keys(spark):
    ranked_df = with_global_row_number(
        spark.range(2000).selectExpr("id", "id % 3 AS a"), [F.desc("a"), "id"], first=1
    )
    expected = sorted(range(2000), key=lambda row_id: (-(row_id % 3), row_id))
    assert values(ranked_df, "position", "id") == list(enumerate(expected, start=1))


def test_top_n_handles_large_and_small_groups(spark):
    top_df = top_n_per_group(
        make_grouped_df(spark, {"a": range(100), "b": [7]}), ["name"], [F.desc("x")], 2
    )
    assert values(top_df, "name", "position", "x") == [
        ("a", 1, 99),
        ("a", 2, 98),
        ("b", 1, 7),
    ]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    samples = {
        "wide": rng.lognormal(size=5000),
        "tied": rng.integers(3, size=40),
        "one": [4],
        "whole": range(101),
    }
    probs = {"least": 0.0, "low": 0.15, "third": 0.33, "odd": 0.57, "most": 1.0}
    result = index_by_key(
        exact_quantiles(
            make_grouped_df(spark, {**samples, "none": [None]}), ["name"], "x", probs
        ),
        "name",
    )
    assert result.keys() == samples.keys()
    for name, sample in samples.items():
        assert result[name][1:] == pytest.approx(
            np.quantile(sample, list(probs.values()))
        )
    assert result["whole"].odd == 57


def test_profile_includes_all_null_columns(spark):
    df = spark.createDataFrame([(1, None), (4, None), (None, None)], "a int, b double")
    assert values(column_profile(df, ["a", "b"])) == [
        ("a", 2, 2.5, pytest.approx(math.sqrt(4.5)), 1, 1.75, 2.5, 3.25, 4),
        ("b", 0, *[None] * 7),
    ]


@pytest.mark.parametrize(("limit", "hinted"), [(3, True), (2, False)])
def test_group_summary_is_broadcast_only_within_row_limit(spark, capsys, limit, hinted):
    joined_df = GroupSummary(spark.range(3), ["id"], max_broadcast_rows=limit).attach(
        spark.range(1, 9)
    )
    joined_df.explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == hinted
    assert values(joined_df) == [(1,), (2,)]


def test_fallback_hierarchy_resolves_value_level_and_companion(spark):
    levels = FallbackHierarchy([{"x": "a", "n": "n_a"}, {"n": "n_b"}, {"x": "c"}])
    df = spark.createDataFrame(
        [(1, 1, None, 8, 3), (2, None, 7, 8, 3), (3, None, 7, 8, None)],
        "id int, a int, n_a int, n_b int, c int",
    )
    wide_df = df.selectExpr(
        "id",
        levels.value("x"),
        levels.level("x"),
        levels.companion("x", "n"),
        levels.as_list("x"),
    )
    assert values(wide_df) == [
        (1, 1, 1, None, [1, None, 3]),
        (2, 3, 3, None, [None, None, 3]),
        (3, None, 0, None, [None, None, None]),
    ]
    long_df = df.where("id = 2").selectExpr(levels.as_rows(["x", "n"], "level"))
    assert values(long_df) == [(1, None, 7), (2, None, 8), (3, 3, None)]
    with pytest.raises(KeyError, match="typo"):
        levels.value("typo")


def test_decayed_means(spark):
    df = spark.createDataFrame(
        [(1, 2101, 10.0), (1, 2101, None), (1, 1901, 40.0), (2, 2001, 5.0)],
        "id int, range_plan_cd int, x double",
    )
    mean_exprs = [decayed_mean("x", 50), decayed_mean("x", 50, nulls_keep_weight=False)]
    mean_exprs = [
        F.expr(expr)
        for expr in (*mean_exprs, decayed_mean("x", 100, nulls_keep_weight=False))
    ]
    global_result = with_recency_weights(df).where("id = 1").agg(*mean_exprs).first()
    per_group_result = (
        with_recency_weights(df, within=["id"]).where("id = 1").agg(*mean_exprs).first()
    )
    assert global_result == pytest.approx((20 / 2.25, 20 / 1.25, 25))
    assert per_group_result == pytest.approx((30 / 2.5, 30 / 1.5, 25))


def test_error_report_skips_nulls_and_handles_zero_targets(spark):
    df = spark.createDataFrame(
        [
            ("a", 7.0, 4.0),
            ("a", 2.0, 6.0),
            ("a", None, 1.0),
            ("a", 1.0, None),
            ("zero", 1.0, 0.0),
        ],
        "name string, prediction double, target double",
    )
    report = index_by_key(error_report(df, ["name"]), "name")
    rmse = math.sqrt(12.5)
    assert report["a"][1:] == pytest.approx(
        (2, 5, 3.5, rmse, (3 / 4 + 4 / 6) / 2, (3.5 + rmse) / 2, 0.7, rmse / 5)
    )
    assert report["zero"].mape == 2**52
    assert report["zero"].mae_perc is None


def test_significance_tests_with_unequal_and_degenerate_samples(spark):
    a, b = [3, 5, 5, 8, 9, 12, 14], [1, 2, 5, 6]
    rows = [("plain", x, y) for x, y in zip(a, [*b, None, None, None], strict=True)]
    rows += (
        [("equal", 4, 4)] * 3
        + [("single", 2, 1)]
        + [("apart", 1000 + x, x) for x in range(60)]
    )
    df = spark.createDataFrame(rows, "name string, a int, b int")

    welch = index_by_key(welch_test(df, ["name"]), "name")
    se_squared = [np.var(sample, ddof=1) / len(sample) for sample in (a, b)]
    assert welch["plain"].t == pytest.approx(
        (np.mean(a) - np.mean(b)) / math.sqrt(sum(se_squared))
    )
    assert welch["plain"].df == pytest.approx(
        sum(se_squared) ** 2 / (se_squared[0] ** 2 / 6 + se_squared[1] ** 2 / 3)
    )
    assert welch["equal"][-3:] == welch["single"][-3:] == (None, None, None)

    rank_sum = index_by_key(rank_sum_test(df, ["name"]), "name")
    assert rank_sum["plain"].u == sum((x > y) + (x == y) / 2 for x in a for y in b)
    assert rank_sum["plain"].z == pytest.approx(
        (rank_sum["plain"].u - 14.5) / math.sqrt(28 / 12 * (12 - 24 / 110))
    )
    assert rank_sum["equal"][-3:] == (4.5, None, None)
    assert welch["apart"].p_value == rank_sum["apart"].p_value == 0


def test_histogram_accepts_bin_width_or_edges(spark):
    df = make_grouped_df(spark, {"a": [-0.5, 0, 9.99, 10, 40, None]})
    by_width = values(histogram(df, ["name"], "x", 10), "bin_start", "n", "density")
    assert by_width == [(-10, 1, 0.02), (0, 2, 0.04), (10, 1, 0.02), (40, 1, 0.02)]
    by_edges = values(
        histogram(df, ["name"], "x", [0, 10, 40]), "bin_start", "n", "density"
    )
    assert by_edges == [(0, 2, 0.05), (10, 2, pytest.approx(1 / 60))]


def test_kernel_density_approximates_exact_kde(spark):
    rng = np.random.default_rng(1)
    samples = {
        "skewed": rng.lognormal(size=3000),
        "two": np.array([1.0, 2.0]),
        "spike between grid points": np.array(
            [0, *rng.normal(251, 0.01, 30_000), 1000]
        ),
    }
    kde_pdf = kernel_density(
        make_grouped_df(spark, {**samples, "flat": [3, 3, None]}), ["name"], "x", 500
    ).toPandas()
    assert set(kde_pdf["name"]) == samples.keys()
    for name, curve in kde_pdf.sort_values("point").groupby("name"):
        sample = samples[name]
        bandwidth = sample.std(ddof=1) * len(sample) ** -0.2
        x = sample.min() + np.arange(500) * np.ptp(sample) / 500
        exact = (
            np.exp(-(((x[:, None] - sample) / bandwidth) ** 2) / 2).mean(axis=1)
            / bandwidth
            / math.sqrt(math.tau)
        )
        assert curve["x"].to_numpy() == pytest.approx(x)
        assert np.abs(curve["density"] - exact).max() <= 0.0007 * exact.max()


def test_replica_numbers_are_contiguous_across_block_boundaries(spark):
    replicated_df = replicate_rows(spark.range(1), "number", 60_001, first=1)
    assert replicated_df.selectExpr(
        "count(*)", "count(DISTINCT number)", "min(number)", "max(number)"
    ).first() == (
        60_001,
        60_001,
        1,
        60_001,
    )


def test_weighted_sample_respects_weights_and_seed(spark):
    weights = {
        "uneven": {1: 1, 2: 6000, 3: 1, 4: 3000, 5: 998},
        "even": dict.fromkeys(range(7), 1),
        "one": {9: 5},
    }
    rows = [
        (name, x, weight)
        for name, weight_by_value in weights.items()
        for x, weight in weight_by_value.items()
    ]

    def draw_sample(rows, seed):
        ranges_df = cumulative_weight_ranges(
            spark.createDataFrame(rows, "name string, x int, weight long"),
            ["name"],
            "x",
        )
        return values(draw_weighted_sample(ranges_df, ["name"], "x", 20_000, seed))

    draws = draw_sample(rows, seed=1)
    assert len({(name, draw_id) for name, draw_id, _ in draws}) == len(draws) == 60_000
    counts = Counter((name, x) for name, _, x in draws)
    for name, x, weight in rows:
        probability = weight / sum(weights[name].values())
        assert abs(counts[name, x] - 20_000 * probability) <= 5 * math.sqrt(
            20_000 * probability * (1 - probability)
        )
    assert draw_sample(rows[::-1], seed=1) == draws != draw_sample(rows, seed=2)


def find_nearest_marked_node(edges, marked_nodes, start):
    visited, frontier, hops = {start}, {start}, 0
    while frontier:
        frontier = {dst for src, dst in edges if src in frontier} - visited
        visited, hops = visited | frontier, hops + 1
        if frontier & marked_nodes:
            return min(frontier & marked_nodes), hops
    return None, None


def test_nearest_marked_nodes_match_breadth_first_search(spark):
    rng = random.Random(0)
    graphs = {
        f"random {index}": (
            [(rng.randrange(20), rng.randrange(20)) for _ in range(30)],
            set(rng.sample(range(20), 3)),
        )
        for index in range(25)
    }
    graphs["long chain"] = ([(node, node + 1) for node in range(300)], {300})
    graphs["unmarked cycle"] = ([(1, 2), (2, 3), (3, 1), (4, 4)], {4})
    graphs["nearest is the start"] = ([(1, 2), (2, 1), (2, 3), (3, 4)], {1, 4})
    edges = [
        (name, *edge)
        for name, (graph_edges, _) in graphs.items()
        for edge in graph_edges
    ]
    marked_nodes = [
        (name, node) for name, (_, nodes) in graphs.items() for node in nodes
    ]
    nearest_df = find_nearest_marked_nodes(
        spark.createDataFrame(edges, "graph string, node int, next int"),
        spark.createDataFrame(marked_nodes, "graph string, node int"),
        ["graph"],
    )
    assert {
        key: (row.found, row.hops)
        for key, row in index_by_key(nearest_df, "graph", "node").items()
    } == {
        (name, node): find_nearest_marked_node(*graphs[name], node)
        for name, node, _ in edges
    }


def test_intervals_widen_with_confidence_and_classes_follow_thresholds(spark):
    df = spark.createDataFrame([(100.0, 400.0)], "output_mean double, total_var double")
    widths = [
        intervals.with_interval(df, level, logarithmic=False).first().width
        for level in (0.8, 0.9, 0.95)
    ]
    assert widths == pytest.approx(
        [40 * 1.281551566, 40 * 1.644853627, 40 * 1.959963985]
    )
    with pytest.raises(ValueError, match="confidence"):
        intervals.with_interval(df, 90)

    df = spark.createDataFrame([(0.9,), (1.0,), (2.0,), (None,)], "width double")
    class_cols = [
        intervals.uncertainty_class(F.col("width"), thresholds)
        for thresholds in ((1, 2), None)
    ]
    assert df.select(*class_cols).collect() == [
        ("good", None),
        ("ok", None),
        ("bad", None),
        (None, None),
    ]


def test_draw_scores_match_reference_formulas(spark):
    df = spark.createDataFrame(
        [(6.0, 0.3), (6.0, 0.0), (None, None)], "output_mean double, total_var double"
    )
    [scored_row] = intervals.with_draw_scores(df, draws=1000, seed=42).collect()
    draws = np.exp(6 + math.sqrt(0.3) * intervals.standard_normal_draws(1000, seed=42))
    sd = draws.std(ddof=1)
    z = (draws - draws.mean()) / sd
    density = np.exp(-z * z / 2) / math.sqrt(math.tau)
    crps = sd * (
        z * np.vectorize(math.erf)(z / math.sqrt(2))
        + 2 * density
        - 1 / math.sqrt(math.pi)
    )
    assert scored_row[2:] == pytest.approx(
        (draws.mean(), sd, -np.log(density / sd).sum(), crps.mean())
    )
