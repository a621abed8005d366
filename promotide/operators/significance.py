"""One-sided two-sample tests of whether ``col_a`` tends to be greater than ``col_b``.

The samples are unpaired: nulls are dropped from each column independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promotide.functions.normal import normal_cdf
from promotide.functions.student import with_student_tail
from promotide.operators.ordering import with_running_total

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-12


def _zero_small_p_values(results_df: DataFrame) -> DataFrame:
    return results_df.withColumn(
        "p_value", F.expr(f"if(p_value < {MIN_P_VALUE}, 0D, p_value)")
    )


def welch_test(
    samples_df: DataFrame, keys: Sequence[str], col_a: str = "a", col_b: str = "b"
) -> DataFrame:
    """Run Welch's t-test per group. ``t``, ``df`` and ``p_value`` are null if both samples have zero variance."""

    def build_summary_stats(suffix: str, value_col: str) -> list[Column]:
        is_constant = (F.count(value_col) > 1) & (F.min(value_col) == F.max(value_col))
        return [
            F.count(value_col).alias(f"n_{suffix}"),
            F.avg(value_col).alias(f"mean_{suffix}"),
            F.when(is_constant, 0.0)
            .otherwise(F.stddev_samp(value_col))
            .alias(f"sd_{suffix}"),
        ]

    squared_se_a = "(sd_a * sd_a / n_a)"
    squared_se_b = "(sd_b * sd_b / n_b)"
    stats_df = (
        samples_df.groupBy(*keys)
        .agg(*build_summary_stats("a", col_a), *build_summary_stats("b", col_b))
        .selectExpr(
            "*",
            f"try_divide(mean_a - mean_b, sqrt({squared_se_a} + {squared_se_b})) AS t",
            f"""try_divide(
                    pow({squared_se_a} + {squared_se_b}, 2),
                    try_divide(pow({squared_se_a}, 2), n_a - 1) + try_divide(pow({squared_se_b}, 2), n_b - 1)
                ) AS df""",
        )
    )
    return _zero_small_p_values(with_student_tail(stats_df, "t", "df", "p_value"))


def rank_sum_test(
    samples_df: DataFrame, keys: Sequence[str], col_a: str = "a", col_b: str = "b"
) -> DataFrame:
    """Run the Mann-Whitney U test per group, using the normal approximation with tie and continuity corrections.

    ``u`` counts the pairs in which ``col_a`` is greater, with ties counting as one half. It is computed
    from cumulative counts over the distinct values, which avoids a cross join. ``z`` and ``p_value``
    are null if all values are equal.
    """
    value_counts_df = (
        samples_df.unpivot(list(keys), [col_a, col_b], "side", "value")
        .where("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(
            F.count_if(F.col("side") == col_a).alias("in_a"),
            F.count_if(F.col("side") == col_b).alias("in_b"),
        )
    )
    n_pairs = "(double(n_a) * n_b)"
    n_total = "double(n_a + n_b)"
    variance = (
        f"{n_pairs} / 12 * ({n_total} + 1 - tie_term / ({n_total} * ({n_total} - 1)))"
    )
    stats_df = (
        with_running_total(value_counts_df, keys, ["value"], "in_b")
        .groupBy(*keys)
        .agg(
            F.expr("sum(in_a) AS n_a"),
            F.expr("sum(in_b) AS n_b"),
            F.expr("sum(in_a * (before + in_b / 2)) AS u"),
            F.expr("sum(pow(in_a + in_b, 3) - (in_a + in_b)) AS tie_term"),
            F.expr("count(*) > 1 AS varies"),
        )
        .selectExpr(
            *keys,
            "n_a",
            "n_b",
            "u",
            f"CASE WHEN varies THEN try_divide(u - {n_pairs} / 2 - 0.5, sqrt({variance})) END AS z",
        )
    )
    return _zero_small_p_values(stats_df.withColumn("p_value", normal_cdf(-F.col("z"))))
