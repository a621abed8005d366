"""Model inspection: measure feature effects by rescoring rows with perturbed feature values."""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promotide.domain import LINE, SHOP
from promotide.functions.hashing import seeded_hash
from promotide.models.forecaster import Forecaster
from promotide.models.leaves import LeafTable
from promotide.models.training_data import task_count
from promotide.operators.ordering import with_running_total
from promotide.operators.quantiles import value_counts
from promotide.sources.workspace import checkpoint

# Features are permuted within random groups of about this many rows to keep each window sort small.
_LINES_PER_SWAP_GROUP = 100


def _with_donor_inputs(
    df: DataFrame, names: Sequence[str], num_variants: int, seed: int
) -> DataFrame:
    """Add a ``donor`` struct holding the feature values of another randomly chosen row.

    The result is repartitioned for scoring ``num_variants`` variants of each row.
    """
    row_count = df.count()
    donor_window = Window.partitionBy("swap_group").orderBy(
        seeded_hash(seed + 1, *LINE), *LINE
    )
    feature_struct = F.struct(*names)
    return (
        df.withColumn(
            "swap_group",
            F.pmod(
                seeded_hash(seed, *LINE),
                math.ceil(row_count / _LINES_PER_SWAP_GROUP) or 1,
            ),
        )
        .repartition(
            task_count(df.sparkSession, row_count * num_variants), "swap_group"
        )
        .withColumn(
            "donor",
            F.coalesce(
                F.lead(feature_struct).over(donor_window),
                F.first(feature_struct).over(donor_window),
            ),
        )
        .withColumn("line", F.struct(*LINE))
    )


def _score_with_swaps(
    model: Forecaster, df: DataFrame, swaps: Sequence[Sequence[str]], seed: int
) -> DataFrame:
    """Score each row unchanged (``output``) and once per set of permuted features (``swapped``).

    A row takes all its permuted values from the same random donor row. ``swap`` is the index into ``swaps``.
    """
    model, names = model.for_rescoring(df.sparkSession), model.spec.inputs.names
    with_donors_df = _with_donor_inputs(df, names, len(swaps), seed)

    def build_swap_expr(name: str) -> str:
        indices = ", ".join(
            str(index)
            for index, swapped_features in enumerate(swaps)
            if name in swapped_features
        )
        return f"if(swap IN ({indices}), donor.{name}, {name}) AS {name}"

    variants_df = (
        model.with_output(with_donors_df)
        .selectExpr("*", f"explode(sequence(0, {len(swaps) - 1})) AS swap")
        .selectExpr(
            "swap_group",
            "line",
            "target",
            "output",
            "swap",
            *map(build_swap_expr, names),
        )
    )
    return model.with_output(variants_df, "swapped").drop(*names)


def _compute_swap_effects(
    model: Forecaster, df: DataFrame, swaps: Sequence[Sequence[str]], seed: int
) -> DataFrame:
    """Return an ``effects`` array per ``line`` with the change in model output for each swap."""
    model, names = model.for_rescoring(df.sparkSession), model.spec.inputs.names
    if not isinstance(model.point_model, LeafTable):
        effects = F.expr(
            "sort_array(collect_list(struct(swap, swapped - output AS effect))).effect AS effects"
        )
        return (
            _score_with_swaps(model, df, swaps, seed)
            .groupBy("swap_group", "line")
            .agg(effects)
        )
    # Spark loses partitioning information after a Python UDF, so one row per swap would need a shuffle to regroup.
    codes = model.encoder.codes()
    swap_mask = np.array([np.isin(names, swap) for swap in swaps])
    with_donors_df = _with_donor_inputs(df, names, len(swaps), seed).select(
        "line", codes.alias("_own"), "donor.*"
    )
    return with_donors_df.select(
        "line",
        model.point_model.swap_effects(F.col("_own"), codes, swap_mask).alias(
            "effects"
        ),
    )


def permutation_importance(model: Forecaster, df: DataFrame, seed: int) -> DataFrame:
    """Compute permutation importance per shop: the increase in label-scale RMSE when one feature is permuted."""
    names = model.spec.inputs.names
    label = model.spec.label()
    squared_error = F.pow(F.col("output") - label, 2)
    return (
        _score_with_swaps(model, df, [[name] for name in names], seed)
        .groupBy(f"line.{SHOP}", F.lit(names)[F.col("swap")].alias("feature"))
        .agg(
            F.count("*").alias("n_test"),
            F.avg(squared_error).alias("mse"),
            F.avg(F.pow(F.col("swapped") - label, 2) - squared_error).alias("growth"),
        )
        .select(
            SHOP,
            "feature",
            "n_test",
            F.sqrt(F.max("mse").over(Window.partitionBy(SHOP))).alias("base_loss"),
            F.expr("sqrt(greatest(mse + growth, 0)) - sqrt(mse) AS loss_change"),
        )
    )


def interaction_strength(model: Forecaster, df: DataFrame, seed: int) -> DataFrame:
    """Compute the interaction strength of each feature pair per shop.

    ``strength`` is the root mean square difference, in model output, between the effect of permuting both
    features and the sum of their individual effects. It is 0 for purely additive features.
    """
    names = model.spec.inputs.names
    pairs = list(combinations(range(len(names)), 2))
    swaps = [*([name] for name in names), *([names[a], names[b]] for a, b in pairs)]
    pair_structs_sql = ", ".join(
        f"struct('{names[a]}' AS feature_a, '{names[b]}' AS feature_b, {a} AS a, {b} AS b, {joint_index} AS both)"
        for joint_index, (a, b) in enumerate(pairs, start=len(names))
    )
    return (
        _compute_swap_effects(model, df, swaps, seed)
        .selectExpr(f"line.{SHOP}", "effects", f"inline(array({pair_structs_sql}))")
        .groupBy(SHOP, "feature_a", "feature_b")
        .agg(
            F.count("*").alias("n_test"),
            F.expr(
                "sqrt(avg(pow(effects[both] - effects[a] - effects[b], 2))) AS strength"
            ),
        )
    )


def response_by_bin(
    model: Forecaster, df: DataFrame, feature: str, bins: int
) -> DataFrame:
    """Compute the mean target, mean prediction and partial dependence per quantile bin of a numeric feature.

    Nulls go to bin -1. ``varied_prediction`` scores all rows with the feature set to the bin's mean.
    Averages are taken on the label scale, so they are geometric means for a log-scale model.
    """
    spec, spark = model.spec, df.sparkSession
    model = model.for_rescoring(spark)
    bin_lookup_df = with_running_total(
        value_counts(df, [], feature), [], [feature], "weight"
    ).selectExpr(feature, f"int({bins} * before div total) AS bin")
    observed_df = checkpoint(
        model.with_output(df)
        .groupBy(feature)
        .agg(
            F.count("*").alias("n"),
            F.sum(spec.label()).alias("labels"),
            F.sum("output").alias("outputs"),
        )
        .join(bin_lookup_df, feature, "left")
        .withColumn("x", F.col(feature).cast("double"))
        .groupBy(F.expr("coalesce(bin, -1) AS bin"))
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("min(x) AS min_x"),
            F.expr("least(greatest(sum(n * x) / sum(n), min(x)), max(x)) AS mean_x"),
            F.expr("max(x) AS max_x"),
            spec.in_units(F.expr("sum(labels) / sum(n)")).alias("mean_target"),
            spec.in_units(F.expr("sum(outputs) / sum(n)")).alias("mean_prediction"),
        )
    )
    bin_stats = observed_df.select("bin", "mean_x", "n").collect()
    grid_points = [
        F.struct(
            F.lit(row.bin).alias("bin"), F.lit(row.mean_x).cast("double").alias(feature)
        )
        for row in bin_stats
    ]
    variants_df = (
        df.select(*spec.inputs.without(feature).names)
        .repartition(
            task_count(spark, len(bin_stats) * sum(row.n for row in bin_stats))
        )
        .select("*", F.inline(F.array(*grid_points)))
    )
    means_df = (
        model.with_output(variants_df)
        .groupBy("bin")
        .agg(spec.in_units(F.avg("output")).alias("varied_prediction"))
    )
    return observed_df.join(means_df, "bin")
