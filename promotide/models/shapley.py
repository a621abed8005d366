"""Exact Shapley values for boosted trees, using a background dataset of any size.

Whether a combination of an explained row and a background row reaches a leaf depends only on each
row's failure mask: the features that fail a split condition on the path to that leaf. One pass counts
the background masks per leaf, and a second looks up each explained row's mask, avoiding a cross join.
"""

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promotide.models.forecaster import Forecaster
from promotide.models.leaves import MAX_DEPTH, Node, as_columns, read_trees, walk_leaves
from promotide.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def _leaf_shapley_values(n_features: int) -> np.ndarray:
    """Return Shapley values for reaching a leaf, indexed by feature, explained row mask and background row mask.

    The leaf is reached when the features taken from the explained row include all those that fail in
    the background row and none that fail in the explained row.
    """
    shapley_values = np.zeros((n_features, 2**n_features, 2**n_features))
    for feature_index, row_mask, background_mask in np.ndindex(shapley_values.shape):
        if (
            row_mask & background_mask == 0
            and (row_mask | background_mask) >> feature_index & 1
        ):
            n_required = background_mask.bit_count()
            n_excluded = row_mask.bit_count()
            signed_count = (
                n_required if background_mask >> feature_index & 1 else -n_excluded
            )
            shapley_values[feature_index, row_mask, background_mask] = 1 / (
                comb(n_required + n_excluded, n_required) * signed_count
            )
    return shapley_values


def _count_background_patterns(
    trees: list[list[Node]], background_df: DataFrame
) -> list[np.ndarray]:
    """Count background rows by failure mask, returning one array per tree with its leaves' counts concatenated."""

    def count_masks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for batch in batches:
            columns = as_columns(batch["codes"])
            for tree_id, tree in enumerate(trees):
                leaves = walk_leaves(tree, columns)
                counts = [
                    np.bincount(failure_masks, minlength=2 ** len(path_features))
                    for _, path_features, failure_masks in leaves
                ]
                totals[tree_id] = totals.get(tree_id, 0.0) + np.concatenate(counts)
        if totals:
            yield pd.DataFrame({"tree": list(totals), "counts": list(totals.values())})

    counts_df = (
        background_df.mapInPandas(count_masks, "tree int, counts array<double>")
        .groupBy("tree")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(F.col("counts")))).alias(
                "counts"
            )
        )
    )
    return list(counts_df.toArrow().sort_by("tree")["counts"].to_numpy())


def with_contributions(
    model: Forecaster, df: DataFrame, background_df: DataFrame
) -> DataFrame:
    """Add per-feature ``contributions`` that sum to the row's output minus the mean background output.

    The model and its mask counts are serialised to the tasks. Their size is bounded by the hyperparameters.
    """
    depth = model.spec.learner.depth
    encoder = model.encoder
    if depth > MAX_DEPTH:
        raise ValueError(
            f"Attributions need trees of depth {MAX_DEPTH} at most, not {depth}"
        )
    trees = read_trees(df.sparkSession, model.point_model)
    mask_counts = _count_background_patterns(
        trees, background_df.select(encoder.codes().alias("codes"))
    )
    shapley_tables = [
        _leaf_shapley_values(n_features) for n_features in range(depth + 1)
    ]

    @F.pandas_udf("array<double>")
    def compute_contributions(codes: pd.Series) -> pd.Series:
        columns = as_columns(codes)
        contributions = np.zeros_like(columns)
        for tree, remaining_counts in zip(trees, mask_counts, strict=True):
            for value, path_features, failure_masks in walk_leaves(tree, columns):
                leaf_counts = remaining_counts[: 2 ** len(path_features)]
                remaining_counts = remaining_counts[2 ** len(path_features) :]
                contributions_by_mask = shapley_tables[len(path_features)] @ (
                    leaf_counts * (value / leaf_counts.sum())
                )
                contributions[list(path_features)] += contributions_by_mask.take(
                    failure_masks, axis=1
                )
        return pd.Series(list(contributions.T))

    return df.withColumn("contributions", compute_contributions(encoder.codes()))
