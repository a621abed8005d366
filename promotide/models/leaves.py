"""Leaf traversal and lookup tables for fitted boosted trees, used by explanations that rescore rows many times."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promotide.models.boosting import TreeEnsemble
from promotide.models.inputs import Encoder
from promotide.sources.workspace import scratch_folder
from promotide.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Features that fail a split condition on the path to a leaf are tracked in a one-byte bitmask.
MAX_DEPTH = 8

_LEAVES_PER_WORD = 64

# Small enough for a batch's leaf bitmasks to stay in the CPU cache.
_ROWS_PER_LOOKUP = 128


class Node(NamedTuple):
    """A tree node, which is a leaf if ``left`` is negative.

    ``rule`` is either a threshold or a mask of the categories that go left, whose last entry is for unseen categories.
    """

    value: float
    left: int
    right: int
    feature: int
    rule: float | np.ndarray


def read_trees(spark: SparkSession, model: TreeEnsemble) -> list[list[Node]]:
    """Save the model temporarily and read back its tree nodes, which Spark ML only exposes in saved models."""
    with scratch_folder(spark, "trees") as temp_dir:
        model.trees.save(f"{temp_dir}/model")
        nodes_df = (
            spark.read.parquet(f"{temp_dir}/model/data")
            .select("treeID", "nodeData.*")
            .select("*", "split.*")
        )
        nodes = nodes_df.drop("split", "impurityStats").toArrow()
    weights = model.trees.treeWeights
    trees = [[] for _ in weights]
    for node in nodes.sort_by("id").to_pylist():
        split_values = node["leftCategoriesOrThreshold"]
        tree_id = node["treeID"]
        n_categories = node["numCategories"]
        rule = (
            np.append(
                np.isin(np.arange(n_categories), split_values),
                len(split_values) > n_categories // 2,
            )
            if n_categories > 0
            else sum(split_values)
        )
        value = node["prediction"] * weights[tree_id]
        trees[tree_id].append(
            Node(
                value, node["leftChild"], node["rightChild"], node["featureIndex"], rule
            )
        )
    return trees


def walk_leaves(
    tree: list[Node], columns: np.ndarray
) -> Iterator[tuple[float, tuple[int, ...], np.ndarray]]:
    """Yield each leaf's value, the features on its path, and a per-row bitmask of those that fail a split condition."""
    stack = [(tree[0], (), np.zeros(columns.shape[1], np.uint8))]
    while stack:
        node, path_features, failure_masks = stack.pop()
        if node.left < 0:
            yield node.value, path_features, failure_masks
            continue
        path_features = (
            path_features
            if node.feature in path_features
            else (*path_features, node.feature)
        )
        bit = np.uint8(1 << path_features.index(node.feature))
        values = columns[node.feature]
        goes_left = (
            node.rule[values.astype(int)]
            if isinstance(node.rule, np.ndarray)
            else values <= node.rule
        )
        stack.append((tree[node.left], path_features, failure_masks | ~goes_left * bit))
        stack.append((tree[node.right], path_features, failure_masks | goes_left * bit))


def as_columns(codes: pd.Series) -> np.ndarray:
    """Transpose encoded rows into one contiguous array per feature."""
    return np.ascontiguousarray(np.stack(codes).T)


def _compute_bin_upper_bounds(trees: list[list[Node]], encoder: Encoder) -> np.ndarray:
    """Return each feature's inclusive bin upper bounds in ascending order. No split separates values within a bin."""
    upper_bounds = [
        set(range(-1, len(encoder.categories[name])))
        for name in encoder.inputs.categorical
    ]
    upper_bounds += [{np.inf} for _ in encoder.inputs.numeric]
    for node in chain.from_iterable(trees):
        if node.left >= 0 and not isinstance(node.rule, np.ndarray):
            upper_bounds[node.feature].add(node.rule)
    max_bins = max(map(len, upper_bounds))
    return np.array(
        [
            np.pad(sorted(bounds), (0, max_bins - len(bounds)), "edge")
            for bounds in upper_bounds
        ],
        float,
    )


def _sum_leaf_values(
    ends: np.ndarray, allowed: np.ndarray, values: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Sum the values of the leaves each row reaches, found by intersecting its features' leaf bitmasks."""
    bin_indices = np.array(list(map(np.searchsorted, ends, columns)))
    totals = np.empty(columns.shape[1])
    offsets = np.arange(0, values.size, values.shape[1])
    for start in range(0, len(totals), _ROWS_PER_LOOKUP):
        row_slice = slice(start, start + _ROWS_PER_LOOKUP)
        leaf_masks = allowed[0][bin_indices[0, row_slice]]
        for masks_by_bin, feature_bins in zip(
            allowed[1:], bin_indices[1:, row_slice], strict=True
        ):
            leaf_masks &= masks_by_bin[feature_bins]
        # A word with no bits set indexes the padding slot after its leaves, whose value is 0.
        totals[row_slice] = values.take(
            offsets + np.bitwise_count(leaf_masks - np.uint64(1))
        ).sum(axis=1)
    return totals


@dataclass(frozen=True, eq=False)
class LeafTable:
    """Lookup table for boosted trees that maps each feature bin to a bitmask of reachable leaves.

    A row reaches the leaves in the intersection of its features' bitmasks. The table size depends only on the model.
    """

    intercept: float
    ends: np.ndarray
    allowed: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, spark: SparkSession, model: TreeEnsemble, encoder: Encoder
    ) -> "LeafTable":
        """Build the table from fitted trees. Trees never share a word, so a row has at most one bit set per word."""
        trees = read_trees(spark, model)
        upper_bounds = _compute_bin_upper_bounds(trees, encoder)
        leaf_masks = []
        leaf_values = []
        for tree in trees:
            for leaf_index, (value, path_features, failure_masks) in enumerate(
                walk_leaves(tree, upper_bounds)
            ):
                bit = leaf_index % _LEAVES_PER_WORD
                if bit == 0:
                    leaf_masks.append(np.zeros(upper_bounds.shape, np.uint64))
                    leaf_values.append(np.zeros(_LEAVES_PER_WORD + 1))
                reachable = np.ones(upper_bounds.shape, np.uint64)
                reachable[list(path_features)] = np.unpackbits(
                    ~failure_masks[None], axis=0, bitorder="little"
                )[: len(path_features)]
                leaf_masks[-1] |= reachable << np.uint64(bit)
                leaf_values[-1][bit] = value
        return cls(
            model.intercept,
            upper_bounds,
            np.stack(leaf_masks, axis=-1),
            np.array(leaf_values),
        )

    def with_output(self, df: DataFrame, encoder: Encoder, name: str) -> DataFrame:
        """Add the trees' output as the column ``name``."""
        sum_leaves = partial(_sum_leaf_values, self.ends, self.allowed, self.values)

        @F.pandas_udf("double")
        def score_batch(codes: pd.Series) -> pd.Series:
            return pd.Series(sum_leaves(as_columns(codes)))

        return df.withColumn(name, score_batch(encoder.codes()) + self.intercept)

    def swap_effects(
        self, original: Column, replacement: Column, swap_masks: np.ndarray
    ) -> Column:
        """Return the change in output for each mask in ``swap_masks``, taking masked features from ``replacement``."""
        sum_leaves = partial(_sum_leaf_values, self.ends, self.allowed, self.values)

        @F.pandas_udf("array<double>")
        def compute_effects(
            original_codes: pd.Series, replacement_codes: pd.Series
        ) -> pd.Series:
            original_columns = as_columns(original_codes)
            replacement_columns = as_columns(replacement_codes)
            swapped_outputs = np.array(
                [
                    sum_leaves(
                        np.where(mask[:, None], replacement_columns, original_columns)
                    )
                    for mask in swap_masks
                ]
            )
            return pd.Series(list((swapped_outputs - sum_leaves(original_columns)).T))

        return compute_effects(original, replacement)
