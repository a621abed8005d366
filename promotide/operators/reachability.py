"""Shortest-path search for marked nodes in directed graphs, supporting cycles and paths of any length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promotide.operators.ordering import top_n_per_group
from promotide.sources.workspace import checkpoint


def find_nearest_marked_nodes(
    edges_df: DataFrame, marked_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each node with an outgoing edge, find the nearest marked node by hop count, excluding itself.

    ``edges_df`` has the columns ``node`` and ``next``, ``marked_df`` has one row per marked ``node``, and
    ``keys`` identify independent graphs. The result has ``node``, ``found`` (the smallest on ties),
    ``hops`` and the found node's other columns. The match columns are null if no marked node is reachable.
    """
    marked_df = checkpoint(marked_df)
    flags_df = marked_df.select(*keys, "node", F.lit(True).alias("is_marked"))
    flagged_edges_df = checkpoint(
        edges_df.distinct()
        .join(
            flags_df.withColumnsRenamed({"node": "next", "is_marked": "arrives"}),
            [*keys, "next"],
            "left",
        )
        .join(flags_df, [*keys, "node"], "left")
        .fillna(False, ["arrives", "is_marked"])
        .withColumn("length", F.lit(1))
    )
    one_hop_df = flagged_edges_df.where("arrives").selectExpr(
        *keys, "node", "is_marked", "next AS found", "1 AS hops"
    )
    to_unmarked_df = flagged_edges_df.where("NOT arrives")
    # The path to the nearest marked node has only unmarked intermediate nodes, so iterate over just those.
    nearest_df = _propagate_two_nearest(
        one_hop_df.where("NOT is_marked").drop("is_marked"),
        to_unmarked_df.where("NOT is_marked AND node != next").select(
            *keys, "node", "next", "length"
        ),
        keys,
    )
    candidates_df = one_hop_df.drop("is_marked").unionByName(
        _extend_paths(to_unmarked_df, nearest_df, keys, "left")
    )
    return (
        candidates_df.groupBy(*keys, "node")
        .agg(F.expr("min(struct(hops, found)) FILTER (WHERE found != node) AS best"))
        .select(*keys, "node", "best.found", "best.hops")
        .join(marked_df.withColumnRenamed("node", "found"), [*keys, "found"], "left")
    )


def _extend_paths(
    paths_df: DataFrame, nearest_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Propagate the nearest marked nodes from each path's destination to its source, adding the path length."""
    dst_df = nearest_df.selectExpr(*keys, "node AS next", "found", "hops")
    return paths_df.join(dst_df, [*keys, "next"], how).selectExpr(
        *keys, "node", "found", "hops + length AS hops"
    )


def _propagate_two_nearest(
    one_hop_df: DataFrame, edges_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Propagate the two nearest marked nodes backwards along ``edges_df`` until convergence.

    Two are kept because the nearest may be the search's start node. Besides its edges, each node follows
    one shortcut that doubles in length per iteration (pointer jumping), so a simple chain of n edges
    takes about log2(n) iterations, each holding at most a few rows per edge.
    """
    node_keys = [*keys, "node"]
    nearest_df = top_n_per_group(one_hop_df, node_keys, ["hops", "found"], 2).drop(
        "position"
    )
    shortcuts_df = edges_df.groupBy(*node_keys).agg(
        F.min("next").alias("next"), F.lit(1).alias("length")
    )
    while True:
        next_shortcuts_df = shortcuts_df.selectExpr(
            *keys, "node AS next", "next AS end", "length AS rest"
        )
        shortcuts_df = checkpoint(
            shortcuts_df.join(next_shortcuts_df, [*keys, "next"])
            .selectExpr(*node_keys, "end AS next", "length + rest AS length")
            .where(f"node != next AND length < {2**29}")
        )
        candidates_df = _extend_paths(
            edges_df.unionByName(shortcuts_df), nearest_df, keys
        )
        merged_df = (
            nearest_df.withColumn("known_hops", F.col("hops"))
            .unionByName(candidates_df, allowMissingColumns=True)
            .groupBy(*node_keys, "found")
            .agg(
                F.expr("min(hops) AS hops"),
                F.expr("NOT min(hops) <=> min(known_hops) AS improved"),
            )
        )
        top_two_df = checkpoint(
            top_n_per_group(merged_df, node_keys, ["hops", "found"], 2)
        )
        nearest_df = top_two_df.select(*node_keys, "found", "hops")
        if top_two_df.where("improved").isEmpty():
            return nearest_df
