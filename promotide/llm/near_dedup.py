"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

Identical texts form a single graph *node*. Two nodes are linked if they share an LSH bucket and their exact
similarity meets the threshold. A duplicate class is a connected component of this graph. Classes are found
in two passes, without enumerating every pair in a bucket and without losing recall within it:

1. Verify each node against the pivot (smallest node id) of each of its buckets. This resolves groups of
   mutual near duplicates.
2. Search only the buckets that still contain multiple classes for cross-class links, in tiles of bounded size.
   Nodes in a bucket's largest class are never compared with each other.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promotide.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_parent_indices,
    salt_hashes,
)
from promotide.llm.components import connected_components
from promotide.llm.corpus import (
    DOCUMENT_KEY,
    attach,
    exclude_and_deduplicate,
    select_keyed_texts,
)
from promotide.llm.prob_minhash import ROUNDING_TOLERANCE, Bags, similarity_upper_bound
from promotide.llm.staging import Store, scratch_tables, materialize
from promotide.llm.text import Texts, iter_chunk_slices, iter_text_chunks


@dataclass(frozen=True)
class NearDuplicateRule:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with probability Jaccard similarity s shares a bucket with probability
    1 - (1 - s^registers_per_band)^bands, which is 99.99% at the threshold with default settings. ``tile_bytes``
    bounds the text size on each side of a tile and does not affect the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 24
    registers_per_band: int = 5
    tile_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.bands, self.registers_per_band) < 1
        ):
            raise ValueError(
                "The similarity must lie in (0, 1], and shingles and bands must not be empty"
            )


def _lsh_buckets(rule: NearDuplicateRule) -> Column:
    """Return the text's LSH bucket for each band, or an empty array if the text has no words."""

    def hash_bands(texts: Texts) -> pa.Array:
        bags = Bags.of(texts, rule.shingle_words)
        num_registers = rule.bands * rule.registers_per_band
        hashes = mix64(
            salt_hashes(
                bags.signatures(num_registers)[bags.sizes > 0],
                -1 - np.arange(num_registers),
            )
        )
        buckets = hashes.reshape(-1, rule.registers_per_band).sum(axis=1).view(np.int64)
        return pa.ListArray.from_arrays(
            lengths_to_offsets((bags.sizes > 0) * rule.bands), buckets
        )

    @F.arrow_udf("array<bigint>")
    def compute_buckets(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [hash_bands(Texts.of(texts[rows])) for rows in iter_chunk_slices(texts)]
        )

    return compute_buckets("text")


def _verify_candidate_pairs(
    pairs: DataFrame, node_texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Keep the (``node``, ``pivot``) pairs whose exact similarity meets the threshold."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], batch["pivot_text"]):
                chunk = batch[rows]
                bags = Bags.of(
                    Texts.of(pa.concat_arrays([chunk["text"], chunk["pivot_text"]])),
                    rule.shingle_words,
                )
                similarities = np.array(
                    [
                        bags.similarity(row, len(chunk) + row)
                        for row in range(len(chunk))
                    ]
                )
                yield chunk.select(["node", "pivot"]).filter(
                    similarities >= rule.similarity - ROUNDING_TOLERANCE
                )

    return (
        pairs.join(node_texts.toDF("pivot", "pivot_text"), "pivot")
        .join(node_texts, "node")
        .mapInArrow(verify_batches, "node bigint, pivot bigint")
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _find_unresolved_buckets(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Find buckets with multiple classes, deduplicate them by member set and compute their tile grid dimensions.

    Nodes outside the largest class are partitioned into ``height`` rows, and all nodes into ``width`` columns.
    """
    return (
        members.groupBy("bucket", "root")
        .agg(F.sum("size").alias("size"), F.bit_xor(F.xxhash64("node")).alias("roll"))
        .groupBy("bucket")
        .agg(
            F.expr("max((size, root)).root AS largest"),
            F.expr(f"ceil((sum(size) - max(size)) / {tile_bytes}) AS height"),
            F.expr(f"ceil(sum(size) / {tile_bytes}) AS width"),
            F.bit_xor("roll").alias("roll"),
        )
        .where("height > 0")
        .groupBy("roll", "largest", "height", "width")
        .agg(F.min("bucket").alias("bucket"))
        .drop("roll")
    )


def _find_prunable_members(
    members: DataFrame, node_texts: DataFrame, rule: NearDuplicateRule, store: Store
) -> DataFrame:
    """Find members of large buckets that share too few shingles with other classes to meet the threshold.

    This lets pages that share only boilerplate be pruned in linear time, before the tiled pairwise comparison.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, texts in iter_text_chunks(batches):
            bags = Bags.of(texts, rule.shingle_words)
            columns = [
                *nodes.take(lengths_to_parent_indices(bags.sizes)).columns,
                bags.shingles.view(np.int64),
                bags.weights,
            ]
            yield pa.record_batch(columns, ["node", "root", "shingle", "weight"])

    texts = members.select("node", "root").distinct().join(node_texts, "node")
    shingles = texts.mapInArrow(
        explode_shingles, "node bigint, root bigint, shingle bigint, weight double"
    )
    shared_shingles = store(
        shingles.groupBy("shingle")
        .agg(F.expr("min(root) < max(root) AS crosses"))
        .where("crosses")
    )
    node_overlaps = (
        shingles.join(shared_shingles, "shingle")
        .groupBy("node")
        .agg(F.sum("weight").alias("reach"))
    )
    member_overlaps = store(
        members.select("bucket", "node")
        .join(node_overlaps, "node", "left")
        .fillna({"reach": 0})
    )
    max_overlaps = store(
        member_overlaps.groupBy("bucket").agg(F.max("reach").alias("best"))
    )
    is_prunable = (
        similarity_upper_bound(F.col("reach"), F.col("best"))
        < rule.similarity - ROUNDING_TOLERANCE
    )
    return (
        member_overlaps.join(max_overlaps, "bucket")
        .where(is_prunable)
        .select("bucket", "node")
    )


def _find_cross_class_links(
    members: DataFrame, node_texts: DataFrame, rule: NearDuplicateRule, store: Store
) -> DataFrame:
    """Search every bucket with multiple classes and return the root pairs of linked classes."""

    def search_tile(tile: pa.Table) -> pa.Table:
        bags = Bags.of(Texts.of(tile["text"]), rule.shingle_words)
        roots = tile["root"].to_numpy()
        pairs = np.array(
            list(bags.bridges(roots, tile["asks"].to_numpy(), rule.similarity)),
            np.int64,
        )
        return pa.table(list(roots[pairs.reshape(-1, 2).T]), ["root", "other_root"])

    buckets = store(_find_unresolved_buckets(members, rule.tile_bytes))
    large_buckets = buckets.where("height > 1").select("bucket")
    if not large_buckets.isEmpty():
        prunable_members = _find_prunable_members(
            members.join(large_buckets, "bucket"), node_texts, rule, store
        )
        members = store(members.join(prunable_members, ["bucket", "node"], "left_anti"))
        buckets = store(_find_unresolved_buckets(members, rule.tile_bytes))
    column_tiles = "transform(sequence(0L, height - 1), i -> (i AS i, own_column AS j))"
    row_tiles = "transform(sequence(0L, width - 1), j -> (own_row AS i, j AS j))"
    return (
        members.join(buckets, "bucket")
        .withColumn(
            "own_row", F.expr("IF(root != largest, pmod(xxhash64(node), height), NULL)")
        )
        .withColumn("own_column", F.expr("pmod(xxhash64(node), width)"))
        .join(node_texts, "node")
        .selectExpr(
            "*",
            f"inline(IF(own_row IS NULL, {column_tiles}, array_union({column_tiles}, {row_tiles})))",
        )
        .selectExpr("bucket", "i", "j", "root", "own_row <=> i AS asks", "text")
        .groupBy("bucket", "i", "j")
        .applyInArrow(search_tile, "root bigint, other_root bigint")
    )


def _find_class_roots(
    nodes: DataFrame, texts: DataFrame, rule: NearDuplicateRule, store: Store
) -> DataFrame:
    """Map each linked ``node`` to the ``root`` of its duplicate class."""
    node_buckets = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    pivots = store(
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("nodes"))
        .where("nodes > 1")
        .drop("nodes")
    )
    members = store(node_buckets.join(pivots, "bucket"))
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "node", *DOCUMENT_KEY
    )
    node_texts = store(
        candidates.join(texts, DOCUMENT_KEY)
        .dropDuplicates([*DOCUMENT_KEY, "node"])
        .select("node", "text")
    )
    non_pivots = members.where(F.col("node") != F.col("pivot"))
    pivot_links = store(
        _verify_candidate_pairs(
            non_pivots.select("node", "pivot").distinct(), node_texts, rule
        )
    )
    roots = connected_components(pivot_links, store)
    cross_links = store(
        _find_cross_class_links(
            _with_root(non_pivots.drop("pivot"), roots), node_texts, rule, store
        )
    )
    return (
        roots
        if cross_links.isEmpty()
        else connected_components(roots.union(cross_links), store)
    )


def find_duplicate_classes(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return ``class_id``, ``class_size`` and ``is_representative`` for each document with a non-null id and text.

    The document with the smallest id in each class is its representative, and that id is the class id.
    """
    texts = select_keyed_texts(docs).where("doc_id IS NOT NULL AND text IS NOT NULL")
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        size = F.length("text").alias("size")
        hashed = store(
            texts.select(
                *DOCUMENT_KEY, digest, size, _lsh_buckets(rule).alias("buckets")
            )
        )
        # Node ids are nondeterministic but stable once materialized; the classes don't depend on them.
        nodes = store(
            hashed.groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.first(F.struct("text_hash", "size", "buckets")).alias("alike"),
            )
            .select(
                F.monotonically_increasing_id().alias("node"),
                "digest",
                "doc_id",
                "alike.*",
            )
        )
        node_roots = _with_root(
            nodes.select("node", "digest"), _find_class_roots(nodes, texts, rule, store)
        )
        members = store(
            hashed.select(*DOCUMENT_KEY, "digest")
            .distinct()
            .join(node_roots, "digest")
            .select(*DOCUMENT_KEY, "root")
        )
        classes = store(
            members.groupBy("root").agg(
                F.min(F.struct(*DOCUMENT_KEY)).alias("first"), F.count("*").alias("n")
            )
        )
        class_exprs = [
            "first.doc_id AS class_id",
            "n AS class_size",
            "first = (doc_id, text_hash) AS is_representative",
        ]
        return materialize(
            members.join(classes, "root").selectExpr(*DOCUMENT_KEY, *class_exprs),
            "duplicate-classes",
        )


def classify_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Add ``class_id``, ``class_size`` and ``is_representative``, overwriting existing columns with those names.

    Texts are compared without truncation, ignoring ASCII case, ASCII punctuation and whitespace. A text shorter
    than a shingle counts as one shingle. A text with no words, such as the empty string, matches only exact
    duplicates. A row with a null text or id forms a singleton class. Duplicate rows count as one document and
    get the same result. Empty input produces empty output.
    """
    defaults = {
        "class_id": F.col("doc_id").cast("long"),
        "class_size": F.lit(1),
        "is_representative": F.lit(True),
    }
    classified = attach(docs, find_duplicate_classes(docs, rule))
    return classified.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Deduplicate documents, keeping a single unmodified row for the representative of each class."""
    return exclude_and_deduplicate(
        docs, find_duplicate_classes(docs, rule).where("NOT is_representative")
    )
