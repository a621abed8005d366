"""Tests for ProbMinHash signatures, connected components and near-duplicate clustering."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from promotide.llm import queries
from promotide.llm.components import connected_components
from promotide.llm.corpus import exclude_and_deduplicate, read_table
from promotide.llm.near_dedup import (
    NearDuplicateRule,
    classify_near_duplicates,
    drop_near_duplicates,
)
from promotide.llm.prob_minhash import Bags, similarity_upper_bound
from promotide.llm.staging import scratch_tables
from promotide.llm.text import Texts
from promotide.sources.memory import create_local_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    replace_words,
    create_corpus_df,
    document_keys,
    make_documents,
    edge_case_rows,
    split_words,
    random_text,
    same_rows,
)


def shingle_counts(text):
    words = split_words(text)
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def probability_jaccard(left, right):
    x, y = (
        np.array([counts[shingle] for shingle in left.keys() | right.keys()])
        for counts in (left, right)
    )
    pairs = Counter(
        (left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return sum(
        count / np.maximum(x / x_i, y / y_i).sum()
        for (x_i, y_i), count in pairs.items()
    )


def smallest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def cluster_brute_force(rows):
    bags = {doc_id: shingle_counts(text) for doc_id, text in document_keys(rows)}
    inverted_index = defaultdict(list)
    for doc_id, shingles in bags.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    return smallest_reachable(
        bags,
        [
            (a, b)
            for a, b in pairs
            if probability_jaccard(bags[a], bags[b]) >= 0.8 - 1e-9
        ],
    )


def test_similarity_and_signature_estimates_match_probability_jaccard():
    rng = random.Random(0)
    parts = [random_text(8, seed) for seed in range(4)]
    texts = [
        "two words",
        "Two, words!",
        *(" ".join(rng.choices(parts, [9, 3, 1, 1], k=n)) for n in (2, 6, 30, 200)),
    ]
    bags = Bags.of(Texts.of(pa.array(texts)), 5)
    signatures = bags.signatures(2000)
    for i, j in combinations(range(len(texts)), 2):
        left, right = shingle_counts(texts[i]), shingle_counts(texts[j])
        exact = probability_jaccard(left, right)
        assert bags.similarity(i, j) == pytest.approx(exact)
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(exact, abs=0.04)
        overlap_ratios = [
            sum(bag[shingle] for shingle in left.keys() & right.keys()) / bag.total()
            for bag in (left, right)
        ]
        assert exact <= similarity_upper_bound(*overlap_ratios) + 1e-12
    assert (
        Bags.of(Texts.of(pa.array(texts[3:4])), 5).signatures(2000) == signatures[3]
    ).all()


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 199)), (7, 7)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(110)]
    edges_df = create_local_df(
        spark, [{"x": x, "y": y} for x, y in edges], "x bigint, y bigint"
    )
    with scratch_tables(spark, "test") as materialize:
        roots = sorted(
            map(tuple, connected_components(edges_df, materialize).collect())
        )
    assert roots == [
        pair
        for pair in smallest_reachable(range(400), edges).items()
        if pair[0] != pair[1]
    ]


@pytest.mark.parametrize("tile_bytes", [2 << 20, 6000])
def test_clusters_match_brute_force(spark, tile_bytes):
    rng = random.Random(1)
    base_text = random_text(130, 1)
    template = random_text(70, 2)
    # Few variants are near duplicates of each other, so most edges do not involve a bucket's first member.
    variants = [
        replace_words(base_text, *rng.sample(range(5, 125, 8), 3)) for _ in range(45)
    ]
    pages = [f"{template} {random_text(25, 100 + seed)}" for seed in range(30)]
    boundary_texts = [
        random_text(14, 3),
        random_text(14, 3).rsplit(" ", 2)[0],
        random_text(13, 4),
        random_text(13, 4).rsplit(" ", 2)[0],
    ]
    rows = make_documents(
        *boundary_texts,
        *variants,
        *pages,
        replace_words(pages[20], 85),
        *[random_text(60, 5)] * 40,
    )
    result = classify_near_duplicates(
        create_corpus_df(spark, rows), NearDuplicateRule(tile_bytes=tile_bytes)
    ).collect()
    expected = cluster_brute_force(rows)
    assert [expected[doc_id] for doc_id in range(4)] == [0, 0, 2, 3]
    assert {row.doc_id: row.class_id for row in result} == expected
    cluster_sizes = Counter(expected.values())
    assert all(
        row[-2:] == (cluster_sizes[row.class_id], row.doc_id == row.class_id)
        for row in result
    )


def test_handles_edge_case_rows(spark):
    # Comparing only the first half would flag this text as a duplicate of the long document.
    shared_prefix_text = random_text(120_000, 901)[:500_000] + random_text(60_000, 7)
    rows = [
        *edge_case_rows(),
        *make_documents(
            replace_words(random_text(120_000, 901), 5),
            shared_prefix_text,
            "ONE.",
            "!?",
            first=2000,
        ),
    ]
    docs_df = create_corpus_df(spark, rows, "class_id", "digest", "size")
    result = collect_and_check_passthrough(classify_near_duplicates(docs_df))
    assert same_rows(document_keys(result), document_keys(rows))
    duplicate_to_canonical = {1003: 1002, 1009: 1008, 2000: 1010, 2002: 1006}
    assert all(
        row["class_id"] == duplicate_to_canonical.get(row["doc_id"], row["doc_id"])
        for row in result
    )

    deduplicated_df = drop_near_duplicates(
        docs_df.unionByName(docs_df.where("doc_id = 1008"))
    )
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert same_rows(
        document_keys(collect_and_check_passthrough(deduplicated_df)),
        [key for key in document_keys(rows) if key[0] not in duplicate_to_canonical],
    )
    assert classify_near_duplicates(create_corpus_df(spark, [])).collect() == []


def test_exclude_and_deduplicate_shuffles_texts_once(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = read_table(session, sample_dir, "documents")
    deduplicated_df = exclude_and_deduplicate(
        docs_df, docs_df.selectExpr("doc_id", "int(n_chars) AS text_hash")
    )
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 2
    )


def test_job_matches_brute_force_on_sample_documents(spark, sample_dir):
    cluster_ids = dict(
        queries.near_duplicate_classes(spark, sample_dir)
        .select("doc_id", "class_id")
        .collect()
    )
    assert cluster_ids == cluster_brute_force(
        read_table(spark, sample_dir, "documents").collect()
    )
