"""Tests for text statistics, boosted trees with monotonic constraints and quality filtering."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from promotide.llm import queries
from promotide.llm.corpus import read_table
from promotide.llm.model_files import load_model, save_model
from promotide.llm.monotone_trees import Boosting, FlatTrees, fit_trees
from promotide.llm.quality import drop_low_quality, fit_quality_model, score_quality
from promotide.llm.text import Texts
from promotide.llm.text_statistics import compute_text_counts
from promotide.sources.memory import create_local_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    create_corpus_df,
    document_keys,
    make_documents,
    edge_case_rows,
    random_text,
    same_rows,
)


def base_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def create_labels_df(spark, labels):
    rows = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in labels]
    return create_local_df(spark, rows, "doc_id bigint, quality int")


def test_text_counts_match_reference_implementation():
    rng = random.Random(1)
    parts = [
        "a",
        "b ",
        "a ",
        "\n",
        "\r\n",
        "\t",
        "é",
        " ",
        "#",
        "😀",
        "longer_than_eight ",
        "\x00",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(500)),
    ]
    counts = compute_text_counts(Texts.of(pa.array(texts)))
    for i, text in enumerate(texts):
        expected = base_counts(text)
        assert {name: counts[name][i] for name in expected} == expected, text


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + features[:, 0] - features[:, 1] > 0.5
    ).astype(float)
    trees = fit_trees(features, labels, np.array([1, -1, 0]), Boosting(trees=30))

    def compute_score_deltas(feature_index):
        points = np.repeat(rng.random((100, 3)), 50, axis=0)
        points[:, feature_index] = np.tile(np.linspace(-0.5, 1.5, 50), 100)
        return np.diff(trees.probabilities(points).reshape(100, 50))

    assert compute_score_deltas(0).min() >= 0 < compute_score_deltas(0).max()
    assert compute_score_deltas(1).min() < 0 >= compute_score_deltas(1).max()
    assert compute_score_deltas(2).min() < 0 < compute_score_deltas(2).max()


def test_vectorized_scoring_matches_tree_traversal():
    features = np.random.default_rng(1).random((400, 2))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.3)).astype(float)
    trees = fit_trees(features, labels, np.zeros(2, int), Boosting(trees=20))

    def get_leaf_value(node, row):
        while trees.child[node] != node:
            node = trees.child[node] + (
                row[trees.feature[node]] > trees.threshold[node]
            )
        return trees.value[node]

    log_odds = np.array(
        [
            trees.bias + sum(get_leaf_value(root, row) for root in trees.roots)
            for row in features
        ]
    )
    assert trees.probabilities(features) == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert ((log_odds > 0) == labels).mean() > 0.98


def test_scores_and_filters_edge_case_rows(spark):
    half_repeated = f"{random_text(26, 1)} {random_text(13, 2)} {random_text(13, 2)}"
    rows = [
        *edge_case_rows(),
        *make_documents(
            random_text(49, 0),
            random_text(50, 0),
            half_repeated,
            half_repeated.split(" ", 1)[1],
        ),
    ]
    docs_df = create_corpus_df(spark, rows, "kept", "n_words")
    labels_df = create_labels_df(
        spark, [(1008, 1), (1008, 1), (1009, None), (1000, 0), (None, 0), (7, 0)]
    )
    model = fit_quality_model(docs_df, labels_df)
    scored = collect_and_check_passthrough(score_quality(docs_df, model))
    assert same_rows(document_keys(scored), document_keys(rows))
    for row in scored:
        expected = base_counts(row["text"])
        assert {name: row[name] for name in expected} == expected
        assert (
            row["base_failed"]
            == (row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"])
            != row["kept"]
        )
    assert {row["doc_id"] for row in scored if row["kept"]} & {0, 1, 2, 3} == {1, 2}
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.schema == docs_df.schema
    assert same_rows(
        document_keys(collect_and_check_passthrough(filtered_df)),
        document_keys([row for row in scored if row["kept"]]),
    )


def test_applies_only_base_rules_without_training_data(spark):
    model = fit_quality_model(create_corpus_df(spark, []), create_labels_df(spark, []))
    assert score_quality(create_corpus_df(spark, []), model).collect() == []
    [row] = score_quality(
        create_corpus_df(spark, make_documents(random_text(60, 0))), model
    ).collect()
    assert (row.quality_score, row.kept) == (0.5, True)
    with pytest.raises(ValueError, match="Directions"):
        fit_quality_model(
            create_corpus_df(spark, []),
            create_labels_df(spark, []),
            directions={"colour": 1},
        )


def test_saved_model_predicts_held_out_labels(spark, large_dir, tmp_path):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    save_model(
        spark,
        fit_quality_model(docs_df, labels_df.where("doc_id % 2 = 0"), max_examples=900),
        f"{tmp_path}/model",
    )
    model = load_model(spark, FlatTrees, f"{tmp_path}/model")
    scored_df = (
        score_quality(docs_df, model)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
    )
    pass_rates = dict(
        scored_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.02


def test_keeps_document_much_longer_than_training_examples(spark, large_dir):
    longest = (
        queries.quality_verdicts(spark, large_dir)
        .orderBy("n_words", ascending=False)
        .first()
    )
    assert longest.n_words > 20_000 and longest.kept


def test_job_computes_counts_for_every_sample_document(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(
        row[name] == count
        for row in rows
        for name, count in base_counts(texts[row.doc_id]).items()
    )
