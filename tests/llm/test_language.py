"""Tests for character n-grams, FTRL training, calibration and language identification."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from promotide.llm import queries
from promotide.llm.corpus import read_table
from promotide.llm.ftrl import Ftrl, fit_temperature, softmax
from promotide.llm.language import (
    LanguageModel,
    Ngrams,
    fit_language_model,
    identify_language,
)
from promotide.llm.model_files import load_model, save_model
from tests.llm.corpora import (
    collect_and_check_passthrough,
    create_corpus_df,
    document_keys,
    make_documents,
    edge_case_rows,
    random_text,
    same_rows,
)
from tests.support.compare import assert_same_rows

TO_GREEK = str.maketrans("abcdefghiklmnoprstué", "αβγδεζηθικλμνοπρστυω")


def test_ngram_counts_match_reference_implementation():
    texts = ["Banana band", "", "É", "日本語 日本", "aaaa"]
    ngrams = Ngrams.of(pa.array(texts))
    for text, counts in zip(
        texts, np.split(ngrams.counts, ngrams.bounds[1:-1]), strict=True
    ):
        padded = f" {text.lower()} "
        expected = Counter(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
        assert sorted(counts) == sorted(expected.values())
    squared_norms = np.add.reduceat(
        ngrams.tf_idf(np.ones(1 << 18, np.float32)) ** 2, ngrams.bounds[:-1]
    )
    assert squared_norms == pytest.approx(1, abs=1e-5)


def test_regularization_keeps_only_informative_features():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 600)
    examples = [
        (np.array([label, *3 + rng.choice(200, 5, replace=False)]), np.full(6, 0.4))
        for label in labels
    ]
    dense, sparse = (Ftrl(l1=l1).fit(examples, labels, (203, 3)) for l1 in (0, 1))
    assert sparse[:3].argmax(axis=1).tolist() == [0, 1, 2]
    assert (sparse[3:] != 0).mean() < 0.02 < 0.9 < (dense[3:] != 0).mean()
    assert (
        np.abs(Ftrl(l1=0, l2=50).fit(examples, labels, (203, 3))).max()
        < np.abs(dense).max()
    )


def test_recovers_temperature_of_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_predicts_language_or_und_for_edge_case_rows(spark, tmp_path):
    greek_rows = [
        row | {"lang": "el"}
        for row in make_documents(
            *(random_text(40, seed).translate(TO_GREEK) for seed in range(12))
        )
    ]
    # Mostly Greek but with a Latin prefix, so truncating the text would misclassify it.
    mixed_row = {
        "doc_id": 99,
        "text": f"{random_text(300, 1)[:20] * 200} {random_text(5000, 2).translate(TO_GREEK)}",
        "lang": None,
    }
    rows = [
        *edge_case_rows(),
        *greek_rows,
        *make_documents(
            *(random_text(40, seed) for seed in range(12)), "12 34", first=50
        ),
        mixed_row,
    ]
    docs_df = create_corpus_df(spark, rows, "score", "position")
    save_model(
        spark,
        fit_language_model(docs_df.where("lang != ''"), per_language=10),
        f"{tmp_path}/model",
    )
    predictions = collect_and_check_passthrough(
        identify_language(
            docs_df, load_model(spark, LanguageModel, f"{tmp_path}/model")
        )
    )
    assert same_rows(document_keys(predictions), document_keys(rows))
    for row in predictions:
        if not any(map(str.isalpha, row["text"] or "")):
            assert (row["lang_pred"], row["score"]) == ("und", 0)
        else:
            assert row["lang_pred"] in ("el", "en") and 0.5 <= row["score"] <= 1
    lang_by_id = {row["doc_id"]: row["lang_pred"] for row in predictions}
    assert [lang_by_id[doc_id] for doc_id in (*range(12), 99, *range(50, 62))] == [
        "el"
    ] * 13 + ["en"] * 12


def test_fits_model_on_empty_and_single_row_input(spark):
    single_row_df = create_corpus_df(spark, make_documents("word"))
    assert identify_language(
        single_row_df, fit_language_model(create_corpus_df(spark, []))
    ).first()[-2:] == ("und", 0)
    model = fit_language_model(single_row_df)
    assert identify_language(single_row_df, model).first()[-2:] == ("en", 1)
    assert identify_language(create_corpus_df(spark, []), model).collect() == []


def test_predicts_held_out_documents_without_data_leakage(spark, sample_dir, tmp_path):
    docs_df = read_table(spark, sample_dir, "documents")
    predictions_df = queries.language_predictions(spark, sample_dir)
    rows = predictions_df.join(docs_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98

    is_held_out = "crc32(string(doc_id)) % 3 = 1"
    corrupted_cols = {
        name: F.expr(f"IF({is_held_out}, 'xx', {name})") for name in ("lang", "text")
    }
    docs_df.withColumns(corrupted_cols).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rerun_df = queries.language_predictions(spark, str(tmp_path))
    assert_same_rows(
        rerun_df.where("NOT held_out"), predictions_df.where("NOT held_out")
    )
