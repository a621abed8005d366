"""Quality filtering with two fixed base rules, followed by boosted trees over document-level text statistics."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promotide.functions.hashing import seeded_uniform
from promotide.llm.monotone_trees import Boosting, FlatTrees, fit_trees
from promotide.llm.text import Texts, iter_chunk_slices
from promotide.llm.text_statistics import (
    COUNT_COLUMNS,
    FEATURES,
    compute_text_counts,
    build_feature_matrix,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Regardless of the labels, the score is non-increasing in -1 features and non-decreasing in +1 features.
MONOTONE_CONSTRAINTS = {
    "repeat_word_share": -1,
    "dup_line_share": -1,
    "symbol_share": -1,
    "capital_share": -1,
    "word_variety": 1,
    "sentence_line_share": 1,
}


def _quality_metrics(model: FlatTrees | None) -> Column:
    """Return a struct column with the text's counts and, if a model is given, its ``quality_score``."""
    fields = [f"{name} bigint" for name in COUNT_COLUMNS] + ["quality_score double"] * (
        model is not None
    )

    def compute_metrics(texts: Texts) -> pa.Array:
        columns = compute_text_counts(texts)
        if model is not None:
            columns["quality_score"] = model.probabilities(
                build_feature_matrix(columns)
            )
        return pa.record_batch(columns).to_struct_array()

    @F.arrow_udf(", ".join(fields))
    def measure_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_metrics(Texts.of(texts[rows]))
                for rows in iter_chunk_slices(texts)
            ]
        )

    return measure_texts("text")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    directions: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    boosting: Boosting = Boosting(),
    seed: int = 0,
) -> FlatTrees:
    """Train a model to predict ``labels.quality`` (1 good, 0 bad) from text statistics, joining on ``doc_id``.

    Up to ``max_examples`` labelled documents are sampled by a hash of their id. Their counts are computed on the
    executors, and only the counts are collected. Null labels, labels without a document and documents with null
    text are excluded. Duplicate rows count once, and conflicting labels resolve to the lowest. With no training
    examples, every score is 0.5.
    """
    if invalid := {
        name: sign
        for name, sign in directions.items()
        if name not in FEATURES or sign not in (-1, 0, 1)
    }:
        raise ValueError(
            f"Directions must be -1, 0 or 1 for features among {', '.join(FEATURES)}, not {invalid}"
        )
    doc_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality").cast("int") > 0).alias("is_good"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Prefilter to about twice the sample size to reduce the load on the single task that merges each partition's top-k.
    sample_key = seeded_uniform(seed, "doc_id")
    sampled_labels = (
        doc_labels.where(sample_key * doc_labels.count() < 2 * max_examples)
        .orderBy(sample_key)
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "is_good", _quality_metrics(None).alias("counts"))
        .groupBy("doc_id", "is_good")
        .agg(F.max("counts").alias("counts"))
        .select("doc_id", "is_good", "counts.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = build_feature_matrix(
        {name: examples[name].to_numpy() for name in COUNT_COLUMNS}
    )
    constraints = np.array([directions.get(name, 0) for name in FEATURES])
    return fit_trees(
        features, examples["is_good"].to_numpy().astype(float), constraints, boosting
    )


def _verdict_columns(model: FlatTrees, min_score: float) -> dict[str, Column]:
    metrics = _quality_metrics(model)
    columns = {name: metrics[name] for name in (*COUNT_COLUMNS, "quality_score")}
    n_words = columns["n_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * columns["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    return {
        **columns,
        "base_failed": base_failed,
        "kept": ~base_failed & (columns["quality_score"] >= min_score),
    }


def score_quality(
    docs: DataFrame, model: FlatTrees, *, min_score: float = 0.5
) -> DataFrame:
    """Add each text's counts, ``quality_score``, ``base_failed`` and ``kept``, in one pass without a shuffle.

    A text fails the base rules if it has fewer than 50 words or more than half of them are in repeated word
    trigrams. It is kept if it passes both rules and scores at least ``min_score``.

    Each row is scored independently on its full text, regardless of its length, id or other columns.
    Null and empty texts have all-zero counts and fail. Input columns with the same names as the new ones are
    replaced, and empty input produces empty output.
    """
    return docs.withColumns(_verdict_columns(model, min_score))


def drop_low_quality(
    docs: DataFrame, model: FlatTrees, *, min_score: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``score_quality`` marks as ``kept``, leaving their columns unchanged."""
    return docs.where(_verdict_columns(model, min_score)["kept"])
