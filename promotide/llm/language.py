"""Language identification using TF-IDF weighted character n-grams of the full text."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promotide.functions.hashing import seeded_hash
from promotide.llm.arrays import (
    lengths_to_offsets,
    run_starts_to_offsets,
    mark_run_starts,
)
from promotide.llm.ftrl import Ftrl, fit_temperature, softmax
from promotide.llm.text import iter_chunk_slices
from promotide.operators.ordering import top_n_per_group

UNDETERMINED = "und"
LONGEST_NGRAM = 3

# N-grams are hashed to 18 bits, leaving 14 bits of the sort key for the row index within a chunk.
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NO_NGRAM = np.iinfo(np.uint32).max
# Sample each language in random strata to avoid skew by spreading the largest language across many tasks.
_NUM_STRATA = 250


@dataclass(frozen=True)
class Ngrams:
    """Distinct n-gram hash buckets and their counts for each text in a batch. Every text has at least one."""

    buckets: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Ngrams":
        """Count n-grams in a chunk of texts, after lowercasing each text and padding both ends with a space."""
        padded = [
            f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()
        ]
        lengths = np.array([len(text) for text in padded])
        code_points = np.frombuffer(
            "".join([*padded, " " * LONGEST_NGRAM]).encode("utf-32-le"), "<u4"
        )
        row_prefixes = np.arange(len(padded) + 1, dtype=np.uint32) << _BUCKET_BITS
        key_prefixes = np.repeat(row_prefixes[:-1], lengths)
        ends = np.cumsum(lengths)
        hashes = np.zeros(len(key_prefixes), np.uint32)
        keys = []
        for offset in range(LONGEST_NGRAM):
            hashes = (
                hashes
                ^ (hashes >> 15)
                ^ code_points[offset : offset + len(key_prefixes)]
            ) * _HASH_MULTIPLIER
            keys.append(key_prefixes | (hashes >> (32 - _BUCKET_BITS)))
            key_prefixes[ends - np.minimum(offset + 1, lengths)] = _NO_NGRAM
        keys = np.sort(np.concatenate(keys))
        runs = run_starts_to_offsets(
            mark_run_starts(keys[: np.searchsorted(keys, row_prefixes[-1])])
        )
        distinct = keys[runs[:-1]]
        return cls(
            (distinct % _NUM_BUCKETS).astype(np.int32),
            np.diff(runs),
            np.searchsorted(distinct, row_prefixes),
        )

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Compute ``(1 + log(count)) * idf`` for each bucket and L2-normalize each text's vector."""
        values = (1 + np.log(self.counts, dtype=np.float32)) * idf[self.buckets]
        norms = np.sqrt(np.add.reduceat(values**2, self.bounds[:-1]))
        return values / np.repeat(np.where(norms > 0, norms, 1), np.diff(self.bounds))


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier with one row of ``weights`` per bucket that has non-zero weights after regularization.

    ``weight_rows`` maps each bucket to its row; all other buckets map to the all-zero row 0.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, ngrams: Ngrams) -> np.ndarray:
        """Return temperature-scaled logits with one row per text and one column per language."""
        values = ngrams.tf_idf(self.idf)
        rows = self.weight_rows[ngrams.buckets]
        raw_logits = [
            np.add.reduceat(values * weights[rows], ngrams.bounds[:-1])
            for weights in self.weights.T
        ]
        return np.column_stack(raw_logits).astype(float) / self.temperature


def _text_if_has_letters() -> Column:
    """Return ``text`` as valid UTF-8 if it contains a Unicode letter, otherwise null."""
    return F.when(F.col("text").rlike(r"\p{L}"), F.make_valid_utf8("text"))


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each bucket. Unseen buckets get zero weight."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_NUM_BUCKETS, np.int64)
        for batch in batches:
            column = batch["text"].drop_null()
            for rows in iter_chunk_slices(column):
                np.add.at(totals, Ngrams.of(column[rows]).buckets, 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    counts = (
        texts.mapInArrow(count_doc_frequencies, "bucket bigint, texts bigint")
        .groupBy("bucket")
        .sum("texts")
        .toArrow()
    )
    buckets, frequencies = (column.to_numpy() for column in counts.columns)
    idf = np.zeros(_NUM_BUCKETS, np.float32)
    # Every text contains the padding space, so the maximum document frequency equals the number of texts.
    idf[buckets] = 1 + np.log((1 + frequencies.max(initial=0)) / (1 + frequencies))
    return idf


def _sample_examples(
    labelled: DataFrame, per_language: int, max_examples: int, seed: int
) -> pa.Table:
    """Sample documents evenly across languages and count their n-grams on the executors."""

    def to_struct_array(ngrams: Ngrams) -> pa.Array:
        columns = (ngrams.buckets, ngrams.counts.astype(np.int32))
        list_arrays = [
            pa.ListArray.from_arrays(ngrams.bounds, column) for column in columns
        ]
        return pa.StructArray.from_arrays(list_arrays, ["buckets", "counts"])

    @F.arrow_udf("buckets array<int>, counts array<int>")
    def count_ngrams(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(Ngrams.of(texts[rows]))
                for rows in iter_chunk_slices(texts)
            ]
        )

    hashed_docs = labelled.select(
        "lang", "text", seeded_hash(seed, "text").alias("draw")
    )
    distinct_hashes = (
        hashed_docs.where(_text_if_has_letters().isNotNull())
        .select("lang", "draw")
        .distinct()
    )
    strata = distinct_hashes.withColumn("stratum", F.pmod("draw", F.lit(_NUM_STRATA)))
    candidates = top_n_per_group(
        strata, ["lang", "stratum"], ["draw"], math.ceil(per_language / _NUM_STRATA)
    )
    sampled = (
        top_n_per_group(candidates, ["lang"], ["draw"], per_language)
        .orderBy("position", "lang")
        .limit(max_examples)
    )
    return (
        hashed_docs.join(F.broadcast(sampled), ["lang", "draw"])
        .dropDuplicates(["lang", "position"])
        .select(
            "lang", "position", count_ngrams(_text_if_has_letters()).alias("ngrams")
        )
        .select("lang", "position", "ngrams.*")
        .toArrow()
        .sort_by([("position", "ascending"), ("lang", "ascending")])
    )


def _ngrams_from_examples(examples: pa.Table) -> Ngrams:
    buckets, counts = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("buckets", "counts")
    )
    return Ngrams(
        buckets,
        counts,
        lengths_to_offsets(pc.list_value_length(examples["buckets"]).to_numpy()),
    )


def fit_language_model(
    docs: DataFrame,
    *,
    per_language: int = 1000,
    max_examples: int = 20_000,
    learner: Ftrl = Ftrl(),
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with a null language or no letters.

    Document frequencies are computed over all remaining rows. The weights are fitted on a hash-based sample
    of at most ``per_language`` distinct texts per language and ``max_examples`` in total. Every fifth example
    is held out for temperature calibration. If there are no examples, the model has no languages.
    """
    labelled = docs.select("lang", "text").where("lang IS NOT NULL")
    idf = _compute_idf(labelled.select(_text_if_has_letters().alias("text")))
    examples = _sample_examples(labelled, per_language, max_examples, seed)
    weight_rows = np.zeros(_NUM_BUCKETS, np.int32)
    if not len(examples):
        return LanguageModel((), idf, weight_rows, np.zeros((1, 0), np.float32))
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    is_holdout = examples["position"].to_numpy() % 5 == 0

    ngrams = _ngrams_from_examples(examples.filter(~is_holdout))
    seen_buckets = np.flatnonzero(np.bincount(ngrams.buckets))
    features = np.searchsorted(seen_buckets, ngrams.buckets)
    values = ngrams.tf_idf(idf)
    vectors = [
        (features[start:end], values[start:end])
        for start, end in pairwise(ngrams.bounds)
    ]
    weights = learner.fit(
        vectors, labels[~is_holdout], (len(seen_buckets), len(languages))
    )

    is_nonzero = weights.any(axis=1)
    weight_rows[seen_buckets[is_nonzero]] = 1 + np.arange(is_nonzero.sum())
    model = LanguageModel(
        tuple(languages), idf, weight_rows, np.insert(weights[is_nonzero], 0, 0, axis=0)
    )
    logits = model.logits(_ngrams_from_examples(examples.filter(is_holdout)))
    return replace(model, temperature=fit_temperature(logits, labels[is_holdout]))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, based only on the full text. Requires no shuffle.

    Texts that are null, empty or have no letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken alphabetically by language. Each row is classified independently, existing
    columns with the output names are overwritten, and empty input produces empty output.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    @F.arrow_udf("lang_pred string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        probs = np.concatenate(
            [
                softmax(model.logits(Ngrams.of(texts[rows])))
                for rows in iter_chunk_slices(texts)
            ]
        )
        languages = pc.if_else(
            texts.is_valid(),
            pa.array(model.languages).take(probs.argmax(axis=1)),
            UNDETERMINED,
        )
        scores = pc.if_else(texts.is_valid(), probs.max(axis=1), 0.0)
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])

    prediction = classify(_text_if_has_letters())
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})
