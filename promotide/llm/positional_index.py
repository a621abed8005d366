"""A positional inverted index of a corpus, stored as Parquet, with phrase and proximity search.

The index is partitioned by document into *segments* of a few megabytes of text, so building it needs no shuffle
and row sizes stay bounded even for the most frequent term. Each row holds a segment, a term and its
delta-encoded positions, which are word offsets from the start of the segment. The row for the empty term lists
the segment's documents.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from promotide.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ragged_range,
    slice_by_size,
)
from promotide.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    broadcast_if_small,
    select_keyed_texts,
)
from promotide.llm.staging import materialize, write_table
from promotide.llm.text import Texts, binary_array, iter_text_chunks

_DIRECTORY_TERM = ""
_DOCUMENTS_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "text_hash": pa.int32(), "n_words": pa.int64()})
)
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "n_postings": pa.int64(),
        "gaps": pa.binary(),
        "documents": _DOCUMENTS_TYPE,
    }
)
_MATCH_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, query_id string, start bigint, end bigint, displacement bigint"
_CANDIDATE_BATCH_SIZE = 1 << 18


def tokenize_words(text: Column) -> Column:
    """Tokenize text into index terms by lowercasing A-Z and splitting on non-alphanumeric ASCII characters."""
    lowercased = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


def _build_segment_postings(
    segment_id: int, documents: pa.RecordBatch, texts: Texts
) -> Iterator[pa.RecordBatch]:
    words = texts.words()
    doc_entries = documents.append_column(
        "n_words", pa.array(words.counts)
    ).to_struct_array()
    directory = pa.ListArray.from_arrays([0, len(doc_entries)], doc_entries).cast(
        _DOCUMENTS_TYPE
    )
    yield pa.record_batch(
        [[segment_id], [_DIRECTORY_TERM], [0], [b""], directory], schema=_INDEX_SCHEMA
    )

    encoded = words.values().dictionary_encode()
    terms = encoded.dictionary.view(pa.string())
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    counts = np.bincount(term_ids)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
    offsets = lengths_to_offsets(counts)
    gaps = np.diff(positions, prepend=positions[:1])
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    postings = [
        np.full(len(terms), segment_id),
        terms,
        counts,
        binary_array(gaps, offsets),
    ]
    yield pa.record_batch(
        [*postings, pa.nulls(len(terms), _DOCUMENTS_TYPE)], schema=_INDEX_SCHEMA
    )


class _Segment:
    """A decoded subset of one segment's rows. ``_keys`` holds the postings as row << 32 | position, in ascending order."""

    def __init__(self, rows: pa.Table):
        self._terms = rows["term"].combine_chunks()
        self._counts = rows["n_postings"].to_numpy()
        self._bounds = lengths_to_offsets(self._counts)
        prefix_sums = lengths_to_offsets(
            np.frombuffer(Texts.of(rows["gaps"]).raw, "<u4")
        )
        self._keys = prefix_sums[1:] + np.repeat(
            (np.arange(len(rows)) << 32) - prefix_sums[self._bounds[:-1]], self._counts
        )
        self._documents = pa.RecordBatch.from_struct_array(
            pc.list_flatten(rows["documents"]).combine_chunks()
        )
        self._document_bounds = lengths_to_offsets(
            self._documents["n_words"].to_numpy()
        )

    def search(self, phrases: pa.StructArray, slop: int) -> Iterator[pa.RecordBatch]:
        """Match each phrase by intersecting its terms' posting lists, from the rarest term to the most frequent."""
        lengths = phrases.field("words").value_lengths().to_numpy()
        offsets = lengths_to_offsets(lengths)
        parent_indices = lengths_to_parent_indices(lengths)
        term_ids = (
            pc.index_in(phrases.field("words").flatten(), self._terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        frequency_order = np.lexsort((self._counts[term_ids], parent_indices))
        anchors = phrases.field("anchor").to_numpy()
        candidate_phrases = np.flatnonzero(
            np.bincount(parent_indices, term_ids < 0, len(lengths)) == 0
        )
        anchor_terms = term_ids[offsets[candidate_phrases] + anchors[candidate_phrases]]
        for chunk in slice_by_size(self._counts[anchor_terms], _CANDIDATE_BATCH_SIZE):
            counts = self._counts[anchor_terms[chunk]]
            positions = (
                self._keys[ragged_range(self._bounds[anchor_terms[chunk]], counts)]
                & 0xFFFFFFFF
            )
            phrase_idx = np.repeat(candidate_phrases[chunk], counts)
            doc_idx = np.searchsorted(self._document_bounds, positions, "right") - 1
            # One column per candidate; the last three rows accumulate its span and maximum displacement as terms match.
            state = np.stack(
                [
                    phrase_idx,
                    doc_idx,
                    positions - anchors[phrase_idx],
                    positions,
                    positions,
                    np.zeros_like(positions),
                ]
            )
            for rank in range(lengths[candidate_phrases[chunk]].max()):
                phrase_idx, doc_idx, origin, first, last, displacement = state
                word_idx = frequency_order[
                    offsets[phrase_idx] + np.minimum(rank, lengths[phrase_idx] - 1)
                ]
                nearest, distance = self._nearest(
                    term_ids[word_idx], origin + word_idx - offsets[phrase_idx], doc_idx
                )
                state[3:] = (
                    np.minimum(first, nearest),
                    np.maximum(last, nearest),
                    np.maximum(displacement, distance),
                )
                state = state[:, distance <= slop]
            phrase_idx, doc_idx, _, first, last, displacement = state
            origin = self._document_bounds[doc_idx]
            columns = [
                phrases.field("query_id").take(phrase_idx),
                first - origin,
                last + 1 - origin,
                displacement,
            ]
            yield pa.record_batch(
                [*self._documents.select(DOCUMENT_KEY).take(doc_idx).columns, *columns],
                [*DOCUMENT_KEY, "query_id", "start", "end", "displacement"],
            )

    def _nearest(
        self, term_ids: np.ndarray, targets: np.ndarray, doc_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's position closest to its target position within the document, and the distance to it."""
        doc_starts = self._document_bounds[doc_idx]
        doc_ends = self._document_bounds[doc_idx + 1]
        insertion_idx = np.searchsorted(
            self._keys, (term_ids << 32) + np.clip(targets, doc_starts, doc_ends)
        )
        positions = self._keys.take([insertion_idx - 1, insertion_idx], mode="clip") - (
            term_ids << 32
        )
        distances = np.where(
            (positions >= doc_starts) & (positions < doc_ends),
            np.abs(positions - targets),
            np.iinfo(np.int64).max,
        )
        return np.where(distances[0] <= distances[1], *positions), distances.min(axis=0)


@dataclass(frozen=True)
class PositionalIndex:
    """Query interface for the index that ``build_index`` wrote to ``path``."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and ``n_words`` for every indexed row."""
        return self._rows().select(F.inline("documents"))

    def search(
        self, phrases: DataFrame, *, slop: int = 0, block_bytes: int = 16 << 20
    ) -> DataFrame:
        """Find all occurrences of ``phrases``, given as rows of ``query_id`` and ``words`` from ``tokenize_words``.

        Each phrase is anchored on its rarest word in the corpus (the first on a tie). Every other word must occur
        in the same document within ``slop`` words of its expected position, so 0 finds exact phrases. A match has
        ``doc_id``, ``text_hash``, ``query_id`` as a string, its word range ``[start, end)`` and the maximum
        ``displacement`` of any word. Duplicate phrase rows are dropped, and null or empty phrases match nothing.

        Only the postings of the query terms are shuffled. A task processes one segment and about
        ``block_bytes`` of phrases, excluding those whose anchor term is not in the segment.
        """
        phrases = (
            phrases.select(F.col("query_id").cast("string"), "words")
            .where("size(words) > 0")
            .distinct()
        )
        phrases = materialize(
            phrases.withColumn("phrase", F.monotonically_increasing_id()), "phrases"
        )
        row_bytes = (
            "64 * size(words) + 2 * octet_length(concat_ws('', query_id, words))"
        )
        total_bytes = phrases.selectExpr(f"sum({row_bytes})").first()[0] or 1
        phrases = phrases.withColumn(
            "block",
            F.pmod(F.xxhash64("phrase"), F.lit(math.ceil(total_bytes / block_bytes))),
        )

        def search_segment(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(batches)
            yield from _Segment(rows).search(
                pc.list_flatten(rows["phrases"]).combine_chunks(), slop
            )

        return (
            self._rows()
            .join(
                broadcast_if_small(self._lookups(phrases, total_bytes), total_bytes),
                "term",
            )
            .groupBy("segment", "block")
            .applyInArrow(search_segment, _MATCH_SCHEMA)
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self.path
        )

    def _lookups(self, phrases: DataFrame, total_bytes: int) -> DataFrame:
        """Return the terms required by each block, along with the phrases anchored on each term."""
        phrase_terms = phrases.select(
            "phrase", "block", F.posexplode("words").alias("anchor", "term")
        )
        frequencies = materialize(
            self._rows()
            .join(
                broadcast_if_small(phrase_terms.select("term").distinct(), total_bytes),
                "term",
            )
            .groupBy("term")
            .agg(F.sum("n_postings").alias("frequency")),
            "term-frequencies",
        )
        anchored_phrases = (
            phrase_terms.join(frequencies, "term", "left")
            .groupBy("phrase")
            .agg(
                F.expr(
                    "min((coalesce(frequency, 0) AS frequency, anchor, term)) AS rarest"
                )
            )
            .join(phrases, "phrase")
            .selectExpr(
                "block",
                "rarest.term",
                "(query_id, words, rarest.anchor AS anchor) AS anchored",
            )
        )
        required_terms = phrases.select(
            "block", F.explode(F.array_append("words", _DIRECTORY_TERM)).alias("term")
        )
        return (
            anchored_phrases.unionByName(
                required_terms.distinct(), allowMissingColumns=True
            )
            .groupBy("block", "term")
            .agg(F.collect_list("anchored").alias("phrases"))
        )


def build_index(
    docs: DataFrame, path: str, *, segment_bytes: int = 5 << 20
) -> PositionalIndex:
    """Write an index of every word in ``docs`` to a new path. Long texts are never split, and null texts have no words."""

    def build_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, (documents, texts) in enumerate(
            iter_text_chunks(batches, segment_bytes), first_segment_id
        ):
            yield from _build_segment_postings(segment_id, documents, texts)

    postings = select_keyed_texts(docs).mapInArrow(
        build_postings, from_arrow_schema(_INDEX_SCHEMA)
    )
    write_table(
        postings,
        path,
        **{
            "parquet.enable.dictionary#term": "false",
            "parquet.enable.dictionary#gaps": "false",
        },
    )
    return PositionalIndex(docs.sparkSession, path)
