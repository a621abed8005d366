"""Exact substring deduplication using suffix arrays built one bounded block at a time.

A *window* is a byte string of the minimum match length, and its *anchor* (minimizer) is the smallest hash of
its short substrings. Equal windows have equal anchors, so suffixes are partitioned into blocks by anchor, and
a window with a unique anchor needs no sorting. Adjacent windows usually share an anchor and are shuffled
together as one *piece* of text. Hashes only partition the suffixes; duplicates are found by comparing bytes.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promotide.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ragged_range,
    run_starts_to_offsets,
    mark_run_starts,
    slice_by_size,
)
from promotide.llm.corpus import DOCUMENT_KEY, DOCUMENT_KEY_SCHEMA, select_keyed_texts
from promotide.llm.spans import find_covered_spans, remove_spans, collect_removed_spans
from promotide.llm.staging import scratch_tables, materialize
from promotide.llm.suffix_array import mark_repeated_starts
from promotide.llm.text import Texts, Tokens, iter_text_chunks

# Texts are hashed in sections of this many windows, which bounds both memory and the length of a piece.
_SECTION_SIZE = 1 << 15
# A run covers the windows that start in [start, end).
_RUN_COLUMNS = [*DOCUMENT_KEY, "start", "end"]
_RUN_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start int, end int"


def _compute_anchors(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and a mask of the windows that start with their anchor."""
    hashes, width = data * GOLDEN_RATIO_64, 1
    while 2 * width <= window_size // 3:
        hashes = (
            hashes[:-width] * np.uint64(pow(int(GOLDEN_RATIO_64), width, 2**64))
            + hashes[width:]
        )
        width *= 2
    anchors, covered_bytes = hashes, width
    while covered_bytes < window_size:
        step = min(covered_bytes - width + 1, window_size - covered_bytes)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered_bytes = covered_bytes + step
    return anchors, anchors == hashes[: len(anchors)]


def _iter_anchor_runs(texts: Texts, window_size: int) -> Iterator[list[np.ndarray]]:
    """Yield arrays of each run's text index, start, end, anchor, and whether the anchor recurs within the run."""
    window_counts = np.maximum(np.diff(texts.bounds) - window_size + 1, 0)
    section_counts = -(-window_counts // _SECTION_SIZE)
    text_indices = lengths_to_parent_indices(section_counts)
    starts = ragged_range(texts.bounds[:-1], section_counts, _SECTION_SIZE)
    ends = np.minimum(
        starts + _SECTION_SIZE, (texts.bounds[:-1] + window_counts)[text_indices]
    )
    data = np.frombuffer(texts.raw, np.uint8)
    for section_slice in slice_by_size(
        np.diff(starts, append=len(data)), _SECTION_SIZE
    ):
        base_offset = starts[section_slice][0]
        end = ends[section_slice][-1]
        anchors, starts_with_anchor = _compute_anchors(
            data[base_offset : end + window_size - 1], window_size
        )
        is_run_start = mark_run_starts(anchors)
        is_run_start[
            np.append(starts[section_slice], ends[section_slice][:-1]) - base_offset
        ] = True
        bounds = run_starts_to_offsets(is_run_start)
        recurs = np.zeros(len(bounds) - 1, bool)
        recurs[
            np.searchsorted(
                bounds,
                np.flatnonzero(starts_with_anchor[:-1] & ~is_run_start[1:]),
                "right",
            )
            - 1
        ] = True
        section_indices = (
            np.searchsorted(starts, base_offset + bounds[:-1], "right") - 1
        )
        shift, in_section = (
            base_offset - texts.bounds[text_indices[section_indices]],
            base_offset + bounds[:-1] < ends[section_indices],
        )
        endpoints = [
            (offsets + shift).astype(np.int32) for offsets in (bounds[:-1], bounds[1:])
        ]
        yield [
            column[in_section]
            for column in (
                text_indices[section_indices],
                *endpoints,
                anchors[bounds[:-1]].view(np.int64),
                recurs,
            )
        ]


def _compute_anchor_runs(texts: DataFrame, window_size: int) -> DataFrame:
    def compute_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, chunk in iter_text_chunks(batches):
            if parts := list(_iter_anchor_runs(chunk, window_size)):
                text_indices, *columns = map(np.concatenate, zip(*parts))
                yield pa.record_batch(
                    [*documents.take(text_indices).columns, *columns],
                    [*_RUN_COLUMNS, "anchor", "recurs"],
                )

    return texts.mapInArrow(
        compute_runs, f"{_RUN_SCHEMA}, anchor bigint, recurs boolean"
    )


def _extract_run_bytes(
    runs: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    """Extract the bytes covered by each run's windows from its text."""

    def extract_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, chunk in iter_text_chunks(batches):
            counts = documents["runs"].value_lengths().to_numpy()
            text_indices, (start, end, anchor) = (
                lengths_to_parent_indices(counts),
                documents["runs"].flatten().flatten(),
            )
            first_starts = chunk.bounds[text_indices] + start.to_numpy()
            last_starts = chunk.bounds[text_indices] + end.to_numpy() - 1
            pieces = Tokens(
                chunk.raw,
                first_starts,
                last_starts + window_size,
                lengths_to_offsets(counts),
            ).values()
            columns = [
                *documents.select(DOCUMENT_KEY).take(text_indices).columns,
                start,
                anchor,
                pieces,
            ]
            yield pa.record_batch(columns, [*DOCUMENT_KEY, "start", "anchor", "piece"])

    runs_by_doc = (
        runs.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.expr("collect_set((start, end, anchor)) AS runs"))
    )
    return (
        runs_by_doc.join(texts, DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
        .mapInArrow(
            extract_pieces,
            f"{DOCUMENT_KEY_SCHEMA}, start int, anchor bigint, piece binary",
        )
    )


def _find_repeats_in_blocks(
    pieces: DataFrame, num_blocks: int, window_size: int
) -> DataFrame:
    """Find the runs of repeated windows in each block's suffix array."""

    def find_block_repeats(block: pa.Table) -> pa.Table:
        # Sort so that positions within the block follow corpus order.
        block = block.sort_by(
            [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
        )
        block_texts = Texts.of(block["piece"])
        window_starts = ragged_range(
            block_texts.bounds[:-1], np.diff(block_texts.bounds) - window_size + 1
        )
        is_repeated = mark_repeated_starts(block_texts.raw, window_starts, window_size)
        is_run_start = mark_run_starts(is_repeated)
        is_run_start[block_texts.bounds[:-1]] = True
        bounds = run_starts_to_offsets(is_run_start)
        starts = bounds[:-1][is_repeated[bounds[:-1]]]
        ends = bounds[1:][is_repeated[bounds[:-1]]]
        piece_indices = np.searchsorted(block_texts.bounds, starts, "right") - 1
        matches = block.select([*DOCUMENT_KEY, "start"]).take(piece_indices)
        shift = matches["start"].to_numpy() - block_texts.bounds[piece_indices]
        return pa.table(
            [
                *matches.columns[:2],
                (starts + shift).astype(np.int32),
                (ends + shift).astype(np.int32),
            ],
            _RUN_COLUMNS,
        )

    pieces_with_block = pieces.withColumn(
        "block", F.pmod(F.xxhash64("anchor"), F.lit(num_blocks))
    ).drop("anchor")
    return pieces_with_block.groupBy("block").applyInArrow(
        find_block_repeats, _RUN_SCHEMA
    )


def _find_hot_anchor_repeats(
    runs: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    """Find all but the first occurrence of each distinct window, for anchors too frequent to fit in one block.

    Duplicate pieces, then duplicate windows, are reduced to their first occurrence before each shuffle.
    """
    first_occurrences = (
        _extract_run_bytes(runs, texts, window_size)
        .groupBy("piece")
        .agg(F.expr("min((doc_id, text_hash, start)) AS first"))
        .selectExpr(
            "first.*",
            "piece",
            f"explode(sequence(0, length(piece) - {window_size})) AS shift",
        )
        .groupBy(F.expr(f"substring(piece, shift + 1, {window_size})"))
        .agg(F.expr("min((doc_id, text_hash, start + shift AS start)) AS first"))
        .selectExpr("first.*", "first.start + 1 AS end", "-1 AS weight")
    )
    all_runs = runs.select(*_RUN_COLUMNS).distinct().withColumn("weight", F.lit(1))
    return find_covered_spans(all_runs.unionByName(first_occurrences), weight="weight")


def find_repeated_spans(
    docs: DataFrame, *, min_bytes: int = 100, block_bytes: int = 2 << 20
) -> DataFrame:
    """Find the maximal byte spans ``[start, end)`` covered by substrings of ``min_bytes`` that also occur earlier.

    Earlier means a smaller ``doc_id`` or a smaller offset in the same text. Substrings never cross document
    boundaries, may overlap their earlier occurrence, and are matched against the original input. Each task
    sorts about ``block_bytes`` of text at a time; this setting does not affect the result.
    """
    if min_bytes < 1 or block_bytes < 1:
        raise ValueError("Strings and blocks need at least one byte")
    texts = select_keyed_texts(docs).where("doc_id IS NOT NULL")
    runs = _compute_anchor_runs(texts, min_bytes)
    with scratch_tables(docs.sparkSession, "suffix-blocks") as store:
        # Hashing the texts twice is cheaper than materializing the runs, most of which have a unique anchor.
        shared_anchors = store(
            runs.groupBy("anchor")
            .agg(
                F.expr("sum(IF(recurs, 2, 1)) AS uses"),
                F.expr(f"sum(end - start + {min_bytes - 1}) AS bytes"),
            )
            .where("uses > 1")
            .selectExpr("anchor", "bytes", f"bytes > {block_bytes} AS is_hot")
        )
        total_bytes, has_hot_anchors = shared_anchors.selectExpr(
            "sum(bytes) FILTER (WHERE NOT is_hot)", "any(is_hot)"
        ).first()
        candidate_runs = store(
            runs.drop("recurs").join(shared_anchors.drop("bytes"), "anchor")
        )
        num_blocks = math.ceil((total_bytes or 1) / block_bytes)
        repeats = _find_repeats_in_blocks(
            _extract_run_bytes(candidate_runs.where("NOT is_hot"), texts, min_bytes),
            num_blocks,
            min_bytes,
        )
        if has_hot_anchors:
            repeats = repeats.unionByName(
                _find_hot_anchor_repeats(
                    candidate_runs.where("is_hot"), texts, min_bytes
                )
            )
        return materialize(
            find_covered_spans(
                repeats.withColumn("end", F.col("end") + (min_bytes - 1))
            ),
            "repeated-spans",
        )


def remove_repeated_spans(
    docs: DataFrame, *, min_bytes: int = 100, block_bytes: int = 2 << 20
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each text, keeping only first occurrences.

    Adds or overwrites ``removed_spans``, ``kept_bytes`` and ``kept_text``. Null texts, texts shorter than
    ``min_bytes`` and rows with a null id are excluded from matching and left intact. Long texts are searched
    in full. Duplicate rows count as one document and all get the same result; different texts with the same
    id are ordered by hash. Empty input produces empty output.
    """
    return remove_spans(
        docs,
        collect_removed_spans(
            find_repeated_spans(docs, min_bytes=min_bytes, block_bytes=block_bytes)
        ),
    )
