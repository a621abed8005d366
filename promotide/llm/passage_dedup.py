"""Detect near-duplicate passages across documents using compact windows.

1. Reduce each text to runs of passages that share a band's MinHash values. This step does not shuffle any text.
2. When a signature occurs in multiple documents, link each of its runs to the first one instead of building all pairs.
3. Merge linked runs into candidate spans, and verify their passages against the source's words.
4. The first run may be similar to a passage without containing it. Passages that are not exact copies of it are
   therefore also matched against each other by fingerprint, which guarantees that no exact duplicate is missed.
5. Compare each remaining unmatched passage with all earlier distinct passages from step 4, tile by tile, until the
   first match. Only candidates with none of its rarest shingles are pruned, as they cannot reach the threshold.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promotide.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ragged_range,
    mark_run_starts,
    slice_by_size,
)
from promotide.llm.compact_windows import PassageRule, Passages, ShingleRuns
from promotide.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    select_keyed_texts,
    semi_join_texts,
)
from promotide.llm.spans import find_covered_spans, remove_spans, collect_removed_spans
from promotide.llm.staging import Store, scratch_tables, materialize
from promotide.llm.text import CHUNK_BYTES, Texts, iter_chunk_slices, iter_text_chunks

_LOCATION_COLUMNS = [*DOCUMENT_KEY, "start", "end"]
_SOURCE_LOCATION_COLUMNS = [f"source_{name}" for name in _LOCATION_COLUMNS]
_DOCUMENT_PAIR_KEY = [*DOCUMENT_KEY, *_SOURCE_LOCATION_COLUMNS[:2]]
_LINK_SCHEMA = (
    f"{DOCUMENT_KEY_SCHEMA}, source_doc_id bigint, source_text_hash int, "
    "start int, end int, source_start int, source_end int"
)
_VERIFIED_LINK_SCHEMA = (
    f"{_LINK_SCHEMA}, similarity double, signature bigint, is_matched boolean"
)
_BUCKET_KEY = ["shingle", "is_repetitive"]
_SHINGLE_RUN_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start int, end int, passages int, shingle bigint, is_repetitive boolean"


def _compute_signature_runs(texts: DataFrame, rule: PassageRule) -> DataFrame:
    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for documents, chunk in iter_text_chunks(batches):
            passages = Passages(chunk, rule)
            for signatures, first, last in passages.signature_runs():
                columns = [
                    *documents.take(passages.owners[first]).columns,
                    *passages.byte_range(first, last),
                ]
                yield pa.record_batch(
                    [*columns, signatures], [*_LOCATION_COLUMNS, "signature"]
                )

    return texts.mapInArrow(
        compute_signatures,
        f"{DOCUMENT_KEY_SCHEMA}, start int, end int, signature bigint",
    )


def _filter_repeated_signatures(occurrences: DataFrame, store: Store) -> DataFrame:
    """Keep rows with a repeated signature. Most are unique, so scanning twice keeps all downstream tables small."""
    repeated_signatures = store(
        occurrences.groupBy("signature").count().where("count > 1").drop("count")
    )
    return store(occurrences.join(repeated_signatures, "signature"))


def _link_to_first_occurrence(occurrences: DataFrame, store: Store) -> DataFrame:
    """For each signature found in multiple documents, link every later occurrence to the first one."""
    first_occurrence = F.min(
        F.struct(*(F.col(name).alias(f"source_{name}") for name in _LOCATION_COLUMNS))
    )
    sources = store(
        occurrences.groupBy("signature")
        .agg(first_occurrence.alias("first"), F.max("doc_id").alias("last_doc_id"))
        .where("first.source_doc_id < last_doc_id")
        .select("signature", "first.*")
    )
    is_first = F.expr(
        " AND ".join(f"{name} = source_{name}" for name in _LOCATION_COLUMNS)
    )
    return occurrences.join(sources, "signature").where(~is_first).drop("signature")


def _merge_overlapping_links(links: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge each document pair's links into spans wherever they overlap in both documents."""
    pair_window = Window.partitionBy(*_DOCUMENT_PAIR_KEY).orderBy(
        "start", "end", "source_start", "source_end"
    )
    overlaps_previous = (
        (F.col("start") < F.lag("end").over(pair_window))
        & (F.col("source_start") < F.lag("source_end").over(pair_window))
        & (F.col("source_end") > F.lag("source_start").over(pair_window))
    )
    span_bounds = [F.min(name).alias(name) for name in ("start", "source_start")]
    span_bounds += [F.max(name).alias(name) for name in ("end", "source_end")]
    return (
        links.withColumn("begins", F.when(overlaps_previous, 0).otherwise(1))
        .withColumn("stretch", F.sum("begins").over(pair_window))
        .groupBy(*_DOCUMENT_PAIR_KEY, "stretch")
        .agg(*span_bounds, *aggregates)
        .drop("stretch")
    )


def _with_excerpts(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the target and source bytes. A document cannot be its own source, so such links get a null source excerpt."""
    source_texts = texts.toDF(*(f"source_{name}" for name in texts.columns))
    source_expr = "IF(source_doc_id < doc_id, substring(source_text, source_start + 1, source_end - source_start), NULL)"
    return (
        spans.join(source_texts, _SOURCE_LOCATION_COLUMNS[:2])
        .selectExpr(
            *_LOCATION_COLUMNS,
            *_SOURCE_LOCATION_COLUMNS,
            f"{source_expr} AS source_excerpt",
        )
        .join(texts, DOCUMENT_KEY)
        .selectExpr(
            *_LOCATION_COLUMNS,
            *_SOURCE_LOCATION_COLUMNS,
            "source_excerpt",
            "substring(text, start + 1, end - start) AS excerpt",
        )
    )


def _verify_chunk(spans: pa.RecordBatch, rule: PassageRule) -> pa.RecordBatch:
    """Return the similarity of each matching run and the fingerprint of each passage that is not an exact copy."""
    targets, sources = (
        Passages(Texts.of(spans[name]), rule) for name in ("excerpt", "source_excerpt")
    )
    passages, comparisons, is_matched, is_copy = targets.compare(sources)
    non_copies = passages[~is_copy]
    matched = passages[is_matched]
    comparisons = comparisons[is_matched]
    word_ranges = comparisons["words"]
    source_word_ranges = comparisons["source_words"]
    shifts = word_ranges[:, 0] - source_word_ranges[:, 0]
    run_starts = np.flatnonzero(
        mark_run_starts(
            matched - np.arange(len(matched)), shifts, targets.owners[matched]
        )
    )

    def get_run_bounds(ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.minimum.reduceat(ranges[:, 0], run_starts), np.maximum.reduceat(
            ranges[:, 1], run_starts
        )

    output_passages = np.append(matched[run_starts], non_copies)
    output_rows = spans.select([*_DOCUMENT_PAIR_KEY, "start", "source_start"]).take(
        targets.owners[output_passages]
    )
    is_run = np.arange(len(output_passages)) < len(run_starts)
    padding = (0, len(non_copies))
    excerpt_offsets = np.hstack(
        [
            targets.word_range(*get_run_bounds(word_ranges)),
            targets.byte_range(non_copies, non_copies),
        ]
    )
    byte_ranges = output_rows["start"].to_numpy() + excerpt_offsets
    source_byte_ranges = [
        pa.array(
            output_rows["source_start"].to_numpy() + np.pad(offsets, padding),
            mask=~is_run,
        )
        for offsets in sources.word_range(*get_run_bounds(source_word_ranges))
    ]
    similarity = pa.array(
        np.pad(np.minimum.reduceat(comparisons["similarity"], run_starts), padding),
        mask=~is_run,
    )
    fingerprints = pa.array(
        targets.fingerprints(output_passages).view(np.int64), mask=is_run
    )
    is_matched = np.append(np.ones(len(run_starts), bool), is_matched[~is_copy])
    return pa.record_batch(
        [
            *output_rows.select(_DOCUMENT_PAIR_KEY).columns,
            *byte_ranges,
            *source_byte_ranges,
            similarity,
            fingerprints,
            is_matched,
        ],
        [
            *_DOCUMENT_PAIR_KEY,
            "start",
            "end",
            "source_start",
            "source_end",
            "similarity",
            "signature",
            "is_matched",
        ],
    )


def _split_exact_duplicates(
    passages: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Link exact duplicates of an earlier document's passages to their first occurrence; return the rest separately.

    The second DataFrame has one row per document, with the start offsets of its ``distinct`` and ``unmatched`` passages.
    """
    distinct_passages = store(
        passages.groupBy("signature")
        .agg(
            F.min(F.struct(*_LOCATION_COLUMNS, "is_matched")).alias("first"),
            F.count("*").alias("uses"),
        )
        .selectExpr("IF(uses > 1, signature, NULL) AS recurring", "first.*")
    )
    sources = distinct_passages.select("recurring", *_LOCATION_COLUMNS).toDF(
        "signature", *_SOURCE_LOCATION_COLUMNS
    )
    links = store(
        passages.select(*_LOCATION_COLUMNS, "is_matched", "signature")
        .join(sources, "signature")
        .drop("signature")
    )
    duplicates = links.where("source_doc_id < doc_id").select(
        *_LOCATION_COLUMNS, *_SOURCE_LOCATION_COLUMNS, F.lit(1.0).alias("similarity")
    )
    columns = [*DOCUMENT_KEY, "start", "is_matched"]
    is_repeat_expr = "source_text_hash = text_hash AND source_start < start AS is_again"
    originals = (
        distinct_passages.where("recurring IS NULL")
        .selectExpr(*columns, "false AS is_again")
        .union(
            links.where("source_doc_id = doc_id").selectExpr(*columns, is_repeat_expr)
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr("collect_set(start) FILTER (WHERE NOT is_again)").alias("distinct"),
            F.expr(
                "array_except(collect_list(start), collect_list(start) FILTER (WHERE is_matched)) AS unmatched"
            ),
        )
    )
    return duplicates, store(originals)


def _assign_shingle_buckets(
    originals: DataFrame, rule: PassageRule, store: Store
) -> DataFrame:
    """Bucket unmatched passages (probes) by their rarest shingles.

    Distinct passages that contain those shingles are added to the same buckets as candidates.
    """

    def to_record_batch(
        documents: pa.RecordBatch, passages: Passages, runs: ShingleRuns
    ) -> pa.RecordBatch:
        shingles, is_repetitive, first, last = runs
        locations = [
            *documents.select(DOCUMENT_KEY).take(passages.owners[first]).columns,
            *passages.byte_range(first, last),
        ]
        columns = [
            *locations,
            (last - first + 1).astype(np.int32),
            shingles.view(np.int64),
            is_repetitive,
        ]
        return pa.record_batch(columns, [*_LOCATION_COLUMNS, "passages", *_BUCKET_KEY])

    def generate_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for documents, chunk in iter_text_chunks(batches):
            passages = Passages(chunk, rule)
            yield to_record_batch(
                documents,
                passages,
                passages.shingle_runs(passages.starting_at(documents["distinct"])),
            )

    def generate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, chunk in iter_text_chunks(batches):
            passages = Passages(chunk, rule)
            for runs in passages.probe_runs(
                passages.starting_at(documents["unmatched"]), documents["known"]
            ):
                yield to_record_batch(documents, passages, runs)

    candidates = store(
        originals.drop("unmatched").mapInArrow(generate_candidates, _SHINGLE_RUN_SCHEMA)
    )
    shared_shingles = store(
        candidates.groupBy("shingle")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("uses"),
        )
        .where("first_doc_id < last_doc_id")
        .drop("last_doc_id")
    )
    seen_shingles = store(
        candidates.join(shared_shingles, "shingle")
        .where("first_doc_id < doc_id")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("shingle", "uses")).alias("known"))
    )
    probes = store(
        originals.drop("distinct")
        .join(seen_shingles, DOCUMENT_KEY)
        .mapInArrow(generate_probes, _SHINGLE_RUN_SCHEMA)
    )
    probed_buckets = store(
        probes.groupBy(*_BUCKET_KEY).agg(F.max("doc_id").alias("last_doc_id"))
    )
    eligible_candidates = store(
        candidates.join(probed_buckets, _BUCKET_KEY)
        .where("doc_id < last_doc_id")
        .drop("last_doc_id")
    )
    return probes.withColumn("asks", F.lit(True)).unionByName(
        eligible_candidates.withColumn("asks", F.lit(False))
    )


def _find_first_matches(tiles: pa.Table, rule: PassageRule) -> pa.Table:
    """Compare each probe run with the earlier candidate runs in its tile, in order, until all its passages match."""
    sort_keys = [("tile", "ascending"), ("doc_id", "ascending"), ("asks", "descending")]
    tiles = tiles.sort_by(
        [*sort_keys, *((name, "ascending") for name in _LOCATION_COLUMNS[1:])]
    )
    tile_ids, is_probe, counts, sizes = (
        tiles[name].to_numpy() for name in ("tile", "asks", "passages", "size")
    )
    runs = tiles.select([*_LOCATION_COLUMNS, "excerpt"])
    probes = np.flatnonzero(is_probe)
    candidates = np.flatnonzero(~is_probe)

    def build_pairs(rows: np.ndarray, source_rows: np.ndarray) -> pa.Table:
        columns = [*runs.take(rows).columns, *runs.take(source_rows).columns]
        return pa.table(
            columns,
            [
                *_LOCATION_COLUMNS,
                "excerpt",
                *_SOURCE_LOCATION_COLUMNS,
                "source_excerpt",
            ],
        )

    cursors = np.searchsorted(tile_ids[candidates], tile_ids[probes])
    ends = np.searchsorted(candidates, probes)
    offsets = lengths_to_offsets(counts[probes])
    is_pending = np.ones(offsets[-1], bool)
    step = 1
    matches = [build_pairs(probes[:0], candidates[:0])]
    while (
        pair_counts := np.minimum(ends - cursors, step)
        * np.logical_or.reduceat(is_pending, offsets[:-1])
    ).any():
        probe_indices = lengths_to_parent_indices(pair_counts)
        candidate_rows = candidates[ragged_range(cursors, pair_counts)]
        probe_rows = probes[probe_indices]
        for chunk in slice_by_size(
            sizes[probe_rows] + sizes[candidate_rows], CHUNK_BYTES
        ):
            pairs = build_pairs(probe_rows[chunk], candidate_rows[chunk])
            targets, sources = (
                Passages(Texts.of(pairs[name]), rule)
                for name in ("excerpt", "source_excerpt")
            )
            passages, _, is_matched, _ = targets.compare(sources)
            slots = ragged_range(
                offsets[probe_indices[chunk]], counts[probe_rows[chunk]]
            )
            new_matches = np.flatnonzero(is_matched & is_pending[slots])
            matched_slots, first_indices = np.unique(
                slots[new_matches], return_index=True
            )
            is_pending[matched_slots] = False
            matches.append(
                pairs.take(
                    np.unique(targets.owners[passages[new_matches[first_indices]]])
                )
            )
        cursors, step = cursors + pair_counts, 2 * step
    return pa.concat_tables(matches).combine_chunks()


def _search_unmatched(
    originals: DataFrame, rule: PassageRule, store: Store
) -> DataFrame:
    """Pair unmatched passages with earlier matching passages, including the excerpts of both.

    Each bucket is partitioned into a grid of tiles: probe runs across ``height`` rows, candidates across ``width`` columns.
    """

    def search_tiles(tiles: pa.Table) -> pa.Table:
        return _find_first_matches(tiles, rule)

    bucketed_runs = _assign_shingle_buckets(originals, rule, store).withColumn(
        "size", F.expr("end - start")
    )
    buckets = store(
        bucketed_runs.groupBy(*_BUCKET_KEY)
        .agg(
            F.expr("sum(IF(asks, size, 0)) AS asking"),
            F.expr("sum(IF(asks, 0, size)) AS offered"),
        )
        .where("offered > 0")
        .selectExpr(
            "*",
            f"ceil(asking / {rule.tile_bytes}) AS height",
            f"ceil(offered / {rule.tile_bytes}) AS width",
        )
    )
    # Most tiles are tiny, so batch them into groups roughly the size of one full tile.
    n_groups = (
        buckets.agg(F.expr("sum(asking * width + offered * height)")).first()[0] or 0
    ) // rule.tile_bytes + 1
    probe_tiles_expr = (
        "transform(sequence(0L, width - 1), j -> (pmod(lot, height) AS i, j AS j))"
    )
    candidate_tiles_expr = (
        "transform(sequence(0L, height - 1), i -> (i AS i, pmod(lot, width) AS j))"
    )
    excerpts = store(
        bucketed_runs.join(buckets, _BUCKET_KEY)
        .join(originals.select(*DOCUMENT_KEY, "text"), DOCUMENT_KEY)
        .selectExpr(
            *bucketed_runs.columns,
            "height",
            "width",
            "substring(text, start + 1, size) AS excerpt",
        )
    )
    return (
        excerpts.withColumn("lot", F.xxhash64(*_LOCATION_COLUMNS))
        .selectExpr(
            "*", f"inline(IF(asks, {probe_tiles_expr}, {candidate_tiles_expr}))"
        )
        .select(
            *_LOCATION_COLUMNS,
            "excerpt",
            "asks",
            "passages",
            "size",
            F.xxhash64(*_BUCKET_KEY, "i", "j").alias("tile"),
        )
        .withColumn("pack", F.pmod("tile", F.lit(n_groups)))
        .groupBy("pack")
        .applyInArrow(
            search_tiles, f"{_LINK_SCHEMA}, excerpt binary, source_excerpt binary"
        )
    )


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Find the spans of each document whose passages are near-duplicates of those in a document with a smaller id.

    Each row has ``doc_id``, ``text_hash``, the byte range ``[start, end)``, the same four columns prefixed with
    ``source_``, and the minimum ``similarity`` of its passages. ASCII case, punctuation and whitespace are ignored.
    A passage is always reported if it matches one in an earlier document and shares a signature with it, as exact
    duplicates always do. Two passages with similarity s share a signature with probability
    1 - (1 - s^hashes_per_band)^bands, which is 95% at the threshold with the default settings.
    """

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["excerpt"], batch["source_excerpt"]):
                yield _verify_chunk(batch[rows], rule)

    texts = select_keyed_texts(docs).where("doc_id IS NOT NULL")
    runs = _compute_signature_runs(texts, rule)
    with scratch_tables(docs.sparkSession, "passage-candidates") as store:
        candidates = store(
            _merge_overlapping_links(
                _link_to_first_occurrence(
                    _filter_repeated_signatures(runs, store), store
                )
            )
        )
        verified = store(
            _with_excerpts(candidates, texts).mapInArrow(
                verify_candidates, _VERIFIED_LINK_SCHEMA
            )
        )
        exact_duplicates, originals = _split_exact_duplicates(
            verified.where("signature IS NOT NULL"), store
        )
        originals = store(
            semi_join_texts(texts, originals.select(*DOCUMENT_KEY)).join(
                originals, DOCUMENT_KEY
            )
        )
        verified = verified.union(
            store(
                _search_unmatched(originals, rule, store).mapInArrow(
                    verify_candidates, _VERIFIED_LINK_SCHEMA
                )
            )
        )
        matches = (
            verified.where("signature IS NULL")
            .select(*exact_duplicates.columns)
            .union(exact_duplicates)
        )
        passages = _merge_overlapping_links(
            matches, F.min("similarity").alias("similarity")
        )
        return materialize(
            passages.select(
                *_LOCATION_COLUMNS, *_SOURCE_LOCATION_COLUMNS, "similarity"
            ),
            "repeated-passages",
        )


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove the spans found by ``find_repeated_passages``, keeping each passage in the first document that has it.

    Adds ``removed_spans`` (byte ranges), their ``source_doc_ids``, ``kept_bytes`` and ``kept_text``, replacing any
    input columns with those names. Null texts, texts shorter than a passage and rows without an id are excluded
    from matching and left intact. Long texts are searched in full. Rows with the same id are never matched against
    each other, so duplicate rows all get the same result. Empty input produces empty output.
    """
    passages = find_repeated_passages(docs, rule)
    sources = passages.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("source_doc_id")).alias("source_doc_ids")
    )
    deduplicated = remove_spans(
        docs,
        collect_removed_spans(find_covered_spans(passages)).join(sources, DOCUMENT_KEY),
    )
    return deduplicated.withColumn(
        "source_doc_ids", F.coalesce("source_doc_ids", F.array())
    )
