"""Vectorized MinHash signatures and similarity comparison for all passages of a text.

For a given hash function, the Cartesian tree of a text's shingles has the minimum hash at its root. A node and
the range of its subtree form a *compact window*: every passage in that range that contains the node has the
node's hash as its MinHash (Peng, Wang and Deng, "Near-duplicate sequence search at scale", 2023). Only subtrees
at least one passage long are needed, and there are about two of these per passage length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from promotide.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_parent_indices,
    ragged_range,
    run_starts_to_offsets,
    mark_run_starts,
    salt_hashes,
    hash_sequences,
    slice_by_size,
)
from promotide.llm.text import Texts

# An invertible multiplicative hash of positions, modulo 2^32: the multiplier and its modular inverse.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(0x9E3779B1, -1, 2**32))
_COMPARISON_BATCH_SIZE = 4096
_ROUNDING_TOLERANCE = 1e-9

# Result of comparing two passages. ``words`` and ``source_words`` hold each side's first and last matching word index.
_COMPARISON_DTYPE = np.dtype(
    [
        ("similarity", float),
        ("words", int, 2),
        ("source_words", int, 2),
        ("is_quote", bool),
    ]
)

# Parallel arrays: shingle hash, flag for passages with duplicate shingles, and the run's first and last passage.
ShingleRuns = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PassageRule:
    """Similarity threshold and LSH settings for detecting near-duplicate passages of ``words`` words.

    Two passages are candidates if all ``hashes_per_band`` MinHashes agree in one of the ``bands``, and match if the
    Jaccard similarity of their sets of ``shingle_words``-word shingles is at least ``similarity``. A match is
    trimmed to its first and last matching word. If the result is a verbatim quote shorter than ``words``
    words, it is not a duplicate on its own, and only counts when it extends one. Each task searches for about
    ``tile_bytes`` of unmatched passages in the same number of bytes of earlier passages.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 3
    hashes_per_band: int = 2
    tile_bytes: int = 1 << 18

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shingle_words <= self.words
            or min(self.bands, self.hashes_per_band) < 1
        ):
            raise ValueError(
                "A passage needs at least one shingle, one band and one hash"
            )

    @property
    def shingles(self) -> int:
        return self.words - self.shingle_words + 1


def build_compact_windows(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Build the Cartesian tree of each slice ``hashes[left:right]``, pruning subtrees smaller than ``width``.

    Returns three rows, the left, centre and right (exclusive) index of each node, in text order. All trees are built
    one level at a time. Ties are broken by hashed position, which keeps the tree of a repetitive text shallow.
    """
    keys = np.zeros(len(hashes) + 1, np.uint64)
    keys[:-1] = (
        hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint32) * _HASH_MULTIPLIER
    )
    levels = [np.zeros((3, 0), np.int64)]
    while (is_wide_enough := right - left >= width).any():
        left = left[is_wide_enough]
        right = right[is_wide_enough]
        min_keys = np.minimum.reduceat(
            keys[: right[-1] + 1], np.column_stack([left, right]).ravel()
        )[::2]
        centre = (min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE).astype(
            np.int64
        )
        levels.append(np.stack([left, centre, right]))
        left = np.column_stack([left, centre + 1]).ravel()
        right = np.column_stack([centre, right]).ravel()
    windows = np.concatenate(levels, axis=1)
    return windows[:, np.argsort(windows[1])]


def _find_first_positions(
    query_keys: np.ndarray, keys: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the ``positions`` entry for each query key's first occurrence in ``keys``, or -1 if it is absent."""
    return np.append(positions, -1)[
        pc.index_in(query_keys, pa.array(keys)).fill_null(-1).to_numpy()
    ]


def _count_distinct_per_row(values: np.ndarray) -> np.ndarray:
    return 1 + np.count_nonzero(np.diff(np.sort(values, axis=1), axis=1), axis=1)


def _count_covering_ranges(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Count the ranges ``[start, end)`` that cover each position."""
    return np.cumsum(
        np.bincount(starts, minlength=length + 1)
        - np.bincount(ends, minlength=length + 1)
    )[:-1]


def _count_unmatched_prefix(
    query: np.ndarray, source: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the words before the first matching word on both sides of each passage pair.

    ``query`` and ``source`` hold shingle hashes, and ``words`` holds the word hashes of both sides. Before the
    first shared shingle, words match if they are at the same offset from it, or if they continue the match directly
    across one inserted or deleted word. Also returns the source offset of the query's first matching word.
    """
    prefix_lengths = np.zeros((2, len(query)), np.int64)
    rows = np.flatnonzero(query[:, 0] != source[:, 0])
    is_equal = query[rows, :, None] == source[rows, None, :]
    width = query.shape[1]
    anchors = np.stack(
        np.divmod(is_equal.reshape(len(rows), width**2).argmax(axis=1), width)
    )
    prefix_lengths[:, rows], words = anchors, words[:, rows]
    distances = np.arange(1, anchors.max(initial=0) + 1)
    for gap in ([[0], [0]], [[0], [1]], [[1], [0]]):
        positions = (anchors - gap)[:, :, None] - distances
        preceding_words = np.take_along_axis(words, np.maximum(positions, 0), axis=2)
        is_match = (preceding_words[0] == preceding_words[1]) & (positions >= 0).all(
            axis=0
        )
        if np.any(gap):
            is_match = np.logical_and.accumulate(is_match, axis=1)
        extension = (is_match * distances).max(axis=1, initial=0)
        starts = anchors - gap - extension
        prefix_lengths[:, rows] = np.where(
            (extension > 0) & (starts[0] < prefix_lengths[0, rows]),
            starts,
            prefix_lengths[:, rows],
        )
    aligned_offsets = prefix_lengths[1].copy()
    prefix_lengths[1, rows] = np.minimum(
        aligned_offsets[rows], is_equal.any(axis=1).argmax(axis=1)
    )
    return prefix_lengths, aligned_offsets


def _mark_duplicate_passages(
    passages: np.ndarray, comparisons: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return a mask of passages that meet the similarity threshold, excluding runs made up only of short quotes."""
    is_similar = comparisons["similarity"] >= rule.similarity
    is_run_start = mark_run_starts(passages - np.arange(len(passages)), is_similar)
    return (
        is_similar
        & np.logical_or.reduceat(
            ~comparisons["is_quote"], np.flatnonzero(is_run_start)
        )[np.cumsum(is_run_start) - 1]
    )


class Passages:
    """All passages in a batch of texts. Passages and shingles are identified by the index of their first word."""

    def __init__(self, texts: Texts, rule: PassageRule):
        self._texts = texts
        self._rule = rule
        self._words = texts.words()
        self._hashes = self._words.hashes()
        self.owners = lengths_to_parent_indices(self._words.counts)
        positions = np.arange(len(self._hashes))
        self._shingles = hash_sequences(
            self._hashes,
            positions,
            np.minimum(positions + rule.shingle_words, len(positions)),
        )

    def firsts(self, n_words: int) -> np.ndarray:
        """Return the start index of every window of ``n_words`` words that fits within its text."""
        return ragged_range(
            self._words.bounds[:-1], np.maximum(self._words.counts - n_words + 1, 0)
        )

    def fingerprints(self, passages: np.ndarray) -> np.ndarray:
        """Hash the full word sequence of each passage."""
        return hash_sequences(self._hashes, passages, passages + self._rule.words)

    def starting_at(self, byte_offsets: pa.ListArray) -> np.ndarray:
        """Return the sorted indices of the passages that start at the given byte offsets in each text."""
        text_offsets = self._texts.bounds[
            lengths_to_parent_indices(byte_offsets.value_lengths().to_numpy())
        ]
        return np.searchsorted(
            self._words.starts,
            np.sort(text_offsets + byte_offsets.flatten().to_numpy()),
        )

    def shingle_runs(self, passages: np.ndarray) -> ShingleRuns:
        """Return each shingle in ``passages`` with the run of passages that contain it."""
        shingles = self._shingles_in(passages)
        first = passages.searchsorted(shingles - self._rule.shingles + 1)
        end = passages.searchsorted(shingles, "right")
        repetitive_cumsum = lengths_to_offsets(
            self._sizes[passages] < self._rule.shingles
        )
        return (
            self._shingles[shingles],
            repetitive_cumsum[end] > repetitive_cumsum[first],
            passages[first],
            passages[end - 1],
        )

    def probe_runs(
        self, passages: np.ndarray, shingle_counts: pa.ListArray
    ) -> Iterator[ShingleRuns]:
        """Yield enough of each passage's rarest shingles that any match must contain one (prefix filtering).

        ``shingle_counts`` lists, per text, the ``shingle`` values a match could contain and their frequency, ``uses``.
        A match with duplicate shingles needs less overlap to meet the threshold, so such matches get separate probes.
        """
        rule = self._rule
        entries = shingle_counts.flatten()
        keys = salt_hashes(
            entries.field("shingle").to_numpy().view(np.uint64),
            lengths_to_parent_indices(shingle_counts.value_lengths().to_numpy()),
        )
        frequencies = _find_first_positions(
            self._keyed_shingles(), keys, entries.field("uses").to_numpy()
        )
        passages = passages[self._within_reach(passages, frequencies > 0)]
        for batch_start in range(0, len(passages), _COMPARISON_BATCH_SIZE):
            batch = passages[batch_start : batch_start + _COMPARISON_BATCH_SIZE, None]
            shingles = batch + np.arange(rule.shingles)
            shingles = batch + np.lexsort(
                (self._shingles[shingles], frequencies[shingles])
            )
            is_new = self._new_from[shingles] <= batch
            sizes = self._sizes[batch]
            # Upper bound on the overlap with a passage that contains none of the rarer shingles.
            max_overlap = sizes - np.cumsum(is_new, axis=1) + 1
            for is_repetitive, union in (
                (False, sizes + rule.shingles - max_overlap),
                (True, sizes),
            ):
                rows, columns = np.nonzero(
                    is_new
                    & (frequencies[shingles] > 0)
                    & (max_overlap >= rule.similarity * union - _ROUNDING_TOLERANCE)
                )
                probes = self._shingles[shingles[rows, columns]]
                order = np.argsort(probes, kind="stable")
                probes = probes[order]
                queries = batch[rows[order], 0]
                run_offsets = run_starts_to_offsets(
                    mark_run_starts(
                        probes, queries - np.arange(len(queries)), self.owners[queries]
                    )
                )
                first = run_offsets[:-1]
                last = run_offsets[1:] - 1
                yield probes[first], np.full(len(first), is_repetitive), queries[
                    first
                ], queries[last]

    def byte_range(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each run of passages within its text."""
        return self.word_range(first, last + self._rule.words - 1)

    def word_range(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each run of words within its text."""
        text_offsets = self._texts.bounds[self.owners[first]]
        starts = self._words.starts[first]
        ends = self._words.ends[last]
        return (starts - text_offsets).astype(np.int32), (ends - text_offsets).astype(
            np.int32
        )

    def signature_runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each band, yield the signature and the first and last passage of each run with a constant signature.

        The compact windows of one hash function partition the passages into intervals. Intersecting the
        intervals of a band's hash functions gives the runs over which all its MinHashes are constant.
        """
        rule, offsets = self._rule, self._words.bounds
        for band in range(rule.bands):
            intervals = []
            for seed in range(
                band * rule.hashes_per_band, (band + 1) * rule.hashes_per_band
            ):
                hashes = mix64(salt_hashes(self._shingles, seed))
                left, centre, right = build_compact_windows(
                    hashes,
                    offsets[:-1],
                    offsets[1:] - rule.shingle_words + 1,
                    rule.shingles,
                )
                first, last = np.maximum(left, centre - rule.shingles + 1), np.minimum(
                    centre, right - rule.shingles
                )
                intervals.append((first, last, hashes[centre]))
            run_starts = np.sort(np.concatenate([first for first, _, _ in intervals]))
            run_starts = run_starts[mark_run_starts(run_starts)]
            signatures = np.zeros(len(run_starts), np.uint64)
            run_ends = np.full(len(run_starts), offsets[-1])
            for first, last, min_hash in intervals:
                interval_indices = np.searchsorted(first, run_starts, "right") - 1
                signatures = mix64(signatures + min_hash[interval_indices])
                run_ends = np.minimum(run_ends, last[interval_indices])
            yield signatures.view(np.int64), run_starts, run_ends

    def compare(
        self, sources: "Passages"
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Match each text's passages against the source text at the same index, with no false negatives.

        Returns the passages, their comparison results, a match mask and an exact-match mask. Each passage is
        first aligned on a shared shingle, falling back to an exhaustive search of its candidates.
        """
        rule = self._rule
        passages = self.firsts(rule.words)
        candidates = sources.firsts(rule.words)
        exact_matches = _find_first_positions(
            self._keyed_passages(passages),
            sources._keyed_passages(candidates),
            candidates,
        )
        is_exact = exact_matches >= 0
        endpoints = [0, rule.words - 1]
        comparisons = np.zeros(len(passages), _COMPARISON_DTYPE)
        comparisons["similarity"] = is_exact
        comparisons["words"], comparisons["source_words"] = (
            passages[:, None] + endpoints,
            exact_matches[:, None] + endpoints,
        )

        shingles = sources.firsts(rule.shingle_words)
        source_positions = _find_first_positions(
            self._keyed_shingles(), sources._keyed_shingles()[shingles], shingles
        )
        fuzzy_rows = np.flatnonzero(
            ~is_exact & (sources._words.counts >= rule.words)[self.owners[passages]]
        )
        min_sizes = np.full(len(self._words.counts), rule.shingles)
        np.minimum.at(min_sizes, sources.owners[candidates], sources._sizes[candidates])
        fuzzy_rows = fuzzy_rows[
            self._within_reach(
                passages[fuzzy_rows],
                source_positions >= 0,
                min_sizes[self.owners[passages[fuzzy_rows]]],
            )
        ]
        shared_shingles = np.flatnonzero(source_positions >= 0)
        text_indices = self.owners[passages[fuzzy_rows]]
        anchors = shared_shingles[
            np.searchsorted(shared_shingles, passages[fuzzy_rows])
        ]
        offsets = sources._words.bounds
        aligned_passages = np.clip(
            source_positions[anchors] - anchors + passages[fuzzy_rows],
            offsets[text_indices],
            offsets[text_indices + 1] - rule.words,
        )
        comparisons[fuzzy_rows] = self._side_by_side(
            passages[fuzzy_rows], sources, aligned_passages
        )

        unmatched_rows = fuzzy_rows[
            ~_mark_duplicate_passages(passages, comparisons, rule)[fuzzy_rows]
        ]
        for rows, best_matches in self._best_matches(
            passages[unmatched_rows], sources, candidates
        ):
            comparisons[unmatched_rows[rows]] = best_matches
        return (
            passages,
            comparisons,
            _mark_duplicate_passages(passages, comparisons, rule),
            is_exact,
        )

    def _best_matches(
        self, passages: np.ndarray, sources: "Passages", candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Try every alignment, and yield the row index and best comparison of each passage that meets the threshold."""
        if not len(passages):
            return
        query_shingles = self._shingles_in(passages)
        is_shared = (
            _find_first_positions(
                sources._keyed_shingles(),
                self._keyed_shingles()[query_shingles],
                query_shingles,
            )
            >= 0
        )
        candidates = candidates[sources._within_reach(candidates, is_shared)]
        candidates = np.sort(
            candidates[
                np.unique(sources._keyed_passages(candidates), return_index=True)[1]
            ]
        )
        first, end = (
            sources.owners[candidates].searchsorted(self.owners[passages], side)
            for side in ("left", "right")
        )
        counts = end - first
        for batch in slice_by_size(counts, _COMPARISON_BATCH_SIZE):
            rows = batch.start + lengths_to_parent_indices(counts[batch])
            comparisons = self._side_by_side(
                passages[rows],
                sources,
                candidates[ragged_range(first[batch], counts[batch])],
            )
            order = np.lexsort(
                (-comparisons["similarity"], comparisons["is_quote"], rows)
            )
            order = order[comparisons["similarity"][order] >= self._rule.similarity]
            best = order[mark_run_starts(rows[order])]
            yield rows[best], comparisons[best]

    def _side_by_side(
        self, passages: np.ndarray, sources: "Passages", candidates: np.ndarray
    ) -> np.ndarray:
        """Compute the Jaccard similarity of each passage-candidate pair, and trim similar pairs to matching words."""
        rule = self._rule
        comparisons = np.zeros(len(passages), _COMPARISON_DTYPE)
        for batch_start in range(0, len(passages), _COMPARISON_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _COMPARISON_BATCH_SIZE)
            query = self._shingles[passages[batch, None] + np.arange(rule.shingles)]
            source = sources._shingles[
                candidates[batch, None] + np.arange(rule.shingles)
            ]
            union = _count_distinct_per_row(np.hstack([query, source]))
            similarities = (
                self._sizes[passages[batch]] + sources._sizes[candidates[batch]] - union
            ) / union
            comparisons["similarity"][batch] = similarities

            similar_rows = np.flatnonzero(similarities >= rule.similarity)
            rows = batch_start + similar_rows
            query = query[similar_rows]
            source = source[similar_rows]
            starts = np.stack([passages[rows], candidates[rows]])
            offsets = np.arange(rule.words)
            words = np.stack(
                [
                    self._hashes[starts[0, :, None] + offsets],
                    sources._hashes[starts[1, :, None] + offsets],
                ]
            )
            prefix_lengths, aligned_offsets = _count_unmatched_prefix(
                query, source, words
            )
            lengths = (
                rule.words
                - prefix_lengths
                - _count_unmatched_prefix(
                    query[:, ::-1], source[:, ::-1], words[:, :, ::-1]
                )[0]
            )
            positions = (
                np.stack([prefix_lengths[0], aligned_offsets])[:, :, None] + offsets
            )
            trimmed = np.take_along_axis(
                words, np.minimum(positions, rule.words - 1), axis=2
            )
            is_verbatim = (
                (trimmed[0] == trimmed[1]) | (offsets >= lengths[0, :, None])
            ).all(axis=1)
            comparisons["is_quote"][rows] = is_verbatim & (lengths[0] < rule.words)
            match_spans = np.stack(
                [starts + prefix_lengths, starts + prefix_lengths + lengths - 1], axis=2
            )
            comparisons["words"][rows], comparisons["source_words"][rows] = match_spans
        return comparisons

    def _shingles_in(self, passages: np.ndarray) -> np.ndarray:
        """Return the indices of the shingles contained in any of the passages."""
        return np.flatnonzero(
            _count_covering_ranges(
                passages, passages + self._rule.shingles, len(self._shingles)
            )
        )

    def _within_reach(
        self,
        passages: np.ndarray,
        is_shared: np.ndarray,
        min_sizes: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return a mask of passages with enough overlap to match one with at least ``min_sizes`` distinct shingles."""
        overlap = self._count_distinct(is_shared)[passages]
        union = self._sizes[passages] + np.maximum(min_sizes - overlap, 0)
        return (overlap > 0) & (
            overlap >= self._rule.similarity * union - _ROUNDING_TOLERANCE
        )

    def _count_distinct(self, mask: np.ndarray) -> np.ndarray:
        """Count the distinct shingles selected by ``mask`` in the passage starting at each word."""
        shingles = np.flatnonzero(mask)
        return _count_covering_ranges(self._new_from[shingles], shingles + 1, len(mask))

    @cached_property
    def _sizes(self) -> np.ndarray:
        return self._count_distinct(np.ones(len(self._shingles), bool))

    @cached_property
    def _new_from(self) -> np.ndarray:
        """For each shingle, the earliest passage in which it is the first occurrence of its hash."""
        first_passages = np.maximum(
            np.arange(len(self._shingles)) - self._rule.shingles + 1, 0
        )
        for lag in range(self._rule.shingles - 1, 0, -1):
            previous_positions = np.flatnonzero(
                self._shingles[:-lag] == self._shingles[lag:]
            )
            first_passages[previous_positions + lag] = previous_positions + 1
        return first_passages

    def _keyed_shingles(self) -> np.ndarray:
        return salt_hashes(self._shingles, self.owners)

    def _keyed_passages(self, passages: np.ndarray) -> np.ndarray:
        return salt_hashes(self.fingerprints(passages), self.owners[passages])
