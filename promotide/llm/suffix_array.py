"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Only suffixes that start at a position in the cover are ranked in advance. For any two suffixes, some shift
smaller than the period moves both onto such positions, so a tie on their first ``PERIOD`` bytes is resolved by
comparing two ranks. Suffixes can then be sorted one bucket at a time without further long comparisons.
"""

from collections.abc import Iterator

import numpy as np

from promotide.llm.arrays import (
    mark_duplicate_runs,
    run_starts_to_offsets,
    mark_run_starts,
)

PERIOD = 32
# Difference cover: every residue modulo the period is the difference of two of these values.
COVER = (0, 1, 2, 3, 7, 11, 19)

_IN_COVER = np.isin(np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER)
_SHIFT = (_IN_COVER[:, None] & _IN_COVER[None, :]).argmax(axis=2)
_COVER_SLOT = np.searchsorted(COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts suffixes of ``text`` by at least their first ``depth`` bytes, or by all bytes by default."""

    def __init__(self, text: bytes, depth: int | None = None):
        self._length = len(text)
        self._padded = text + bytes(max(depth or 0, PERIOD))
        self._ranks = self._rank_sample(depth or len(text) + PERIOD)

    def prefixes(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Copy the first ``length`` bytes of each suffix; ``length`` must not exceed ``max(PERIOD, depth)``."""
        return np.ndarray(self._length, f"S{length}", self._padded, strides=(1,))[
            suffixes
        ]

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int, prefix_length: int = 8
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given start positions in sorted buckets of about ``bucket_size``.

        Splitters are sample quantiles and never separate suffixes that share their first ``prefix_length`` bytes.
        """
        prefix_keys = self.prefixes(suffixes, 8).view(">u8") >> (
            8 * max(8 - prefix_length, 0)
        )
        stride = max(bucket_size // 64, 1)
        splitters = np.unique(np.sort(prefix_keys[::stride])[:: bucket_size // stride])
        bucket_ids = np.searchsorted(splitters, prefix_keys, "right").astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket_id in range(len(splitters) + 1):
            bucket = suffixes[bucket_ids == bucket_id]
            if len(bucket):
                order, is_run_start = self._sort_by_period(bucket)
                yield self._break_ties(bucket[order], is_run_start)

    def _sort_by_period(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefixes = self.prefixes(suffixes, PERIOD)
        order = np.argsort(prefixes)
        return order, mark_run_starts(
            *prefixes[order].view(np.uint64).reshape(-1, PERIOD // 8).T
        )

    def _rank_sample(self, depth: int) -> np.ndarray:
        """Rank the cover's suffixes by prefix doubling, sorting only those that are still tied.

        Positions past the end of the text get decreasing negative ranks, so that a suffix sorts before
        any longer suffix that it is a prefix of.
        """
        positions = np.add.outer(
            np.arange(0, self._length + 2 * PERIOD, PERIOD), COVER
        ).ravel()
        ranks = self._length - 1 - positions
        tied, is_run_start = self._sort_by_period(positions[positions < self._length])
        slots = np.arange(len(tied))
        prefix_length = PERIOD
        while True:
            ranks[tied] = np.maximum.accumulate(np.where(is_run_start, slots, 0))
            is_tied = mark_duplicate_runs(is_run_start)
            tied, slots = tied[is_tied], slots[is_tied]
            if prefix_length >= depth or not len(tied):
                return ranks
            next_positions = positions[tied] + prefix_length
            next_ranks = ranks.take(
                tied + prefix_length // PERIOD * len(COVER), mode="clip"
            )
            keys = (ranks[tied] << 32) + np.where(
                next_positions < self._length,
                next_ranks,
                self._length - 1 - next_positions,
            )
            order = np.argsort(keys, kind="stable")
            tied = tied[order]
            is_run_start = mark_run_starts(keys[order])
            prefix_length = 2 * prefix_length

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // PERIOD * len(COVER) + _COVER_SLOT[positions & (PERIOD - 1)]
        ]

    def _break_ties(self, suffixes: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
        """Run a vectorized quicksort over all groups of tied suffixes, comparing only sample ranks."""
        slots = np.flatnonzero(mark_duplicate_runs(is_run_start))
        is_run_start = is_run_start[slots]
        while len(slots):
            tied = suffixes[slots]
            bounds = run_starts_to_offsets(is_run_start)
            group_ids = np.cumsum(is_run_start) - 1
            pivots = tied[(bounds[:-1] + bounds[1:]) // 2][group_ids]
            shifts = _SHIFT[tied & (PERIOD - 1), pivots & (PERIOD - 1)]
            comparisons = np.sign(
                self._rank(tied + shifts) - self._rank(pivots + shifts)
            )
            order = np.argsort(3 * group_ids + comparisons, kind="stable")
            suffixes[slots], comparisons = tied[order], comparisons[order]
            is_run_start = is_run_start | mark_run_starts(comparisons)
            is_unsorted = mark_duplicate_runs(is_run_start) & (comparisons != 0)
            slots = slots[is_unsorted]
            is_run_start = is_run_start[is_unsorted]
        return suffixes


def mark_repeated_starts(
    text: bytes, starts: np.ndarray, length: int, bucket_size: int = 1 << 15
) -> np.ndarray:
    """Return a per-byte mask of the ``starts`` whose next ``length`` bytes also occur at an earlier start."""
    sorter = SuffixSorter(text, length)
    is_repeated = np.zeros(len(text), bool)
    for suffixes in sorter.buckets(starts, bucket_size, length):
        group_starts = np.flatnonzero(
            mark_run_starts(sorter.prefixes(suffixes, length))
        )
        is_repeated[suffixes] = True
        is_repeated[np.minimum.reduceat(suffixes, group_starts)] = False
    return is_repeated
