"""Probability Jaccard similarity of texts as weighted bags of shingles, and signatures that estimate it.

The signatures follow ProbMinHash (Ertl, 2020). When no shingle repeats, the similarity equals the standard
Jaccard similarity of the sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np

from promotide.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_parent_indices,
    run_starts_to_offsets,
    mark_run_starts,
    salt_hashes,
)
from promotide.llm.text import Texts

Shares = TypeVar("Shares")

# Prevents floating-point error from rejecting a similarity that equals the threshold.
ROUNDING_TOLERANCE = 1e-9


def similarity_upper_bound(overlap_a: Shares, overlap_b: Shares) -> Shares:
    """Return the maximum similarity of two texts, given the fraction of each text's weight on shared shingles.

    The fractions may be numbers, NumPy arrays or Spark columns.
    """
    return (
        overlap_a * overlap_b / (overlap_a + overlap_b - overlap_a * overlap_b + 1e-300)
    )


@dataclass(frozen=True)
class Bags:
    """Each text's distinct shingle hashes in ascending order, weighted by their relative frequency in the text."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_words: int) -> "Bags":
        shingles, counts = texts.words().shingles(shingle_words)
        offsets = lengths_to_offsets(counts)
        text_indices = lengths_to_parent_indices(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        runs = run_starts_to_offsets(mark_run_starts(shingles, text_indices))
        return cls(
            shingles[runs[:-1]],
            np.diff(runs) / counts[text_indices[runs[:-1]]],
            np.searchsorted(runs, offsets),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def signatures(self, n_registers: int) -> np.ndarray:
        """Compute each text's ProbMinHash signature, in which each register holds the earliest-arriving shingle.

        Each shingle drives a Poisson process, seeded by its hash and with its weight as the rate, whose arrivals
        are assigned to random registers. The process stops once it can no longer improve any of its text's
        registers, so a long text costs little more than one draw per shingle. The probability that two texts
        agree in a register equals their similarity.
        """
        min_times = np.full(len(self.sizes) * n_registers, np.inf)
        registers = np.zeros(len(min_times), np.uint64)
        shingles = self.shingles
        weights = self.weights
        text_indices = lengths_to_parent_indices(self.sizes)
        last_times, n_draws = np.zeros(len(shingles)), 0
        while len(shingles):
            # Short texts need many arrivals per shingle to fill their registers, so later passes draw in batches.
            draw_indices = np.arange(n_draws, n_draws + 1 + n_draws // 4)
            random_bits = mix64(salt_hashes(shingles, draw_indices[:, None])).view(
                np.int64
            )
            interarrival_times = -np.log(((random_bits >> 24) + (2**39 + 0.5)) / 2**40)
            times = last_times + interarrival_times.cumsum(axis=0) / weights
            slots = text_indices * n_registers + (
                (random_bits & 0xFFFFFF) * n_registers >> 24
            )
            np.minimum.at(min_times, slots.ravel(), times.ravel())
            min_indices = np.flatnonzero(min_times[slots] == times)
            registers[slots.ravel()[min_indices]] = shingles[
                min_indices % len(shingles)
            ]
            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[text_indices]
            )
            shingles = shingles[active]
            weights = weights[active]
            text_indices = text_indices[active]
            last_times = times[-1, active]
            n_draws += len(draw_indices)
        return registers.reshape(-1, n_registers)

    def similarity(self, left_idx: int, right_idx: int) -> float:
        """Compute the sum over shared shingles i of 1 / (sum over all j of max(x_j / x_i, y_j / y_i))."""
        left = self._entries(left_idx)
        right = self._entries(right_idx)
        _, left_shared, right_shared = np.intersect1d(
            self.shingles[left], self.shingles[right], True, return_indices=True
        )
        x = self.weights[left][left_shared]
        y = self.weights[right][right_shared]
        # Sorted by x / y, the max is the y term up to i and for shingles unique to the right text, and the x term elsewhere.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        return float(
            (1 / ((1 - x.cumsum()) / x + (1 - y.sum() + y.cumsum()) / y)).sum()
        )

    def bridges(
        self, classes: np.ndarray, is_probe: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest over the classes, using similar pairs with at least one ``is_probe`` text as edges.

        Skips pairs within the same class, including newly merged classes, and pairs pruned by ``similarity_upper_bound``.
        """
        classes = np.unique(classes, return_inverse=True)[1]
        unique_shingles, shingle_ids = np.unique(self.shingles, return_inverse=True)
        text_indices = lengths_to_parent_indices(self.sizes)
        min_similarity = threshold - ROUNDING_TOLERANCE
        reference_class = np.zeros(len(unique_shingles), np.int64)
        reference_class[shingle_ids] = classes[text_indices]
        is_cross_class = (
            np.bincount(
                shingle_ids, reference_class[shingle_ids] != classes[text_indices]
            )[shingle_ids]
            > 0
        )
        max_overlap = np.bincount(
            text_indices, self.weights * is_cross_class, len(classes)
        )
        is_pending = max_overlap >= min_similarity
        is_eligible = is_cross_class & is_pending[text_indices]
        shared_ids = shingle_ids[is_eligible]
        shared_text_indices = text_indices[is_eligible]
        shared_weights = self.weights[is_eligible]
        for probe in np.flatnonzero(is_pending & is_probe):
            is_pending[probe] = False
            is_candidate = (
                is_pending
                & (classes != classes[probe])
                & (
                    similarity_upper_bound(max_overlap, max_overlap[probe])
                    >= min_similarity
                )
            )
            if not is_candidate.any():
                continue
            probe_weights = np.zeros(len(unique_shingles))
            probe_weights[shingle_ids[self._entries(probe)]] = self.weights[
                self._entries(probe)
            ]
            matched_weights = probe_weights[shared_ids]
            overlaps = [
                np.bincount(shared_text_indices, weights, len(classes))
                for weights in (matched_weights, shared_weights * (matched_weights > 0))
            ]
            for candidate in np.flatnonzero(
                is_candidate & (similarity_upper_bound(*overlaps) >= min_similarity)
            ):
                if (
                    classes[candidate] != classes[probe]
                    and self.similarity(probe, candidate) >= min_similarity
                ):
                    classes[classes == classes[candidate]] = classes[probe]
                    yield probe, candidate

    def _entries(self, text_idx: int) -> slice:
        return slice(self.bounds[text_idx], self.bounds[text_idx + 1])
