"""NumPy helpers for ragged arrays: n concatenated sequences delimited by n + 1 ascending offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def salt_hashes(hashes: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Salt hashes so that equal inputs match only if their salts are also equal."""
    return hashes + np.atleast_1d(salts).astype(np.uint64) * GOLDEN_RATIO_64


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute an order-sensitive polynomial hash of each short slice ``hashes[start:end]``."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert n sequence lengths to n + 1 offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ragged_range(
    starts: np.ndarray | int, lengths: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate the ranges with the given starts, lengths and step."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1] * step, lengths) + np.arange(
        0, offsets[-1] * step, step
    )


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_starts_to_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def mark_duplicate_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of all elements in runs of length two or more."""
    is_duplicate = ~is_run_start
    is_duplicate[:-1] |= ~is_run_start[1:]
    return is_duplicate


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into balanced slices whose total size, excluding the last element, is below ``limit``."""
    offsets = lengths_to_offsets(sizes)
    n_slices = offsets[-1] // limit + 1
    slice_offsets = run_starts_to_offsets(
        mark_run_starts(offsets[:-1] * n_slices // (offsets[-1] + 1))
    )
    return (slice(start, end) for start, end in pairwise(slice_offsets.tolist()))
