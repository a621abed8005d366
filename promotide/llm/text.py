"""Vectorized extraction of words, lines and shingles, using offsets into the texts' UTF-8 bytes."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from promotide.llm.arrays import (
    lengths_to_offsets,
    mix64,
    ragged_range,
    salt_hashes,
    hash_sequences,
    slice_by_size,
)

# Tasks process about this much text at a time so that their arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, which also bounds the number of rows in a chunk.
ROW_BYTES = 64

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def build_byte_lookup(character_class: bytes) -> bytes:
    """Build a translation table that maps bytes in a regex character class to 1 and all others to 0."""
    return bytes(
        bool(re.fullmatch(character_class, bytes([value]))) for value in range(256)
    )


_WORD_BYTES = build_byte_lookup(rb"[0-9a-z\x80-\xff]")


def iter_chunk_slices(*columns: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split text columns into row slices of about ``limit`` bytes. Individual texts are never split."""
    sizes = sum(pc.binary_length(column).fill_null(0).to_numpy() for column in columns)
    return slice_by_size(sizes + ROW_BYTES, limit)


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of ``data``, as delimited by ``bounds``."""
    offsets = (bounds * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


@dataclass(frozen=True)
class Tokens:
    """Tokens stored as byte ranges ``raw[start:end]``; ``bounds`` delimits the tokens of each text."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def values(self) -> pa.Array:
        """Copy the bytes of each token into a binary array."""
        return binary_array(*self._packed())

    def joined(self) -> pa.Array:
        """Concatenate the tokens of each text."""
        data, offsets = self._packed()
        return binary_array(data, offsets[self.bounds])

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full token, eight bytes at a time."""
        blocks = np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - starts
            return mix64(
                salt_hashes(
                    blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
                    remaining,
                )
            )

        hashes = hash_blocks(self.starts, self.ends)
        long_indices = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_indices] + 8
        ends = self.ends[long_indices]
        counts = (ends - starts + 7) // 8
        tail_hashes = hash_blocks(
            ragged_range(starts, counts, 8), np.repeat(ends, counts)
        )
        hashes[long_indices] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(counts)[:-1]
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``width``-token shingle hashes and per-text counts. A shorter text with any tokens has one shingle."""
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        starts = ragged_range(self.bounds[:-1], counts)
        ends = starts + np.repeat(np.minimum(self.counts, width), counts)
        return hash_sequences(self.hashes(), starts, ends), counts

    def _packed(self) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.ends - self.starts
        return np.frombuffer(self.raw, np.uint8)[
            ragged_range(self.starts, lengths)
        ], lengths_to_offsets(lengths)


@dataclass(frozen=True)
class Texts:
    """A batch of texts concatenated into one byte buffer, with their offsets in ``bounds``."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from a string or binary column, treating nulls as empty texts."""
        values = [
            value or b""
            for value in column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ]
        return cls(
            b"".join(values),
            lengths_to_offsets(np.fromiter(map(len, values), np.int64, len(values))),
        )

    def mask(self, byte_lookup: bytes) -> np.ndarray:
        """Return a mask of the bytes that match a ``build_byte_lookup`` table."""
        return np.frombuffer(self.raw.translate(byte_lookup), bool)

    def count(self, byte_lookup: bytes) -> np.ndarray:
        """Count the bytes in each text that match a ``build_byte_lookup`` table."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.mask(byte_lookup)), self.bounds)
        )

    def runs(self, byte_lookup: bytes) -> Tokens:
        """Find each text's maximal runs of bytes that match a ``build_byte_lookup`` table."""
        is_match = self.mask(byte_lookup)
        continues_run = np.zeros(len(is_match) + 1, bool)
        continues_run[1:-1] = is_match[1:] & is_match[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(is_match & ~continues_run[:-1])
        ends = np.flatnonzero(is_match & ~continues_run[1:]) + 1
        return Tokens(self.raw, starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> Tokens:
        """Tokenize texts for comparison: lowercase A-Z and split on non-alphanumeric ASCII characters."""
        return Texts(self.raw.lower(), self.bounds).runs(_WORD_BYTES)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split batches into chunks and yield an (other columns, ``text`` column) pair for each."""
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], limit=limit):
            yield batch[rows].drop_columns("text"), Texts.of(batch["text"][rows])
