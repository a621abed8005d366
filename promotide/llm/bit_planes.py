"""Bit-plane and byte-plane compression for blocks of token ids.

The high bits of ids have much lower entropy than the low bits. Transposing a block groups bits by significance,
so that each plane is entropy-coded separately.
"""

from collections.abc import Sequence

import numpy as np
import zstandard

# Number of bits per id stored in each plane.
PLANE_BITS = {"bit": 1, "byte": 8}


def compress_block(ids: np.ndarray, plane_bits: int, level: int) -> list[bytes]:
    """Return one zstandard frame per plane, least significant first, up to the bit width of the largest id."""
    bit_width = max(int(ids.max(initial=0)).bit_length(), 1)
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    planes = (
        (ids >> shift).astype(np.uint8) for shift in range(0, bit_width, plane_bits)
    )
    return [
        compressor.compress(np.packbits(plane & 1) if plane_bits == 1 else plane)
        for plane in planes
    ]


def decompress_block(
    frames: Sequence[bytes], plane_bits: int, count: int
) -> np.ndarray:
    """Decompress ``count`` ids as little-endian unsigned 32-bit integers. A corrupt frame raises an error."""
    decompressor = zstandard.ZstdDecompressor()
    ids = np.zeros(count, "<u4")
    for plane_index, frame in enumerate(frames):
        plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
        if plane_bits == 1:
            plane = np.unpackbits(plane, count=count)
        ids |= plane.astype("<u4") << (plane_index * plane_bits)
    return ids
