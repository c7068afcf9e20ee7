"""Compact encodings for shuffling items of only a few bytes each.

A Spark row adds about 20 bytes of overhead, too much for one row per word in a corpus. Instead, each task packs all
items for a bucket into a single row, with one binary column per attribute.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from mirepoix.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    run_offsets,
    to_binary,
)

_VARINT_LIMITS = np.array([1 << 7 * num_bytes for num_bytes in range(1, 10)], np.uint64)


def bucket_hashes(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Reduce each hash to a bucket id (high 32 bits) and a hash code within the bucket (low 32 bits).

    Bucket size is bounded, so the collision rate does not grow with the corpus.
    """
    return ((hashes >> 32) % np.uint64(num_buckets)) << 32 | hashes & np.uint64(
        0xFFFFFFFF
    )


def split_bucketed_hashes(
    bucketed_hashes: np.ndarray,
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Split hashes sorted by bucket into a bucket id column, a binary column of hash codes, and row offsets."""
    bucket_ids = (bucketed_hashes >> 32).astype(np.int32)
    offsets = run_offsets(bucket_ids)
    return (
        pa.array(bucket_ids[offsets[:-1]]),
        to_binary(bucketed_hashes.astype("<u4"), offsets),
        offsets,
    )


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode rows of integers as varints (7 bits per byte). Small non-negative values use the fewest bytes."""
    values = values.astype(np.uint64)
    byte_lengths = 1 + np.searchsorted(_VARINT_LIMITS, values, "right")
    varint_offsets = lengths_to_offsets(byte_lengths)
    data = (
        np.repeat(values, byte_lengths)
        >> (7 * concat_ranges(0, byte_lengths)).view(np.uint64)
    ).astype(np.uint8) | 0x80
    data[varint_offsets[1:] - 1] &= 0x7F
    return to_binary(data, varint_offsets[offsets])


def decode_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, row_byte_offsets = from_binary(column)
    varint_offsets = np.concatenate([[0], np.flatnonzero(data < 0x80) + 1])
    shifted_bits = (data & 0x7F).astype(np.int64) << 7 * concat_ranges(
        0, np.diff(varint_offsets)
    )
    return np.add.reduceat(shifted_bits, varint_offsets[:-1]), np.searchsorted(
        varint_offsets, row_byte_offsets
    )


def encode_deltas(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode non-empty rows of integers as zigzag varints. Most compact when adjacent values are close."""
    deltas = np.diff(values.astype(np.int64), prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return encode_varints((deltas << 1) ^ (deltas >> 63), offsets)


def decode_deltas(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    zigzag, offsets = decode_varints(column)
    prefix_sums = lengths_to_offsets(
        (zigzag.view(np.uint64) >> 1).view(np.int64) ^ -(zigzag & 1)
    )
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
