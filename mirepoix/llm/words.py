"""Tokenize batches of text into word byte ranges, and hash words and n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mirepoix.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    numbers,
    slice_by_weight,
    concat_ranges,
    splitmix64,
    to_binary,
    whole,
)

# A word is a run of anything but ASCII whitespace. WORD_BYTES is the equivalent per-byte lookup table.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_BYTES = bytes(not bytes([value]).isspace() for value in range(256))

# Texts are processed in chunks of this size, which limits intermediate arrays to tens of megabytes.
PORTION_BYTES = 1 << 20

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def slice_texts_by_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    return slice_by_weight(
        numbers(pc.binary_length(texts).fill_null(0)) + 1, PORTION_BYTES
    )


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the size of the ``text`` column in each batch."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"]):
            yield batch[row_slice]


@dataclass(frozen=True)
class Words:
    """Tokenized texts: word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, word_bytes: bytes = WORD_BYTES
    ) -> Words:
        """Tokenize texts into runs of the bytes flagged in ``word_bytes``. A null text has no words."""
        delimited = pc.binary_join_element_wise(
            whole(texts).cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, text_offsets = from_binary(delimited)
        is_word_byte = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        words_and_gaps = to_binary(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def spaced(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[bytes, np.ndarray]:
        """Concatenate the selected words, each followed by a space, and return the bytes and word offsets."""
        starts = self.starts[selection]
        lengths = self.ends[selection] - starts + 1
        joined = self.data[concat_ranges(starts, lengths)]
        offsets = lengths_to_offsets(lengths)
        joined[offsets[1:] - 1] = ord(" ")
        return joined.tobytes(), offsets

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) >> 3
        block_offsets = 8 * concat_ranges(0, block_counts)
        remaining = np.repeat(lengths, block_counts) - block_offsets
        blocks = (
            uint64_view[np.repeat(self.starts, block_counts) + block_offsets]
            & _LOW_BYTES[np.minimum(remaining, 8)]
        )
        block_hashes = splitmix64(
            splitmix64(blocks) + remaining.view(np.uint64) * _STEP
        )
        return np.add.reduceat(block_hashes, lengths_to_offsets(block_counts)[:-1])


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` consecutive words."""
    ngram_count = max(len(word_hashes) - length + 1, 0)
    combined = word_hashes[:ngram_count].copy()
    for offset in range(1, length):
        combined *= _STEP
        combined += word_hashes[offset : offset + ngram_count]
    return splitmix64(combined)
