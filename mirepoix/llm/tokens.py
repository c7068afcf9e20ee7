"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mirepoix.llm.arrays import (
    lengths_to_offsets,
    find,
    from_binary,
    from_lists,
    numbers,
    slice_by_weight,
    concat_ranges,
    release_memory,
    to_binary,
    to_lists,
)
from mirepoix.llm.words import Words

# Per-worker chunk cache size limit. Eviction drops the newer half, since the older half holds the frequent chunks.
CACHE_BYTES = 64 << 20
_ENTRY_BYTES = 20
_LOOKUP_BYTES = 3 << 20
_BYTES_PER_CALL = 1 << 15

# Indices of the encoded chunks, their flattened token ids, and the token count per chunk.
_EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]

# Normalisers that give the same result whether applied to a whole text or chunk by chunk.
_LOWERCASE = {"type": "Lowercase"}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    _LOWERCASE,
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# The two pre-tokenisers that always split at chunk boundaries. The first keeps each word's leading space.
_KEEPS_SPACES = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]
_DROPS_SPACES = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# Matches a word of Latin or Cyrillic letters that are unchanged by NFC and each lowercase to a single letter.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ]+$"
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_UNPRINTABLE = [
    value for value in range(256) if value == 32 or not chr(value).isprintable()
]
_BYTE_SIGNS = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _steps(stage: dict | None) -> list[dict]:
    if stage and stage["type"] == "Sequence":
        return [
            step
            for child in stage.get("normalizers") or stage.get("pretokenizers", [])
            for step in _steps(child)
        ]
    return [stage] if stage else []


def _matches_pre_tokenizer(config: dict, expected_steps: list[dict]) -> bool:
    steps = _steps(config["pre_tokenizer"])
    return len(steps) == len(expected_steps) and all(
        expected.items() <= step.items()
        for expected, step in zip(expected_steps, steps)
    )


def _supports_chunked_encoding(config: dict) -> bool:
    """Return whether encoding a text chunk by chunk is guaranteed to give the same ids as encoding it whole."""

    def may_span_chunks(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return (
            is_context_sensitive
            or token["content"].isalpha()
            or not set(token["content"]).isdisjoint(" \n.,")
        )

    return (
        (
            _matches_pre_tokenizer(config, _KEEPS_SPACES)
            or _matches_pre_tokenizer(config, _DROPS_SPACES)
        )
        and all(step in _LOCAL_NORMALIZERS for step in _steps(config["normalizer"]))
        and not any(map(may_span_chunks, config["added_tokens"]))
        and not config["model"].get("dropout")
    )


def _find_chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a chunk.

    A chunk starts at a space or line feed after a visible character, at a letter after such a line feed, and at "." or
    "," after a letter. Only characters that are easy to recognise from their bytes are considered; a missed boundary
    just produces a longer chunk.
    """
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    prev2, prev1 = padded[:-2], padded[1:-1]
    is_letter = (padded | 0x20) - np.uint8(ord("a")) < 26
    after_letter = is_letter[1:-1] | (
        (prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7)
    )
    after_visible = ((prev1 > 0x20) & (prev1 < 0x7F)) | (
        (prev2 >= 0xC3) & (prev2 <= 0xDF)
    )
    is_line_end = (data == 0x0A) & after_visible
    is_start = (
        is_line_end
        | ((data == 0x20) & after_visible)
        | (((data == 0x2E) | (data == 0x2C)) & after_letter)
    )
    is_start[1:] |= is_line_end[:-1] & is_letter[3:]
    return is_start


class _ChunkCache:
    """Cache of token ids by chunk. Entries are looked up by hash, then compared by bytes to rule out collisions."""

    def __init__(self) -> None:
        self._chunks = pa.array([], pa.binary())
        self._ids = np.empty(0, np.int32)
        self._bounds = np.zeros(1, np.int64)
        self._hashes = np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)

    def entries(
        self,
        distinct_chunks: pa.Array,
        encode_fn: Callable[[pa.Array], Iterator[_EncodedBatch]],
    ) -> np.ndarray:
        """Return the cache entry index of each distinct chunk, encoding and inserting any cache misses."""
        self._make_room()
        data, bounds = from_binary(distinct_chunks)
        hashes = Words(data, bounds[:-1], bounds[1:], bounds[:0]).hashes()
        order = np.argsort(hashes)
        positions, is_hit = find(self._hashes, hashes[order])
        entries = np.empty(len(distinct_chunks), np.int32)
        entries[order[is_hit]] = self._entries[positions[is_hit]]
        is_hit[is_hit] = numbers(
            pc.equal(
                self._chunks.take(entries[order[is_hit]]),
                distinct_chunks.take(order[is_hit]),
            )
        )

        misses = order[~is_hit]
        num_entries = len(self._chunks)
        chunks = [self._chunks]
        ids = [self._ids]
        lengths = [np.diff(self._bounds)]
        for indices, new_ids, new_lengths in encode_fn(
            distinct_chunks.take(misses).cast(pa.string())
        ):
            entries[misses[indices]], num_entries = num_entries + np.arange(
                len(indices)
            ), num_entries + len(indices)
            chunks.append(distinct_chunks.take(misses[indices]))
            ids.append(new_ids)
            lengths.append(new_lengths)
        self._chunks, self._ids = pa.concat_arrays(chunks), np.concatenate(ids)
        self._bounds, positions = lengths_to_offsets(
            np.concatenate(lengths)
        ), np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._entries = np.insert(self._entries, positions, entries[misses])
        return entries

    def ids_of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._bounds[entries]
        lengths = self._bounds[entries + 1] - starts
        return self._ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)

    def _make_room(self) -> None:
        if (
            self._chunks.nbytes + self._ids.nbytes + _ENTRY_BYTES * len(self._chunks)
            > CACHE_BYTES
        ):
            new_size = len(self._chunks) // 2
            self._chunks, self._bounds, keep_mask = (
                self._chunks[:new_size],
                self._bounds[: new_size + 1],
                self._entries < new_size,
            )
            self._ids = self._ids[: self._bounds[-1]]
            self._hashes, self._entries = (
                self._hashes[keep_mask],
                self._entries[keep_mask],
            )


class Encoder:
    """Caching batch encoder whose ids exactly match those of ``tokenizers`` with ``add_special_tokens=False``.

    The library spends most of its time re-encoding repeated words, so texts are split into chunks at boundaries that
    no token can span, and each distinct chunk is encoded once. Vocabularies that are not known to support this fall
    back to encoding whole texts. Broadcast the encoder so that each Python worker reuses its cache across tasks.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        """If ``special_as_text`` is true, special token strings in the input are encoded as ordinary text."""
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_as_text = special_as_text
        self._cache = _ChunkCache()
        config = json.loads(self._definition)
        vocabulary = Tokenizer.from_str(self._definition).get_vocab()
        self._by_chunks = _supports_chunked_encoding(config)
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._lowers = _LOWERCASE in _steps(config["normalizer"])
        self._space = " " if _matches_pre_tokenizer(config, _KEEPS_SPACES) else ""

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokeniser parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    def encode(
        self, texts: pa.Array, end_id: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, token ids, offsets) batches for non-null ``texts``, appending ``end_id`` to each text."""
        for row_slice in slice_by_weight(
            numbers(pc.binary_length(texts)) + 1, _LOOKUP_BYTES
        ):
            chunks, text_bounds = self._cut(texts[row_slice])
            id_lists = to_lists(
                *self._cache.ids_of(
                    self._cache.entries(chunks.dictionary, self._encode_chunks)
                )
            )
            ids, bounds = from_lists(id_lists.take(chunks.indices))
            bounds = bounds[text_bounds]
            yield row_slice, np.insert(ids, bounds[1:], end_id), bounds + np.arange(
                len(bounds)
            )
            release_memory()

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, text_bounds = from_binary(texts)
        is_boundary = (
            np.append(_find_chunk_starts(data), True)
            if self._by_chunks
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        return to_binary(data, bounds).dictionary_encode(), np.searchsorted(
            bounds, text_bounds
        )

    def _encode_chunks(self, chunks: pa.Array) -> Iterator[_EncodedBatch]:
        is_plain = (
            numbers(pc.match_substring_regex(chunks, _PLAIN_WORD)) & self._by_chunks
        )
        for mask, encode_fn in (
            (is_plain, self._encode_plain_words),
            (~is_plain, self._encode_texts),
        ):
            indices = np.flatnonzero(mask)
            selected = chunks.filter(mask)
            for batch_slice in slice_by_weight(
                numbers(pc.binary_length(selected)), _BYTES_PER_CALL
            ):
                id_lists = encode_fn(numbers(selected[batch_slice]).tolist())
                yield indices[batch_slice], np.fromiter(
                    chain.from_iterable(id_lists), np.int32
                ), np.fromiter(map(len, id_lists), int)

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_plain_words(self, words: list[str]) -> list[list[int]]:
        """Encode plain words (most cache misses) directly with the tokeniser model, as they need no splitting."""
        text = "|".join(words)
        tokenize = self._tokenizer.model.tokenize
        text = (text.lower() if self._lowers else text).replace(" ", self._space)
        byte_level_text, _ = codecs.charmap_decode(text.encode(), "strict", _BYTE_SIGNS)
        return [
            [token.id for token in tokenize(word)]
            for word in byte_level_text.split("|")
        ]
