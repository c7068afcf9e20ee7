"""Task-local steps of repeated passage detection: suffix sampling and subtree traversal.

Only suffixes that start at *anchors* are added to the tree. A window's anchor is its minimizer: the start of the
``depth``-word n-gram with the smallest hash. Equal windows therefore have their anchors at the same offset, and
adjacent windows usually share an anchor. Two windows are equal if and only if their anchors' suffixes share an internal
node deep enough to reach the end of the windows, and the words before the anchors also match. Hashes are only used to
select anchors; words are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mirepoix.llm.arrays import numbers, concat_ranges, row_indices, run_offsets
from mirepoix.llm.words import Words, hash_ngrams


@dataclass(frozen=True)
class Anchors:
    """Anchors in text order. The windows that share an anchor span the word range ``[firsts, ends)``."""

    texts: np.ndarray
    ordinals: np.ndarray
    places: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, words: Words, window: int, depth: int) -> Anchors:
        hashes = hash_ngrams(words.hashes(), depth)
        min_keys = (hashes << 32) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while step := min(span, window - depth + 1 - span):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span = span + step
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
        )
        minimizers = min_keys[window_starts].astype(np.uint32).astype(np.int64)
        runs = run_offsets(minimizers)
        positions = minimizers[runs[:-1]]
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        ordinals = concat_ranges(0, np.diff(run_offsets(text_indices)))
        return cls(
            text_indices,
            ordinals,
            positions,
            window_starts[runs[:-1]],
            window_starts[runs[1:] - 1] + window,
            hashes[positions],
        )


def _build_padded_paths(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, direction: int
) -> np.ndarray:
    """Build one row of word codes per start position, read in ``direction`` and padded with at least one -1."""
    matrix = np.full((len(lengths), lengths.max() + 1), -1, codes.dtype)
    steps = concat_ranges(0, lengths)
    matrix[row_indices(lengths), steps] = codes[
        np.repeat(starts, lengths) + direction * steps
    ]
    return matrix


def _branch_depths(paths: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted path and its predecessor."""
    return np.concatenate(
        [[0], ((paths[1:] != paths[:-1]) | (paths[1:] < 0)).argmax(axis=1)]
    )


class Subtrees:
    """Suffix subtrees for a set of prefixes, stored as sorted leaves and the branch depths between adjacent leaves.

    The leaves under an internal node of depth ``d`` or more form a contiguous run with branch depths of at least ``d``.
    """

    def __init__(self, suffixes: pa.Table):
        """``suffixes`` must be sorted by their words in ``after``; ``before`` holds the ``lead`` preceding words."""
        self._words = Words.of(
            pc.binary_join_element_wise(suffixes["before"], suffixes["after"], "")
        )
        codes = numbers(self._words.to_arrow().dictionary_encode().indices)
        self._leads = numbers(suffixes["lead"])
        self._anchors = self._words.bounds[:-1] + self._leads
        self._lengths = self._words.bounds[1:] - self._anchors
        self._branches = _branch_depths(
            _build_padded_paths(codes, self._anchors, self._lengths, 1)
        )
        left_paths = _build_padded_paths(codes, self._anchors - 1, self._leads, -1)
        order = np.lexsort(left_paths.T[::-1])
        self._left_ranks = np.argsort(order)
        self._left_branches = _branch_depths(left_paths[order])

    def _equal_windows(
        self, window: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each anchor offset within a window, the leaves grouped by equal window, and the group boundaries."""
        for anchor_offset in range(self._leads.max() + 1):
            leaves = np.flatnonzero(
                (self._leads >= anchor_offset)
                & (self._lengths >= window - anchor_offset)
            )
            node_ids = np.cumsum(self._branches < window - anchor_offset)[leaves]
            left_context_ids = np.cumsum(self._left_branches < anchor_offset)[
                self._left_ranks[leaves]
            ]
            group_keys = node_ids << 32 | left_context_ids
            order = np.argsort(group_keys, kind="stable")
            yield anchor_offset, leaves[order], run_offsets(group_keys[order])

    def repeats(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the leaves in repeats of at least ``window`` words, with anchor-relative start and end offsets.

        A repeat is maximal only within the leaf's own windows; any continuation is covered by the next anchor's leaf.
        """
        starts, ends = np.zeros((2, len(self._leads)), np.int64)
        for anchor_offset, leaves, bounds in self._equal_windows(window):
            repeated = leaves[np.repeat(np.diff(bounds) > 1, np.diff(bounds))]
            starts[repeated], ends[repeated] = -anchor_offset, np.maximum(
                ends[repeated], window - anchor_offset
            )
        leaves = np.flatnonzero(ends)
        return leaves, starts[leaves], ends[leaves]

    def distinct_windows(
        self, window: int, leaf_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, pa.Array]]:
        """Yield a representative leaf, anchor-relative start and text for each distinct window in ``leaf_mask``."""
        data = self._words.data.tobytes()
        for anchor_offset, leaves, bounds in self._equal_windows(window):
            representatives = leaves[bounds[:-1]][leaf_mask[leaves[bounds[:-1]]]]
            starts = self._anchors[representatives] - anchor_offset
            yield representatives, -anchor_offset, extract_substrings(
                data,
                self._words.starts[starts],
                self._words.ends[starts + window - 1] + 1,
            )


def extract_substrings(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.string(),
    )
