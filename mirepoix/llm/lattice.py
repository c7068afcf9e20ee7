"""Subword segmentation lattices and the forward-backward algorithm over them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mirepoix.llm.arrays import (
    find,
    from_binary,
    concat_ranges,
    row_indices,
    run_offsets,
)


@dataclass(frozen=True)
class PieceTrie:
    """A trie of byte strings. Pieces 0 to 255 are the single bytes, so every word has at least one segmentation.

    ``steps[i]`` encodes the transition into state ``i + 1`` as ``256 * parent_state + byte``; state 0 is the root.
    """

    pieces: tuple[bytes, ...]
    steps: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, vocabulary: Iterable[bytes]) -> PieceTrie:
        pieces = tuple(
            dict.fromkeys(
                [*(bytes([value]) for value in range(256)), *filter(None, vocabulary)]
            )
        )
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(
                sorted(prefixes, key=lambda key: (len(key), key))
            )
        }
        piece_at = np.full(len(states), -1, np.int32)
        piece_at[[states[piece] for piece in pieces]] = np.arange(len(pieces))
        return cls(
            pieces,
            np.array(
                [256 * states[prefix[:-1]] + prefix[-1] for prefix in states if prefix]
            ),
            piece_at,
        )

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.pieces))


@dataclass(frozen=True)
class Lattice:
    """One segmentation graph per word, with a node at every byte boundary and an edge for every matching piece."""

    first_nodes: np.ndarray
    last_nodes: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(
        cls, words: pa.Array, trie: PieceTrie, start_marker: bytes = b" "
    ) -> Lattice:
        """Build the lattice by walking the trie from every byte at once. ``start_marker`` is prepended to each word."""
        data, offsets = from_binary(
            pc.binary_join_element_wise(b"", words, start_marker)
        )
        word_ids = row_indices(np.diff(offsets))
        starts = np.arange(len(data))
        remaining_bytes = offsets[word_ids + 1] - np.arange(len(data))
        states = data.astype(np.int64) + 1
        length = 1
        edges = []
        while len(starts):
            pieces = trie.piece_at[states]
            matches = starts[pieces >= 0]
            edges.append(
                (
                    matches + word_ids[matches],
                    matches + word_ids[matches] + length,
                    pieces[pieces >= 0],
                )
            )
            in_bounds = remaining_bytes[starts] > length
            positions, found = find(
                trie.steps, 256 * states[in_bounds] + data[starts[in_bounds] + length]
            )
            starts = starts[in_bounds][found]
            states = positions[found] + 1
            length = length + 1
        node_offsets = offsets + np.arange(len(offsets))
        return cls(
            node_offsets[:-1], node_offsets[1:] - 1, *map(np.concatenate, zip(*edges))
        )

    @property
    def edge_words(self) -> np.ndarray:
        return row_indices(self.last_nodes - self.first_nodes + 1)[self.sources]

    def sweep(
        self, edge_scores: np.ndarray, forward: bool, given: np.ndarray | None = None
    ) -> np.ndarray:
        """Run the forward or backward algorithm, vectorised across all words and advancing one byte at a time.

        When resuming from an earlier pass, ``given`` holds the log sums of the initial nodes.
        """
        depths = concat_ranges(0, self.last_nodes - self.first_nodes + 1)
        tails, heads = (
            (self.sources, self.targets) if forward else (self.targets, self.sources)
        )
        edge_steps = depths[heads] if forward else depths.max() - depths[heads]
        order = np.argsort(edge_steps * len(depths) + heads)
        log_sums = np.zeros((len(depths), edge_scores.shape[1]))
        if given is not None:
            order = order[edge_steps[order] >= len(given)]
            log_sums[slice(len(given)) if forward else slice(-len(given), None)] = given
        tails = tails[order]
        edge_scores = edge_scores[order]
        edge_offsets = run_offsets(heads[order])
        nodes = heads[order[edge_offsets[:-1]]]
        step_offsets = run_offsets(edge_steps[order[edge_offsets[:-1]]])
        for (node_start, node_end), (start, end) in zip(
            pairwise(step_offsets.tolist()),
            pairwise(edge_offsets[step_offsets].tolist()),
        ):
            incoming = log_sums.take(tails[start:end], axis=0) + edge_scores[start:end]
            log_sums[nodes[node_start:node_end]] = np.logaddexp.reduceat(
                incoming, edge_offsets[node_start:node_end] - start, axis=0
            )
        return log_sums


@dataclass(frozen=True)
class Segmentations:
    """Marginalises over all segmentations of ``words``; ``score`` returns the log probabilities per edge and model.

    If ``words`` is a single word longer than ``part_bytes``, it is processed in chunks that overlap by the longest
    piece. The log sums of the overlapping nodes carry over between chunks, which bounds memory without losing any path.
    """

    words: pa.Array
    trie: PieceTrie
    score: Callable[[Lattice], np.ndarray]
    part_bytes: int

    def log_likelihoods(self) -> np.ndarray:
        """Return the log likelihood per word and model, marginalised over all segmentations."""
        _, lattice, _, alpha = self._forward()
        return alpha[lattice.last_nodes]

    def edge_shares(self) -> Iterator[tuple[Lattice, np.ndarray]]:
        """Yield each chunk's lattice and the posterior probability of each of its edges under each model."""
        initial_alphas, lattice, scores, alpha = self._forward()
        log_totals = alpha[lattice.last_nodes]
        next_beta = None
        for chunk_index in reversed(range(len(initial_alphas))):
            if next_beta is not None:
                lattice, scores, alpha = self._sweep_part(
                    chunk_index, initial_alphas[chunk_index]
                )
            beta = lattice.sweep(scores, forward=False, given=next_beta)
            posteriors = np.exp(
                alpha[lattice.sources]
                + scores
                + beta[lattice.targets]
                - log_totals[lattice.edge_words]
            )
            yield lattice, (
                posteriors * (lattice.targets > self.trie.longest)[:, None]
                if chunk_index
                else posteriors
            )
            next_beta = beta[: self.trie.longest + 1]

    def _forward(
        self,
    ) -> tuple[list[np.ndarray | None], Lattice, np.ndarray, np.ndarray]:
        """Return each chunk's initial forward log sums, and the last chunk's lattice, edge scores and log sums."""
        non_overlap_bytes = (
            self.words[0].as_buffer().size + 1 - self.trie.longest
            if len(self.words) == 1
            else 0
        )
        initial_alphas: list[np.ndarray | None] = [None]
        while len(initial_alphas) * self.part_bytes < non_overlap_bytes:
            initial_alphas.append(
                self._sweep_part(len(initial_alphas) - 1, initial_alphas[-1])[2][
                    -self.trie.longest - 1 :
                ].copy()
            )
        return initial_alphas, *self._sweep_part(
            len(initial_alphas) - 1, initial_alphas[-1]
        )

    def _sweep_part(
        self, chunk_index: int, given: np.ndarray | None
    ) -> tuple[Lattice, np.ndarray, np.ndarray]:
        words = self.words
        start = chunk_index * self.part_bytes - 1
        if len(words) == 1:
            words = pc.binary_slice(
                words, max(start, 0), start + self.part_bytes + self.trie.longest
            )
        lattice = Lattice.of(words, self.trie, b"" if chunk_index else b" ")
        scores = self.score(lattice)
        return lattice, scores, lattice.sweep(scores, forward=True, given=given)
