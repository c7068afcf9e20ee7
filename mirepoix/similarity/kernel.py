"""NumPy kernels for scoring one block of vectors. Pairwise scores are reduced within the task as they are computed."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator

# Scores are computed in tiles of probes (queries) by members (candidates), sized to fit in the CPU cache.
TILE_PROBES = 256
TILE_MEMBERS = 2048
# Approximate cost of one scatter-add, measured in multiplications within a dense matrix product.
_SCATTER_COST = 300
# Below this similarity threshold, the prefilter prunes too few pairs to be worth running.
_MIN_PREFILTER_THRESHOLD = 0.55

Tile = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Sorted probe row indices, sorted member row indices, and their score matrix."""


class SearchMetrics(NamedTuple):
    """Accumulators counting the candidate pairs considered (``met``) and the pairs fully ``scored`` by searches."""

    met: Accumulator[int]
    scored: Accumulator[int]


def find_run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def get_probe_and_member_rows(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a block's probes and members."""
    return np.flatnonzero(block["probe_id"].is_valid()), np.flatnonzero(
        block["match_id"].is_valid()
    )


def split_into_chunks(rows: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def spans(stops: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[stop - length, stop)``."""
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


class UnitVectors:
    """The L2-normalised sparse vectors of a block, with terms dictionary-encoded per block."""

    def __init__(self, block: pa.Table) -> None:
        encoded = pc.list_flatten(block["terms"]).combine_chunks().dictionary_encode()
        self.terms = encoded.indices.to_numpy()
        self.term_count = len(encoded.dictionary)
        self.sizes = pc.list_value_length(block["terms"]).to_numpy()
        self.ends = np.cumsum(self.sizes)
        norms = np.sqrt(block["mass"].to_numpy())
        self.weights = pc.list_flatten(block["weights"]).to_numpy() / norms.repeat(
            self.sizes
        )

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the entries of ``rows`` in coordinate (COO) format: position within ``rows``, term id and weight."""
        indices = spans(self.ends[rows], self.sizes[rows])
        return (
            np.arange(len(rows)).repeat(self.sizes[rows]),
            self.terms[indices],
            self.weights[indices],
        )

    def screen(
        self, probes: np.ndarray, members: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield probe and member subsets that cover every pair with a cosine similarity of at least ``threshold``.

        Terms are hashed into a few buckets. By Cauchy-Schwarz, the dot product of the bucket norms is an upper bound
        on the cosine similarity.
        """
        if threshold < _MIN_PREFILTER_THRESHOLD:
            yield probes, members
            return
        num_buckets = int(np.clip(2.5 * self.sizes.mean(), 64, 512))

        def compute_bucket_norms(rows: np.ndarray) -> np.ndarray:
            positions, terms, weights = self._entries(rows)
            squared_norms = np.bincount(
                positions * num_buckets + terms % num_buckets,
                weights * weights,
                len(rows) * num_buckets,
            )
            return np.sqrt(squared_norms, dtype=np.float32).reshape(
                len(rows), num_buckets
            )

        probe_chunks = [
            (rows, compute_bucket_norms(rows))
            for rows in split_into_chunks(probes, TILE_PROBES)
        ]
        for member_rows in split_into_chunks(members, TILE_MEMBERS):
            member_norms = compute_bucket_norms(member_rows).T
            candidate_probes = []
            member_mask = np.zeros(len(member_rows), bool)
            for probe_rows, probe_norms in probe_chunks:
                is_candidate = (
                    mask_self_matches(
                        probe_rows, member_rows, probe_norms @ member_norms
                    )
                    >= threshold
                )
                candidate_probes.append(probe_rows[is_candidate.any(axis=1)])
                member_mask |= is_candidate.any(axis=0)
            if member_mask.any():
                yield np.concatenate(candidate_probes), member_rows[member_mask]

    def cosines(self, probes: np.ndarray, members: np.ndarray) -> Iterator[Tile]:
        """Yield exact cosine tiles, using a dense matrix product for common terms and posting lists for rare ones."""
        doc_freqs = [
            np.bincount(self._entries(rows)[1], minlength=self.term_count)
            for rows in (probes, members)
        ]
        pair_counts = doc_freqs[0] * doc_freqs[1]
        is_common = pair_counts > 1 + len(probes) * len(members) / _SCATTER_COST
        is_rare = ~is_common & (pair_counts > 0)
        dense_column = np.cumsum(is_common) - 1
        dense_width = is_common.sum()

        def split_entries(
            rows: np.ndarray,
        ) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
            """Split entries into dense (flat index, weight) and sparse (position, term, weight) arrays."""
            positions, terms, weights = self._entries(rows)
            is_dense = is_common[terms]
            is_sparse = is_rare[terms]
            flat_indices = (
                positions[is_dense] * dense_width + dense_column[terms[is_dense]]
            )
            return (flat_indices, weights[is_dense]), (
                positions[is_sparse],
                terms[is_sparse],
                weights[is_sparse],
            )

        def to_dense_matrix(
            rows: np.ndarray, dense_entries: tuple[np.ndarray, ...]
        ) -> np.ndarray:
            matrix = np.zeros((len(rows), dense_width))
            matrix.put(*dense_entries)
            return matrix

        probe_chunks = [
            (rows, *split_entries(rows))
            for rows in split_into_chunks(probes, TILE_PROBES)
        ]
        for member_rows in split_into_chunks(members, TILE_MEMBERS):
            member_dense, (member_positions, member_terms, member_weights) = (
                split_entries(member_rows)
            )
            order = np.argsort(member_terms)
            list_lengths = np.bincount(member_terms, minlength=self.term_count)
            member_positions = member_positions[order]
            member_weights = member_weights[order]
            list_ends = np.cumsum(list_lengths)
            member_matrix = to_dense_matrix(member_rows, member_dense).T
            for probe_rows, probe_dense, (positions, terms, weights) in probe_chunks:
                cosines = to_dense_matrix(probe_rows, probe_dense) @ member_matrix
                lengths = list_lengths[terms]
                postings = spans(list_ends[terms], lengths)
                flat_indices = (
                    np.repeat(positions * len(member_rows), lengths)
                    + member_positions[postings]
                )
                np.add.at(
                    cosines.reshape(-1),
                    flat_indices,
                    np.repeat(weights, lengths) * member_weights[postings],
                )
                yield probe_rows, member_rows, mask_self_matches(
                    probe_rows, member_rows, cosines
                )


def mask_self_matches(
    probes: np.ndarray, members: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Set the scores of self-matches to 0 in place and return ``scores``."""
    columns = np.searchsorted(members[:-1], probes)
    rows = np.flatnonzero(members[columns] == probes)
    scores[rows, columns[rows]] = 0
    return scores


def top_k_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top ``k`` scores.

    Ties are broken by the lowest column index. ``scores`` is overwritten in place.
    """
    rows = np.arange(len(scores))
    columns = []
    values = []
    for _ in range(k):
        columns.append(scores.argmax(axis=1))
        values.append(scores[rows, columns[-1]])
        scores[rows, columns[-1]] = -np.inf
    return np.stack(columns, axis=1), np.stack(values, axis=1)
