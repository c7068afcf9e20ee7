"""Two optimizations for the Jaccard similarity join, based on Wang et al. ("Leveraging Set Relations", VLDB 2017).

*Answer-level skipping*: very similar sets form a family of bounded size, stored as one leader set plus a small delta
per member. Only the leader's overlaps are computed from full sets; member overlaps are derived from the deltas.

*Index-level skipping*: each shingle's posting list is split into blocks by set size and ordered by shingle position.
Once an entry's position is too late to reach the required overlap, the rest of its block is skipped too.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from mirepoix.llm.arrays import (
    find,
    slice_by_weight,
    concat_ranges,
    row_indices,
    run_offsets,
)

_CHANGES_PER_STEP = 2048
_PAIRS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class SetFamily:
    """A group of similar sets, delta-encoded against a ``leader`` set.

    Member ``owners[i]`` adds the shingle ``changes[i]`` if the leader does not contain it, and removes it otherwise.
    """

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    leader: np.ndarray
    owners: np.ndarray
    changes: np.ndarray

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        sizes: np.ndarray,
        copies: np.ndarray,
        shingles: np.ndarray,
        offsets: np.ndarray,
    ) -> SetFamily:
        """Build a family, using the member with the most ``shingles`` as the leader."""
        members = row_indices(np.diff(offsets))
        leader_index = np.diff(offsets).argmax()
        leader = np.sort(shingles[offsets[leader_index] : offsets[leader_index + 1]])
        positions, in_leader = find(leader, shingles)
        is_missing = np.ones((len(ids), len(leader)), bool)
        is_missing[members[in_leader], positions[in_leader]] = False
        missing_members, missing_positions = np.nonzero(is_missing)
        owners = np.append(missing_members, members[~in_leader])
        changes = np.append(leader[missing_positions], shingles[~in_leader])
        order = np.argsort(changes, kind="stable")
        return cls(ids, sizes, copies, leader, owners[order], changes[order])

    def to_row(self) -> dict[str, bytes]:
        return {
            name: values.astype("<i8").tobytes() for name, values in vars(self).items()
        }

    @classmethod
    def from_row(cls, row: Mapping[str, bytes]) -> SetFamily:
        return cls(**{name: np.frombuffer(data, "<i8") for name, data in row.items()})

    def overlaps(self, other: SetFamily) -> np.ndarray:
        """Return the matrix of intersection sizes between this family's members and those of ``other``."""
        signs, other_signs = (
            1 - 2 * find(family.leader, family.changes)[1] for family in (self, other)
        )
        other_deltas = np.bincount(
            other.owners,
            other_signs * find(self.leader, other.changes)[1],
            len(other.ids),
        )
        leader_overlaps = find(other.leader, self.leader)[1].sum() + other_deltas

        # A change affects the member's overlap with every set containing the shingle. Assume each matches its leader...
        member_deltas = np.bincount(
            self.owners, signs * find(other.leader, self.changes)[1], len(self.ids)
        )
        overlap_matrix = (leader_overlaps + member_deltas[:, None]).astype(np.int64)
        # ...then correct for the pairs in which both members changed the same shingle.
        common_changes = np.intersect1d(self.changes, other.changes)
        for start in range(0, len(common_changes), _CHANGES_PER_STEP):
            shingles = common_changes[start : start + _CHANGES_PER_STEP]
            overlap_matrix += (
                self._signs_of(shingles, signs)
                @ other._signs_of(shingles, other_signs).T
            ).astype(np.int64)
        return overlap_matrix

    def _signs_of(self, shingles: np.ndarray, signs: np.ndarray) -> np.ndarray:
        in_range = slice(
            np.searchsorted(self.changes, shingles[0]),
            np.searchsorted(self.changes, shingles[-1], "right"),
        )
        positions, is_match = find(shingles, self.changes[in_range])
        matrix = np.zeros((len(self.ids), len(shingles)), np.float32)
        matrix[self.owners[in_range][is_match], positions[is_match]] = signs[in_range][
            is_match
        ]
        return matrix


def build_index_entries(
    sizes: np.ndarray, shingles: np.ndarray, offsets: np.ndarray, threshold_percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle in any family member's prefix, with its minimum set size and maximum suffix length.

    Matching sets overlap in at least ``threshold_percent`` of each set, so both suffixes starting at their first common
    shingle must be at least that long.
    """
    members = row_indices(np.diff(offsets))
    suffix_lengths = offsets[members + 1] - np.arange(len(shingles))
    prefix = np.flatnonzero(100 * suffix_lengths >= threshold_percent * sizes[members])
    prefix = prefix[np.argsort(shingles[prefix])]
    run_starts = run_offsets(shingles[prefix])[:-1]
    min_sizes = np.minimum.reduceat(sizes[members[prefix]], run_starts)
    return (
        shingles[prefix[run_starts]],
        min_sizes,
        np.maximum.reduceat(suffix_lengths[prefix], run_starts),
    )


def generate_candidate_pairs(
    list_ids: np.ndarray, sizes: np.ndarray, suffix_lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each pair of entries in the same posting list that passes the size and position filters, exactly once.

    Entries must be sorted by list, then by ``sizes``, then by position. Sizes and suffix lengths are scaled so that a
    pair qualifies only if each entry's suffix length is at least the sum of the two sizes.
    """
    block_offsets = run_offsets(list_ids, sizes)
    block_ids = row_indices(np.diff(block_offsets))
    entries = np.arange(len(list_ids))
    list_starts = np.searchsorted(list_ids, list_ids)
    stride = int(max(suffix_lengths.max(), 2 * sizes.max())) + 1
    size_keys = (list_ids * stride + sizes)[block_offsets[:-1]]
    position_keys = (block_ids + 1) * stride - suffix_lengths
    # Each entry probes the preceding blocks, up to the largest set size that its suffix length allows.
    block_ends = np.searchsorted(
        size_keys,
        list_ids * stride + np.clip(suffix_lengths - sizes, 0, sizes),
        "right",
    )
    block_counts = block_ends - block_ids[list_starts]
    for chunk in slice_by_weight(entries - list_starts + 1, _PAIRS_PER_STEP):
        probes = np.repeat(entries[chunk], block_counts[chunk])
        probed_blocks = concat_ranges(
            block_ids[list_starts[chunk]], block_counts[chunk]
        )
        min_suffix_lengths = sizes[probes] + sizes[block_offsets[probed_blocks]]
        cutoffs = np.minimum(
            np.searchsorted(
                position_keys,
                (probed_blocks + 1) * stride - min_suffix_lengths,
                "right",
            ),
            probes,
        )
        yield np.column_stack(
            [
                np.repeat(probes, cutoffs - block_offsets[probed_blocks]),
                concat_ranges(
                    block_offsets[probed_blocks], cutoffs - block_offsets[probed_blocks]
                ),
            ]
        )


def find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite adjacency matrix with its component's first row, or -1 if isolated."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            columns = adjacency[rows].any(axis=0) & (column_roots < 0)
            row_roots[rows], column_roots[columns] = root, root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return row_roots, column_roots
