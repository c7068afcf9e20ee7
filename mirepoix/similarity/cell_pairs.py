"""The pairs that reach a floor within the cells of one task.

A cell stands for the first terms that its pairs share, and owns just those pairs. At first that is one term. A crowded
cell is split by the next shared term for as long as that pays, so the pairs that meet grow far more slowly than the
square of its size. Those that meet pass three tests of rising cost before they are scored: the mass that both have left
to share, a sketch of their weights, and whether this cell owns them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mirepoix.similarity import kernel
from mirepoix.similarity.search import SCORE_TOLERANCE
from mirepoix.similarity.vectors import round_scores

# Placing a vector in a further cell costs about as much as letting this many pairs meet.
VISIT_COST = 16
# Visits meet in tiles of this many by ``kernel.TILE_MEMBERS``.
TILE_VISITS = 96
# A tile with more hopeful pairs than this for each of its vectors is worked out by matrix products.
DENSE_PAIRS = 4
_SKETCH_BUCKETS = 128
_MATRIX_CELLS = 1 << 20
# Beside its vectors, a task works on about this many entries, visits or sketches at a time.
_STEP_ENTRIES = 1 << 18
_STEP_VISITS = 1 << 16
_STEP_SKETCHES = 1 << 11

_PairArrays = tuple[np.ndarray, np.ndarray, np.ndarray]
"""The two vectors of each of some pairs, and their cosines."""


class _CellAssignments(NamedTuple):
    """Vectors in cells of ``depth`` terms, which hold ``mass`` of the vector and lie before its entry ``onward``."""

    cell: np.ndarray
    side: np.ndarray
    vector: np.ndarray
    onward: np.ndarray
    depth: np.ndarray
    mass: np.ndarray

    def take(self, rows: np.ndarray | slice) -> _CellAssignments:
        return _CellAssignments(*(column[rows] for column in self))


class CellPairSearch:
    """The vectors of one task and their visits. Matches are numbered by their ``ranks`` in the order of ties."""

    def __init__(
        self, rows: pa.Table, floor: float, work: kernel.SearchMetrics
    ) -> None:
        by_tie = pc.sort_indices(rows, [("tie", "ascending"), ("id", "ascending")])
        self.rows = rows.select(["id", "tie"]).take(by_tie)
        self.ranks = np.argsort(by_tie.to_numpy())
        self.visits = rows["visits"]
        self.floor = floor
        self.work = work
        self.vectors = kernel.UnitVectors(rows)
        self.least = max(floor - SCORE_TOLERANCE, 0)
        self.starts = self.vectors.ends - self.vectors.sizes
        self.passed = np.zeros(len(self.vectors.weights) + 1)
        np.cumsum(
            np.square(self.vectors.weights, out=self.passed[1:]), out=self.passed[1:]
        )
        self.sketches = self._sketches()

    def _sketches(self) -> np.ndarray:
        """By Cauchy-Schwarz, the product of two vectors' norms in each bucket of terms bounds their cosine."""
        vectors = self.vectors
        buckets = np.argsort(np.argsort(np.bincount(vectors.terms))) % _SKETCH_BUCKETS
        sketches = np.empty((len(self.rows), _SKETCH_BUCKETS), np.float32)
        for some in kernel.split_into_chunks(np.arange(len(self.rows)), _STEP_SKETCHES):
            entries = slice(self.starts[some[0]], vectors.ends[some[-1]])
            cells = (
                np.arange(len(some)).repeat(vectors.sizes[some]) * _SKETCH_BUCKETS
                + buckets[vectors.terms[entries]]
            )
            folded = np.bincount(
                cells, vectors.weights[entries] ** 2, len(some) * _SKETCH_BUCKETS
            )
            sketches[some] = np.sqrt(folded, dtype=np.float32).reshape(
                -1, _SKETCH_BUCKETS
            )
        return sketches

    def best(self, k: int) -> pa.Table:
        """Each vector's best ``k`` matches. A pair counts for both of its vectors."""
        count = len(self.rows)
        bars = np.full(len(self.rows), np.inf)
        # A match's cost is its number, less its score in units that outweigh any number.
        held, waiting, unit = (
            [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))],
            0,
            2 * count / SCORE_TOLERANCE,
        )

        def keep_best() -> _PairArrays:
            probes, matches, scores = map(np.concatenate, zip(*held))
            order = np.lexsort((costs := matches - scores * unit, probes))
            places = np.arange(len(order)) - probes[order].searchsorted(probes[order])
            last = order[places == k - 1]
            kept = order[places < k]
            bars[probes[last]] = costs[last]
            return probes[kept], matches[kept], scores[kept]

        for left, right, scores in self._reaching():
            for probes, matches in ((left, right), (right, left)):
                better = np.flatnonzero(matches - scores * unit < bars[probes])
                held.append((probes[better], matches[better], scores[better]))
                waiting += len(better)
            if waiting > 2 * k * count:
                held, waiting = [keep_best()], 0
        probes, matches, scores = keep_best()
        columns = (
            self.rows["id"].take(probes),
            self.rows["id"].take(matches),
            self.rows["tie"].take(matches),
            scores,
        )
        return pa.table(
            list(columns), names=["probe_id", "match_id", "tie", "similarity"]
        )

    def links(self) -> pa.Table:
        """At most one link per vector, which together connect all pairs."""
        roots = np.arange(len(self.rows))
        for left, right, _ in self._reaching():
            while (apart := roots[left] != roots[right]).any():
                left = roots[left[apart]]
                right = roots[right[apart]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(roots, roots[roots]):
                    roots = roots[roots]
        moved = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "probe_id": self.rows["id"].take(moved),
                "match_id": self.rows["id"].take(roots[moved]),
            }
        )

    def _reaching(self) -> Iterator[_PairArrays]:
        """All pairs that these cells own and that reach the floor, by rank, with their rounded scores."""
        listed = self.visits.combine_chunks()
        cell, side, place = (column.to_numpy() for column in listed.flatten().flatten())
        vector = pc.list_parent_indices(listed).to_numpy()
        entry = self.starts[vector] + place
        first = _CellAssignments(
            cell,
            side,
            vector,
            entry + 1,
            np.ones_like(place),
            self.vectors.weights[entry] ** 2,
        )
        for visits, partners in self._split(*self._arrange(first)):
            for left, right, cosines in self._score(visits, partners):
                scores = round_scores(cosines)
                reaching = np.flatnonzero(scores >= self.floor)
                yield self.ranks[left[reaching]], self.ranks[right[reaching]], scores[
                    reaching
                ]

    def _arrange(self, visits: _CellAssignments) -> tuple[_CellAssignments, np.ndarray]:
        """Sort visits by cell and by the mass that they may yet share, and drop those that can meet nobody.

        Each visit's partners are then the next so many, whose numbers are returned too.
        """
        open_mass = (
            visits.mass
            + self.passed[self.vectors.ends[visits.vector]]
            - self.passed[visits.onward]
        )
        base = 2.0 * np.unique(visits.cell, return_inverse=True)[1]
        order = np.argsort(base - open_mass)
        base = base[order]
        open_mass = open_mass[order]
        rows = np.arange(len(order))
        stops = (base - open_mass).searchsorted(
            base - self.least**2 / open_mass, "right"
        )
        partners = np.maximum(stops - rows - 1, 0)
        useful = np.maximum.accumulate(np.where(partners, stops, 0)) > rows
        return visits.take(order[useful]), partners[useful]

    def _split(
        self, visits: _CellAssignments, partners: np.ndarray
    ) -> Iterator[tuple[_CellAssignments, np.ndarray]]:
        """The cells that are left once every one is split whose parts together are cheaper."""
        if not len(partners):
            return
        bounds = kernel.find_run_boundaries(visits.cell)
        ends = self.vectors.ends[visits.vector]
        cell = np.arange(len(bounds) - 1).repeat(np.diff(bounds))
        # The next shared term comes before too much mass is skipped. The end of a vector stands for there being none.
        stops = self.passed.searchsorted(
            self.passed[ends] + visits.mass - self.least**2, "right"
        ).clip(max=ends + 1)
        choices = np.maximum(stops - visits.onward, 0)
        pairs = np.bincount(cell, partners)
        overhead = VISIT_COST * np.bincount(cell, choices)
        is_split = 2 * overhead < pairs
        tried = np.flatnonzero(is_split[cell])
        step = np.cumsum(overhead * is_split)[cell[tried]] // (
            VISIT_COST * _STEP_VISITS
        )
        for rows in np.split(tried, kernel.find_run_boundaries(step)[1:])[:-1]:
            parts = visits._replace(cell=cell).take(rows.repeat(choices[rows]))
            parts = self._extend(parts, kernel.spans(stops[rows], choices[rows]))
            parts, part_partners = self._arrange(parts)
            origin = parts.cell // (self.vectors.term_count + 1)
            is_split &= 2 * np.bincount(origin, part_partners, len(pairs)) < pairs
            parts = parts.take(is_split[origin])
            part_partners = part_partners[is_split[origin]]
            yield from self._split(parts, part_partners)
        yield visits.take(~is_split[cell]), partners[~is_split[cell]]

    def _extend(self, visits: _CellAssignments, entry: np.ndarray) -> _CellAssignments:
        is_term = entry < self.vectors.ends[visits.vector]
        terms, weights = (
            values.take(entry, mode="clip")
            for values in (self.vectors.terms, self.vectors.weights)
        )
        return visits._replace(
            cell=visits.cell * (self.vectors.term_count + 1) + is_term * (terms + 1),
            onward=entry + is_term,
            depth=visits.depth + is_term,
            mass=visits.mass + is_term * weights**2,
        )

    def _score(
        self, visits: _CellAssignments, partners: np.ndarray
    ) -> Iterator[_PairArrays]:
        """The cosines of the owned pairs that their sketches do not rule out."""
        self.work.met.add(int(partners.sum()))
        last = np.arange(len(partners)) + partners
        scattered = [np.empty((2, 0), np.int64)]
        waiting = 0
        for down in kernel.split_into_chunks(np.flatnonzero(partners), TILE_VISITS):
            sketches = self.sketches[visits.vector[down]]
            for across in kernel.split_into_chunks(
                np.arange(down[0] + 1, last[down].max() + 1), kernel.TILE_MEMBERS
            ):
                hopeful = (
                    sketches @ self.sketches[visits.vector[across]].T >= self.least
                )
                hopeful &= (down[:, None] < across) & (across <= last[down, None])
                hopeful &= (visits.side[down, None] & visits.side[across]) == 0
                rows = hopeful.any(axis=1)
                columns = hopeful.any(axis=0)
                if np.count_nonzero(hopeful) > DENSE_PAIRS * (
                    rows.sum() + columns.sum()
                ):
                    yield self._score_tile(
                        *map(visits.take, (down[rows], across[columns])),
                        hopeful[rows][:, columns],
                    )
                elif rows.any():
                    row, column = np.nonzero(hopeful)
                    scattered.append(np.stack([down[row], across[column]]))
                    waiting += self.vectors.sizes[visits.vector[scattered[-1]]].sum()
                if waiting > _STEP_ENTRIES:
                    yield self._score_pairs(*map(visits.take, np.hstack(scattered)))
                    scattered, waiting = scattered[:1], 0
        yield self._score_pairs(*map(visits.take, np.hstack(scattered)))

    def _score_pairs(
        self, left: _CellAssignments, right: _CellAssignments
    ) -> _PairArrays:
        """A cell owns a pair that shares no other term up to the cell's last."""
        pair, _ = self._shared_entries(
            (left.vector, left.onward), (right.vector, right.onward)
        )
        owned = np.bincount(pair, minlength=len(left.vector)) == left.depth
        one = left.vector[owned]
        other = right.vector[owned]
        self.work.scored.add(len(one))
        products = self._shared_entries(
            (one, self.vectors.ends[one]), (other, self.vectors.ends[other])
        )
        return one, other, np.bincount(*products, len(one))

    def _shared_entries(
        self, *sides: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """The pair and the product of weights for each term that both vectors of a pair have up to their stops."""
        keyed = []
        for vectors, stops in sides:
            entries = kernel.spans(stops, lengths := stops - self.starts[vectors])
            firsts = np.arange(len(vectors)) * self.vectors.term_count
            keyed.append(
                (entries, firsts.repeat(lengths) + self.vectors.terms[entries])
            )
        (entries, wanted), (held, keys) = keyed
        held, keys = held[by_key := np.argsort(keys)], keys[by_key]
        places = keys[:-1].searchsorted(wanted)
        hits = np.flatnonzero(keys[places] == wanted)
        products = (
            self.vectors.weights[entries[hits]]
            * self.vectors.weights[held[places[hits]]]
        )
        return wanted[hits] // self.vectors.term_count, products

    def _score_tile(
        self, down: _CellAssignments, across: _CellAssignments, hopeful: np.ndarray
    ) -> _PairArrays:
        shared = self._products(
            (down.vector, down.onward), (across.vector, across.onward), counting=True
        )
        owned = hopeful & (shared == down.depth[:, None])
        rows = owned.any(axis=1)
        columns = owned.any(axis=0)
        one, other, (row, column) = (
            down.vector[rows],
            across.vector[columns],
            np.nonzero(owned[rows][:, columns]),
        )
        self.work.scored.add(len(row))
        cosines = self._products(
            (one, self.vectors.ends[one]),
            (other, self.vectors.ends[other]),
            counting=False,
        )
        return one[row], other[column], cosines[row, column]

    def _products(
        self, *sides: tuple[np.ndarray, np.ndarray], counting: bool
    ) -> np.ndarray:
        """The dot products, or numbers of shared terms, of two sides' vectors up to their stops."""
        spread = []
        for vectors, stops in sides:
            entries = kernel.spans(stops, lengths := stops - self.starts[vectors])
            values = (
                np.ones(len(entries)) if counting else self.vectors.weights[entries]
            )
            spread.append(
                (
                    len(vectors),
                    np.arange(len(vectors)).repeat(lengths),
                    self.vectors.terms[entries],
                    values,
                )
            )
        products = np.zeros([len(vectors) for vectors, _ in sides])
        for terms in kernel.split_into_chunks(
            np.unique(spread[0][2]), _MATRIX_CELLS // kernel.TILE_MEMBERS
        ):
            matrices = []
            for count, rows, held, values in spread:
                columns = terms[:-1].searchsorted(held)
                hits = terms[columns] == held
                matrices.append(np.zeros((count, len(terms))))
                matrices[-1][rows[hits], columns[hits]] = values[hits]
            products += matrices[0] @ matrices[1].T
        return products
