"""Exact top-k search for many short probes in one task, processed term-at-a-time instead of probe-at-a-time.

Terms share a global order. If a term is the first that a probe and a document have in common, their cosine is at most
the product of their suffix norms from that term on. Probes are therefore compared only with a prefix of the term's
posting list, sorted by suffix norm, and frequent terms generate almost no candidates. Candidate scores are bounded from
above in tiles of weights rounded up to uint8, and only pairs whose bound reaches the probe's threshold are scored in
double precision.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mirepoix.similarity.kernel import (
    SearchMetrics,
    find_run_boundaries,
    split_into_chunks,
    spans,
)
from mirepoix.similarity.posting_blocks import SLOT_BITS
from mirepoix.similarity.search import SCORE_TOLERANCE
from mirepoix.similarity.vectors import round_scores

# Maximum tokens per probe that a uint16 accumulator can hold. Longer probes need a different search.
MAX_TOKENS = 512
# Terms that generate fewer candidate pairs are not worth tiling, so their pairs are scored directly.
TILED_PAIRS = 400
# Documents per tile and approximate cells per tile, sized to fit the CPU cache.
TILE_DOCUMENTS = 512
_TILE_CELLS = 1 << 18
# Pairs are scored in batches of about this many entries.
_ENTRIES_PER_BATCH = 1 << 18
_PROBES_PER_BATCH = 4096
_NORM_QUANTIZATION_LEVELS = 1 << 10
_UINT8_MAX = np.iinfo(np.uint8).max
_MAX_GAIN = np.iinfo(np.uint16).max // MAX_TOKENS
# Weights are scaled so that all sums fit in uint8 for this fraction of probes. The rest use uint16 where needed.
_NARROW_SHARE = 0.95


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of small non-negative integers, using the much faster plain sort."""
    index_bits = len(keys).bit_length()
    return np.sort((keys.astype(np.int64) << index_bits) + np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def positions_within_runs(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each key within its run of equal keys."""
    bounds = find_run_boundaries(keys)
    return np.arange(len(keys)) - bounds[:-1].repeat(np.diff(bounds))


def _steps(costs: np.ndarray, budget: int) -> list[slice]:
    """Split items into consecutive batches whose cost exceeds ``budget`` by at most one item."""
    return [
        slice(*bounds)
        for bounds in pairwise(find_run_boundaries(np.cumsum(costs) // budget).tolist())
    ]


class Vectors:
    """Sparse vector entries sorted by vector and term. ``rests`` holds each entry's suffix norm, quantized upward."""

    def __init__(
        self, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> None:
        self.sizes = sizes
        self.terms = terms
        self.weights = weights
        self.ends = np.cumsum(sizes)
        self.owners = np.arange(len(sizes), dtype=np.int32).repeat(sizes)

    @classmethod
    def of(
        cls, vector_indices: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[Vectors, np.ndarray]:
        """Build vectors from unsorted entries and return them with the permutation that sorts the entries."""
        order = stable_argsort(terms)
        order = order[stable_argsort(vector_indices[order])]
        return cls(np.bincount(vector_indices), terms[order], weights[order]), order

    def rests_at(self, entries: np.ndarray | slice) -> np.ndarray:
        cum_sq = np.zeros(len(self.weights) + 1)
        np.cumsum(np.square(self.weights, out=cum_sq[1:]), out=cum_sq[1:])
        return (
            np.sqrt(cum_sq[self.ends][self.owners[entries]] - cum_sq[entries])
            * _NORM_QUANTIZATION_LEVELS
        ).astype(np.int32) + 1

    @cached_property
    def rests(self) -> np.ndarray:
        return self.rests_at(slice(len(self.terms)))

    def opening(self, thresholds: np.ndarray) -> np.ndarray:
        """Return a mask of entries that can be the first term shared with a match reaching the vector's threshold."""
        return self.rests >= (
            (thresholds - SCORE_TOLERANCE) * _NORM_QUANTIZATION_LEVELS
        ).repeat(self.sizes)

    def entries(self, vector_indices: np.ndarray) -> np.ndarray:
        return spans(self.ends[vector_indices], self.sizes[vector_indices])


def build_probe_table(entries: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return a table of ``probe_id``, ``floor`` and ``norm`` per probe, and each entry's row index in that table."""
    probe_indices = (
        entries["probe_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    representative_entries = np.zeros(probe_indices.max(initial=-1) + 1, np.int64)
    representative_entries[probe_indices] = np.arange(len(probe_indices))
    probes = entries.take(representative_entries)
    count, idf, weight = (
        probes[name].to_numpy() for name in ("term_count", "idf", "weight")
    )
    return (
        probes.select(["probe_id", "floor"]).append_column(
            "norm", pa.array(count * idf / weight)
        ),
        probe_indices,
    )


def search_shard(
    blocks: pa.Table, entries: pa.Table, k: int, metrics: SearchMetrics
) -> pa.Table:
    """Return the top ``k`` matches in one shard's posting ``blocks`` for the probe ``entries`` marked ``short``."""
    block_idx = pc.index_in(entries["term"], blocks["term"])
    is_searchable = pc.and_(block_idx.is_valid(), entries["short"])
    block_idx = block_idx.filter(is_searchable).to_numpy()
    entries = entries.drop_columns("term").filter(is_searchable)
    (probe_table, probe_idx), weights = (
        build_probe_table(entries),
        entries["weight"].to_numpy(),
    )
    n_probes = np.bincount(block_idx, minlength=len(blocks))
    blocks, block_idx, n_probes = (
        blocks.filter(n_probes > 0),
        (np.cumsum(n_probes > 0) - 1)[block_idx],
        n_probes[n_probes > 0],
    )
    slots, doc_weights = (
        pc.list_flatten(blocks[name]).to_numpy() for name in ("slots", "weights")
    )
    n_docs = pc.list_value_length(blocks["slots"]).to_numpy()
    # Order terms so that those removing the most squared norm per candidate pair come first.
    probe_mass = np.bincount(block_idx, weights**2) / max(len(probe_table), 1)
    doc_mass = np.add.reduceat(doc_weights**2, np.cumsum(n_docs) - n_docs) / (
        slots.max(initial=0) + 1
    )
    is_tiled = n_probes * n_docs >= TILED_PAIRS
    term_ranks = np.argsort(
        np.argsort(is_tiled * n_probes * n_docs / (probe_mass + doc_mass))
    ).astype(np.int32)
    documents, _ = Vectors.of(slots, term_ranks.repeat(n_docs), doc_weights)
    probes, _ = Vectors.of(probe_idx, term_ranks[block_idx], weights)
    idfs = np.zeros(len(term_ranks))
    idfs[term_ranks[block_idx]] = entries["idf"].to_numpy()
    doc_numbers = ((pc.max(blocks["shard"]).as_py() or 0) << SLOT_BITS) + np.arange(
        len(documents.sizes)
    )
    return BatchSearch(
        documents, doc_numbers, probes, probe_table, idfs, len(term_ranks), k, metrics
    ).best()


class BatchSearch:
    """Top-k search of ``documents``, identified by ascending ``doc_numbers``, for a batch of ``probes``.

    ``probe_table`` comes from :func:`build_probe_table`. Term ids are indices into ``idfs``, and only the first
    ``num_leading_terms`` terms generate candidate pairs.
    """

    def __init__(
        self,
        documents: Vectors,
        doc_numbers: np.ndarray,
        probes: Vectors,
        probe_table: pa.Table,
        idfs: np.ndarray,
        num_leading_terms: int,
        k: int,
        metrics: SearchMetrics,
    ) -> None:
        self.documents = documents
        self.numbers = doc_numbers
        self.probes = probes
        self.probe_ids = probe_table["probe_id"]
        self.floors = probe_table["floor"].to_numpy().copy()
        self.norms = probe_table["norm"].to_numpy()
        self.idfs = idfs
        self.term_count = len(idfs)
        self.leading = num_leading_terms
        self.k = k
        self.work = metrics
        self._list()
        self._spell_out()
        self._scale()
        self.table = np.zeros(
            (self.term_count - self.first_tiled + 1) * TILE_DOCUMENTS, np.uint8
        )
        self.lookup = np.zeros(max(4 * _ENTRIES_PER_BATCH, self.term_count))
        self.hopeful, self.waiting = [], 0
        self.found = [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
        self.unranked = 0

    def _list(self) -> None:
        """Sort each leading term's ``postings`` by descending suffix norm and select the terms to tile."""
        postings = np.flatnonzero(self.documents.terms < self.leading)
        keys = self._list_keys(
            self.documents.terms.take(postings), self.documents.rests_at(postings)
        )
        order = stable_argsort(keys)
        self.postings, self.keys = postings.take(order), keys.take(order)
        self.list_starts = self.keys.searchsorted(
            self._list_keys(
                np.arange(self.term_count + 1), 2 * _NORM_QUANTIZATION_LEVELS - 1
            )
        )
        pair_counts = np.diff(self.list_starts) * np.bincount(
            self.probes.terms, minlength=self.term_count
        )
        self.is_tiled = pair_counts >= TILED_PAIRS
        self.first_tiled = int(
            np.flatnonzero(self.is_tiled).min(initial=self.term_count)
        )

    def _spell_out(self) -> None:
        """Expand each probe into ``tokens`` (row indices into ``table``), ending with the all-zero padding row."""
        probe_indices = self.probes.owners
        norms = self.norms
        counts = np.rint(
            self.probes.weights * norms[probe_indices] / self.idfs[self.probes.terms]
        ).astype(np.int32)
        stops = np.cumsum(counts) + probe_indices
        self.tokens = np.full(
            counts.sum() + len(self.probe_ids), self.term_count - self.first_tiled
        )
        self.tokens[spans(stops, counts)] = (
            self.probes.terms - self.first_tiled
        ).repeat(counts)
        self.token_starts = stops - counts
        self.lengths = (
            stops[self.probes.ends - 1][probe_indices] - self.token_starts
        ).astype(np.int32)

    def _scale(self) -> None:
        """Quantize each posting's per-token score contribution to uint8, rounding up.

        ``units`` holds the sum that corresponds to a cosine of 1 for each probe. From a given entry on, a sum is at
        most that entry's value in ``reaches`` times the document's norm, plus one per token.
        """
        suffix_bounds = self.probes.rests * (
            self.norms / _NORM_QUANTIZATION_LEVELS
        ).repeat(self.probes.sizes)
        first_entries = self.probes.ends - self.probes.sizes
        max_scales = (
            np.maximum(_UINT8_MAX - self.lengths[first_entries], _UINT8_MAX / 2)
            / suffix_bounds[first_entries]
        )
        impacts = self.documents.weights * self.idfs.take(self.documents.terms)
        scale = (
            min(
                np.quantile(max_scales, 1 - _NARROW_SHARE),
                (_MAX_GAIN - 1) / impacts.max(),
            )
            if len(impacts)
            else 1.0
        )
        self.gains, self.units = (impacts * scale + 1).astype(
            np.uint8
        ), self.norms * scale
        self.reaches = suffix_bounds * scale

    @staticmethod
    def _list_keys(terms: np.ndarray, suffix_norms: np.ndarray | int) -> np.ndarray:
        return (terms.astype(np.int64) + 1) * (
            2 * _NORM_QUANTIZATION_LEVELS
        ) - suffix_norms

    def best(self) -> pa.Table:
        """Return each probe's top ``k`` documents that reach its threshold, identified by ``number``.

        Document numbers break ties only within a shard, so each shard keeps those of its first ``k`` matches that tie
        with the k-th best score.
        """
        terms = self.probes.terms
        entries = np.flatnonzero(
            self.probes.opening(self.floors) & (terms < self.leading)
        )
        is_tiled = self.is_tiled[terms[entries]]
        self._meet_directly(entries[~is_tiled])
        self._rank()
        entries = entries[is_tiled]
        entries = entries[
            stable_argsort(
                (terms[entries].astype(np.int64) + 1) * MAX_TOKENS
                - self.lengths[entries]
            )
        ]
        for start, stop in pairwise(find_run_boundaries(terms[entries]).tolist()):
            self._meet_in_tiles(entries[start:stop])
        self._score_hopeful()
        probes, slots, shared_counts, scores = self._rank()
        columns = (
            self.probe_ids.take(probes),
            self.numbers[slots],
            scores,
            shared_counts,
        )
        return pa.table(
            list(columns), names=["probe_id", "number", "similarity", "shared"]
        )

    def _needed(self, entries: np.ndarray) -> np.ndarray:
        """Return, for each probe entry, the minimum quantized suffix norm of a candidate in its term's posting list."""
        min_norms = (
            (self.floors[self.probes.owners[entries]] - SCORE_TOLERANCE)
            * _NORM_QUANTIZATION_LEVELS**2
            / self.probes.rests[entries]
        )
        return min_norms.clip(0, 2 * _NORM_QUANTIZATION_LEVELS - 1).astype(np.int64)

    def _meet_directly(self, entries: np.ndarray) -> None:
        probes = self.probes.owners[entries]
        terms = self.probes.terms[entries]
        stops = self.keys.searchsorted(
            self._list_keys(terms, self._needed(entries)), "right"
        )
        prefix_lengths = stops - self.list_starts[terms]
        self.work.met.add(int(prefix_lengths.sum()))
        for batch in _steps(prefix_lengths, _ENTRIES_PER_BATCH):
            postings = self.postings[spans(stops[batch], prefix_lengths[batch])]
            self._note(
                probes[batch].repeat(prefix_lengths[batch]),
                self.documents.owners[postings],
            )

    def _meet_in_tiles(self, entries: np.ndarray) -> None:
        """Compare one term's probes, sorted longest first, with its posting list in chunks of documents."""
        term = int(self.probes.terms[entries[0]])
        posting_range = slice(*self.list_starts[term : term + 2])
        suffix_norms = (term + 1) * 2 * _NORM_QUANTIZATION_LEVELS - self.keys[
            posting_range
        ]
        prefix_lengths = np.bincount(
            suffix_norms, minlength=2 * _NORM_QUANTIZATION_LEVELS
        )[::-1].cumsum()[::-1][self._needed(entries)]
        self.work.met.add(int(prefix_lengths.sum()))
        probes = self.probes.owners[entries]
        starts = self.token_starts[entries]
        lengths = self.lengths[entries]
        max_uint8_norms = (
            (_UINT8_MAX - lengths) / self.reaches[entries] * _NORM_QUANTIZATION_LEVELS
        )
        for chunk_idx, postings in enumerate(
            split_into_chunks(
                self.postings[posting_range][: prefix_lengths.max()], TILE_DOCUMENTS
            )
        ):
            slots = self.documents.owners.take(postings)
            is_active = prefix_lengths > chunk_idx * TILE_DOCUMENTS
            table, cells = self._fill(postings, slots)
            fits_uint8 = max_uint8_norms >= suffix_norms[chunk_idx * TILE_DOCUMENTS]
            for mask, dtype in (
                (is_active & fits_uint8, np.uint8),
                (is_active & ~fits_uint8, np.uint16),
            ):
                for batch in split_into_chunks(mask.nonzero()[0], _PROBES_PER_BATCH):
                    self._screen(
                        probes[batch],
                        slots,
                        self._sums(starts[batch], lengths[batch], table, dtype),
                    )
            self.table[cells] = 0

    def _fill(
        self, postings: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Write each document's ``gains`` from its posting on to a column; return the table and the cells written."""
        ends = self.documents.ends.take(slots)
        width = len(slots)
        entries = spans(ends, ends - postings)
        cells = np.multiply(self.documents.terms.take(entries), width, dtype=np.intp)
        cells += (np.arange(width) - self.first_tiled * width).repeat(ends - postings)
        self.table[cells] = self.gains.take(entries)
        return (
            self.table[: len(self.table) // TILE_DOCUMENTS * width].reshape(-1, width),
            cells,
        )

    def _sums(
        self, starts: np.ndarray, lengths: np.ndarray, table: np.ndarray, dtype: type
    ) -> np.ndarray:
        """Sum the table rows for each run of tokens. Runs must be sorted by descending length."""
        ends = starts + lengths
        positions = np.arange(lengths[0])[:, None]
        sums = np.empty((len(starts), table.shape[1]), dtype)
        offset = 0
        while offset < len(starts):
            length = int(lengths[offset])
            tile = slice(offset, offset + _TILE_CELLS // (length * table.shape[1]) + 1)
            tokens = self.tokens.take(
                np.minimum(starts[tile] + positions[:length], ends[tile])
            )
            np.add.reduce(
                table.take(tokens, axis=0), axis=0, dtype=dtype, out=sums[tile]
            )
            offset = tile.stop
        return sums

    def _bars(self, probes: np.ndarray) -> np.ndarray:
        """Return the minimum quantized sum with which a document can reach each probe's threshold."""
        return np.maximum(
            np.ceil(
                (self.floors.take(probes) - SCORE_TOLERANCE) * self.units.take(probes)
            ),
            0,
        )

    def _screen(self, probes: np.ndarray, slots: np.ndarray, sums: np.ndarray) -> None:
        candidate_rows = (sums.max(axis=1) >= self._bars(probes)).nonzero()[0]
        if not len(candidate_rows):
            return
        probes = probes[candidate_rows]
        sums = sums[candidate_rows]
        row, column = np.divmod(
            np.flatnonzero(sums >= self._bars(probes).astype(sums.dtype)[:, None]),
            len(slots),
        )
        dense_rows = (np.bincount(row) > 3 * self.k).nonzero()[0]
        if len(dense_rows):
            # Any k documents give a lower bound on the k-th best score; those with the highest sums give a tight one.
            top_columns = np.argpartition(
                sums[dense_rows].astype(np.int32), -self.k, axis=1
            )[:, -self.k :]
            dense_probes = probes[dense_rows]
            _, scores = self._score(
                dense_probes.repeat(self.k), slots[top_columns.ravel()]
            )
            self.floors[dense_probes] = np.maximum(
                self.floors[dense_probes], scores.reshape(-1, self.k).min(axis=1)
            )
            is_candidate = sums[row, column] >= self._bars(probes)[row]
            row = row[is_candidate]
            column = column[is_candidate]
        self._note(probes[row], slots[column])

    def _note(self, probes: np.ndarray, slots: np.ndarray) -> None:
        self.hopeful.append((probes.astype(np.int64) << SLOT_BITS) + slots)
        self.waiting += len(probes)
        if self.waiting > len(self.floors):
            self._score_hopeful()
            if 2 * self.unranked > len(self.found[0][0]):
                self._rank()

    def _score_hopeful(self) -> None:
        pair_keys = np.sort(np.concatenate([np.empty(0, np.int64), *self.hopeful]))
        probes, slots = np.divmod(
            pair_keys[find_run_boundaries(pair_keys)[:-1]], 1 << SLOT_BITS
        )
        self.hopeful, self.waiting = [], 0
        shared_counts, scores = self._score(probes, slots)
        matches = np.flatnonzero(scores >= self.floors[probes])
        self.found.append(
            (probes[matches], slots[matches], shared_counts[matches], scores[matches])
        )
        self.unranked += len(matches)

    def _score(
        self, probes: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shared term count and score of each pair. Each probe's pairs must be contiguous."""
        self.work.scored.add(len(probes))
        shared_counts = np.empty(len(probes), np.int64)
        scores = np.empty(len(probes))
        chunk_starts = find_run_boundaries(probes)[
            : -1 : len(self.lookup) // max(self.term_count, 1)
        ]
        for start, stop in pairwise([*chunk_starts.tolist(), len(probes)]):
            for batch in _steps(
                self.documents.sizes[slots[start:stop]], _ENTRIES_PER_BATCH
            ):
                pairs = slice(start + batch.start, start + batch.stop)
                shared_counts[pairs], scores[pairs] = self._score_step(
                    probes[pairs], slots[pairs]
                )
        return shared_counts, scores

    def _score_step(
        self, probes: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bounds = find_run_boundaries(probes)
        unique_probes = probes[bounds[:-1]]
        row_offsets = np.arange(len(bounds) - 1) * self.term_count
        probe_entries = self.probes.entries(unique_probes)
        doc_entries = self.documents.entries(slots)
        sizes = self.documents.sizes[slots]
        cells = row_offsets.repeat(
            self.probes.sizes[unique_probes]
        ) + self.probes.terms.take(probe_entries)
        self.lookup[cells] = self.probes.weights.take(probe_entries)
        products = self.lookup.take(
            row_offsets.repeat(np.diff(bounds)).repeat(sizes)
            + self.documents.terms.take(doc_entries)
        )
        self.lookup[cells] = 0
        products *= self.documents.weights.take(doc_entries)
        starts = np.cumsum(sizes) - sizes
        return np.add.reduceat(products > 0, starts, dtype=np.int64), round_scores(
            np.add.reduceat(products, starts)
        )

    def _rank(self) -> tuple[np.ndarray, ...]:
        """Keep the top ``k`` matches per probe and raise the thresholds, deduplicating pairs found by several terms."""
        probes, slots, _, scores = columns = tuple(
            map(np.concatenate, zip(*self.found))
        )
        order = stable_argsort(slots)
        order = order[stable_argsort(np.rint((2 - scores[order]) / SCORE_TOLERANCE))]
        order = order[stable_argsort(probes[order])]
        order = order[
            find_run_boundaries((probes[order] << SLOT_BITS) + slots[order])[:-1]
        ]
        kth_best = order[positions_within_runs(probes[order]) == self.k - 1]
        self.floors[probes[kth_best]] = np.maximum(
            self.floors[probes[kth_best]], scores[kth_best]
        )
        order = order[scores[order] >= self.floors[probes[order]]]
        order = order[stable_argsort(self.numbers[slots[order]] >> SLOT_BITS)]
        shards = self.numbers[slots[order]] >> SLOT_BITS
        top_k = order[
            positions_within_runs((probes[order] << SLOT_BITS) + shards) < self.k
        ]
        self.found, self.unranked = [tuple(column[top_k] for column in columns)], 0
        return self.found[0]
