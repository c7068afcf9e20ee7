"""Exact top-k search by integer inner product, with MaxScore (Turtle and Flood, "Query Evaluation", 1995).

Each shard is searched in windows of ascending ids. Within a window, every query term has an upper bound on its score
contribution. Terms whose combined bounds cannot exceed the query's threshold, its k-th best score so far, are
non-essential. Only the essential terms' postings are traversed; the non-essential lists are then probed, largest bound
first, for the rows that can still reach the top k. A query's threshold carries over from previously searched shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, struct, transform

from mirepoix.llm.arrays import (
    lengths_to_offsets,
    find,
    from_lists,
    numbers,
    slice_by_weight,
    concat_ranges,
    row_indices,
    run_offsets,
)
from mirepoix.llm.tiles import (
    Arrays,
    IndexShards,
    top_k_per_query,
    filter_valid_vectors,
)
from mirepoix.scratch import materialize_with_metrics

# Windows start small, to get an initial threshold cheaply, and double up to the maximum size.
FIRST_WINDOW = 128
LARGEST_WINDOW = 2048
# A posting list that covers at least this fraction of a window's rows is stored as a dense array.
DENSE_SHARE = 1 / 8
# A dense essential list makes nearly every row a candidate. To limit probing, the non-essential terms of such a query
# may together contribute at most 1 / CROWDED_PARTS of its threshold.
CROWDED_PARTS = 4
_CELLS_PER_STEP = 1 << 18
_NO_THRESHOLD = np.iinfo(np.int64).min


def quantize(vectors: DataFrame, levels: int) -> DataFrame:
    """Quantize embeddings to sparse integer vectors with columns ``vec_id``, ``terms`` and ``weights``.

    ``terms`` are the dimensions where ``floor(levels * x)`` is nonzero, and ``weights`` are those values. Rows with a
    null id, a null vector or a null or non-finite component are dropped. For duplicate ids, the smallest vector is
    kept. Empty and zero vectors have no terms and score 0. Other columns are ignored.
    """
    quantized = transform(
        "embedding",
        lambda value, term: struct(term.alias("term"), floor(levels * value)),
    )
    entries = F.filter(
        quantized.cast("array<struct<term: bigint, weight: bigint>>"),
        lambda entry: entry["weight"] != 0,
    )
    sparse = filter_valid_vectors(vectors).select("vec_id", entries.alias("entries"))
    return sparse.select(
        "vec_id",
        col("entries.term").alias("terms"),
        col("entries.weight").alias("weights"),
    )


def max_score_search(queries: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have one row per ``vec_id`` with distinct integer ``terms`` and their integer ``weights``, which may be
    negative. Every corpus row except the query's own is a candidate, even if it shares no terms. Ties go to the smaller
    id. If either input is empty, so is the result. Weights whose scores could reach 2**62 raise an error.
    """
    total_size = coalesce(F.sum(F.size("terms") + 1), lit(0))
    queries, queries_size = materialize_with_metrics(
        queries.select("vec_id", "terms", "weights"), total_size
    )
    corpus, corpus_size = materialize_with_metrics(
        corpus.select("vec_id", "terms", "weights"), total_size
    )
    shards = IndexShards.build(
        corpus, corpus_size, lambda shard: map(vars, _windows(shard))
    )

    def search_shard(
        block: pa.Table, parts: list[Arrays]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        windows = sorted(
            (PostingLists(**part) for part in parts), key=lambda window: window.ids[0]
        )
        chunks = slice_by_weight(
            np.diff(from_lists(block["terms"])[1]) + LARGEST_WINDOW, _CELLS_PER_STEP
        )
        return (_search_windows(block[chunk], windows, k) for chunk in chunks)

    return shards.search(queries, queries_size, search_shard, "bigint", k)


@dataclass(frozen=True)
class PostingLists:
    """The inverted index of one window. Each posting's key is ``list_index * window_size + row_index``."""

    ids: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    highest: np.ndarray
    lowest: np.ndarray
    dense_slots: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(cls, window: pa.Table) -> PostingLists:
        terms, row_offsets = from_lists(window["terms"])
        order = np.argsort(terms, kind="stable")
        rows = row_indices(np.diff(row_offsets))[order]
        weights = from_lists(window["weights"])[0][order].astype(np.int64)
        offsets = run_offsets(terms[order])
        list_ids = row_indices(np.diff(offsets))
        is_dense = np.diff(offsets) >= DENSE_SHARE * len(window)
        slots = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        # All sparse lists map to slot -1, an extra row of zeros at the end.
        dense = np.zeros((is_dense.sum() + 1, len(window)), np.int64)
        dense[slots[list_ids], rows] = np.where(is_dense[list_ids], weights, 0)
        max_weights = np.maximum.reduceat(weights, offsets[:-1])
        min_weights = np.minimum.reduceat(weights, offsets[:-1])
        keys = list_ids * len(window) + rows
        ids = numbers(window["vec_id"])
        return cls(
            ids,
            terms[order[offsets[:-1]]],
            offsets,
            keys,
            weights,
            max_weights,
            min_weights,
            slots,
            dense,
        )

    def traverse(
        self,
        queries: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        num_queries: int,
    ) -> np.ndarray:
        """Return the partial inner product for each query and row, summed over the query's given posting lists."""
        max_products = np.maximum(
            self.highest[list_ids], -self.lowest[list_ids]
        ) * np.abs(weights.astype(float))
        exact_dtype = np.float64 if max_products.sum() < 2**53 else np.int64
        # Read only the dense arrays of the requested lists.
        is_used = (
            np.bincount(
                self.dense_slots[list_ids] % len(self.dense), minlength=len(self.dense)
            )
            > 0
        )
        query_matrix = np.zeros((num_queries, is_used.sum()), exact_dtype)
        query_matrix[queries, (np.cumsum(is_used) - 1)[self.dense_slots[list_ids]]] = (
            weights
        )
        scores = (query_matrix @ self.dense[is_used].astype(exact_dtype)).astype(
            np.int64
        )
        lengths = np.where(
            self.dense_slots[list_ids] < 0, np.diff(self.bounds)[list_ids], 0
        )
        term_indices = row_indices(lengths)
        postings = concat_ranges(self.bounds[list_ids], lengths)
        score_indices = queries[term_indices], self.keys[postings] % len(self.ids)
        np.add.at(scores, score_indices, weights[term_indices] * self.weights[postings])
        return scores

    def probe(self, list_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Look up each row's weight in the corresponding posting list, or 0 if it has no posting there."""
        slots = self.dense_slots[list_ids]
        weights = self.dense.ravel()[slots * len(self.ids) + rows]
        sparse_indices = np.flatnonzero(slots < 0)
        positions, found = find(
            self.keys, list_ids[sparse_indices] * len(self.ids) + rows[sparse_indices]
        )
        weights[sparse_indices[found]] = self.weights[positions[found]]
        return weights


def _windows(shard: pa.Table) -> Iterator[PostingLists]:
    start = 0
    while start < len(shard):
        size = min(max(start, FIRST_WINDOW), LARGEST_WINDOW)
        yield PostingLists.of(shard.slice(start, size))
        start += size


def _search_windows(
    block: pa.Table, windows: list[PostingLists], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    query_ids, (terms, offsets) = numbers(block["vec_id"]), from_lists(block["terms"])
    term_queries = row_indices(np.diff(offsets))
    weights = from_lists(block["weights"])[0].astype(np.int64)
    # Subtract 1 because a row that ties with another shard's result may still win on its id.
    thresholds = numbers(block["floor"].fill_null(_NO_THRESHOLD + 1)) - 1
    top_k = np.empty((3, 0), np.int64)
    for window in windows:
        list_ids, found = find(window.terms, terms)
        queries, rows, scores = _find_above_threshold(
            thresholds, window, term_queries[found], list_ids[found], weights[found]
        )
        candidates = np.stack([queries, window.ids[rows], scores])[
            :, query_ids[queries] != window.ids[rows]
        ]
        top_k = np.hstack([top_k, candidates])
        top_k = top_k[:, top_k_per_query(*top_k, k)]
        result_offsets = run_offsets(top_k[0])
        kth_indices = result_offsets[1:][np.diff(result_offsets) == k] - 1
        thresholds[top_k[0, kth_indices]] = top_k[2, kth_indices]
    return query_ids[top_k[0]], top_k[1], top_k[2]


def _find_above_threshold(
    thresholds: np.ndarray,
    window: PostingLists,
    term_queries: np.ndarray,
    list_ids: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and score wherever a row of the window exceeds the query's threshold.

    Ties are excluded because earlier windows hold the smaller ids. ``term_queries``, ``list_ids`` and ``weights`` give
    the query index, posting list and weight of each query term that occurs in the window.
    """
    magnitudes = np.maximum(
        window.highest[list_ids].astype(float), -window.lowest[list_ids].astype(float)
    )
    if np.any(
        np.bincount(term_queries, magnitudes * np.abs(weights.astype(float))) >= 2**62
    ):
        raise OverflowError("Scores do not fit in 64 bits.")
    upper_bounds = np.maximum(
        np.maximum(
            weights * window.highest[list_ids], weights * window.lowest[list_ids]
        ),
        0,
    )
    order = np.lexsort((upper_bounds, term_queries))
    term_queries = term_queries[order]
    list_ids = list_ids[order]
    weights = weights[order]
    upper_bounds = upper_bounds[order]
    starts = np.searchsorted(term_queries, np.arange(len(thresholds)))
    prefix_sums = lengths_to_offsets(upper_bounds)
    # Combined upper bound of each term and all lower-bound terms before it in the same query.
    cumulative_bounds = prefix_sums[1:] - prefix_sums[starts[term_queries]]
    essential = cumulative_bounds > thresholds[term_queries]
    has_dense = (
        np.bincount(
            term_queries[essential & (window.dense_slots[list_ids] >= 0)],
            minlength=len(thresholds),
        )
        > 0
    )
    essential |= has_dense[term_queries] & (
        cumulative_bounds > thresholds[term_queries] // CROWDED_PARTS
    )

    partial_scores = window.traverse(
        term_queries[essential],
        list_ids[essential],
        weights[essential],
        len(thresholds),
    )
    num_to_probe = np.bincount(term_queries[~essential], minlength=len(thresholds))
    cutoffs = thresholds - (prefix_sums[starts + num_to_probe] - prefix_sums[starts])
    queries, rows = np.divmod(
        np.flatnonzero(partial_scores > cutoffs[:, None]), len(window.ids)
    )
    scores = partial_scores[queries, rows]
    # Append a zero-weight sentinel term for queries that have no lists left to probe.
    list_ids = np.append(list_ids, 0)
    weights = np.append(weights, 0)
    upper_bounds = np.append(upper_bounds, 0)
    while len(queries) and num_to_probe.any():
        term_indices = np.where(num_to_probe > 0, starts + num_to_probe - 1, -1)
        scores += weights[term_indices][queries] * window.probe(
            list_ids[term_indices][queries], rows
        )
        cutoffs = cutoffs + upper_bounds[term_indices]
        num_to_probe = np.maximum(num_to_probe - 1, 0)
        competitive = np.flatnonzero(scores > cutoffs[queries])
        queries = queries[competitive]
        rows = rows[competitive]
        scores = scores[competitive]
    return queries, rows, scores
