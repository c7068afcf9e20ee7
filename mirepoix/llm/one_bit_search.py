"""Approximate inner-product search on randomly rotated one-bit codes (Gao and Long, "RaBitQ", SIGMOD 2024).

Each vector's residual from the centroid is randomly rotated and quantized to its sign bits. Together with two scalars
per vector, these give an unbiased estimate of any inner product and an error bound. A vector is reranked exactly only
if its upper bound (estimate plus error bound) reaches the query's k-th best exact score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, lit, posexplode, size

from mirepoix.llm.arrays import (
    find,
    from_lists,
    numbers,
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

_CELLS_PER_STEP = 1 << 21
_SEEDS_PER_RESULT = 4
# Upper bound on the rounding error of a double-precision dot product, relative to the product of the vector norms.
_ROUNDING = 1e-11
# The corresponding bound for the single-precision estimates.
_ESTIMATE_ROUNDING = 1e-5


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a matrix with ``dimensions`` columns, zero-padding or truncating as needed."""
    values, offsets = from_lists(vectors)
    lengths = np.minimum(np.diff(offsets), dimensions)
    matrix = np.zeros((len(lengths), dimensions))
    matrix[row_indices(lengths), concat_ranges(0, lengths)] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


@dataclass(frozen=True)
class Quantizer:
    """A one-bit quantizer defined by a centroid (``centre``) and a random ``rotation`` into one dimension per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centroid: np.ndarray, min_bits: int, seed: int) -> Quantizer:
        bits = 64 * math.ceil(max(min_bits, len(centroid)) / 64)
        basis, triangular = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((bits, len(centroid)))
        )
        return cls(centroid, (basis * np.sign(np.diag(triangular))).T)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the packed sign bits, the scale factors that make estimates unbiased, and the standard errors."""
        unit_residuals, norms = _normalize_vectors(vectors - self.centre)
        rotated = unit_residuals @ self.rotation
        bits = self.rotation.shape[1]
        code_cosines = np.where(
            norms > 0, np.abs(rotated).sum(axis=1) / math.sqrt(bits), 1
        )
        std_errors = norms * np.sqrt(
            np.maximum(1 / code_cosines**2 - 1, 0) / (bits - 1)
        )
        return (
            np.packbits(rotated > 0, axis=1),
            norms / (code_cosines * math.sqrt(bits)),
            std_errors,
        )

    def estimator(self, codes: np.ndarray, scales: np.ndarray) -> np.ndarray:
        """Decode each code into a matrix row whose inner product with a query estimates that of the original vector."""
        signs = 2 * np.unpackbits(codes, axis=1).astype(np.float32) - 1
        # Rotating the signs back once is cheaper than rotating every query and multiplying over all bits.
        return self.centre + scales[:, None] * (
            signs @ self.rotation.T.astype(np.float32)
        )


@dataclass(frozen=True)
class OneBitIndex:
    """A sharded index of each vector's packed code and scalars, plus the original vectors for reranking."""

    quantizer: Quantizer
    shards: IndexShards

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        min_bits: int = 256,
        seed: int = 0,
        max_dimensions: int = 4096,
    ) -> OneBitIndex:
        """Build an index from ``vec_id`` and ``embedding``. Using more bits than dimensions tightens the error bounds.

        Rows are dropped if the id is null or the vector is null, all zeros, or has a null or non-finite component.
        Duplicate ids keep the smallest vector. Short vectors are zero-padded. Other columns are ignored. Empty input
        yields an empty index. The rotation matrix (dimensions by bits) is sent to every task, so vectors longer than
        ``max_dimensions`` raise an error.
        """
        valid_vectors, num_vectors, dimensions = _materialize_with_stats(vectors)
        if dimensions > max_dimensions:
            raise ValueError(
                f"Vectors may have {max_dimensions} components, not {dimensions}."
            )
        centroid = np.zeros(dimensions)
        for dimension, total in (
            valid_vectors.select(posexplode("embedding"))
            .groupBy("pos")
            .sum("col")
            .collect()
        ):
            # Round so that the centroid does not depend on the order in which partitions are summed.
            centroid[dimension] = float(f"{total / num_vectors:.4g}")
        quantizer = Quantizer.around(centroid, min_bits, seed)
        # Even a short vector has a full-length code, in which case the code's byte size determines shard capacity.
        num_components = num_vectors * max(dimensions, quantizer.rotation.shape[1] // 8)
        return cls(
            quantizer,
            IndexShards.build(
                valid_vectors,
                num_components,
                lambda shard: [_encode_shard(quantizer, shard)],
            ),
        )

    def search(self, queries: DataFrame, k: int, confidence: float = 1.9) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` for each query's approximate top ``k``.

        Queries are validated as in :meth:`build`, and self-matches are excluded. Ties are broken by the smaller id.
        Error bounds are ``confidence`` standard deviations wide; larger values improve recall but rerank more vectors.
        """
        quantizer = self.quantizer
        valid_queries, count, dimensions = _materialize_with_stats(queries)

        def search_shard(
            block: pa.Table, parts: list[Arrays]
        ) -> Iterator[tuple[np.ndarray, ...]]:
            return _search_shard(quantizer, block, *parts, k, confidence)

        return self.shards.search(
            valid_queries, count * dimensions, search_shard, "double", k
        )


def _materialize_with_stats(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    valid_vectors = filter_valid_vectors(
        vectors.filter(exists("embedding", lambda value: value != 0))
    )
    return materialize_with_metrics(
        valid_vectors, F.count("*"), coalesce(F.max(size("embedding")), lit(1))
    )


def _encode_shard(quantizer: Quantizer, shard: pa.Table) -> Arrays:
    vectors = _to_matrix(shard["embedding"], len(quantizer.centre))
    encoded = dict(zip(("codes", "scales", "spreads"), quantizer.encode(vectors)))
    return {
        "ids": numbers(shard["vec_id"]),
        "norms": np.linalg.norm(vectors, axis=1),
        "vectors": vectors,
        **encoded,
    }


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products of pairs grouped by left row. Fast, but the summation order is unspecified."""
    scores = np.empty(len(left_rows))
    for start, stop in pairwise(run_offsets(left_rows).tolist()):
        scores[start:stop] = (
            right.take(right_rows[start:stop], axis=0) @ left[left_rows[start]]
        )
    return scores


def _deterministic_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute dot products by summing components in order, so identical vectors tie exactly across shards."""
    scores = np.empty(len(left_rows))
    batch_size = max(1, _CELLS_PER_STEP // 16 // left.shape[1])
    for start in range(0, len(scores), batch_size):
        pairs = slice(start, start + batch_size)
        scores[pairs] = np.cumsum(
            left[left_rows[pairs]] * right[right_rows[pairs]], axis=1
        )[:, -1]
    return scores


def _argmax_per_segment(values: np.ndarray, count: int) -> np.ndarray:
    """Return each row's argmax column in each of ``count`` equal segments, to find high values without sorting."""
    length = values.shape[1] // count
    return values[:, : count * length].reshape(len(values), count, length).argmax(
        axis=2
    ) + length * np.arange(count)


def _search_shard(
    quantizer: Quantizer, block: pa.Table, shard: Arrays, k: int, confidence: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    ids, vectors = shard["ids"], shard["vectors"]
    # Scale the bounds by the largest magnitude to keep them within single-precision range.
    magnitudes = shard["norms"] + np.linalg.norm(quantizer.centre)
    scale = magnitudes.max() or 1.0
    error_bounds = confidence * shard["spreads"] + _ESTIMATE_ROUNDING * magnitudes
    bound_matrix = (
        np.c_[quantizer.estimator(shard["codes"], shard["scales"]), error_bounds]
        / scale
    ).astype(np.float32)
    batch_size = max(1, _CELLS_PER_STEP // max(vectors.shape))
    for batch in (
        block.slice(start, batch_size) for start in range(0, len(block), batch_size)
    ):
        query_ids = numbers(batch["vec_id"])
        queries = _to_matrix(batch["embedding"], vectors.shape[1])
        unit_queries, norms = _normalize_vectors(queries)
        upper_bounds = (
            np.c_[unit_queries, np.ones(len(queries))].astype(np.float32)
            @ bound_matrix.T
        )
        self_rows, is_indexed = find(ids, query_ids)
        upper_bounds[is_indexed, self_rows[is_indexed]] = -np.inf

        # Derive the pruning threshold from earlier shards and the exact scores of a few high-estimate seed candidates.
        num_seeds = min(
            k * (_SEEDS_PER_RESULT if batch["floor"].null_count else 1), len(ids)
        )
        query_rows = row_indices(np.full(len(queries), num_seeds))
        seed_rows = _argmax_per_segment(upper_bounds, num_seeds).ravel()
        scores = np.where(
            query_ids[query_rows] != ids[seed_rows],
            _inner_products(queries, query_rows, vectors, seed_rows),
            -np.inf,
        )
        tolerance = _ROUNDING * norms[query_rows] * magnitudes[seed_rows]
        min_scores = np.fmax(
            np.sort((scores - tolerance).reshape(-1, num_seeds))[:, -min(k, num_seeds)],
            numbers(batch["floor"]),
        )
        is_top_seed = scores + tolerance >= min_scores[query_rows]
        query_rows = query_rows[is_top_seed]
        seed_rows = seed_rows[is_top_seed]
        thresholds = min_scores / np.where(norms > 0, norms, 1) / scale
        # Duplicates have the same error. If a top seed exceeds its own upper bound, lower the threshold to keep them all.
        np.minimum.at(
            thresholds,
            query_rows,
            upper_bounds[query_rows, seed_rows]
            - _ESTIMATE_ROUNDING * magnitudes[seed_rows] / scale,
        )

        query_rows, candidate_rows = np.divmod(
            np.flatnonzero(upper_bounds >= thresholds.astype(np.float32)[:, None]),
            len(ids),
        )
        max_scores = (
            _inner_products(queries, query_rows, vectors, candidate_rows)
            + _ROUNDING * norms[query_rows] * magnitudes[candidate_rows]
        )
        keep_mask = (max_scores >= min_scores[query_rows]) & (
            query_ids[query_rows] != ids[candidate_rows]
        )
        query_rows = query_rows[keep_mask]
        candidate_rows = candidate_rows[keep_mask]
        scores = _deterministic_dot_products(
            queries, query_rows, vectors, candidate_rows
        )
        top_k = top_k_per_query(query_rows, candidate_rows, scores, k)
        yield query_ids[query_rows[top_k]], ids[candidate_rows[top_k]], scores[top_k]
