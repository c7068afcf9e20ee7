"""Tests that prefiltering a batch with single-byte sums drops no matches. All vectors are synthetic."""

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from mirepoix.similarity import batch_search
from mirepoix.similarity.vectors import round_scores


def test_most_sums_use_one_byte_and_none_overflow(monkeypatch):
    rng = np.random.default_rng(0)
    idfs = rng.uniform(1, 12, 200)
    counts = rng.poisson(0.05, (3_000, 200))
    counts[:, 0] += 1
    counts[:8] = rng.integers(1, 3, (8, 200))
    counts[8:10, 1] = 450
    vectors = counts * idfs / np.linalg.norm(counts * idfs, axis=1, keepdims=True)
    postings = {
        "slots": [col.nonzero()[0] for col in vectors.T],
        "weights": [col[col > 0] for col in vectors.T],
    }
    blocks = pa.table({"term": np.arange(200), "shard": [0] * 200, **postings})
    probes, terms = counts[:300].nonzero()
    term_stats = {
        "term_count": counts[probes, terms],
        "idf": idfs[terms],
        "weight": vectors[probes, terms],
    }
    entries = pa.table(
        {
            "probe_id": probes,
            "term": terms,
            "short": probes >= 0,
            "floor": probes * 0.0,
            **term_stats,
        }
    )
    cells_by_itemsize = Counter()
    original_sums = batch_search.BatchSearch._sums

    def record_tile_size(*args):
        tile = original_sums(*args)
        cells_by_itemsize[tile.itemsize] += tile.size
        return tile

    monkeypatch.setattr(batch_search.BatchSearch, "_sums", record_tile_size)
    matches = batch_search.search_shard(blocks, entries, 5, Mock())
    scores = round_scores(vectors[:300] @ vectors.T)
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert matches["number"].to_pylist() == top_indices.ravel().tolist()
    assert (
        matches["similarity"].to_pylist()
        == np.take_along_axis(scores, top_indices, axis=1).ravel().tolist()
    )
    assert cells_by_itemsize[1] > cells_by_itemsize[2] > 0
