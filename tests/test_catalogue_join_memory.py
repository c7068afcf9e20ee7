"""Tests that a catalogue self-join task needs little memory beyond its input vectors. All test data is synthetic."""

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from mirepoix.similarity.cell_pairs import CellPairSearch


def test_task_peak_memory_per_entry_is_bounded():
    num_vectors, terms_per_vector = 30_000, 30
    pair_ids = np.arange(num_vectors) // 2
    offsets = np.arange(num_vectors + 1, dtype=np.int32) * terms_per_vector
    terms = (
        pair_ids[:, None] * terms_per_vector + np.arange(terms_per_vector)
    ).ravel() % 9_973
    vectors = pa.table(
        {
            "id": np.arange(num_vectors),
            "tie": -np.arange(num_vectors),
            "mass": np.full(num_vectors, float(terms_per_vector)),
            "terms": pa.ListArray.from_arrays(offsets, terms),
            "weights": pa.ListArray.from_arrays(
                offsets, np.ones(num_vectors * terms_per_vector)
            ),
            "visits": [
                [{"cell": pair_id, "side": 0, "place": 0}]
                for pair_id in pair_ids.tolist()
            ],
        }
    )
    tracemalloc.start()
    try:
        matches = CellPairSearch(vectors, 0.8, Mock()).best(1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches.sort_by("probe_id")["match_id"].to_pylist() == [
        i ^ 1 for i in range(num_vectors)
    ]
    assert peak_bytes < 80 * num_vectors * terms_per_vector
