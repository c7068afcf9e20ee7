"""Tests that large upload batches get exact results without being replicated per shard. All test data is synthetic."""

import pytest

from mirepoix.similarity import posting_blocks, posting_search
from tests.compare import assert_same_rows
from tests.measuring import measured
from tests.test_duplicate_search import brute_force, make_catalogue, build_index, search


@pytest.mark.parametrize(("k", "floor"), [(5, 0.0), (1, 0.0), (5, 0.6)])
def test_multi_pass_shard_scan_matches_brute_force(spark, monkeypatch, k, floor):
    monkeypatch.setattr(posting_blocks, "POSTINGS_PER_SHARD", 330)
    monkeypatch.setattr(posting_search, "MAX_ROUTED_ENTRIES", 0)
    monkeypatch.setattr(posting_search, "ENTRIES_PER_LANE", 400)
    texts = (
        make_catalogue(600)
        | {f"copy{i}": "salt sugar" for i in range(150)}
        | {"blank": ""}
    )
    uploads = [
        *make_catalogue(40, seed=1).values(),
        *list(texts.values())[:20],
        "salt",
        "salt sugar",
        "dish3",
        "new",
        "",
    ]
    assert_same_rows(
        search(build_index(spark, texts), uploads, k, floor),
        brute_force(texts, uploads, k, floor),
    )


def test_large_batch_is_not_shuffled_once_per_shard(spark, monkeypatch):
    texts = make_catalogue(1_000)
    uploads = list(make_catalogue(7_000, seed=1).values())
    shuffle_records = []
    results = []
    for postings_per_shard in (2_000, 600):
        monkeypatch.setattr(posting_blocks, "POSTINGS_PER_SHARD", postings_per_shard)
        index = build_index(spark, texts)
        with measured(spark) as metrics:
            results.append(sorted(search(index, uploads, k=1)))
        shuffle_records.append(metrics["shuffleWriteRecords"])
    assert results[0] == results[1]
    assert shuffle_records[1] < 1.4 * shuffle_records[0]
