"""Check term-range search against brute force for batches with multiple query partitions. All texts are synthetic."""

import pytest

from mirepoix.similarity import (
    batch_search,
    posting_blocks,
    posting_search,
    term_ranges,
)
from tests.compare import assert_same_rows
from tests.test_duplicate_search import (
    FOODS,
    brute_force,
    make_catalogue,
    build_index,
    search,
)


@pytest.fixture
def meetings(monkeypatch):
    """Force the large-batch code path and record the number of (shard, query partition) pairs in each search pass."""
    monkeypatch.setattr(posting_search, "MAX_ROUTED_ENTRIES", 0)
    monkeypatch.setattr(posting_search, "ENTRIES_PER_LANE", 900)
    monkeypatch.setattr(posting_blocks, "POSTINGS_PER_SHARD", 2_000)
    pair_counts = []
    original_reduce = posting_search.reduce_meetings

    def spy_reduce(shards, lanes, *args):
        pair_counts.append(shards.count() * lanes.count())
        return original_reduce(shards, lanes, *args)

    monkeypatch.setattr(posting_search, "reduce_meetings", spy_reduce)
    return pair_counts


@pytest.mark.parametrize(
    ("k", "floor", "entries"), [(5, 0.0, 4_000), (1, 0.0, 10**6), (5, 0.6, 20_000)]
)
def test_term_range_search_matches_brute_force(
    spark, monkeypatch, meetings, k, floor, entries
):
    monkeypatch.setattr(term_ranges, "ENTRIES_PER_RANGE", entries)
    texts = (
        make_catalogue(3_000)
        | {f"copy{i}": "salt sugar" for i in range(1_800)}
        | {"blank": ""}
    )
    texts |= {
        "loud": "food1 " * 70_000 + "salt",
        "even": "food2 food2 food3 food3 food3",
    }
    oversized_query = "dish3 " * batch_search.MAX_TOKENS + "salt"
    edge_cases = [
        "salt",
        "salt sugar",
        "new",
        "",
        "food1",
        "food2 food3",
        " ".join(FOODS),
        oversized_query,
    ]
    queries = [
        *make_catalogue(300, seed=1).values(),
        *list(texts.values())[:20],
        *edge_cases,
    ]
    assert_same_rows(
        search(build_index(spark, texts), queries, k, floor),
        brute_force(texts, queries, k, floor),
    )


def test_only_initial_shards_are_paired_with_each_query_partition(spark, meetings):
    texts = make_catalogue(3_000)
    queries = list(make_catalogue(300, seed=1).values())
    assert_same_rows(
        search(build_index(spark, texts), queries), brute_force(texts, queries)
    )
    assert len(meetings) == 1


def test_long_documents_are_not_replicated_across_term_ranges(spark, meetings):
    texts = {f"r{i}": " ".join(FOODS + FOODS[i : i + 9] * 3) for i in range(70)}
    queries = list(make_catalogue(300, seed=1).values())
    assert_same_rows(
        search(build_index(spark, texts), queries), brute_force(texts, queries)
    )
    assert len(meetings) == 2
