"""Tests that a recipe is routed only to term ranges where it can reach the threshold. All test data is synthetic."""

from mirepoix.similarity import posting_blocks, posting_search, term_ranges
from tests.compare import assert_same_rows
from tests.test_duplicate_search import brute_force, make_catalogue, build_index, search


def test_threshold_prunes_vector_suffixes_without_losing_matches(spark, monkeypatch):
    monkeypatch.setattr(posting_search, "MAX_ROUTED_ENTRIES", 0)
    monkeypatch.setattr(posting_search, "_BREAK_EVEN_LANES", 0)
    monkeypatch.setattr(posting_blocks, "_shard_count", lambda _: 9)
    routed_size = spark.sparkContext.accumulator(0)
    unpruned_size = spark.sparkContext.accumulator(0)
    cut_shard = term_ranges._cut_shard

    def cut_shard_spy(blocks, k, *floor):
        slices = cut_shard(blocks, k, *floor)
        routed_size.add(sum(slices["size"].to_pylist()))
        unpruned_size.add(
            sum(cut_shard(blocks, k, *[0.0 for _ in floor])["size"].to_pylist())
        )
        return slices

    monkeypatch.setattr(term_ranges, "_cut_shard", cut_shard_spy)
    texts = make_catalogue(2_000) | {"staples": "salt sugar cup 1", "blank": ""}
    uploads = [
        *make_catalogue(200, seed=1).values(),
        *list(texts.values())[::10],
        "salt sugar",
    ]
    assert_same_rows(
        search(build_index(spark, texts), uploads, floor=0.6),
        brute_force(texts, uploads, floor=0.6),
    )
    assert 0 < routed_size.value < 0.8 * unpruned_size.value
