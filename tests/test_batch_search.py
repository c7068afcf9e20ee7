"""Tests that batch search returns exact results while comparing few candidate recipes. All texts are synthetic."""

import random

import pytest

from mirepoix.similarity import batch_search, posting_blocks, posting_search
from tests.compare import assert_same_rows
from tests.test_duplicate_search import (
    FOODS,
    brute_force,
    make_catalogue,
    build_index,
    search,
)


@pytest.fixture(autouse=True)
def every_batch_is_large(monkeypatch):
    monkeypatch.setattr(posting_search, "MAX_ROUTED_ENTRIES", 0)


@pytest.mark.parametrize(("k", "floor"), [(5, 0.0), (1, 0.0), (5, 0.6), (40, 0.0)])
def test_multi_tile_posting_lists_match_brute_force(spark, monkeypatch, k, floor):
    monkeypatch.setattr(posting_blocks, "POSTINGS_PER_SHARD", 12_000)
    monkeypatch.setattr(posting_search, "_WAVE_GROWTH", 2)
    texts = (
        make_catalogue(3_000)
        | {f"copy{i}": "salt sugar" for i in range(1_800)}
        | {"blank": ""}
    )
    at_limit, over_limit = (
        "dish3 " * (batch_search.MAX_TOKENS + offset) + "salt" for offset in (-1, 0)
    )
    edge_cases = [
        "salt",
        "salt sugar",
        "new",
        "",
        "salt " + "new " * 100_000,
        " ".join(FOODS),
        at_limit,
        over_limit,
    ]
    uploads = [
        *make_catalogue(300, seed=1).values(),
        *list(texts.values())[:20],
        *edge_cases,
    ]
    assert_same_rows(
        search(build_index(spark, texts), uploads, k, floor),
        brute_force(texts, uploads, k, floor),
    )


def test_residual_norm_prunes_candidates_for_common_terms(spark):
    rng = random.Random(0)
    texts = {f"r{i}": " ".join(rng.sample(FOODS, 8)) for i in range(2_000)}
    uploads = list(texts.values())[:400]
    index = build_index(spark, texts)
    assert_same_rows(
        search(index, uploads, floor=0.7), brute_force(texts, uploads, floor=0.7)
    )
    assert index.work.met.value < len(uploads) * len(texts) / 4
