"""Test MaxScore and one-bit vector search against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from mirepoix.llm import max_score, one_bit_search, queries, tiles
from mirepoix.llm.one_bit_search import OneBitIndex, Quantizer
from tests.llm.corpora import sort_rows, read_stored_rows, with_conflicting_columns
from tests.measuring import measured

INVALID_VECTORS = [
    (1000, None),
    (1020, [1.0, None]),
    (1040, [math.nan]),
    (1060, [1.0, -math.inf]),
    (None, [1.0, 2.0]),
]
ZERO_VECTORS = [(1080, [0.0, 0.0]), (1100, [])]


def vectors(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(with_conflicting_columns(table))


def brute_force(rows, k=20):
    for query_id, query in rows:
        if query_id % 20 == 0:
            scored = [
                (
                    -np.cumsum([0, *(x * y for x, y in zip(query, candidate))])[-1],
                    vec_id,
                )
                for vec_id, candidate in rows
            ]
            ranked = sorted(entry for entry in scored if entry[1] != query_id)[:k]
            yield from (
                (query_id, rank, vec_id, -score.item())
                for rank, (score, vec_id) in enumerate(ranked, 1)
            )


def quantize_rows(rows):
    return [
        (vec_id, [math.floor(64 * value) for value in vector])
        for vec_id, vector in rows
    ]


def make_skewed_rows():
    """Return vectors with a nonzero mean and widely varying norms and dimensions, a third of them identical."""
    rng = np.random.default_rng(0)
    rows = [
        ((rng.standard_normal(24) + 0.5) * rng.lognormal()).tolist() for _ in range(400)
    ]
    rows += [rows[0]] * 200 + [rows[1][:10], rows[2] + [3.0]]
    return list(enumerate((rows[i] for i in rng.permutation(len(rows))), start=-40))


def recall(actual, expected):
    expected_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    hits = [row for row in actual if (row[0], row[2]) in expected_scores]
    assert len(actual) == len(expected_scores) and all(
        score == expected_scores[query_id, vec_id]
        for query_id, _, vec_id, score in hits
    )
    return len(hits) / len(expected_scores)


def by_max_score(spark, rows):
    sparse_df = max_score.quantize(vectors(spark, rows), 64)
    return sort_rows(
        max_score.max_score_search(sparse_df.filter("vec_id % 20 = 0"), sparse_df, 20)
    )


def by_one_bit_codes(spark, rows):
    vectors_df = vectors(spark, rows)
    return sort_rows(
        OneBitIndex.build(vectors_df).search(vectors_df.filter("vec_id % 20 = 0"), 20)
    )


def with_floors(block, thresholds):
    return block[: len(thresholds)].append_column("floor", thresholds)


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "COMPONENTS_PER_SHARD", 5000)
    monkeypatch.setattr(tiles, "COMPONENTS_PER_BLOCK", 200)
    monkeypatch.setattr(tiles, "WAVE_GROWTH", 2)
    monkeypatch.setattr(max_score, "FIRST_WINDOW", 8)


def test_max_score_is_exact_with_ties_and_edge_cases(spark, small_tiles):
    rows = (
        make_skewed_rows()
        + ZERO_VECTORS
        + [(2000, [3e6, -3e6, 0.5]), (2020, [3e6, 1.0, 1 / 64])]
    )
    assert by_max_score(spark, rows + INVALID_VECTORS + rows[:50]) == sort_rows(
        brute_force(quantize_rows(rows))
    )


def test_max_score_skips_most_postings_of_sparse_vectors(monkeypatch):
    rng = np.random.default_rng(1)
    matrix = (rng.random((3000, 200)) < 0.8 / np.arange(1, 201)) * rng.integers(
        -1, 4, (3000, 200)
    )
    matrix *= np.arange(1, 201)
    table = pa.table(
        {
            "vec_id": range(3000),
            "terms": list(map(np.flatnonzero, matrix)),
            "weights": [row[row != 0] for row in matrix],
        }
    )
    original_traverse = max_score.PostingLists.traverse
    posting_counts = []

    def traverse_spy(window, query_indices, list_indices, *args):
        posting_counts.append(np.diff(window.bounds)[list_indices].sum())
        return original_traverse(window, query_indices, list_indices, *args)

    monkeypatch.setattr(max_score.PostingLists, "traverse", traverse_spy)
    windows = list(max_score._windows(table))
    _, ids, top_scores = max_score._search_windows(
        with_floors(table, pa.nulls(50, pa.int64())), windows, 5
    )
    scores = matrix[:50] @ matrix.T
    np.fill_diagonal(scores, scores.min() - 1)
    assert (
        ids.tolist()
        == np.argsort(-scores, axis=1, kind="stable")[:, :5].ravel().tolist()
    )
    assert (
        sum(posting_counts)
        < 0.3 * ((matrix[:50] != 0) @ (matrix != 0).sum(axis=0)).sum()
    )

    count_without_thresholds = sum(posting_counts)
    assert (
        max_score._search_windows(
            with_floors(table, pa.array(top_scores[4::5])), windows, 5
        )[1].tolist()
        == ids.tolist()
    )
    assert (
        sum(posting_counts) - count_without_thresholds < 0.7 * count_without_thresholds
    )


def test_one_bit_search_maintains_recall_with_ties_and_edge_cases(spark, small_tiles):
    rows = make_skewed_rows()
    assert (
        recall(
            by_one_bit_codes(spark, rows + ZERO_VECTORS + INVALID_VECTORS + rows[:50]),
            brute_force(rows),
        )
        >= 0.98
    )


def test_duplicate_neighbours_break_ties_by_id_even_when_error_bound_fails(spark):
    rng = np.random.default_rng(4)
    duplicate_vector = (10 + rng.standard_normal(24)).tolist()
    rows = [
        (vec_id, duplicate_vector if vec_id % 20 else (rng.random(24) + 0.1).tolist())
        for vec_id in range(600)
    ]
    vectors_df = vectors(spark, rows)
    result_df = OneBitIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0"), 20, confidence=0
    )
    assert sort_rows(result_df) == sort_rows(brute_force(rows))


def test_one_bit_estimates_are_unbiased_and_mostly_within_error_bounds():
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((4000, 64)) + 1
    query = rng.standard_normal(64)
    quantizer = Quantizer.around(rows.mean(axis=0), 256, seed=0)
    codes, scales, error_scales = quantizer.encode(rows)
    errors = (
        (quantizer.estimator(codes, scales) - rows)
        @ query
        / (error_scales * np.linalg.norm(query))
    )
    assert codes.shape == (4000, 32)
    assert abs(errors.mean()) < 0.1 and np.mean(np.abs(errors) < 1.9) > 0.9


def test_one_bit_search_reranks_small_fraction_of_full_shard(monkeypatch):
    rows = np.random.default_rng(3).standard_normal((16_000, 64))
    quantizer = Quantizer.around(rows.mean(axis=0), 256, seed=0)
    table = pa.table({"vec_id": range(len(rows)), "embedding": list(rows)})
    shard = one_bit_search._encode_shard(quantizer, table)
    original_inner_products = one_bit_search._inner_products
    rerank_counts = []

    def inner_products_spy(left, left_rows, *args):
        rerank_counts.append(len(left_rows))
        return original_inner_products(left, left_rows, *args)

    monkeypatch.setattr(one_bit_search, "_inner_products", inner_products_spy)
    block = with_floors(table, pa.nulls(100, pa.float64()))
    ((query_indices, ids, scores),) = one_bit_search._search_shard(
        quantizer, block, shard, 20, 1.9
    )
    expected_ids = np.argsort(-(rows[:100] @ rows.T), axis=1)[:, 1:21]
    assert (
        expected_ids[query_indices] == ids[:, None]
    ).sum() >= 0.98 * expected_ids.size
    assert sum(rerank_counts) < 0.03 * 100 * len(rows)

    count_without_thresholds = sum(rerank_counts)
    list(
        one_bit_search._search_shard(
            quantizer, with_floors(table, pa.array(scores[2::20])), shard, 20, 1.9
        )
    )
    assert (
        sum(rerank_counts) - count_without_thresholds < 0.3 * count_without_thresholds
    )


@pytest.mark.parametrize("search", [by_max_score, by_one_bit_codes])
def test_additional_query_blocks_do_not_reshuffle_vectors(spark, monkeypatch, search):
    embeddings = np.random.default_rng(5).standard_normal((4000, 32)).tolist()
    rows = [(20 * i + (i >= 40), vector) for i, vector in enumerate(embeddings)]
    with measured(spark) as one_block_metrics:
        expected = search(spark, rows)
    monkeypatch.setattr(tiles, "COMPONENTS_PER_BLOCK", 250)
    with measured(spark) as six_block_metrics:
        assert search(spark, rows) == expected
    assert (
        six_block_metrics["shuffleWriteBytes"]
        < 1.2 * one_block_metrics["shuffleWriteBytes"]
    )


@pytest.mark.parametrize("factor", [1e-60, 1e60])
def test_one_bit_search_handles_values_outside_float32_range(factor):
    rows = np.random.default_rng(6).standard_normal((2000, 32)) * factor
    quantizer = Quantizer.around(rows.mean(axis=0), 256, seed=0)
    table = pa.table({"vec_id": range(len(rows)), "embedding": list(rows)})
    block = with_floors(table, pa.nulls(50, pa.float64()))
    shard = one_bit_search._encode_shard(quantizer, table)
    ((query_indices, ids, _),) = one_bit_search._search_shard(
        quantizer, block, shard, 20, 1.9
    )
    scores = rows[:50] @ rows.T
    np.fill_diagonal(scores, -np.inf)
    assert (
        np.argsort(-scores, axis=1)[query_indices, :20] == ids[:, None]
    ).sum() >= 0.98 * 50 * 20


@pytest.mark.parametrize(("shards", "count"), [(1, 1), (8, 1), (9, 2), (60_000, 6)])
def test_wave_ranges_cover_every_shard_exactly_once(shards, count):
    waves = list(tiles._iter_wave_ranges(shards))
    assert len(waves) == count and [shard for wave in waves for shard in wave] == list(
        range(shards)
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0, 0.5]), (1, [-1.0, 0.0]), (20, [0.0, 2.0])]]
)
def test_handles_fewer_than_k_candidates(spark, rows):
    assert by_one_bit_codes(spark, rows) == sort_rows(brute_force(rows))
    assert by_max_score(spark, rows) == sort_rows(brute_force(quantize_rows(rows)))


def test_queries_match_brute_force_on_sample_data(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert sort_rows(queries.top_scoring_embeddings(spark, sample_dir)) == sort_rows(
        brute_force(quantize_rows(rows))
    )
    assert (
        recall(
            sort_rows(queries.nearest_embeddings(spark, sample_dir)), brute_force(rows)
        )
        >= 0.98
    )


def test_raises_on_too_many_dimensions_or_score_overflow(spark):
    vectors_df = vectors(spark, [(0, [2.0**40] * 5), (1, [2.0**40] * 5)])
    with pytest.raises(ValueError, match="4 components, not 5"):
        OneBitIndex.build(vectors_df, max_dimensions=4)
    with pytest.raises(PythonException, match="do not fit in 64 bits"):
        max_score.max_score_search(
            *2 * [max_score.quantize(vectors_df, levels=1)], k=1
        ).collect()
