"""Tests for the exactness and scaling of the posting search and catalogue self-join. All test data is synthetic."""

import random
from collections import namedtuple

import pytest
from pyspark.sql.functions import lit
from mirepoix.plans.recipe_store import RECIPES
from mirepoix.similarity import cell_pairs, self_join
from mirepoix.similarity.duplicates import find_duplicates
from mirepoix.similarity.index import SearchIndex
from mirepoix.similarity.tfidf import count_terms
from tests.compare import assert_same_rows, rows
from tests.measuring import measured
from tests.naive.basics import first
from tests.naive.duplicates import Corpus, compute_cosine_scores

UPLOADS_SCHEMA = "query_id bigint, name string, ingredients array<string>"
FOODS = [f"food{i}" for i in range(150)]
Scan = namedtuple("Scan", "pushed read kept")


def make_catalogue(num_recipes, seed=0):
    """Generate recipe texts from common terms, a fixed food vocabulary and one rare term per five recipes.

    Every tenth recipe is a near-duplicate of the previous one.
    """
    rng, texts = random.Random(seed), {}
    for i in range(num_recipes):
        common_terms = [
            term for term in ("salt", "sugar", "cup", "1") if rng.random() < 0.6
        ]
        words = [
            f"dish{i // 5}",
            *common_terms,
            *rng.choices(FOODS, k=rng.randint(3, 9)),
        ]
        texts[f"r{i}"] = (
            " ".join(words) if i % 10 != 9 else f"{texts[f'r{i - 1}']} {words[-1]}"
        )
    return texts


def build_index(spark, texts):
    df = spark.createDataFrame(list(texts.items()), "id string, text string")
    return SearchIndex.from_counts(
        count_terms(df), df.select("id", lit("").alias("tie"))
    )


def search(index, uploads, k=5, floor=0.0):
    uploads_df = index.documents.sparkSession.createDataFrame(
        [(*upload, []) for upload in enumerate(uploads)], UPLOADS_SCHEMA
    )
    return find_duplicates(uploads_df, index, k, floor).drop("title").collect()


def best(scores, k):
    return [
        (probe_id, rank, match_id, -neg_score)
        for probe_id, matches in scores.items()
        for rank, (neg_score, match_id) in first(
            (
                (-score, match_id)
                for match_id, score in matches.items()
                if match_id != probe_id
            ),
            k,
        )
    ]


def brute_force(texts, uploads, k=5, floor=0.0):
    corpus = Corpus(texts)
    query_vectors = {
        query_id: corpus.unit(counts)
        for query_id, counts in Corpus(dict(enumerate(uploads))).counts.items()
    }
    return best(compute_cosine_scores(query_vectors, corpus.vectors, floor), k)


def test_shuffle_size_scales_linearly_with_recipe_length(spark):
    shuffle_bytes = []
    for length in (1_000, 16_000):
        words = [f"w{i}" for i in range(length)]
        index = build_index(
            spark, {"a": " ".join(words[5:]), "b": " ".join(words[:-5])}
        )
        with measured(spark) as metrics:
            assert rows(
                index.near_duplicates(0.8, 5).select("probe_id", "match_id")
            ) == [("a", "b"), ("b", "a")]
            assert len(search(index, [" ".join(words)])) == 2
        shuffle_bytes.append(metrics["shuffleWriteBytes"])
    assert shuffle_bytes[1] < min(20 * shuffle_bytes[0], 10 << 20)


@pytest.mark.parametrize(
    ("floor", "part", "dense"), [(0.8, 10**6, 4), (0.8, 2_000, 0), (0.55, 3_000, 10**6)]
)
def test_self_join_finds_all_pairs_and_scores_each_once(
    spark, monkeypatch, floor, part, dense
):
    monkeypatch.setattr(self_join, "ENTRIES_PER_PART", part)
    monkeypatch.setattr(cell_pairs, "DENSE_PAIRS", dense)
    monkeypatch.setattr(cell_pairs, "VISIT_COST", 1)
    rng = random.Random(part)
    distinct_texts = {
        " ".join(sorted(rng.choices(FOODS[:25], k=rng.randint(1, 9))))
        for _ in range(900)
    }
    texts = {f"r{i}": text for i, text in enumerate(sorted(distinct_texts))}
    index = build_index(spark, texts)
    unit_vectors = Corpus(texts).vectors
    matches_df = index.near_duplicates(floor, 900).select(
        "probe_id", "match_rank", "match_id", "similarity"
    )
    assert_same_rows(
        matches_df, best(compute_cosine_scores(unit_vectors, unit_vectors, floor), 900)
    )
    # With so few terms the sketches are exact, so only pairs that reach or narrowly miss the threshold are scored.
    assert 2 * index.work.scored.value <= len(
        best(compute_cosine_scores(unit_vectors, unit_vectors, floor - 0.0002), 900)
    )


def test_candidate_pairs_grow_subquadratically_with_catalogue_size(spark):
    rng, candidate_counts = random.Random(0), []
    for num_recipes in (1_500, 15_000):
        index = build_index(
            spark,
            {f"r{i}": " ".join(rng.sample(FOODS[:60], 7)) for i in range(num_recipes)},
        )
        index.near_duplicates(0.8, 5)
        candidate_counts.append(index.work.met.value)
    assert 0 < candidate_counts[1] < 30 * candidate_counts[0]
