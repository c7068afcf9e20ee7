"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from mirepoix.llm import jaccard_join, queries, shingle_sets
from mirepoix.llm.arrays import lengths_to_offsets
from mirepoix.llm.set_relations import SetFamily, generate_candidate_pairs
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    sort_rows,
    documents,
    apply_random_edits,
    prose,
    read_stored_rows,
    split_words,
)


def shingles(text, length):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def brute_force(docs, shingle_length=5, threshold_pct=75):
    sets = [shingles(text, shingle_length) for _, text in docs]
    groups = [{row} for row in range(len(docs))]
    link_counts = [0] * len(docs)
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            if 100 * (overlap := len(left & right)) >= threshold_pct * (
                len(left) + len(right) - overlap
            ):
                link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
                for row in (merged := groups[i] | groups[j]):
                    groups[row] = merged
    for row, (doc_id, _) in enumerate(docs):
        ids = [docs[member][0] for member in groups[row] if docs[member][0] is not None]
        yield doc_id, len(sets[row]), min(ids, default=None), link_counts[row]


def run_jaccard_grouping(spark, docs, *settings):
    groups_df = jaccard_join.find_similarity_groups(documents(spark, docs), *settings)
    return sort_rows(
        groups_df.select("doc_id", "n_shingles", "component_id", "n_links")
    )


def corpus():
    rng = random.Random(3)
    boilerplate = prose(rng, 70)
    popular = prose(rng, 100)
    drifting = prose(rng, 120)
    texts = [boilerplate + prose(rng, rng.randrange(40)) for _ in range(40)]
    texts += [apply_random_edits(rng, popular, rng.randrange(4)) for _ in range(80)]
    for _ in range(25):
        texts.append(drifting := apply_random_edits(rng, drifting, 2))
    for _ in range(30):
        base = prose(rng, rng.randrange(3, 90))
        texts += [
            base,
            apply_random_edits(rng, base, 1),
            apply_random_edits(rng, base, 2),
        ]
    # Shingle sets of sizes 6 and 8 are exactly at the similarity threshold; sizes 5 and 7 are below it.
    at_threshold = prose(rng, 12)
    below_threshold = prose(rng, 11)
    texts += [
        at_threshold,
        at_threshold[:10],
        below_threshold,
        below_threshold[:9],
        ["Two", "Words"],
        ["two\n", "WORDS"],
        ["É"],
        ["é"],
    ]
    long_text = prose(rng, 30_000)
    texts += [long_text, apply_random_edits(rng, long_text, 50)]
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        *EDGE_CASE_DOCS,
        (None, " ".join(at_threshold)),
    ]


@pytest.mark.parametrize("settings", [(5, 75), (2, 50)])
def test_groups_and_link_counts_match_brute_force(spark, settings):
    assert run_jaccard_grouping(spark, corpus(), *settings) == sort_rows(
        brute_force(corpus(), *settings)
    )


def test_splitting_large_groups_preserves_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MEMBERS_PER_FAMILY", 3)
    monkeypatch.setattr(jaccard_join, "ENTRIES_PER_SEGMENT", 4)
    monkeypatch.setattr(shingle_sets, "TEXT_BYTES_PER_HOME", 10_000)
    monkeypatch.setattr(shingle_sets, "TASKS_PER_CORE", 1)
    assert run_jaccard_grouping(spark, corpus()) == sort_rows(brute_force(corpus()))


def test_skips_connected_families_when_link_counts_are_disabled(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MEMBERS_PER_FAMILY", 4)
    monkeypatch.setattr(jaccard_join, "LARGE_FAMILY", 2)
    monkeypatch.setattr(jaccard_join, "MANY_FAMILIES", 3)
    original_links = jaccard_join._links
    pair_counts = []

    def links_spy(families, pairs, *args, **kwargs):
        pair_counts.append(pairs.count())
        return original_links(families, pairs, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    rng = random.Random(4)
    popular = prose(rng, 300)
    docs = [
        *corpus(),
        *(
            (20_000 + i, " ".join(apply_random_edits(rng, popular, 1)))
            for i in range(400)
        ),
    ]
    expected = list(brute_force(docs))
    assert run_jaccard_grouping(spark, docs) == sort_rows(expected)
    groups_df = jaccard_join.find_similarity_groups(
        documents(spark, docs), count_links=False
    )
    assert sort_rows(groups_df.drop("is_first", "digest")) == sort_rows(
        row[:3] for row in expected
    )
    baseline_pairs, first_pass_pairs, second_pass_pairs = pair_counts
    assert (
        second_pass_pairs > 0
        and first_pass_pairs + second_pass_pairs < baseline_pairs / 2
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, ""), (3, "alone")]])
def test_handles_input_without_similar_pairs(spark, docs):
    assert run_jaccard_grouping(spark, docs) == sort_rows(brute_force(docs))


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_DOCS, (7, "One row twice over with seven words"), (8, "")]
    )
    deduplicated_df = jaccard_join.deduplicate_by_similarity(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df) == [
        row for row in sort_rows(docs_df) if row[0] != 9004
    ]


def test_texts_are_shuffled_once(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(shingle_sets, "materialize_releasing", lambda df: df)
    sets_df = shingle_sets.build_ordered_shingle_sets(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), 5, 75
    )
    sets_df.collect()
    plan = (
        sets_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (plan.count("- Exchange"), plan.count("- ReusedExchange")) == (3, 1)


def test_family_overlaps_match_set_intersections():
    rng = np.random.default_rng(0)
    sides = [
        [rng.choice(40, rng.integers(1, 40), replace=False) for _ in range(count)]
        for count in (7, 9)
    ]
    left, right = (
        SetFamily.of(
            *np.zeros((3, len(sets))),
            np.concatenate(sets),
            lengths_to_offsets(list(map(len, sets))),
        )
        for sets in sides
    )
    assert left.overlaps(right).tolist() == [
        [len({*left_set} & {*right_set}) for right_set in sides[1]]
        for left_set in sides[0]
    ]


def test_candidate_pairs_match_brute_force_positional_filter():
    rng = np.random.default_rng(1)
    list_ids, sizes, remainders = (
        rng.integers(0, 5, 300),
        rng.integers(5, 12, 300),
        rng.integers(8, 26, 300),
    )
    order = np.lexsort((-remainders, sizes, list_ids))
    list_ids, sizes, remainders = list_ids[order], sizes[order], remainders[order]
    expected = [
        [j, i]
        for i, j in combinations(range(300), 2)
        if list_ids[i] == list_ids[j]
        and min(remainders[i], remainders[j]) >= sizes[i] + sizes[j]
    ]
    assert sorted(
        np.concatenate(
            list(generate_candidate_pairs(list_ids, sizes, remainders))
        ).tolist()
    ) == sorted(expected)


def test_query_matches_brute_force_on_sample_data(spark, training_dir):
    expected = brute_force(
        read_stored_rows(training_dir, "documents", "doc_id", "text")
    )
    assert sort_rows(queries.near_duplicate_groups(spark, training_dir)) == sort_rows(
        expected
    )
