"""Test repeated span removal against a brute-force count of all sliding windows."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest

from mirepoix.llm import queries, repeats, words
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    sort_rows,
    documents,
    apply_random_edits,
    prose,
    read_stored_rows,
    split_words,
)


def brute_force(docs, window):
    texts = [split_words(text) for _, text in docs]
    window_counts = Counter(
        tuple(text[start : start + window])
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(docs, texts):
        removed_positions = set()
        for start in range(len(text) - window + 1):
            if window_counts[tuple(text[start : start + window])] > 1:
                removed_positions.update(range(start, start + window))
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(text)), removed_positions.__contains__
            )
            if is_removed
        ]
        cleaned_text = " ".join(
            word
            for position, word in enumerate(text)
            if position not in removed_positions
        )
        yield doc_id, len(text), len(removed_positions), [
            (span[0], span[-1] + 1) for span in spans
        ], cleaned_text


def cleaned(spark, docs, window):
    rows = repeats.remove_repeated_spans(documents(spark, docs), window).collect()
    return sort_rows(
        (*row[:3], [tuple(span) for span in row.removed], row.text) for row in rows
    )


def corpus():
    rng = random.Random(1)
    passage, base = prose(rng, 60), prose(rng, 150)
    texts = [prose(rng, rng.randrange(120)) for _ in range(20)]
    for length in (34, 35, 36):
        shared = prose(rng, length)
        texts += [shared + prose(rng, 9), prose(rng, 30) + shared]
    texts += [
        prose(rng, rng.randrange(30)) + passage[rng.randrange(30) :] + prose(rng, 20)
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, base, 2) for _ in range(25)] + [base] * 10
    intra_doc_repeat = prose(rng, 40)
    texts += [
        intra_doc_repeat + prose(rng, 5) + intra_doc_repeat,
        ["la"] * 35,
        ["lo"] * 36,
        ["a", "b"] * 40,
        prose(rng, 30_000),
    ]
    return [
        (doc_id, rng.choice([" ", "\n", " \t "]).join(text))
        for doc_id, text in enumerate(texts)
    ] + EDGE_CASE_DOCS


@pytest.mark.parametrize("window", [1, 35])
def test_removes_exactly_the_repeated_windows(spark, window):
    assert cleaned(spark, corpus(), window) == sort_rows(brute_force(corpus(), window))


@pytest.mark.parametrize("window", [5, 35])
def test_extending_and_splitting_skewed_prefixes_preserves_results(
    spark, monkeypatch, window
):
    monkeypatch.setattr(repeats, "SUFFIXES_PER_SUBTREE", 3)
    monkeypatch.setattr(words, "PORTION_BYTES", 2000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert cleaned(spark, corpus(), window) == sort_rows(
            brute_force(corpus(), window)
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_handles_dense_suffix_trees_from_small_vocabulary(spark):
    rng = random.Random(2)
    docs = [(doc_id, " ".join(prose(rng, 80, vocabulary=2))) for doc_id in range(60)]
    assert cleaned(spark, docs, 16) == sort_rows(brute_force(docs, 16))


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "too short")]])
def test_handles_input_without_full_windows(spark, docs):
    assert cleaned(spark, docs, 35) == sort_rows(brute_force(docs, 35))


def test_query_matches_brute_force_on_sample_data(spark, training_dir):
    expected = [
        (doc_id, n_words, n_removed, hashlib.sha256(cleaned_text.encode()).hexdigest())
        for doc_id, n_words, n_removed, _, cleaned_text in brute_force(
            read_stored_rows(training_dir, "documents", "doc_id", "text"), 35
        )
    ]
    assert any(row[2] for row in expected)
    assert sort_rows(queries.repeated_passages(spark, training_dir)) == sort_rows(
        expected
    )
