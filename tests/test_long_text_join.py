"""Tests that the long-text join is exact and writes each vector once for any partition count. All data is synthetic."""

import random

from mirepoix.similarity import blocks
from tests.compare import assert_same_rows
from tests.measuring import measured
from tests.naive.duplicates import Corpus, compute_cosine_scores
from tests.test_duplicate_search import best, build_index


def test_more_partitions_do_not_increase_vector_replication(spark, monkeypatch):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(3_000)]
    originals = [rng.choices(words, k=300) for _ in range(150)]
    revisions = [text[i * 3 :] for i, text in enumerate(originals[:50])]
    texts = {
        f"d{i}": " ".join(text)
        for i, text in enumerate([*originals, *revisions, *[originals[1]] * 9, []])
    }
    index = build_index(spark, texts)
    unit_vectors = Corpus(texts).vectors
    shuffle_bytes = []
    for entries_per_partition in (15_000, 5_000):
        monkeypatch.setattr(blocks, "HOME_ENTRIES", entries_per_partition)
        with measured(spark) as metrics:
            matches_df = index.near_duplicate_texts(0.8, 5).select(
                "probe_id", "match_rank", "match_id", "similarity"
            )
            assert_same_rows(
                matches_df,
                best(compute_cosine_scores(unit_vectors, unit_vectors, 0.8), 5),
            )
        shuffle_bytes.append(metrics["shuffleWriteBytes"])
    assert shuffle_bytes[1] < 1.3 * shuffle_bytes[0]
