"""Test that source mixing meets its targets, respects the repetition cap and is independent of partitioning."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from mirepoix.llm import queries
from mirepoix.llm.mixing import mix_sources
from mirepoix.llm.mixing_schedule import (
    MixingSchedule,
    allocate_capped_targets,
    permute,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    sort_rows,
    documents,
    read_stored_rows,
    split_words,
)


def corpus():
    rng = random.Random(4)
    source_names = ["hot"] * 12 + ["B", "a", "a", "é", "é", "😀", None, None]
    docs = [
        (
            doc_id,
            "\n".join(f"{doc_id}.{position}" for position in range(rng.randrange(90))),
            rng.choice(source_names),
        )
        for doc_id in range(150)
    ]
    long_text = " ".join(f"long.{position}" for position in range(5000))
    return [
        *docs,
        (500, long_text, "hot"),
        (501, None, "empty"),
        *((*row, "odd") for row in EDGE_CASE_DOCS),
    ]


def expected_targets(docs):
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    low = 0
    high = sizes.total()
    for _ in range(200):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weights[source], 3 * sizes[source])
            for source in sources
        }
        low, high = (
            (scale, high) if sum(targets.values()) < sizes.total() else (low, scale)
        )
    return sizes, targets


def assert_usage_matches_targets(usage, docs):
    sizes, targets = expected_targets(docs)
    assert sort_rows((row.doc_id, row.size, row.source) for row in usage) == sort_rows(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in docs
    )
    sampled_by_source = Counter()
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_by_source[row.source] += row.taken
    assert all(
        abs(sampled_by_source[source] - target) <= 0.501
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        documents(spark, corpus(), "source"),
        queries.cycling_weights,
        block_length=32,
        blocks_per_shard=16,
    )


def test_every_source_meets_its_target(mix):
    assert_usage_matches_targets(mix.usage().collect(), corpus())


def test_block_and_document_word_counts_match_usage(mix):
    blocks = mix.blocks().collect()
    mixed_df = mix.documents()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert mixed_df.columns == mix.docs.columns
    assert word_counts == Counter(
        word for row in mixed_df.collect() for word in split_words(row.text)
    )
    counts_by_doc = Counter(word.split(".")[0] for word in word_counts.elements())
    assert all(
        row.taken == counts_by_doc[str(row.doc_id)]
        for row in mix.usage().filter("doc_id BETWEEN 0 AND 149").collect()
    )
    assert max(count for word, count in word_counts.items() if "." in word) == 3

    slots_by_shard = defaultdict(list)
    for block in blocks:
        slots_by_shard[block.shard].append(block.slot)
    assert all(
        sorted(slots_by_shard[shard]) == list(range(16))
        for shard in range(len(slots_by_shard) - 1)
    )
    assert (
        max(
            Counter(block.source for block in blocks if len(block.words) != 32).values()
        )
        <= 3
    )


def test_each_output_row_is_a_contiguous_span(mix):
    words_per_row = [
        split_words(row.text)
        for row in mix.documents().collect()
        if row.doc_id in range(150)
    ]
    assert all(
        (np.diff([int(word.split(".")[1]) for word in words]) == 1).all()
        for words in words_per_row
    )


def test_raises_when_max_sources_is_exceeded(mix):
    with pytest.raises(ValueError, match="more than 2"):
        mix_sources(mix.docs, queries.cycling_weights, max_sources=2)


def test_repeated_documents_are_rarely_adjacent(mix):
    ids = [row.doc_id for row in mix.documents().collect() if row.doc_id in range(150)]
    n_repeats = len(ids) - len(set(ids))
    n_adjacent = np.count_nonzero(np.diff(ids) == 0)
    assert n_adjacent < 0.2 * n_repeats


def test_mix_depends_on_seed_but_not_on_partitioning(spark, mix):
    docs_df = documents(spark, corpus()[::-1], "source").repartition(7)
    same_seed_mix, other_seed_mix = (
        mix_sources(
            docs_df,
            queries.cycling_weights,
            block_length=32,
            blocks_per_shard=16,
            seed=seed,
        )
        for seed in (0, 1)
    )
    assert sort_rows(same_seed_mix.pieces().drop("row")) == sort_rows(
        mix.pieces().drop("row")
    )
    assert sort_rows(other_seed_mix.usage()) != sort_rows(mix.usage())


@pytest.mark.parametrize("docs", [[], [(1, None, None), (2, " ", "blank")]])
def test_empty_or_blank_input_produces_empty_mix(spark, docs):
    empty_mix = mix_sources(documents(spark, docs, "source"), {"blank": 1})
    assert [row.taken for row in empty_mix.usage().collect()] == [0] * len(docs)
    assert empty_mix.documents().collect() == []


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    assert allocate_capped_targets([1, 10, 989, 50], [5, 2, 1, 0], 1000, 3) == [
        3,
        30,
        967,
        0,
    ]
    assert allocate_capped_targets([1, 2], [1, 1], 100, 3) == [3, 6]


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000])
def test_permutations_are_bijective(count):
    permuted = permute(
        np.arange(count), np.full(count, count), np.full(count, 5, np.uint64)
    )
    assert sorted(permuted) == list(range(count))
    assert count < 16 or np.mean(permuted == np.arange(count)) < 0.3


def test_source_counts_per_shard_have_multinomial_variance():
    sizes = np.array([75_000, 25_000])
    schedule = MixingSchedule(
        sizes, sizes, block_length=1, blocks_per_shard=100, seed=0
    )
    slots = pa.Table.from_batches(
        batch
        for section in range(schedule.sections)
        for batch in schedule.section_slots(section)
    )
    counts = np.bincount(slots["shard"], slots["source_number"])
    assert (len(counts), counts.mean(), counts.var()) == (
        1000,
        25,
        pytest.approx(100 * 0.25 * 0.75, rel=0.4),
    )


def test_query_meets_targets_on_sample_data(spark, sample_dir):
    assert_usage_matches_targets(
        queries.source_mix(spark, sample_dir).collect(),
        read_stored_rows(sample_dir, "documents", "doc_id", "text", "source"),
    )
