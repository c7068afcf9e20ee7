"""Test the conversation prefix trie against a brute-force enumeration of prefixes. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from mirepoix.llm.prefix_trie import build_prefix_trie
from tests.llm.corpora import sort_rows, with_conflicting_columns

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_turns_df(spark, rows):
    table = with_conflicting_columns(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )
    conflicting_columns = dict.fromkeys(
        ("depth", "shard", "content", "rank", "position", "serial", "node"),
        lit("extra"),
    )
    return spark.createDataFrame(table).withColumns(conflicting_columns).repartition(3)


def brute_force(conversations):
    """Yield the expected summary rows for a mapping of conversation IDs to lists of (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_bytes = defaultdict(int)
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids = ids_by_prefix[prefix]
        leaf_counts[prefix] += not child_counts[prefix]
        if prefix:
            saved_bytes[prefix] += (len(ids) - 1) * len(prefix[-1][1].encode())
            child_counts[prefix[:-1]] += 1
            leaf_counts[prefix[:-1]] += leaf_counts[prefix]
            saved_bytes[prefix[:-1]] += saved_bytes[prefix]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        counts = (
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_bytes[prefix],
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        yield ids[0], len(prefix), parent_id, *counts, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()


def to_turn_rows(conversations):
    return [
        (conv_id, 3 * turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]


@pytest.mark.parametrize("shard_turns", [7, 4096])
def test_nodes_match_brute_force_regardless_of_shard_size(spark, shard_turns):
    rng = random.Random(shard_turns)
    messages = [(role, text) for role in ("user", "bot") for text in ("hi", "héllo 😀")]
    conversations = {
        rng.randrange(-500, 500): rng.choices(messages, k=rng.randrange(6))
        for _ in range(150)
    }
    long_conv = rng.choices(messages, k=90)
    conversations |= {
        600: long_conv,
        601: long_conv[:50],
        602: [*long_conv[:70], ("user", "bye")],
        2**62: long_conv,
    }
    conversations |= dict.fromkeys(range(700, 770), messages[:2])
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    trie = build_prefix_trie(
        make_turns_df(spark, to_turn_rows(conversations)), conv_ids_df, shard_turns
    )
    assert sort_rows(trie.summary()) == sort_rows(brute_force(conversations))
    assert (
        trie.steps.groupBy("shard").count().agg(F.max("count")).first()[0]
        <= shard_turns
    )


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 5, "user", "later"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", "twice"),
        (2, 1, "user", "twice"),
        (3, 0, "a", "bc"),
        (4, 0, "ab", "c"),
        (5, 0, "user", long_text + "a"),
        (6, 0, "user", long_text + "b"),
        (7, 0, "user", long_text + "b"),
        (None, 0, "user", "in no conversation"),
    ]
    expected = {
        1: [("", ""), ("user", "later")],
        2: [("", ""), *2 * [("user", "twice")]],
    }
    expected |= {conv_id: [(role, text)] for conv_id, _, role, text in rows[5:-1]}
    trie = build_prefix_trie(make_turns_df(spark, rows))
    assert sort_rows(trie.summary()) == sort_rows(brute_force(expected))
    for node in trie.nodes_with_turns().collect():
        assert (node.role, node.text) == [(None, None), *expected[node.conv_id]][
            node.depth
        ]


def test_duplicate_turn_numbers_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 9, "user", "b"),
        (2, 9, "user", "a"),
    ]
    nodes_df = build_prefix_trie(make_turns_df(spark, rows)).nodes()
    assert sort_rows(nodes_df.select("depth", "n_convs")) == [(0, 2), (1, 2), (2, 2)]


def test_empty_input_produces_no_nodes(spark):
    assert build_prefix_trie(make_turns_df(spark, [])).summary().collect() == []
