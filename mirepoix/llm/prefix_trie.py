"""Build a trie of shared conversation prefixes using vertical bitmaps.

The turns of all conversations are concatenated and split into fixed-size shards, so neither a common prefix nor a long
conversation causes task skew. A *segment* (``strands`` in ``_TrieShard``) is the part of a conversation in one shard.
Each shard maps every (position, turn) to a bitset of its segments and enumerates nodes depth first: a node's children
are the intersections of its bitset with those of the next position (Ayres et al., "Sequential Pattern Mining Using a
Bitmap Representation", 2002). A node's id is a 128-bit hash of its turns, used as the key to sum counts across shards.

Subtrees span shards but need no iterative computation. A node's *members* are the conversations that pass through it,
and its *owner* is the member with the smallest id, so a conversation owns its nodes from some depth to its end. The
first pass finds that depth. The second pass computes each subtree metric as a sum over the members of its root.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    min_by,
    octet_length,
    unhex,
    when,
    xxhash64,
)

from mirepoix.llm.arrays import (
    lengths_to_offsets,
    numbers,
    row_indices,
    run_offsets,
    to_lists,
)
from mirepoix.llm.frames import add_group_positions, text_or_empty
from mirepoix.scratch import materialize

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_SCHEMA = "node binary, depth bigint, conv_id bigint"
_OWNERSHIP_SCHEMA = (
    f"{_NODE_SCHEMA}, shard bigint, parent binary, bytes_above bigint, is_leaf boolean"
)
_COUNTS_SCHEMA = f"{_NODE_SCHEMA}, parent_conv_id bigint, {' bigint, '.join(_SUM_COLUMNS)} bigint, conv_ids array<bigint>"


def _conv_id() -> Column:
    return col("conv_id").cast("bigint").alias("conv_id")


def _turn_fingerprint() -> Column:
    """Return a 16-byte MD5 digest of a turn's role and text."""
    role = text_or_empty("role")
    return unhex(md5(concat_ws(":", octet_length(role), role, text_or_empty()))).alias(
        "content"
    )


def _to_int128(table: pa.Table) -> list[int]:
    halves = (numbers(table[half]).view(np.uint64).tolist() for half in ("high", "low"))
    return [high << 64 | low for high, low in zip(*halves)]


def _build_bitsets[Key](keys: Iterable[Key], bits: Iterable[int]) -> dict[Key, int]:
    index: dict[Key, int] = defaultdict(int)
    for key, bit in zip(keys, bits):
        index[key] |= 1 << bit
    return index


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        lowest_bit = bitset & -bitset
        yield lowest_bit.bit_length() - 1
        bitset ^= lowest_bit


class _TrieShard:
    """The trie nodes visited by one shard's segments. Bit ``i`` is the segment with the ``i``-th smallest id."""

    def __init__(self, steps: pa.Table, segments: pa.Table) -> None:
        self.steps = steps.sort_by([("conv_id", "ascending"), ("depth", "ascending")])
        self.strands = segments.sort_by("conv_id")
        self.strand_bounds = run_offsets(numbers(self.steps["conv_id"]))
        self.names, self.parents, rows, bitsets = zip(*self._walk())
        self.rows = np.array(rows)
        self.counts = np.array([bitset.bit_count() for bitset in bitsets])
        self.members = np.array(
            [bit for bitset in bitsets for bit in _iter_set_bits(bitset)]
        )
        self.member_bounds = lengths_to_offsets(self.counts)
        self.smallest = self.members[self.member_bounds[:-1]]
        self.depths = numbers(self.steps["depth"])[self.rows]

    def _walk(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield each node's id, its parent's id, the row index of its smallest member's turn, and its member bitset."""
        step_hashes = _to_int128(self.steps)
        depths = numbers(self.steps["depth"])
        first_rows = self.strand_bounds[:-1]
        segment_indices = row_indices(np.diff(self.strand_bounds)).tolist()
        postings = _build_bitsets(step_hashes, segment_indices)
        by_depth = _build_bitsets(depths.tolist(), segment_indices)
        row_at_depth_0 = (first_rows - depths[first_rows]).tolist()
        prefixes = _build_bitsets(
            zip(_to_int128(self.strands), depths[first_rows].tolist()),
            range(len(first_rows)),
        )
        stack = [
            (prefix_hash, depth, members)
            for (prefix_hash, depth), members in prefixes.items()
        ]
        while stack:
            parent_id, depth, members = stack.pop()
            members &= by_depth[depth]
            while members:
                row = row_at_depth_0[next(_iter_set_bits(members))] + depth
                node_id = parent_id ^ step_hashes[row]
                child_members = members & postings[step_hashes[row]]
                yield node_id, parent_id, row, child_members
                stack.append((node_id, depth + 1, child_members))
                members ^= child_members

    def _of(self, segment_indices: np.ndarray, column: str) -> np.ndarray:
        return numbers(self.strands[column])[segment_indices]

    def _total(self, member_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(member_values.astype(np.int64), self.member_bounds[:-1])

    def _ending(self) -> np.ndarray:
        return self._of(self.members, "n_turns") == self.depths.repeat(self.counts)

    def _bytes_above(self) -> np.ndarray:
        offsets = lengths_to_offsets(numbers(self.steps["size"]))
        return (
            self._of(self.smallest, "bytes_before")
            + offsets[self.rows]
            - offsets[self.strand_bounds[self.smallest]]
        )

    def _table(self, **columns: object) -> pa.Table:
        node_ids = [node_id.to_bytes(16) for node_id in self.names]
        return pa.table(
            {
                "node": node_ids,
                "depth": self.depths,
                "conv_id": self._of(self.smallest, "conv_id"),
                **columns,
            }
        )

    def ownership(self) -> pa.Table:
        return self._table(
            shard=self._of(self.smallest, "shard"),
            parent=[parent_id.to_bytes(16) for parent_id in self.parents],
            bytes_above=self._bytes_above(),
            is_leaf=self._total(self._ending()) == self.counts,
        )

    def totals(self) -> pa.Table:
        """Return partial aggregates per node. Owners count children and leaves; non-owners count the bytes saved."""
        ends_here = self._ending()
        child_depths = self.depths.repeat(self.counts) + 1
        saved_bytes = self._of(
            self.members, "shared_bytes"
        ) - self._bytes_above().repeat(self.counts)
        forks_here = self._of(self.smallest, "fork_depth") == self.depths
        return self._table(
            parent_conv_id=np.where(
                forks_here,
                *(self._of(self.smallest, name) for name in ("forks_off", "conv_id")),
            ),
            n_convs=self.counts,
            n_children=self._total(
                ~ends_here & (self._of(self.members, "fork_depth") <= child_depths)
            ),
            n_leaves=self._total(self._of(self.members, "owns_leaf")),
            saved_tokens=self._total(saved_bytes.clip(min=0)),
            conv_ids=to_lists(
                self._of(self.members[ends_here], "conv_id"),
                lengths_to_offsets(self._total(ends_here)),
            ),
        )


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest(rows: Iterable[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256()
        for i, (_, joined_ids) in enumerate(rows):
            hasher.update(b"," + joined_ids if i else joined_ids)
        return hasher.hexdigest()

    id_lists = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["listed"].to_pylist())
    )
    for chunk in batched(
        ((node, digest(rows)) for node, rows in groupby(id_lists, itemgetter(0))),
        10_000,
    ):
        yield pa.record_batch(
            list(map(list, zip(*chunk))), names=["node", "ends_sha256"]
        )


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie over ``turns``. ``steps`` holds the indexed turns and ``counts`` the per-shard node aggregates."""

    turns: DataFrame
    steps: DataFrame
    counts: DataFrame

    def nodes(self) -> DataFrame:
        """Return one row per ``node``. Its owner's ``conv_id`` and its ``depth`` also form a unique key.

        ``parent_conv_id`` is null at the root. ``n_convs`` counts the members, ``n_children`` the children and
        ``n_leaves`` the leaves of the subtree, including the node itself. ``saved_tokens`` is the number of UTF-8 text
        bytes saved in the subtree by storing each turn once instead of once per member.
        """
        merged = self.counts.groupBy("node").agg(
            *(F.min(name).alias(name) for name in ("conv_id", "depth")),
            min_by(when(col("depth") > 0, col("parent_conv_id")), "conv_id").alias(
                "parent_conv_id"
            ),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
        return merged.select(
            "conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS, "node"
        )

    def nodes_with_turns(self) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn. Both are null at the root."""
        step_key = ["conv_id", "depth"]
        turn_key = ["conv_id", "content"]
        texts = self.turns.select(
            _conv_id(), _turn_fingerprint(), text_or_empty("role"), text_or_empty()
        ).dropDuplicates(turn_key)
        return (
            self.nodes()
            .join(self.steps.select(*step_key, "content"), step_key)
            .join(texts, turn_key, "left")
            .drop("content")
        )

    def end_lists(self) -> DataFrame:
        """Return the ``conv_ids`` that end at each ``node``, as sorted, bounded lists with non-overlapping ranges."""
        return self.counts.filter(F.size("conv_ids") > 0).select("node", "conv_ids")

    def summary(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated ids that end at each one.

        Partial digests cannot be merged, so each node's lists are streamed sequentially through a single task.
        """
        joined_ids = (
            array_join(col("conv_ids").cast("array<string>"), ",")
            .cast("binary")
            .alias("listed")
        )
        sorted_df = (
            self.end_lists()
            .repartition("node")
            .sortWithinPartitions("node", "conv_ids")
            .select("node", joined_ids)
        )
        digests = sorted_df.mapInArrow(_digest_lists, "node binary, ends_sha256 string")
        summary = self.nodes().join(digests, "node", "left").drop("node")
        return summary.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 4096
) -> PrefixTrie:
    """Build a trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``. Turns match on role and full text.

    ``conversations`` may supply additional ``conv_id``s; those without turns end at the root. ``shard_turns`` limits
    the size of each bitmap search and does not affect the result.

    A null role or text is treated as empty, and a null ``turn`` sorts first. Rows with the same ``turn``, including
    duplicates, are all kept and ordered deterministically by content. Rows with a null ``conv_id`` are dropped. Texts
    of any length are hashed before any shuffle. With no conversations there are no nodes, not even a root. Other
    columns are ignored.
    """
    ids = turns.select(_conv_id())
    ids = ids if conversations is None else ids.union(conversations.select(_conv_id()))
    size = octet_length(text_or_empty()).alias("size")
    turn_rows = turns.select(
        _conv_id(), lit(True).alias("is_turn"), "turn", _turn_fingerprint(), size
    )
    root_rows = ids.distinct().selectExpr(
        "conv_id", "false AS is_turn", "X'' AS content", "0 AS size"
    )
    rows = turn_rows.unionByName(root_rows, allowMissingColumns=True).filter(
        "conv_id IS NOT NULL"
    )
    steps = materialize(
        add_group_positions(
            rows, "conv_id", ["is_turn", "turn", "content"], shard_turns
        ).selectExpr(
            "section AS shard", "conv_id", "position AS depth", "content", "size"
        )
    )
    # A node's id is the XOR of its step hashes, so a conversation's segments can be processed in parallel.
    hashed = steps.withColumns(
        {"high": xxhash64("depth", "content"), "low": xxhash64("content", "depth")}
    )
    by_shard = hashed.drop("content").groupBy("shard")
    segments = materialize(_build_segments(hashed))
    ownership = by_shard.cogroup(segments.groupBy("shard")).applyInArrow(
        lambda a, b: _TrieShard(a, b).ownership(), _OWNERSHIP_SCHEMA
    )
    cogrouped = by_shard.cogroup(
        _with_branch_points(segments, ownership).groupBy("shard")
    )
    return PrefixTrie(
        turns,
        steps,
        materialize(
            cogrouped.applyInArrow(
                lambda a, b: _TrieShard(a, b).totals(), _COUNTS_SCHEMA
            )
        ),
    )


def _build_segments(steps: DataFrame) -> DataFrame:
    """Return one row per segment, with the hash and byte size of the preceding turns and its conversation's totals."""
    conv_window = Window.partitionBy("conv_id")
    preceding_window = conv_window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    segments = steps.groupBy("conv_id", "shard").agg(
        *(
            bit_xor(bit_xor(half)).over(preceding_window).alias(half)
            for half in ("high", "low")
        ),
        F.sum(F.sum("size")).over(preceding_window).alias("bytes_before"),
        F.sum(F.sum("size")).over(conv_window).alias("n_bytes"),
        F.max(F.max("depth")).over(conv_window).alias("n_turns"),
    )
    return segments.fillna(0)


def _with_branch_points(segments: DataFrame, ownership: DataFrame) -> DataFrame:
    """Add the point, if any, where each conversation diverges from all conversations with smaller ids.

    ``fork_depth`` is the depth of the first node it owns, ``shared_bytes`` the size of the prefix before that node,
    ``forks_off`` the owner of that node's parent, and ``owns_leaf`` whether it owns a leaf.
    """
    owner_aggs = F.min("conv_id").alias("conv_id"), F.min("shard").alias("shard")
    by_node = ownership.groupBy("node", "parent", "depth", "bytes_above")
    nodes = materialize(by_node.agg(*owner_aggs, bool_and("is_leaf").alias("is_leaf")))
    forks = materialize(
        nodes.groupBy("conv_id").agg(
            F.min("depth").alias("fork_depth"),
            F.min("bytes_above").alias("shared_bytes"),
            bool_or("is_leaf").alias("owns_leaf"),
            min_by("parent", "depth").alias("node"),
            F.min("shard").alias("asking_shard"),
        )
    )
    # Most conversations fork from the root or a common prefix, so deduplicate owner lookups per shard to avoid skew.
    lookup_keys = forks.select("node", "asking_shard").distinct()
    owners = lookup_keys.join(nodes.selectExpr("node", "conv_id AS forks_off"), "node")
    forks = forks.join(owners, lookup_keys.columns, "left").drop(*lookup_keys.columns)
    return segments.join(forks, "conv_id", "left").withColumns(
        {
            "fork_depth": coalesce("fork_depth", col("n_turns") + 1),
            "shared_bytes": coalesce("shared_bytes", "n_bytes"),
            "owns_leaf": coalesce("owns_leaf", lit(False)),
            "forks_off": coalesce("forks_off", "conv_id"),
        }
    )
