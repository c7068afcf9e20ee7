"""Exact Jaccard similarity self-join on word shingles, and the resulting groups of near-duplicate documents.

Identical texts are deduplicated first. Similar shingle sets are packed into families of bounded size, a prefix index
generates candidate family pairs, and a task computes all overlaps for each pair (see ``set_relations``). Each pair
emits one row per member, with its link count and one link that keeps the group connected, so the document pairs within
a group are never emitted. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import fields
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mirepoix.llm.arrays import (
    from_binary,
    numbers,
    slice_by_weight,
    row_indices,
    run_offsets,
    rebatch_by_group,
)
from mirepoix.llm.frames import doc_id, row_fingerprint, unique_column_name
from mirepoix.llm.set_relations import (
    SetFamily,
    generate_candidate_pairs,
    build_index_entries,
    find_component_roots,
)
from mirepoix.llm.shingle_sets import build_ordered_shingle_sets, text_digest
from mirepoix.operators.graph import connected_components
from mirepoix.operators.skew import hash_bucket, prepare_lookup_table
from mirepoix.scratch import materialize, materialize_with_metrics

MEMBERS_PER_FAMILY = 1024
SHINGLES_PER_FAMILY = 1 << 19
# At this many members each, checking whether two families are already connected is cheaper than comparing them.
LARGE_FAMILY = 256
# With fewer large families than this, comparing all pairs is faster than running the extra jobs of a second pass.
MANY_FAMILIES = 64
# Longer posting lists are split into segments, and each pair of segments is processed in one task.
ENTRIES_PER_SEGMENT = 1024
_ENTRIES_PER_LANE = 32

_ENTRY = ("shingle", "size", "rest")
_FAMILIES = pa.schema(
    [
        ("family", pa.int64()),
        ("set_ids", pa.list_(pa.int64())),
        (
            "members",
            pa.struct([(field.name, pa.binary()) for field in fields(SetFamily)]),
        ),
        *((name, pa.list_(pa.int64())) for name in _ENTRY),
    ]
)
_LINKS_PER_BATCH = 100_000


def find_similarity_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75, count_links: bool = True
) -> DataFrame:
    """Group documents by linking those whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Texts are split on ASCII whitespace and A to Z are lowercased; a text with fewer than ``shingle_words`` words is one
    shingle. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component),
    ``n_links`` (the number of other rows linked directly), ``is_first`` (whether the row has that smallest id) and the
    text's ``digest``. If ``count_links`` is false, ``n_links`` is omitted. The groups are the same, but large clusters
    of near-duplicates that are already known to be connected are not compared further.

    A null text or one without words has no shingles and no links. Each input row produces one output row, and duplicate
    rows are linked like any identical texts. A row with a null id is linked too, but ``component_id`` is null only if
    all ids in the group are null. Empty input returns an empty result. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive and percent from 1 to 100.")
    sets = build_ordered_shingle_sets(docs, shingle_words, percent)
    families = _build_families(sets, percent)
    pairs = _find_candidate_family_pairs(families, percent)
    links = (
        _links(families, pairs, percent)
        if count_links
        else _find_spanning_links(families, pairs, percent)
    )
    components = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "component"
    )
    linked_sets = components.join(
        links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id"
    )
    sets = materialize(
        sets.drop("likeness", "shared").join(linked_sets, "set_id", "left")
    )

    sort_key = struct(col("first_id").isNull().alias("nameless"), "first_id", "digest")
    grouped = sets.where(col("component").isNotNull())
    singletons = sets.where(col("component").isNull())
    # Checkpoint the aggregate before the join so that a skewed group can be split across tasks.
    representatives = materialize(
        grouped.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    labelled = grouped.join(representatives, "component").unionByName(
        singletons.withColumn("first", sort_key)
    )

    is_empty = col("size") == 0
    is_first = col("doc_id").eqNullSafe(col("first.first_id")) & (
        col("digest") == col("first.digest")
    )
    groups = (
        docs.select(doc_id(), text_digest())
        .join(labelled, "digest")
        .select(
            "doc_id",
            col("size").alias("n_shingles"),
            when(is_empty, col("doc_id"))
            .otherwise(col("first.first_id"))
            .alias("component_id"),
            when(is_empty, 0)
            .otherwise(coalesce("links", lit(0)) + col("copies") - 1)
            .alias("n_links"),
            (is_empty | is_first).alias("is_first"),
            "digest",
        )
    )
    return groups if count_links else groups.drop("n_links")


def deduplicate_by_similarity(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Return the row of ``docs`` with the smallest id, unchanged, for each group of :func:`find_similarity_groups`."""
    key_col = unique_column_name(docs, "identity")
    groups = find_similarity_groups(docs, shingle_words, percent, count_links=False)
    representatives = groups.where("is_first").select(
        row_fingerprint("doc_id", "digest").alias(key_col)
    )
    distinct_docs = docs.withColumn(
        key_col, row_fingerprint(doc_id(), text_digest())
    ).dropDuplicates([key_col])
    return distinct_docs.join(representatives, key_col, "left_semi").drop(key_col)


def _build_families(sets: DataFrame, percent: int) -> DataFrame:
    """Pack sets with the same ``likeness`` and similar sizes into families, and build their index entries.

    The packing affects only performance, not correctness.
    """

    def pack_families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, copies = (
                numbers(batch[name]) for name in ("set_id", "size", "copies")
            )
            shingles, offsets = from_binary(batch["shared"], "<i8")
            weights = np.maximum(
                np.diff(offsets), SHINGLES_PER_FAMILY // MEMBERS_PER_FAMILY
            )
            rows = []
            for run_start, run_end in pairwise(run_offsets(numbers(batch["likeness"]))):
                for chunk in slice_by_weight(
                    weights[run_start:run_end], SHINGLES_PER_FAMILY
                ):
                    start = run_start + chunk.start
                    end = run_start + chunk.stop
                    chunk_sets = (
                        shingles[offsets[start] : offsets[end]],
                        offsets[start : end + 1] - offsets[start],
                    )
                    members = SetFamily.of(
                        ids[start:end], sizes[start:end], copies[start:end], *chunk_sets
                    ).to_row()
                    entries = zip(
                        _ENTRY,
                        build_index_entries(sizes[start:end], *chunk_sets, percent),
                    )
                    rows.append(
                        {
                            "family": ids[start],
                            "set_ids": ids[start:end],
                            "members": members,
                            **dict(entries),
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows, _FAMILIES)

    # Unlike hash partitioning, range partitioning splits a skewed likeness value across partitions.
    sort_cols = ["likeness", "size", "set_id"]
    candidate_sets = sets.where(col("likeness").isNotNull()).select(
        *sort_cols, "copies", "shared"
    )
    candidate_sets = candidate_sets.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return materialize(
        candidate_sets.mapInArrow(pack_families, from_arrow_schema(_FAMILIES))
    )


def _find_candidate_family_pairs(families: DataFrame, percent: int) -> DataFrame:
    """Return the distinct family pairs (``left_id``, ``right_id``) that the prefix index cannot rule out."""

    def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, "shingle", "low", "high"):
            cols = {name: numbers(table[name]) for name in table.column_names}
            list_ids = row_indices(
                np.diff(run_offsets(cols["shingle"], cols["low"], cols["high"]))
            )
            ids, family_indices = np.unique(cols["family"], return_inverse=True)
            for pairs in generate_candidate_pairs(
                list_ids, percent * cols["size"], (100 + percent) * cols["rest"]
            ):
                in_segment_pair = (
                    cols["segment"][pairs].sum(axis=1)
                    == (cols["low"] + cols["high"])[pairs[:, 0]]
                )
                pairs = family_indices[pairs[in_segment_pair]]
                left, right = np.divmod(
                    np.unique(pairs.min(axis=1) * len(ids) + pairs.max(axis=1)),
                    len(ids),
                )
                yield pa.record_batch({"left_id": ids[left], "right_id": ids[right]})

    entries = families.select("family", inline(arrays_zip(*_ENTRY)))
    list_stats = entries.groupBy("shingle").agg(
        count("*").alias("length"), F.min("family").alias("head")
    )
    list_stats = materialize(list_stats.where(col("length") > 1))
    salt_counts = prepare_lookup_table(
        list_stats.groupBy("head").agg(
            ceil(F.sum("length") / _ENTRIES_PER_LANE).alias("lanes")
        )
    )
    num_segments = ceil(col("length") / ENTRIES_PER_SEGMENT).cast("int")
    replicated = (
        entries.join(list_stats, "shingle")
        .join(salt_counts, "head")
        .withColumn("segment", hash_bucket("family", num_segments))
        .withColumn("other", explode(sequence(lit(0), num_segments - 1)))
        .withColumns(
            {"low": least("segment", "other"), "high": greatest("segment", "other")}
        )
        .drop("length", "other")
    )
    # Posting lists that start with the same family tend to produce the same pairs. Co-locate them, salted by their
    # measured load, so that fewer duplicate pairs are emitted.
    partition_keys = ["head", "low", "high", pmod("shingle", "lanes")]
    ordered = replicated.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys, "shingle", "size", desc("rest")
    )
    return ordered.mapInArrow(probe_index, "left_id bigint, right_id bigint").distinct()


def _find_spanning_links(
    families: DataFrame, pairs: DataFrame, percent: int
) -> DataFrame:
    """Return a subset of :func:`_links` that is sufficient to connect every group.

    When there are many large families, each is first compared with only one partner. Pairs whose members then all lie
    in one component are skipped, as they cannot merge any components; the remaining pairs are compared in a second pass.
    """
    large_families = families.where(size("set_ids") >= LARGE_FAMILY)
    pair_cols = ["left_id", "right_id"]
    large_families, num_large = materialize_with_metrics(
        large_families.select("family", "set_ids"), count("*")
    )
    if num_large < MANY_FAMILIES:
        return _links(families, pairs, percent)

    def filter_pairs(subset: DataFrame, *join_keys: str) -> DataFrame:
        left, right = (
            subset.withColumnRenamed("family", id_col).select(id_col, *join_keys)
            for id_col in pair_cols
        )
        return (
            pairs.join(left, "left_id")
            .join(right, ["right_id", *join_keys])
            .select(pair_cols)
        )

    pairs = materialize(pairs)
    large_pairs = filter_pairs(large_families)
    spanning_pairs = large_pairs.groupBy("right_id").agg(
        F.min("left_id").alias("left_id")
    )
    deferred_pairs = materialize(
        large_pairs.join(spanning_pairs, pair_cols, "left_anti")
    )
    links = _links(
        families, pairs.join(deferred_pairs, pair_cols, "left_anti"), percent
    )
    components = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "component"
    )
    component = coalesce("component", "set_id")
    connected_families = (
        large_families.select("family", explode("set_ids").alias("set_id"))
        .join(components, "set_id", "left")
        .groupBy("family")
        .agg(F.min(component).alias("component"), F.max(component).alias("last"))
        .where(col("component") == col("last"))
    )
    remaining_pairs = deferred_pairs.join(
        filter_pairs(connected_families, "component"), pair_cols, "left_anti"
    )
    return links.unionByName(_links(families, remaining_pairs, percent, within=False))


def _links(
    families: DataFrame, pairs: DataFrame, percent: int, within: bool = True
) -> DataFrame:
    """Compute and materialise the links across the family ``pairs`` and, if ``within`` is set, inside each family.

    Each comparison emits one row per linked member: its ``set_id``, a connected ``root`` and its number of ``links``.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, num_buffered = [], 0
            for row_number, (left, right) in enumerate(
                zip(batch["left"], batch["right"]), start=1
            ):
                right_family = (
                    SetFamily.from_row(right.as_py()) if right.is_valid else None
                )
                buffer.append(
                    _link_families(
                        SetFamily.from_row(left.as_py()), right_family, percent
                    )
                )
                num_buffered += buffer[-1].shape[1]
                if num_buffered >= _LINKS_PER_BATCH or row_number == len(batch):
                    yield pa.record_batch(
                        list(np.hstack(buffer)), names=["set_id", "root", "links"]
                    )
                    buffer, num_buffered = [], 0

    members = families.select("family", "members")
    inter_family = pairs.join(members.toDF("left_id", "left"), "left_id").join(
        members.toDF("right_id", "right"), "right_id"
    )
    intra_family = families.where(lit(within) & (size("set_ids") > 1)).select(
        col("members").alias("left")
    )
    comparisons = inter_family.select("left", "right").unionByName(
        intra_family, allowMissingColumns=True
    )
    return materialize(
        comparisons.mapInArrow(
            verify_candidates, "set_id bigint, root bigint, links bigint"
        )
    )


def _link_families(
    left: SetFamily, right: SetFamily | None, percent: int
) -> np.ndarray:
    """Return stacked set ids, roots and link counts between two families, or within ``left`` if ``right`` is None."""
    other = right or left
    adjacency = (100 + percent) * left.overlaps(other) >= percent * (
        left.sizes[:, None] + other.sizes
    )
    if right is None:
        # Only shared shingles are stored, so a set's overlap with itself may fall below the threshold.
        np.fill_diagonal(adjacency, True)
        links = np.stack(
            [
                left.ids,
                left.ids[find_component_roots(adjacency)[0]],
                adjacency @ left.copies - left.copies,
            ]
        )
    else:
        row_roots, column_roots = find_component_roots(adjacency)
        left_links = [left.ids, left.ids[row_roots], adjacency @ right.copies]
        links = np.hstack(
            [left_links, [right.ids, left.ids[column_roots], left.copies @ adjacency]]
        )
    return links[:, links[2] > 0]
