"""Removal of repeated passages from a corpus, using prefix-partitioned suffix trees.

The suffix tree for the whole corpus is never materialized. As in ERa (Mansour et al., VLDB 2011), prefixes are
extended until the suffixes under each one fit in memory, and each subtree is built independently:

1. Count prefixes and drop suffixes that share no long prefix with another; these are leaves above any deep node.
2. Group the remaining suffixes by prefixes of 1, 4, 16 ... words, using the shortest one that is not skewed.
3. Sort each group into leaf order in Spark, then extract the repeats from the deep internal nodes in each task.
4. Salt any prefix that is still skewed, then regroup the distinct windows of its slices by their full text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    crc32,
    lit,
    pmod,
    posexplode,
    shiftleft,
    substring_index,
    when,
    xxhash64,
)

from mirepoix.llm import exchange
from mirepoix.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    numbers,
    row_indices,
    run_offsets,
    splitmix64,
    whole,
    rebatch_by_group,
)
from mirepoix.llm.frames import (
    doc_id,
    estimate_group_count,
    materialize_releasing,
    text_bytes,
    text_or_empty,
)
from mirepoix.llm.suffix_trees import Anchors, Subtrees, extract_substrings
from mirepoix.llm.words import Words, rebatch_by_text_size, slice_texts_by_bytes
from mirepoix.operators.skew import prepare_lookup_table_with_metrics
from mirepoix.scratch import materialize

# The subtree size limit is lowered, down to the minimum, when one subtree would dominate an average partition.
SUFFIXES_PER_SUBTREE = 5_000
_MIN_SUFFIXES_PER_SUBTREE = 250
_SUBTREES_PER_TASK = 4
_PREFIX_GROWTH = 4
# Input text per prefix-counting bucket, which amounts to about half a million prefixes.
TEXT_BYTES_PER_BUCKET = 40 << 20

# Texts are keyed by id and checksum, because ids may be null or duplicated.
_TEXT = ["owner", "checksum"]
_ANCHOR = [*_TEXT, "ordinal"]
_PACKED_ANCHORS = "bucket int, owner binary, checksum binary, ordinal binary"
_SUFFIXES = "owner bigint, checksum bigint, position bigint, lead bigint, before string, after string"
_SPANS = "owner bigint, checksum bigint, start bigint, end bigint, undecided string"
_CLEANED = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


def remove_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within a text or across texts.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans as word positions (end exclusive) and the
    remaining ``text``, joined by single spaces. Repeats are detected on the original input and all occurrences removed.

    Null texts are treated as empty, and texts shorter than the window keep all their words. Each input row produces
    one output row, even if its id is null or duplicated; duplicate rows count as repeats of each other. Empty input
    returns no rows. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be positive.")
    depth = -(-window // 3)
    texts = docs.select(doc_id(), text_or_empty())
    texts = texts.withColumns(
        {"owner": coalesce("doc_id", xxhash64("text")), "checksum": crc32("text")}
    )
    suffixes, has_salted_groups = _group_by_prefix(
        materialize_releasing(_find_shared_suffixes(texts, window, depth)), depth
    )
    spans = _find_repeated_spans(suffixes, window)
    if has_salted_groups:
        spans = materialize(spans)
        spans = spans.filter(col("undecided").isNull()).unionByName(
            _find_repeated_spans(_windows_to_suffixes(spans), window)
        )
    spans_by_text = spans.groupBy(*_TEXT).agg(
        collect_set(shiftleft("start", 32) + col("end")).alias("spans")
    )
    return (
        texts.join(spans_by_text, _TEXT, "left")
        .drop(*_TEXT)
        .mapInArrow(_remove_spans, _CLEANED)
    )


def _pack_anchors(buckets: np.ndarray, anchors: np.ndarray) -> dict[str, pa.Array]:
    """Delta-encode anchors (owner, checksum and ordinal arrays) into one row per run of equal buckets."""
    offsets = run_offsets(buckets)
    packed = {
        name: exchange.encode_deltas(values, offsets)
        for name, values in zip(_ANCHOR, anchors)
    }
    return {"bucket": pa.array(buckets[offsets[:-1]].astype(np.int32)), **packed}


def _unpack_anchors(table: pa.Table) -> np.ndarray:
    return np.stack([exchange.decode_deltas(table[name]) for name in _ANCHOR])


def _find_unique_anchors(texts: DataFrame, window: int, depth: int) -> DataFrame:
    """Return, for each text, the anchors whose ``depth``-word prefix occurs at no other anchor."""
    num_buckets = estimate_group_count(
        texts.sparkSession, text_bytes(texts), TEXT_BYTES_PER_BUCKET
    )

    def emit_prefix_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            hashes, anchors = [], []
            for rows in slice_texts_by_bytes(batch["text"]):
                chunk_anchors = Anchors.of(Words.of(batch["text"][rows]), window, depth)
                hashes.append(splitmix64(chunk_anchors.hashes))
                anchors.append(
                    [
                        *(
                            numbers(batch[name][rows])[chunk_anchors.texts]
                            for name in _TEXT
                        ),
                        chunk_anchors.ordinals,
                    ]
                )
            keys = exchange.bucket_hashes(np.concatenate(hashes), num_buckets)
            order = np.argsort(keys)
            # Two occurrences are enough to prove that a prefix is shared, so emit at most two per batch.
            selected = np.sort(
                np.concatenate(
                    [order[:2], order[2:][keys[order[2:]] != keys[order[:-2]]]]
                )
            )
            selected = selected[np.argsort(keys[selected] >> 32, kind="stable")]
            _, codes, _ = exchange.split_bucketed_hashes(keys[selected])
            yield pa.record_batch(
                {
                    **_pack_anchors(
                        keys[selected] >> 32, np.hstack(anchors)[:, selected]
                    ),
                    "codes": codes,
                }
            )

    def filter_unique_anchors(table: pa.Table) -> pa.Table:
        _, first_indices, counts = np.unique(
            from_binary(table["codes"], "<u4")[0], return_index=True, return_counts=True
        )
        unique_anchors = _unpack_anchors(table)[:, np.sort(first_indices[counts == 1])]
        owner_buckets = splitmix64(unique_anchors[0].astype(np.uint64)) % np.uint64(
            num_buckets
        )
        order = np.argsort(owner_buckets, kind="stable")
        return pa.table(_pack_anchors(owner_buckets[order], unique_anchors[:, order]))

    def group_by_text(table: pa.Table) -> pa.Table:
        anchors = _unpack_anchors(table)
        owners, checksums, ordinals = anchors[:, np.lexsort(anchors[1::-1])]
        offsets = run_offsets(owners, checksums)
        encoded_ordinals = exchange.encode_varints(ordinals, offsets)
        return pa.table(
            {
                "owner": owners[offsets[:-1]],
                "checksum": checksums[offsets[:-1]],
                "lone": encoded_ordinals,
            }
        )

    prefixes = texts.drop("doc_id").mapInArrow(
        emit_prefix_hashes, f"{_PACKED_ANCHORS}, codes binary"
    )
    packed_anchors = prefixes.groupBy("bucket").applyInArrow(
        filter_unique_anchors, _PACKED_ANCHORS
    )
    return packed_anchors.groupBy("bucket").applyInArrow(
        group_by_text, "owner bigint, checksum bigint, lone binary"
    )


def _find_shared_suffixes(texts: DataFrame, window: int, depth: int) -> DataFrame:
    """Return the suffixes that may lie under a deep node, truncated at the end of their last window."""

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words.of(batch["text"])
            anchors = Anchors.of(words, window, depth)
            ordinals, offsets = exchange.decode_varints(batch["lone"].fill_null(b""))
            is_shared = np.ones(len(anchors.places), bool)
            is_shared[
                np.searchsorted(anchors.texts, row_indices(np.diff(offsets))) + ordinals
            ] = False
            rows, positions, window_starts = (
                anchors.texts[is_shared],
                anchors.places[is_shared],
                anchors.firsts[is_shared],
            )
            joined, word_offsets = words.spaced()
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in _TEXT},
                    "position": positions - words.bounds[rows],
                    "lead": positions - window_starts,
                    "before": extract_substrings(
                        joined, word_offsets[window_starts], word_offsets[positions]
                    ),
                    "after": extract_substrings(
                        joined,
                        word_offsets[positions],
                        word_offsets[anchors.ends[is_shared]],
                    ),
                }
            )

    return (
        texts.drop("doc_id")
        .join(_find_unique_anchors(texts, window, depth), _TEXT, "left")
        .mapInArrow(extract_suffixes, _SUFFIXES)
    )


def _group_by_prefix(suffixes: DataFrame, depth: int) -> tuple[DataFrame, bool]:
    """Assign each suffix a ``group`` by its shortest non-skewed prefix, and report if any was salted (``sliced``)."""
    rows_per_partition = suffixes.count() // int(
        suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    max_group_size = min(
        SUFFIXES_PER_SUBTREE,
        max(_MIN_SUFFIXES_PER_SUBTREE, rows_per_partition // _SUBTREES_PER_TASK),
    )
    lengths = sorted({min(_PREFIX_GROWTH**step, depth) for step in range(depth)})
    prefixes = [xxhash64(substring_index("after", " ", length)) for length in lengths]
    counts = (
        suffixes.select(posexplode(array(*prefixes)).alias("level", "group"))
        .groupBy("group", "level")
        .count()
    )
    skewed_prefixes, has_salted_groups = prepare_lookup_table_with_metrics(
        counts.filter(col("count") > max_group_size),
        count_if(col("level") == len(lengths) - 1) > 0,
    )
    # Every prefix of a skewed prefix is also skewed, so extend a suffix's prefix for as long as it matches the lookup.
    skewed_count = col("count")
    grouped = suffixes.withColumns({"group": lit(0), "count": lit(0)})
    for prefix in prefixes:
        grouped = grouped.withColumn(
            "group", when(skewed_count.isNull(), col("group")).otherwise(prefix)
        )
        grouped = grouped.drop("count").join(
            skewed_prefixes.drop("level"), "group", "left"
        )
    salt = pmod(xxhash64(*_TEXT, "position"), ceil(skewed_count / max_group_size))
    return (
        grouped.withColumns(
            {"group": xxhash64("group", salt), "sliced": skewed_count.isNotNull()}
        ).drop("count"),
        has_salted_groups,
    )


def _windows_to_suffixes(spans: DataFrame) -> DataFrame:
    """Convert undecided windows to suffixes grouped by their full text. Each group gets at most one row per slice."""
    return spans.filter(col("undecided").isNotNull()).select(
        *_TEXT,
        col("start").alias("position"),
        lit(0).cast("bigint").alias("lead"),
        lit("").alias("before"),
        col("undecided").alias("after"),
        xxhash64("undecided").alias("group"),
        lit(False).alias("sliced"),
    )


def _find_repeated_spans(suffixes: DataFrame, window: int) -> DataFrame:
    """Return the repeated spans within each group, plus the windows of salted groups that are still ``undecided``."""

    def build_span_batch(
        table: pa.Table, leaves: np.ndarray, starts, ends, undecided: pa.Array
    ) -> pa.RecordBatch:
        positions = numbers(table["position"])[leaves]
        text_keys = {name: whole(table[name]).take(leaves) for name in _TEXT}
        return pa.record_batch(
            {
                **text_keys,
                "start": positions + starts,
                "end": positions + ends,
                "undecided": undecided,
            }
        )

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, "group"):
            subtrees = Subtrees(table)
            is_salted = numbers(table["sliced"])
            leaves, starts, ends = subtrees.repeats(window)
            yield build_span_batch(
                table, leaves, starts, ends, pa.nulls(len(leaves), pa.string())
            )
            if is_salted.any():
                for leaves, start, window_texts in subtrees.distinct_windows(
                    window, is_salted
                ):
                    yield build_span_batch(
                        table, leaves, start, start + window, window_texts
                    )

    sorted_suffixes = suffixes.repartition("group").sortWithinPartitions(
        "group", "after", *_TEXT, "position"
    )
    return sorted_suffixes.mapInArrow(extract_spans, _SPANS)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = Words.of(batch["text"])
        spans = numbers(batch["spans"].flatten())
        rows = row_indices(numbers(pc.list_value_length(batch["spans"]).fill_null(0)))
        # Pad each text with one extra slot so that removed spans never merge across texts.
        padded_offsets, num_slots = words.bounds + np.arange(len(words.bounds)), len(
            words.starts
        ) + len(words.bounds)
        start_counts, end_counts = (
            np.bincount(padded_offsets[rows] + pos, minlength=num_slots)
            for pos in np.divmod(spans, 1 << 32)
        )
        is_covered = np.cumsum(start_counts - end_counts) > 0
        edges = np.flatnonzero(np.diff(is_covered, prepend=False))
        span_offsets = np.searchsorted(edges[0::2], padded_offsets)
        shift = np.repeat(padded_offsets[:-1], np.diff(span_offsets))
        merged_spans = pa.StructArray.from_arrays(
            [edges[0::2] - shift, edges[1::2] - shift], ["start", "end"]
        )

        keep_mask = ~is_covered[
            np.arange(len(words.starts)) + row_indices(words.counts)
        ]
        (joined, word_offsets), kept_offsets = (
            words.spaced(keep_mask),
            lengths_to_offsets(keep_mask)[words.bounds],
        )
        starts = word_offsets[kept_offsets[:-1]]
        ends = word_offsets[kept_offsets[1:]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(kept_offsets),
                "removed": pa.ListArray.from_arrays(
                    pa.array(span_offsets, pa.int32()), merged_spans
                ),
                "text": extract_substrings(
                    joined, starts, np.maximum(starts, ends - 1)
                ),
            }
        )
