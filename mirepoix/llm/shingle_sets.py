"""Shingle sets for the distinct texts of a corpus, each ordered by ascending document frequency.

Texts are hash-partitioned into groups of bounded size (the ``home`` column). Each group sends its local shingle counts
to the shingles' buckets, which return only the totals greater than one. A common shingle is therefore shuffled once per
group rather than once per text, and the many shingles unique to one text cost four bytes each and are then dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, sha2, unhex

from mirepoix.llm import exchange
from mirepoix.llm.arrays import (
    lengths_to_offsets,
    find,
    from_binary,
    numbers,
    slice_by_weight,
    concat_ranges,
    release_memory,
    row_indices,
    run_offsets,
    to_binary,
)
from mirepoix.llm.frames import (
    doc_id,
    estimate_group_count,
    materialize_releasing,
    text_bytes,
    text_or_empty,
)
from mirepoix.llm.words import PORTION_BYTES, Words, hash_ngrams, slice_texts_by_bytes
from mirepoix.operators.skew import hash_bucket

TEXT_BYTES_PER_HOME = 8 << 20
# Beyond this many tasks per core, each task processes several groups in sequence, up to _HOMES_PER_TASK.
TASKS_PER_CORE = 32
_HOMES_PER_TASK = 128

_COUNTS = "bucket int, home int, codes binary, counts binary"
_SETS = "digest binary, copies bigint, first_id bigint, size bigint, likeness bigint, shared binary"


def text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than the shingle length still yields a single shingle.
    padded_offsets = words.bounds + (length - 1) * np.arange(len(words.bounds))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    hashes = hash_ngrams(padded, length)[concat_ranges(padded_offsets[:-1], counts)]
    bounds = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    distinct_offsets = run_offsets(row_indices(counts), hashes)
    return hashes[distinct_offsets[:-1]], np.searchsorted(distinct_offsets, bounds)


def build_ordered_shingle_sets(
    docs: DataFrame, length: int, threshold_percent: int
) -> DataFrame:
    """Return one row per distinct text, with ``set_id``, ``digest``, ``copies``, ``first_id`` and the set's ``size``.

    Sets that share at least ``threshold_percent`` of their shingles with the rest of the corpus also get those
    ``shared`` shingles, rarest first, and a ``likeness`` signature that their near-duplicates very likely have too.
    """
    texts = docs.select(doc_id(), text_or_empty())
    num_groups = estimate_group_count(
        docs.sparkSession, text_bytes(texts), TEXT_BYTES_PER_HOME
    )
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_groups, TASKS_PER_CORE * num_cores), num_groups // _HOMES_PER_TASK
    )
    # Both uses of this DataFrame are in the same plan, so Spark shuffles the texts once and reuses the exchange.
    distinct_texts = (
        texts.select("*", text_digest())
        .mapInArrow(
            _merge_exact_duplicates, "text string, copies bigint, first_id bigint"
        )
        .withColumn("home", hash_bucket("text", num_groups))
        .repartitionById(num_partitions, "home")
        .groupBy("home", "text")
        .agg(F.sum("copies").alias("copies"), F.min("first_id").alias("first_id"))
    )

    def count_shingles(group: pa.Table) -> pa.Table:
        hashes = [
            hash_shingles(group["text"][rows], length)[0]
            for rows in slice_texts_by_bytes(group["text"])
        ]
        keys, counts = np.unique(
            exchange.bucket_hashes(np.concatenate(hashes), num_groups),
            return_counts=True,
        )
        buckets, codes, bounds = exchange.split_bucketed_hashes(keys)
        group_ids = pa.repeat(group["home"][0], len(buckets))
        encoded_counts = exchange.encode_varints(counts, bounds)
        return pa.table(
            {
                "bucket": buckets,
                "home": group_ids,
                "codes": codes,
                "counts": encoded_counts,
            }
        )

    def build_sets(group: pa.Table, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("bucket")
        codes, bounds = from_binary(totals["codes"], "<u4")
        keys = (
            np.repeat(
                numbers(totals["bucket"]).astype(np.uint64) << 32, np.diff(bounds)
            )
            | codes
        )
        frequencies = exchange.decode_varints(totals["counts"])[0]
        tables = []
        for rows in slice_texts_by_bytes(group["text"]):
            hashes, bounds = hash_shingles(group["text"][rows], length)
            positions, is_shared = find(
                keys, exchange.bucket_hashes(hashes, num_groups)
            )
            sizes = np.diff(bounds)
            is_shared &= np.repeat(
                100 * np.diff(lengths_to_offsets(is_shared)[bounds])
                >= threshold_percent * sizes,
                sizes,
            )
            shingle_columns = _sort_by_frequency(
                hashes[is_shared],
                frequencies[positions[is_shared]],
                lengths_to_offsets(is_shared)[bounds],
            )
            metadata_columns = {
                name: group[name][rows] for name in ("digest", "copies", "first_id")
            }
            tables.append(
                pa.table({**metadata_columns, "size": sizes, **shingle_columns})
            )
        release_memory()
        return pa.concat_tables(tables)

    counts = (
        distinct_texts.groupBy("home")
        .applyInArrow(count_shingles, _COUNTS)
        .repartitionById(num_partitions, "bucket")
    )
    totals = (
        counts.groupBy("bucket")
        .applyInArrow(_sum_shared_shingle_counts, _COUNTS)
        .repartitionById(num_partitions, "home")
    )
    sets = (
        distinct_texts.select("*", text_digest())
        .groupBy("home")
        .cogroup(totals.groupBy("home"))
        .applyInArrow(build_sets, _SETS)
    )
    return materialize_releasing(
        sets.withColumn("set_id", monotonically_increasing_id())
    )


def _merge_exact_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within each batch before the shuffle, so that heavily duplicated texts do not cause skew."""
    for batch in batches:
        indexed = pa.table(
            {
                "digest": batch["digest"],
                "doc_id": batch["doc_id"],
                "row": np.arange(len(batch)),
            }
        )
        merged = indexed.group_by("digest", use_threads=False).aggregate(
            [("row", "min"), ("row", "count"), ("doc_id", "min")]
        )
        first_rows = numbers(merged["row_min"])
        for rows in slice_by_weight(
            numbers(pc.binary_length(batch["text"]))[first_rows], PORTION_BYTES
        ):
            columns = [
                batch["text"].take(first_rows[rows]),
                merged["row_count"][rows],
                merged["doc_id_min"][rows],
            ]
            yield from pa.table(columns, ["text", "copies", "first_id"]).to_batches()


def _sum_shared_shingle_counts(counts: pa.Table) -> pa.Table:
    """Return, for each group, the corpus-wide counts of its shingles that occur in more than one text."""
    codes, bounds = from_binary(counts["codes"], "<u4")
    sort_keys = np.sort(
        codes.astype(np.uint64) << 32 | np.arange(len(codes), dtype=np.uint64)
    )
    order = sort_keys.astype(np.uint32)
    runs = run_offsets(sort_keys >> 32)
    totals = exchange.decode_varints(counts["counts"])[0]
    totals[order] = np.repeat(np.add.reduceat(totals[order], runs[:-1]), np.diff(runs))
    is_shared = totals > 1
    bounds = lengths_to_offsets(is_shared)[bounds]
    encoded_columns = to_binary(codes[is_shared], bounds), exchange.encode_varints(
        totals[is_shared], bounds
    )
    return pa.table(
        [counts["bucket"], counts["home"], *encoded_columns], counts.column_names
    ).filter(np.diff(bounds) > 0)


def _sort_by_frequency(
    hashes: np.ndarray, frequencies: np.ndarray, bounds: np.ndarray
) -> dict[str, pa.Array]:
    """Sort each set by frequency, then hash, and compute ``likeness`` as its minimum hash of near-median frequency.

    Using near-median shingles excludes a text's own edits, which are rarer, and boilerplate, which is more common.
    """
    sizes = np.diff(bounds)
    set_indices = row_indices(sizes)
    order = np.argsort(set_indices << 40 | frequencies, kind="stable")
    hashes = hashes[order]
    frequencies = frequencies[order]
    medians = frequencies[(bounds[:-1] + sizes // 2)[set_indices]]
    is_near_median = (2 * frequencies >= medians) & (frequencies <= 2 * medians)
    signatures = np.full(len(sizes), np.iinfo(np.int64).max)
    np.minimum.at(
        signatures, set_indices[is_near_median], hashes[is_near_median].view(np.int64)
    )
    return {
        "likeness": pa.array(signatures, mask=sizes == 0),
        "shared": to_binary(hashes, bounds),
    }
