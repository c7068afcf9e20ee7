"""Mix sources to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated and split into numbered blocks. A schedule assigns a block to each slot of each
output shard, and is joined to the documents on the block number. Only sizes and offsets are shuffled until the text
itself is requested, and a large source does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from mirepoix.llm.arrays import lengths_to_offsets
from mirepoix.llm.frames import (
    doc_id,
    null_safe_join,
    long_array_literal,
    compute_partition_offsets,
    row_fingerprint,
    text_or_empty,
    unique_column_name,
)
from mirepoix.llm.mixing_schedule import (
    SLOTS_SCHEMA,
    MixingSchedule,
    allocate_capped_targets,
)
from mirepoix.llm.words import WORD_PATTERN
from mirepoix.operators.ranking import collect_ordered_list
from mirepoix.scratch import materialize

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _document_fingerprint() -> Column:
    return row_fingerprint(doc_id(), _source_column(), xxhash64(text_or_empty()))


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing ``docs``: each document's offset in its source (``placed``) and the output ``slots``."""

    docs: DataFrame
    placed: DataFrame
    slots: DataFrame
    block_length: int

    def pieces(self) -> DataFrame:
        """Return the document spans (``start``, ``length``) with their ``shard``, ``slot`` and ``offset`` in the slot."""
        doc_start = col("position")
        doc_end = col("position") + col("size")
        first_block, last_block = (
            call_function("div", position, lit(self.block_length))
            for position in (doc_start, doc_end - 1)
        )
        doc_blocks = self.placed.filter(col("size") > 0).withColumn(
            "block", explode(sequence(first_block, last_block))
        )
        block_start = col("block") * self.block_length
        piece_start = greatest(doc_start, block_start)
        pieces = doc_blocks.join(self.slots, ["source_number", "block"]).select(
            "shard",
            "slot",
            (piece_start - block_start).alias("offset"),
            "source",
            "epoch",
            "doc_id",
            (piece_start - doc_start).alias("start"),
            (least(doc_end, block_start + col("block_tokens")) - piece_start).alias(
                "length"
            ),
            "size",
            "row",
            "identity",
        )
        return pieces.filter(col("length") > 0)

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and the words ``taken``, counting repeats."""
        sampled_counts = (
            self.pieces().groupBy("row").agg(F.sum("length").alias("taken"))
        )
        doc_usage = self.placed.join(sampled_counts, "row", "left").fillna({"taken": 0})
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the mix as blocks: the ``source`` and ``words`` for each ``shard`` and ``slot``."""
        piece_list = collect_list(
            struct("shard", "slot", "offset", "start", "length")
        ).alias("pieces")
        texts = self.docs.select(
            _document_fingerprint().alias("identity"), _source_column(), text_or_empty()
        ).dropDuplicates(["identity"])
        sampled_docs = texts.join(
            self.pieces().groupBy("identity").agg(piece_list), "identity"
        )
        sliced_docs = sampled_docs.withColumn(
            "words", _cut(col("text"), WORD_PATTERN, col("pieces"))
        )
        pieces = sliced_docs.select("source", inline(arrays_zip("pieces", "words")))
        words = flatten(collect_ordered_list("offset", "words")).alias("words")
        return (
            pieces.select("source", "pieces.*", "words")
            .groupBy("shard", "slot", "source")
            .agg(words)
        )

    def documents(self) -> DataFrame:
        """Return the mix as rows of ``docs``, one per contiguous span sampled from a document in an epoch.

        For a partially sampled document, ``text`` is trimmed to the span. Each partition is sorted in mix order, so
        sources are interleaved and repeats of a document are not packed next to each other.
        """
        fingerprint_col, pieces_col, order_col = (
            unique_column_name(self.docs, name)
            for name in ("identity", "pieces", "place")
        )
        partial_spans = when(F.sum("length") < F.max("size"), _merge_adjacent_pieces())
        first_position = F.min(struct("shard", "slot", "offset"))
        occurrences = (
            self.pieces()
            .groupBy("identity", "row", "epoch")
            .agg(partial_spans, first_position)
            .drop("row", "epoch")
        )
        unique_docs = self.docs.withColumn(
            fingerprint_col, _document_fingerprint()
        ).dropDuplicates([fingerprint_col])
        span_words = _cut(
            text_or_empty(), rf"{WORD_PATTERN}[\x20\x09-\x0D]*", col(pieces_col)
        )
        span_texts = transform(span_words, lambda words: array_join(words, ""))
        text = explode(
            when(col(pieces_col).isNull(), array("text")).otherwise(span_texts)
        )
        mixed = unique_docs.join(
            occurrences.toDF(fingerprint_col, pieces_col, order_col), fingerprint_col
        ).withColumn("text", text)
        return (
            mixed.drop(fingerprint_col, pieces_col)
            .sortWithinPartitions(order_col)
            .drop(order_col)
        )


def _merge_adjacent_pieces() -> Column:
    """Return an aggregate expression that merges adjacent pieces into contiguous spans."""
    starts = collect_list("start")
    ends = collect_list(col("start") + col("length"))
    span_starts = sort_array(array_except(starts, ends))
    span_ends = sort_array(array_except(ends, starts))
    return zip_with(
        span_starts,
        span_ends,
        lambda start, end: struct(start.alias("start"), (end - start).alias("length")),
    )


def _cut(text: Column, word_pattern: str, pieces: Column) -> Column:
    """Extract the words of each piece. The outer lambda makes Spark tokenize the text once, not once per piece."""

    def slice_words(words: Column) -> Column:
        return transform(
            pieces, lambda piece: F.slice(words, piece["start"] + 1, piece["length"])
        )

    return transform(
        array(regexp_extract_all(text, lit(word_pattern), 0)), slice_words
    )[0]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    block_length: int = 2048,
    blocks_per_shard: int = 1024,
    seed: int = 0,
    max_sources: int = 100_000,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, sampling no word more than ``max_repeats`` times.

    ``weights`` is either a mapping from source to weight (default 0) or a function that receives all sources in code
    point order, nulls last. Each source contributes its target, rounded to a whole word. The plan depends only on the
    rows and the seed. The source list is sent to every task, so more than ``max_sources`` sources raise an error.

    A null ``source`` is treated as a separate source. Null or empty texts have size 0 and are never sampled, and long
    texts span multiple blocks. Rows with null or duplicate ids are included; rows with the same id, source and text are
    interchangeable. Empty input yields an empty mix. Other columns are preserved only by :meth:`MixPlan.documents`.
    """
    spark = docs.sparkSession
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = materialize(
        docs.select(
            doc_id(),
            _source_column(),
            word_count.alias("size"),
            _document_fingerprint().alias("identity"),
        )
    )
    source_order = col("source").asc_nulls_last()
    source_sizes = dict(
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(source_order)
        .take(max_sources + 1)
    )
    if len(source_sizes) > max_sources:
        raise ValueError(f"source has more than {max_sources} values.")
    source_weights = (
        weights(list(source_sizes))
        if callable(weights)
        else [weights.get(source, 0) for source in source_sizes]
    )
    if len(source_weights) != len(source_sizes) or min(source_weights, default=0) < 0:
        raise ValueError("Every source needs a weight that is not negative.")
    targets = np.array(
        allocate_capped_targets(
            list(source_sizes.values()),
            source_weights,
            share * sum(source_sizes.values()),
            max_repeats,
        )
    )
    totals = np.array(list(source_sizes.values()), np.int64)
    source_stats = {
        "source": pa.array(source_sizes.keys(), pa.string()),
        "source_number": np.arange(len(source_sizes)),
        "source_start": lengths_to_offsets(totals)[:-1],
        "source_size": totals,
        "target": targets,
    }

    # Range partitioning on (source, identity) randomizes document order per source and splits large sources across tasks.
    ordered = doc_sizes.repartitionByRange(
        source_order, "identity"
    ).sortWithinPartitions(source_order, "identity")
    ordered = materialize(
        ordered.withColumns(
            {"part": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    local_offset = F.sum("size").over(Window.partitionBy("part").orderBy("row")) - col(
        "size"
    )
    position = (
        long_array_literal(compute_partition_offsets(ordered, "part", "size"))[
            col("part")
        ]
        + local_offset
        - col("source_start")
    )
    enriched = null_safe_join(
        ordered, broadcast(spark.createDataFrame(pa.table(source_stats))), ["source"]
    )

    schedule = MixingSchedule(
        totals, np.rint(targets).astype(np.int64), block_length, blocks_per_shard, seed
    )
    return MixPlan(
        docs,
        materialize(enriched.withColumn("position", position)),
        _generate_slots(spark, schedule),
        block_length,
    )


def _generate_slots(spark: SparkSession, schedule: MixingSchedule) -> DataFrame:
    def expand_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for section in batch["id"].to_pylist():
                yield from schedule.section_slots(section)

    # Hint a sort-merge join: Spark would estimate the slots' size from the few input sections and broadcast them.
    return (
        spark.range(schedule.sections, numPartitions=schedule.sections)
        .mapInArrow(expand_sections, SLOTS_SCHEMA)
        .hint("merge")
    )
