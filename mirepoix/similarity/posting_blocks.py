"""Block-max posting lists: each list is split into blocks that record their maximum weight.

Documents are hash-partitioned into bounded-size *shards* and numbered within each shard in tie-breaker order. A *block*
is one term's posting list within one shard: the sorted ``slots`` (shard-local document numbers) with their
``term_counts`` and L2-normalised ``weights``. Each posting is therefore stored once, block size does not grow with the
corpus, and no document has to fit in a single row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, row_number, shiftleft
from pyspark.sql.types import StructType

from mirepoix.functions.text import normalize_case, empty_if_null, tokenize_normalized
from mirepoix.operators.skew import (
    FrequencyTable,
    hash_bucket,
    prepare_lookup_table,
    repartition_by_row_count,
)
from mirepoix.scratch import materialize
from mirepoix.similarity.tfidf import IdfModel, compute_vector_stats

POSTINGS_PER_SHARD = 2_000_000
# A document number stores the slot in this many low bits and the shard in the high bits.
SLOT_BITS = 32
# Estimate used to size shards before postings are counted. A posting takes at least a quarter of this many bytes.
_TEXT_BYTES_PER_POSTING = 8
_LISTS = "slots array<int>, term_counts array<bigint>"


def _shard_count(posting_count: int) -> int:
    return max(1, math.ceil(posting_count / POSTINGS_PER_SHARD))


def _number_documents(
    documents: DataFrame, stats: DataFrame, posting_count: int
) -> DataFrame:
    """Join documents with their ``stats``, assign each a ``number`` and materialise the result."""
    with_stats = repartition_by_row_count(
        documents.select("id", "tie"), posting_count, "id"
    ).join(stats, "id", "left")
    shard = hash_bucket("id", _shard_count(posting_count)).cast("bigint")
    sharded = repartition_by_row_count(
        with_stats.withColumn("shard", shard), posting_count, "shard"
    )
    slot = row_number().over(Window.partitionBy("shard").orderBy("tie", "id")) - 1
    return prepare_lookup_table(
        sharded.withColumn("number", shiftleft("shard", SLOT_BITS) + slot).drop("shard")
    )


def _group_by_shard(rows: DataFrame, num_shards: int) -> GroupedData:
    """Group rows with one shard per task. Hash partitioning would give some tasks several shards and others none."""
    return rows.repartitionById(num_shards, "shard").groupBy("shard")


def _invert_term_counts(rows: pa.Table) -> pa.Table:
    """Build one shard's unweighted blocks from a union of term bags and ``id``-to-``number`` mapping rows."""
    number_lookup = rows.select(["id", "number"]).filter(rows["number"].is_valid())
    doc_numbers = (
        number_lookup["number"]
        .take(pc.index_in(rows["id"], number_lookup["id"]))
        .to_numpy()
    )
    slots = (doc_numbers % (1 << SLOT_BITS)).repeat(
        pc.list_value_length(rows["terms"]).to_numpy()
    )
    terms = pc.list_flatten(rows["terms"]).combine_chunks().dictionary_encode()
    term_ids = terms.indices.to_numpy().astype(np.int64)
    order = np.argsort((term_ids << SLOT_BITS) + slots)
    offsets = np.concatenate([[0], np.bincount(term_ids).cumsum()]).astype(np.int32)
    counts = pc.list_flatten(rows["term_counts"]).to_numpy()
    list_columns = (
        pa.ListArray.from_arrays(offsets, values[order])
        for values in (slots.astype(np.int32), counts)
    )
    shard = pa.repeat(rows["shard"][0], len(terms.dictionary))
    return pa.table(
        [terms.dictionary, shard, *list_columns],
        names=["term", "shard", "slots", "term_counts"],
    )


def _invert_texts(rows: pa.Table) -> pa.Table:
    """Return one shard's unweighted blocks followed by its numbered documents (the input rows with null ``text``)."""
    documents = rows.select(["id", "tie"]).filter(rows["text"].is_null())
    texts = rows.filter(rows["text"].is_valid())
    documents = documents.sort_by(
        [("tie", "ascending"), ("id", "ascending")], null_placement="at_start"
    )
    terms, tokens_per_text = tokenize_normalized(texts["text"].combine_chunks())
    terms = terms.dictionary_encode()
    text_slots = pc.index_in(texts["id"], documents["id"]).to_numpy()
    keys = (terms.indices.to_numpy().astype(np.int64) << SLOT_BITS) + text_slots.repeat(
        tokens_per_text
    )
    keys, counts = np.unique(keys, return_counts=True)
    offsets = keys.searchsorted(
        np.arange(len(terms.dictionary) + 1) << SLOT_BITS
    ).astype(np.int32)
    slots = (keys & ((1 << SLOT_BITS) - 1)).astype(np.int32)
    list_columns = (
        pa.ListArray.from_arrays(offsets, values) for values in (slots, counts)
    )
    shard = rows["shard"][0]
    columns = terms.dictionary, pa.repeat(shard, len(terms.dictionary)), *list_columns
    blocks = pa.table(list(columns), names=["term", "shard", "slots", "term_counts"])
    token_counts = np.bincount(text_slots, tokens_per_text, len(documents)).astype(
        np.int64
    )
    documents = documents.append_column(
        "token_count", pa.array(token_counts, mask=token_counts == 0)
    )
    documents = documents.append_column(
        "number", pa.array((shard.as_py() << SLOT_BITS) + np.arange(len(documents)))
    )
    return pa.concat_tables([blocks, documents], promote_options="default")


def _normalize_shard_weights(blocks: pa.Table) -> pa.Table:
    """Replace ``idf`` with L2-normalised ``weights`` and ``max_weight``. Requires all blocks of one shard."""
    # Fix the floating-point summation order so that reruns produce identical weights.
    blocks = blocks.sort_by("term")
    slots, counts = (
        pc.list_flatten(blocks[name]).to_numpy() for name in ("slots", "term_counts")
    )
    lengths = pc.list_value_length(blocks["slots"]).to_numpy()
    offsets = np.concatenate([[0], lengths.cumsum()]).astype(np.int32)
    weights = counts * blocks["idf"].to_numpy().repeat(lengths)
    weights /= np.sqrt(np.bincount(slots, weights**2))[slots]
    weighted = blocks.drop_columns("idf").append_column(
        "weights", pa.ListArray.from_arrays(offsets, weights)
    )
    return weighted.add_column(
        3, "max_weight", pa.array(np.maximum.reduceat(weights, offsets[:-1]))
    )


def _build_weighted_blocks(
    unweighted_blocks: DataFrame, model: IdfModel, num_shards: int
) -> DataFrame:
    with_idf = unweighted_blocks.join(model.frequencies.table, "term").withColumn(
        "idf", model.idf
    )
    return _group_by_shard(
        with_idf.select("term", "shard", "df", "slots", "term_counts", "idf"),
        num_shards,
    ).applyInArrow(
        _normalize_shard_weights,
        f"term string, shard int, df bigint, max_weight double, {_LISTS}, weights array<double>",
    )


@dataclass(frozen=True)
class PostingBlocks:
    """Posting ``blocks`` split across ``shards``, with ``documents`` (``id``, ``tie``, ``number``, ``token_count``)."""

    blocks: DataFrame
    documents: DataFrame
    shards: int

    @classmethod
    def of(
        cls, postings: DataFrame, documents: DataFrame, posting_count: int
    ) -> PostingBlocks:
        """Build blocks from weighted postings. Documents are numbered eagerly; the caller materialises the blocks."""
        numbered_docs = _number_documents(
            documents, compute_vector_stats(postings).drop("size"), posting_count
        )
        sharded = (
            repartition_by_row_count(postings, posting_count, "id")
            .join(numbered_docs, "id")
            .selectExpr(
                "term",
                "df",
                f"int(number >> {SLOT_BITS}) AS shard",
                f"struct(int(number % {1 << SLOT_BITS}) AS slot, term_count, weight / norm AS weight) AS posting",
            )
        )
        grouped = repartition_by_row_count(
            sharded, posting_count, "term", "shard"
        ).groupBy("term", "shard", "df")
        posting_lists = grouped.agg(expr("sort_array(collect_list(posting)) AS listed"))
        list_exprs = (
            f"listed.{name} AS {name}s" for name in ("slot", "term_count", "weight")
        )
        blocks = posting_lists.selectExpr(
            "term", "shard", "df", "array_max(listed.weight) AS max_weight", *list_exprs
        )
        return cls(blocks, numbered_docs.drop("norm"), _shard_count(posting_count))

    @classmethod
    def of_bags(
        cls, bags: DataFrame, model: IdfModel, documents: DataFrame, posting_count: int
    ) -> PostingBlocks:
        """Like :meth:`of`, from one term bag per document. Shuffles whole bags and blocks, not individual postings."""
        token_counts = bags.selectExpr(
            "id",
            "nullif(aggregate(term_counts, 0L, (sum, n) -> sum + n), 0) AS token_count",
        )
        numbered_docs = _number_documents(documents, token_counts, posting_count)
        num_shards = _shard_count(posting_count)
        # Use empty arrays instead of nulls: Spark takes quadratic time to convert a long run of nulls to Arrow.
        number_lookup = numbered_docs.select("id", "number").withColumns(
            dict.fromkeys(("terms", "term_counts"), array())
        )
        combined = bags.filter("id IS NOT NULL").unionByName(
            number_lookup, allowMissingColumns=True
        )
        unweighted_blocks = _group_by_shard(
            combined.withColumn("shard", hash_bucket("id", num_shards)), num_shards
        ).applyInArrow(_invert_term_counts, f"term string, shard int, {_LISTS}")
        return cls(
            _build_weighted_blocks(unweighted_blocks, model, num_shards),
            numbered_docs,
            num_shards,
        )

    @classmethod
    def of_texts(
        cls, texts: DataFrame, documents: DataFrame, size: int, text_bytes: int
    ) -> tuple[PostingBlocks, IdfModel]:
        """Build blocks and their IDF model from the ``texts`` of ``size`` documents.

        Ids must not be null and no document may be oversized. One task per shard tokenises, numbers and inverts its
        documents, and document frequencies are summed from the block lengths.
        """
        num_shards = _shard_count(max(text_bytes // _TEXT_BYTES_PER_POSTING, size))
        normalized_texts = texts.select(
            "id", empty_if_null(normalize_case(col("text"))).alias("text")
        )
        combined = documents.select("id", "tie").unionByName(
            normalized_texts, allowMissingColumns=True
        )
        document_schema = documents.selectExpr(
            "id", "tie", "0L AS token_count", "0L AS number"
        ).schema.toNullable()
        schema = StructType(
            [*StructType.fromDDL(f"term string, shard int, {_LISTS}"), *document_schema]
        )
        by_shard = _group_by_shard(
            combined.withColumn("shard", hash_bucket("id", num_shards)), num_shards
        )
        rows = materialize(by_shard.applyInArrow(_invert_texts, schema))
        unweighted_blocks = rows.filter("term IS NOT NULL")
        model = IdfModel(
            FrequencyTable.of(
                unweighted_blocks.groupBy("term").agg(
                    F.sum(F.size("slots")).alias("df")
                )
            ),
            size,
        )
        return (
            cls(
                _build_weighted_blocks(unweighted_blocks, model, num_shards),
                rows.filter("term IS NULL").select(document_schema.names),
                num_shards,
            ),
            model,
        )

    def postings(self) -> DataFrame:
        """Return a row per ``term`` and ``id`` with ``df``, ``term_count``, normalised ``weight`` and ``token_count``."""
        postings = self.blocks.selectExpr(
            "term", "df", "shard", "inline(arrays_zip(slots, term_counts, weights))"
        )
        number_expr = f"(bigint(shard) << {SLOT_BITS}) + slots AS number"
        postings = postings.selectExpr(
            "term", "df", number_expr, "term_counts AS term_count", "weights AS weight"
        )
        postings = repartition_by_row_count(
            postings, self.shards * POSTINGS_PER_SHARD, "number"
        )
        return postings.join(self.documents.drop("tie"), "number").drop("number")

    def posting_counts(self) -> DataFrame:
        """Return the ``posting_count`` for each ``id`` with postings. Shuffles whole blocks, not individual postings."""
        partitioned = self.blocks.select("shard", "slots").repartitionById(
            self.shards, "shard"
        )
        slot_counts = (
            partitioned.select("shard", explode("slots").alias("slot"))
            .groupBy("shard", "slot")
            .count()
        )
        doc_counts = slot_counts.selectExpr(
            f"(bigint(shard) << {SLOT_BITS}) + slot AS number", "count AS posting_count"
        )
        return doc_counts.join(self.documents, "number").select("id", "posting_count")

    def blocks_for(self, requested: DataFrame) -> DataFrame:
        """Return a superset of the blocks for each requested ``term``, by ``shard`` or by ``needed`` maximum weight."""
        return self.blocks

    def blocks_for_waves(self, requested: DataFrame) -> DataFrame:
        """Like :meth:`blocks_for`, for searches that process a few shards at a time."""
        return self.blocks_for(requested)

    def documents_for(self, requested: DataFrame) -> DataFrame:
        """Return a superset of the documents whose ``number`` appears in ``requested``."""
        return self.documents
