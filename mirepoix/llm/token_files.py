"""Read and write a tokenised corpus as ORC files sorted by ``doc_id``.

``tokens`` holds one row per document. ORC stores the token ids as run-length encoded integer streams, in stripes that
can be read in parallel. A row index and a Bloom filter on ``doc_id`` let a lookup skip nearly all of the data.
``shards`` holds one row per file, with the file's offset in the global token stream. It is written last, so a folder
without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from mirepoix.llm.arrays import to_lists
from mirepoix.llm.frames import (
    broadcast_with_code,
    doc_id,
    long_array_literal,
    text_bytes,
    text_or_empty,
)
from mirepoix.llm.tokens import Encoder
from mirepoix.session import estimate_task_count

_DOCUMENTS_SCHEMA = "doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"
_TOKENS_SCHEMA = f"{_DOCUMENTS_SCHEMA}, shard int"
_SHARDS_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, start bigint"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings that control input size per file, split size and data-skipping granularity."""

    text_bytes_per_file: int = 128 << 20
    stripe_bytes: int = 8 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            # Format version 0.12 uses RLE v2, which adds bit packing.
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": "100",
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
    special_as_text: bool = False,
) -> None:
    """Tokenise each text, append ``end_id`` and write the token ids to a new ``folder``.

    Null or empty text encodes to just ``end_id``, and long texts are never split across rows. No rows are dropped: null
    ids sort first, and duplicate ids are ordered by text. Empty input produces a folder that reads as empty. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    encoder = broadcast_with_code(spark, Encoder(tokenizer_path, special_as_text))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            for row_slice, ids, bounds in encoder.value.encode(batch["text"], end_id):
                columns = [
                    batch["doc_id"][row_slice],
                    token_offset + bounds[:-1],
                    np.diff(bounds),
                    to_lists(ids, bounds),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "offset", "n_tokens", "ids"]
                )
                token_offset += len(ids)

    texts_df = docs.select(doc_id(), text_or_empty())
    num_files = estimate_task_count(
        spark, text_bytes(texts_df), layout.text_bytes_per_file
    )
    sorted_df = texts_df.repartitionByRange(num_files, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    encoded_df = sorted_df.mapInArrow(encode_partition, _DOCUMENTS_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )
    encoded_df.write.options(**layout.options()).orc(f"{folder}/tokens")

    shards_df = (
        _read_tokens(spark, folder)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    # There is only one row per file, so an unpartitioned window is cheap.
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards_df.withColumn("start", shard_start).write.orc(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    No shuffle is needed, and filters on ``doc_id`` are pushed down to the ORC statistics and Bloom filters.
    """
    start_by_shard = dict(
        spark.read.schema(_SHARDS_SCHEMA)
        .orc(f"{folder}/shards")
        .select("shard", "start")
        .collect()
    )
    shard_start = long_array_literal(
        [
            start_by_shard.get(shard, 0)
            for shard in range(max(start_by_shard, default=0) + 1)
        ]
    )[col("shard")]
    return _read_tokens(spark, folder).select(
        "doc_id", (shard_start + col("offset")).alias("start"), "n_tokens", "ids"
    )


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens")
