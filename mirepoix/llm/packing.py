"""Sequence packing: concatenate all documents into one token stream and split it into fixed-length sequences.

No text or token ids are shuffled. The first pass counts the tokens in each partition, and their prefix sums give each
partition's offset in the stream. The second pass splits documents at sequence boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from mirepoix.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    numbers,
    slice_by_weight,
    to_binary,
)
from mirepoix.llm.frames import (
    broadcast_with_code,
    doc_id,
    compute_partition_offsets,
    text_or_empty,
)
from mirepoix.llm.tokens import Encoder
from mirepoix.scratch import materialize

_TOKENS_PER_BATCH = 1 << 20
_ENCODED_SCHEMA = "doc_id bigint, doc_tokens bigint, ids binary"
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece (the part of a document within one sequence).

    Each row has ``doc_id``, the piece's ``start`` in the document, its ``length`` and ``ids``, the document's token
    count ``doc_tokens`` (including ``end_id``), and the piece's ``sequence_id`` and ``offset``. Token ids are serialized
    as little-endian unsigned 32-bit integers. Every sequence except the last is full. Documents are packed in the
    partition order of ``docs``; sort the input for an order that does not depend on the file layout.

    A null or empty text is encoded as just ``end_id``, and long texts span multiple sequences. Rows with null or
    duplicate ids are included. Empty input yields no pieces. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if sequence_length < 1 or end_id < 0:
        raise ValueError("sequence_length must be positive and end_id not negative.")
    encoder = Encoder(tokenizer_path, special_as_text)
    storage_dtype = (
        "<u2" if max(encoder.vocabulary_size - 1, end_id) <= 0xFFFF else "<u4"
    )
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, bounds in broadcast_encoder.value.encode(
                batch["text"], end_id
            ):
                serialized_ids = to_binary(ids.astype(storage_dtype), bounds)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "doc_tokens": np.diff(bounds),
                        "ids": serialized_ids,
                    }
                )

    # The checkpoint pins the partitions and their order, so both passes and any retried task see the same stream.
    encoded = docs.select(doc_id(), text_or_empty()).mapInArrow(encode, _ENCODED_SCHEMA)
    encoded = materialize(encoded.withColumn("partition", spark_partition_id()))
    partition_offsets = compute_partition_offsets(encoded, "partition", "doc_tokens")

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_offset = 0
        for batch in batches:
            for rows in slice_by_weight(
                numbers(batch["doc_tokens"]), _TOKENS_PER_BATCH
            ):
                ids = from_binary(batch["ids"][rows], storage_dtype)[0].astype("<u4")
                yield _split_into_pieces(
                    batch[rows],
                    ids,
                    partition_offsets[batch["partition"][0].as_py()] + local_offset,
                    sequence_length,
                )
                local_offset += len(ids)

    return encoded.mapInArrow(split_partition, _PIECES_SCHEMA)


def _split_into_pieces(
    docs: pa.RecordBatch, ids: np.ndarray, stream_offset: int, sequence_length: int
) -> pa.RecordBatch:
    """Split consecutive documents, starting at ``stream_offset`` in the token stream, at sequence boundaries."""
    doc_lengths = numbers(docs["doc_tokens"])
    doc_bounds = lengths_to_offsets(doc_lengths)
    piece_bounds = np.union1d(
        doc_bounds,
        np.arange(-stream_offset % sequence_length, len(ids), sequence_length),
    )
    doc_indexes = np.searchsorted(doc_bounds, piece_bounds[:-1], "right") - 1
    sequence_ids, offsets = np.divmod(
        stream_offset + piece_bounds[:-1], sequence_length
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indexes),
            "start": piece_bounds[:-1] - doc_bounds[doc_indexes],
            "length": np.diff(piece_bounds),
            "doc_tokens": doc_lengths[doc_indexes],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "ids": to_binary(ids, piece_bounds),
        }
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence, with ``sequence_id``, unpadded ``length``, ``ids`` and piece ``boundaries``.

    A short sequence is right-padded with ``pad_id``, unless its length is a power of two.
    """
    boundary_cols = ["offset", "doc_id", "start", "length", "doc_tokens"]
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct(*boundary_cols, "ids"))).alias("pieces"),
    )
    padded_length = (
        when(bit_count("length") == 1, col("length"))
        .otherwise(sequence_length)
        .cast("int")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        "length",
        rpad(
            concatenated_ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )
