"""Block nested loop join of two tables, without shuffling a copy of the data for each pair of blocks.

A *pack* is a bounded-size block of rows, serialised once as a single row in its own partition. The cartesian product
reads packs in place, so shuffle and disk usage scale with table size rather than with the number of pack pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from mirepoix.scratch import materialize


def to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def from_bytes(content: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def materialize_packs(df: DataFrame, pack_id: Column, num_packs: int) -> DataFrame:
    """Materialise ``df`` as ``num_packs`` packs, adding each row's zero-based ``pack_id`` as the ``pack`` column."""

    def serialize_pack(table: pa.Table) -> pa.Table:
        return pa.table({"pack": table["pack"][:1], "content": [to_bytes(table)]})

    partitioned = df.withColumn("pack", pack_id.cast("int")).repartitionById(
        num_packs, "pack"
    )
    return materialize(
        partitioned.groupBy("pack").applyInArrow(
            serialize_pack, "pack int, content binary"
        )
    )


def reduce_meetings(
    left: DataFrame,
    right: DataFrame,
    reduce_meeting: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    condition: str = "true",
) -> DataFrame:
    """Apply ``reduce_meeting`` to each pair of packs whose ``left_pack`` and ``right_pack`` satisfy ``condition``."""

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for serialized_pair in zip(*batch.columns):
                yield from reduce_meeting(
                    *map(from_bytes, serialized_pair)
                ).to_batches()

    left = left.toDF("left_pack", "left_content")
    right = right.toDF("right_pack", "right_content")
    pack_pairs = left.hint("shuffle_replicate_nl").crossJoin(right).filter(condition)
    return pack_pairs.select("left_content", "right_content").mapInArrow(
        reduce_batches, schema.toNullable()
    )
