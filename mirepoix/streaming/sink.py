"""Commit micro-batches to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mirepoix.scratch import materialize
from mirepoix.sources.store import Store, Transaction

Trigger = Mapping[str, object]
"""Arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "1 minute"}``."""

AVAILABLE_NOW: Trigger = {"availableNow": True}


def start_transactional_sink(
    stream_df: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that applies each micro-batch of ``stream_df`` to the store in one transaction.

    The batch ID is committed with the tables, which makes writes idempotent: if the job stops after the commit but
    before Spark checkpoints the batch, the replay is detected and skipped. The checkpoint is kept under the store
    root so the two stay together.
    """
    last_batch_key = f"last_batch.{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Fully evaluate every batch, even a replayed one, because that is what updates the streaming state.
        # The rest is regular batch processing, which runs in the store's session rather than the stream's.
        batch_df = materialize(batch_df, store.spark)
        with store.transaction() as txn:
            if batch_id > txn.properties.get(last_batch_key, -1):
                apply_batch(txn, batch_df)
                txn.properties[last_batch_key] = batch_id

    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
