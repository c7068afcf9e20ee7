"""Process streams of lookups and uploads against static tables.

Requests are delivered at least once and may arrive days late, so they are deduplicated by ID without a watermark. Use
Spark's RocksDB state store for long-running jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from mirepoix.functions.ingredients import KeyRule, ingredient_key
from mirepoix.operators import lookups as lookup_ops
from mirepoix.operators.cooccurrence import get_top_partners
from mirepoix.operators.skew import prepare_lookup_table
from mirepoix.operators.uploads import invalid_uploads, get_valid_uploads
from mirepoix.similarity.duplicates import TOP_MATCHES, find_duplicates
from mirepoix.similarity.index import SearchIndex
from mirepoix.sources.store import Store, Transaction
from mirepoix.streaming.sink import AVAILABLE_NOW, Trigger, start_transactional_sink

MATCHES_TABLE = "matches"
INVALID_UPLOADS_TABLE = "invalid_uploads"
ANSWERS_TABLE = "answers"
FAILED_LOOKUPS_TABLE = "failed_lookups"
DEMAND_TABLE = "demand"


def check_uploads(
    uploads_df: DataFrame,
    index: SearchIndex,
    store: Store,
    k: int = TOP_MATCHES,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each upload's most similar recipes to ``matches``. Uploads are not added to the index."""

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(
            MATCHES_TABLE, find_duplicates(get_valid_uploads(batch_df), index, k)
        )
        txn.append(INVALID_UPLOADS_TABLE, invalid_uploads(batch_df))

    return start_transactional_sink(
        lookup_ops.deduplicate_requests(uploads_df),
        store,
        "check_uploads",
        apply_batch,
        trigger,
    )


def answer_lookups(
    lookups_df: DataFrame,
    pairs_df: DataFrame,
    store: Store,
    key_rule: KeyRule = ingredient_key,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each lookup's partners to ``answers``, or its error to ``failed_lookups``.

    Partner rankings for all keys are computed once, before the first micro-batch.
    """
    partner_lists_df = prepare_lookup_table(
        lookup_ops.nest_partners(get_top_partners(pairs_df, lookup_ops.MAX_LIMIT))
    )

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        answers_df, errors_df = lookup_ops.split_answers_and_errors(
            batch_df, partner_lists_df
        )
        txn.append(ANSWERS_TABLE, lookup_ops.flatten_answers(answers_df))
        txn.append(FAILED_LOOKUPS_TABLE, errors_df)

    keyed_df = lookup_ops.add_lookup_keys(
        lookup_ops.deduplicate_requests(lookups_df), key_rule
    )
    return start_transactional_sink(
        keyed_df, store, "answer_lookups", apply_batch, trigger
    )


def track_lookup_demand(
    lookups_df: DataFrame,
    known_keys_df: DataFrame,
    store: Store,
    key_rule: KeyRule = ingredient_key,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count valid lookups per wall-clock hour and key in ``demand``, flagging keys ``paired`` in ``known_keys_df``."""
    answerable_df = prepare_lookup_table(
        known_keys_df.filter("paired").select(
            "ingredient", col("paired").alias("answerable")
        )
    )

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        counts_df = batch_df.groupBy(batch_df.columns).agg(
            count("*").alias("lookup_count")
        )
        counts_df = counts_df.join(answerable_df, "ingredient", "left").fillna(
            {"answerable": False}
        )
        txn.increment(DEMAND_TABLE, counts_df, batch_df.columns, "lookup_count")

    # Avoid date_trunc: it converts through the session time zone, where DST can skip some wall-clock hours.
    ts = col("requested_at")
    hour_start = make_timestamp_ntz(
        year(ts), month(ts), day(ts), hour(ts), lit(0), lit(0)
    )
    valid_df = lookup_ops.get_valid_lookup_keys(
        lookup_ops.deduplicate_requests(lookups_df), key_rule
    )
    hourly_df = valid_df.select(hour_start.alias("hour_start"), "ingredient")
    return start_transactional_sink(
        hourly_df, store, "track_lookup_demand", apply_batch, trigger
    )
