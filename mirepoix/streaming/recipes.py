"""Incrementally maintain recipes, ingredient lines and pair counts from a stream of recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mirepoix.functions.ingredients import KeyRule, ingredient_key
from mirepoix.operators.recipes import (
    get_scraped_records,
    explode_unordered_lines,
    add_normalized_keys,
)
from mirepoix.plans.recipe_store import (
    LINES,
    ingest_new_files,
    increment_pair_counts,
    insert_recipes,
)
from mirepoix.sources.store import Store, Transaction
from mirepoix.streaming.sink import AVAILABLE_NOW, Trigger, start_transactional_sink


def ingest_recipe_files(
    files_df: DataFrame,
    store: Store,
    key_rule: KeyRule = ingredient_key,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Merge a stream of JSON array files into the recipe and line tables.

    Headers and line positions are determined by file name order, not arrival order, so they match a single batch load.
    """

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        insert_recipes(txn, ingest_new_files(txn, batch_df), key_rule)

    return start_transactional_sink(
        files_df, store, "ingest_recipe_files", apply_batch, trigger
    )


def maintain_pair_counts(
    scraped_df: DataFrame,
    store: Store,
    key_rule: KeyRule = ingredient_key,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update the pair counts table from a stream of scraped records.

    The keys seen for each recipe are stored in a table rather than in streaming state, so arbitrarily late records
    with the same ID are still matched against them, and a recipe's keys do not have to fit in a single state row.
    """

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        lines_df = add_normalized_keys(
            explode_unordered_lines(batch_df), key_rule
        ).drop("raw_text")
        increment_pair_counts(
            txn, store.snapshot(txn.version), txn.append(LINES, lines_df), report=False
        )

    records_df = get_scraped_records(scraped_df).select("recipe_id", "ingredients")
    return start_transactional_sink(
        records_df, store, "maintain_pair_counts", apply_batch, trigger
    )
