"""Schema and data migrations for legacy stores. Each migration is idempotent and runs as a single commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from mirepoix.functions.ingredients import KeyRule, ingredient_key
from mirepoix.operators import merge
from mirepoix.operators.cooccurrence import PAIR_KEY, count_pairs
from mirepoix.operators.recipes import (
    build_recipe_headers,
    get_distinct_recipe_keys,
    explode_recipe_lines,
    get_scraped_records,
    add_normalized_keys,
)
from mirepoix.plans.recipe_store import LINES, PAIRS, RECIPES
from mirepoix.sources.files import exists
from mirepoix.sources.recipe_json import SCRAPED_SCHEMA
from mirepoix.sources.store import Snapshot, Store, Transaction
from mirepoix.sources.tables import table_path

LEGACY_PAIRS = "ingredient_match"
# Maps current table names to their names in a legacy store exported as one Parquet dataset per table.
LEGACY_TABLE_NAMES = {
    RECIPES: "recipes",
    LINES: "recipe_ingredients",
    PAIRS: "ingredient_cooccurrence",
    LEGACY_PAIRS: LEGACY_PAIRS,
}


def _backfill_line_keys(txn: Transaction) -> DataFrame:
    lines = txn.read(LINES)
    migrated = merge.backfill_keys(lines)
    return lines if migrated.columns == lines.columns else txn.replace(LINES, migrated)


def _add_legacy_pairs(txn: Transaction) -> DataFrame:
    missing_pairs = merge.clean_legacy_pairs(txn.read(LEGACY_PAIRS)).join(
        txn.read(PAIRS), PAIR_KEY, "left_anti"
    )
    return txn.append(PAIRS, missing_pairs)


def migrate_store(spark: SparkSession, root: str) -> Snapshot:
    """Migrate the store at ``root`` to the current schema, whichever tables and columns it has, and return a snapshot.

    Tables found in ``root`` as ``<legacy name>.parquet`` are registered without modifying their files. Missing tables
    are created empty, the line key column is backfilled, and missing legacy pairs are inserted. Existing keys and
    pairs are unchanged.
    """
    empty_records = get_scraped_records(
        spark.createDataFrame([], SCRAPED_SCHEMA).filter(lit(False))
    )
    empty_tables = {
        RECIPES: build_recipe_headers(empty_records),
        LINES: merge.backfill_keys(explode_recipe_lines(empty_records, "load_order")),
        PAIRS: empty_records.select("title", "name", "load_order.position").toDF(
            *PAIR_KEY, "pair_count"
        ),
    }
    with Store(spark, root).transaction() as txn:
        for name, legacy_name in LEGACY_TABLE_NAMES.items():
            if name not in txn and exists(spark, table_path(root, legacy_name)):
                txn.adopt(name, table_path(root, legacy_name))
            elif name not in txn and name in empty_tables:
                txn.replace(name, empty_tables[name])
        lines, headers = _backfill_line_keys(txn), txn.read(RECIPES)
        if "id" in headers.columns:
            line_counts = lines.groupBy("recipe_id").agg(count("*").alias("line_count"))
            headers = headers.withColumnRenamed("id", "recipe_id").join(
                line_counts, "recipe_id", "left"
            )
            headers = headers.fillna({"line_count": 0}).withColumn("copies", lit(1))
            txn.replace(
                RECIPES,
                empty_tables[RECIPES].unionByName(headers, allowMissingColumns=True),
            )
        if "count" in txn.read(PAIRS).columns:
            txn.replace(PAIRS, merge.clean_legacy_pairs(txn.read(PAIRS)))
        if LEGACY_PAIRS in txn:
            _add_legacy_pairs(txn)
    return txn


def backfill_key_column(store: Store) -> DataFrame:
    """Add ``normalized_key`` to the line table if it is missing. Returns the line table."""
    with store.transaction() as txn:
        return _backfill_line_keys(txn)


def rekey_lines(store: Store, key_rule: KeyRule = ingredient_key) -> DataFrame:
    """Recompute the key of every stored line from its raw text. Returns the line table."""
    with store.transaction() as txn:
        return txn.replace(LINES, add_normalized_keys(txn.read(LINES), key_rule))


def merge_legacy_pairs(store: Store) -> DataFrame:
    """Insert pairs from the legacy table, if it exists, that are missing from the pair table.

    Returns the pair table, with a ``source`` of 'legacy' for inserted pairs and 'current' for existing ones.
    """
    with store.transaction() as txn:
        merged = txn.read(PAIRS).withColumn("source", lit("current"))
        if LEGACY_PAIRS in txn:
            merged = merged.unionByName(
                _add_legacy_pairs(txn).withColumn("source", lit("legacy"))
            )
        return merged


def recount_pairs(store: Store) -> DataFrame:
    """Recompute pair counts from the stored lines and upsert them, leaving unmatched stored pairs unchanged.

    Returns the pair table with each pair's ``outcome``.
    """
    with store.transaction() as txn:
        existing = txn.read(PAIRS)
        recounted = txn.upsert(
            PAIRS, count_pairs(get_distinct_recipe_keys(txn.read(LINES))), PAIR_KEY
        )
        return merge.upsert(existing, recounted, PAIR_KEY)
