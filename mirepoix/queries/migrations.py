"""Queries that migrate a legacy store's line and pair tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirepoix.operators import merge
from mirepoix.operators.cooccurrence import count_pairs
from mirepoix.operators.recipes import emulate_comma_joined_lines, build_recipe_headers
from mirepoix.plans import index_store, migrations
from mirepoix.plans.recipe_store import LINES, PAIRS, write_recipe_tables
from mirepoix.queries import inputs
from mirepoix.scratch import materialize
from mirepoix.similarity.duplicates import find_duplicates
from mirepoix.similarity.index import InvertedIndex
from mirepoix.sources.files import exists
from mirepoix.sources.store import Store
from mirepoix.sources.tables import load_table, table_path


def _create_legacy_store(spark: SparkSession, data_dir: str) -> Store:
    store = Store.in_scratch(spark, "migration")
    with store.transaction() as txn:
        txn.adopt(LINES, table_path(data_dir, "legacy_lines"))
    return store


def _load_legacy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.clean_legacy_pairs(
        load_table(spark, data_dir, migrations.LEGACY_PAIRS)
    )


def backfill_key_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy line table with its key column backfilled from the manually curated names."""
    return migrations.backfill_key_column(_create_legacy_store(spark, data_dir))


def rekey_legacy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the legacy lines' keys from their raw text and return the mapping from curated names to keys."""
    return merge.map_names_to_keys(
        migrations.rekey_lines(_create_legacy_store(spark, data_dir))
    )


def merge_legacy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the legacy pairs that are missing from the current pair table and return the merged table."""
    store = inputs.create_pair_store(spark, data_dir)
    legacy_path = table_path(data_dir, migrations.LEGACY_PAIRS)
    if exists(spark, legacy_path):
        with store.transaction() as txn:
            txn.adopt(migrations.LEGACY_PAIRS, legacy_path)
    return migrations.merge_legacy_pairs(store)


def migrate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a store of legacy lines and pairs in one run and return a per-ingredient summary of the result."""
    store = _create_legacy_store(spark, data_dir)
    legacy_pairs = load_table(spark, data_dir, migrations.LEGACY_PAIRS)
    with store.transaction() as txn:
        txn.replace(
            migrations.LEGACY_PAIRS,
            legacy_pairs.withColumnRenamed("pair_count", "count"),
        )
    migrated = migrations.migrate_store(spark, store.root)
    return merge.summarize_ingredients(migrated.read(LINES), migrated.read(PAIRS))


def reindex_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex a store containing both legacy lines and current recipes, and report search coverage per recipe id.

    Legacy lines whose id matches a stored recipe are added to its text. The rest are orphans and never match a search.
    """
    store = Store.in_scratch(spark, "recipes")
    with store.transaction() as txn:
        write_recipe_tables(txn, inputs.records(spark, data_dir))
        txn.append(
            LINES, merge.backfill_keys(load_table(spark, data_dir, "legacy_lines"))
        )
    index = index_store.read_index(
        index_store.reindex_store(spark, store.root).snapshot()
    )
    return index_store.search_coverage(
        store.snapshot(), index, find_duplicates(inputs.uploads(spark, data_dir), index)
    )


def upsert_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute pair counts from the legacy lines, upsert them into the legacy pair table and return that table."""
    store = _create_legacy_store(spark, data_dir)
    with store.transaction() as txn:
        txn.replace(PAIRS, _load_legacy_pairs(spark, data_dir))
    migrations.backfill_key_column(store)
    return migrations.recount_pairs(store)


def pair_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the legacy and current pair tables, returning added pairs, removed pairs and changed counts."""
    return merge.diff_pairs(
        _load_legacy_pairs(spark, data_dir), count_pairs(inputs.keys(spark, data_dir))
    )


def split_zip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current lines as the legacy store would have read them: joined with commas, then split again."""
    return emulate_comma_joined_lines(inputs.lines(spark, data_dir))


def find_duplicates_comma_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's top five matches, scored on comma-split line fragments as in the legacy store."""
    fragments = split_zip_lines(spark, data_dir).withColumnRenamed(
        "fragment", "raw_text"
    )
    headers = materialize(
        build_recipe_headers(inputs.records(spark, data_dir)).select(
            "recipe_id", "title"
        )
    )
    index = InvertedIndex.from_recipes(headers, fragments)
    return find_duplicates(inputs.uploads(spark, data_dir), index)
