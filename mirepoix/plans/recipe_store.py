"""Load the recipe store: headers, keyed lines, ingredient pairs and rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count_if, lit

from mirepoix.functions.ingredients import KeyRule, ingredient_key
from mirepoix.operators import recipes
from mirepoix.operators.cooccurrence import PAIR_KEY, count_pairs
from mirepoix.operators.skew import broadcast_if_small, prepare_lookup_table
from mirepoix.scratch import materialize, materialize_with_metrics
from mirepoix.session import run_concurrently
from mirepoix.sources.deliveries import compute_file_digests
from mirepoix.sources.recipe_json import (
    BadDelivery,
    fail_on_any,
    judge_elements,
    list_recipe_files,
    parse_recipe_files,
)
from mirepoix.sources.store import Snapshot, Store, Transaction

RECIPES = "recipes"
LINES = "lines"
PAIRS = "pairs"
REJECTS = "rejects"
LOADED_FILES = "loaded_files"


def write_recipe_tables(
    txn: Transaction, records: DataFrame, key_rule: KeyRule = ingredient_key
) -> None:
    """Overwrite the recipe and line tables with rows built from ``records``."""
    headers = recipes.build_recipe_headers(records)
    lines = recipes.add_normalized_keys(
        recipes.explode_recipe_lines(records, "load_order"), key_rule
    )
    run_concurrently(
        txn.spark,
        lambda: txn.replace(RECIPES, headers),
        lambda: txn.replace(LINES, lines),
    )


def write_pair_table(txn: Transaction, recipe_keys: DataFrame) -> DataFrame:
    """Overwrite the pair table from ``recipe_keys``. Range partitioning by key lets lookups skip most files."""
    return txn.replace(
        PAIRS,
        count_pairs(recipe_keys)
        .repartitionByRange(*PAIR_KEY)
        .sortWithinPartitions("ingredient_a"),
    )


def handle_rejects(txn: Transaction, rejects: DataFrame, strict: bool = False) -> None:
    """Append rejected records to the rejects table. With ``strict``, raise if there are any."""
    if strict:
        fail_on_any(rejects.drop("json_text"), "Rejected input")
    txn.append(REJECTS, rejects)


def ingest_new_files(
    txn: Transaction, files: DataFrame, strict: bool = False
) -> DataFrame:
    """Return the records of ``files`` not yet loaded, marking the files as loaded and quarantining their rejects.

    Files are identified by name and content digest, so a replayed delivery is parsed and counted only once.
    """
    digests = compute_file_digests(files)
    if LOADED_FILES in txn:
        digests = materialize(digests)
        loaded_files = prepare_lookup_table(
            txn.read(LOADED_FILES, matching=broadcast_if_small(digests))
        )
        files, digests = (
            df.join(loaded_files, "file_name", "left_anti") for df in (files, digests)
        )
    validated = materialize(judge_elements(parse_recipe_files(files)))
    rejects = recipes.get_file_rejects(validated)
    run_concurrently(
        txn.spark,
        lambda: handle_rejects(txn, rejects, strict),
        lambda: txn.append(LOADED_FILES, digests),
    )
    return recipes.get_file_records(validated)


def _write_all_tables(txn: Transaction, records: DataFrame, key_rule: KeyRule) -> None:
    write_recipe_tables(txn, records, key_rule)
    write_pair_table(txn, recipes.get_distinct_recipe_keys(txn.read(LINES)))


def refresh_from_files(
    store: Store,
    files: DataFrame,
    strict: bool = False,
    key_rule: KeyRule = ingredient_key,
    allow_empty: bool = False,
) -> DataFrame:
    """Run a full refresh of the store from ``files`` and return the load report.

    Unless ``allow_empty`` is set, raises ``BadDelivery`` if the input has no valid recipes and the store has some.
    """
    with store.transaction() as txn:
        txn.clear()
        records = ingest_new_files(txn, files, strict)
        previous = store.snapshot(txn.version)
        if (
            not allow_empty
            and RECIPES in previous
            and records.isEmpty()
            and not previous.read(RECIPES).isEmpty()
        ):
            raise BadDelivery(
                f"The delivery holds no usable recipe, so the store at {store.root} was left as it is."
            )
        _write_all_tables(txn, records, key_rule)
    return build_load_report(txn)


def refresh_from_scraped(
    store: Store,
    scraped: DataFrame,
    strict: bool = False,
    key_rule: KeyRule = ingredient_key,
) -> DataFrame:
    """Run a full refresh of the store from a table of scraped records and return the load report."""
    with store.transaction() as txn:
        txn.clear()
        handle_rejects(txn, recipes.get_scraped_rejects(scraped), strict)
        _write_all_tables(txn, recipes.get_scraped_records(scraped), key_rule)
    return build_load_report(txn)


def ingest_recipes(
    spark: SparkSession,
    input_folder: str,
    store_path: str,
    strict: bool = False,
    key_rule: KeyRule = ingredient_key,
    allow_empty: bool = False,
) -> DataFrame:
    """Overwrite the store at ``store_path`` from a directory of JSON array files and return the load report.

    Trailing commas are tolerated. Malformed files and invalid elements are quarantined; with ``strict``, they fail the
    load and leave the store unchanged. Input that would empty the store also fails, unless ``allow_empty`` is set.
    """
    return refresh_from_files(
        Store(spark, store_path),
        list_recipe_files(spark, input_folder),
        strict,
        key_rule,
        allow_empty,
    )


def build_load_report(snapshot: Snapshot) -> DataFrame:
    """Return a single row with the store's record, reject, recipe, line and pair counts."""
    one = lit(1)
    metrics_by_table = {
        RECIPES: {"records_loaded": col("copies"), "recipe_rows": one},
        REJECTS: {"records_rejected": one},
        LINES: {
            "line_rows": one,
            "keyed_lines": col("normalized_key").isNotNull().cast("int"),
        },
        PAIRS: {"pair_rows": one, "pair_total": col("pair_count")},
    }
    metrics = snapshot.spark.range(0).select()
    for name, columns in metrics_by_table.items():
        metrics = metrics.unionByName(
            snapshot.read(name).withColumns(columns).select(*columns),
            allowMissingColumns=True,
        )
    column_order = (
        "records_loaded",
        "records_rejected",
        "recipe_rows",
        "line_rows",
        "keyed_lines",
        "pair_rows",
        "pair_total",
    )
    return metrics.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in column_order]
    )


def _merge_headers(txn: Transaction, records: DataFrame, order_by: str) -> DataFrame:
    """Upsert headers, keeping the first per id by ``order_by``. Returns the new lines, numbered after stored ones."""
    headers = materialize(recipes.build_recipe_headers(records))
    lines = recipes.explode_recipe_lines(records, "load_order")
    if RECIPES in txn:
        existing = materialize(
            txn.read(RECIPES, matching=broadcast_if_small(headers.select("recipe_id")))
        )
        combined = existing.withColumn("is_new", lit(False)).unionByName(
            headers.withColumn("is_new", lit(True))
        )
        headers = recipes.merge_headers(combined, order_by)
        pos = (col("pos") + coalesce("line_count", lit(0))).cast("int")
        lines = lines.join(
            existing.select("recipe_id", "line_count"), "recipe_id", "left"
        ).withColumn("pos", pos)
    txn.upsert(RECIPES, headers, ["recipe_id"])
    return lines.drop("line_count")


def append_recipes(
    txn: Transaction, records: DataFrame, key_rule: KeyRule = ingredient_key
) -> DataFrame:
    """Append records after the stored ones, so that existing ids keep their headers. Returns the added lines.

    Only rows for the incoming ids are shuffled or written.
    """
    return txn.append(
        LINES,
        recipes.add_normalized_keys(_merge_headers(txn, records, "is_new"), key_rule),
    )


def insert_recipes(
    txn: Transaction, records: DataFrame, key_rule: KeyRule = ingredient_key
) -> None:
    """Insert records in load order, as if loaded in one batch. Stored lines are rewritten only if ``pos`` changes."""
    added_lines = recipes.add_normalized_keys(
        _merge_headers(txn, records, "load_order"), key_rule
    )
    if LINES not in txn:
        txn.append(LINES, added_lines)
        return
    existing = txn.read(
        LINES, matching=prepare_lookup_table(records.select("recipe_id").distinct())
    )
    combined = existing.withColumn("is_new", lit(False)).unionByName(
        added_lines.withColumn("is_new", lit(True))
    )
    changed = recipes.renumber_lines(materialize(combined)).filter("is_new OR moved")
    changed, moved_count = materialize_with_metrics(changed, count_if(~col("is_new")))
    txn.upsert(LINES, changed, ["recipe_id", "pos"] if moved_count else [])


def increment_pair_counts(
    txn: Transaction, previous: Snapshot, added_lines: DataFrame, report: bool = True
) -> DataFrame | None:
    """Increment the stored pair counts for lines added since the ``previous`` snapshot.

    A key that is new to its recipe is paired with all the recipe's keys; pairs of two existing keys are not recounted.
    With ``report``, returns the changed pairs with their ``old_count``.
    """
    lines = added_lines.withColumn("is_new", lit(True))
    if LINES in previous:
        existing = previous.read(
            LINES,
            matching=prepare_lookup_table(added_lines.select("recipe_id").distinct()),
        )
        lines = lines.unionByName(existing.withColumn("is_new", lit(False)))
    recipe_keys = materialize(
        recipes.keyed_only(lines)
        .groupBy("recipe_id", col("normalized_key").alias("ingredient"))
        .agg(bool_and("is_new").alias("is_new"))
    )
    changed = txn.increment(
        PAIRS, count_pairs(recipe_keys, col("is_new")), PAIR_KEY, "pair_count", report
    )
    return changed.select(*PAIR_KEY, "old_count", "pair_count") if report else None


def append_files(
    store: Store,
    files: DataFrame,
    strict: bool = False,
    key_rule: KeyRule = ingredient_key,
) -> DataFrame:
    """Incrementally load ``files`` into the recipe, line and pair tables in one commit. Returns the changed pairs."""
    with store.transaction() as txn:
        added_lines = append_recipes(
            txn, ingest_new_files(txn, files, strict), key_rule
        )
        return increment_pair_counts(txn, store.snapshot(txn.version), added_lines)
