"""Queries that read, validate and store recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mirepoix.operators import recipes
from mirepoix.plans import recipe_store
from mirepoix.queries import inputs
from mirepoix.scratch import materialize, scratch_path
from mirepoix.sources import recipe_json
from mirepoix.sources.store import Store
from mirepoix.sources.tables import load_table


def read_recipe_json(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read a directory of JSON array files and summarize each file's contents and status.

    The status is 'ok', 'repaired' or 'broken'. With ``strict``, any file that is not 'ok' raises an error.
    """
    parsed = recipe_json.read_recipe_files(
        spark, inputs.unpack_recipe_files(spark, data_dir), strict
    )
    return recipe_json.describe_files(parsed)


def read_recipe_json_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid recipes from all delivered files with their array positions, tolerating trailing commas."""
    validated = recipe_json.judge_elements(
        recipe_json.parse_recipe_files(inputs.recipe_files(spark, data_dir))
    )
    return recipes.project_recipes(
        validated.filter(col("reason").isNull()), "file_name", "element_pos"
    )


def validate_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON array element with its rejection reason, if any. Rejects are stored with their raw JSON."""
    parsed = recipe_json.parse_recipe_files(inputs.recipe_files(spark, data_dir))
    validated = materialize(
        recipe_json.judge_elements(parsed).drop(*recipes.HEADER_FIELDS, "ingredients")
    )
    with Store.in_scratch(spark, "rejects").transaction() as txn:
        recipe_store.handle_rejects(txn, recipes.get_file_rejects(validated))
    elements = validated.dropna(subset="element_pos")
    return elements.select(
        "file_name", "element_pos", col("id").alias("recipe_id"), "reason"
    )


def read_recipe_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scraped records as JSON Lines and read back the five recipe fields, with defaults filled in."""
    export_dir = recipe_json.write_json_lines(
        inputs.load_scraped_recipes(spark, data_dir), scratch_path(spark, "json-lines")
    )
    return recipes.project_recipes(
        recipe_json.read_recipe_json_lines(spark, export_dir), "record_no"
    )


def project_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five recipe fields from every scraped record, with defaults filled in."""
    return recipes.project_recipes(
        load_table(spark, data_dir, "raw_recipes"), "record_no"
    )


def dedupe_recipes_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by recipe id, keeping the first record's header along with the total record and line counts."""
    return recipes.build_recipe_headers(inputs.records(spark, data_dir)).select(
        *recipes.RECIPE_COLUMNS
    )


def explode_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ingredient line, numbered consecutively across all records with the same recipe id."""
    return recipes.explode_recipe_lines(inputs.records(spark, data_dir))


def write_recipe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scraped records as headers, ordered lines and rejects, and return the stored headers."""
    scraped = inputs.load_scraped_recipes(spark, data_dir)
    with Store.in_scratch(spark, "recipes").transaction() as txn:
        recipe_store.handle_rejects(txn, recipes.get_scraped_rejects(scraped))
        recipe_store.write_recipe_tables(txn, recipes.get_scraped_records(scraped))
    return txn.read(recipe_store.RECIPES).select(*recipes.RECIPE_COLUMNS)


def ingest_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a directory of recipe files into the recipe, line and pair tables, and return the stored pairs."""
    store = Store.in_scratch(spark, "recipes")
    recipe_store.ingest_recipes(
        spark, inputs.unpack_recipe_files(spark, data_dir), store.root
    )
    return store.read(recipe_store.PAIRS)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered recipe files and return the record, reject, line and pair counts."""
    return recipe_store.refresh_from_files(
        Store.in_scratch(spark, "recipes"), inputs.recipe_files(spark, data_dir)
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files, atomically overwrite them with the scraped records and return the new load counts."""
    store = Store.in_scratch(spark, "recipes")
    recipe_store.refresh_from_files(store, inputs.recipe_files(spark, data_dir))
    return recipe_store.refresh_from_scraped(
        store, inputs.load_scraped_recipes(spark, data_dir)
    )


def append_recipe_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scraped records, append the delivered files and return the pairs whose count increased."""
    store = Store.in_scratch(spark, "recipes")
    recipe_store.refresh_from_scraped(
        store, inputs.load_scraped_recipes(spark, data_dir)
    )
    return recipe_store.append_files(store, inputs.recipe_files(spark, data_dir))


def repeated_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit duplicate recipe ids, counting distinct titles, distinct ingredient lists and keys added by merging."""
    return recipes.find_repeated_id_conflicts(inputs.records(spark, data_dir)).select(
        "recipe_id",
        "copies",
        col("first_load.position").alias("first_record_no"),
        "title_variants",
        "list_variants",
        "added_keys",
    )


def recipes_left_join_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join recipe titles to their ingredient lines. A recipe without lines keeps one row."""
    titles = recipes.build_recipe_headers(inputs.records(spark, data_dir)).select(
        "recipe_id", "title"
    )
    return recipes.left_join_headers_to_lines(titles, inputs.lines(spark, data_dir))


def assemble_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per recipe, with an ordered array of its ingredient lines and their normalized keys."""
    headers = recipes.build_recipe_headers(inputs.records(spark, data_dir)).select(
        "recipe_id", *recipes.HEADER_FIELDS
    )
    return recipes.assemble_recipes(headers, inputs.lines(spark, data_dir))


def list_recipes_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assembled recipes with their global rank by title."""
    headers = recipes.build_recipe_headers(inputs.records(spark, data_dir)).select(
        "recipe_id", *recipes.HEADER_FIELDS
    )
    catalogue = recipes.assemble_recipes(
        recipes.rank_by_title(headers), inputs.lines(spark, data_dir)
    )
    return catalogue.select(
        "recipe_id", "title_rank", *recipes.HEADER_FIELDS, "ingredients"
    )
