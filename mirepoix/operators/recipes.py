"""Transform raw input records into recipe headers and ingredient lines.

A *record* is one valid copy of a recipe: ``recipe_id``, ``title``, ``name``, ``description``, ``ingredients`` and a
sortable ``load_order``. For duplicate ids, the header comes from the first record and the lines from all records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    flatten,
    isnull,
    lit,
    min_by,
    posexplode,
    shiftright,
    size,
    split,
    struct,
    to_json,
    when,
)

from mirepoix.functions.ingredients import KeyRule, ingredient_key
from mirepoix.functions.text import (
    build_document_text,
    first_non_empty,
    empty_if_null,
    tokens,
)
from mirepoix.operators.ranking import (
    add_global_row_number,
    collect_ordered_list,
    add_running_offset,
)
from mirepoix.operators.skew import prepare_lookup_table
from mirepoix.scratch import materialize, materialize_with_metrics

HEADER_FIELDS = ("title", "name", "description")
RECIPE_COLUMNS = ("recipe_id", *HEADER_FIELDS, "copies", "line_count")

# Bucket size: up to 2 ** 14 consecutive rows of one recipe are numbered in a single task.
_SECTION_BITS = 14


def project_recipes(raw_recipes: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``extra_columns``, then the five recipe fields with defaults. A missing title falls back to the name."""
    return raw_recipes.select(
        *extra_columns,
        col("id").alias("recipe_id"),
        first_non_empty("title", "name").alias("title"),
        empty_if_null("name").alias("name"),
        empty_if_null("description").alias("description"),
        coalesce("ingredients", array()).alias("ingredients"),
    )


def _load_order(file_name: Column, position: Column) -> Column:
    return struct(
        file_name.alias("file_name"), position.cast("bigint").alias("position")
    ).alias("load_order")


def _scraped_reject_reason() -> Column:
    return when(col("id").isNull(), "id").when(
        exists("ingredients", isnull), "ingredients"
    )


def get_scraped_records(scraped: DataFrame) -> DataFrame:
    """Return scraped rows with an id and no null lines as records, using ``record_no`` as the load order."""
    valid = scraped.filter(col("id").isNotNull() & _scraped_reject_reason().isNull())
    return project_recipes(valid, _load_order(lit(""), col("record_no")))


def get_scraped_rejects(scraped: DataFrame) -> DataFrame:
    """Return invalid scraped rows, with the same schema as :func:`get_file_rejects`."""
    return scraped.filter(_scraped_reject_reason().isNotNull()).select(
        lit(None).cast("string").alias("file_name"),
        col("record_no").alias("position"),
        _scraped_reject_reason().alias("reason"),
        to_json(struct("id", *HEADER_FIELDS, "ingredients")).alias("json_text"),
    )


def get_file_records(validated: DataFrame) -> DataFrame:
    """Return file elements that passed validation as records, using file name and array position as the load order."""
    accepted = validated.filter(col("reason").isNull())
    return project_recipes(accepted, _load_order(col("file_name"), col("element_pos")))


def get_file_rejects(validated: DataFrame) -> DataFrame:
    """Return ``file_name``, ``position``, ``reason`` and ``json_text`` for malformed files and rejected elements."""
    position = col("element_pos").cast("bigint").alias("position")
    return validated.filter(col("reason").isNotNull()).select(
        "file_name", position, "reason", "json_text"
    )


def merge_headers(
    headers: DataFrame, order_by: Column | str = "load_order"
) -> DataFrame:
    """Deduplicate headers by id, keeping the first by ``order_by`` and summing ``copies`` and ``line_count``."""
    return headers.groupBy("recipe_id").agg(
        *[
            min_by(name, order_by).alias(name)
            for name in (*HEADER_FIELDS, "load_order")
        ],
        F.sum("copies").alias("copies"),
        F.sum("line_count").alias("line_count"),
    )


def build_recipe_headers(records: DataFrame) -> DataFrame:
    """Aggregate records into the recipe table, with one header row per id."""
    return merge_headers(
        records.withColumns({"copies": lit(1), "line_count": size("ingredients")})
    )


def count_recipes(records: DataFrame) -> int:
    return records.select("recipe_id").distinct().count()


def _load_order_bucket() -> Column:
    return struct(
        "load_order.file_name", shiftright("load_order.position", _SECTION_BITS)
    )


def explode_recipe_lines(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode records into ``recipe_id``, ``pos`` and ``raw_text``, numbered from 0 across all copies of an id."""
    ingredient_lists = records.select("recipe_id", "load_order", "ingredients")
    return (
        add_running_offset(
            ingredient_lists,
            "recipe_id",
            _load_order_bucket(),
            "load_order",
            size("ingredients"),
            "first_pos",
        )
        .select(
            "recipe_id",
            "first_pos",
            posexplode("ingredients").alias("index", "raw_text"),
            *extra_columns,
        )
        .select(
            "recipe_id",
            (col("first_pos") + col("index")).cast("int").alias("pos"),
            "raw_text",
            *extra_columns,
        )
    )


def renumber_lines(lines: DataFrame) -> DataFrame:
    """Recompute each line's ``pos`` from its record's ``load_order``, and flag changed positions as ``moved``."""
    ordered = lines.withColumn("order", struct("load_order", "pos"))
    numbered = add_running_offset(
        ordered, "recipe_id", _load_order_bucket(), "order", lit(1), "place"
    )
    updates = {"moved": col("place") != col("pos"), "pos": col("place").cast("int")}
    return numbered.withColumns(updates).drop("order", "place")


def explode_unordered_lines(records: DataFrame) -> DataFrame:
    """Explode records into ``recipe_id`` and ``raw_text``. Omitting positions avoids a shuffle."""
    return records.select("recipe_id", explode("ingredients").alias("raw_text"))


def add_normalized_keys(
    lines: DataFrame, key_rule: KeyRule = ingredient_key
) -> DataFrame:
    """Add the ``normalized_key`` of each line's ``raw_text``."""
    return lines.withColumn("normalized_key", key_rule(col("raw_text")))


def keyed_only(lines: DataFrame) -> DataFrame:
    """Filter to lines with a non-null ingredient key."""
    return lines.filter(col("normalized_key").isNotNull())


def get_distinct_recipe_keys(lines: DataFrame) -> DataFrame:
    """Return one row per ``recipe_id`` and distinct ``ingredient`` key. The result is materialised."""
    return materialize(
        keyed_only(lines)
        .select("recipe_id", col("normalized_key").alias("ingredient"))
        .distinct()
    )


def left_join_headers_to_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Left join headers to their lines on ``recipe_id``.

    Adaptive execution cannot split skewed partitions on the right side of a left join, which is where the hot recipes
    are. This therefore unions an inner join with the headers that have no lines.
    """
    headers = materialize(headers)
    unmatched_headers = headers.join(
        lines.select("recipe_id").distinct(), "recipe_id", "left_anti"
    )
    return headers.join(lines, "recipe_id").unionByName(
        unmatched_headers, allowMissingColumns=True
    )


def assemble_recipes(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add an ``ingredients`` array to each header, holding the text and key of every line in order."""
    ingredient_lists = lines.groupBy("recipe_id").agg(
        collect_ordered_list("pos", struct("raw_text", "normalized_key")).alias(
            "ingredients"
        )
    )
    return headers.join(ingredient_lists, "recipe_id", "left").withColumn(
        "ingredients", coalesce("ingredients", array())
    )


def build_recipe_documents(records: DataFrame) -> DataFrame:
    """Build the full ``text`` of each recipe: its title, then the lines of all its copies in order."""
    lines = flatten(collect_ordered_list("load_order", "ingredients"))
    return records.groupBy("recipe_id").agg(
        build_document_text(min_by("title", "load_order"), lines).alias("text")
    )


def recipe_tokens(records: DataFrame) -> DataFrame:
    """Return the ordered ``tokens`` of each recipe's text. Records are tokenised before the shuffle."""
    token_columns = {
        "title": tokens(col("title")),
        "ingredients": tokens(concat_ws(" ", "ingredients")),
    }
    all_tokens = concat(
        min_by("title", "load_order"),
        flatten(collect_ordered_list("load_order", "ingredients")),
    )
    return (
        records.withColumns(token_columns)
        .groupBy("recipe_id")
        .agg(all_tokens.alias("tokens"))
    )


def rank_by_title(headers: DataFrame) -> DataFrame:
    """Add ``title_rank``, the global row number ordered by title, then id, using binary collation."""
    return add_global_row_number(headers, ["title", "recipe_id"], "title_rank")


def find_repeated_id_conflicts(
    records: DataFrame, key_rule: KeyRule = ingredient_key
) -> DataFrame:
    """For each duplicate id, count its distinct titles and ingredient lists, and the keys that later copies add."""
    duplicate_ids = (
        records.groupBy("recipe_id")
        .agg(count("*").alias("copies"), F.min("load_order").alias("first_load"))
        .filter(col("copies") > 1)
    )
    duplicate_records = materialize(
        records.select("recipe_id", "load_order", "title", "ingredients").join(
            materialize(duplicate_ids), "recipe_id"
        )
    )
    variant_counts = duplicate_records.groupBy("recipe_id", "copies", "first_load").agg(
        count_distinct("title").alias("title_variants"),
        count_distinct("ingredients").alias("list_variants"),
    )
    is_first_copy = (col("load_order") == col("first_load")).alias("in_first")
    lines = duplicate_records.select(
        "recipe_id", is_first_copy, explode("ingredients").alias("raw_text")
    )
    added_key_counts = (
        keyed_only(add_normalized_keys(lines, key_rule))
        .groupBy("recipe_id", "normalized_key")
        .agg(bool_or("in_first").alias("in_first"))
        .groupBy("recipe_id")
        .agg(count_if(~col("in_first")).alias("added_keys"))
    )
    return variant_counts.join(added_key_counts, "recipe_id", "left").fillna(
        {"added_keys": 0}
    )


def emulate_comma_joined_lines(lines: DataFrame) -> DataFrame:
    """Reproduce the lines as the legacy store returned them, for comparing results during a migration.

    The legacy store joined a recipe's lines with commas, split them again and zipped fragments with keys by index
    (``slot``), which loses text whenever a line contains a comma or has no key. Lines are collected here in buckets of
    bounded size. Only recipes that span several buckets need a join to pair their fragments with their keys.
    """
    bucket = shiftright("pos", _SECTION_BITS).alias("section")
    ordered_lines = collect_ordered_list(
        "pos", struct("raw_text", "normalized_key")
    ).alias("listed")
    grouped = (
        lines.dropna(subset="recipe_id").groupBy("recipe_id", bucket).agg(ordered_lines)
    )
    texts = array_compact("listed.raw_text")
    is_overflow = col("section") != 0
    array_columns = {
        "fragment": when(
            size(texts) > 0, split(concat_ws(",", "listed.raw_text"), ",")
        ).otherwise(array()),
        "normalized_key": array_compact("listed.normalized_key"),
    }
    buckets, overflow_count = materialize_with_metrics(
        grouped.withColumns(array_columns).drop("listed"), count_if(is_overflow)
    )
    if overflow_count:
        multi_bucket_ids = prepare_lookup_table(
            buckets.filter(is_overflow).select("recipe_id").distinct()
        )
        multi_bucket_pairs = _zip_across_buckets(
            buckets.join(multi_bucket_ids, "recipe_id", "left_semi")
        )
        pairs = _zip_within_buckets(
            buckets.join(multi_bucket_ids, "recipe_id", "left_anti")
        ).unionByName(multi_bucket_pairs)
    else:
        pairs = _zip_within_buckets(buckets)
    return keyed_only(pairs).filter(col("fragment") != "")


def _zip_within_buckets(buckets: DataFrame) -> DataFrame:
    pairs = posexplode(arrays_zip("fragment", "normalized_key")).alias("slot", "pair")
    return buckets.select("recipe_id", pairs).select("recipe_id", "slot", "pair.*")


def _zip_across_buckets(buckets: DataFrame) -> DataFrame:
    def explode_with_slot(column: str) -> DataFrame:
        preceding_window = (
            Window.partitionBy("recipe_id")
            .orderBy("section")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = buckets.select(
            "recipe_id",
            "section",
            F.sum(size(column)).over(preceding_window).alias("start"),
        )
        with_offsets = buckets.join(
            offsets.fillna({"start": 0}), ["recipe_id", "section"]
        )
        exploded = with_offsets.select(
            "recipe_id", "start", posexplode(column).alias("index", column)
        )
        return exploded.select(
            "recipe_id", (col("start") + col("index")).cast("int").alias("slot"), column
        )

    return explode_with_slot("fragment").join(
        explode_with_slot("normalized_key"), ["recipe_id", "slot"]
    )
