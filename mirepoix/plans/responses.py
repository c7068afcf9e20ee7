"""Process batches of requests against the stored tables and write JSON Lines responses in the client schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, lit

from mirepoix.functions.ingredients import KeyRule, ingredient_key
from mirepoix.operators.lookups import (
    split_answers_and_errors,
    deduplicate_requests,
    add_lookup_keys,
    build_partner_lists,
)
from mirepoix.operators.uploads import (
    invalid_uploads,
    nest_duplicates,
    get_valid_uploads,
)
from mirepoix.plans.index_store import index_recipe_store
from mirepoix.plans.recipe_store import PAIRS
from mirepoix.scratch import materialize
from mirepoix.similarity.duplicates import TOP_MATCHES, find_duplicates
from mirepoix.similarity.index import SearchIndex
from mirepoix.sources.requests import read_lookups, read_uploads
from mirepoix.sources.store import Store


def _write_answers_and_errors(
    answers: DataFrame, errors: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``answers`` and ``errors`` to subdirectories of those names, and read both back as one DataFrame."""

    def write_and_reload(df: DataFrame, subdir: str) -> DataFrame:
        df.write.json(f"{output_dir}/{subdir}")
        return df.sparkSession.read.json(f"{output_dir}/{subdir}", schema=df.schema)

    return write_and_reload(answers, "answers").unionByName(
        write_and_reload(errors, "errors"), allowMissingColumns=True
    )


def write_lookup_responses(
    lookups: DataFrame,
    pairs: DataFrame,
    output_dir: str,
    key_rule: KeyRule = ingredient_key,
) -> DataFrame:
    """Write responses to a log of ingredient lookups into a new directory. Returns the written rows."""
    keyed_lookups = materialize(
        add_lookup_keys(deduplicate_requests(lookups), key_rule)
    )
    return _write_answers_and_errors(
        *split_answers_and_errors(
            keyed_lookups, build_partner_lists(keyed_lookups, pairs)
        ),
        output_dir,
    )


def write_duplicate_responses(
    uploads: DataFrame, index: SearchIndex, output_dir: str, k: int = TOP_MATCHES
) -> DataFrame:
    """Write responses to a log of duplicate checks into a new directory. Returns the written rows."""
    uploads = materialize(deduplicate_requests(uploads))
    valid_uploads = get_valid_uploads(uploads)
    return _write_answers_and_errors(
        nest_duplicates(valid_uploads, find_duplicates(valid_uploads, index, k)),
        invalid_uploads(uploads),
        output_dir,
    )


def process_request_logs(
    spark: SparkSession,
    lookup_log: str,
    upload_log: str,
    store_path: str,
    output_dir: str,
    k: int = TOP_MATCHES,
) -> DataFrame:
    """Process JSON Lines request logs against a recipe store, into ``output_dir/lookup`` and ``output_dir/upload``.

    Each malformed line or request with a type mismatch gets its own error without affecting other requests. Returns
    ``kind``, ``query_id``, ``error_type``, ``cooccurrence`` and ``duplicates`` for the written rows, with null arrays
    replaced by empty ones.
    """
    snapshot = Store(spark, store_path).snapshot()
    lookups = write_lookup_responses(
        read_lookups(spark, lookup_log), snapshot.read(PAIRS), f"{output_dir}/lookup"
    )
    uploads = write_duplicate_responses(
        read_uploads(spark, upload_log),
        index_recipe_store(snapshot),
        f"{output_dir}/upload",
        k,
    )
    lookups = lookups.withColumn("kind", lit("lookup"))
    uploads = uploads.withColumn("kind", lit("upload"))
    array_columns = [
        coalesce(name, array()).alias(name) for name in ("cooccurrence", "duplicates")
    ]
    return lookups.unionByName(uploads, allowMissingColumns=True).select(
        "kind", "query_id", "error_type", *array_columns
    )
