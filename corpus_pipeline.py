"""Pipeline from raw documents to training sequences: language ID, deduplication, PII redaction, mixing and packing.

Each stage takes the Spark session, the previous stage's output and the input data directory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from mirepoix.llm.frames import unique_column_name
from mirepoix.llm.jaccard_join import deduplicate_by_similarity
from mirepoix.llm.language_id import filter_by_language
from mirepoix.llm.mixing import mix_sources
from mirepoix.llm.personal_data.classifier import train_span_classifier
from mirepoix.llm.personal_data.examples import generate_synthetic_examples
from mirepoix.llm.personal_data.redaction import redact
from mirepoix.llm.queries import (
    cycling_weights,
    train_language_filter,
    pack_for_training,
)
from mirepoix.scratch import scratch_path
from mirepoix.sources.tables import load_repartitioned


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transform and recompute ``n_chars``, if present, for rows whose text length changed."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    old_length_col = unique_column_name(docs, "length")
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(length != col(old_length_col), length).otherwise(col("n_chars"))
    return (
        transform(docs.withColumn(old_length_col, length))
        .withColumn("n_chars", n_chars)
        .drop(old_length_col)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents in one of the labelled languages and fill null ``lang`` values with the detected language.

    Drops unknown scripts, junk, and texts that are null, empty or contain no letters. Long texts are classified in
    full. If there are no labels, only texts without letters are dropped. Empty input yields empty output.
    """
    return filter_by_language(docs, train_language_filter(docs), fill="lang")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group. Identical rows collapse to one.

    Null and empty texts never match other texts. Long texts are compared in full. Empty input yields empty output.
    """
    return deduplicate_by_similarity(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. No documents are dropped, and those without PII are unchanged.

    Null and empty texts also pass through unchanged. Long texts are scanned in full. Empty input yields empty output.
    """
    classifier = train_span_classifier(generate_synthetic_examples(docs))
    return _apply_text_transform(docs, lambda df: redact(df, classifier))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source reaches its target share of words.

    Repeated documents keep their id. Null and empty texts are never sampled. A long text may produce several rows,
    each a contiguous span. Empty input yields empty output.
    """
    return _apply_text_transform(
        docs, lambda df: mix_sources(df, cycling_weights).documents()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise each row and return the segments of the packed training sequences, with their ids.

    A null or empty text produces only the end token. Long texts span multiple sequences. Empty input yields empty
    output.
    """
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage is written as Parquet to ``<output_dir>/<stage name>`` and read back as input to the next.
    ``output_dir`` defaults to a new directory under the session's shared scratch directory.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    docs = load_repartitioned(spark, data_dir, "documents", "doc_id")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
