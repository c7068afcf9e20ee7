"""Predefined queries that run the operators on the full ``documents``, ``pages`` and ``embeddings`` tables.

When an operator's output is large (texts, ids, files), the query returns counts and checksums instead.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from itertools import cycle, islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from mirepoix.llm.arrays import from_lists
from mirepoix.llm.jaccard_join import find_similarity_groups
from mirepoix.llm.language_id import (
    LanguageModel,
    calibrate,
    identify_languages,
    train_language_model,
)
from mirepoix.llm.max_score import max_score_search, quantize
from mirepoix.llm.mixing import mix_sources
from mirepoix.llm.one_bit_search import OneBitIndex
from mirepoix.llm.packing import pack_documents
from mirepoix.llm.personal_data.candidates import STRICT_KINDS, KINDS
from mirepoix.llm.personal_data.classifier import train_span_classifier
from mirepoix.llm.personal_data.examples import generate_synthetic_examples
from mirepoix.llm.personal_data.redaction import find_personal_data
from mirepoix.llm.repeats import remove_repeated_spans
from mirepoix.llm.secret_scan.markov import train_randomness_model
from mirepoix.llm.secret_scan.samples import (
    build_labelled_samples,
    load_vocabulary_words,
)
from mirepoix.llm.secret_scan.scanning import FORMATS, find_secrets
from mirepoix.llm.token_files import read_token_files, write_token_files
from mirepoix.llm.tokens import resolve_vocabulary_path
from mirepoix.llm.warc import read_archives, write_archives
from mirepoix.scratch import scratch_path
from mirepoix.sources.tables import load_repartitioned, load_table

NEIGHBOURS = 20
SOURCE_WEIGHTS = (5, 2, 1)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _is_query() -> Column:
    return col("vec_id") % 20 == 0


def _ids_crc32(ids: str) -> Column:
    def checksums(id_lists: pa.Array) -> pa.Array:
        values, offsets = from_lists(id_lists)
        values = values.astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    return arrow_udf(checksums, "bigint")(ids).alias("ids_crc32")


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def train_language_identifier(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the labelled documents, holding out a quarter for evaluation."""
    return train_language_model(
        docs.filter(~_is_held_out()), resolve_vocabulary_path("piece_bpe_32k.model")
    )


def train_language_filter(docs: DataFrame) -> LanguageModel:
    """Train the language identification model and calibrate its expected fit scores on the held-out quarter."""
    return calibrate(train_language_identifier(docs), docs.filter(_is_held_out()))


def cycling_weights(sources: Sequence[str | None]) -> list[int]:
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences with end token id 1, returning each piece's ids and their checksum."""
    pieces = pack_documents(
        docs, resolve_vocabulary_path("word_bpe_49k.json"), end_id=1
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability, and whether it was held out from training."""
    docs = load_repartitioned(spark, data_dir, "documents", "doc_id")
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_identifier(docs)
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and return each page's payload size, digest and location."""
    output_dir = scratch_path(spark, "warc")
    write_archives(load_table(spark, data_dir, "pages"), output_dir)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_archives(spark, output_dir).select(*columns)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th vector, using the one-bit index."""
    vectors = load_table(spark, data_dir, "embeddings")
    return OneBitIndex.build(vectors).search(vectors.filter(_is_query()), NEIGHBOURS)


def top_scoring_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 scores for every 20th vector, with components floored to multiples of 1/64."""
    vectors = quantize(load_table(spark, data_dir, "embeddings"), levels=64)
    return max_score_search(vectors.filter(_is_query()), vectors, NEIGHBOURS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage in a corpus-sized mix, with source weights cycling through 5, 2 and 1."""
    return mix_sources(
        load_repartitioned(spark, data_dir, "documents", "doc_id"), cycling_weights
    ).usage()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated 35-word spans and a digest of the remaining text."""
    cleaned = remove_repeated_spans(load_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the strict-format matches."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_by_kind(spans: Column) -> Column:
        return _format_spans(concat(*(filter_by_kind(spans, kind) for kind in KINDS)))

    docs = load_repartitioned(spark, data_dir, "documents", "doc_id")
    spans_df = find_personal_data(
        docs.select("doc_id", "text"),
        train_span_classifier(generate_synthetic_examples(docs)),
    )
    strict_spans = F.filter("spans", lambda span: span["certain"])
    counts = (
        size(filter_by_kind(strict_spans, kind)).cast("bigint").alias(f"n_{kind}")
        for kind in STRICT_KINDS
    )
    digest = sha2(format_by_kind(strict_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id", *counts, digest, format_by_kind(col("spans")).alias("spans")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return pack_for_training(
        load_repartitioned(spark, data_dir, "documents", "doc_id")
    ).drop("ids")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all token ids through ORC files and return each document's offset, token count and checksum."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        load_table(spark, data_dir, "documents"),
        output_dir,
        resolve_vocabulary_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", _ids_crc32("ids")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at a Jaccard threshold of 0.75 on five-word shingles."""
    groups = find_similarity_groups(load_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the strict-format matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    samples = build_labelled_samples(
        docs, load_vocabulary_words(resolve_vocabulary_path("byte_bpe_50k.json"))
    )
    counts = (
        size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in FORMATS
    )
    digest = sha2(_format_spans(filter_by_kind(*FORMATS)), 256).alias("base_sha256")
    secrets_df = find_secrets(docs, train_randomness_model(samples))
    return secrets_df.select(
        "doc_id", *counts, digest, _format_spans(col("secrets")).alias("spans")
    )
