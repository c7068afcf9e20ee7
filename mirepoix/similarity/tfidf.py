"""TF-IDF weights over the full vocabulary.

MLlib's implementation is unsuitable: hashing causes token collisions, ``CountVectorizer`` holds the vocabulary in one
process and drops out-of-vocabulary tokens, which must count toward a query's norm, and its idf lacks the final ``+ 1``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    ln,
    sqrt,
)

from mirepoix.functions.text import tokens
from mirepoix.operators.skew import FrequencyTable, prepare_lookup_table
from mirepoix.session import estimate_task_count

# Target input size per term-counting task. The counts use about 30 times as much memory as the text.
TEXT_BYTES_PER_TASK = 4 << 20


def _repartition_by_id(texts: DataFrame, text_bytes: int) -> DataFrame:
    if text_bytes <= TEXT_BYTES_PER_TASK:
        return texts.repartition("id")
    return texts.repartition(
        estimate_task_count(texts.sparkSession, text_bytes, TEXT_BYTES_PER_TASK), "id"
    )


def count_terms(
    texts: DataFrame,
    heavy: DataFrame | None = None,
    terms: Callable[[Column], Column] = tokens,
    text_bytes: int = 0,
) -> DataFrame:
    """Compute ``term_count`` per ``id`` and ``term``. An id's ``text`` may span several rows.

    Shuffles texts rather than terms, so each id's counts stay co-located for downstream steps. Ids with very many rows
    would skew that shuffle: pass them as ``heavy`` to count them separately and distribute them by term.
    If the total ``text_bytes`` is given, the partition count scales with the input to keep task size bounded.
    """

    def count_occurrences(df: DataFrame) -> DataFrame:
        occurrences = df.withColumn("terms", terms(col("text"))).select(
            "id", explode("terms").alias("term")
        )
        return occurrences.groupBy("id", "term").agg(count("*").alias("term_count"))

    if heavy is None:
        return count_occurrences(_repartition_by_id(texts, text_bytes))
    non_skewed = _repartition_by_id(texts.join(heavy, "id", "left_anti"), text_bytes)
    return count_occurrences(non_skewed).unionByName(
        count_occurrences(texts.join(heavy, "id", "left_semi"))
    )


def build_term_bags(texts: DataFrame, text_bytes: int) -> DataFrame:
    """Compute the counts of :func:`count_terms` as one row per ``id``, with ``terms`` and ``term_counts`` arrays.

    Skewed ids are not supported. Write and shuffle costs scale with row count, so these bags of words are much cheaper
    to move than one row per term.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        ids, token_lists = (
            column.combine_chunks() for column in pa.Table.from_batches(batches).columns
        )
        ids = ids.dictionary_encode(null_encoding="encode")
        terms = token_lists.flatten().dictionary_encode()
        id_indices = (
            ids.indices.take(pc.list_parent_indices(token_lists))
            .to_numpy()
            .astype(np.int64)
        )
        keys, counts = np.unique(
            id_indices * len(terms.dictionary) + terms.indices.to_numpy(),
            return_counts=True,
        )
        id_indices, term_indices = np.divmod(keys, len(terms.dictionary))
        offsets = id_indices.searchsorted(np.arange(len(ids.dictionary) + 1)).astype(
            np.int32
        )
        bags = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (terms.dictionary.take(term_indices), pa.array(counts))
        )
        yield pa.record_batch([ids.dictionary, *bags], names=schema.names)

    tokenized = _repartition_by_id(texts, text_bytes).select(
        "id", tokens(col("text")).alias("terms")
    )
    schema = tokenized.withColumn("term_counts", expr("array(0L)")).schema.toNullable()
    return tokenized.mapInArrow(count_partition, schema)


def explode_term_bags(bags: DataFrame) -> DataFrame:
    """Explode bags of words into one row per ``id`` and ``term``, with its ``term_count``."""
    return bags.select("id", inline(arrays_zip("terms", "term_counts"))).toDF(
        "id", "term", "term_count"
    )


def document_frequency(counts: DataFrame) -> DataFrame:
    """Compute ``df``, the number of ids that contain each ``term``."""
    return counts.groupBy("term").agg(count("*").alias("df"))


def smoothed_idf(corpus_size: int) -> Column:
    """Return the smoothed inverse document frequency, computed from the ``df`` column."""
    return ln(lit(corpus_size + 1) / (col("df") + 1)) + 1


@dataclass(frozen=True)
class IdfModel:
    """The document ``frequencies`` of a corpus and its ``size``, which includes documents without terms."""

    frequencies: FrequencyTable
    size: int

    @classmethod
    def fit(cls, counts: DataFrame, size: int) -> IdfModel:
        return cls(FrequencyTable.of(document_frequency(counts)), size)

    @property
    def idf(self) -> Column:
        return smoothed_idf(self.size)

    def weigh(self, counts: DataFrame) -> DataFrame:
        """Add ``df``, ``idf`` and ``weight`` to term counts. An unseen term has a df of 0, hence the highest idf."""
        return (
            self.frequencies.attach(counts, "term", "df")
            .withColumn("idf", self.idf)
            .withColumn("weight", col("term_count") * col("idf"))
        )


def compute_vector_stats(entries: DataFrame) -> DataFrame:
    """Compute each id's ``token_count``, ``size`` (number of distinct terms) and the L2 ``norm`` of its weights."""
    norm = sqrt(F.sum(col("weight") * col("weight"))).alias("norm")
    return entries.groupBy("id").agg(
        F.sum("term_count").alias("token_count"), count("*").alias("size"), norm
    )


def normalize_weights(
    entries: DataFrame, vector_stats: DataFrame | None = None
) -> DataFrame:
    """Add ``tf`` and ``tfidf``, both normalized by token count, and scale ``weight`` to unit norm."""
    tf = col("term_count") / col("token_count")
    vector_stats = (
        prepare_lookup_table(compute_vector_stats(entries))
        if vector_stats is None
        else vector_stats
    )
    return entries.join(vector_stats, "id").withColumns(
        {"tf": tf, "tfidf": tf * col("idf"), "weight": col("weight") / col("norm")}
    )
