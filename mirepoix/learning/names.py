"""Predict canonical names for ingredient lines from a curated catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    inline,
    lit,
    regexp_extract_all,
    struct,
)

from mirepoix.functions.ingredients import ingredient_key
from mirepoix.operators.skew import prepare_lookup_table
from mirepoix.scratch import materialize
from mirepoix.similarity.index import SearchIndex
from mirepoix.similarity.tfidf import count_terms

# Minimum votes needed to map a normalized line to a name, since a single label may be a mistake.
_MIN_VOTES = 2


def _normalize_ingredient_line(column: str) -> Column:
    """Return the ingredient key as ``wording``, falling back to the raw text if there is none (e.g. non-Latin text)."""
    return coalesce(ingredient_key(col(column)), col(column)).alias("wording")


def _count_trigrams(wordings_df: DataFrame) -> DataFrame:
    padded_df = wordings_df.select(
        col("wording").alias("id"), format_string(" %s ", "wording").alias("text")
    )
    return count_terms(
        padded_df, terms=lambda text: regexp_extract_all(text, lit("(?s)(?=(...))"), 1)
    )


def train_prototypes(labelled_df: DataFrame) -> DataFrame:
    """Return the prototypes: each normalized ``wording`` with its top-voted ``name`` and number of ``votes``.

    Each labelled line votes for its canonical name under both its own normalized text and the normalized name. This
    learns synonyms and lets every name be matched by its own spelling.
    """
    votes = array(
        struct(_normalize_ingredient_line("raw_text"), lit(1).alias("votes")),
        struct(
            _normalize_ingredient_line("canonical_name"), lit(_MIN_VOTES).alias("votes")
        ),
    )
    return materialize(
        labelled_df.select(col("canonical_name").alias("name"), votes.alias("ballots"))
        .select("name", inline("ballots"))
        .groupBy("wording", "name")
        .agg(F.sum("votes").alias("votes"))
        .filter(col("votes") >= _MIN_VOTES)
        .groupBy("wording")
        .agg(F.max(struct("votes", "name")).alias("winner"))
        .select("wording", "winner.*")
    )


def predict_names(lines_df: DataFrame, prototypes_df: DataFrame) -> DataFrame:
    """Add ``predicted_name`` from the nearest prototype by character trigrams, falling back to the top-voted name."""
    normalized_df = materialize(
        lines_df.select("*", _normalize_ingredient_line("raw_text"))
    )
    index = SearchIndex.from_counts(
        _count_trigrams(prototypes_df),
        prototypes_df.select("wording", "name").toDF("id", "tie"),
    )
    unmatched_df = (
        normalized_df.select("wording")
        .distinct()
        .join(prototypes_df, "wording", "left_anti")
    )
    nearest_df = index.search(
        materialize(index.model.weigh(_count_trigrams(unmatched_df))), k=1
    )
    names_df = prepare_lookup_table(
        prototypes_df.select("wording", "name").union(
            nearest_df.select("probe_id", "tie")
        )
    )
    fallback_name = prototypes_df.agg(F.max(struct("votes", "name"))["name"]).scalar()
    predicted_name = coalesce("name", fallback_name).alias("predicted_name")
    return normalized_df.join(names_df, "wording", "left").select(
        *lines_df.columns, predicted_name
    )
