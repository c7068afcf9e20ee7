"""Tests for the general-purpose operators on adversarial inputs."""

import random
from itertools import pairwise, product

import numpy as np
from pyspark.sql.functions import col, lit, md5, spark_partition_id
from mirepoix.operators.edit_distance import edit_distance_join
from mirepoix.operators.graph import connected_components, resolve_pointer_chains
from mirepoix.operators.ranking import add_global_row_number
from mirepoix.operators.vocabulary import estimate_key_cardinalities
from tests.compare import assert_same_rows
from tests.naive.basics import levenshtein_distance


def test_edit_distance_join_matches_brute_force(spark):
    rng = random.Random(1)
    texts = {
        "".join(letters) for size in range(5) for letters in product("ab", repeat=size)
    }
    for size in (7, 9, 10, 11, 19, 21, 60):
        base = "".join(rng.choices("abc", k=size))
        for _ in range(40):
            text = base
            for position in rng.choices(range(size + 1), k=rng.choice([1, 1, 2])):
                text = (
                    text[:position]
                    + rng.choice(["", "a", "d"])
                    + text[position + rng.randrange(2) :]
                )
            texts.add(text)
    df = spark.createDataFrame([(text,) for text in texts], "a string")
    for max_edits in (1, 2):
        expected = [
            (a, b, edits)
            for a in texts
            for b in texts
            if (edits := levenshtein_distance(a, b, max_edits)) <= max_edits
        ]
        assert_same_rows(
            edit_distance_join(df, "a", df.toDF("b"), "b", max_edits).distinct(),
            expected,
        )


def test_connected_components_handles_long_chain_and_star(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (500, 999),
        (700, 701),
    ]
    expected = [
        *((node, 0) for node in chain),
        *((node, 500) for node in [*range(500, 600), 999]),
        (700, 700),
        (701, 700),
    ]
    assert_same_rows(connected_components(spark.createDataFrame(edges)), expected)


def test_long_pointer_chains_resolve_to_root(spark):
    pointers_df = spark.range(100).select(
        col("id").alias("node"), (col("id") + 1).alias("target")
    )
    assert_same_rows(
        resolve_pointer_chains(pointers_df),
        [(node, 100, 100 - node) for node in range(100)],
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = (
        spark.range(400_000)
        .withColumn("padding", md5(col("id").cast("string")))
        .repartition(5)
    )
    numbered_df = add_global_row_number(df, ["id"], "number")
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert numbered_df.filter(col("number") != col("id") + 1).isEmpty()


def test_cardinality_estimates_ignore_row_order_and_duplicates(spark):
    id_str = col("id").cast("string")
    lines_df = spark.range(30_000).select(
        id_str.alias("recipe_id"),
        id_str.alias("raw_text"),
        lit("salt").alias("normalized_key"),
    )
    baseline, duplicated = (
        estimate_key_cardinalities(df).first()
        for df in (lines_df.coalesce(1), lines_df.union(lines_df).repartition(7))
    )
    assert baseline == duplicated
    assert (
        baseline.estimated_partners == 0
        and abs(baseline.estimated_spellings - 30_000) < 1_500
    )
