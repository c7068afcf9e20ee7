"""Iterative graph algorithms. State is checkpointed to keep plans small and limit recomputation after executor loss."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
)

from mirepoix.operators.skew import (
    hash_bucket,
    prepare_lookup_table,
    prepare_lookup_table_with_metrics,
)
from mirepoix.scratch import materialize, materialize_with_metrics
from mirepoix.session import estimate_task_count

# PageRank targets this many edges per task, and salts each node's edges into buckets a tenth of that size.
EDGES_PER_TASK = 2_000_000
EDGES_PER_SALT = 200_000
_ITERATIONS_PER_CHECKPOINT = 5


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve acyclic ``node`` to ``target`` pointer chains, returning ``node``, final ``target`` and ``hops``.

    Pointer jumping doubles the distance covered per iteration, so a chain of length n takes about log n iterations.
    """
    paths = materialize(
        pointers.select(
            "node", "target", lit(1).alias("hops"), lit(False).alias("ended")
        )
    )
    unresolved = True
    while unresolved:
        next_paths = paths.toDF("target", "next_target", "next_hops", "next_ended")
        extended_paths = (
            paths.filter(~col("ended"))
            .join(next_paths, "target", "left")
            .select(
                "node",
                coalesce("next_target", "target").alias("target"),
                (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
                coalesce("next_ended", lit(True)).alias("ended"),
            )
        )
        paths = (
            paths.filter("ended").unionByName(extended_paths).hint("rebalance", "node")
        )
        paths, unresolved = materialize_with_metrics(paths, count_if(~col("ended")))
    return paths.drop("ended")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the smallest node connected to it.

    This alternates the large-star and small-star steps of Kiveris et al. ("Connected Components in MapReduce and
    Beyond", 2014). Neither step collects a node's adjacency list, and the number of edges never grows.
    """
    source, target = (col(name) for name in edge_list.columns)
    high = col("high")
    low = col("low")
    least = col("least")
    edges = edge_list.filter(source != target).select(
        greatest(source, target), F.least(source, target)
    )
    edges = materialize(edges.toDF("high", "low").distinct())
    while True:
        min_neighbours = prepare_lookup_table(
            edges.groupBy("high").agg(F.min(low)).toDF("low", "least")
        )
        large_star = edges.join(min_neighbours, "low", "left").select(
            high, coalesce(least, low).alias("low"), least.isNotNull().alias("moved")
        )
        changed = (bool_or("moved") | (F.min(low) != F.max(low))).alias("changed")
        stars = large_star.groupBy("high").agg(F.min(low).alias("least"), changed)
        stars, changed_count = materialize_with_metrics(stars, count_if("changed"))
        if not changed_count:
            break
        rewired_edges = (
            large_star.join(stars, "high").filter(low != least).select(low, least)
        )
        edges = materialize(
            stars.select(high, least)
            .union(rewired_edges)
            .toDF("high", "low")
            .distinct()
        )
    return (
        stars.select(high, least)
        .union(stars.select(least, least).distinct())
        .toDF("node", "component")
    )


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank on a symmetric graph of ``source``, ``target`` and ``weight``.

    Returns ``node``, ``degree``, ``strength`` and ``score``. Nodes get numeric IDs and edges are partitioned once, with
    high-degree nodes salted across several tasks. Each iteration then shuffles only scores and their partial sums.
    """
    edges, edge_count = materialize_with_metrics(edges, count("*"))
    nodes, node_count = prepare_lookup_table_with_metrics(
        edges.groupBy(col("source").alias("node"))
        .agg(count("*").alias("degree"), F.sum("weight").alias("strength"))
        .withColumn("salts", ceil(col("degree") / EDGES_PER_SALT).cast("int"))
        .withColumn("number", monotonically_increasing_id()),
        greatest(count("*"), lit(1)),
    )
    transitions = (
        edges.join(nodes.withColumnRenamed("node", "source"), "source")
        .select(
            col("number").alias("source"),
            hash_bucket("target", col("salts")).alias("salt"),
            col("target").alias("node"),
            (col("weight") / col("strength")).alias("share"),
        )
        .join(nodes.select("node", "number", "salts"), "node")
        .drop("node")
        .repartition(
            estimate_task_count(edges.sparkSession, edge_count, EDGES_PER_TASK),
            "source",
            "salt",
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    scores = nodes.select("number", "salts", lit(1 / node_count).alias("score"))
    try:
        for iteration in range(1, iterations + 1):
            salt = explode(sequence(lit(0), col("salts") - 1))
            salted_scores = scores.select(
                col("number").alias("source"), salt.alias("salt"), "score"
            )
            incoming_score = F.sum(col("score") * col("share"))
            scores = (
                transitions.join(salted_scores.hint("shuffle_hash"), ["source", "salt"])
                .groupBy("number", "salts")
                .agg(
                    ((1 - damping) / node_count + damping * incoming_score).alias(
                        "score"
                    )
                )
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        transitions.unpersist()
    return nodes.join(scores, ["number", "salts"]).drop("number", "salts")
