"""Community detection on weighted graphs using Louvain modularity optimization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from mirepoix.convergence import warn_unsettled
from mirepoix.operators.skew import (
    hash_bucket,
    prepare_lookup_table,
    prepare_lookup_table_with_metrics,
)
from mirepoix.scratch import materialize, materialize_with_metrics

# Percentage of nodes allowed to move per sweep. Moving all at once makes neighbours oscillate between communities.
_MOVE_SAMPLE_PERCENT = 70


def _score_moves(edges: DataFrame, labels: DataFrame, total_weight: float) -> DataFrame:
    """Return each labelled node's current community (``own``), best candidate (``choice``) and modularity terms.

    Candidates are the communities of the node and its neighbours. ``surplus`` is the node's contribution to the
    current modularity and ``regret`` is the gain from moving it, both multiplied by ``total_weight``.
    """
    community = col("community")
    strength = col("strength")
    volume = col("volume")
    non_loop_weight = when(col("source") != col("target"), col("weight")).otherwise(0)
    node_community_weights = (
        edges.join(labels.select(col("node").alias("target"), community), "target")
        .select(
            col("source").alias("node"),
            community,
            "weight",
            non_loop_weight.alias("pull"),
        )
        .union(labels.select("node", community, lit(0), lit(0)))
        .groupBy("node", "community")
        .agg(F.sum("weight").alias("weight"), F.sum("pull").alias("pull"))
    )
    volumes = prepare_lookup_table(
        labels.groupBy("community").agg(F.sum(strength).alias("volume"))
    )
    is_current = community == col("own")
    gain = col("pull") - strength / total_weight * (
        volume - when(is_current, strength).otherwise(0)
    )
    return (
        node_community_weights.join(
            labels.select("node", strength, community.alias("own")), "node"
        )
        .join(volumes, "community")
        .groupBy("node", "strength", "own")
        .agg(
            F.max(struct(gain, is_current, community))["community"].alias("choice"),
            F.sum(
                when(is_current, col("weight") - strength / total_weight * volume)
            ).alias("surplus"),
            (F.max(gain) - F.max(when(is_current, gain))).alias("regret"),
        )
    )


def _move_nodes(
    edges: DataFrame, total_weight: float, min_gain: float, max_sweeps: int
) -> tuple[DataFrame, float]:
    """Run the Louvain local moving phase and return the best community assignment found and its modularity."""
    nodes = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    labels = prepare_lookup_table(nodes.withColumn("community", col("node")))
    best_labels = labels
    best_modularity = float("-inf")
    for sweep in range(max_sweeps):
        can_move = hash_bucket(struct("node", lit(sweep)), 100) < _MOVE_SAMPLE_PERCENT
        next_community = when(can_move, col("choice")).otherwise(col("own"))
        moves = (
            _score_moves(edges, labels, total_weight)
            .withColumn("community", next_community)
            .drop("own", "choice")
        )
        next_labels, scaled_modularity, scaled_gain = prepare_lookup_table_with_metrics(
            moves, F.sum("surplus"), F.sum("regret")
        )
        if scaled_modularity / total_weight > best_modularity + 1e-9:
            best_labels = labels
            best_modularity = scaled_modularity / total_weight
        if scaled_gain / total_weight < min_gain:
            break
        labels = next_labels
    else:
        warn_unsettled("The search for communities", max_sweeps)
    return best_labels.select("node", "community"), best_modularity


def find_communities(
    edges: DataFrame, min_gain: float = 0.02, max_sweeps: int = 20
) -> DataFrame:
    """Detect communities in a symmetric graph of ``source``, ``target`` and ``weight``.

    Returns ``node``, ``community`` and ``community_size``. A community's ID is its smallest node. Once the estimated
    modularity gain from moving single nodes drops below ``min_gain``, communities are aggregated into the nodes of a
    smaller graph and the process repeats. Labels only propagate along edges, so disconnected nodes never share a
    community. The result is deterministic for integer weights. Warns if a level has not converged after ``max_sweeps``.
    """
    edges, total_weight = materialize_with_metrics(edges, F.sum("weight"))
    if not total_weight:
        return edges.select("source", "target", "weight").toDF(
            "node", "community", "community_size"
        )
    labels, modularity = _move_nodes(edges, float(total_weight), min_gain, max_sweeps)
    members, gain = labels, modularity
    while gain >= min_gain:
        edges = materialize(
            edges.join(labels.toDF("source", "from"), "source")
            .join(labels.toDF("target", "to"), "target")
            .groupBy(col("from").alias("source"), col("to").alias("target"))
            .agg(F.sum("weight").alias("weight"))
        )
        labels, merged_modularity = _move_nodes(
            edges, float(total_weight), min_gain, max_sweeps
        )
        members = materialize(
            members.toDF("node", "part")
            .join(labels.toDF("part", "community"), "part")
            .drop("part")
        )
        gain = merged_modularity - modularity
        modularity = merged_modularity
    communities = members.groupBy("community").agg(
        F.min("node").alias("name"), count("*").alias("community_size")
    )
    return (
        members.join(prepare_lookup_table(communities), "community")
        .drop("community")
        .withColumnRenamed("name", "community")
    )
