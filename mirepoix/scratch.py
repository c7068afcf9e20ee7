"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``. Only a one-process session may leave that setting out."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="mirepoix-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint.

    Spark cleans up the checkpoint once it is no longer referenced. The result is bound to ``spark``, which defaults
    to the session of ``df``.
    """
    spark = spark or df.sparkSession
    scratch_root(spark)
    checkpoint_jdf = df.checkpoint()._jdf
    checkpoint_rdd = checkpoint_jdf.logicalPlan().rdd()
    cleaner = spark._jsc.sc().cleaner()
    if cleaner.isDefined():
        cleaner.get().registerRDDCheckpointDataForCleanup(
            checkpoint_rdd, checkpoint_rdd.id()
        )
    # A checkpoint inherits its plan's size estimate, and joins multiply these estimates. In iterative jobs the value
    # soon reaches millions of digits and stalls query planning, so wrap the RDD in a new DataFrame without statistics.
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            checkpoint_rdd, checkpoint_jdf.schema(), False
        ),
        spark,
    )


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Materialize ``df`` and return it followed by the values of ``aggregates``, computed in the same pass."""
    observation_name = uuid.uuid4().hex
    observed_df = df.observe(
        observation_name,
        *[aggregate.alias(f"value_{i}") for i, aggregate in enumerate(aggregates)],
    )
    materialized_df = materialize(observed_df)
    # Read the metrics directly: an Observation would block on a listener event, which a busy cluster may drop.
    metrics = (
        observed_df._jdf.queryExecution().observedMetrics().apply(observation_name)
    )
    return materialized_df, *(metrics.get(i) for i in range(len(aggregates)))
