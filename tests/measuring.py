"""Collect input and shuffle metrics for the Spark jobs run in a block of code."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_METRICS = ("inputRecords", "inputBytes", "shuffleWriteRecords", "shuffleWriteBytes")


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of totals keyed by Spark stage metric name, populated when the block exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        totals.update({name: getattr(attempt, name)() for name in _METRICS})
