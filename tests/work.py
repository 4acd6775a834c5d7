"""Helpers for measuring Spark jobs using their stage metrics."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Job count and input, output and shuffle metrics for a group of Spark jobs.

    `rows_per_task` is the highest per-stage mean of shuffle records read per task.
    """

    jobs: int = 0
    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    rows_per_task: float = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics for the Spark jobs run in the `with` block. They are populated when the block exits."""
    metrics = JobMetrics()
    group_id = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setJobGroup(group_id, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(group_id)
    metrics.jobs = len(job_ids)
    for stage in map(
        status_store.lastStageAttempt,
        {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        },
    ):
        metrics.rows_read += stage.inputRecords()
        metrics.rows_written += stage.outputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()
        metrics.rows_per_task = max(
            metrics.rows_per_task, stage.shuffleReadRecords() / max(stage.numTasks(), 1)
        )
