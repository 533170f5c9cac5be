"""Measure the input rows and shuffle bytes of Spark jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionCost:
    rows_read: int = 0
    bytes_shuffled: int = 0


@contextmanager
def counting_cost(spark: SparkSession) -> Iterator[ExecutionCost]:
    """Measure the jobs that run within the block, on any thread. The yielded cost is populated when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids() -> set[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    cost = ExecutionCost()
    initial_job_ids = get_job_ids()
    yield cost
    for stage_id in {
        stage_id
        for job_id in get_job_ids() - initial_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # A stage may be missing, as Spark evicts skipped stages from the status store first.
        if tracker.getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            cost.rows_read += stage.inputRecords()
            cost.bytes_shuffled += stage.shuffleWriteBytes()
