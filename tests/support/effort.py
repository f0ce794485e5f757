"""Collect Spark stage metrics (rows read, rows written and peak memory) for a block of code."""

from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4


@contextmanager
def effort(spark):
    """Yield metrics populated on exit: rows ``read``, rows ``written`` and peak execution ``memory`` in bytes."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.read = sum(stage.inputRecords() for stage in stages)
    metrics.written = sum(stage.outputRecords() for stage in stages)
    metrics.memory = max((stage.peakExecutionMemory() for stage in stages), default=0)
