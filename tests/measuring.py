"""Helpers for collecting task and broadcast metrics from Spark's in-process status store."""

import uuid
from contextlib import contextmanager
from typing import NamedTuple


class TaskMetrics(NamedTuple):
    shuffled_in: int
    shuffled_out: int
    written: int


@contextmanager
def tasks_run(session):
    """Yield a list that is filled on exit with the row counts of each task this thread started."""
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    tasks = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield tasks
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        task_iter = store.taskList(stage_id, 0, 1000).iterator()
        while task_iter.hasNext():
            metrics = task_iter.next().taskMetrics().get()
            shuffle_read = metrics.shuffleReadMetrics()
            shuffle_write = metrics.shuffleWriteMetrics()
            output_rows = metrics.outputMetrics().recordsWritten()
            tasks.append(
                TaskMetrics(
                    shuffle_read.recordsRead(),
                    shuffle_write.recordsWritten(),
                    output_rows,
                )
            )


@contextmanager
def broadcasts_run(session):
    """Yield a list that is filled on exit with the input row count of each broadcast exchange this thread triggered."""
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    row_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield row_counts
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for job_id in tracker.getJobIdsForGroup(job_group):
        if "broadcast exchange" in store.job(job_id).jobTags().toString():
            stage = store.lastStageAttempt(max(tracker.getJobInfo(job_id).stageIds))
            row_counts.append(stage.inputRecords() + stage.shuffleReadRecords())


def count_broadcasts(session, func):
    """Count the broadcast variables created while ``func`` runs; each scan and stage creates one."""
    jsc = session.sparkContext._jsc
    start_id = jsc.broadcast(0).id()
    func()
    return jsc.broadcast(0).id() - start_id - 1
