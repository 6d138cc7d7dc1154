"""Helpers for fault injection and for inspecting Spark jobs, plans and output files."""

import re
import uuid
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from tripflow.operators.joins import BROADCAST_SETTING

NO_BROADCAST_CONF = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at(owner, name: str, call: int = 1):
    """Patch a function or method to raise :class:`SimulatedJobFailure` instead of its n-th call."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedJobFailure(name)
        return original(*args, **kwargs)

    with patch.object(owner, name, fail_on_nth_call):
        yield


def get_parquet_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``directory``."""
    mtimes = {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }
    assert mtimes, f"{directory} holds no files"
    return mtimes


def count_spark_jobs(spark, action) -> int:
    """Count the Spark jobs triggered by ``action``."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    scala_context = sc._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    return len(scala_context.statusTracker().getJobIdsForTag(job_tag))


def capture_write_plans(spark, action, path_pattern: str) -> list[str]:
    """Run ``action`` and return the physical plans of writes to paths matching ``path_pattern``."""
    sc = spark.sparkContext
    job_description = uuid.uuid4().hex
    sc.setJobDescription(job_description)
    try:
        action()
    finally:
        sc.setJobDescription(None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    executions = status_store.executionsList().takeRight(100)
    action_executions = (
        execution
        for execution in map(executions.apply, range(executions.size()))
        if execution.description() == job_description
    )
    write_pattern = (
        rf"InsertIntoHadoopFsRelationCommand\s+Input.*\s+Arguments: [^,]*{path_pattern}"
    )
    plans = [
        plan
        for execution in action_executions
        if re.search(write_pattern, plan := execution.physicalPlanDescription())
    ]
    assert plans, f"nothing was written to {path_pattern}"
    return plans


def has_sort_in_write_plan(spark, action, path_pattern: str) -> bool:
    """Check :func:`capture_write_plans` output for a sort, which buffers all of a task's rows."""
    return any(
        re.search(r"\) Sort\b", plan)
        for plan in capture_write_plans(spark, action, path_pattern)
    )
