"""Recovery drills: scripted failures that prove the pipeline's guarantees on real data.

Each drill takes the raw rows of two deliveries, runs the pipeline over them
with a failure injected at a chosen stage, and returns the silver table so
the outcome can be checked against a failure-free run.  Stages are those a
run reports to its hook: ``read``, ``written`` (data files exist, batch not
yet published), ``committed`` (batch published, mark not yet stored) and
``marked``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators.cleaning import DEFAULT_CAP
from silverline.plans import runs


class InjectedFailure(RuntimeError):
    """The failure a drill injects."""


def fail_at(stage: str) -> Callable[[str], None]:
    """A run hook that raises ``InjectedFailure`` when the run reaches ``stage``."""

    def hook(reached: str) -> None:
        if reached == stage:
            raise InjectedFailure(f"injected failure at stage {stage!r}")

    return hook


def retry_after_failed_commit(
    spark: SparkSession,
    first: DataFrame,
    second: DataFrame,
    warehouse: runs.Warehouse,
    cap: int = DEFAULT_CAP,
    fail_stage: str = "written",
) -> DataFrame:
    """Full run over ``first``; an incremental run over both deliveries fails at
    ``fail_stage`` and is retried.  Returns silver with ``batch`` (1 full, 2 incremental).

    Each batch's rows appear once: a failure before the commit leaves an
    unpublished attempt, and a failure after it is repaired by restoring the
    mark from the commit record, so the retry reads nothing twice.
    """
    runs.run_full_snapshot(spark, first, warehouse, cap)
    both = first.unionByName(second)
    try:
        runs.run_incremental(spark, both, warehouse, cap, hook=fail_at(fail_stage))
    except InjectedFailure:
        pass
    runs.run_incremental(spark, both, warehouse, cap)
    return warehouse.silver.read(with_batch=True)


def failed_full_recovery(
    spark: SparkSession,
    first: DataFrame,
    second: DataFrame,
    warehouse: runs.Warehouse,
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """Full run over ``first``; a full run over both deliveries fails during its write;
    an incremental run is refused; a full run over both succeeds.

    Returns the silver rows after the failed run (step 2, equal to the first
    run's output) and after the final run (step 4), with ``step``.
    """
    both = first.unionByName(second)
    runs.run_full_snapshot(spark, first, warehouse, cap)
    try:
        runs.run_full_snapshot(spark, both, warehouse, cap, hook=fail_at("written"))
    except InjectedFailure:
        pass
    after_failure = warehouse.silver.read()
    try:
        runs.run_incremental(spark, both, warehouse, cap)
        raise AssertionError("an incremental run was accepted after a failed full run")
    except runs.RunRefused:
        pass
    runs.run_full_snapshot(spark, both, warehouse, cap)
    recovered = warehouse.silver.read()
    return after_failure.withColumn("step", F.lit(2)).unionByName(recovered.withColumn("step", F.lit(4)))
