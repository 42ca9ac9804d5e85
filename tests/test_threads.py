"""Tests for running steps concurrently."""

from threading import Barrier, Event

import pytest

from shiftbook.threads import run_concurrently


def test_steps_run_concurrently_and_inherit_job_group(spark):
    sc = spark.sparkContext
    start_barrier = Barrier(2, timeout=30)

    def count_rows(num_rows):
        start_barrier.wait()
        return len(spark.range(num_rows).collect())

    sc.setJobGroup("two counts", "side by side")
    counts = run_concurrently(spark, lambda: count_rows(3), lambda: count_rows(5))
    sc.setLocalProperty("spark.jobGroup.id", None)

    assert counts == [3, 5]
    assert len(sc.statusTracker().getJobIdsForGroup("two counts")) == 2


def test_error_is_raised_only_after_all_steps_finish(spark):
    failure_event, counts = Event(), []

    def fail_immediately():
        failure_event.set()
        raise OSError("first")

    def count_then_fail():
        failure_event.wait(30)
        counts.append(spark.range(7).count())
        raise ValueError("second")

    with pytest.raises(OSError, match="first"):
        run_concurrently(spark, fail_immediately, count_then_fail)
    assert counts == [7]
