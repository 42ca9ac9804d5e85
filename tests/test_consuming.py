"""Test that every landed row is merged or logged exactly once, regardless of file name or run outcome."""

import os
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JError

from shiftbook.catalog import get_entry_points
from shiftbook.config import RunContext
from shiftbook.plans import consuming
from shiftbook.plans.batch import LEDGER, record_file_outcomes
from shiftbook.plans.resume import resume_pending_files
from shiftbook.plans.steps import pending_punches
from shiftbook.sources.store import Store
from shiftbook.sources.tables import FAILURES, TIMESHEET, Tables
from tests.builders import (
    add_rows,
    punch,
    collect_sorted_rows,
    build_master_tables,
    stored,
)


def corrupt_file(path):
    """Overwrite a file with dummy bytes, preserving its size and timestamps."""
    original_stat = os.stat(path)
    Path(path).write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.mark.parametrize("name", ["resume_pending_files"])
def test_ingests_second_delivery_with_null_or_reused_file_name(
    spark, tables, store_dir, name
):
    def make_punches(time):
        return [punch("A", time, file="export.csv"), punch("B", time, file=None)]

    job = get_entry_points()[name]
    data_dir = tables(punches=make_punches("09:00"), **build_master_tables("A", "B"))
    job(spark, data_dir, store_dir)
    add_rows(data_dir, "punches", make_punches("18:00"))
    job(spark, data_dir, store_dir)

    worked_minutes = collect_sorted_rows(
        Store(spark, store_dir).read(TIMESHEET), "employee_code", "regular_hours"
    )
    assert worked_minutes == [("A", 540), ("B", 540)]


def test_compacts_logs_without_rewriting_earlier_months(
    spark, tables, store_dir, monkeypatch
):
    monkeypatch.setattr(consuming, "MAX_LOG_FOLDERS", 1)
    data_dir = tables()
    store = Store(spark, store_dir)

    def ingest_invalid_file(run):
        add_rows(data_dir, "punches", [punch("A", "made up")])
        landing = Tables(spark, data_dir).landing
        consuming.run_on_batch(
            store,
            landing,
            run,
            lambda update, batch: record_file_outcomes(
                update, batch.landed, batch.files, run
            ),
        )
        return store.snapshot()

    run_dates = [date(2024, 4, 30), date(2024, 5, 1), date(2024, 5, 2)]
    april_snapshot, _, may_snapshot = (
        ingest_invalid_file(RunContext(day)) for day in run_dates
    )
    assert len(may_snapshot.paths(consuming.CONSUMED_DELIVERIES)) == 1
    assert pending_punches(spark, data_dir, store_dir).isEmpty()
    for table in (LEDGER, FAILURES):
        assert may_snapshot.paths(table)[:-1] == april_snapshot.paths(table)
        assert collect_sorted_rows(may_snapshot.read(table), "run_date") == [
            (day,) for day in run_dates
        ]


def raise_job_cancellation(spark):
    sc = spark.sparkContext
    sc.setJobGroup("called off", "a job that its operator cancels")
    sc._jsc.sc().cancelJobGroupAndFutureJobs("called off")
    try:
        spark.range(1).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def raise_py4j_error(spark):
    # Simulate the error raised when Ctrl-C interrupts a write.
    raise Py4JError("An error occurred while calling o1.parquet")
