"""Test delivery schema validation, corruption detection, row reconciliation and landing partitions."""

import os

import pyarrow as pa
import pytest

from shiftbook.config import RunContext
from shiftbook.plans.consuming import run_on_pending
from shiftbook.plans.steps import scan_punches
from shiftbook.schemas import PUNCHES
from shiftbook.sources import landing
from shiftbook.sources.inspection import find_damaged, find_unfit
from shiftbook.sources.landing import Landing
from shiftbook.sources.store import Store
from shiftbook.sources.tables import FAILURES, Tables
from tests.builders import (
    add_rows,
    corrupt_row_group,
    punch,
    make_column_renamer,
    make_column_retyper,
)


def test_footer_check_detects_schema_mismatches_and_allows_nulls(spark, tmp_path):
    def write_delivery(**options):
        return (
            f"file:{add_rows(tmp_path, 'punches', [punch('A', None, None)], **options)}"
        )

    valid_paths = [write_delivery() for _ in range(40)]
    schema_changes = (
        make_column_renamer("io_flag"),
        make_column_retyper("io_flag"),
        make_column_retyper("io_flag", pa.binary()),
    )
    invalid_paths = [write_delivery(alter=change) for change in schema_changes]
    mismatches = find_unfit(
        spark, [invalid_paths[0], *valid_paths, *invalid_paths[1:]], PUNCHES
    )
    assert {
        mismatch.path: mismatch.cause.split()[-1] for mismatch in mismatches
    } == dict(zip(invalid_paths, ["missing", "int", "binary"]))


def test_checksum_detects_corruption_in_decodable_file(spark, tmp_path):
    write_options = {
        "compression": "none",
        "write_page_checksum": True,
        "write_statistics": False,
    }
    valid_path, corrupt_path = (
        add_rows(tmp_path, "punches", [punch("A" * 60, "09:00")], **write_options)
        for _ in range(2)
    )
    corrupt_row_group(corrupt_path, offset=50)
    [failure] = find_damaged(
        spark, [f"file:{valid_path}", f"file:{corrupt_path}"], PUNCHES
    )
    assert failure.path == f"file:{corrupt_path}" and "checksum" in failure.cause


@pytest.fixture
def consume(spark, tmp_path, store_dir, monkeypatch):
    """Provide a function that ingests pending rows from ``tmp_path``.

    The function returns their sorted employee codes and the number of delivery files listed.
    """
    original_deliveries = Landing.deliveries
    listings = []
    monkeypatch.setattr(
        Landing,
        "deliveries",
        lambda self: listings.append(original_deliveries(self)) or listings[-1],
    )

    def ingest_pending():
        ingested_rows = []
        source = Tables(spark, str(tmp_path)).landing
        run_on_pending(
            Store(spark, store_dir),
            source,
            RunContext(),
            lambda _, df: ingested_rows.extend(df.collect()),
        )
        return sorted(row.employee_code for row in ingested_rows), len(
            listings[-1].inputFiles()
        )

    return ingest_pending


def add_punch_to_partition(folder, period, employee="A"):
    return add_rows(
        folder, "punches", [punch(employee, "09:00")], f"arrived={period}/part"
    )


def test_file_listing_stays_bounded_as_partitions_close_and_includes_late_arrivals(
    tmp_path, consume
):
    steady_state_file_count = landing.OPEN_PERIODS + landing.SWEPT_PERIODS
    for periods in (range(10, 20), range(20, 60)):
        for period in periods:
            add_punch_to_partition(tmp_path, period)
        assert len(consume()[0]) == len(periods)
        assert consume() == ([], steady_state_file_count)

    add_punch_to_partition(tmp_path, 10, "late")
    add_punch_to_partition(tmp_path, "11/reader", "nested")
    add_rows(tmp_path, "punches", [punch("loose", "09:00")])
    assert consume() == (["late", "loose", "nested"], steady_state_file_count + 5)
    add_punch_to_partition(tmp_path, "11/reader", "nested again")
    assert consume()[0] == ["nested again"]


def test_partition_rescan_finds_late_arrival_when_directory_mtime_is_unchanged(
    tmp_path, consume
):
    oldest_partition, *_ = (
        add_punch_to_partition(tmp_path, period).parent
        for period in range(landing.OPEN_PERIODS + landing.SWEPT_PERIODS)
    )
    os.utime(oldest_partition, (0, 0))
    consume()
    add_punch_to_partition(tmp_path, 0, "late")
    os.utime(oldest_partition, (0, 0))
    assert consume()[0] == ["late"]
