"""Tests for the stored output and idempotency of landing table archiving and timesheet rebooking."""

from shiftbook.operators.merge import UNIT_COLUMNS
from shiftbook.plans.archiving import (
    ARCHIVED_PUNCHES,
    LOST_PUNCHES,
    WAITING_PUNCHES,
    archive_consumed_punches,
)
from shiftbook.plans.deliveries import land_and_process
from shiftbook.plans.rebooking import TIMESHEET_QUARANTINE, rebook_timesheet
from shiftbook.schemas import PUNCHES
from shiftbook.sources.store import Store
from shiftbook.sources.tables import FAILURES, TIMESHEET, Tables
from tests.builders import (
    DAY,
    add_rows,
    assigned,
    at,
    collect_multiset,
    punch,
    collect_sorted_rows,
    build_master_tables,
    stored,
)


def test_consumed_punches_are_archived_or_recovered_once(spark, tables, store_dir):
    failed_punch = punch("A", "07:00", None)
    in_range_punch = punch("A", "18:00")
    out_of_range_punch = punch("A", "18:00:00.001")
    pending_punch = punch("A", "12:00", file="b.csv")
    null_file_punch = punch("A", "12:00", file=None)
    data_dir = tables(
        punches=[
            failed_punch,
            in_range_punch,
            in_range_punch,
            out_of_range_punch,
            punch("A", "made up"),
            punch("stranger", "12:00"),
            pending_punch,
            null_file_punch,
        ],
        punch_files=[("a.csv", "S", at("19:00"), at("20:00"))],
        failures=[(*failed_punch, DAY, "F", 90, "fault")] * 2,
        assignments=[assigned("A"), assigned("A", 2)],
        timesheet=[
            stored("A", "09:00", "18:00"),
            stored("A ", "10:00", "18:00", master_ou=7),
        ],
    )
    store = Store(spark, store_dir)
    consumed_file_summary = ("a.csv", 6, 0, 1, 1, 2, 2)
    first_result = collect_sorted_rows(
        archive_consumed_punches(spark, data_dir, store_dir)
    )
    assert first_result == [
        (None, 1, 1, 0, 0, 0, 0),
        consumed_file_summary,
        ("b.csv", 1, 1, 0, 0, 0, 0),
    ]

    add_rows(data_dir, "punch_files", [("b.csv", "S", at("21:00"), at("22:00"))])
    second_result = collect_sorted_rows(
        archive_consumed_punches(spark, data_dir, store_dir)
    )
    assert second_result == [
        first_result[0],
        consumed_file_summary,
        ("b.csv", 1, 0, 0, 0, 1, 0),
    ]
    assert collect_sorted_rows(store.read(LOST_PUNCHES)) == [
        out_of_range_punch,
        punch("A", "made up"),
    ]
    assert collect_sorted_rows(store.read(WAITING_PUNCHES)) == [null_file_punch]
    assert store.read(ARCHIVED_PUNCHES).count() == 5


def test_rebooking_keeps_one_row_per_employee_day_and_quarantines_the_rest(
    spark, tables, store_dir
):
    timesheet = [
        stored(
            "A",
            "09:30",
            "12:00",
            prim_guid="newest",
            row_version=9,
            timesheet_status="PA",
        ),
        stored(
            "A ",
            "10:00",
            None,
            prim_guid="approved",
            row_version=0,
            timesheet_status="AUTH ",
            master_ou=7,
        ),
        stored(
            "A", None, "19:00", prim_guid="a versionless one", timesheet_status="AUTH"
        ),
        stored("B", "09:00", "10:00", prim_guid="fine"),
        stored("B", "09:00", "10:00", prim_guid="two homes", master_ou=7),
        stored("B", None, None, prim_guid="undated", tmsht_date=None),
    ]
    master_tables = build_master_tables("A", "B")
    master_tables["assignments"] += [assigned("A", None), assigned("B", 2)]
    data_dir = tables(timesheet=timesheet, **master_tables)
    store = Store(spark, store_dir)

    changed_rows = collect_sorted_rows(rebook_timesheet(spark, data_dir, store_dir))
    assert changed_rows[1] == (
        "approved",
        "rewritten",
        None,
        1,
        at("09:30"),
        at("19:00"),
        "GEN",
        570,
        30,
        30,
        -60,
        "EXOK",
    )
    expected_quarantined = [
        ("a versionless one", "absorbed", "approved"),
        ("newest", "absorbed", "approved"),
    ]
    expected_quarantined += [
        ("two homes", "unplaced", None),
        ("undated", "unplaced", None),
    ]
    assert [
        row[:3] for row in changed_rows if row != changed_rows[1]
    ] == expected_quarantined
    assert collect_sorted_rows(
        store.read(TIMESHEET), "prim_guid", "clock_in_date", *UNIT_COLUMNS
    ) == [
        ("approved", at("09:30"), 1, 1, 1, 1, 1),
        ("fine", at("09:00"), 1, None, None, None, None),
    ]
    quarantined = collect_multiset(
        store.read(TIMESHEET_QUARANTINE), *TIMESHEET.schema.fieldNames()
    )
    assert quarantined.total() == 4 and quarantined <= collect_multiset(
        Tables(spark, data_dir).timesheet
    )

    assert rebook_timesheet(spark, data_dir, store_dir).isEmpty()
    assert store.snapshot().version == 1


def test_upserted_rows_list_their_source_deliveries(spark, tables, store_dir):
    input_tables = Tables(spark, tables(**build_master_tables("A", "B")))
    malformed_punch = punch("B", "made up", file="b.csv")
    deliveries = [
        [punch("A", "09:00"), punch("B", "09:00"), malformed_punch],
        [punch("A", "18:00"), malformed_punch],
    ]
    store = input_tables.store(store_dir)
    delivery_dfs = [spark.createDataFrame(rows, PUNCHES) for rows in deliveries]
    upserted_df = land_and_process(store, delivery_dfs, input_tables.masters, DAY)
    assert collect_sorted_rows(
        upserted_df, "employee_code", "regular_hours", "deliveries"
    ) == [("A", 540, [1, 2]), ("B", 0, [1])]
    assert store.read(FAILURES).count() == 2
