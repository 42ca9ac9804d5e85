"""Tests for the stored output and idempotency of the recompute, payroll, loading and repair jobs."""

from datetime import date

from shiftbook.operators.punches import stage_punches
from shiftbook.plans import loading
from shiftbook.plans.payroll import monthly_payroll_extract
from shiftbook.plans.recompute import DERIVED_COLUMNS, recompute_timesheet
from shiftbook.sources.store import Store
from shiftbook.sources.tables import TIMESHEET, Tables
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    DAY,
    add_rows,
    at,
    collect_multiset,
    punch,
    collect_sorted_rows,
    stored,
)

# One row per processing outcome; the invalid time is synthetic test data.
PUNCHES_FOR_EACH_OUTCOME = [
    punch("A", "18:00"),
    punch("A", "25:00"),
    punch(None, "09:00"),
    punch("nobody", "09:00"),
]


def test_recompute_changes_only_derived_columns_and_is_idempotent(
    spark, awkward_dir, store_dir
):
    corrections = collect_multiset(
        recompute_timesheet(spark, awkward_dir, store_dir),
        "prim_guid",
        *DERIVED_COLUMNS,
    )
    before_df = Tables(spark, awkward_dir).timesheet
    after_df = Store(spark, store_dir).read(TIMESHEET)

    assert collect_multiset(after_df.drop(*DERIVED_COLUMNS)) == collect_multiset(
        before_df.drop(*DERIVED_COLUMNS)
    )
    assert (
        collect_multiset(after_df, "prim_guid", *DERIVED_COLUMNS)
        - collect_multiset(before_df, "prim_guid", *DERIVED_COLUMNS)
        == corrections
    )
    assert recompute_timesheet(spark, awkward_dir, store_dir).isEmpty()


def test_payroll_rerun_overwrites_only_extracted_month_partitions(
    spark, tables, store_dir
):
    def build_approved_row(day, minutes):
        return stored(
            "A", None, None, day, regular_hours=minutes, timesheet_status="AUTH"
        )

    february_date = date(2024, 2, 29)
    monthly_payroll_extract(
        spark,
        tables(
            timesheet=[build_approved_row(february_date, 1), build_approved_row(DAY, 2)]
        ),
        store_dir,
    )
    store = Store(spark, store_dir)
    rerun_df = monthly_payroll_extract(
        spark, tables(timesheet=[build_approved_row(DAY, 3)]), store_dir
    )

    assert collect_sorted_rows(rerun_df, "regular_minutes") == [(3,)]
    paths_by_month = store.snapshot().folders["payroll_extract"]
    assert {month: len(paths) for month, paths in paths_by_month.items()} == {
        "2024-02-01": 1,
        "2024-03-01": 1,
    }


def test_export_loading_is_idempotent(spark, tables, store_dir):
    # The second line is deliberately truncated.
    data_dir = tables(
        punch_exports=[("a.csv", 'A,2024-03-04,"09:00",\r\nB,2024-03\r\n')]
    )
    for _ in range(2):
        assert loading.load_punch_exports(spark, data_dir, store_dir).count() == 2

    store = Store(spark, store_dir)
    assert collect_sorted_rows(store.read(loading.LANDING)) == [
        punch("A", "09:00", None)
    ]
    assert collect_sorted_rows(store.read(loading.BAD_LINES)) == [
        ("a.csv", "B,2024-03")
    ]


def test_new_content_with_existing_file_name_is_loaded(spark, tables, tmp_path):
    data_dir = tables()
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for content in (
        "A,2024-03-04,09:00,IN",
        "B,2024-03-05,10:00,IN\ncut",
        "A,2024-03-04,09:00,IN",
    ):
        add_rows(data_dir, "punch_exports", [("export.csv", content)])
        (export_dir / "export.csv").write_text(content)
        from_table_df = loading.load_punch_exports(spark, data_dir, f"{tmp_path}/texts")
        from_files_df = loading.load_punch_files(
            spark, str(export_dir), f"{tmp_path}/files"
        )
    assert collect_sorted_rows(from_table_df, "employee_code", "bad_line") == [
        (None, "cut"),
        ("A", None),
        ("B", None),
    ]
    assert collect_multiset(from_files_df) == collect_multiset(from_table_df)


def test_loading_from_files_matches_loading_from_export_table(spark, tables, tmp_path):
    exports = [
        (f"{name} +1%.csv", content)
        for name, content in generate_edge_case_tables(1)["punch_exports"]
        if content
    ]
    for name, content in exports:
        (tmp_path / name).write_bytes(content.encode())
    from_table_df = loading.load_punch_exports(spark, tables(punch_exports=exports))
    assert collect_multiset(
        loading.load_punch_files(spark, str(tmp_path))
    ) == collect_multiset(from_table_df)


def test_repaired_punches_can_be_reingested(spark, tables, store_dir):
    # Synthetic test data with alternative formats and an invalid date.
    raw_datetimes = [
        ("04/03/2024", "12:05:00 AM"),
        ("20240304", "9:05:01.25"),
        ("30/02/2024", "09:00"),
    ]
    data_dir = tables(
        punches=[("A", day, time, "IN", "a.csv") for day, time in raw_datetimes]
    )
    repaired_df = loading.repair_punch_formats(spark, data_dir, store_dir)

    expected_times = [(at("00:05"),), (at("09:05:01.25"),)]
    assert collect_sorted_rows(repaired_df, "repaired_time") == [
        (None,),
        *expected_times,
    ]
    stored_df = Store(spark, store_dir).read(loading.REPAIRED_PUNCHES)
    assert (
        collect_sorted_rows(stage_punches(stored_df), "attendance_date_time")
        == expected_times
    )
    assert collect_multiset(stored_df, "file_name1") == {("a.csv.repaired",): 2}
