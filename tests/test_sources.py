"""Tests for reading input tables and for the store's transactional guarantees."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shiftbook import schemas
from shiftbook.sources.folders import CHECKPOINT_SETTING, materialise, scratch_folder
from shiftbook.sources.parquet import SPARK_ERRORS, SchemaMismatch, read_table
from shiftbook.sources.store import UNDATED, Store, Table
from tests.builders import (
    add_rows,
    make_column_renamer,
    make_column_retyper,
    rostered,
    collect_sorted_rows,
    stored,
)

NOTES = Table(
    "notes", schemas.columns(text=schemas.TEXT, day=schemas.DATE), dated_by="day"
)
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NOTES.schema)


@pytest.fixture
def store(spark, store_dir, notes):
    store = Store(spark, store_dir, {NOTES: lambda: notes(("a", MONDAY), ("b", None))})
    with store.update() as update:
        update.append(NOTES, notes(("c", TUESDAY)))
    return store


def concat_texts(df):
    return "".join(text for (text,) in collect_sorted_rows(df, "text"))


@pytest.mark.parametrize(
    ("stored", "fault"),
    [("other date", "is missing"), ("holiday_date string", "is string")],
)
def test_read_table_rejects_missing_or_mistyped_column(spark, tmp_path, stored, fault):
    path = str(tmp_path / "holidays")
    spark.createDataFrame([(None,)], stored).write.parquet(path)
    with pytest.raises(
        SchemaMismatch, match=f"holiday_date should be date but {fault}"
    ):
        read_table(spark, path, schemas.HOLIDAYS)


@pytest.mark.parametrize("name", ["a-first", "z-last"])
@pytest.mark.parametrize(
    ("alter", "fault"),
    [
        (make_column_renamer("shift_code"), "missing"),
        (make_column_retyper("shift_code"), "int"),
    ],
)
def test_schema_mismatch_identifies_single_invalid_file(
    spark, tmp_path, name, alter, fault
):
    for _ in range(20):
        add_rows(tmp_path, "roster", [rostered("A", None)])
    invalid_file = add_rows(tmp_path, "roster", [rostered("A")], name, alter)
    with pytest.raises(
        SchemaMismatch,
        match=f"{invalid_file}: shift_code should be string but is {fault}",
    ):
        read_table(spark, f"{tmp_path}/roster.parquet", schemas.ROSTER)


def test_corrupt_single_file_table_raises_original_spark_error(spark, tmp_path):
    (tmp_path / "roster.parquet").write_text(
        "These bytes are made up to be no Parquet file."
    )
    with pytest.raises(SPARK_ERRORS, match="roster.parquet is not a Parquet file"):
        read_table(spark, f"{tmp_path}/roster.parquet", schemas.ROSTER)


def test_timestamp_column_missing_from_one_file_is_not_read_as_null(spark, tmp_path):
    add_rows(tmp_path, "timesheet", [stored("A", None, None)])
    invalid_file = add_rows(
        tmp_path,
        "timesheet",
        [stored("B", "09:00", None)],
        alter=make_column_renamer("tmsht_from_date"),
    )
    with pytest.raises(
        PySparkException,
        match=f"{invalid_file}: tmsht_from_date should be timestamp_ntz but is missing",
    ):
        read_table(spark, f"{tmp_path}/timesheet.parquet", schemas.TIMESHEET).collect()


def test_read_table_supports_extra_columns_and_partition_directories(spark, tmp_path):
    def make_extra_column_transform(value):
        return lambda table: table.drop_columns("schedule_date").append_column(
            "extra", [[value]]
        )

    for day, value in ((MONDAY, 1), (TUESDAY, "one")):
        add_rows(
            tmp_path,
            "roster",
            [rostered("A")],
            f"schedule_date={day}/part",
            make_extra_column_transform(value),
        )
    roster_df = read_table(spark, f"{tmp_path}/roster.parquet", schemas.ROSTER)
    assert collect_sorted_rows(roster_df) == [
        rostered("A", day=MONDAY),
        rostered("A", day=TUESDAY),
    ]


def test_empty_directory_reads_as_empty_and_missing_directory_raises(spark, tmp_path):
    assert read_table(spark, str(tmp_path), schemas.PUNCHES).isEmpty()
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path / "missing"), schemas.PUNCHES)


def test_first_write_persists_initial_rows(spark, store, store_dir):
    assert concat_texts(Store(spark, store_dir).read(NOTES)) == "abc"


def test_read_prunes_unrequested_partitions(store):
    monday_df = store.read(NOTES, {str(MONDAY)})
    assert concat_texts(monday_df) == "a"
    assert [Path(file).parent.name for file in monday_df.inputFiles()] == [
        "period=2024-03-04"
    ]


def test_partition_overwrite_preserves_other_partitions_and_snapshot_isolation(
    store, notes
):
    snapshot_df = store.read(NOTES)
    with store.update() as update:
        update.replace(NOTES, notes(("x", MONDAY)), {str(MONDAY), UNDATED})
        assert (concat_texts(update.read(NOTES)), concat_texts(store.read(NOTES))) == (
            "cx",
            "abc",
        )
    assert (concat_texts(store.read(NOTES)), concat_texts(snapshot_df)) == ("cx", "abc")


def test_failed_write_leaves_table_readable(store):
    failing_df = store.read(NOTES).withColumn("text", F.raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"), store.update() as update:
        update.replace(NOTES, failing_df)
    assert concat_texts(store.read(NOTES)) == "abc"


def test_later_commit_of_concurrent_updates_is_rejected(store, notes):
    with pytest.raises(FileExistsError), store.update() as slow_update:
        slow_update.append(NOTES, notes(("s", MONDAY)))
        with store.update() as fast_update:
            fast_update.append(NOTES, notes(("q", MONDAY)))
    assert concat_texts(store.read(NOTES)) == "abcq"


def test_compaction_preserves_rows(store, notes):
    with store.update() as update:
        update.append(NOTES, notes(("d", TUESDAY)))
        update.compact(NOTES)
    assert concat_texts(store.read(NOTES)) == "abcd"
    assert {len(paths) for paths in store.snapshot().folders["notes"].values()} == {1}


def test_only_overwritten_directories_are_unreferenced(spark, store, notes):
    def list_unreferenced_paths():
        table_dir = store.root / NOTES.name
        written_paths = {
            (table_dir / run / partition).path
            for run in table_dir.names()
            for partition in (table_dir / run).names()
        }
        return sorted(written_paths - set(store.snapshot().paths(NOTES)))

    assert list_unreferenced_paths() == []
    with store.update() as update:
        update.replace(NOTES, notes(("x", MONDAY)), {str(MONDAY)})
    assert concat_texts(spark.read.parquet(*list_unreferenced_paths())) == "a"


def test_scratch_folder_is_under_checkpoint_dir_and_cleaned_up(spark):
    with scratch_folder(spark) as scratch_dir:
        assert materialise(spark.range(3), scratch_dir).count() == 3
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.path.startswith(checkpoint_dir)
    assert not scratch_dir.exists()
