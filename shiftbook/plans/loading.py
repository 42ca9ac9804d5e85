"""Load time clock exports into the landing table, and repair punches in non-standard formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.functions import punch_text
from shiftbook.operators.joins import join_null_safe
from shiftbook.operators.punches import (
    ERR_INVALID_DATE,
    ERR_INVALID_TIME,
    punch_error_code,
)
from shiftbook.schemas import PUNCHES, TEXT, TIME, columns
from shiftbook.sources.exports import (
    FILE_KEY,
    explode_export_lines,
    read_file_lines,
    parse_lines,
)
from shiftbook.sources.store import Store, Table
from shiftbook.sources.tables import LANDING, Tables

BAD_LINES = Table("bad_lines", columns(file_name1=TEXT, bad_line=TEXT))
LOADED_FILES = Table("loaded_files", columns(file_name1=TEXT, digest=TEXT))
FORMAT_ERRORS = Table("format_faults", columns(PUNCHES, repaired_time=TIME))
REPAIRED_PUNCHES = Table("repaired_punches", PUNCHES)


def load_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Load lines from new files into the landing table, and quarantine malformed lines.

    A known file name with new content counts as a new file. Returns everything the store has loaded:
    the landing rows, and the malformed lines with null punch values.
    """
    with store.update() as update:
        new_lines = join_null_safe(
            lines, update.read(LOADED_FILES), FILE_KEY, "left_anti"
        )
        parsed = update.hold(parse_lines(new_lines))
        update.append(LANDING, parsed.where(F.col("bad_line").isNull()))
        update.append(BAD_LINES, parsed.where(F.col("bad_line").isNotNull()))
        update.append(LOADED_FILES, parsed.select(FILE_KEY).distinct())
    return store.read(LANDING).unionByName(
        store.read(BAD_LINES), allowMissingColumns=True
    )


def load_punch_exports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the CSV content in ``punch_exports`` into the landing table, once per file.

    Returns the landed rows, tagged with their file name, and the malformed lines in ``bad_line``.
    """
    return load_lines(
        Store(spark, store_dir),
        explode_export_lines(Tables(spark, data_dir).punch_exports),
    )


def load_punch_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Like `load_punch_exports`, but read the CSV files directly from ``data_dir``."""
    return load_lines(Store(spark, store_dir), read_file_lines(spark, data_dir))


def repair_formats(punches: DataFrame) -> DataFrame:
    """Return rows with an invalid date or time, with ``repaired_time`` set if they parse in another format.

    Out-of-range dates and times are never rolled over.
    """
    normalised_columns = {
        "day_text": punch_text.normalize_date_text(F.col("attendance_date")),
        "time_text": punch_text.normalize_time_text(F.col("attendance_time")),
    }
    date_text = F.col("day_text")
    time_text = F.col("time_text")
    is_parseable = punch_text.is_valid_date(date_text) & (
        time_text.isNull() | punch_text.is_valid_time_or_blank(time_text)
    )
    repaired_time = F.when(
        is_parseable,
        punch_text.combine_date_time(
            punch_text.extract_date_text(date_text), time_text
        ),
    )
    return (
        punches.where(punch_error_code().isin(ERR_INVALID_DATE, ERR_INVALID_TIME))
        .withColumns(normalised_columns)
        .select(*punches.columns, repaired_time.alias("repaired_time"))
    )


def standardise_repaired_punches(repairs: DataFrame) -> DataFrame:
    """Convert rows repaired by `repair_formats` to landing rows, dropping any that still fail validation.

    The file names get a suffix, because the original names have already been consumed.
    """
    timestamp_parts = F.split(F.col("repaired_time").cast("string"), " ")
    standardised_columns = {
        "attendance_date": timestamp_parts[0],
        "attendance_time": timestamp_parts[1],
        "file_name1": F.concat_ws(".", "file_name1", F.lit("repaired")),
    }
    repaired = repairs.where(F.col("repaired_time").isNotNull())
    return (
        repaired.withColumns(standardised_columns)
        .where(punch_error_code().isNull())
        .drop("repaired_time")
    )


def repair_punch_formats(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Repair punches sent as ``dd/MM/yyyy``, ``yyyyMMdd`` or AM/PM, and store them ready for reloading.

    Returns every row with an invalid date or time; ``repaired_time`` is null if it cannot be repaired.
    """
    store = Store(spark, store_dir)
    with store.update() as update:
        update.replace(FORMAT_ERRORS, repair_formats(Tables(spark, data_dir).punches))
        update.replace(
            REPAIRED_PUNCHES, standardise_repaired_punches(update.read(FORMAT_ERRORS))
        )
    return store.read(FORMAT_ERRORS)
