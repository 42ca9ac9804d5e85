"""Running aggregates in Spark's state store.

Each batch appends its changed rows to a table, with their new values and the ``batch`` ID. Consumers can
read incrementally by filtering on ``batch``, or call `read_current_rows` for the current snapshot.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.config import AS_OF_DATE
from shiftbook.functions import rules
from shiftbook.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    interval_since_origin,
    time_slot_index,
    slot_start,
)
from shiftbook.operators.assignments import merge_service_spans
from shiftbook.operators.joins import join_effective_periods
from shiftbook.operators.punches import stage_punches
from shiftbook.schemas import (
    BOOLEAN,
    DATE,
    EMPLOYEE_DAY,
    INT,
    LONG,
    TEXT,
    TIME,
    columns,
)
from shiftbook.sources.landing import Landing
from shiftbook.sources.store import Store, Table, Update
from shiftbook.sources.tables import Tables
from shiftbook.streaming.runner import BATCH_BYTES, LandingStream

WINDOW_LENGTH = SECONDS_PER_HOUR
WINDOW_SLIDE = 15 * SECONDS_PER_MINUTE

# A partition with changes from more than this many batches is compacted to the latest row per key.
MAX_VERSIONS = 16

# Number of salt buckets used to spread one badge's punches across tasks in the assignments join.
_SALT_BUCKETS = 16

LIVE_DAYS = Table(
    "live_days",
    columns(
        employee_code=TEXT,
        attendance_date=DATE,
        first_in=TIME,
        last_out=TIME,
        punch_count=LONG,
        worked_minutes=INT,
        exception_status=TEXT,
        batch=LONG,
    ),
    dated_by="attendance_date",
    grain="week",
)
PRESENCE_BOARD = Table(
    "presence_board",
    columns(
        employee_code=TEXT,
        clocked_in=BOOLEAN,
        last_in=TIME,
        last_out=TIME,
        last_file=TEXT,
        batch=LONG,
    ),
)
PUNCH_VOLUME = Table(
    "punch_volume",
    columns(
        master_ou=LONG,
        window_start=TIME,
        swipes=LONG,
        in_swipes=LONG,
        out_swipes=LONG,
        batch=LONG,
    ),
    dated_by="window_start",
    grain="month",
)

_TABLE_KEYS = {
    LIVE_DAYS: EMPLOYEE_DAY,
    PRESENCE_BOARD: ["employee_code"],
    PUNCH_VOLUME: ["master_ou", "window_start"],
}


def latest_versions(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate by key, keeping the row from the latest ``batch``."""
    row_number = F.row_number().over(Window.partitionBy(keys).orderBy(F.desc("batch")))
    return (
        changes.withColumn("_place", row_number)
        .where(F.col("_place") == 1)
        .drop("_place")
    )


def read_current_rows(store: Store, table: Table) -> DataFrame:
    """Return the current snapshot of `LIVE_DAYS`, `PRESENCE_BOARD` or `PUNCH_VOLUME`."""
    return latest_versions(store.read(table), _TABLE_KEYS[table])


def _append_versions(update: Update, changes: DataFrame, table: Table) -> None:
    update.append(table, changes)
    update.compact(
        table, MAX_VERSIONS, partial(latest_versions, keys=_TABLE_KEYS[table])
    )


def _aggregate_day_bounds(landed: DataFrame) -> DataFrame:
    punch_time = F.col("attendance_date_time")
    bounds = F.min(punch_time).alias("first_in"), F.max(punch_time).alias("last_out")
    return (
        stage_punches(landed)
        .groupBy(EMPLOYEE_DAY)
        .agg(*bounds, F.count("*").alias("punch_count"))
    )


def _publish_days(update: Update, changes: DataFrame) -> None:
    bounds = F.col("first_in"), F.col("last_out")
    measures = {
        "worked_minutes": rules.worked_minutes(*bounds),
        "exception_status": rules.punch_status(*bounds),
    }
    _append_versions(update, changes.withColumns(measures), LIVE_DAYS)


def stream_first_in_last_out(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    landing: Landing | None = None,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update each employee-day's first in, last out and worked minutes as punches arrive."""
    landing = landing or Tables(spark, data_dir).landing
    store = Store(landing.spark, store_dir)
    stream = LandingStream(LIVE_DAYS.name, store, landing, batch_bytes)
    stream.aggregate(_aggregate_day_bounds, _publish_days)
    return read_current_rows(store, LIVE_DAYS).drop("batch")


def _aggregate_latest_punches(landed: DataFrame, run_date: date) -> DataFrame:
    """Return each employee's latest IN and OUT times and the source file of their latest punch.

    Punches dated after the run date are dropped: they come from faulty clocks and would block status updates.
    """
    flag = F.col("io_flag")
    punch_time = F.col("attendance_date_time")
    file = F.col("file_name1")
    sort_key = F.struct(
        (-interval_since_origin(punch_time)).alias("age"),
        file.isNull().alias("unnamed"),
        file,
    )
    return (
        stage_punches(landed)
        .where(
            flag.isin(rules.IN, rules.OUT)
            & (F.col("attendance_date") <= F.lit(run_date))
        )
        .groupBy("employee_code")
        .agg(
            F.max(F.when(flag == rules.IN, punch_time)).alias("last_in"),
            F.max(F.when(flag == rules.OUT, punch_time)).alias("last_out"),
            F.min(sort_key).alias("latest"),
        )
    )


def _publish_board(update: Update, changes: DataFrame) -> None:
    clocked_in = F.col("last_in").eqNullSafe(F.greatest("last_in", "last_out"))
    presence_df = changes.withColumns(
        {"clocked_in": clocked_in, "last_file": F.col("latest.file_name1")}
    )
    _append_versions(update, presence_df, PRESENCE_BOARD)


def stream_presence_board(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_date: date = AS_OF_DATE,
    landing: Landing | None = None,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Track who is clocked in or out, and since when, using event time rather than arrival order."""
    landing = landing or Tables(spark, data_dir).landing
    store = Store(landing.spark, store_dir)
    stream = LandingStream(PRESENCE_BOARD.name, store, landing, batch_bytes)
    stream.aggregate(
        partial(_aggregate_latest_punches, run_date=run_date), _publish_board
    )
    return read_current_rows(store, PRESENCE_BOARD).drop("batch")


def _count_punches_by_window(landed: DataFrame, assignments: DataFrame) -> DataFrame:
    """Count punches per unit and sliding window.

    Adaptive query execution does not apply to stateful queries, so the join is salted against shared-badge skew.
    """
    slot_index = time_slot_index(F.col("attendance_date_time"), WINDOW_SLIDE)
    flag = F.col("io_flag")
    punches_df = stage_punches(landed).withColumn(
        "salt", F.pmod(F.hash("attendance_date_time"), F.lit(_SALT_BUCKETS))
    )
    spans_df = merge_service_spans(assignments).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    return (
        join_effective_periods(punches_df, spans_df, ["employee_code", "salt"])
        .withColumn(
            "quarter",
            F.explode(
                F.sequence(slot_index - (WINDOW_LENGTH // WINDOW_SLIDE - 1), slot_index)
            ),
        )
        .withColumn("window_start", slot_start(F.col("quarter"), WINDOW_SLIDE))
        .groupBy(_TABLE_KEYS[PUNCH_VOLUME])
        .agg(
            F.count("*").alias("swipes"),
            F.count_if(flag == rules.IN).alias("in_swipes"),
            F.count_if(flag == rules.OUT).alias("out_swipes"),
        )
    )


def stream_punch_volume(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    landing: Landing | None = None,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Count swipes per unit in one-hour event-time windows that slide every 15 minutes."""
    tables = Tables(spark, data_dir)
    store = Store(tables.spark, store_dir)
    stream = LandingStream(
        PUNCH_VOLUME.name, store, landing or tables.landing, batch_bytes
    )
    count_punches = partial(_count_punches_by_window, assignments=tables.assignments)
    stream.aggregate(count_punches, partial(_append_versions, table=PUNCH_VOLUME))
    return read_current_rows(store, PUNCH_VOLUME).drop("batch")
