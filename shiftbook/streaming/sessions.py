"""Sessionize each employee's punches by inactivity gap."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.functions.clock import SECONDS_PER_HOUR, time_slot_index, slot_start
from shiftbook.operators.punches import stage_punches
from shiftbook.operators.sequences import merge_partial_sessions
from shiftbook.schemas import BOOLEAN, DATE, LONG, TEXT, TIME, columns
from shiftbook.sources.landing import Landing
from shiftbook.sources.store import UNDATED, Store, Table, Update
from shiftbook.sources.tables import Tables
from shiftbook.streaming.runner import BATCH_BYTES, LandingStream
from shiftbook.streaming.totals import MAX_VERSIONS, latest_versions

# An inactivity gap longer than this starts a new session.
SESSION_GAP = 10 * SECONDS_PER_HOUR

# A session is partitioned by its start date if it ends within this many days of that date, which
# bounds the lookback for a new punch. Longer sessions (rare, caused by shared badges) go to the
# undated partition, which is read in every batch.
SESSION_PARTITION_SPAN_DAYS = 1

WORK_SESSIONS = Table(
    "work_sessions",
    columns(
        employee_code=TEXT,
        session_start=TIME,
        session_end=TIME,
        punch_count=LONG,
        crosses_midnight=BOOLEAN,
        filed_on=DATE,
    ),
    dated_by="filed_on",
    grain="week",
)

# Punch count per slot already included in the stored sessions, versioned by the batch that changed it.
COUNTED_SLOTS = Table(
    "counted_slots",
    columns(employee_code=TEXT, slot=TIME, punches=LONG, batch=LONG),
    dated_by="slot",
    grain="week",
)

_SLOT_KEY = ["employee_code", "slot"]

# Column name mappings between stored sessions and partial sessions.
_PARTIAL_SESSION_RENAMES = {
    "session_start": "first_time",
    "session_end": "last_time",
    "punch_count": "events",
}
_PIECE_TO_SESSION_COLUMNS = {
    partial_col: session_col
    for session_col, partial_col in _PARTIAL_SESSION_RENAMES.items()
}


def _slots(landed: DataFrame) -> DataFrame:
    """Aggregate punches by employee and time slot. Slots are as long as the gap, so each belongs to one session."""
    punch_time = F.col("attendance_date_time")
    slotted_df = stage_punches(landed).withColumn(
        "slot", slot_start(time_slot_index(punch_time, SESSION_GAP), SESSION_GAP)
    )
    bounds = F.min(punch_time).alias("first_time"), F.max(punch_time).alias("last_time")
    return slotted_df.groupBy(_SLOT_KEY).agg(*bounds, F.count("*").alias("punches"))


def _slots_to_partial_sessions(update: Update, slots: DataFrame) -> DataFrame:
    """Record changed slots and return them as partial sessions, with the not yet counted punches as ``events``."""
    slots = update.hold(latest_versions(slots, _SLOT_KEY))
    counted_slots_df = update.read(
        COUNTED_SLOTS, COUNTED_SLOTS.periods_of(slots.select(F.col("slot").cast(DATE)))
    )
    prev_counts_df = counted_slots_df.groupBy(_SLOT_KEY).agg(
        F.max("punches").alias("counted")
    )
    update.append(COUNTED_SLOTS, slots)
    update.compact(
        COUNTED_SLOTS, MAX_VERSIONS, partial(latest_versions, keys=_SLOT_KEY)
    )
    events = (F.col("punches") - F.zeroifnull("counted")).alias("events")
    return slots.join(prev_counts_df, _SLOT_KEY, "left").select(
        "employee_code", "first_time", "last_time", events
    )


def update_work_sessions(update: Update, slots: DataFrame) -> None:
    """Upsert sessions from the changed slots: extend or merge existing sessions and insert new ones."""
    partition_keys = ["employee_code"]
    incoming_df = _slots_to_partial_sessions(update, slots)
    dates_df = incoming_df.select(
        F.explode(F.array("first_time", "last_time").cast("array<date>"))
    )
    periods = {
        UNDATED,
        *WORK_SESSIONS.periods_of(
            dates_df, SESSION_PARTITION_SPAN_DAYS + 1, days_after=1
        ),
    }
    existing_df = update.read(WORK_SESSIONS, periods).withColumnsRenamed(
        _PARTIAL_SESSION_RENAMES
    )
    partial_sessions_df = incoming_df.unionByName(
        existing_df.select(incoming_df.columns)
    )
    start_date = F.col("session_start").cast(DATE)
    end_date = F.col("session_end").cast(DATE)
    sessions_df = (
        merge_partial_sessions(partial_sessions_df, partition_keys, SESSION_GAP)
        .withColumnsRenamed(_PIECE_TO_SESSION_COLUMNS)
        .withColumn("crosses_midnight", end_date > start_date)
        .withColumn(
            "filed_on",
            F.when(end_date <= start_date + SESSION_PARTITION_SPAN_DAYS, start_date),
        )
    )
    update.replace(WORK_SESSIONS, sessions_df, periods)


def stream_work_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    landing: Landing | None = None,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Sessionize punches by inactivity gap, which handles night shifts without a roster or IN/OUT flag."""
    landing = landing or Tables(spark, data_dir).landing
    store = Store(landing.spark, store_dir)
    stream = LandingStream(WORK_SESSIONS.name, store, landing, batch_bytes)
    stream.aggregate(_slots, update_work_sessions)
    return store.read(WORK_SESSIONS).drop("filed_on")
