"""Skew-resistant operators on time-ordered events.

A window partitioned only by employee would sort all events of a hot key, such as a shared badge,
in one task. These operators work within short time slots first, then on one or two rows per slot,
so group sizes are bounded by the time range rather than the row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.functions.clock import SECONDS_PER_HOUR, add_seconds, time_slot_index
from shiftbook.operators.joins import disable_broadcast
from shiftbook.sources.folders import Materialiser, materialise


def assign_span_numbers(
    ranges: DataFrame, keys: list[str], start: Column, end: Column
) -> DataFrame:
    """Add a ``span_no`` that identifies each group of overlapping ranges.

    A range continues a span if it starts at or before the ``end`` of an earlier range. Callers must
    first reduce their input to one row per key and start.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = ranges.withColumn(
        "_opens", F.when(start <= previous_max_end, 0).otherwise(1)
    )
    return flagged.withColumn("span_no", F.sum("_opens").over(running_window)).drop(
        "_opens"
    )


def find_consecutive_date_ranges(
    days: DataFrame, keys: list[str], date_col: str
) -> DataFrame:
    """Group distinct dates into consecutive ranges with ``first_day``, ``last_day`` and ``days``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    return (
        days.withColumn("_run", F.unix_date(date_col) - row_number)
        .groupBy(*keys, "_run")
        .agg(
            F.min(date_col).alias("first_day"),
            F.max(date_col).alias("last_day"),
            F.count("*").cast("int").alias("days"),
        )
        .drop("_run")
    )


def build_partial_sessions(
    events: DataFrame, keys: list[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Aggregate events to ``first_time``, ``last_time`` and ``events`` per time slot of ``gap_seconds``.

    Events in the same slot cannot be more than the gap apart, so they always share a session.
    """
    return (
        events.groupBy(
            *keys, time_slot_index(F.col(time_col), gap_seconds).alias("_slot")
        )
        .agg(
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            F.count("*").alias("events"),
        )
        .drop("_slot")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, keys: list[str], gap_seconds: int
) -> DataFrame:
    """Merge `build_partial_sessions` rows, or complete sessions, that are at most ``gap_seconds`` apart."""
    session_expiry = add_seconds(F.col("last_time"), gap_seconds)
    return (
        assign_span_numbers(partial_sessions, keys, F.col("first_time"), session_expiry)
        .groupBy(*keys, "span_no")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("events").alias("events"),
        )
        .drop("span_no")
    )


def sessionise(
    events: DataFrame, keys: list[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Group each key's events into sessions in which consecutive events are at most ``gap_seconds`` apart.

    The window processes at most one row per key and time slot, however many events the key has.
    """
    return merge_partial_sessions(
        build_partial_sessions(events, keys, time_col, gap_seconds), keys, gap_seconds
    )


def with_adjacent_events(
    events: DataFrame, keys: list[str], order_cols: list[str], distinct: bool = False
) -> DataFrame:
    """Add ``previous`` and ``following`` structs holding the ``order_cols`` of the key's adjacent events.

    ``order_cols`` must start with a timestamp and uniquely identify events within a key. Neighbours are
    found within each hour first; only each hour's first and last event are then compared across hours.
    ``distinct`` deduplicates the events beforehand, within the same shuffle.
    """
    event = F.struct(*order_cols)
    hour_window = Window.partitionBy(*keys, "_hour").orderBy(*order_cols)
    hourly = events.withColumn(
        "_hour", time_slot_index(F.col(order_cols[0]), SECONDS_PER_HOUR)
    )
    if distinct:
        hourly = hourly.repartition(*keys, "_hour").distinct()
    with_neighbours = hourly.withColumns(
        {
            "previous": F.lag(event).over(hour_window),
            "following": F.lead(event).over(hour_window),
        }
    )
    has_both_neighbours = F.col("previous").isNotNull() & F.col("following").isNotNull()
    cross_hour_window = Window.partitionBy(*keys, "_settled_hour").orderBy(*order_cols)
    return (
        with_neighbours.withColumn(
            "_settled_hour", F.when(has_both_neighbours, F.col("_hour"))
        )
        .withColumns(
            {
                "previous": F.coalesce(
                    "previous", F.lag(event).over(cross_hour_window)
                ),
                "following": F.coalesce(
                    "following", F.lead(event).over(cross_hour_window)
                ),
            }
        )
        .drop("_hour", "_settled_hour")
    )


def asof_join_forward(
    probes: DataFrame,
    events: DataFrame,
    keys: list[str],
    time_col: str,
    materialiser: Materialiser = materialise,
) -> DataFrame:
    """Return each distinct probe with ``next_time``, the time of the first later event or null (a forward as-of join).

    Both inputs must have non-null keys and ``time_col``. The match is either in the probe's own hour
    or the first event of a later hour, which avoids a pairwise join of probes and events.
    """
    timeline = materialiser(
        probes.select(*keys, time_col, F.lit(True).alias("is_probe"))
        .unionByName(events.select(*keys, time_col, F.lit(False).alias("is_probe")))
        .groupBy(*keys, time_col)
        .agg(
            F.bool_or("is_probe").alias("is_probe"),
            F.bool_or(~F.col("is_probe")).alias("is_event"),
        )
        .withColumn("hour", time_slot_index(F.col(time_col), SECONDS_PER_HOUR))
    )
    event_time = F.when(F.col("is_event"), F.col(time_col))

    def min_over_later_rows(
        value: Column, partition_cols: list[str], order_col: str
    ) -> Column:
        descending_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc(order_col)
        )
        return F.min(value).over(
            descending_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    hour_keys = [*keys, "hour"]
    next_event_by_hour = (
        timeline.groupBy(hour_keys)
        .agg(
            F.min(event_time).alias("first_event"),
            F.bool_or("is_probe").alias("has_probe"),
        )
        .withColumn(
            "after_hour", min_over_later_rows(F.col("first_event"), keys, "hour")
        )
        .where("has_probe")
    )
    return (
        timeline.withColumn(
            "within_hour", min_over_later_rows(event_time, hour_keys, time_col)
        )
        .where("is_probe")
        .join(disable_broadcast(next_event_by_hour), hour_keys)
        .select(
            *keys, time_col, F.coalesce("within_hour", "after_hour").alias("next_time")
        )
    )
