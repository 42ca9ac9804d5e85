"""On-site intervals, built by pairing each IN punch with the OUT that follows it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.clock import SECONDS_PER_HOUR, add_seconds, seconds_between
from shiftbook.functions.rules import IN, OUT
from shiftbook.operators.sequences import with_adjacent_events

# Maximum gap between an IN and an OUT for them to be paired.
MAX_INTERVAL_SECONDS = 16 * SECONDS_PER_HOUR

PAIRED = "paired"
NO_OUT = "no_out"
NO_IN = "no_in"


def _is_valid_punch_pair(first: Column, second: Column) -> Column:
    within_max_interval = second["time"] <= add_seconds(
        first["time"], MAX_INTERVAL_SECONDS
    )
    return F.coalesce(
        first["is_in"] & ~second["is_in"] & within_max_interval, F.lit(False)
    )


def pair_punches(staged_punches: DataFrame) -> DataFrame:
    """Pair punches across dates and files, returning one row per IN/OUT pair or unmatched punch.

    Punches are deduplicated, and OUT sorts before IN at equal timestamps, so an employee's
    intervals never overlap.
    """
    punches = staged_punches.where(F.col("io_flag").isin(IN, OUT)).select(
        "employee_code",
        F.col("attendance_date_time").alias("time"),
        (F.col("io_flag") == IN).alias("is_in"),
    )
    punch = F.struct("time", "is_in")
    is_in = F.col("is_in")
    starts_interval = _is_valid_punch_pair(punch, F.col("following"))
    return (
        with_adjacent_events(
            punches, ["employee_code"], ["time", "is_in"], distinct=True
        )
        .where(~_is_valid_punch_pair(F.col("previous"), punch))
        .select(
            "employee_code",
            F.when(is_in, F.col("time")).alias("in_time"),
            F.when(starts_interval, F.col("following.time"))
            .when(~is_in, F.col("time"))
            .alias("out_time"),
            F.when(starts_interval, PAIRED)
            .when(is_in, NO_OUT)
            .otherwise(NO_IN)
            .alias("kind"),
        )
        .withColumn(
            "duration_seconds", seconds_between(F.col("in_time"), F.col("out_time"))
        )
    )


def stays(staged_punches: DataFrame) -> DataFrame:
    """Return the matched pairs from `pair_punches`, with the IN date as ``attendance_date``."""
    paired = pair_punches(staged_punches).where(F.col("kind") == PAIRED).drop("kind")
    return paired.withColumn("attendance_date", F.col("in_time").cast("date"))
