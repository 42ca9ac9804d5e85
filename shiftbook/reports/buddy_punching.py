"""Detect buddy punching: badges that repeatedly clock in together, suggesting one person swipes for several."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.functions.clock import add_seconds, time_slot_index
from shiftbook.functions.columns import all_of
from shiftbook.functions.rules import IN
from shiftbook.operators.components import connected_components
from shiftbook.operators.joins import disable_broadcast, prepare_for_skew_join
from shiftbook.operators.punches import stage_punches
from shiftbook.sources.folders import (
    Materialiser,
    materialise,
    materialise_with_scratch,
)
from shiftbook.sources.tables import Tables

_SITE_DAY_KEY = ["site_code", "attendance_date"]
_SLOT_KEY = [*_SITE_DAY_KEY, "slot"]


def get_first_arrivals(staged: DataFrame, punch_files: DataFrame) -> DataFrame:
    """Return each employee's first IN punch per site and date, as ``arrival``."""
    file_sites = punch_files.where(F.col("site_code").isNotNull())
    return (
        staged.where(F.col("io_flag") == IN)
        .join(file_sites, "file_name1")
        .groupBy(*_SITE_DAY_KEY, "employee_code")
        .agg(F.min("attendance_date_time").alias("arrival"))
    )


def _defer_hot_slot_arrivals(
    slotted_arrivals: DataFrame, hot_slots: DataFrame, max_deferred: int
) -> DataFrame:
    """Collect up to ``max_deferred`` hot-slot arrivals per employee as ``deferred``, preferring the largest slots."""
    window_spec = Window.partitionBy("employee_code").orderBy(F.desc("tiles"), "visit")
    return (
        slotted_arrivals.join(hot_slots, _SLOT_KEY)
        .withColumn("place", F.row_number().over(window_spec))
        .where(F.col("place") <= max_deferred)
        .groupBy("employee_code")
        .agg(F.collect_list("visit").alias("deferred"))
    )


def _arrivals_coincide(left: Column, right: Column, max_gap_seconds: int) -> Column:
    earliest = add_seconds(left["arrival"], -max_gap_seconds)
    latest = add_seconds(left["arrival"], max_gap_seconds)
    same_site_day = all_of(left[name] == right[name] for name in _SITE_DAY_KEY)
    return same_site_day & right["arrival"].between(earliest, latest)


def _join_coinciding_arrivals(
    flagged_arrivals: DataFrame, hot_slots: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Self-join coinciding arrivals into ``probe`` and ``other`` pairs, excluding pairs where both are deferred.

    Hot slots are salted, and each probe row is replicated to every salt value, to spread the skew across tasks.
    """
    arrival = F.struct("employee_code", "visit", "deferred", "is_deferred")
    num_salts = F.coalesce("tiles", F.lit(1))
    first_slot = time_slot_index(
        add_seconds(F.col("arrival"), -max_gap_seconds), 2 * max_gap_seconds
    )
    probes = (
        flagged_arrivals.where(~F.col("is_deferred"))
        .withColumn("slot", F.explode(F.array(first_slot, first_slot + 1)))
        .join(hot_slots, _SLOT_KEY, "left")
        .select(
            *_SLOT_KEY,
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("tile"),
            arrival.alias("probe")
        )
    )
    salted_arrivals = flagged_arrivals.join(hot_slots, _SLOT_KEY, "left").select(
        *_SLOT_KEY,
        F.pmod(F.xxhash64("employee_code"), num_salts).alias("tile"),
        arrival.alias("other")
    )
    is_canonical_pair = F.col("other.is_deferred") | (
        F.col("probe.employee_code") < F.col("other.employee_code")
    )
    return probes.join(disable_broadcast(salted_arrivals), [*_SLOT_KEY, "tile"]).where(
        is_canonical_pair
        & _arrivals_coincide(
            F.col("probe.visit"), F.col("other.visit"), max_gap_seconds
        )
    )


def find_buddy_pairs(
    arrivals: DataFrame,
    max_gap_seconds: int = 5,
    min_days: int = 8,
    crowd: int = 100,
    hold: Materialiser = materialise,
) -> DataFrame:
    """Return the employee pairs that arrive at most ``max_gap_seconds`` apart on at least ``min_days`` dates.

    Arrivals are only compared within the same or adjacent time slots. A stuck clock can put a whole
    site into one slot, so up to ``min_days - 1`` arrivals per employee in hot slots (more than ``crowd``
    arrivals) are deferred and not joined to each other. Every qualifying pair therefore still matches at
    least once, after which its deferred arrivals are compared, so ``crowd`` never affects the result.
    """
    slotted_arrivals = hold(arrivals).withColumns(
        {
            "slot": time_slot_index(F.col("arrival"), 2 * max_gap_seconds),
            "visit": F.struct(*_SITE_DAY_KEY, "arrival"),
        }
    )
    salt_counts = slotted_arrivals.groupBy(_SLOT_KEY).agg(
        F.ceil(F.count("*") / crowd).alias("tiles")
    )
    hot_slots = hold(salt_counts.where(F.col("tiles") > 1))
    flagged_arrivals = slotted_arrivals.join(
        hold(_defer_hot_slot_arrivals(slotted_arrivals, hot_slots, min_days - 1)),
        "employee_code",
        "left",
    ).withColumn(
        "is_deferred", F.array_contains("deferred", F.col("visit")).eqNullSafe(True)
    )
    deferred_matches = F.filter(
        "probe.deferred",
        lambda visit: F.exists(
            "other.deferred",
            lambda other: _arrivals_coincide(visit, other, max_gap_seconds),
        ),
    )
    shared_dates = F.array_append(
        F.coalesce(deferred_matches["attendance_date"], F.array()),
        F.col("attendance_date"),
    )
    employee_columns = ["probe.employee_code", "other.employee_code"]
    return (
        _join_coinciding_arrivals(flagged_arrivals, hot_slots, max_gap_seconds)
        .withColumn("shared_date", F.explode(shared_dates))
        .groupBy(
            F.least(*employee_columns).alias("employee_a"),
            F.greatest(*employee_columns).alias("employee_b"),
        )
        .agg(
            F.count_distinct("shared_date").alias("shared_days"),
            F.min("shared_date").alias("first_date"),
            F.max("shared_date").alias("last_date"),
        )
        .where(F.col("shared_days") >= min_days)
    )


def _load_arrivals(tables: Tables) -> DataFrame:
    return get_first_arrivals(stage_punches(tables.punches), tables.punch_files)


def buddy_punch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of badges that clock in at a site within five seconds of each other on eight or more dates."""
    arrivals = _load_arrivals(Tables(spark, data_dir))
    return materialise_with_scratch(
        spark, lambda hold: find_buddy_pairs(arrivals, hold=hold)
    )


def find_buddy_groups(pairs: DataFrame, hold: Materialiser = materialise) -> DataFrame:
    """Return each paired employee with their group's lowest employee code, its size, and their degree (``links``)."""
    edges = hold(pairs.select("employee_a", "employee_b").toDF("low", "high"))
    members = connected_components(edges, hold).toDF("employee_code", "group_code")
    group_sizes = members.groupBy("group_code").agg(F.count("*").alias("group_size"))
    degrees = (
        edges.select(F.explode(F.array("low", "high")).alias("employee_code"))
        .groupBy("employee_code")
        .agg(F.count("*").alias("links"))
    )
    return (
        members.join(prepare_for_skew_join(group_sizes), "group_code")
        .join(degrees, "employee_code")
        .select("employee_code", "group_code", "group_size", "links")
    )


def buddy_punch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the `buddy_punch_pairs` into connected components, so that each group is investigated once."""
    arrivals = _load_arrivals(Tables(spark, data_dir))
    return materialise_with_scratch(
        spark,
        lambda hold: find_buddy_groups(find_buddy_pairs(arrivals, hold=hold), hold),
    )
