"""Punch feed health reports: volume, latency, duplicate files and rejected records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.functions.clock import MINUTES_PER_DAY, minutes_between
from shiftbook.functions.columns import code, month_start, total, week_start
from shiftbook.functions.punch_text import cast_date
from shiftbook.operators.joins import (
    broadcast_or_sort_merge,
    join_null_safe,
    prepare_for_skew_join,
)
from shiftbook.operators.medians import value_counts, with_median
from shiftbook.operators.punches import (
    MALFORMED,
    summarise_file_validation,
    failures_to_punches,
    stage_punches,
    invalid_reason,
)
from shiftbook.operators.timesheet import get_stored_times
from shiftbook.schemas import EMPLOYEE_DAY, PUNCH_VALUES
from shiftbook.sources.folders import (
    Materialiser,
    materialise,
    materialise_with_scratch,
)
from shiftbook.sources.tables import Tables

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _content_fingerprint() -> Column:
    """Aggregate 128-bit row hashes into an order-independent fingerprint.

    Hashes are summed in 16-bit chunks to avoid overflow. ``xxhash64`` skips nulls, so each column's
    null indicator is hashed as well.
    """
    values = [F.col(name) for name in PUNCH_VALUES.fieldNames()]
    hashes = [
        F.xxhash64(F.lit(seed), *values, *[value.isNull() for value in values])
        for seed in (1, 2)
    ]
    chunks = [
        F.shiftright(bits, shift).bitwiseAND(0xFFFF)
        for bits in hashes
        for shift in (0, 16, 32, 48)
    ]
    return F.array([F.sum(chunk) for chunk in chunks])


def find_resent_files(
    punches: DataFrame, materialiser: Materialiser = materialise
) -> DataFrame:
    """Return files with the same multiset of rows as a file whose name sorts earlier.

    Files are compared by row count and a fingerprint with negligible collision probability, so only
    one small row per file is shuffled, regardless of file size. Null file names are ignored.
    """
    fingerprints = materialiser(
        punches.where(F.col("file_name1").isNotNull())
        .groupBy("file_name1")
        .agg(
            F.count("*").alias("row_count"), _content_fingerprint().alias("fingerprint")
        )
    )
    content_keys = ["row_count", "fingerprint"]
    originals = (
        fingerprints.groupBy(content_keys)
        .agg(F.min("file_name1").alias("original_file"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return (
        fingerprints.join(prepare_for_skew_join(originals), content_keys)
        .where(F.col("file_name1") != F.col("original_file"))
        .select("file_name1", "original_file", "row_count")
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect files with duplicate content that landed under different names."""
    return materialise_with_scratch(
        spark,
        lambda materialiser: find_resent_files(
            Tables(spark, data_dir).punches, materialiser
        ),
    )


def compute_feed_metrics(punches: DataFrame, punch_files: DataFrame) -> DataFrame:
    """Compute file counts, rejections and delays per site and arrival week.

    Files missing from ``punch_files`` are grouped under a null site and week.
    """
    group_keys = ["site_code", "week_start"]
    arrivals = punch_files.select("*", week_start(F.col("landed_at").cast("date")))
    arrivals = broadcast_or_sort_merge(arrivals, punch_files.count())
    volumes = (
        summarise_file_validation(punches)
        .join(arrivals, "file_name1", "left")
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("files"),
            F.count("err_id").alias("failed_files"),
            F.sum("row_count").alias("landed_rows"),
            F.sum("malformed_rows").alias("malformed_rows"),
            total(F.when(F.col("err_id").isNotNull(), F.col("row_count"))).alias(
                "rejected_rows"
            ),
        )
    )
    late_count = F.when(F.col("delay") > MINUTES_PER_DAY, F.col("occurrences"))
    delays = (
        stage_punches(punches)
        .join(arrivals, "file_name1")
        .withColumn(
            "delay", minutes_between(F.col("attendance_date_time"), F.col("landed_at"))
        )
        .transform(value_counts, group_keys, "delay")
        .transform(with_median, group_keys, "delay", "median_delay")
        .groupBy(*group_keys, "median_delay")
        .agg(F.sum(late_count).alias("late_rows"))
    )
    return join_null_safe(volumes, delays, group_keys, "left").select(
        *volumes.columns, F.zeroifnull("late_rows").alias("late_rows"), "median_delay"
    )


def feed_health_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, failures and late-arriving data per site and week to identify faulty clocks."""
    tables = Tables(spark, data_dir)
    return compute_feed_metrics(tables.punches, tables.punch_files)


def summarise_failure_impact(failures: DataFrame, timesheet: DataFrame) -> DataFrame:
    """Count logged rows, usable rows and recoverable missing days per run date and error."""
    group_keys = ["run_date", "err_id"]
    failed_punches = failures_to_punches(failures).withColumn(
        "reason", invalid_reason()
    )
    is_usable = F.col("reason").isNull()
    row_counts = failed_punches.groupBy(group_keys).agg(
        F.count("*").alias("logged_rows"),
        F.count_distinct(F.struct("file_name1")).alias("files"),
        F.count_if(F.col("reason") == MALFORMED).alias("malformed_rows"),
        F.count_if(is_usable).alias("usable_rows"),
    )
    stored_days = (
        get_stored_times(timesheet)
        .select(*EMPLOYEE_DAY, F.lit(True).alias("stored"))
        .distinct()
    )
    attendance_date = cast_date(F.col("attendance_date")).alias("attendance_date")
    day_counts = (
        failed_punches.where(is_usable)
        .select(*group_keys, code("employee_code"), attendance_date)
        .distinct()
        .join(stored_days, EMPLOYEE_DAY, "left")
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("employee_days"),
            F.count_if(F.col("stored").isNull()).alias("missing_days"),
        )
    )
    return join_null_safe(row_counts, day_counts, group_keys, "left").fillna(
        0, ["employee_days", "missing_days"]
    )


def failure_recovery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid punches in the failure log and the days still missing from the timesheet."""
    tables = Tables(spark, data_dir)
    return summarise_failure_impact(tables.failures, tables.timesheet)


def estimate_active_badges(staged_punches: DataFrame) -> DataFrame:
    """Count punches and estimate distinct badges per day, week, month and overall.

    Daily HyperLogLog sketches are merged for coarser grains to avoid rescanning the input.
    Employee codes are hashed first because the sketch ignores empty strings.
    """
    attendance_date = F.col("attendance_date")
    daily_sketches = staged_punches.groupBy(attendance_date).agg(
        F.count("*").alias("punch_count"),
        F.hll_sketch_agg(F.xxhash64("employee_code"), _SKETCH_BITS).alias("badges"),
    )
    period_starts = {
        "day": attendance_date,
        "week": week_start(attendance_date),
        "month": month_start(attendance_date),
        "all": F.lit(None).cast("date"),
    }
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot(
            ["punch_count", "badges"], list(period_starts), "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("punch_count").alias("punch_count"),
            F.hll_sketch_estimate(F.hll_union_agg("badges")).alias("employees"),
        )
    )


def approx_active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct badges used per day, week, month and across the whole feed."""
    return estimate_active_badges(stage_punches(Tables(spark, data_dir).punches))


def find_heavy_hitter_badges(
    staged_punches: DataFrame, min_percent: int = 1
) -> DataFrame:
    """Return employee codes that account for at least ``min_percent`` percent of a week's punches.

    Partial aggregation by badge and week keeps the shuffle small enough to use exact counts.
    """
    badge_counts = staged_punches.groupBy(
        week_start("attendance_date"), "employee_code"
    ).agg(F.count("*").alias("punch_estimate"))
    weekly_totals = badge_counts.groupBy("week_start").agg(
        F.sum("punch_estimate").alias("week_punches")
    )
    return (
        badge_counts.join(
            F.broadcast(weekly_totals), "week_start"
        )  # Safe to broadcast: one row per week.
        .where(F.col("punch_estimate") * 100 >= F.col("week_punches") * min_percent)
        .select("week_start", "employee_code", "week_punches", "punch_estimate")
    )


def approx_heavy_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possible shared badges and stuck clocks by their unusually high share of weekly punches."""
    return find_heavy_hitter_badges(stage_punches(Tables(spark, data_dir).punches))
