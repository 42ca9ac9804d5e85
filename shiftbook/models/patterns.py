"""Discovery of actual shift patterns by k-means clustering of clock-in and clock-out times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.functions.clock import minute_of_day
from shiftbook.operators.timesheet import get_complete_rows
from shiftbook.sources.folders import (
    Materialiser,
    materialise,
    materialise_with_scratch,
)
from shiftbook.sources.tables import Tables

Centroid = tuple[float, float]

# (clock-in, clock-out) as minutes of the day: two patterns for overnight shifts split at midnight,
# then the morning, half-day, general and evening shifts.
INITIAL_CENTROIDS = (
    (60, 360),
    (60, 1320),
    (360, 840),
    (510, 780),
    (540, 1080),
    (840, 1320),
)


def _compute_cluster_stats(
    points: DataFrame, centroids: Sequence[Centroid]
) -> DataFrame:
    """Assign points to the nearest centroid and return each non-empty cluster's size, mean and RMS distance."""
    time_in = F.col("in_minute")
    time_out = F.col("out_minute")
    weight = F.col("count")
    squared_distances = F.array(
        [
            (time_in - x) * (time_in - x) + (time_out - y) * (time_out - y)
            for x, y in centroids
        ]
    )
    min_squared_distance = F.array_min("squares")
    return (
        points.withColumn("squares", squared_distances)
        .groupBy(
            F.array_position("squares", min_squared_distance)
            .cast("int")
            .alias("pattern")
        )
        .agg(
            F.sum(weight).alias("day_rows"),
            (F.sum(time_in * weight) / F.sum(weight)).alias("mean_in"),
            (F.sum(time_out * weight) / F.sum(weight)).alias("mean_out"),
            F.sqrt(F.sum(min_squared_distance * weight) / F.sum(weight)).alias(
                "rms_distance"
            ),
        )
    )


def cluster_hours(
    timesheet: DataFrame,
    initial_centroids: Sequence[Centroid] = INITIAL_CENTROIDS,
    max_iter: int = 20,
    hold: Materialiser = materialise,
) -> DataFrame:
    """Run k-means (Lloyd's algorithm) and return each cluster's final centroid, size and RMS distance.

    Ties go to the first centroid, and an empty cluster keeps its centroid. The timesheet is scanned once
    and aggregated to counts per (in, out) minute pair, so there are at most 1440 x 1440 points.
    """
    points = hold(
        get_complete_rows(timesheet)
        .groupBy(
            minute_of_day(F.col("tmsht_from_date")).alias("in_minute"),
            minute_of_day(F.col("tmsht_to_date")).alias("out_minute"),
        )
        .count()
    )
    centroids = [(float(x), float(y)) for x, y in initial_centroids]
    for _ in range(max_iter):
        means = {
            row.pattern: (row.mean_in, row.mean_out)
            for row in _compute_cluster_stats(points, centroids).collect()
        }
        new_centroids = [
            means.get(pattern, centroid)
            for pattern, centroid in enumerate(centroids, start=1)
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    centroid_structs = [
        F.struct(*map(F.lit, (pattern, *centroid)))
        for pattern, centroid in enumerate(centroids, start=1)
    ]
    patterns = timesheet.sparkSession.tvf.inline(F.array(centroid_structs)).toDF(
        "pattern", "in_minute", "out_minute"
    )
    return patterns.join(
        _compute_cluster_stats(points, centroids), "pattern", "left"
    ).select(
        *patterns.columns, F.zeroifnull("day_rows").alias("day_rows"), "rms_distance"
    )


def discover_shift_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored clock times into six patterns for comparison with the defined shifts."""
    return materialise_with_scratch(
        spark, lambda hold: cluster_hours(Tables(spark, data_dir).timesheet, hold=hold)
    )
