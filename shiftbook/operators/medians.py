"""Exact medians, computed by sorting each group's distinct values instead of all its rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Count the ``occurrences`` of each value per group, with partial aggregation before the shuffle."""
    return rows.groupBy(*keys, value).agg(F.count("*").alias("occurrences"))


def with_median(counts: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Add the group's median of ``value`` as column ``name`` to each row from `value_counts`.

    For an even number of occurrences, the median is the mean of the two middle values.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    midpoint_offset = 2 * F.sum("occurrences").over(cumulative_window) - F.sum(
        "occurrences"
    ).over(group_window)
    lower_median = F.min(F.when(F.col("_beyond_half") >= 0, F.col(value))).over(
        group_window
    )
    upper_median = F.min(F.when(F.col("_beyond_half") > 0, F.col(value))).over(
        group_window
    )
    return (
        counts.withColumn("_beyond_half", midpoint_offset)
        .withColumn(name, (lower_median + upper_median) / 2)
        .drop("_beyond_half")
    )
