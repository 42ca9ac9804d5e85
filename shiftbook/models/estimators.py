"""Two estimators based on grouped aggregates of the training data.

Fitting is a count-based aggregation and prediction is a join. Both are therefore distributed, and
predictions are exactly reproducible regardless of how the input is partitioned.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.operators.joins import broadcast_if_source_small, join_null_safe
from shiftbook.sources.folders import Materialiser


@dataclass(frozen=True)
class HierarchicalRateEstimator:
    """Estimates an event rate over nested groups: by the first feature, the first two, and so on.

    Each group's rate is smoothed toward its parent group's rate, with ``prior_cases`` as the
    pseudo-count. Sparse or unseen groups therefore fall back to a coarser level.
    """

    features: list[str]
    counts: DataFrame
    overall: float
    prior_cases: int

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        features: list[str],
        label: Column,
        prior_cases: int,
        hold: Materialiser,
    ) -> Self:
        """Count rows and positive labels per feature combination. With no training data, every rate is 0."""
        counts = hold(
            training.groupBy(features).agg(
                F.count("*").alias("cases"), F.count_if(label).alias("hits")
            )
        )
        (overall_rate,) = counts.select(F.sum("hits") / F.sum("cases")).first()
        return cls(features, counts, overall_rate or 0.0, prior_cases)

    def predict(
        self, rows: DataFrame, output_col: str, hold: Materialiser
    ) -> DataFrame:
        """Add the smoothed rate of each row's group as ``output_col``, computing it once per group."""
        rates = (
            rows.select(self.features)
            .distinct()
            .withColumn(output_col, F.lit(self.overall))
        )
        hits = F.zeroifnull("hits")
        cases = F.zeroifnull("cases")
        smoothed_rate = (hits + self.prior_cases * F.col(output_col)) / (
            cases + self.prior_cases
        )
        for depth in range(1, len(self.features) + 1):
            group_keys = self.features[:depth]
            counts = (
                self.counts.groupBy(group_keys)
                .sum("cases", "hits")
                .toDF(*group_keys, "cases", "hits")
            )
            joined = join_null_safe(rates, counts, group_keys, "left")
            rates = joined.withColumn(output_col, smoothed_rate).drop("cases", "hits")
        rates = hold(rates)
        return join_null_safe(
            rows, broadcast_if_source_small(rates, rates), self.features
        )


@dataclass(frozen=True)
class BackoffEstimator:
    """Predicts a statistic, such as a median or mode, from the first grouping with enough training rows."""

    groupings: list[tuple[list[str], DataFrame]]
    overall: Column

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        groupings: list[list[str]],
        statistic: Column,
        min_rows: int,
    ) -> Self:
        """Compute the statistic per group for each of ``groupings``, ordered from finest to coarsest."""

        def aggregate_by(group_keys: list[str]) -> DataFrame:
            group_stats = training.groupBy(group_keys).agg(
                statistic.alias("typical"), F.count("*").alias("rows")
            )
            return group_stats.where(F.col("rows") >= min_rows).drop("rows")

        global_stats = training.select(statistic)
        overall = F.lit(global_stats.first()[0]).cast(global_stats.schema[0].dataType)
        return cls(
            [(group_keys, aggregate_by(group_keys)) for group_keys in groupings],
            overall,
        )

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add each row's prediction as ``output_col``. It is null only if there were no training values."""
        rows = rows.withColumn(output_col, F.lit(None))
        for group_keys, group_stats in self.groupings:
            joined = join_null_safe(rows, group_stats, group_keys, "left")
            rows = joined.withColumn(
                output_col, F.coalesce(output_col, "typical")
            ).drop("typical")
        return rows.withColumn(output_col, F.coalesce(output_col, self.overall))
