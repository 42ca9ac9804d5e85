"""Imputation of missing timesheet values: shifts, and minutes worked on days without a clock-out."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.functions.clock import MINUTES_PER_DAY, minutes_between
from shiftbook.functions.columns import all_not_null
from shiftbook.models.estimators import BackoffEstimator
from shiftbook.models.scores import ABSOLUTE_ERROR, ERROR_RATE, publish_predictions
from shiftbook.operators.timesheet import get_complete_rows, normalise_timesheet
from shiftbook.sources.store import Store
from shiftbook.sources.tables import Tables

# Rows before this date are used for training; the rest form the holdout set.
HOLDOUT_START_DATE = date(2024, 1, 29)

# Fallback work day duration when there is no training data.
DEFAULT_DAY_MINUTES = 480.0


def propose_shifts(timesheet: DataFrame, held_out_from: date) -> DataFrame:
    """Predict a shift for each complete row that is held out or has no shift.

    The prediction is the most frequent shift for the row's clock-in and clock-out hours.
    The ``baseline`` is the most frequent shift overall.
    """
    hour_features = {
        "in_hour": F.hour("tmsht_from_date"),
        "out_hour": F.hour("tmsht_to_date"),
    }
    rows = (
        get_complete_rows(timesheet)
        .where(F.col("tmsht_date").isNotNull())
        .withColumns(hour_features)
    )
    is_training = (F.col("tmsht_date") < F.lit(held_out_from)) & F.col(
        "shift"
    ).isNotNull()
    groupings = [["employee_code", *hour_features], [*hour_features], ["in_hour"]]
    most_frequent_shift = F.mode("shift", deterministic=True)
    model = BackoffEstimator.fit(
        rows.where(is_training), groupings, most_frequent_shift, min_rows=1
    )
    return model.predict(rows.where(~is_training), "predicted_shift").select(
        "prim_guid",
        F.col("shift").alias("stored_shift"),
        "predicted_shift",
        model.overall.alias("baseline"),
    )


def infer_missing_shift(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Infer shifts from clock times and publish them, training on rows before ``start``."""
    predictions = propose_shifts(Tables(spark, data_dir).timesheet, start)
    store = Store(spark, store_dir)
    return publish_predictions(
        store,
        "proposed_shifts",
        predictions,
        ERROR_RATE,
        "predicted_shift",
        "stored_shift",
    )


def estimate_minutes(timesheet: DataFrame, held_out_from: date) -> DataFrame:
    """Estimate minutes worked for open rows and held-out complete rows as the median of similar days.

    A row is open if its clock-out is null or equals its clock-in. The ``baseline`` is the overall median.
    """
    time_in = F.col("tmsht_from_date")
    time_out = F.col("tmsht_to_date")
    actual_minutes = F.when(time_out > time_in, minutes_between(time_in, time_out))
    rows = (
        normalise_timesheet(timesheet)
        .where(
            all_not_null(["tmsht_date", "tmsht_from_date"])
            & (F.coalesce(time_out, time_in) >= time_in)
        )
        .withColumns({"in_hour": F.hour(time_in), "actual_minutes": actual_minutes})
    )
    is_training = (F.col("tmsht_date") < F.lit(held_out_from)) & F.col(
        "actual_minutes"
    ).isNotNull()
    groupings = [
        ["employee_code", "shift", "in_hour"],
        ["shift", "in_hour"],
        ["in_hour"],
    ]
    model = BackoffEstimator.fit(
        rows.where(is_training), groupings, F.median("actual_minutes"), min_rows=5
    )
    capped_minutes = F.least(
        F.coalesce("median", F.lit(DEFAULT_DAY_MINUTES)), F.lit(MINUTES_PER_DAY)
    )
    return model.predict(rows.where(~is_training), "median").select(
        "prim_guid",
        "actual_minutes",
        capped_minutes.alias("predicted_minutes"),
        model.overall.alias("baseline"),
    )


def impute_missing_out(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Estimate and publish minutes worked on days without a clock-out, training on rows before ``start``."""
    estimates = estimate_minutes(Tables(spark, data_dir).timesheet, start)
    store = Store(spark, store_dir)
    return publish_predictions(
        store,
        "estimated_minutes",
        estimates,
        ABSOLUTE_ERROR,
        "predicted_minutes",
        "actual_minutes",
    )
