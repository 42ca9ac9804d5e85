"""Next-day absence risk prediction and a two-week attendance forecast."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shiftbook.functions.rules import is_working_shift
from shiftbook.models.estimators import HierarchicalRateEstimator
from shiftbook.models.scores import ABSOLUTE_ERROR, SQUARED_ERROR, publish_predictions
from shiftbook.operators.attendance import attendance_record, attended_days, mark_absent
from shiftbook.operators.holidays import flag_holidays
from shiftbook.operators.punches import stage_punches
from shiftbook.operators.shifts import build_planned_days
from shiftbook.schemas import UNIT_EMPLOYEE
from shiftbook.sources.folders import Materialiser, holding, materialise
from shiftbook.sources.store import Store
from shiftbook.sources.tables import Tables

RISK_START_DATE = date(2024, 4, 1)
FORECAST_START_DATE = date(2024, 4, 17)

# Smooth absence rates with a prior of one absence in this many days, so short histories carry little weight.
_PRIOR_DAYS = 15


def _absence_rate_bucket(absence_count: Column, day_count: Column) -> Column:
    """Bucket the smoothed absence rate on a log2 scale."""
    return F.floor(F.log2((absence_count + 1) / (day_count + _PRIOR_DAYS)))


def _employee_window() -> WindowSpec:
    return Window.partitionBy(*UNIT_EMPLOYEE).orderBy("attendance_date")


def _previous_day_shift() -> Column:
    """Return the previous day's shift, or null if that day has no row.

    This matters because the last punch of an overnight shift falls on the next date.
    """
    is_yesterday = (
        F.lag("attendance_date").over(_employee_window())
        == F.col("attendance_date") - 1
    )
    return F.when(is_yesterday, F.lag("shift_code").over(_employee_window()))


def add_history_features(attendance: DataFrame) -> DataFrame:
    """Add employee history features to each expected work day, using only earlier days."""
    history_window = _employee_window().rowsBetween(Window.unboundedPreceding, -1)
    return attendance.withColumns(
        {
            "absent_last_time": F.lag("absent").over(_employee_window()),
            "due_yesterday": _previous_day_shift().isNotNull(),
            "shift_yesterday": _previous_day_shift(),
            "habit": _absence_rate_bucket(
                F.count_if("absent").over(history_window),
                F.count("*").over(history_window),
            ),
        }
    )


def add_trailing_absence_rate(attendance: DataFrame, hold: Materialiser) -> DataFrame:
    """Add the bucketed overall absence rate of the previous seven days, to capture trends such as outbreaks."""
    day = F.col("attendance_date")
    trailing_rates = hold(
        attendance.groupBy(day)
        .agg(F.count_if("absent").alias("absences"), F.count("*").alias("days"))
        .withColumn("attendance_date", F.explode(F.sequence(day + 1, day + 7)))
        .groupBy(day)
        .agg(_absence_rate_bucket(F.sum("absences"), F.sum("days")).alias("climate"))
    )
    return attendance.join(
        F.broadcast(trailing_rates), "attendance_date", "left"
    )  # One row per date.


def absence_risks(
    attendance: DataFrame, start_date: date, hold: Materialiser = materialise
) -> DataFrame:
    """Predict the absence risk for each expected work day from ``start_date`` on, training on earlier days.

    The ``baseline`` is the overall absence rate of the training data.
    """
    feature_rows = add_trailing_absence_rate(
        hold(add_history_features(attendance)), hold
    )
    is_training = F.col("attendance_date") < F.lit(start_date)
    features = [
        "absent_last_time",
        "due_yesterday",
        "habit",
        "climate",
        "shift_yesterday",
    ]
    model = HierarchicalRateEstimator.fit(
        feature_rows.where(is_training),
        features,
        F.col("absent"),
        prior_cases=100,
        hold=hold,
    )
    return model.predict(feature_rows.where(~is_training), "absence_risk", hold).select(
        *UNIT_EMPLOYEE,
        F.col("attendance_date").alias("schedule_date"),
        "absent",
        "absence_risk",
        F.lit(model.overall).alias("baseline"),
    )


def predict_absence(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    start: date = RISK_START_DATE,
) -> DataFrame:
    """Predict and publish the next-day absence risk of each employee expected at work from ``start`` on."""
    with holding(spark) as hold:
        risks = absence_risks(attendance_record(Tables(spark, data_dir)), start, hold)
        return publish_predictions(
            Store(spark, store_dir),
            "absence_risks",
            risks,
            SQUARED_ERROR,
            "absence_risk",
            "absent",
        )


def forecast_turnout(
    rostered_days: DataFrame,
    units: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    hold: Materialiser = materialise,
) -> DataFrame:
    """Return each unit's daily ``actual`` and ``forecast`` attendance over the horizon, training on earlier days.

    ``rostered_days`` must contain every planned day, with ``is_holiday`` and ``absent``. The forecast
    is the sum of the rostered employees' attendance probabilities. The ``baseline`` is a seasonal
    naive forecast that repeats the week before ``start_date``.
    """
    day = F.col("attendance_date")
    attended = ~F.col("absent")
    unit_day_keys = ["master_ou", "attendance_date"]
    end_date = start_date + timedelta(horizon_days - 1)
    feature_rows = hold(
        rostered_days.where(day <= F.lit(end_date)).withColumns(
            {
                "working": is_working_shift(F.col("shift_code")),
                "shift_yesterday": _previous_day_shift(),
            }
        )
    )
    features = ["working", "is_holiday", "shift_yesterday", "shift_code", "master_ou"]
    model = HierarchicalRateEstimator.fit(
        feature_rows.where(day < F.lit(start_date)),
        features,
        attended,
        prior_cases=20,
        hold=hold,
    )
    # Sum as decimals so the result is exact and independent of row order.
    expected_headcount = F.sum(F.col("chance").cast("decimal(7,6)")).cast("double")
    turnout = (
        model.predict(
            feature_rows.where(day >= F.lit(start_date - timedelta(7))), "chance", hold
        )
        .groupBy(unit_day_keys)
        .agg(F.count_if(attended).alias("actual"), expected_headcount.alias("forecast"))
    )
    last_week = turnout.where(day < F.lit(start_date)).select(
        "master_ou", F.weekday(day).alias("weekday"), F.col("actual").alias("baseline")
    )
    return (
        units.withColumn(
            "attendance_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        .join(turnout, unit_day_keys, "left")
        .withColumn("weekday", F.weekday(day))
        .join(last_week, ["master_ou", "weekday"], "left")
        .select(
            "master_ou", day.alias("forecast_date"), "actual", "forecast", "baseline"
        )
        .fillna(0)
    )


def forecast_daily_attendance(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    start: date = FORECAST_START_DATE,
) -> DataFrame:
    """Forecast and publish each unit's attendance of rostered employees for the 14 days from ``start``."""
    tables = Tables(spark, data_dir)
    rostered_days = mark_absent(
        flag_holidays(
            build_planned_days(tables.roster, tables.deviations), tables.holidays
        ),
        attended_days(stage_punches(tables.punches), tables.timesheet),
    )
    units = (
        tables.roster.where(F.col("master_ou").isNotNull())
        .select("master_ou")
        .distinct()
    )
    with holding(spark) as hold:
        forecast = forecast_turnout(rostered_days, units, start, hold=hold)
        store = Store(spark, store_dir)
        return publish_predictions(
            store, "turnout_forecast", forecast, ABSOLUTE_ERROR, "forecast", "actual"
        )
