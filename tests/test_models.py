"""Tests for model holdout accuracy, target leakage and reproducibility."""

from collections import Counter
from datetime import date, timedelta
from statistics import mean, median, mode

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftbook.models import absence, gaps, patterns
from shiftbook.models.scores import MODEL_SCORES
from shiftbook.operators.attendance import attendance_record
from shiftbook.sources.store import Store
from shiftbook.sources.tables import Tables
from tests.builders import collect_multiset, collect_sorted_rows, run_statement, stored

# Model -> (maximum ratio of model error to baseline error, SQL query for the rows to predict).
MODELS = {
    absence.predict_absence: (0.95, "absences_to_predict"),
    absence.forecast_daily_attendance: (0.8, "turnout_to_forecast"),
    gaps.infer_missing_shift: (0.5, "shifts_to_infer"),
    gaps.impute_missing_out: (0.85, "minutes_to_impute"),
}


def baseline_predictions(spark, model, data_dir, rows):
    """Compute a baseline prediction from the input tables for each row of a model's output."""
    if model is absence.predict_absence:
        attendance = run_statement("attendance_record", data_dir)[1].elements()
        return [
            mean(
                absent for _, _, day, _, absent in attendance if day < date(2024, 4, 1)
            )
        ] * len(rows)
    if model is absence.forecast_daily_attendance:
        attended_days = run_statement("attended_days", data_dir)[1]
        rostered_days = {
            row[:3] for row in run_statement("roster_entries", data_dir)[1]
        }
        turnout = Counter(
            (unit, day.weekday())
            for unit, employee, day in rostered_days
            if (employee, day) in attended_days
            and date(2024, 4, 10) <= day <= date(2024, 4, 16)
        )
        return [turnout[unit, day.weekday()] for unit, day, *_ in rows]
    train_df = Tables(spark, data_dir).timesheet.where(
        "tmsht_to_date > tmsht_from_date AND tmsht_date < '2024-01-29'"
    )
    if model is gaps.infer_missing_shift:
        return [
            mode(
                shift.rstrip(" ")
                for (shift,) in collect_sorted_rows(train_df, "shift")
                if shift is not None
            )
        ] * len(rows)
    intervals = collect_sorted_rows(train_df, "tmsht_from_date", "tmsht_to_date")
    return [
        median((end - start) // timedelta(minutes=1) for start, end in intervals)
    ] * len(rows)


def mean_error(labels, predictions):
    """Return the Brier score for probabilities, MAE for numeric values, or misclassification rate for codes."""

    def loss(label, prediction):
        if isinstance(label, str):
            return label != prediction
        return (
            (label - prediction) ** 2
            if isinstance(label, bool)
            else abs(label - prediction)
        )

    return mean(
        loss(label, prediction)
        for label, prediction in zip(labels, predictions, strict=True)
        if label is not None
    )


@pytest.mark.parametrize("model", MODELS)
def test_model_beats_baseline_and_is_deterministic(
    spark, medium_dir, store_dir, settings, model
):
    result_rows = collect_sorted_rows(model(spark, medium_dir, store_dir))
    *_, labels, predictions = zip(*result_rows, strict=True)
    error = mean_error(labels, predictions)
    baseline_error = mean_error(
        labels, baseline_predictions(spark, model, medium_dir, result_rows)
    )
    assert 0 < error <= MODELS[model][0] * baseline_error

    scores = Store(spark, store_dir).read(MODEL_SCORES).first()
    assert scores.scored_rows > 200
    assert (scores.error, scores.baseline_error) == pytest.approx(
        (error, baseline_error), rel=1e-3
    )

    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert collect_sorted_rows(model(spark, medium_dir)) == result_rows


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("model", MODELS)
def test_model_predicts_exactly_the_requested_rows(spark, request, model, folder):
    data_dir = request.getfixturevalue(folder)
    columns, expected = run_statement(MODELS[model][1], data_dir)
    result_df = model(spark, data_dir)
    assert result_df.columns[:-1] == columns
    assert (
        collect_multiset(
            result_df.where(F.col(result_df.columns[-1]).isNotNull()), *columns
        )
        == expected
    )


def test_absence_risk_does_not_leak_same_day_or_future_attendance(spark, small_dir):
    attendance_df = attendance_record(Tables(spark, small_dir))
    cutoff_date = date(2024, 4, 15)
    flipped_df = attendance_df.withColumn(
        "absent", F.col("absent") != (F.col("attendance_date") >= cutoff_date)
    )
    risks = [
        absence.absence_risks(df, absence.RISK_START_DATE).where(
            F.col("schedule_date") <= cutoff_date
        )
        for df in (attendance_df, flipped_df)
    ]
    assert collect_multiset(risks[0].drop("absent")) == collect_multiset(
        risks[1].drop("absent")
    )
    assert risks[0].where("absence_risk NOT BETWEEN 0 AND 1").isEmpty()


def test_forecast_does_not_leak_attendance_from_forecast_period(spark, small_dir):
    attendance_df = attendance_record(Tables(spark, small_dir)).withColumn(
        "is_holiday", F.lit(False)
    )
    start_date = absence.FORECAST_START_DATE
    units_df = attendance_df.select("master_ou").distinct()
    flipped_df = attendance_df.withColumn(
        "absent", F.col("absent") != (F.col("attendance_date") >= start_date)
    )
    forecasts = [
        absence.forecast_turnout(df, units_df, start_date)
        for df in (attendance_df, flipped_df)
    ]
    assert collect_multiset(forecasts[0].drop("actual")) == collect_multiset(
        forecasts[1].drop("actual")
    )


@pytest.mark.parametrize(
    ("model", "prediction", "hidden", "changed"),
    [
        (gaps.propose_shifts, "predicted_shift", "shift", "'OTHER'"),
        (
            gaps.estimate_minutes,
            "predicted_minutes",
            "tmsht_to_date",
            "tmsht_from_date",
        ),
    ],
)
def test_imputation_does_not_leak_target(
    spark, small_dir, model, prediction, hidden, changed
):
    timesheet_df = Tables(spark, small_dir).timesheet.where(
        "tmsht_to_date > tmsht_from_date"
    )
    is_holdout = F.col("tmsht_date") >= gaps.HOLDOUT_START_DATE
    masked_df = timesheet_df.withColumn(
        hidden, F.when(is_holdout, F.expr(changed)).otherwise(F.col(hidden))
    )
    results = [model(df, gaps.HOLDOUT_START_DATE) for df in (timesheet_df, masked_df)]
    assert collect_multiset(results[0], "prim_guid", prediction) == collect_multiset(
        results[1], "prim_guid", prediction
    )


def test_imputation_handles_empty_training_set_and_outliers(spark, tables):
    holdout_row = stored("A", "09:00", "17:00", shift="GEN")
    no_training_dir = tables(timesheet=[holdout_row])
    assert collect_sorted_rows(
        gaps.infer_missing_shift(spark, no_training_dir), "predicted_shift"
    ) == [(None,)]
    assert collect_sorted_rows(
        gaps.impute_missing_out(spark, no_training_dir), "predicted_minutes"
    ) == [(480,)]

    outlier_row = stored("A", "09:00", "09:00", date(2024, 1, 1))
    outlier_row["tmsht_to_date"] += timedelta(5)
    outlier_dir = tables(timesheet=[holdout_row, outlier_row])
    assert collect_sorted_rows(
        gaps.impute_missing_out(spark, outlier_dir), "predicted_minutes"
    ) == [(1440,)]


def reference_k_means(points, centroids):
    for iteration in range(21):
        squared_distances = ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(
            axis=2
        )
        cluster_masks = [
            squared_distances.argmin(axis=1) == i for i in range(len(centroids))
        ]
        if iteration < 20:
            clusters = zip(cluster_masks, centroids, strict=True)
            centroids = np.array(
                [
                    points[mask].mean(axis=0) if mask.any() else centroid
                    for mask, centroid in clusters
                ]
            )
    return [
        (
            i + 1,
            *centroids[i],
            mask.sum(),
            squared_distances[mask, i].mean() ** 0.5 if mask.any() else None,
        )
        for i, mask in enumerate(cluster_masks)
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_shift_patterns_match_reference_k_means(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    complete_df = Tables(spark, data_dir).timesheet.where(
        "tmsht_to_date > tmsht_from_date"
    )
    intervals = collect_sorted_rows(complete_df, "tmsht_from_date", "tmsht_to_date")
    points = np.array(
        [[time.hour * 60 + time.minute for time in row] for row in intervals]
    ).reshape(-1, 2)
    expected = reference_k_means(
        points, np.array(patterns.INITIAL_CENTROIDS, dtype=float)
    )

    actual = collect_sorted_rows(patterns.discover_shift_patterns(spark, data_dir))
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=1e-9
    )
