"""Time and attendance on Spark: from badge swipes to timesheets, reports and forecasts."""
