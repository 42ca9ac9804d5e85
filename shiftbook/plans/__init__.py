"""Batch jobs that write data: the timesheet job, its variants and its maintenance jobs."""
