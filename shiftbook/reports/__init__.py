"""Read-only reports.

Each report provides a DataFrame transformation and a ``(spark, data_dir)`` entry point that runs
it on a directory of tables.
"""
