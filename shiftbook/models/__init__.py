"""Models trained on attendance history, fitted and applied with Spark aggregations and joins."""
