"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run a few independent steps, one thread each, and return their results in argument order.

    This lets the driver plan or commit one step while another keeps the executors busy. The Spark jobs
    inherit the caller's job group, tags and scheduler pool, so they are cancelled together.
    If any steps fail, the first exception in argument order is raised only after all steps have finished,
    so no write is still in progress when the caller cleans up or retries.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
