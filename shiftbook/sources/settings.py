"""Spark configuration overrides scoped to part of a job."""

import math
import re
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Target input bytes per task. A punch takes about six bytes in Parquet but over a hundred in a sort or a
# hash table, so a task is limited to about a million rows, where Spark's default would give it twenty million.
TASK_BYTES = 8 << 20

# Target rows per task when the row count is known. Repetitive punches compress to well under a byte each.
TASK_ROWS = 400_000

_INPUT_TASKS_KEY = "spark.shiftbook.inputTasks"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def with_settings(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Return a new session with the cluster, catalog and settings of ``spark``, plus ``overrides``.

    The original session is not modified, so other threads can keep using it.
    """
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items() - initial_conf.items():
        # A session builder may have added an application-level setting, which no session can change.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit)


def get_input_task_count(spark: SparkSession) -> int:
    """Return the input task count a session was tuned for, as by `tune_session_for_bytes`, or 1 if it is untuned."""
    return int(spark.conf.get(_INPUT_TASKS_KEY, "1"))


def _with_task_count(
    spark: SparkSession, num_tasks: int, byte_limits: Mapping[str, int]
) -> SparkSession:
    num_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    overrides = {
        **{
            key: min(limit, _parse_byte_size(spark.conf.get(key)))
            for key, limit in byte_limits.items()
        },
        _INPUT_TASKS_KEY: num_tasks,
        _INITIAL_PARTITIONS_KEY: max(num_partitions, num_tasks),
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return with_settings(spark, overrides)


def tune_session_for_bytes(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Return a session in which the task count scales with the input while the task size stays bounded.

    Returns ``spark`` unchanged if the input fits in one task, and keeps settings that already give smaller tasks.
    Shuffle files are deleted after each step, so a job needs only enough disk space for its largest step.
    """
    num_tasks = math.ceil(input_bytes / TASK_BYTES)
    if num_tasks <= get_input_task_count(spark):
        return spark
    byte_limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.files.openCostInBytes": TASK_BYTES // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * TASK_BYTES,
    }
    return _with_task_count(spark, num_tasks, byte_limits)


def tune_session_for_rows(spark: SparkSession, num_rows: int) -> SparkSession:
    """Like `tune_session_for_bytes`, but for shuffling ``num_rows`` unaggregated rows, regardless of file compression.

    Skewed join partitions are split once they exceed the target task size, rather than Spark's default of 256 MB.
    """
    num_tasks = math.ceil(num_rows / TASK_ROWS)
    if num_tasks <= 1:
        return spark
    byte_limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": TASK_BYTES,
    }
    return _with_task_count(
        spark, max(num_tasks, get_input_task_count(spark)), byte_limits
    )
