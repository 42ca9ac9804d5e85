"""A typed, deduplicated archive of punches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.operators.punches import (
    parse_punch_columns,
    invalid_reason,
    validate_punches,
)
from shiftbook.schemas import DATE, INT, PUNCHES, TEXT, TIME, columns
from shiftbook.sources.landing import Landing
from shiftbook.sources.settings import get_input_task_count
from shiftbook.sources.store import Store
from shiftbook.sources.tables import Tables
from shiftbook.streaming.runner import BATCH_BYTES, LandingStream, get_sink_folder

NAME = "punch_archive"

ARCHIVE = columns(
    employee_code=TEXT, attendance_date_time=TIME, io_flag=TEXT, attendance_date=DATE
)
QUARANTINE = columns(PUNCHES, reason=TEXT, err_id=INT)

# The archive and the quarantine share a sink partitioned by ``shelf``, so a batch commits to both atomically.
_SINK_SCHEMA = columns(ARCHIVE, unusable=QUARANTINE, shelf=TEXT)

# Each date is salted over about one in this many tasks, so writes stay fast whether a batch has one date or many.
_TASKS_PER_WRITER = 16


def shelve_punches(landed: DataFrame) -> DataFrame:
    """Parse and deduplicate a stream's valid punches, and route every invalid row, raw, to the quarantine.

    Deduplication uses Spark's state store. Invalid rows are keyed by file path and row index, so none is dropped.
    """
    is_valid = F.col("reason").isNull()
    num_partitions = max(
        int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        get_input_task_count(landed.sparkSession),
    )
    salt_buckets = math.ceil(num_partitions / _TASKS_PER_WRITER)
    return (
        validate_punches(landed)
        .withColumn("reason", invalid_reason())
        .select(
            *[
                F.when(is_valid, value).alias(name)
                for name, value in parse_punch_columns().items()
            ],
            F.when(~is_valid, F.concat_ws("#", F.md5("path"), "row_index")).alias(
                "place"
            ),
            F.when(~is_valid, F.struct(QUARANTINE.fieldNames())).alias("unusable"),
            F.when(is_valid, "archive").otherwise("quarantine").alias("shelf"),
        )
        .dropDuplicates([*ARCHIVE.fieldNames(), "place"])
        .repartition(
            num_partitions,
            "attendance_date",
            F.pmod(F.hash("attendance_date_time", "place"), F.lit(salt_buckets)),
        )
        .select(_SINK_SCHEMA.fieldNames())
    )


def _read_sink_partition(store: Store, partition: str) -> DataFrame:
    return (
        store.spark.read.schema(_SINK_SCHEMA)
        .parquet(get_sink_folder(store, NAME).path)
        .where(F.col("shelf") == partition)
    )


def archived_punches(store: Store) -> DataFrame:
    """Read the archive. It is partitioned by ``attendance_date``, so filters on that column prune partitions."""
    return _read_sink_partition(store, "archive").select(ARCHIVE.fieldNames())


def read_quarantined_punches(store: Store) -> DataFrame:
    """Read the rows that failed validation, with their ``reason`` and any ``err_id``."""
    return _read_sink_partition(store, "quarantine").select("unusable.*")


def stream_clean_punches(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    landing: Landing | None = None,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream punches into a typed, deduplicated archive and quarantine the invalid rows."""
    landing = landing or Tables(spark, data_dir).landing
    store = Store(landing.spark, store_dir)
    stream = LandingStream(NAME, store, landing, batch_bytes)
    stream.append(shelve_punches, "shelf", "attendance_date")
    return archived_punches(store)
