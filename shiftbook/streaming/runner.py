"""Structured Streaming over a landing table, for queries that process all available data and then stop.

Spark discovers new deliveries, splits them into micro-batches, and checkpoints offsets and state.
Punches may arrive arbitrarily late, so there is no watermark, and state is kept in RocksDB.

Parquet has no streaming upsert, and ``foreachBatch`` would open a callback port. Each query therefore
writes to a file sink or to its state store. If the target is a mutable table, the committed output
is merged into the `Store` after each batch, atomically with the batch ID.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shiftbook.plans.consuming import publish_or_log_failure, quarantine_deliveries
from shiftbook.sources.folders import Location
from shiftbook.sources.inspection import BAD_DELIVERIES, find_damaged, find_unfit
from shiftbook.sources.landing import Landing
from shiftbook.sources.settings import get_input_task_count, with_settings
from shiftbook.sources.store import Store, Update

Transform = Callable[[DataFrame], DataFrame]

# Maximum input bytes per micro-batch. A single delivery that is larger gets its own batch.
BATCH_BYTES = 16 << 30

# Default state store settings. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Each state partition is a RocksDB instance with its own buffers, so one partition serves many input tasks.
_TASKS_PER_STATE_PARTITION = 16

# Retention of a staging sink's metadata log. Earlier batches are always merged before a query starts.
_STAGING_RETENTION = "7d"


@dataclass(frozen=True)
class LandingStream:
    """A streaming query over a landing table, checkpointed under ``streams/<name>`` in a store.

    A corrupt or schema-mismatched delivery fails its batch before anything is committed. It is then
    recorded in `BAD_DELIVERIES` with its error, and Spark retries the batch without it.

    Attributes:
        batch_bytes: Spark's ``maxBytesPerTrigger``. If None, the whole backlog is processed as one batch.
        on_spoiled: called with the `recover_readable_rows` output for bad deliveries, in the update that records them.
    """

    name: str
    store: Store
    landing: Landing
    batch_bytes: int | None = BATCH_BYTES
    on_spoiled: Callable[[Update, DataFrame, DataFrame], None] | None = None

    def append(self, transform: Transform, *partition_cols: str) -> None:
        """Transform all available data and append it to the file sink at `get_sink_folder`."""
        self._catch_up(transform, lambda df: self._to_sink(df, *partition_cols))

    def aggregate(
        self, transform: Transform, merge: Callable[[Update, DataFrame], None]
    ) -> None:
        """Run a stateful aggregation over all available data and ``merge`` the changed groups.

        A group appears once for each batch that changed it, with its new values and the ``batch`` ID.
        Aggregates must be min, max, count or integer sum, whose stored state equals their result.
        """

        def publish(schema: StructType, last_batch_id: int) -> None:
            first_batch_id = self.store.snapshot().progress.get(self.name, -1) + 1
            if first_batch_id <= last_batch_id:
                with self.store.update() as update:
                    merge(
                        update,
                        self._changed_groups(schema, first_batch_id, last_batch_id),
                    )
                    update.progress[self.name] = last_batch_id

        self._catch_up(
            transform,
            lambda df: df.writeStream.outputMode("update").format("noop"),
            publish,
        )

    def stage(
        self,
        transform: Transform,
        merge: Callable[[Update, DataFrame], None],
        on_failure: Callable[[Update, DataFrame, str], None] | None = None,
    ) -> None:
        """Transform all available data into a staging file sink, and ``merge`` each batch once, in order.

        The batch ID is Spark's batch timestamp, adjusted to keep increasing if the clock is set back.
        If a merge fails, the batch and error go to ``on_failure``; without one, it is retried on the next start.
        """

        def get_last_merged_id() -> int:
            return self.store.snapshot().progress.get(self.name, 0)

        def transform_with_batch_id(df: DataFrame) -> DataFrame:
            min_batch_id = get_last_merged_id() + 1
            adjusted_millis = F.unix_millis(F.current_timestamp()) + max(
                0, min_batch_id - time.time_ns() // 10**6
            )
            return transform(df).withColumn(
                "batch", F.greatest(adjusted_millis, F.lit(min_batch_id))
            )

        def process_batch(
            handler: Callable[..., None],
            df: DataFrame,
            batch_id: int,
            update: Update,
            *error: str,
        ) -> None:
            handler(update, df.where(F.col("batch") == batch_id), *error)
            update.progress[self.name] = batch_id

        def publish(schema: StructType, _: int) -> None:
            staged_df = self._read_sink(schema).where(
                F.col("batch") > get_last_merged_id()
            )
            for (batch_id,) in sorted(staged_df.select("batch").distinct().collect()):
                fallback = on_failure and partial(
                    process_batch, on_failure, staged_df, batch_id
                )
                publish_or_log_failure(
                    self.store,
                    partial(process_batch, merge, staged_df, batch_id),
                    fallback,
                )

        self._catch_up(
            transform_with_batch_id,
            lambda df: self._to_sink(df, "batch").options(retention=_STAGING_RETENTION),
            publish,
        )

    @cached_property
    def _spark(self) -> SparkSession:
        spark = self.landing.spark
        partitions_key = "spark.sql.shuffle.partitions"
        session_conf = spark.conf.getAll
        settings = {
            key: session_conf.get(key, value) for key, value in STATE_SETTINGS.items()
        }
        settings[partitions_key] = max(
            int(spark.conf.get(partitions_key)),
            get_input_task_count(spark) // _TASKS_PER_STATE_PARTITION,
        )
        return with_settings(spark, settings)

    @property
    def _checkpoint(self) -> Location:
        return self.store.root / "streams" / self.name / "checkpoint"

    @property
    def _sink(self) -> Location:
        return get_sink_folder(self.store, self.name)

    def _to_sink(self, df: DataFrame, *partition_cols: str) -> DataStreamWriter:
        return (
            df.writeStream.format("parquet")
            .partitionBy(*partition_cols)
            .option("path", self._sink.path)
        )

    def _read_sink(self, schema: StructType) -> DataFrame:
        return self.store.spark.read.schema(schema).parquet(self._sink.path)

    def _changed_groups(
        self, schema: StructType, first_batch_id: int, last_batch_id: int
    ) -> DataFrame:
        """Read the state change feed for a batch range, or the full state if some batches may have expired."""
        reader = self._spark.read.format("statestore")
        if last_batch_id - first_batch_id + 1 < int(
            self._spark.conf.get("spark.sql.streaming.minBatchesToRetain")
        ):
            feed_reader = reader.options(
                readChangeFeed=True,
                changeStartBatchId=first_batch_id,
                changeEndBatchId=last_batch_id,
            )
            state_df = feed_reader.load(self._checkpoint.path)
        else:
            state_df = (
                reader.option("batchId", last_batch_id)
                .load(self._checkpoint.path)
                .withColumn("batch_id", F.lit(last_batch_id))
            )
        value_schema = schema[len(state_df.schema["key"].dataType) :].toNullable()
        renamed_df = state_df.withColumn("value", F.col("value").cast(value_schema))
        return renamed_df.select(
            "key.*", "value.*", F.col("batch_id").cast("long").alias("batch")
        )

    def _catch_up(
        self,
        transform: Transform,
        build_writer: Callable[[DataFrame], DataStreamWriter],
        publish: Callable[[StructType, int], None] = lambda schema, batch_id: None,
    ) -> None:
        """Run the query until all available data is processed, calling ``publish`` as batches are committed."""
        folders_key, published_id = f"{self.name}_folders", None
        landing = replace(self.landing, spark=self._spark).unfinished(
            self.store.snapshot().progress.get(folders_key, {})
        )
        schema = transform(landing.arrivals(self.batch_bytes)).schema

        def publish_new_commits() -> None:
            nonlocal published_id
            committed_id = max(
                map(int, (self._checkpoint / "commits").names()), default=None
            )
            if committed_id != published_id:
                publish(schema, committed_id)
                published_id = committed_id

        while True:
            publish_new_commits()
            writer = build_writer(
                transform(landing.arrivals(self.batch_bytes, self._spoiled_paths()))
            )
            query = (
                writer.option("checkpointLocation", self._checkpoint.path)
                .trigger(availableNow=True)
                .start()
            )
            try:
                while not query.awaitTermination(1):
                    publish_new_commits()
                break
            except StreamingQueryException as error:
                if not self._set_aside(landing, error):
                    raise
            finally:
                query.stop()
        publish_new_commits()
        if landing.stamps:
            with self.store.update() as update:
                update.progress[folders_key] = landing.stamps

    def _spoiled_paths(self) -> list[str]:
        if not (snapshot := self.store.snapshot()).has(BAD_DELIVERIES):
            return []
        return [
            path
            for (path,) in snapshot.read(BAD_DELIVERIES)
            .where(F.col("consumer") == self.name)
            .select("path")
            .collect()
        ]

    def _set_aside(self, landing: Landing, error: StreamingQueryException) -> bool:
        """Quarantine bad deliveries, checking from the one named in ``error`` onwards. Return whether any were found."""
        message = F.lit(unquote(str(error).partition("\n")[0]))
        deliveries_df = landing.deliveries()
        is_named_in_error = message.contains(F.substring_index("path", ":", -1))
        min_modified = (
            deliveries_df.where(is_named_in_error).agg(F.min("modified")).first()[0]
        )
        candidates_df = deliveries_df.where(
            F.col("modified") >= F.lit(min_modified)
        ).select("path")
        paths = {path for (path,) in candidates_df.collect()} - set(
            self._spoiled_paths()
        )
        bad_deliveries = find_unfit(landing.spark, sorted(paths), landing.schema)
        bad_deliveries += find_damaged(
            landing.spark,
            sorted(paths - {delivery.path for delivery in bad_deliveries}),
            landing.schema,
        )
        if bad_deliveries:
            with self.store.update() as update:
                recovered = quarantine_deliveries(
                    update, landing, bad_deliveries, self.name
                )
                if self.on_spoiled:
                    self.on_spoiled(update, *recovered)
        return bool(bad_deliveries)


def get_sink_folder(store: Store, stream_name: str) -> Location:
    """Return the file sink location of the named `LandingStream`."""
    return store.root / "streams" / stream_name / "sink"
