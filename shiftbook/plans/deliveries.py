"""Run the timesheet job after each delivery in a sequence, and track which deliveries affected each row."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.config import RunContext
from shiftbook.functions.columns import code
from shiftbook.operators.joins import prepare_for_skew_join
from shiftbook.plans.batch import Batch, drop_null_unit_assignments
from shiftbook.plans.consuming import run_on_batch
from shiftbook.plans.timesheet_job import apply_batch
from shiftbook.schemas import (
    DATE,
    INT,
    LONG,
    TEXT,
    TIMESHEET_SUMMARY,
    WORK_DAY,
    columns,
)
from shiftbook.sources.landing import Landing
from shiftbook.sources.store import Store, Table, Update
from shiftbook.sources.tables import TIMESHEET, Masters

DELIVERED_DAYS = Table(
    "delivered_days",
    columns(master_ou=LONG, employee_code=TEXT, attendance_date=DATE, delivery=INT),
)


def process_delivery(
    store: Store,
    landing: Landing,
    masters: Masters,
    run: RunContext,
    delivery_number: int,
) -> None:
    """Run the timesheet job on the pending rows, and record the upserted days under ``delivery_number``."""

    def process_batch(update: Update, batch: Batch) -> None:
        if upsert := apply_batch(
            update, batch, drop_null_unit_assignments(masters), run
        ):
            update.append(
                DELIVERED_DAYS,
                upsert.days.withColumn("delivery", F.lit(delivery_number)),
            )

    run_on_batch(store, landing, run, process_batch)


def get_delivered_rows(store: Store) -> DataFrame:
    """Return the timesheet rows upserted by `process_delivery`, with their delivery numbers in ``deliveries``."""
    delivery_numbers = F.sort_array(F.collect_set("delivery")).alias("deliveries")
    deliveries_by_day = prepare_for_skew_join(
        store.read(DELIVERED_DAYS).groupBy(WORK_DAY).agg(delivery_numbers)
    )
    day_key = {
        "employee_code": code("employee_code"),
        "attendance_date": F.col("tmsht_date"),
    }
    timesheet = store.read(TIMESHEET).withColumns(day_key)
    return timesheet.join(deliveries_by_day, WORK_DAY).select(
        *TIMESHEET_SUMMARY.fieldNames(), "deliveries"
    )


def land_and_process(
    store: Store, deliveries: Iterable[DataFrame], masters: Masters, run_date: date
) -> DataFrame:
    """Write each delivery to the store's inbox and process it in turn. Returns the result of `get_delivered_rows`."""
    inbox = (store.root / "inbox").path
    for delivery_number, punches in enumerate(deliveries, 1):
        punches.write.mode("append").parquet(inbox)
        process_delivery(
            store,
            Landing(store.spark, [inbox]),
            masters,
            RunContext(run_date),
            delivery_number,
        )
    return get_delivered_rows(store)
