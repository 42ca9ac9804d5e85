"""Persistence of model predictions, with error metrics for the model and a naive baseline."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shiftbook.schemas import LONG, TEXT, columns
from shiftbook.sources.store import Store, Table

log = logging.getLogger(__name__)

MODEL_SCORES = Table(
    "model_scores",
    columns(
        model=TEXT,
        metric=TEXT,
        scored_rows=LONG,
        error=DoubleType(),
        baseline_error=DoubleType(),
    ),
)


@dataclass(frozen=True)
class Metric:
    """An aggregate error metric comparing predictions with labels. Rows with a null label are skipped."""

    name: str
    error: Callable[[Column, Column], Column]


SQUARED_ERROR = Metric(
    "mean squared error",
    lambda prediction, label: F.avg((prediction - label.cast("double")) ** 2),
)
ABSOLUTE_ERROR = Metric(
    "mean absolute error", lambda prediction, label: F.avg(F.abs(prediction - label))
)
ERROR_RATE = Metric(
    "error rate", lambda prediction, label: F.avg((prediction != label).cast("int"))
)


def publish_predictions(
    store: Store,
    model_name: str,
    predictions: DataFrame,
    metric: Metric,
    prediction_col: str,
    label_col: str,
) -> DataFrame:
    """Overwrite the model's predictions table, then append and log its evaluation metrics.

    ``predictions`` must have a ``baseline`` column. Returns the stored predictions without that column.
    """
    table = Table(model_name, predictions.schema)
    with store.update() as update:
        update.replace(table, predictions)
        scores = update.read(table).select(
            F.lit(model_name).alias("model"),
            F.lit(metric.name).alias("metric"),
            F.count(label_col).alias("scored_rows"),
            metric.error(F.col(prediction_col), F.col(label_col)).alias("error"),
            metric.error(F.col("baseline"), F.col(label_col)).alias("baseline_error"),
        )
        update.append(MODEL_SCORES, scores)
    log.info("%s: %s on %s rows is %s; the baseline's is %s", *scores.first())
    return store.read(table).drop("baseline")
