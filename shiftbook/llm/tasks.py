"""Running array code inside Spark tasks, in slices of bounded size, and storing what it yields."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path
from typing import Any
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shiftbook.llm.arrays import lengths_to_offsets, run_offsets
from shiftbook.sources.folders import (
    Materialiser,
    Location,
    materialise,
    create_scratch_folder,
    scratch_folder,
)

Columns = Mapping[str, Any]

# Array code needs some tens of bytes for each byte of text, so it takes about this much at a time.
MAX_SLICE_BYTES = 1 << 20

_PROBE_BATCH_SIZE = 256

_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * MAX_SLICE_BYTES),
}

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that they need no installation."""
    package = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _shipped_contexts or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for path in package.rglob("*.py"):
            archive.writestr(
                path.relative_to(package.parent).as_posix(), path.read_bytes()
            )
    folder = create_scratch_folder(spark)
    name = f"{package.name}-{uuid4().hex}.zip"
    folder.create_file(name, content.getvalue())
    spark.sparkContext.addPyFile((folder / name).path)
    _shipped_contexts.add(spark.sparkContext)


def _prepare_udf(spark: SparkSession, kind: str) -> pa.DataType:
    """Get the executors ready for this package's code, and translate the type that it returns."""
    _ship_package(spark)
    return to_arrow_type(DataType.fromDDL(kind))


def release_memory() -> None:
    """Hand freed memory back to the system. A worker serves many tasks, and would keep the peaks of all."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _cast_to_arrow(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, Mapping):
        fields = list(kind)
        return pa.StructArray.from_arrays(
            [_cast_to_arrow(values[f.name], f.type) for f in fields], fields=fields
        )
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def _to_record_batch(columns: Columns, fields: pa.StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(_cast_to_arrow(columns, fields))


def _slices_by_size(strings: pa.Array, size: int) -> list[slice]:
    starts = lengths_to_offsets(pc.binary_length(strings).to_numpy())[:-1]
    edges = run_offsets(starts // size).tolist()
    return list(map(slice, edges, edges[1:]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds at most ``size`` bytes plus one value."""
    for batch in batches:
        for rows in _slices_by_size(batch[column], size):
            yield batch[rows]


def columns_to_numpy(rows: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Some columns without nulls as numpy arrays."""
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``work``, which yields the columns of ``schema`` by name."""
    fields = _prepare_udf(rows.sparkSession, schema)

    def run(batches):
        release_memory()
        return (_to_record_batch(columns, fields) for columns in work(batches))

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each group. A group is held whole, so the caller must bound its size."""
    fields = _prepare_udf(rows.sparkSession, schema)

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(work(group), fields)])

    run.__name__ = work.__name__
    return rows.groupBy(*keys).applyInArrow(run, schema)


def build_and_probe_groups(
    residents: DataFrame,
    visitors: DataFrame,
    keys: Sequence[str],
    prepare: Callable[[pa.RecordBatch], Callable[[pa.RecordBatch], Columns]],
    schema: str,
) -> DataFrame:
    """``prepare`` the residents of each group, and apply the result to the group's visitors, a few at a time.

    The keys are whole numbers. Only the residents are held whole, so only their number needs a bound.
    """

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, group in groupby(
            _iter_key_runs(batches, [*keys, "_visits"]), lambda run: run[0][:-1]
        ):
            at_home, receive = [], None
            for (*_, visits), rows in group:
                if not visits:
                    at_home.append(rows)
                elif at_home:
                    receive = receive or prepare(pa.concat_batches(at_home))
                    yield from (
                        receive(rows[first:][:_PROBE_BATCH_SIZE])
                        for first in range(0, len(rows), _PROBE_BATCH_SIZE)
                    )

    visit.__name__ = prepare.__name__
    marked = [
        rows.withColumn("_visits", F.lit(mark))
        for mark, rows in enumerate([residents, visitors])
    ]
    met = DataFrame.unionByName(*marked, allowMissingColumns=True).repartition(*keys)
    return map_partitions(met.sortWithinPartitions(*keys, "_visits"), visit, schema)


def _iter_key_runs(
    batches: Iterable[pa.RecordBatch], names: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """The stretches of each batch in which some columns keep their values, with those values."""
    for batch in batches:
        values = np.column_stack(columns_to_numpy(batch, *names))
        edges = [
            0,
            *np.flatnonzero(np.diff(values, axis=0).any(axis=1)) + 1,
            len(batch),
        ]
        yield from (
            (values[start].tolist(), batch[start:end]) for start, end in pairwise(edges)
        )


def sanitize_utf8(text: Column | str) -> Column:
    """A text as valid UTF-8; null is the empty text."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_values(
    values: Column,
    work: Callable[[pa.Array], pa.Array | Columns],
    kind: str,
    size: int = MAX_SLICE_BYTES,
) -> Column:
    """Apply ``work`` to a column of strings or bytes without nulls, about ``size`` bytes at a time.

    ``kind`` is the type of the result. For a struct, ``work`` returns its fields by name.
    """
    result = _prepare_udf(SparkSession.active(), kind)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for strings in batches:
            yield pa.concat_arrays(
                [
                    _cast_to_arrow(work(strings[rows]), result)
                    for rows in _slices_by_size(strings, size)
                ]
            )

    run.__name__ = work.__name__
    return F.arrow_udf(run, kind)(values)


def map_text(
    text: Column | str, work: Callable[[pa.Array], pa.Array | Columns], kind: str
) -> Column:
    """`map_values` on a `readable` text."""
    return map_values(sanitize_utf8(text), work, kind)


def store(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """`materialise` rows in the shared folder, and release the shuffle files that led to them.

    A job of several steps then needs the disk of its largest step, not that of all together. Workers
    take a slice at a time anyway, so they get small batches, which both sides would otherwise hold whole.
    """
    settings = rows.sparkSession.conf
    before = {key: settings.get(key) for key in _CHECKPOINT_CONF}
    try:
        for setting in _CHECKPOINT_CONF.items():
            settings.set(*setting)
        return materialise(rows, folder)
    finally:
        for setting in before.items():
            settings.set(*setting)


@contextmanager
def storing(spark: SparkSession) -> Iterator[Materialiser]:
    """A way to `store` rows that are needed only within the ``with`` block."""
    with scratch_folder(spark) as scratch:
        yield partial(store, folder=scratch)
