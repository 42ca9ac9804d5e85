"""Helpers for any file system that Spark supports, and scratch space on shared storage."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shiftbook.sources.parquet import literal

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MAX_SAMPLED_FOLDERS = 8

# A function, such as `materialise`, that computes a DataFrame once for reuse.
Materialiser = Callable[[DataFrame], DataFrame]


class Location:
    """A file or folder, accessed through the Hadoop FileSystem API like the tables themselves."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def full_path(self) -> str:
        """Return the fully qualified path, including its scheme. The file or folder must exist."""
        return self._files.getFileStatus(self._path).getPath().toString()

    def make_folder(self) -> Self:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """List the sorted entry names in this folder, excluding those that Spark treats as hidden."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def stamps(self, pattern: str = "[!_.]*") -> dict[str, int]:
        """Map `full_path` to modification time for each entry in this folder whose name matches a glob."""
        entries = self._files.globStatus(
            Location(self.spark, f"{literal(self.path)}/{pattern}")._path
        )
        return {
            entry.getPath().toString(): entry.getModificationTime()
            for entry in entries or ()
        }

    def is_flat(self) -> bool:
        """Return whether this is a folder with no subfolders."""
        return self._files.getContentSummary(self._path).getDirectoryCount() == 1

    def size(self) -> int:
        """Return the total size of this file or folder in bytes, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def move_to(self, target: Self) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_file(self, name: str, content: str | bytes) -> None:
        """Atomically create a small file in this folder, without overwriting an existing one."""
        temp_file = self / f"_{uuid4().hex}"
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        temp_file.move_to(self / name)


def estimate_bytes(spark: SparkSession, paths: Sequence[str]) -> int:
    """Estimate the total size of ``paths``, sampling them if there are many, such as a table's period folders."""
    sampled_paths = paths[:: len(paths) // _MAX_SAMPLED_FOLDERS + 1]
    return (
        sum(Location(spark, path).size() for path in sampled_paths)
        * len(paths)
        // max(len(sampled_paths), 1)
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shiftbook-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create a new, empty folder under ``spark.checkpoint.dir``."""
    return Location(
        spark, f"{_get_checkpoint_root(spark)}/shiftbook-{uuid4().hex}"
    ).make_folder()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a temporary folder on shared storage and delete it when the ``with`` block exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        folder._files.delete(folder._path, True)


def materialise(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so that they are computed only once.

    Unlike a cache, the copy survives executor loss and gives the optimiser accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{(folder or create_scratch_folder(spark)).path}/{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def holding(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a `materialise` function whose output is deleted when the ``with`` block exits."""
    with scratch_folder(spark) as scratch:
        yield partial(materialise, folder=scratch)


def materialise_with_scratch(
    spark: SparkSession, build: Callable[[Materialiser], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build``, then delete the intermediate results that it materialised."""
    with holding(spark) as materialiser:
        return materialise(build(materialiser))
