"""Readers for the corpus tables stored in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table. Spark splits inputs of a few megabytes poorly, so these are repartitioned across all cores."""
    docs = read_input(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if 1 < docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased as ``label``, from the ``labels`` table."""
    return read_input(spark, folder, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )
