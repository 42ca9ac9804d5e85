"""Deduplication, sampling and ordering of corpus documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.llm.tasks import sanitize_utf8
from shiftbook.operators.joins import MAX_BROADCAST_ROWS, KeyBloomFilter
from shiftbook.sources.folders import Materialiser


def deduplicate_by_key(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_col`` for each key.

    The duplicate check reads only the key column, so full rows are not shuffled if the keys are already unique.
    """
    rows = rows.where(F.col(key).isNotNull())
    if rows.groupBy(key).count().where(F.col("count") > 1).isEmpty():
        return rows
    return (
        rows.groupBy(key)
        .agg(F.max_by(F.struct("*"), F.struct(order_col)).alias("row"))
        .select("row.*")
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` with one row per id, for operators that require unique document ids.

    Rows with a null ``doc_id`` are dropped, and duplicates resolve to the lexicographically greatest
    text. Null text is treated as empty, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), text.alias("text")), "doc_id", "text"
    )


def sample_by_hash(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Sample the ``size`` rows with the lowest key hashes. Given unique keys, this is independent of partitioning.

    Rows are pre-filtered by hash within each partition, so only about twice ``size`` rows reach the sort.
    """
    normalized_hash = F.xxhash64(key) / 2.0**64 + 0.5
    return (
        rows.where(normalized_hash * rows.count() <= 2 * size + 100)
        .orderBy(normalized_hash, key)
        .limit(size)
    )


def _consistent_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        labels.select("doc_id", F.col("label").cast("int"))
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )


def _join_texts(sampled_labels: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy(F.col("doc_id").cast("long").alias("doc_id"), "label").agg(
        F.max(sanitize_utf8("text")).alias("text")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents, returning ``doc_id``, ``text`` and ``label``.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, as are
    documents with conflicting labels. Only the sampled texts are shuffled.
    """
    return _join_texts(
        sample_by_hash(_consistent_labels(docs, labels), "doc_id", max_examples), docs
    )


def sample_balanced_documents(
    docs: DataFrame, labels: DataFrame, max_per_label: int, hold: Materialiser
) -> tuple[DataFrame, list[float]]:
    """Return a stratified `sample_labelled_documents`, capped at ``max_per_label``, and each label's sampling rate."""
    valid_labels = hold(_consistent_labels(docs, labels))
    strata = [valid_labels.where(F.col("label") == label) for label in (0, 1)]
    sampled_labels = DataFrame.union(
        *(sample_by_hash(stratum, "doc_id", max_per_label) for stratum in strata)
    )
    return _join_texts(sampled_labels, docs), [
        max_per_label / max(max_per_label, stratum.count()) for stratum in strata
    ]


def text_fingerprint() -> Column:
    """Return the binary SHA-256 digest of the sanitized ``text`` column."""
    return F.unhex(F.sha2(sanitize_utf8("text"), 256))


def exclude_by_fingerprint(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose `text_fingerprint` is not in ``keys``, a materialised single-column table.

    If ``keys`` is too large to broadcast, a Bloom filter lets nearly all non-matching rows bypass the shuffle.
    """
    keys = keys.toDF("key")
    rows = docs.select(text_fingerprint().alias("key"), F.struct("*").alias("row"))
    if keys.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(keys), "key", "left_anti").select("row.*")
    bloom_filter = KeyBloomFilter(keys, F.col("key"))
    return (
        bloom_filter.passing(rows)
        .join(keys, "key", "left_anti")
        .union(bloom_filter.failing(rows))
        .select("row.*")
    )


def sort_documents_by_id(docs: DataFrame) -> DataFrame:
    """Apply `deduplicate_documents`, sort globally by ``doc_id`` and add the partition id as ``part``."""
    sorted_docs = (
        deduplicate_documents(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return sorted_docs.select(
        F.spark_partition_id().alias("part"),
        "doc_id",
        sanitize_utf8("text").alias("text"),
    )


def exclusive_prefix_sums(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """For each distinct value of ``keys``, return the sum of ``value_col`` over all smaller keys as ``before``.

    Use this to convert offsets within a ``part`` to corpus-wide offsets. The window runs in a single
    task with one row per key, so key cardinality must be on the order of the partition count.
    """
    totals = rows.groupBy(*keys).agg(F.sum(value_col).alias("total"))
    return totals.select(
        *keys,
        (F.sum("total").over(Window.orderBy(*keys)) - F.col("total")).alias("before")
    )
