"""Sequence packing by decomposition: every training sequence is a power-of-two chunk of one document.

See Pouransari et al., "Dataset Decomposition: Faster LLM Training with Variable Sequence Length
Curriculum" (2024). Chunks of equal length form a bucket, and each batch is drawn from one bucket, so
no padding is needed and no sequence crosses a document boundary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from shiftbook.llm.corpus import sort_documents_by_id, exclusive_prefix_sums
from shiftbook.llm.encoding import WordEncoder
from shiftbook.llm.tasks import Columns, map_partitions, split_batches, store

_CHUNK_SCHEMA = "part int, bucket int, place long, doc_id long, start long, length long, doc_tokens long, ids binary"


def split_power_of_two_chunks(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and bucket of each chunk, in order.

    A chunk in bucket ``b`` has ``max_length >> b`` token ids. Each document yields as many full-length
    chunks as fit, followed by one chunk for each set bit of the remainder.
    """
    chunk_lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // chunk_lengths
    counts[:, 1:] %= 2
    return np.divmod(parent_indices(counts.ravel()), len(chunk_lengths))


def pack_documents(
    docs: DataFrame, tokenizer: WordEncoder, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into sequences.

    Returns one row per sequence: its ``sequence_id``, ``bucket``, ``length`` and ``ids``, plus the
    ``doc_id``, ``start`` and ``doc_tokens`` of its source document. Sequence ids are consecutive from 0,
    ordered by descending length, then document, then start, so each bucket is a contiguous id range.

    A null or empty text yields one sequence containing only the end id, a very long text yields as many
    full-length sequences as it fills, and empty input yields no rows. See `deduplicate_documents` for the
    handling of null ids, duplicate ids and extra columns. Texts are shuffled once; token ids are never
    shuffled.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bucket_counts = np.zeros(max_length.bit_length(), np.int64)
        for batch in split_batches(batches, "text"):
            token_ids, doc_offsets = broadcast_tokenizer.value.encode(
                batch["text"], end_id
            )
            doc_lengths = np.diff(doc_offsets)
            doc_indices, buckets = split_power_of_two_chunks(doc_lengths, max_length)
            chunk_offsets = lengths_to_offsets(max_length >> buckets)
            batch_counts = np.bincount(buckets, minlength=len(bucket_counts))
            positions = np.empty_like(buckets)
            positions[np.argsort(buckets, kind="stable")] = concat_ranges(
                bucket_counts, batch_counts
            )
            bucket_counts += batch_counts
            yield {
                "part": batch["part"].take(doc_indices),
                "bucket": buckets,
                "place": positions,
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": chunk_offsets[:-1] - doc_offsets[doc_indices],
                "length": np.diff(chunk_offsets),
                "doc_tokens": doc_lengths[doc_indices],
                "ids": to_binary_array(token_ids, chunk_offsets),
            }

    chunks = store(
        map_partitions(sort_documents_by_id(docs), chunk_partition, _CHUNK_SCHEMA)
    )
    id_offsets = exclusive_prefix_sums(
        chunks.withColumn("one", F.lit(1)), ["bucket", "part"], "one"
    )
    sequence_id = (F.col("before") + F.col("place")).alias("sequence_id")
    return chunks.join(F.broadcast(id_offsets), ["bucket", "part"]).select(
        sequence_id, "bucket", "length", "ids", "doc_id", "start", "doc_tokens"
    )
