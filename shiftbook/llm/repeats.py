"""Exact substring deduplication: remove every byte covered by a window that also occurs earlier in the corpus.

Implements the method of Lee et al., "Deduplicating Training Data Makes Language Models Better"
(2022), with the suffix array partitioned into buckets that tasks sort independently.

1. Each window selects an *anchor*, a substring of the window, based on content alone (Schleimer et
   al., "Winnowing", 2003), so equal windows have equal anchors. Adjacent windows usually select
   the same anchor and form a *segment*, which is shuffled as one row.
2. A window with a unique anchor cannot be a duplicate, so only the other segments are extracted.
3. The suffixes of each anchor's segments are sorted with deep-shallow suffix sorting. In a run of
   suffixes that share a full window, all but the earliest are duplicates.
4. A skewed anchor, with too many segments for one task, is salted across buckets. Windows that
   occur first in their salted bucket go through a second sort, bucketed by all their bytes.

Hashes only determine which suffixes are compared. Duplicates are found by comparing bytes, so the result is exact.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    splitmix64,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from shiftbook.llm.corpus import deduplicate_documents, deduplicate_by_key
from shiftbook.llm.suffix_sort import sort_suffixes
from shiftbook.llm.tasks import (
    Columns,
    map_partitions,
    columns_to_numpy,
    split_batches,
    store,
    storing,
)
from shiftbook.operators.joins import prepare_for_skew_join
from shiftbook.sources.folders import Materialiser

# Texts are split into overlapping blocks of this many windows, so a long text is spread across tasks.
WINDOWS_PER_BLOCK = 8192

# An anchor with more segments than this is salted across several buckets.
MAX_BUCKET_SIZE = 4096

# Vectorised byte-level operations are fastest on batches that fit in the CPU cache.
_SCAN_BYTES = 1 << 18

_SURVIVOR_BATCH_SIZE = 1 << 16


def _split_into_blocks(docs: DataFrame, window: int) -> DataFrame:
    """Return the ``bytes`` of each ``block``, skipping documents shorter than one window."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("bytes"))
    last_block = ((F.length("bytes") - window) / WINDOWS_PER_BLOCK).cast("int")
    blocks = texts.where(F.length("bytes") >= window).withColumn(
        "block", F.explode(F.sequence(F.lit(0), last_block))
    )
    block_bytes = F.substring(
        "bytes", F.col("block") * WINDOWS_PER_BLOCK + 1, WINDOWS_PER_BLOCK + window - 1
    )
    return blocks.select("doc_id", "block", block_bytes.alias("bytes"))


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def find_segments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the start, window count and anchor hash of each segment. Texts must have at least ``window`` bytes.

    An anchor is about a third of a window long and starts at the window's minimizer: the position
    where the hash of the following bytes is smallest.
    """
    word_size = 8 if window >= 8 else 1
    anchor_words = max(1, window // 3 // word_size)
    words = (
        sliding_window_view(data, word_size)
        .view(f"<u{word_size}")[:, 0]
        .astype(np.uint64)
    )
    # The low 32 bits of a key hold its position, so hash ties resolve to the leftmost position.
    keys = (words + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFF00000000 | np.arange(
        len(words), dtype=np.uint64
    )
    minimizers = _sliding_minima(keys, window - anchor_words * word_size + 1)[
        : len(data) - window + 1
    ].astype(np.uint32)
    boundary_sentinel = np.iinfo(np.uint32).max
    minimizers[
        concat_ranges(offsets[1:-1] - window + 1, np.full(len(offsets) - 2, window - 1))
    ] = boundary_sentinel
    runs = run_offsets(minimizers)
    valid_runs = np.flatnonzero(minimizers[runs[:-1]] != boundary_sentinel)
    starts = runs[valid_runs]
    anchors = np.zeros(len(valid_runs), np.uint64)
    for i in range(anchor_words):
        anchors = splitmix64(anchors + words[minimizers[starts] + i * word_size])
    return starts, runs[valid_runs + 1] - starts, anchors.view(np.int64)


def _find_shared_segments(blocks: DataFrame, window: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once in the corpus.

    An anchor that repeats within a batch is already known to be shared. Only one representative
    segment per batch is shuffled by anchor, so no task receives all rows of a frequent anchor.
    """

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "bytes", _SCAN_BYTES):
            data, offsets = get_byte_buffers(batch["bytes"])
            doc_ids, block_ids = columns_to_numpy(batch, "doc_id", "block")
            starts, window_counts, anchors = find_segments(data, offsets, window)
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            _, representatives, counts = np.unique(
                anchors, return_index=True, return_counts=True
            )
            partial_counts = np.zeros(len(starts), np.int32)
            partial_counts[representatives] = counts
            yield {
                "anchor": anchors,
                "doc_id": doc_ids[row_indices],
                "start": block_ids[row_indices] * WINDOWS_PER_BLOCK
                + starts
                - offsets[row_indices],
                "windows": window_counts,
                "stands_for": partial_counts,
            }

    schema = "anchor long, doc_id long, start int, windows int, stands_for int"
    is_representative = F.col("stands_for") > 0
    anchor_spec = Window.partitionBy(
        "anchor", F.when(~is_representative, F.hash("doc_id", "start"))
    )
    segments = map_partitions(blocks, emit_segments, schema).withColumn(
        "uses", F.sum("stands_for").over(anchor_spec)
    )
    return segments.where(~is_representative | (F.col("uses") > 1)).drop(
        "stands_for", "uses"
    )


def _extract_bucketed_segments(
    blocks: DataFrame,
    segments: DataFrame,
    window: int,
    max_bucket_size: int,
    materialise: Materialiser,
) -> DataFrame:
    """Extract each segment's ``bytes`` and assign it a ``bucket`` of at most about ``max_bucket_size`` segments.

    Segments of a skewed anchor are bucketed by their bytes and a salt, and flagged in the ``dealt`` column.
    """
    salt_counts = segments.groupBy("anchor").agg(
        F.ceil(F.count("*") / max_bucket_size).alias("salts")
    )
    skewed_anchors = materialise(salt_counts.where(F.col("salts") > 1))
    candidates = segments.join(prepare_for_skew_join(skewed_anchors), "anchor", "left")
    candidates = candidates.withColumn(
        "block", (F.col("start") / WINDOWS_PER_BLOCK).cast("int")
    )
    segment_bytes = F.substring(
        "bytes", F.col("start") % WINDOWS_PER_BLOCK + 1, F.col("windows") + window - 1
    )
    extracted = blocks.join(candidates.hint("merge"), ["doc_id", "block"]).withColumn(
        "bytes", segment_bytes
    )
    is_salted = F.col("salts").isNotNull()
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.col("salts"))
    bucket = F.when(is_salted, F.xxhash64("bytes", salt)).otherwise(F.col("anchor"))
    return extracted.select(
        bucket.alias("bucket"), "doc_id", "start", "bytes", is_salted.alias("dealt")
    )


def _flag_repeated_windows(segments: pa.RecordBatch, window: int) -> np.ndarray:
    """Flag each byte of the sorted segments that starts a window already seen earlier in its bucket."""
    data, offsets = get_byte_buffers(segments["bytes"])
    window_counts = np.diff(offsets) - window + 1
    bucket_sizes = np.add.reduceat(
        window_counts, run_offsets(segments["bucket"].to_numpy())[:-1]
    )
    suffixes, runs = sort_suffixes(
        data, concat_ranges(offsets[:-1], window_counts), bucket_sizes, window
    )
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes] = True
    is_repeated[np.minimum.reduceat(suffixes, runs[:-1])] = False
    return is_repeated


def _sort_buckets(segments: DataFrame, window: int) -> DataFrame:
    """Return the repeated byte ranges (``start``, ``end``), plus the ``bytes`` of first occurrences in salted buckets.

    A task sorts one batch at a time. When a bucket continues into the next batch, only segments that
    contain a first occurrence are carried over, so any number of duplicates fits in memory.
    """

    def sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        carryover = []
        for batch in split_batches(batches, "bytes"):
            rows = pa.concat_batches([*carryover, batch])
            is_repeated = _flag_repeated_windows(rows, window)
            data, offsets = get_byte_buffers(rows["bytes"])
            buckets, doc_ids, base_offsets, is_salted = columns_to_numpy(
                rows, "bucket", "doc_id", "start", "dealt"
            )
            base_offsets = base_offsets - offsets[:-1]
            window_counts = np.diff(offsets) - window + 1
            has_first_occurrence = (
                np.add.reduceat(is_repeated, offsets[:-1], dtype=np.int64)
                < window_counts
            )
            carryover = [rows.filter(has_first_occurrence & (buckets == buckets[-1]))]

            new_rows = np.arange(len(rows) - len(batch), len(rows))
            row_indices = parent_indices(np.diff(offsets))
            runs = run_offsets(2 * row_indices + is_repeated)
            repeated_runs = np.flatnonzero(
                is_repeated[runs[:-1]] & (row_indices[runs[:-1]] >= new_rows[0])
            )
            run_rows = row_indices[runs[repeated_runs]]
            starts = base_offsets[run_rows] + runs[repeated_runs]
            ends = base_offsets[run_rows] + runs[repeated_runs + 1] + window - 1
            yield {
                "doc_id": doc_ids[run_rows],
                "start": starts,
                "end": ends,
                "bytes": pa.nulls(len(run_rows)),
            }

            new_rows = new_rows[is_salted[new_rows]]
            survivors = concat_ranges(offsets[new_rows], window_counts[new_rows])
            survivors = survivors[~is_repeated[survivors]]
            for chunk_start in range(0, len(survivors), _SURVIVOR_BATCH_SIZE):
                chunk = survivors[chunk_start : chunk_start + _SURVIVOR_BATCH_SIZE]
                window_bytes = sliding_window_view(data, window)[chunk].ravel()
                starts = base_offsets[row_indices[chunk]] + chunk
                yield {
                    "doc_id": doc_ids[row_indices[chunk]],
                    "start": starts,
                    "end": starts + window,
                    "bytes": to_binary_array(
                        window_bytes, window * np.arange(len(chunk) + 1)
                    ),
                }

    sorted_segments = segments.repartition("bucket").sortWithinPartitions(
        "bucket", "doc_id", "start"
    )
    return map_partitions(
        sorted_segments, sort_batches, "doc_id long, start int, end int, bytes binary"
    )


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent byte ranges per document. Assumes no range is nested inside another."""
    doc_spec = Window.partitionBy("doc_id").orderBy("start")
    span_start = F.when(
        F.col("start") > F.lag("end", 1, -1).over(doc_spec), F.col("start")
    )
    span_end = F.when(
        F.coalesce(F.lead("start").over(doc_spec) > F.col("end"), F.lit(True)),
        F.col("end"),
    )
    boundaries = ranges.select(
        "doc_id", span_start.alias("start"), span_end.alias("end")
    )
    agg_exprs = [
        F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end")
    ]
    return (
        boundaries.groupBy("doc_id")
        .agg(*agg_exprs)
        .select("doc_id", F.arrays_zip("start", "end").alias("spans"))
    )


def _find_repeated_spans(
    docs: DataFrame, window: int, max_bucket_size: int
) -> DataFrame:
    blocks = _split_into_blocks(docs, window)
    is_repeated = F.col("bytes").isNull()
    with storing(docs.sparkSession) as materialise:
        segments = materialise(_find_shared_segments(blocks, window))
        first_pass = materialise(
            _sort_buckets(
                _extract_bucketed_segments(
                    blocks, segments, window, max_bucket_size, materialise
                ),
                window,
            )
        )
        survivors = first_pass.where(~is_repeated).withColumns(
            {"bucket": F.xxhash64("bytes"), "dealt": F.lit(False)}
        )
        return store(
            _merge_spans(
                first_pass.where(is_repeated).unionByName(
                    _sort_buckets(survivors, window)
                )
            )
        )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside ``spans``, which must be in ascending order.

    Spark cannot join an array of binaries, so the gaps are cast to strings. The cast neither validates nor alters them.
    """
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(text)))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def _expand_to_char_boundaries(text: Column, spans: Column) -> Column:
    """Expand each span to UTF-8 character boundaries so that it never splits a character."""

    def skip_continuation_bytes(position: Column, step: int) -> Column:
        boundary = position + 3 * step
        for distance in (2, 1, 0):
            byte = F.substring(text, position + distance * step + 1, 1)
            boundary = F.when(byte.between(b"\x80", b"\xbf"), boundary).otherwise(
                position + distance * step
            )
        return boundary

    def expand_span(span: Column) -> Column:
        return F.struct(
            skip_continuation_bytes(span["start"], -1).alias("start"),
            skip_continuation_bytes(span["end"], 1).alias("end"),
        )

    return F.transform(spans, expand_span)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row instead of once per span."""
    return F.transform(F.array(value), func)[0]


def remove_repeated_spans(
    docs: DataFrame, window: int = 100, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Remove from each text every byte covered by a ``window`` of UTF-8 bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Windows
    may overlap, never span documents, and are matched against the original input. ``max_bucket_size``
    affects the execution plan but not the result.

    Returns one row per document with its ``doc_id``, ``n_bytes``, the removed byte ``spans`` (``start``
    inclusive, ``end`` exclusive) and the remaining bytes in ``kept``. A text shorter than one window is
    unchanged, and a null text is treated as empty. See `deduplicate_documents` for how null ids,
    duplicate ids and other columns are handled.
    """
    docs = deduplicate_documents(docs)
    docs_with_spans = docs.join(
        _find_repeated_spans(docs, window, max_bucket_size), "doc_id", "left"
    )
    spans = F.coalesce("spans", F.array())
    remaining_bytes = _evaluate_once(
        F.col("text").cast("binary"),
        lambda text_bytes: _remove_spans(text_bytes, spans),
    )
    n_bytes = F.octet_length("text").cast("long")
    return docs_with_spans.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        remaining_bytes.alias("kept"),
    )


def deduplicate_substrings(
    docs: DataFrame, window: int = 100, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return one row per document with all its columns and ``text`` deduplicated as in `remove_repeated_spans`.

    A partially covered character is removed entirely, so the text remains valid UTF-8. A fully
    duplicated text becomes empty, and a null text stays null.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    repeated_spans = _find_repeated_spans(
        docs.select(F.col("doc_id").cast("long"), "text"), window, max_bucket_size
    )
    docs_with_spans = docs.select("doc_id", F.struct("*").alias("row")).join(
        repeated_spans, "doc_id", "left"
    )
    text, spans = F.col("row.text"), F.col("spans")
    remaining_bytes = _evaluate_once(
        text.cast("binary"),
        lambda text_bytes: _remove_spans(
            text_bytes, _expand_to_char_boundaries(text_bytes, spans)
        ),
    )
    deduplicated_text = F.when(spans.isNull(), text).otherwise(
        remaining_bytes.cast("string")
    )
    return docs_with_spans.select(
        F.col("row").withField("text", deduplicated_text).alias("row")
    ).select("row.*")
