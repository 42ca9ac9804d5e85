"""Word-level deduplication: remove passages that occur in an earlier document, using a difference cover.

A difference cover modulo a period is a set of residues whose pairwise differences yield every residue
(Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array Construction and Checking", 2003). For any
two matching windows, some shift smaller than the period therefore puts both start positions on the cover.

1. Only *anchors* are hashed: the n-grams of ``window - period + 1`` words that start on the cover.
   Two equal windows contain an equal anchor at the same offset.
2. A unique anchor cannot be part of a match. The others are joined with their context (``flanks``),
   the ``period - 1`` words on either side.
3. The occurrences of an anchor are grouped and extended word by word in both directions. Partition
   refinement splits them into equivalence classes, which avoids pairwise comparison.
4. A skewed anchor, too frequent for one task, is salted. Windows that occur first in their salted
   group go through a second pass, keyed by all their words.

Context words are compared exactly, so a false match requires a 64-bit hash collision between two
anchors with identical context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.llm.arrays import (
    get_byte_buffers,
    lengths_to_offsets,
    hash_lists,
    to_list_array,
    splitmix64,
    parent_indices,
    concat_ranges,
)
from shiftbook.llm.corpus import deduplicate_documents
from shiftbook.llm.tasks import (
    Columns,
    map_partitions,
    columns_to_numpy,
    sanitize_utf8,
    split_batches,
    store,
    storing,
)
from shiftbook.operators.joins import prepare_for_skew_join

# An anchor with more occurrences than this is salted across several tasks.
SKEW_THRESHOLD = 1024


def difference_cover(period: int) -> list[int]:
    """Build a small difference cover modulo ``period`` by greedily adding the residue with the most new differences."""

    def count_differences(residues: list[int]) -> int:
        return len({(a - b) % period for a in residues for b in residues})

    cover = [0]
    while count_differences(cover) < period:
        cover.append(
            max(range(period), key=lambda residue: count_differences([*cover, residue]))
        )
    return sorted(cover)


@dataclass(frozen=True)
class AnchorScheme:
    """Anchor positions and lengths for finding matches of ``window`` words."""

    window: int

    @property
    def period(self) -> int:
        """The cover period, half a window. A longer one needs fewer anchors but makes them too short to be selective."""
        return (self.window + 1) // 2

    @property
    def reach(self) -> int:
        """The number of words needed to extend an anchor to a full window."""
        return self.period - 1

    @property
    def length(self) -> int:
        """The number of words in an anchor."""
        return self.window - self.reach

    @cached_property
    def _on_cover(self) -> np.ndarray:
        return np.isin(np.arange(self.period), difference_cover(self.period))

    def anchors(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, word position and hash of each anchor, skipping texts shorter than one window."""
        word_counts = np.diff(offsets)
        ngram_counts = np.where(
            word_counts >= self.window, word_counts - self.length + 1, 0
        )
        positions = concat_ranges(0, ngram_counts)
        on_cover = self._on_cover[positions % self.period]
        row_indices = parent_indices(ngram_counts)[on_cover]
        positions = positions[on_cover]
        return (
            row_indices,
            positions,
            self.hashes(words, offsets[row_indices] + positions),
        )

    def hashes(self, words: pa.Array, starts: np.ndarray) -> np.ndarray:
        """Hash the anchors that begin at the word indices in ``starts``."""
        hashes = np.zeros(len(starts), np.uint64)
        word_hashes = hash_lists(*get_byte_buffers(words))
        for step in range(self.length):
            hashes = splitmix64(hashes) + word_hashes[starts + step]
        return hashes.view(np.int64)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return the flattened words and each text's offsets into them."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        tokens.flatten().filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(to_list_array(words, offsets), pa.scalar(" ", words.type))


def _find_shared_anchors(docs: DataFrame, scheme: AnchorScheme) -> DataFrame:
    """Return the ``anchor``, ``doc_id`` and position (``place``) of each anchor that occurs more than once.

    An anchor that repeats within a batch is already known to be shared. Only one representative
    occurrence per batch is shuffled by anchor, so no task receives all rows of a frequent anchor.
    """

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "text"):
            row_indices, positions, hashes = scheme.anchors(*_split(batch["text"]))
            _, representatives, counts = np.unique(
                hashes, return_index=True, return_counts=True
            )
            partial_counts = np.zeros(len(hashes), np.int32)
            partial_counts[representatives] = counts
            yield {
                "anchor": hashes,
                "doc_id": batch["doc_id"].take(row_indices),
                "place": positions,
                "stands_for": partial_counts,
            }

    is_representative = F.col("stands_for") > 0
    anchor_spec = Window.partitionBy(
        "anchor", F.when(~is_representative, F.hash("doc_id", "place"))
    )
    return (
        map_partitions(
            docs, emit_anchors, "anchor long, doc_id long, place int, stands_for int"
        )
        .withColumn("uses", F.sum("stands_for").over(anchor_spec))
        .where(~is_representative | (F.col("uses") > 1))
        .select("anchor", "doc_id", "place")
    )


def _group_anchors_by_document(shared_anchors: DataFrame, crowd: int) -> DataFrame:
    """Collect each document's anchors in ``wanted``. Those occurring over ``crowd`` times get a nonzero salt (``deal``)."""
    salt_counts = (
        shared_anchors.groupBy("anchor")
        .agg(F.ceil(F.count("*") / crowd).alias("deals"))
        .where(F.col("deals") > 1)
    )
    salt = F.coalesce(
        F.pmod(F.xxhash64("doc_id", "place"), F.col("deals")) + 1, F.lit(0)
    ).cast("int")
    anchor_list = F.collect_list(F.struct(salt.alias("deal"), "place")).alias("wanted")
    return (
        shared_anchors.join(prepare_for_skew_join(salt_counts), "anchor", "left")
        .groupBy("doc_id")
        .agg(anchor_list)
    )


def _add_anchor_context(docs: DataFrame, scheme: AnchorScheme) -> DataFrame:
    """Return each anchor in ``wanted`` with its space-separated context words in ``flanks``.

    Context beyond either end of a text is padded with empty words.
    """
    context_offsets = np.r_[-scheme.reach : 0, scheme.length : scheme.window]

    def extract_context(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "text"):
            words, offsets = _split(batch["text"])
            salts, positions = batch["wanted"].flatten().flatten()
            row_indices = parent_indices(batch["wanted"].value_lengths().to_numpy())
            doc_starts = offsets[row_indices, None]
            doc_ends = offsets[row_indices + 1, None]
            indices = doc_starts + positions.to_numpy()[:, None] + context_offsets
            context_words = words.take(
                pa.array(
                    indices.ravel(),
                    mask=((indices < doc_starts) | (indices >= doc_ends)).ravel(),
                )
            ).fill_null("")
            yield {
                "anchor": scheme.hashes(
                    words, offsets[row_indices] + positions.to_numpy()
                ),
                "deal": salts,
                "doc_id": batch["doc_id"].take(row_indices),
                "place": positions,
                "flanks": _join_words(
                    context_words, np.arange(len(indices) + 1) * len(context_offsets)
                ),
            }

    schema = "anchor long, deal int, doc_id long, place int, flanks string"
    return map_partitions(docs, extract_context, schema)


def _refine_classes(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Split equivalence classes by ``values``, numbering the new classes in order of first occurrence."""
    return pd.factorize(classes.astype(np.int64) << 32 | values)[0]


def extend_anchors(rows: pa.RecordBatch, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over the windows around each anchor: those that occur in an earlier document, and those that do not.

    ``rows`` must be sorted by ``anchor``, ``deal`` and ``doc_id``. Column ``i`` of each mask is the window
    that starts ``i`` words before the anchor. A window that extends outside its text is false in both.
    """
    anchors, salts, doc_ids = columns_to_numpy(rows, "anchor", "deal", "doc_id")
    words = pc.split_pattern(rows["flanks"], " ").flatten()
    codes = pc.dictionary_encode(words).indices.to_numpy().reshape(len(rows), -1)
    is_word = (pc.binary_length(words).to_numpy() > 0).reshape(len(rows), -1)
    left_classes = [_refine_classes(pd.factorize(anchors)[0], salts)]
    right_classes = left_classes.copy()
    for step in range(reach):
        left_classes.append(
            _refine_classes(left_classes[-1], codes[:, reach - 1 - step])
        )
        right_classes.append(_refine_classes(right_classes[-1], codes[:, reach + step]))

    is_repeated, in_bounds = np.empty((2, len(rows), reach + 1), bool)
    for n_left in range(reach + 1):
        window_classes = _refine_classes(
            left_classes[n_left], right_classes[reach - n_left]
        )
        first_rows = np.flatnonzero(
            np.diff(np.maximum.accumulate(window_classes), prepend=-1)
        )
        is_repeated[:, n_left] = doc_ids > doc_ids[first_rows][window_classes]
        in_bounds[:, n_left] = is_word[:, reach - n_left : 2 * reach - n_left].all(
            axis=1
        )
    return is_repeated & in_bounds, ~is_repeated & in_bounds


def _find_matches(occurrences: DataFrame, scheme: AnchorScheme) -> DataFrame:
    """Return each occurrence's duplicate word range (``start``, ``end``) and, if salted, its unresolved windows (``untold``).

    A task processes one batch at a time. When an anchor continues into the next batch, only the
    occurrences from the first document to contain each window are carried over.
    """

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        carryover = []
        for batch in split_batches(batches, "flanks"):
            rows = pa.concat_batches([*carryover, batch])
            is_repeated, is_first = extend_anchors(rows, scheme.reach)
            anchors, salts = columns_to_numpy(rows, "anchor", "deal")
            carryover = [
                rows.filter(
                    is_first.any(axis=1)
                    & (anchors == anchors[-1])
                    & (salts == salts[-1])
                )
            ]

            is_repeated = is_repeated[-len(batch) :]
            is_unresolved = (is_first & (salts > 0)[:, None])[-len(batch) :]
            positions, is_unmatched, needs_second_pass = (
                batch["place"].to_numpy(),
                ~is_repeated.any(axis=1),
                is_unresolved.any(axis=1),
            )
            yield {
                "doc_id": batch["doc_id"],
                "start": pa.array(
                    positions - scheme.reach + is_repeated[:, ::-1].argmax(axis=1),
                    mask=is_unmatched,
                ),
                "end": pa.array(
                    positions - is_repeated.argmax(axis=1) + scheme.window,
                    mask=is_unmatched,
                ),
                **{
                    name: pc.if_else(needs_second_pass, batch[name], None)
                    for name in ("anchor", "place", "flanks")
                },
                "untold": to_list_array(
                    np.nonzero(is_unresolved)[1],
                    lengths_to_offsets(is_unresolved.sum(axis=1)),
                ),
            }

    sorted_occurrences = occurrences.repartition("anchor", "deal").sortWithinPartitions(
        "anchor", "deal", "doc_id"
    )
    schema = "doc_id long, start int, end int, anchor long, place int, flanks string, untold array<int>"
    return map_partitions(sorted_occurrences, match_batches, schema).where(
        F.coalesce("start", "place").isNotNull()
    )


def _rekey_by_full_window(matches: DataFrame, reach: int) -> DataFrame:
    """Return one occurrence per unresolved window in ``untold``, with ``anchor`` set to a hash of the full window."""
    n_left = F.col("left")
    window_hash = F.xxhash64(
        "anchor", n_left, F.slice(F.split("flanks", " "), reach - n_left + 1, reach)
    )
    unresolved = matches.withColumn("left", F.explode("untold"))
    return unresolved.select(
        window_hash.alias("anchor"), F.lit(0).alias("deal"), "doc_id", "place", "flanks"
    )


def _find_duplicate_ranges(
    docs: DataFrame, scheme: AnchorScheme, crowd: int
) -> DataFrame:
    """Return the duplicate word ranges (``copied``) of each document that has any. Ranges may overlap."""
    with storing(docs.sparkSession) as materialise:
        with storing(docs.sparkSession) as materialise_temp:
            doc_anchors = materialise_temp(
                _group_anchors_by_document(
                    materialise_temp(_find_shared_anchors(docs, scheme)), crowd
                )
            )
            docs_with_anchors = materialise(
                docs.join(doc_anchors.hint("merge"), "doc_id")
            )
        first_pass = materialise(
            _find_matches(_add_anchor_context(docs_with_anchors, scheme), scheme)
        )
        matches = first_pass.unionByName(
            _find_matches(_rekey_by_full_window(first_pass, scheme.reach), scheme)
        )
        duplicate_ranges = F.collect_list(F.struct("start", "end")).alias("copied")
        return store(
            matches.where(F.col("start").isNotNull())
            .groupBy("doc_id")
            .agg(duplicate_ranges)
        )


def _cut_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        words, offsets = _split(batch["text"])
        base_offsets = np.repeat(
            offsets[:-1], batch["copied"].value_lengths().fill_null(0).to_numpy()
        )
        start_counts, end_counts = (
            np.bincount(base_offsets + bound.to_numpy(), minlength=len(words) + 1)
            for bound in batch["copied"].flatten().flatten()
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
        row_indices = parent_indices(np.diff(offsets))
        run_labels = np.where(is_removed, row_indices + 1, 0)
        starts = np.flatnonzero(is_removed & (np.diff(run_labels, prepend=0) != 0))
        ends = np.flatnonzero(is_removed & (np.diff(run_labels, append=0) != 0)) + 1
        base_offsets = offsets[row_indices[starts]]
        spans = pa.StructArray.from_arrays(
            [starts - base_offsets, ends - base_offsets], ["start", "end"]
        )
        yield {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(offsets),
            "spans": to_list_array(spans, np.searchsorted(starts, offsets)),
            "kept": _join_words(
                words.filter(~is_removed), lengths_to_offsets(~is_removed)[offsets]
            ),
        }


def remove_duplicate_passages(
    docs: DataFrame, window: int = 13, crowd: int = SKEW_THRESHOLD
) -> DataFrame:
    """Remove every word covered by a ``window`` of words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against
    the original input, and repeats within a single document are ignored. ``crowd`` is the skew
    threshold above which an anchor is salted; it affects the execution plan but not the result.

    Returns one row per document with its ``doc_id``, ``n_words``, the removed word ``spans`` (``start``
    inclusive, ``end`` exclusive) and the remaining words in ``kept``, joined by single spaces. A null or
    empty text has no words, a text shorter than one window keeps all its words, long texts are never
    truncated, and an empty input returns no rows. See `deduplicate_documents` for how null ids,
    duplicate ids and other columns are handled.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    docs = deduplicate_documents(docs).withColumn("text", sanitize_utf8("text"))
    docs_with_ranges = docs.join(
        _find_duplicate_ranges(docs, AnchorScheme(window), crowd).hint("merge"),
        "doc_id",
        "left",
    )
    schema = (
        "doc_id long, n_words long, spans array<struct<start:int,end:int>>, kept string"
    )
    return map_partitions(docs_with_ranges, _cut_ranges, schema)
