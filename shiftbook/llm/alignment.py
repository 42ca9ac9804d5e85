"""Token alignment between two tokenizers, for cross-vocabulary distillation.

A text is split into *groups* at the byte offsets where both tokenizers have a token boundary. The
last token from each side of a group ends at the same offset, and these two tokens form a *link*.

Rows are shuffled by full text, so each distinct text is tokenized and aligned once and its links are
weighted by its row count. When two tokens end at the same offset, one is a suffix of the other, so the
size of the pair table is bounded by the vocabularies alone. Only that table is collected and broadcast.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shiftbook.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    lengths_to_offsets,
    to_list_array,
    parent_indices,
)
from shiftbook.llm.corpus import text_fingerprint
from shiftbook.llm.encoding import (
    TOKEN_DTYPE,
    EncodedBatch,
    JsonTokenizer,
    flatten_token_ids,
)
from shiftbook.llm.tasks import (
    Columns,
    map_partitions,
    columns_to_numpy,
    sanitize_utf8,
    split_batches,
    store,
    storing,
)

# Byte-level vocabularies map these bytes to themselves and all others to code points from U+0100 upward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Texts that account for more than this fraction of all rows are salted to avoid skew in the final join.
_HOT_KEY_FRACTION = 1 / 4096


class AlignmentTokenizer(Protocol):
    """A tokenizer that encodes each text with a leading space and exposes the bytes of each token ID."""

    token_bytes: list[bytes]

    def encode(self, texts: pa.Array) -> EncodedBatch: ...


def _prepend_space(texts: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(texts, 0, 0, " ")


class ByteLevelTokenizer:
    """An `AlignmentTokenizer` backed by a byte-level ``tokenizers`` JSON file."""

    def __init__(self, path: str | Path):
        self._tokenizer = JsonTokenizer(path)
        unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(unprintable_bytes)
        }
        vocab = json.loads(Path(path).read_text(encoding="utf-8"))["model"]["vocab"]
        self.token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            self.token_bytes[token_id] = bytes(char_to_byte[char] for char in token)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode each text to token IDs after prepending a space."""
        return self._tokenizer.encode(_prepend_space(texts))


class SentencePieceTokenizer:
    """An `AlignmentTokenizer` backed by a ``sentencepiece`` model, which adds the leading space itself."""

    def __init__(self, path: str | Path):
        self._model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        pieces = map(self._model.id_to_piece, range(len(self._model)))
        self.token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(token_id)
                else piece.replace("\u2581", " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode each text to token IDs. Single-threaded because Spark already runs one task per core."""
        return flatten_token_ids(self._model.encode(texts.to_pylist(), num_threads=1))


@dataclass(frozen=True)
class TokenizedBatch:
    """One tokenizer's output for a batch of texts.

    Attributes:
        ids: flattened token IDs of all texts.
        edges: offsets of the texts in ``ids``.
        group_edges: offsets of the groups in ``ids``.
    """

    ids: np.ndarray
    edges: np.ndarray
    group_edges: np.ndarray

    @property
    def last_ids(self) -> np.ndarray:
        """The ID of the last token in each group."""
        return self.ids[self.group_edges[1:] - 1]


@dataclass(frozen=True)
class Alignment:
    """Both tokenizations of a batch of texts. ``edges`` holds each text's offsets into the groups."""

    a: TokenizedBatch
    b: TokenizedBatch
    edges: np.ndarray


class Aligner:
    """Aligns two tokenizers. ``pairs`` has one row per pair of token IDs that can end at the same offset."""

    def __init__(self, a: AlignmentTokenizer, b: AlignmentTokenizer):
        self._spellers = a, b
        self._spellings = [
            pa.array(tokenizer.token_bytes, pa.large_binary()) for tokenizer in (a, b)
        ]
        self.pairs = np.unique(
            np.vstack([self._suffix_pairs(a, b), self._suffix_pairs(b, a)[:, ::-1]]),
            axis=0,
        )

    @staticmethod
    def _suffix_pairs(
        tokenizer: AlignmentTokenizer, suffix_tokenizer: AlignmentTokenizer
    ) -> np.ndarray:
        ids_by_bytes = defaultdict(list)
        for token_id, token_bytes in enumerate(suffix_tokenizer.token_bytes):
            ids_by_bytes[token_bytes].append(token_id)
        pairs = [
            (token_id, suffix_id)
            for token_id, token_bytes in enumerate(tokenizer.token_bytes)
            for start in range(len(token_bytes))
            for suffix_id in ids_by_bytes.get(token_bytes[start:], ())
        ]
        return np.array(pairs, TOKEN_DTYPE).reshape(-1, 2)

    @cached_property
    def _pair_numbers(self) -> pd.Index:
        return pd.Index(self.pairs.view(np.uint64).ravel())

    def align(self, texts: pa.Array) -> Alignment:
        """Tokenize and group texts. Texts that are empty or fail to round-trip on either side get no tokens."""
        encoded = [tokenizer.encode(texts) for tokenizer in self._spellers]
        expected_bytes = _prepend_space(texts).cast(pa.large_binary())
        is_valid, token_sizes = pc.binary_length(texts).to_numpy() > 0, []
        for (ids, offsets), vocab_bytes in zip(encoded, self._spellings):
            data, token_offsets = get_byte_buffers(vocab_bytes.take(ids))
            is_valid &= np.asarray(
                pc.equal(to_binary_array(data, token_offsets[offsets]), expected_bytes)
            )
            token_sizes.append(np.diff(token_offsets))

        token_masks = [np.repeat(is_valid, np.diff(offsets)) for _, offsets in encoded]
        byte_offsets = [
            lengths_to_offsets(sizes[mask])
            for sizes, mask in zip(token_sizes, token_masks)
        ]
        boundary_counts = np.zeros(byte_offsets[0][-1] + 1, np.uint8)
        for boundaries in byte_offsets:
            boundary_counts[boundaries] += 1
        a, b = (
            TokenizedBatch(
                ids[mask],
                lengths_to_offsets(np.diff(offsets) * is_valid),
                np.flatnonzero(boundary_counts[boundaries] == 2),
            )
            for (ids, offsets), mask, boundaries in zip(
                encoded, token_masks, byte_offsets
            )
        )
        return Alignment(a, b, np.searchsorted(a.group_edges, a.edges))

    def links(self, aligned: Alignment) -> np.ndarray:
        """Return the row index in ``pairs`` of each group's link."""
        linked_ids = np.column_stack([aligned.a.last_ids, aligned.b.last_ids])
        return self._pair_numbers.get_indexer(
            linked_ids.view(np.uint64).ravel()
        ).astype(TOKEN_DTYPE)


class GroupOutputColumn(NamedTuple):
    """Output column for each text's groups: its ``name``, Spark SQL type (``kind``) and ``render`` function."""

    name: str
    kind: str
    render: Callable[[Alignment], pa.Array]


def _groups_to_lists(aligned: Alignment) -> pa.Array:
    sides = [
        to_list_array(side.ids.astype(np.int32), side.group_edges)
        for side in (aligned.a, aligned.b)
    ]
    return to_list_array(pa.StructArray.from_arrays(sides, ["a", "b"]), aligned.edges)


def _groups_to_digests(aligned: Alignment) -> pa.Array:
    a, b = aligned.a, aligned.b
    ids = np.empty(len(a.ids) + len(b.ids), TOKEN_DTYPE)
    ids[
        np.arange(len(a.ids)) + np.repeat(b.group_edges[:-1], np.diff(a.group_edges))
    ] = a.ids
    ids[
        np.arange(len(b.ids)) + np.repeat(a.group_edges[1:], np.diff(b.group_edges))
    ] = b.ids
    id_strings = pc.binary_join_element_wise(
        pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string()), "", ","
    )
    serialized, offsets = get_byte_buffers(id_strings.take(ids))
    serialized = serialized.copy()
    serialized[offsets[a.group_edges[1:] + b.group_edges[:-1]] - 1] = ord("|")
    serialized[offsets[a.group_edges[1:] + b.group_edges[1:]] - 1] = ord(";")
    text_spans = pairwise(offsets[a.edges + b.edges].tolist())
    digests = [
        sha256(serialized[start : end - 1]).hexdigest() if start < end else ""
        for start, end in text_spans
    ]
    return pa.array(digests, pa.string())


# Full group contents, with the token IDs from both tokenizers.
GROUPS_OUTPUT = GroupOutputColumn(
    "groups", "array<struct<a:array<int>,b:array<int>>>", _groups_to_lists
)

# SHA-256 of the groups serialized as ``a1,a2|b1;a3|b2,b3``, or an empty string if there are no groups.
GROUP_DIGEST_OUTPUT = GroupOutputColumn("groups_sha256", "string", _groups_to_digests)


@dataclass(frozen=True)
class AlignedCorpus:
    """The result of `align_corpus`.

    Attributes:
        documents: one row per input row, with ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and ``n_links``;
            ``n_best``, the number of links whose pair is the most frequent for its B token, including ties;
            ``count_sum``, the sum of the corpus-wide pair counts over its links; and the `GroupOutputColumn`.
        pairs: ``a_id``, ``b_id``, ``links`` and ``is_best`` for each pair with at least one link.
    """

    documents: DataFrame
    pairs: DataFrame


def _decode_links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = get_byte_buffers(batch["links"])
    return data.view(TOKEN_DTYPE), byte_offsets // TOKEN_DTYPE.itemsize


def _count_links(aligned: DataFrame, pair_count: int) -> np.ndarray:
    """Count the links for each token pair, weighting each text by its ``copies``."""

    def count_partition_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(pair_count, np.int64)
        for batch in split_batches(batches, "links"):
            links, offsets = _decode_links(batch)
            np.add.at(
                counts,
                links,
                batch["copies"].to_numpy()[parent_indices(np.diff(offsets))],
            )
        yield {"pair": np.flatnonzero(counts), "links": counts[counts > 0]}

    partial_counts = map_partitions(
        aligned.select("links", "copies"), count_partition_links, "pair int, links long"
    )
    pair_indices, link_counts = columns_to_numpy(
        partial_counts.groupBy("pair").agg(F.sum("links").alias("links")).toArrow(),
        "pair",
        "links",
    )
    counts = np.zeros(pair_count, np.int64)
    counts[pair_indices] = link_counts
    return counts


def _score_links(
    aligned: DataFrame, counts: np.ndarray, is_best: np.ndarray
) -> DataFrame:
    """Replace the ``links`` column with the per-text metrics ``n_best`` and ``count_sum``."""
    broadcast_stats = aligned.sparkSession.sparkContext.broadcast(
        {"n_best": is_best, "count_sum": counts}
    )
    passthrough_df = aligned.drop("links")
    passthrough_cols = passthrough_df.columns

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "links"):
            links, offsets = _decode_links(batch)
            sums = {
                name: np.diff(lengths_to_offsets(values[links])[offsets])
                for name, values in broadcast_stats.value.items()
            }
            yield {name: batch[name] for name in passthrough_cols} | sums

    return map_partitions(
        aligned,
        score_partition,
        f"{passthrough_df.schema.toDDL()}, n_best long, count_sum long",
    )


def _join_metrics_to_rows(df: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join metrics to rows on ``key``, salting hot keys. Fewer than ``1 / _HOT_KEY_FRACTION`` keys can be hot."""
    rows_per_salt = 1 + int(
        _HOT_KEY_FRACTION * (metrics.agg(F.sum("copies")).first()[0] or 0)
    )
    with_salt_counts = metrics.withColumn(
        "deals", F.ceil(F.col("copies") / rows_per_salt)
    )
    hot_keys = F.broadcast(
        with_salt_counts.where(F.col("deals") > 1).select("key", "deals")
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64("doc_id"), F.col("deals")))
    salted_metrics = with_salt_counts.withColumn(
        "deal", F.explode(F.sequence(F.lit(0), F.col("deals") - 1))
    )
    df = df.join(hot_keys, "key", "left").select("doc_id", "key", salt.alias("deal"))
    return df.join(salted_metrics, ["key", "deal"])


def align_corpus(
    docs: DataFrame, aligner: Aligner, output_col: GroupOutputColumn = GROUPS_OUTPUT
) -> AlignedCorpus:
    """Align the two tokenizations of each row's ``text`` and count links across the corpus.

    No special tokens are added, and special token strings are treated as plain text. A text that is null,
    empty, or does not round-trip (with a leading space) through both tokenizers gets no tokens and zero
    counts. Long texts are not truncated. Every row is counted and returned, even if its ``doc_id`` is null
    or duplicated. Other columns are ignored, and empty input produces no rows.
    """
    spark = docs.sparkSession
    broadcast_aligner = docs.sparkSession.sparkContext.broadcast(aligner)
    sanitized_docs = docs.select("doc_id", sanitize_utf8("text").alias("text"))
    key = text_fingerprint().alias("key")

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "text"):
            alignment = broadcast_aligner.value.align(batch["text"])
            yield {
                "key": batch["key"],
                "copies": batch["copies"],
                "n_a": np.diff(alignment.a.edges),
                "n_b": np.diff(alignment.b.edges),
                "n_groups": np.diff(alignment.edges),
                "links": to_binary_array(
                    broadcast_aligner.value.links(alignment), alignment.edges
                ),
                output_col.name: output_col.render(alignment),
            }

    distinct_texts = (
        sanitized_docs.groupBy("text")
        .agg(F.count("*").alias("copies"))
        .select(key, "copies", "text")
    )
    schema = f"key binary, copies long, n_a long, n_b long, n_groups long, links binary, {output_col.name} {output_col.kind}"
    with storing(spark) as materialize:
        aligned = materialize(map_partitions(distinct_texts, align_partition, schema))
        counts, (a_ids, b_ids) = _count_links(
            aligned, len(aligner.pairs)
        ), aligner.pairs.T.astype(np.int32)
        is_best = counts == pd.Series(counts).groupby(b_ids).transform("max").to_numpy()
        metrics = store(_score_links(aligned, counts, is_best))

    documents = _join_metrics_to_rows(
        sanitized_docs.select("doc_id", key), metrics
    ).withColumn("n_links", F.col("n_groups"))
    pairs = pa.table(
        {"a_id": a_ids, "b_id": b_ids, "links": counts, "is_best": is_best}
    ).filter(counts > 0)
    return AlignedCorpus(
        documents.select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            output_col.name,
        ),
        spark.createDataFrame(pairs),
    )
