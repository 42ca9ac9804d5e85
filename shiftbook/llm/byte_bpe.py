"""Byte-level BPE encoding and decoding from a merge ranks file.

A regex splits the text into pre-tokens. Those in the vocabulary are looked up directly in a minimal
perfect hash. The rest start as a linked list of bytes, whose adjacent pairs are merged by rank with
a heap in ``O(n log n)`` time. Neither encoding nor decoding needs a shuffle.
"""

import re
import sys
from base64 import b64decode
from collections.abc import Iterator, Mapping
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Replace

from shiftbook.llm.arrays import to_binary_array, get_byte_buffers, lengths_to_offsets
from shiftbook.llm.encoding import (
    TOKEN_DTYPE,
    EncodedBatch,
    WordEncoder,
    flatten_token_ids,
)
from shiftbook.llm.perfect_hash import PerfectHash
from shiftbook.llm.tasks import (
    Columns,
    map_partitions,
    map_text,
    map_values,
    sanitize_utf8,
    split_batches,
)

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
PRE_TOKEN_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)


@cache
def pre_token_pattern() -> re.Pattern:
    """Compile `PRE_TOKEN_PATTERN` with character classes from the ``tokenizers`` library's Unicode tables.

    Python's own tables can be older and those of ``regex`` newer. Either would split text containing
    recently added characters differently from the public tokenizers.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")

    def expand_class(char_class: str) -> str:
        runs = (
            Replace(Regex(f"[^{char_class}]+"), "|").normalize_str(all_chars).split("|")
        )
        return "".join(f"{run[0]}-{run[-1]}" for run in runs if run)

    return re.compile(
        PRE_TOKEN_PATTERN.format(
            L=expand_class(r"\p{L}"), N=expand_class(r"\p{N}"), S=expand_class(r"\s")
        )
    )


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, where each line holds a base64-encoded token and its rank."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {b64decode(token): int(rank) for token, rank in lines}


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a pre-token and return its token ids. Lowest rank merges first, leftmost on ties."""
    size, get_rank = len(piece), ranks.get
    # Each linked list node is indexed by its start offset. A node merged into its predecessor points past the end.
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, left, end = heappop(heap)
        right = next_pos[left]
        if right >= end or next_pos[right] != end:
            continue
        next_pos[left], next_pos[right], prev_pos[end] = end, size + 1, left
        if left and (rank := get_rank(piece[prev_pos[left] : end])) is not None:
            heappush(heap, (rank, prev_pos[left], end))
        if end < size and (rank := get_rank(piece[left : next_pos[end]])) is not None:
            heappush(heap, (rank, left, next_pos[end]))
    return [
        ranks[piece[start:end]] for start, end in enumerate(next_pos) if end <= size
    ]


class ByteBpe(WordEncoder):
    """Byte-level BPE tokenizer in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._ranks = dict(ranks)
        self._pattern = pre_token_pattern()
        self._whole = PerfectHash([token for token in ranks if token])
        self._slot_ranks = np.array(
            [ranks[token] for token in self._whole.keys.to_pylist()]
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )

    def encode_words(self, words: list[str]) -> EncodedBatch:
        """Encode each word's pre-tokens by perfect hash lookup, falling back to BPE merges."""
        pre_tokens = list(map(self._pattern.findall, words))
        pieces = [piece.encode() for piece in chain.from_iterable(pre_tokens)]
        slots = self._whole.find(pa.array(pieces, pa.binary()))
        piece_ranks = zip(
            pieces, np.where(slots < 0, -1, self._slot_ranks[slots]).tolist()
        )
        ids, offsets = flatten_token_ids(
            [
                [rank] if rank >= 0 else merge_bytes(piece, self._ranks)
                for piece, rank in piece_ranks
            ]
        )
        return ids, offsets[lengths_to_offsets(list(map(len, pre_tokens)))]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each binary value of packed token ids to bytes.

        Raises:
            ValueError: if an id is not in the vocabulary.
        """
        data, offsets = get_byte_buffers(ids)
        flat_ids = data.view(TOKEN_DTYPE)
        if (
            flat_ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(flat_ids)).null_count
        ):
            raise ValueError("an id is not in the vocabulary")
        decoded, token_offsets = get_byte_buffers(tokens)
        return to_binary_array(decoded, token_offsets[offsets // TOKEN_DTYPE.itemsize])


def encode_text(text: Column | str, tokenizer: ByteBpe) -> Column:
    """Encode a text column to token ids, without special tokens. Null or empty text yields no ids."""
    broadcast_tokenizer = SparkSession.active().sparkContext.broadcast(tokenizer)

    def encode_bpe(texts: pa.Array) -> pa.Array:
        return to_binary_array(*broadcast_tokenizer.value.encode(texts))

    return map_text(text, encode_bpe, "binary")


def decode_ids(ids: Column | str, tokenizer: ByteBpe) -> Column:
    """Decode token ids to bytes; null yields empty bytes. The result is valid UTF-8 if the ids encode a whole text."""
    broadcast_tokenizer = SparkSession.active().sparkContext.broadcast(tokenizer)

    def decode_bpe(values: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(values)

    return map_values(F.coalesce(ids, F.lit(b"")), decode_bpe, "binary")


def round_trip(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Encode and decode each row's text, returning ``doc_id``, the token ``ids`` and the ``decoded`` bytes.

    Null text is treated as empty. Rows with a null or duplicate id are processed like any other, extra
    columns are ignored, and empty input returns no rows.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "text"):
            ids = to_binary_array(*broadcast_tokenizer.value.encode(batch["text"]))
            yield {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "decoded": broadcast_tokenizer.value.decode(ids),
            }

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    return map_partitions(
        texts, encode_and_decode, "doc_id long, ids binary, decoded binary"
    )
