"""Batch tokenization with a word cache, so that each distinct word is encoded only once.

Token ids are packed into ``binary`` values as little-endian unsigned 32-bit integers. Read them
with ``numpy.frombuffer(ids, TOKEN_DTYPE)``.
"""

import os
from functools import cache, cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from shiftbook.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    lengths_to_offsets,
    hash_lists,
    concat_ranges,
)
from shiftbook.llm.words import character_kinds

TOKEN_DTYPE = np.dtype("<u4")

# The concatenated token ids of several words or texts, and their offsets.
EncodedBatch = tuple[np.ndarray, np.ndarray]

# A worker clears its cache once the cached words and token ids exceed this size.
_MEMO_BYTES = 80 << 20
_MEMO_SLOT_BITS = 23

_WORD_BATCH_SIZE = 256

# Two Unicode noncharacters that delimit words passed to the tokenizer as a single string.
_SEPARATOR = "\ufdd0\ufdd1"

_PROBE_TEXT = "It's  42 words,\n\n \u00e9 \u00a0 or\t\u03a3\u0391\u03a3 'll \u6f22\u5b57 a.b, c... \r\nEnd "


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def flatten_token_ids(id_lists: list[list[int]]) -> EncodedBatch:
    """Flatten lists of token ids into a single array with offsets."""
    return np.fromiter(chain.from_iterable(id_lists), TOKEN_DTYPE), lengths_to_offsets(
        list(map(len, id_lists))
    )


@cache
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a whitespace or invisible character in UTF-8."""
    table = np.zeros((256, 256), bool)
    for code_point in np.flatnonzero(character_kinds(r"[\s\p{Z}\p{Cc}\p{Cf}]")):
        *prefix, last_byte = chr(code_point).encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Split where a space or newline starts a whitespace run, and between an ASCII letter and a comma or period."""
    is_boundary = np.zeros(len(data) + 1, bool)
    tail = data[2:]
    spaces = np.flatnonzero((tail == ord(" ")) | (tail == ord("\n"))) + 2
    is_boundary[spaces] = ~_build_whitespace_suffix_table()[
        data[spaces - 2], data[spaces - 1]
    ]
    punctuation = np.flatnonzero((tail == ord(",")) | (tail == ord("."))) + 2
    prev_lower = data[punctuation - 1] | 0x20
    is_boundary[punctuation] = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _ListBuffer:
    """Growable buffer of variable-length lists, stored as flat values and offsets. List 0 is empty."""

    def __init__(self, kind: np.dtype):
        self.values = np.zeros(1, kind)
        self.edges = np.zeros(2, np.int64)
        self.count = 1

    @property
    def used_bytes(self) -> int:
        return (
            self.edges[self.count] * self.values.itemsize
            + self.count * self.edges.itemsize
        )

    def append(self, values: np.ndarray, offsets: np.ndarray) -> None:
        end = self.edges[self.count]
        self.values = self._written(self.values, end, values)
        self.edges = self._written(self.edges, self.count, offsets + end)
        self.count += len(offsets) - 1

    def take(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self.edges[indices]
        lengths = self.edges[indices + 1] - starts
        return self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)

    @staticmethod
    def _written(target: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
        if start + len(values) > len(target):
            resized = np.empty(2 * start + len(values), target.dtype)
            resized[:start] = target[:start]
            target = resized
        target[start : start + len(values)] = values
        return target


class _WordCache:
    """Parallel buffers of words and token ids, with a direct-mapped table from word hash to buffer index."""

    def __init__(self):
        self.slots = np.zeros(1 << _MEMO_SLOT_BITS, np.int32)
        self.words = _ListBuffer(np.dtype(np.uint8))
        self.ids = _ListBuffer(TOKEN_DTYPE)


class WordEncoder:
    """Base class for tokenizers whose tokens never span a word and the whitespace or punctuation after it.

    Such a tokenizer gives the same ids word by word as for the whole text, and most words repeat, so
    they cache well. Broadcast the encoder so that each worker reuses its cache across tasks.
    """

    def encode_words(self, words: list[str]) -> EncodedBatch:
        """Encode words that are missing from the cache."""
        raise NotImplementedError

    def encode(self, texts: pa.Array, end_id: int | None = None) -> EncodedBatch:
        """Encode non-null texts to token ids, appending ``end_id`` to each if given."""
        data, text_offsets = get_byte_buffers(texts)
        word_offsets = _find_word_offsets(data, text_offsets)
        words = pc.dictionary_encode(to_binary_array(data, word_offsets))
        cache_indices = self._remember(words.dictionary)
        ids, offsets = self._memo.ids.take(cache_indices[words.indices.to_numpy()])
        offsets = offsets[np.searchsorted(word_offsets, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling; each worker rebuilds them."""
        is_cached = {
            name: isinstance(getattr(type(self), name, None), cached_property)
            for name in vars(self)
        }
        return {
            name: value for name, value in vars(self).items() if not is_cached[name]
        }

    @cached_property
    def _memo(self) -> _WordCache:
        return _WordCache()

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct words, encoding and inserting any cache misses."""
        if self._memo.words.used_bytes + self._memo.ids.used_bytes > _MEMO_BYTES:
            del self._memo
        word_cache = self._memo
        slots = hash_lists(*get_byte_buffers(words)) >> (64 - _MEMO_SLOT_BITS)
        cache_indices = word_cache.slots[slots].astype(np.int64)
        misses = np.flatnonzero(
            pc.not_equal(to_binary_array(*word_cache.words.take(cache_indices)), words)
        )
        if len(misses):
            new_words = words.take(misses)
            word_cache.ids.append(
                *self.encode_words(
                    np.asarray(new_words.cast(pa.large_string())).tolist()
                )
            )
            word_cache.slots[slots[misses]] = cache_indices[misses] = (
                word_cache.words.count + np.arange(len(misses))
            )
            word_cache.words.append(*get_byte_buffers(new_words))
        return cache_indices


class JsonTokenizer(WordEncoder):
    """Tokenizer loaded from a ``tokenizers`` JSON file. It adds no special tokens and encodes them as plain text.

    The file only needs to exist on the driver.

    Raises:
        ValueError: if encoding a probe text word by word differs from encoding it whole.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            != self._library_ids([_PROBE_TEXT])[0]
        ):
            raise ValueError(
                f"{path} does not encode words independently of each other"
            )

    def _load(self) -> Tokenizer:
        # Disable the library's parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = self._load()
        tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        return tokenizer

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]

    def encode_words(self, words: list[str]) -> EncodedBatch:
        """Encode words in separator-joined batches, or one at a time if any word contains the separator."""
        batches = [
            words[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(words), _WORD_BATCH_SIZE)
        ]
        ids, _ = flatten_token_ids(
            self._library_ids([_SEPARATOR.join([*batch, ""]) for batch in batches])
        )
        separator_indices = np.flatnonzero(
            ids == self._tokenizer.token_to_id(_SEPARATOR)
        )
        if len(separator_indices) == len(words):
            return np.delete(ids, separator_indices), np.append(
                0, separator_indices - np.arange(len(separator_indices))
            )
        base_tokenizer = self._load()
        return flatten_token_ids(
            [
                base_tokenizer.encode(word, add_special_tokens=False).ids
                for word in words
            ]
        )
