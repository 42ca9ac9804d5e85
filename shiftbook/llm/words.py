"""Vectorised word splitting and hashing for batches of texts, without creating a Python object per word."""

import sys
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from shiftbook.llm.arrays import (
    lengths_to_offsets,
    hash_lists,
    parent_indices,
    concat_ranges,
    run_offsets,
)

LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"
SYMBOLS = r"[\p{P}\p{S}]"


@cache
def character_kinds(*classes: str) -> np.ndarray:
    """Build a lookup table from each code point to the one-based index of its character class, or 0 if none."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    class_ids = np.zeros(len(code_points), np.uint8)
    for class_id, pattern in enumerate(classes, 1):
        for match in regex.finditer(f"{pattern}+", all_chars):
            class_ids[match.start() : match.end()] = class_id
    return class_ids


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as flat arrays in text order.

    Attributes:
        points: the concatenated code points of all words.
        lengths: the number of code points in each word.
        owners: the index of the text that each word belongs to.
    """

    points: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def edges(self) -> np.ndarray:
        """The offsets of the word boundaries in ``points``."""
        return lengths_to_offsets(self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_lists(self.points, self.edges)

    def take(self, indices: np.ndarray) -> "Words":
        """Return the words at the given indices."""
        lengths = self.lengths[indices]
        return Words(
            self.points[concat_ranges(self.edges[indices], lengths)],
            lengths,
            self.owners[indices],
        )

    def distinct(self, within: np.ndarray | None = None) -> tuple["Words", np.ndarray]:
        """Return the distinct words, and each original word's index among them.

        If given, ``within`` assigns each text a group id, and words are deduplicated per group.
        """
        keys = (
            self.hashes
            if within is None
            else self.hashes + within.astype(np.uint64)[self.owners]
        )
        encoded = pc.dictionary_encode(pa.array(keys))
        codes = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        return self.take(unique_indices), codes

    def padded(self) -> "Words":
        """Return the words with a space added before and after each."""
        lengths = self.lengths + 2
        code_points = np.full(lengths.sum(), ord(" "), "<u4")
        code_points[
            concat_ranges(lengths_to_offsets(lengths)[:-1] + 1, self.lengths)
        ] = self.points
        return Words(code_points, lengths, self.owners)

    def spelled(self) -> list[str]:
        """Decode the words to strings."""
        return self.padded().points.tobytes().decode("utf-32-le").split(" ")[1::2]


def split_words(texts: pa.Array, *classes: str) -> Words:
    """Split non-null texts into words, defined as maximal runs of characters from one of the ``classes``.

    The classes must not match the space character.
    """
    strings = texts.to_pylist()
    code_points = np.frombuffer(" ".join(strings).encode("utf-32-le"), "<u4")
    class_ids = character_kinds(*classes).take(code_points)
    offsets = run_offsets(class_ids)
    word_runs = np.flatnonzero(class_ids[offsets[:-1]])
    starts = offsets[word_runs]
    word_counts = np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in strings]))
    )
    return Words(
        np.compress(class_ids != 0, code_points),
        offsets[word_runs + 1] - starts,
        parent_indices(word_counts),
    )
