"""Word shingling, MinHash signatures, and exact Jaccard verification within a bounded group of documents."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shiftbook.llm.arrays import (
    counted,
    lengths_to_offsets,
    splitmix64,
    parent_indices,
    concat_ranges,
)
from shiftbook.llm.words import split_words

# A signature keeps the low 16 bits of each MinHash value (Li and Koenig, "b-Bit Minwise Hashing", 2010).
MINHASH_DTYPE = np.dtype("<u2")

_NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]"

# Maximum probability that the signature prefilter rejects a pair whose similarity is exactly at the threshold.
_VERIFICATION_ERROR_RATE = 1e-9

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHashConfig:
    """The similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        percent: the minimum Jaccard similarity of two shingle sets, as a percentage.
        shingle_words: the number of words in a shingle.
        bands, band_rows: a signature has ``bands * band_rows`` MinHash values, and two documents become a
            candidate pair if they match on a whole band. With the defaults, a pair is missed with probability
            7e-9 at 85% similarity and 3e-6 at 80%. Lower thresholds need fewer rows per band.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        Text is split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
        ``shingle_words`` words yields a single shingle, and a text with no words yields none.
        """
        words = split_words(pc.ascii_lower(texts), _NON_SPACE_PATTERN)
        word_counts = np.bincount(words.owners, minlength=len(texts))
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        offsets = lengths_to_offsets(word_counts + self.shingle_words)
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], word_counts)] = words.hashes
        starts, shingles = concat_ranges(offsets[:-1], shingle_counts), np.zeros(
            shingle_counts.sum(), np.uint64
        )
        for position in range(self.shingle_words):
            shingles = splitmix64(shingles + padded_hashes[starts + position])
        return [
            counted(doc_shingles)[0]
            for doc_shingles in np.split(
                shingles, lengths_to_offsets(shingle_counts)[1:-1]
            )
        ]

    @cached_property
    def _hash_family(self) -> np.ndarray:
        return splitmix64(np.arange(2 * self.bands * self.band_rows)).reshape(2, -1, 1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set, using the universal hash family ``(a * x + b) >> 32``."""
        multipliers, increments = self._hash_family
        keys = shingles & 0xFFFFFFFF
        min_hashes = np.full(len(multipliers), np.iinfo(np.uint64).max)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            hashes = multipliers * keys[start : start + _SHINGLE_BATCH_SIZE]
            hashes += increments
            np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
        return (min_hashes >> 32).astype(MINHASH_DTYPE)

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching MinHash values for a pair to proceed to exact verification."""
        num_hashes = self.bands * self.band_rows
        threshold = self.percent / 100
        probabilities = (
            math.comb(num_hashes, n)
            * threshold**n
            * (1 - threshold) ** (num_hashes - n)
            for n in range(num_hashes + 1)
        )
        return sum(
            cumulative <= _VERIFICATION_ERROR_RATE
            for cumulative in accumulate(probabilities)
        )

    def spanning_links(
        self,
        shingle_sets: list[np.ndarray],
        signatures: np.ndarray,
        components: np.ndarray,
        probe_indices: np.ndarray,
    ) -> np.ndarray:
        """Merge the ``components`` of near-duplicate documents and return each document's minimum component id.

        Each document in ``probe_indices`` is compared with all documents not yet in its component:
        first by signature, then by exact Jaccard similarity.
        """
        components = components.copy()
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        bitmaps = _shared_shingle_bitmaps(shingle_sets)
        unprobed = np.ones(len(shingle_sets), bool)
        for probe in probe_indices:
            unprobed[probe] = False
            candidates = np.flatnonzero(unprobed & (components != components[probe]))
            candidates = candidates[
                (signatures[candidates] == signatures[probe]).sum(axis=1)
                >= self.least_agreement
            ]
            overlap = np.bitwise_count(bitmaps[candidates] & bitmaps[probe]).sum(
                axis=1, dtype=np.int64
            )
            matches = candidates[
                100 * overlap
                >= self.percent * (sizes[probe] + sizes[candidates] - overlap)
            ]
            if len(matches):
                merged_ids = components[np.append(matches, probe)]
                components[np.isin(components, merged_ids, kind="sort")] = (
                    merged_ids.min()
                )
        return components


def _shared_shingle_bitmaps(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitmap, with one bit for every shingle that appears in two or more sets."""
    shingle_ids = pc.dictionary_encode(
        pa.array(np.concatenate(shingle_sets))
    ).indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    shared_positions = np.flatnonzero(is_shared[shingle_ids])
    rows = parent_indices(np.array([len(shingles) for shingles in shingle_sets]))[
        shared_positions
    ]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[shared_positions]]
    width = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros(len(shingle_sets) * width, np.uint64)
    np.add.at(
        bitmaps, rows * width + (columns >> 6), 1 << (columns & 63).astype(np.uint64)
    )
    return bitmaps.reshape(-1, width)
