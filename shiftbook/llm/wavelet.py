"""The wavelet matrix of Claude, Navarro and Ordóñez (2015): access, rank and select on bit planes.

Plane 0 holds the most significant bit of every value. Each subsequent plane holds the next bit, after the
values have been stably partitioned by the previous bit. Queries are vectorised over positions and ranks.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shiftbook.llm.arrays import lengths_to_offsets

# A plane keeps one cumulative popcount per block of this many 64-bit words, a space overhead of one eighth.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS

_SELECT_BATCH_SIZE = 1 << 16


def _stable_partition_indices(bits: np.ndarray) -> np.ndarray:
    return np.concatenate([np.flatnonzero(~bits), np.flatnonzero(bits)])


@dataclass(frozen=True)
class BitPlane:
    """A vector of ``size`` bits in ``blocks`` of little-endian words, with at least one trailing padding bit."""

    blocks: np.ndarray
    size: int

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bitwise_count(self.blocks).sum(axis=1, dtype=np.int64)
        )

    @property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.size - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(
            self.blocks.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = (
            (bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS))
            .clip(0, 64)
            .astype(np.uint64)
        )
        ones_in_block = np.bitwise_count(self.blocks[block] << (64 - prefix_bits)).sum(
            axis=1, dtype=np.int64
        )
        return self._ones_before[block] + ones_in_block

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        ones = self._ones_before
        block_ranks = ones if bit else _BLOCK_BITS * np.arange(len(ones)) - ones
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.blocks[block] if bit else ~self.blocks[block]
        counts = np.bitwise_count(words).astype(np.int64)
        skipped = counts.cumsum(axis=1) <= (ranks - block_ranks[block])[:, None]
        remaining = ranks - block_ranks[block] - (counts * skipped).sum(axis=1)
        positions = block * _BLOCK_BITS + 64 * skipped.sum(axis=1)
        word = words[np.arange(len(ranks)), skipped.sum(axis=1)]
        for width in (32, 16, 8, 4, 2, 1):
            low_count = np.bitwise_count(word & np.uint64((1 << width) - 1))
            in_high_half = low_count <= remaining
            word = np.where(in_high_half, word >> width, word)
            remaining = remaining - low_count * in_high_half
            positions = positions + width * in_high_half
        return positions

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions that hold ``bits`` in this plane to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of ``size`` unsigned integers, backed by the bytes returned by `build_planes`."""

    def __init__(self, planes: bytes, size: int):
        words = np.frombuffer(planes, "<u8").reshape(
            -1, size // _BLOCK_BITS + 1, _BLOCK_WORDS
        )
        self.planes = [BitPlane(blocks, size) for blocks in words]
        self.size = size

    def values(self) -> np.ndarray:
        """Decode the whole sequence by inverting each stable partition, starting from the last plane."""
        values = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            values[plane.zeros :] |= 1 << shift
            restored = np.empty_like(values)
            restored[_stable_partition_indices(plane.bits())] = values
            values = restored
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            values = 2 * values + bits
            positions = plane.descend(bits, positions)
        return values

    def rank(self, value: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``value`` before each position."""
        if value >> len(self.planes):
            return np.zeros(len(positions), np.int64)
        bounds = self._follow(value, np.append(0, positions))
        return bounds[1:] - bounds[0]

    def count(self, value: int) -> int:
        """Count all occurrences of ``value``."""
        return int(self.rank(value, np.array([self.size]))[0])

    def select(self, value: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``value`` with the given ranks, which must be below its count."""
        positions = self._follow(value, np.array([0])) + ranks
        for shift, plane in enumerate(reversed(self.planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def locate(self, value: int) -> np.ndarray:
        """Return all positions of ``value`` in ascending order."""
        positions = np.arange(self.count(value))
        for start in range(0, len(positions), _SELECT_BATCH_SIZE):
            batch = positions[start : start + _SELECT_BATCH_SIZE]
            batch[:] = self.select(value, batch)
        return positions

    def _follow(self, value: int, positions: np.ndarray) -> np.ndarray:
        for level, plane in enumerate(self.planes, 1):
            positions = plane.descend(
                value >> (len(self.planes) - level) & 1, positions
            )
        return positions


def build_planes(values: np.ndarray) -> bytes:
    """Encode a sequence as bit planes, one for each bit of its largest value."""
    max_value = int(values.max(initial=1))
    values = values.astype(np.min_scalar_type(max_value))
    planes = np.zeros(
        (max_value.bit_length(), (len(values) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8),
        np.uint8,
    )
    for level, plane in enumerate(planes, 1):
        bits = values & (1 << (len(planes) - level)) != 0
        packed = np.packbits(bits, bitorder="little")
        plane[: len(packed)] = packed
        values = values.take(_stable_partition_indices(bits))
    return planes.tobytes()
