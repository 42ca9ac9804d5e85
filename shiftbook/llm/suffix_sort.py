"""Deep-shallow suffix sorting (Manzini and Ferragina, "Engineering a Lightweight Suffix Array
Construction Algorithm", 2004).

Multikey quicksort orders suffixes by their first few bytes. Suffixes that still tie tend to share a
long prefix, so they are inserted into a blind trie, which positions each one with a single string
comparison. Both phases are vectorised across all groups, with one array operation per step.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shiftbook.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

# Multikey quicksort reads this many bytes as one symbol.
SYMBOL_BYTES = 8

_COMPARISON_BATCH_SIZE = 1 << 12

_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def multikey_quicksort(
    data: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort consecutive buckets of suffixes by their first ``depth`` bytes, a multiple of `SYMBOL_BYTES`.

    Each group is partitioned three ways around a pivot symbol, and only the equal partition advances
    to the next symbol. Returns the sorted suffixes and the size of each group of ties.
    """
    if not depth:
        return suffixes, sizes
    symbols = (
        sliding_window_view(data, SYMBOL_BYTES).view(">u8")[:, 0].astype(np.uint64)
    )
    sorted_suffixes = np.empty_like(suffixes)
    is_boundary = np.zeros(len(suffixes) + 1, bool)
    # A cursor is a suffix position plus its group's common prefix length; `output_starts` are the groups' final offsets.
    cursors, output_starts, prefix_lengths = (
        suffixes,
        lengths_to_offsets(sizes)[:-1],
        np.zeros(len(sizes), np.int64),
    )
    rng = np.random.default_rng(0)
    while len(sizes):
        group_starts, keys = lengths_to_offsets(sizes)[:-1], symbols.take(cursors)
        pivots = np.repeat(
            keys[group_starts + (sizes * rng.random()).astype(np.int64)], sizes
        )
        is_less, is_greater = keys < pivots, keys > pivots
        n_less, n_greater = (
            np.add.reduceat(mask, group_starts, dtype=np.int64)
            for mask in (is_less, is_greater)
        )
        equal_cursors = cursors.compress(~(is_less | is_greater)) + SYMBOL_BYTES
        cursors = np.concatenate(
            [cursors.compress(is_less), equal_cursors, cursors.compress(is_greater)]
        )
        output_starts = np.concatenate(
            [output_starts, output_starts + n_less, output_starts + sizes - n_greater]
        )
        prefix_lengths = np.concatenate(
            [prefix_lengths, prefix_lengths + SYMBOL_BYTES, prefix_lengths]
        )
        sizes = np.concatenate([n_less, sizes - n_less - n_greater, n_greater])

        is_active = (sizes > 1) & (prefix_lengths < depth)
        cursor_mask = np.repeat(is_active, sizes)
        finished = np.flatnonzero(~is_active & (sizes > 0))
        finished_suffixes = cursors.compress(~cursor_mask) - np.repeat(
            prefix_lengths[finished], sizes[finished]
        )
        sorted_suffixes[concat_ranges(output_starts[finished], sizes[finished])] = (
            finished_suffixes
        )
        is_boundary[output_starts[finished]] = True
        cursors = cursors.compress(cursor_mask)
        output_starts, prefix_lengths, sizes = (
            values.compress(is_active)
            for values in (output_starts, prefix_lengths, sizes)
        )
    is_boundary[-1] = True
    return sorted_suffixes, np.diff(np.flatnonzero(is_boundary))


class BlindTries:
    """One binary Patricia trie for each group of strings, where a string is ``length`` bytes of ``data``.

    A node stores only the index of the bit at which its two subtries differ, not the skipped text.
    Links are stored in a flat array of slots: one for each group's root, followed by two per node.
    A link is either a node index or, for a leaf, the bitwise complement of its representative string's index.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int
    ):
        self._data = data
        self._starts = starts
        self._roots = len(sizes)
        self._texts = sliding_window_view(data, length)
        self._all_bits = 8 * length
        self._links = np.empty(self._roots + 2 * len(starts), np.int64)
        self._tested = np.empty(len(starts), np.int64)
        self._nodes = 0
        self._leaves = np.arange(len(starts))

        group_starts = lengths_to_offsets(sizes)[:-1]
        self._links[: self._roots] = ~group_starts
        pending = concat_ranges(group_starts + 1, sizes - 1)
        slots = parent_indices(sizes - 1)
        while len(pending):
            pending, slots = self._insert(pending, slots)

    def ranks(self) -> np.ndarray:
        """Return the rank of each string: the left-to-right position of its leaf across all tries."""
        levels = [np.arange(self._roots)]
        while len(internal_slots := levels[-1][self._links[levels[-1]] >= 0]):
            left = self._left_slots(internal_slots)
            levels[-1] = internal_slots
            levels.append(np.concatenate([left, left + 1]))
        leaf_counts = np.ones(self._roots + 2 * self._nodes, np.int64)
        for internal_slots in reversed(levels[:-1]):
            left = self._left_slots(internal_slots)
            leaf_counts[internal_slots] = leaf_counts[left] + leaf_counts[left + 1]
        leaf_offsets = np.empty_like(leaf_counts)
        leaf_offsets[: self._roots] = lengths_to_offsets(leaf_counts[: self._roots])[
            :-1
        ]
        for internal_slots in levels[:-1]:
            left = self._left_slots(internal_slots)
            leaf_offsets[left] = leaf_offsets[internal_slots]
            leaf_offsets[left + 1] = leaf_offsets[internal_slots] + leaf_counts[left]
        leaf_slots = np.flatnonzero(self._links[: len(leaf_offsets)] < 0)
        ranks = np.empty_like(self._leaves)
        ranks[~self._links[leaf_slots]] = leaf_offsets[leaf_slots]
        return ranks[self._leaves]

    def _left_slots(self, slots: np.ndarray) -> np.ndarray:
        return self._roots + 2 * self._links[slots]

    def _bit(self, string_ids: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[string_ids] + (bit_indices >> 3)]
            >> (7 - (bit_indices & 7))
            & 1
        )

    def _descend(
        self, string_ids: np.ndarray, slots: np.ndarray, bit_limits: np.ndarray
    ) -> np.ndarray:
        """Follow each string's bits to a leaf, or to the first node that tests a bit at or beyond its limit."""
        slots = slots.copy()
        active = np.flatnonzero(self._links[slots] >= 0)
        while len(active):
            bit_indices = self._tested[self._links[slots[active]]]
            within_limit = bit_indices < bit_limits[active]
            active = active[within_limit]
            bit_indices = bit_indices[within_limit]
            slots[active] = self._left_slots(slots[active]) + self._bit(
                string_ids[active], bit_indices
            )
            active = active[self._links[slots[active]] >= 0]
        return slots

    def _common_bits(self, string_ids: np.ndarray, other_ids: np.ndarray) -> np.ndarray:
        prefix_bits = np.empty(len(string_ids), np.int64)
        for chunk_start in range(0, len(string_ids), _COMPARISON_BATCH_SIZE):
            chunk = slice(chunk_start, chunk_start + _COMPARISON_BATCH_SIZE)
            differences = (
                self._texts[self._starts[string_ids[chunk]]]
                ^ self._texts[self._starts[other_ids[chunk]]]
            )
            mismatch_positions = (differences != 0).argmax(axis=1)
            mismatch_bytes = differences[
                np.arange(len(mismatch_positions)), mismatch_positions
            ]
            prefix_bits[chunk] = np.where(
                mismatch_bytes,
                8 * mismatch_positions + _LEADING_ZEROS[mismatch_bytes],
                self._all_bits,
            )
        return prefix_bits

    def _insert(
        self, string_ids: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert strings below their slots. Return those that conflicted on a slot, and the slots to retry from."""
        leaf_ids = ~self._links[
            self._descend(string_ids, slots, np.full(len(string_ids), self._all_bits))
        ]
        prefix_bits = self._common_bits(string_ids, leaf_ids)
        self._leaves[string_ids] = leaf_ids
        mismatched = np.flatnonzero(prefix_bits < self._all_bits)
        string_ids = string_ids[mismatched]
        prefix_bits = prefix_bits[mismatched]
        slots = self._descend(string_ids, slots[mismatched], prefix_bits)

        unique_slots, first_indices = np.unique(slots, return_index=True)
        inserted_ids = string_ids[first_indices]
        new_nodes = self._nodes + np.arange(len(unique_slots))
        left = self._roots + 2 * new_nodes
        side = self._bit(inserted_ids, prefix_bits[first_indices])
        self._links[left + side], self._links[left + 1 - side] = (
            ~inserted_ids,
            self._links[unique_slots],
        )
        (
            self._links[unique_slots],
            self._tested[new_nodes],
            self._leaves[inserted_ids],
        ) = (new_nodes, prefix_bits[first_indices], inserted_ids)
        self._nodes += len(unique_slots)
        return np.delete(string_ids, first_indices), np.delete(slots, first_indices)


def sort_suffixes(
    data: np.ndarray,
    suffixes: np.ndarray,
    sizes: np.ndarray,
    depth: int,
    shallow_depth: int = 16,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket's suffixes by their first ``depth`` bytes. Return the suffix array and the offsets of runs of ties.

    ``suffixes`` are positions in ``data`` with at least ``depth`` bytes remaining, arranged in
    consecutive, non-empty buckets of the given ``sizes``.
    """
    quicksort_depth = min(shallow_depth, depth - 1) // SYMBOL_BYTES * SYMBOL_BYTES
    suffixes, tie_sizes = multikey_quicksort(data, suffixes, sizes, quicksort_depth)
    ranks = BlindTries(
        data, suffixes + quicksort_depth, tie_sizes, depth - quicksort_depth
    ).ranks()
    order = np.argsort(ranks, kind="stable")
    return suffixes[order], run_offsets(ranks[order])
