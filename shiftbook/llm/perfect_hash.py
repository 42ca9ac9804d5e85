"""Minimal perfect hashing of byte strings: ``n`` keys in ``n`` slots, with single-probe lookups.

Keys are hashed into small buckets, and each bucket stores the displacement that maps its keys to free
slots (Belazzougui et al., "Hash, Displace, and Compress", 2009).
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shiftbook.llm.arrays import get_byte_buffers, hash_lists, splitmix64


class PerfectHash:
    """A minimal perfect hash table over a fixed set of distinct, non-empty keys.

    Attributes:
        keys: the keys in slot order.
    """

    def __init__(self, keys: Sequence[bytes]):
        key_array = pa.array(keys, pa.binary())
        num_keys = len(keys)
        hashes = hash_lists(*get_byte_buffers(key_array))
        if not num_keys or len(np.unique(hashes)) < num_keys:
            raise ValueError("the keys must be at least one, and have distinct hashes")
        buckets = (hashes % num_keys).astype(np.int64)
        # A negative entry encodes the slot directly, so single-key buckets need no displacement search.
        self._displacements = np.zeros(num_keys, np.int64)
        occupied = np.zeros(num_keys, bool)
        key_bucket_sizes = np.bincount(buckets)[buckets]
        for bucket_size in range(key_bucket_sizes.max(), 1, -1):
            key_indices = np.flatnonzero(key_bucket_sizes == bucket_size)
            key_indices = key_indices[np.argsort(buckets[key_indices])].reshape(
                -1, bucket_size
            )
            self._displace(buckets[key_indices[:, 0]], hashes[key_indices], occupied)
        self._displacements[buckets[key_bucket_sizes == 1]] = ~np.flatnonzero(~occupied)
        self.keys = key_array.take(np.argsort(self._slots(hashes)))

    def _displace(
        self, buckets: np.ndarray, hashes: np.ndarray, occupied: np.ndarray
    ) -> None:
        """Try successive displacements until each bucket maps to free slots without collisions."""
        for displacement in count():
            if not len(buckets):
                return
            self._displacements[buckets] = displacement
            slots = self._slots(hashes)
            fits = (~occupied[slots] & (np.bincount(slots.ravel())[slots] == 1)).all(
                axis=1
            )
            occupied[slots[fits]] = True
            buckets, hashes = buckets[~fits], hashes[~fits]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        num_slots = len(self._displacements)
        displacements = self._displacements[hashes % num_slots]
        displaced_slots = (
            splitmix64(hashes + displacements.view(np.uint64)) % num_slots
        ).astype(np.int64)
        return np.where(displacements < 0, ~displacements, displaced_slots)

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the slot of each non-empty binary string, or -1 if it is not a key."""
        slots = self._slots(hash_lists(*get_byte_buffers(strings)))
        return np.where(pc.equal(self.keys.take(slots), strings), slots, -1)
