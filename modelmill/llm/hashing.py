"""Hash functions, MinHash signatures and a hash table for NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from modelmill.llm.batches import lengths_to_offsets, slice_by_size

CACHED_HASHES = 64 * 1024


def hash_bytes(values: Iterable[bytes] | pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value that is deterministic across machines."""
    if isinstance(values, pa.Array):
        values = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively: multiply by an odd constant, then XOR the high half into the low half."""
    hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(32))


def min_hashes(
    hashes: np.ndarray, sizes: np.ndarray, n_digits: int, seed: int
) -> np.ndarray:
    """Compute a MinHash signature, as a row of 16-bit digits, for each of the sets concatenated in ``hashes``.

    Each digit identifies the minimum element under one random permutation, so it matches between two sets with a
    probability equal to their Jaccard similarity (Broder 1997). An empty set produces all zeros.
    """
    multipliers = (np.random.PCG64(seed).random_raw(n_digits) | np.uint64(1)).astype(
        np.uint32
    )
    digits = np.zeros((n_digits, len(sizes)), np.uint16)
    offsets = lengths_to_offsets(sizes)
    # Each chunk is read once per digit, so it should fit in the CPU cache.
    for chunk in slice_by_size(sizes, CACHED_HASHES):
        nonempty_indices = chunk.start + np.flatnonzero(sizes[chunk])
        if not len(nonempty_indices):
            continue
        chunk_hashes = hashes[offsets[chunk.start] : offsets[chunk.stop]].astype(
            np.uint32
        )
        starts, permuted = offsets[nonempty_indices] - offsets[
            chunk.start
        ], np.empty_like(chunk_hashes)
        digits[:, nonempty_indices] = [
            np.minimum.reduceat(
                np.multiply(chunk_hashes, multiplier, out=permuted), starts
            ).astype(np.uint16)
            for multiplier in multipliers
        ]
    return np.ascontiguousarray(digits.T)


class HashTable:
    """Maps 64-bit hashes to numbers by linear probing in two flat arrays. The key 0 marks an empty slot."""

    def __init__(self, capacity: int, dtype: type) -> None:
        n_slots = 1 << (2 * capacity - 1).bit_length()
        self.keys = np.zeros(n_slots, np.uint64)
        self.values = np.zeros(n_slots, dtype)
        self.capacity = self.room = capacity

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys that are present, and their values. Values for missing keys are undefined."""
        slots = self._find(keys)
        return self.keys[slots] != 0, self.values[slots]

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs up to the remaining capacity, ignoring the rest."""
        keys = keys[: self.room]
        values = values[: self.room]
        self.room -= len(keys)
        while len(keys):
            slots = self._find(keys)
            self.keys[slots] = keys
            is_inserted = self.keys[slots] == keys
            self.values[slots[is_inserted]] = values[is_inserted]
            keys = keys[~is_inserted]
            values = values[~is_inserted]

    def clear(self) -> None:
        self.keys.fill(0)
        self.room = self.capacity

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the first empty slot in its probe sequence if the key is missing."""
        slot_mask = len(self.keys) - 1
        slots = (keys & np.uint64(slot_mask)).astype(np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self.keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys != 0)]
            slots[pending] = (slots[pending] + 1) & slot_mask
        return slots
