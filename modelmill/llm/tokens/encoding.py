"""Encode full documents as token ids. Each worker caches the ids of the pre-tokens it has seen.

In DataFrames, a sequence of ids is stored as a binary value of little-endian unsigned 32-bit integers, which
``numpy.frombuffer(value, "<u4")`` reads without copying.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from modelmill.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    byte_view,
    concat_ranges,
)
from modelmill.llm.hashing import HashTable, hash_bytes
from modelmill.llm.tokens.pretokens import (
    Codec,
    TokenizerFile,
    is_cacheable,
    load_codec,
)

ID_TYPE = np.dtype("<u4")
CACHE_ENTRIES = 1 << 21
CACHED_IDS_PER_ENTRY = 5
LENGTH_BITS = 16


class CachingEncoder:
    """Encodes texts using a fixed-size cache that is cleared when full."""

    def __init__(self, codec: Codec, entries: int = CACHE_ENTRIES) -> None:
        self.codec = codec
        # Each value packs the pre-token's offset into ``stored`` (high bits) and its number of ids (low bits).
        self.places = HashTable(entries, np.int64)
        self.stored = np.empty(CACHED_IDS_PER_ENTRY * entries, ID_TYPE)
        self.n_stored = 0

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and the concatenated token ids, with ``eos_id`` appended to each text."""
        pre_tokens = self.codec.split(texts)
        data, byte_offsets = byte_view(
            self._ids_of(pre_tokens.distinct).take(pre_tokens.codes)
        )
        offsets = byte_offsets[pre_tokens.bounds] // ID_TYPE.itemsize
        return np.diff(offsets) + 1, np.insert(data.view(ID_TYPE), offsets[1:], eos_id)

    def _ids_of(self, pre_tokens: pa.BinaryArray) -> pa.BinaryArray:
        keys = hash_bytes(pre_tokens)
        is_cached, packed_ranges = self.places.get(keys)
        starts, lengths = np.divmod(packed_ranges[is_cached], 1 << LENGTH_BITS)
        cached_ids = build_binary_array(
            self.stored[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

        misses = pre_tokens.filter(~is_cached)
        lengths, ids = self.codec.encode(misses)
        should_cache = is_cacheable(misses)
        self._remember(
            keys[~is_cached][should_cache],
            lengths[should_cache],
            ids[np.repeat(should_cache, lengths)],
        )

        all_ids = pa.concat_arrays(
            [
                cached_ids,
                build_binary_array(ids.astype(ID_TYPE), lengths_to_offsets(lengths)),
            ]
        )
        return all_ids.take(
            np.where(
                is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
            )
            - 1
        )

    def _remember(self, keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        if len(keys) > self.places.room or self.n_stored + len(ids) > len(self.stored):
            self.places.clear()
            self.n_stored = 0
        if len(ids) <= len(self.stored):
            self.places.put(
                keys,
                (self.n_stored + lengths_to_offsets(lengths)[:-1]) << LENGTH_BITS
                | lengths,
            )
            self.stored[self.n_stored : self.n_stored + len(ids)] = ids
            self.n_stored += len(ids)


@lru_cache(maxsize=1)
def worker_encoder(file: TokenizerFile) -> CachingEncoder:
    """Return this process's encoder. Spark reuses Python workers, so the cache persists across tasks."""
    return CachingEncoder(load_codec(file))
