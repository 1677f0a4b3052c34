"""Directly addressable codes (Brisaboa, Ladra and Navarro 2013).

Ids are renumbered by descending frequency and split into chunks of bits. Level 0 holds the lowest chunk of every
value, level 1 the next chunk of the values that need one, and so on. A bitmap per level marks the values that
continue, and a position's rank (the number of set bits before it) is that value's index in the next level. A rank
directory answers rank queries in constant time, so random access takes a few lookups per level and does not decode
neighboring ids.

The codes are a dictionary of flat arrays, which may be views of a memory-mapped file:

=================  ==========================================================================
``alphabet``       the ids, most frequent first
``widths``         the bits per chunk at each level
``sizes``          the number of chunks at each level
``chunks<i>``      the chunks, packed into bytes with the least significant bits first
``bitmap<i>``      the continuation bits in 64-bit words; the last level has none
``blocks<i>``      the number of set bits before each block of four words
``words<i>``       the number of set bits before each word within its block
=================  ==========================================================================
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from modelmill.llm.batches import lengths_to_offsets
from modelmill.llm.tokens.encoding import ID_TYPE

Codes = Mapping[str, np.ndarray]

CHUNK_WIDTHS = (8, 4, 2, 1)
BLOCK_WORDS = 4
BITS_PER_FLAG = 1.25


def encode(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Encode a non-empty array of ids using the chunk widths that minimize the encoded size."""
    counts = np.bincount(ids)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_value = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
    id_to_value[alphabet] = np.arange(len(alphabet))
    values = id_to_value[ids]
    widths = _optimal_bit_widths(counts[alphabet])

    codes, sizes = {}, []
    for level, width in enumerate(widths):
        sizes.append(len(values))
        codes[f"chunks{level}"] = _pack_bits(
            values.astype(np.uint8) & _bit_mask(width), width
        )
        if level < len(widths) - 1:
            values = values >> width
            has_next = values != 0
            codes[f"bitmap{level}"], codes[f"blocks{level}"], codes[f"words{level}"] = (
                _build_rank_bitmap(has_next)
            )
            values = values[has_next]
    metadata = {"widths": np.array(widths, "u1"), "sizes": np.array(sizes, "<i8")}
    return {"alphabet": alphabet.astype(ID_TYPE), **metadata, **codes}


def access(codes: Codes, positions: np.ndarray) -> np.ndarray:
    """Return the ids at the given positions, reading only the bytes needed to decode them."""
    positions = np.asarray(positions, np.int64)
    if ((positions < 0) | (positions >= codes["sizes"][0])).any():
        raise IndexError(f"Positions must lie between 0 and {codes['sizes'][0] - 1}")
    values = np.zeros(len(positions), np.int64)
    pending = np.arange(len(positions))
    shift = 0
    for level, width in enumerate(codes["widths"].tolist()):
        byte, bit = np.divmod(positions * width, 8)
        values[pending] |= (
            codes[f"chunks{level}"][byte] >> bit & _bit_mask(width)
        ) << shift
        if level < len(codes["widths"]) - 1:
            word = positions // 64
            mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            flags = codes[f"bitmap{level}"][word]
            ranks = (
                codes[f"blocks{level}"][word // BLOCK_WORDS].astype(np.int64)
                + codes[f"words{level}"][word]
            )
            ranks += np.bitwise_count(flags & (mask - np.uint64(1)))
            has_next = (flags & mask) != 0
            positions = ranks[has_next]
            pending = pending[has_next]
            shift = shift + width
    return codes["alphabet"][values]


def decode(codes: Codes) -> np.ndarray:
    """Decode all ids in order.

    A full scan needs no rank queries: each level is scattered to the set-bit positions of the previous level's bitmap.
    """
    high_bits = None
    for level in reversed(range(len(codes["widths"]))):
        width = int(codes["widths"][level])
        size = int(codes["sizes"][level])
        shifts = np.arange(0, 8, width, dtype=np.uint8)
        values = (
            (codes[f"chunks{level}"][:, None] >> shifts & _bit_mask(width))
            .ravel()[:size]
            .astype(np.uint32)
        )
        if high_bits is not None:
            flags = np.unpackbits(
                codes[f"bitmap{level}"].view(np.uint8), count=size, bitorder="little"
            )
            values[np.flatnonzero(flags.view(bool))] |= high_bits << width
        high_bits = values
    return codes["alphabet"][high_bits]


def _optimal_bit_widths(counts: np.ndarray) -> list[int]:
    """Use dynamic programming to find the chunk widths that minimize total bits for the given value frequencies."""
    n_bits = max(1, (len(counts) - 1).bit_length())
    best: dict[int, tuple[float, list[int]]] = {}
    for bit_offset in reversed(range(n_bits)):
        n_chunks = int(counts[1 << bit_offset if bit_offset else 0 :].sum())
        candidates = []
        for width in CHUNK_WIDTHS:
            cost, next_widths = best.get(bit_offset + width, (0, []))
            candidates.append(
                (
                    cost + n_chunks * (width + BITS_PER_FLAG * bool(next_widths)),
                    [width, *next_widths],
                )
            )
        best[bit_offset] = min(candidates)
    return best[0][1]


def _build_rank_bitmap(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed = np.packbits(flags, bitorder="little")
    bitmap = np.pad(packed, (0, -len(packed) % 8)).view("<u8")
    ranks = lengths_to_offsets(np.bitwise_count(bitmap))[:-1]
    blocks = ranks[::BLOCK_WORDS]
    return (
        bitmap,
        blocks.astype("<u4"),
        (ranks - np.repeat(blocks, BLOCK_WORDS)[: len(ranks)]).astype(np.uint8),
    )


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    packed = np.zeros(-(-len(chunks) // chunks_per_byte), np.uint8)
    for slot in range(chunks_per_byte):
        slot_chunks = chunks[slot::chunks_per_byte]
        packed[: len(slot_chunks)] |= slot_chunks << (slot * width)
    return packed


def _bit_mask(width: int) -> int:
    return (1 << width) - 1
