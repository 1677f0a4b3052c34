"""Split a batch of texts into words without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from modelmill.llm.batches import build_binary_array, lengths_to_offsets, byte_view

SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases ASCII letters and maps the separators to spaces."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts."""

    vocabulary: pa.BinaryArray  # The distinct words, lowercased.
    codes: np.ndarray  # Index of each word in the vocabulary.
    bounds: np.ndarray  # Offsets: text i spans words bounds[i]:bounds[i + 1].
    starts: (
        np.ndarray
    )  # Start and end byte offsets of each word in the concatenated texts.
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split texts using ``WHITESPACE_TABLE`` or ``PUNCTUATION_TABLE``. Non-ASCII characters are never separators."""
    data, text_offsets = byte_view(texts)
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = normalized != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = build_binary_array(
        normalized[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
    )
