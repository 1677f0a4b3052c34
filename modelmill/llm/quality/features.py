"""Feature extraction for the document classifier: style metrics, and word and stem occurrences."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelmill.llm.batches import byte_view
from modelmill.llm.words import PUNCTUATION_TABLE, split_words

PROSE_PUNCTUATION = ".,;:?'\"()-"
BYTE_KINDS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "marks": PROSE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in PROSE_PUNCTUATION
    ),
    "line_ends": "\n",
}
KIND_OF_BYTE = bytes(
    next(
        (
            kind
            for kind, chars in enumerate(BYTE_KINDS.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
SHORT_WORD_BYTES = 3
# Word prefixes serve as stems, so the model generalizes across inflections.
STEM_LENGTHS = (4, 6)
# Added to the denominators so that very short texts do not get extreme values by chance.
SMOOTHING_WORDS = 4
SMOOTHING_BYTES = 24
N_STYLE_FEATURES = len(BYTE_KINDS) + 6


@dataclass(frozen=True)
class Features:
    style: np.ndarray  # One row of style features per text.
    vocabulary: pa.StringArray
    owners: (
        np.ndarray
    )  # Text index of each distinct (text, word) pair; ``codes`` holds the vocabulary index.
    codes: np.ndarray

    def terms(self) -> pa.StringArray:
        """Return the vocabulary followed by its stems of each length, which are suffixed with a hyphen."""
        stems = (
            pc.utf8_slice_codeunits(self.vocabulary, 0, length)
            for length in STEM_LENGTHS
        )
        return pa.concat_arrays(
            [
                self.vocabulary,
                *(pc.binary_join_element_wise(array, "-", "") for array in stems),
            ]
        )

    def occurrences(
        self, target_terms: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (text index, index in ``target_terms``) pairs for the terms in each text."""
        term_indices = (
            pc.index_in(self.terms(), target_terms)
            .fill_null(-1)
            .to_numpy()
            .reshape(1 + len(STEM_LENGTHS), -1)
        )
        has_match = (term_indices >= 0).any(axis=0)[self.codes]
        matches = term_indices[:, self.codes[has_match]]
        pairs = np.sort((self.owners[has_match] << 32 | matches)[matches >= 0])
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def extract_features(texts: pa.Array) -> Features:
    words = split_words(texts, PUNCTUATION_TABLE)
    n_texts = len(texts)
    text_indices = words.owners
    n_words = words.counts
    word_bytes = words.ends - words.starts
    pairs, pair_counts = np.unique(text_indices << 32 | words.codes, return_counts=True)
    pair_text_indices = pairs >> 32
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, pair_text_indices, pair_counts - 1)
    is_adjacent_repeat = (words.codes[1:] == words.codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )

    def count_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, n_texts)

    style = np.column_stack(
        [
            _byte_kind_ratios(texts),
            count_per_text(text_indices[1:][is_adjacent_repeat])
            / (n_words + SMOOTHING_WORDS),
            count_per_text(text_indices[word_bytes <= SHORT_WORD_BYTES])
            / (n_words + SMOOTHING_WORDS),
            max_repeats / (n_words + SMOOTHING_WORDS),
            np.log(count_per_text(pair_text_indices) + SMOOTHING_WORDS)
            / np.log(n_words + SMOOTHING_WORDS),
            np.log(
                (count_per_text(text_indices, word_bytes) + SMOOTHING_BYTES)
                / (n_words + SMOOTHING_WORDS)
            ),
            1 / np.sqrt(n_words + 1),
        ]
    )
    return Features(
        style, words.vocabulary.cast(pa.string()), pair_text_indices, pairs & 0xFFFFFFFF
    )


def _byte_kind_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = byte_view(texts)
    kinds = np.frombuffer(data.tobytes().translate(KIND_OF_BYTE), np.uint8)
    positions = np.flatnonzero(kinds)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(positions, offsets))
    )
    counts = np.bincount(
        text_indices * len(BYTE_KINDS) + kinds[positions] - 1,
        minlength=len(texts) * len(BYTE_KINDS),
    )
    return counts.reshape(len(texts), -1) / (
        np.diff(offsets)[:, None] + SMOOTHING_BYTES
    )
