"""Row-level text overlap metrics between predictions and references.

Both texts are already in the same task, so matching them locally avoids shuffling one row per n-gram.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from modelmill.arrays import lists_of_matrix
from modelmill.functions.stemming import stem
from modelmill.functions.text import null_to_empty

ROUGE_TOKEN = "[a-z0-9]+"
MAX_UNSTEMMED_LENGTH = 3

ASCII_PUNCTUATION = r"!-/:-@\[-`{-~"
# Matches a word's last character if it is punctuation, or otherwise its first character if that is punctuation.
EDGE_PUNCTUATION = rf"(?U)[{ASCII_PUNCTUATION}](?:(?!\S)|(?<!\S.)(?=\S*[^\s{ASCII_PUNCTUATION}](?!\S)))"
ROWS_PER_CHUNK = 128


def rouge_l_score(
    prediction: Column | str, reference: Column | str, stemmed: bool = True
) -> Column:
    """Compute the ROUGE-L (longest common subsequence) F-measure (Lin 2004), or 0 if either text has no tokens."""

    @arrow_udf("double")
    def rouge_l(predictions: pa.Array, references: pa.Array) -> pa.Array:
        texts = pa.concat_arrays([predictions, references])
        tokens = texts.flatten().dictionary_encode()
        words = tokens.dictionary.to_pylist()
        stems = [
            stem(word) if stemmed and len(word) > MAX_UNSTEMMED_LENGTH else word
            for word in words
        ]
        token_ids = (
            pa.array(stems, pa.string())
            .dictionary_encode()
            .indices.take(tokens.indices)
            .to_numpy()
            .tolist()
        )
        lengths = texts.value_lengths().to_numpy()
        n_rows = len(predictions)
        sequences = [
            token_ids[start:end]
            for start, end in pairwise([0, *np.cumsum(lengths).tolist()])
        ]
        lcs_lengths = np.fromiter(
            map(common_subsequence_length, sequences[:n_rows], sequences[n_rows:]),
            np.int64,
        )
        return pa.array(
            2 * lcs_lengths / np.maximum(lengths[:n_rows] + lengths[n_rows:], 1)
        )

    return rouge_l(rouge_tokens(prediction), rouge_tokens(reference))


def rouge_tokens(text: Column | str) -> Column:
    return regexp_extract_all(lower(null_to_empty(text)), lit(ROUGE_TOKEN), 0)


def common_subsequence_length(
    first: Sequence[Hashable], second: Sequence[Hashable]
) -> int:
    """Compute the LCS length with the bit-vector method of Crochemore et al. (2001), storing a DP row as an integer."""
    shorter, longer = sorted((first, second), key=len)
    position_masks: dict[Hashable, int] = {}
    for i, token in enumerate(shorter):
        position_masks[token] = position_masks.get(token, 0) | 1 << i
    unmatched = full_mask = (1 << len(shorter)) - 1
    for token_mask in filter(None, map(position_masks.get, longer)):
        matches = unmatched & token_mask
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(shorter) - unmatched.bit_count()


def chrf_words(text: Column | str) -> Column:
    """Tokenize text into words, splitting off one leading or trailing punctuation mark per word."""
    spaced = regexp_replace(null_to_empty(text), EDGE_PUNCTUATION, " $0 ")
    return regexp_extract_all(spaced, lit(r"(?U)\S+"), 0)


def ngram_counts(
    prediction: Column | str, reference: Column | str, char_order: int, word_order: int
) -> Column:
    """Count predicted, reference and matched n-grams per order for two word arrays: character orders, then word."""

    @arrow_udf("array<bigint>")
    def count_ngrams(predictions: pa.Array, references: pa.Array) -> pa.Array:
        counts = [np.empty((0, 3 * (char_order + word_order)), np.int64)]
        for start in range(0, len(predictions), ROWS_PER_CHUNK):
            texts = pa.concat_arrays(
                [
                    column.slice(start, ROWS_PER_CHUNK)
                    for column in (predictions, references)
                ]
            )
            by_char = _match_ngrams(*_to_code_points(texts), char_order)
            by_word = _match_ngrams(*_words(texts), word_order)
            counts.append(np.hstack([by_char, by_word]))
        return lists_of_matrix(np.vstack(counts))

    return count_ngrams(prediction, reference)


def _to_code_points(texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    joined = pc.binary_join(texts, pa.scalar("", texts.type.value_type))
    code_points = np.frombuffer("".join(joined.to_pylist()).encode("utf-32-le"), "<u4")
    return pc.utf8_length(joined).to_numpy(), code_points


def _words(texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        texts.value_lengths().to_numpy(),
        texts.flatten().dictionary_encode().indices.to_numpy(),
    )


def _match_ngrams(
    lengths: np.ndarray, symbols: np.ndarray, max_order: int
) -> np.ndarray:
    """Count n-grams in concatenated sequences: all predictions, followed by their references.

    Each n-gram id is derived from its row's (n-1)-gram id and its last symbol, so ids never collide. Only
    n-grams found in both the prediction and the reference are extended, since no others can produce a match.
    """
    n_rows = len(lengths) // 2
    ends = np.cumsum(lengths)
    sequence_ids = np.repeat(np.arange(2 * n_rows), lengths)
    vocab_size = int(symbols.max(initial=0)) + 1
    starts, ngram_ids, row_by_ngram = (
        np.arange(len(symbols)),
        sequence_ids % n_rows,
        np.arange(n_rows),
    )
    counts = np.zeros((n_rows, max_order, 3), np.int64)
    for offset in range(max_order):
        codes, ngram_ids = np.unique(
            ngram_ids * vocab_size + symbols[starts + offset], return_inverse=True
        )
        row_by_ngram = row_by_ngram[codes // vocab_size]
        n_predicted = np.searchsorted(starts, ends[n_rows - 1])
        overlap = np.minimum(
            *(
                np.bincount(ids, minlength=len(codes))
                for ids in np.split(ngram_ids, [n_predicted])
            )
        )
        pred_counts, ref_counts = np.maximum(lengths - offset, 0).reshape(2, n_rows)
        match_counts = np.bincount(row_by_ngram, overlap, minlength=n_rows)
        counts[:, offset] = np.column_stack(
            [np.where(ref_counts > 0, pred_counts, 0), ref_counts, match_counts]
        )
        can_extend = (overlap[ngram_ids] > 0) & (
            starts + offset + 1 < ends[sequence_ids[starts]]
        )
        starts, ngram_ids = starts[can_extend], ngram_ids[can_extend]
    return counts.reshape(n_rows, 3 * max_order)
