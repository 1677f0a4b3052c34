"""Lempel-Ziv phrase fingerprints (Raff and Nicholas 2017).

Texts that compress well together produce similar LZ78 dictionaries. The Jaccard similarity of the dictionaries
measures this without compressing each pair, and a MinHash signature estimates it. No word tokenization is required,
so it works on any writing system and on source code.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, length, lit, sequence, size, substring

from modelmill.functions.draws import DEFAULT_SEED
from modelmill.llm.batches import build_binary_array, map_texts
from modelmill.llm.hashing import hash_bytes, min_hashes
from modelmill.llm.spans import compute_once

N_HASHES = 128
DIGIT = np.dtype("<u2")


def fingerprint_documents(
    docs: DataFrame, n_hashes: int = N_HASHES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a column with the :func:`fingerprint` of each ``text``.

    The fingerprint depends only on the text, so duplicate rows, identical texts and null ids get no special handling.
    An existing ``fingerprint`` column is overwritten and other columns are preserved. Empty input gives empty output.
    """
    return docs.withColumn("fingerprint", fingerprint("text", n_hashes, seed))


def fingerprint(
    text: Column | str, n_hashes: int = N_HASHES, seed: int = DEFAULT_SEED
) -> Column:
    """Compute a MinHash signature of the text's LZ78 phrases, using two bytes per hash.

    Long texts are not truncated. Null or empty text produces all zeros.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        phrase_sets = [
            hash_bytes(map(str.encode, lz78_phrases(text)))
            for text in texts.to_pylist()
        ]
        digits = min_hashes(
            np.concatenate(phrase_sets),
            np.array([len(hashes) for hashes in phrase_sets]),
            n_hashes,
            seed,
        )
        return build_binary_array(
            digits.astype(DIGIT).ravel(), np.arange(len(phrase_sets) + 1) * n_hashes
        )

    return map_texts(compute_signatures, "binary", text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching hashes in two fingerprints, from 0 to 1, or null if either is null.

    This estimates the Jaccard similarity of the phrase sets, with a standard error of at most 0.045 for 128 hashes.
    """
    width = lit(DIGIT.itemsize)

    def compute_match_ratio(pair: Column) -> Column:
        positions = sequence(lit(1), length(pair[0]), width)
        matches = F.filter(
            positions,
            lambda i: substring(pair[0], i, width) == substring(pair[1], i, width),
        )
        return size(matches) * width / length(pair[1])

    return compute_once(array(left, right), compute_match_ratio)


def lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary of a text. Each phrase is the shortest unseen prefix of the remaining input."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary
