"""Word shingling and exact Jaccard similarity checks for near-duplicate detection."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_intersect, col, explode, size
from xxhash import xxh3_128_digest

from modelmill.arrays import build_list_array, lists_of_matrix
from modelmill.llm.batches import lengths_to_offsets, map_texts, concat_ranges
from modelmill.llm.hashing import hash_bytes, min_hashes, mix_hashes
from modelmill.llm.words import WHITESPACE_TABLE, split_words

DIGITS_PER_BLOCK = 4


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts are near-duplicates if their shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_words`` words has
    one shingle, and a text without words has none. Shingles are compared by 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def shingles(self, text: Column | str) -> Column:
        """Return the full set of shingle hashes as a sorted array."""
        return map_texts(
            lambda texts: build_list_array(*self._sets(texts)), "array<long>", text
        )

    def sketch(self, text: Column | str, n_blocks: int, seed: int) -> Column:
        """Return a struct of ``n_shingles``, a ``set_key`` digest and a MinHash ``signature`` in 64-bit blocks."""

        def compute_sketches(texts: pa.Array) -> pa.Array:
            sizes, hashes = self._sets(texts)
            keys = [
                xxh3_128_digest(hashes[start:stop])
                for start, stop in pairwise(lengths_to_offsets(sizes))
            ]
            blocks = min_hashes(hashes, sizes, DIGITS_PER_BLOCK * n_blocks, seed).view(
                np.int64
            )
            fields = [sizes, pa.array(keys, pa.binary()), lists_of_matrix(blocks)]
            return pa.StructArray.from_arrays(
                fields, ["n_shingles", "set_key", "signature"]
            )

        return map_texts(
            compute_sketches,
            "struct<n_shingles: long, set_key: binary, signature: array<long>>",
            text,
        )

    def confirm(self, pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return the (``doc_id``, ``partner``) pairs whose full ``shingles`` sets meet the similarity threshold."""
        doc_sets = shingle_sets.select("doc_id", col("shingles").alias("own"))
        partner_sets = shingle_sets.select(
            col("doc_id").alias("partner"), col("shingles").alias("theirs")
        )
        intersection_size = size(array_intersect("own", "theirs")).cast("long")
        total_size = size("own").cast("long") + size("theirs")
        is_match = (100 + self.percent) * intersection_size >= self.percent * total_size
        return (
            pairs.join(doc_sets, "doc_id")
            .join(partner_sets, "partner")
            .filter(is_match)
            .select("doc_id", "partner")
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the size of each text's shingle set, and the sorted sets concatenated into one array."""
        words = split_words(texts, WHITESPACE_TABLE)
        word_hashes = np.append(hash_bytes(words.vocabulary)[words.codes], np.uint64(0))
        counts = np.where(
            words.counts > 0, np.maximum(words.counts - self.shingle_words + 1, 1), 0
        )
        starts = concat_ranges(words.bounds[:-1], counts)
        text_ends = np.repeat(words.bounds[1:], counts)
        hashes = np.zeros(len(starts), np.uint64)
        for position in range(self.shingle_words):
            hashes = (
                mix_hashes(hashes)
                + word_hashes[
                    np.where(starts + position < text_ends, starts + position, -1)
                ]
            )

        hashes = hashes.view(np.int64)
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return (
            np.diff(lengths_to_offsets(is_first_occurrence)[offsets]),
            hashes[is_first_occurrence],
        )


def paired_doc_ids(pairs: DataFrame) -> DataFrame:
    """Return the ids from both sides of every pair as a single ``doc_id`` column."""
    return pairs.select(explode(array("doc_id", "partner")).alias("doc_id"))
