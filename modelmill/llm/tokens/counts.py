"""Exact token counts, computed during the scan with a two-tier lookup.

A text's token count is the sum of the token lengths of its pre-tokens. The first tier is a broadcast hash table of
the corpus's frequent pre-tokens. The second is a per-worker cache, populated by the tokenizer on a miss. Neither
tier affects the counts, and no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from modelmill.execution import coalesce_to_task_slots, map_batches, materialize
from modelmill.llm.batches import (
    lengths_to_offsets,
    map_texts,
    iter_text_slices,
    whole_text,
)
from modelmill.llm.hashing import HashTable, hash_bytes
from modelmill.llm.tokens.pretokens import TokenizerFile, is_cacheable, load_codec

FREQUENT_ENTRIES = 1 << 16
WORKER_CACHE_ENTRIES = 1 << 21
MERGE_TASKS = 4
PARTIAL_COUNTS_PER_MERGE = 8
COUNTS_SCHEMA = pa.schema({"pre_token": pa.binary(), "n": pa.int64()})


def count_tokens(
    docs: DataFrame, tokenizer_path: str, frequent_lengths: HashTable | None = None
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for the full ``text``, excluding BOS and EOS tokens.

    ``frequent_lengths`` is the result of :func:`compute_frequent_lengths` for the same tokenizer. By default it is
    computed from ``docs``; reusing one from a similar corpus avoids that scan and gives the same counts.

    Each row is counted independently, including duplicates and rows with a null id. Null or empty text has zero
    bytes and tokens, long text is not truncated, and empty input produces an empty result. Other columns are
    preserved, but existing ``n_bytes`` and ``n_tokens`` columns are overwritten.
    """
    file = TokenizerFile.read(tokenizer_path)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        frequent_lengths or compute_frequent_lengths(docs, tokenizer_path)
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        pre_tokens = load_codec(file).split(texts)
        offsets = lengths_to_offsets(
            _look_up_lengths(pre_tokens.distinct, broadcast.value, file)[
                pre_tokens.codes
            ]
        )
        return pa.array(np.diff(offsets[pre_tokens.bounds]))

    n_bytes = octet_length(whole_text("text")).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": map_texts(count_batch, "long", "text")}
    )


def compute_frequent_lengths(
    docs: DataFrame, tokenizer_path: str, entries: int = FREQUENT_ENTRIES
) -> HashTable:
    """Build a lookup table of token lengths for the most frequent pre-tokens, using about 20 bytes per entry.

    Each task keeps running counts of its ``entries`` most frequent pre-tokens. These partial counts are materialized
    and merged by a few tasks that read them directly, so memory is bounded at every stage and there is no shuffle.
    """
    file = TokenizerFile.read(tokenizer_path)

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                pre_tokenized = load_codec(file).split(batch["text"][rows])
                counts = pa.record_batch(
                    [pre_tokenized.distinct, np.bincount(pre_tokenized.codes)],
                    schema=COUNTS_SCHEMA,
                )
                yield counts.filter(is_cacheable(pre_tokenized.distinct))

    schema = "pre_token binary, n long"
    texts = coalesce_to_task_slots(docs.select(whole_text("text").alias("text")))
    partial_counts = materialize(
        map_batches(
            texts,
            lambda batches: _merge_top_counts(
                count_pre_tokens(batches), entries
            ).to_batches(),
            schema,
        )
    )
    merged = map_batches(
        partial_counts.coalesce(MERGE_TASKS),
        lambda batches: _merge_top_counts(batches, entries).to_batches(),
        schema,
    )
    pre_tokens = _merge_top_counts(merged.toArrow().to_batches(), entries)[
        "pre_token"
    ].combine_chunks()
    table = HashTable(entries, np.uint16)
    table.put(hash_bytes(pre_tokens), load_codec(file).encode(pre_tokens)[0])
    return table


def _merge_top_counts(
    partial_counts: Iterable[pa.RecordBatch], entries: int
) -> pa.Table:
    """Sum partial counts and return the top ``entries``, pruning whenever the buffer grows too large."""

    def merge(table: pa.Table) -> pa.Table:
        sums = table.group_by("pre_token", use_threads=False).aggregate([("n", "sum")])
        sums = pa.table([sums["pre_token"], sums["n_sum"]], schema=COUNTS_SCHEMA)
        return sums.take(pc.sort_indices(sums, [("n", "descending")])[:entries])

    buffer = COUNTS_SCHEMA.empty_table()
    for batch in partial_counts:
        buffer = pa.concat_tables([buffer, pa.table(batch).cast(COUNTS_SCHEMA)])
        if buffer.num_rows > PARTIAL_COUNTS_PER_MERGE * entries:
            buffer = merge(buffer)
    return merge(buffer)


def _look_up_lengths(
    pre_tokens: pa.BinaryArray, frequent_lengths: HashTable, file: TokenizerFile
) -> np.ndarray:
    """Return each distinct pre-token's length, trying the broadcast table, the worker cache, then the tokenizer."""
    keys = hash_bytes(pre_tokens)
    is_frequent, lengths = frequent_lengths.get(keys)
    lengths = lengths.astype(np.int64)
    rare_indices = np.flatnonzero(~is_frequent)

    cache = _get_worker_cache(file)
    is_cached, lengths[rare_indices] = cache.get(keys[rare_indices])
    misses = rare_indices[~is_cached]
    lengths[misses] = load_codec(file).encode(pre_tokens.take(misses))[0]

    cacheable_misses = misses[is_cacheable(pre_tokens)[misses]]
    if len(cacheable_misses) > cache.room:
        cache.clear()
    cache.put(keys[cacheable_misses], lengths[cacheable_misses])
    return lengths


@lru_cache(maxsize=1)
def _get_worker_cache(file: TokenizerFile) -> HashTable:
    return HashTable(WORKER_CACHE_ENTRIES, np.uint16)
