"""Pack documents into training sequences using first-fit decreasing bin packing within random groups.

A document is split only if it exceeds the sequence length. Chunks are randomly partitioned into groups of bounded
size, and each group is packed independently. A random group has the same length distribution as the corpus, so
grouping costs about one partially filled sequence per group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from modelmill.arrays import positions_within_groups
from modelmill.execution import map_batches, materialize, ship_package
from modelmill.functions.draws import DEFAULT_SEED, random_bits
from modelmill.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    iter_text_slices,
    whole_text,
)
from modelmill.llm.documents import unused_column_name, deduplicate_documents
from modelmill.llm.tokens.encoding import ID_TYPE, worker_encoder
from modelmill.llm.tokens.pretokens import TokenizerFile

SEQUENCE_TOKENS = 4096
CHUNKS_PER_GROUP = 4096


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks of ``capacity`` tokens plus a remainder.

    Returns one row per chunk: ``doc_id``, ``doc_hash``, ``start`` (the token offset in the document), ``length``,
    ``doc_tokens`` and binary ``token_ids``. Null or empty text yields only ``eos_id``, and long text yields as many
    chunks as needed. Rows are deduplicated and rows with a null id are kept, as in :func:`deduplicate_documents`.
    Other columns are ignored, and empty input produces no chunks.
    """
    file = TokenizerFile.read(tokenizer_path)

    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                doc_tokens, ids = worker_encoder(file).encode(
                    batch["text"][rows], eos_id
                )
                doc_indices = np.repeat(
                    np.arange(len(doc_tokens)), -(-doc_tokens // capacity)
                )
                starts = positions_within_groups(doc_indices) * capacity
                lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "doc_hash": batch["doc_hash"][rows].take(doc_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_tokens[doc_indices],
                        "token_ids": build_binary_array(
                            ids, lengths_to_offsets(lengths)
                        ),
                    }
                )

    texts = deduplicate_documents(
        docs.select(col("doc_id").cast("long"), whole_text("text").alias("text"))
    )
    schema = "doc_id long, doc_hash long, start long, length long, doc_tokens long, token_ids binary"
    return map_batches(
        texts.withColumn("doc_hash", xxhash64("doc_id", "text")),
        encode_and_chunk,
        schema,
    )


def assign_chunks_to_sequences(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = CHUNKS_PER_GROUP,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``. Chunks within a sequence are contiguous from offset 0.

    Only ``doc_hash``, ``start`` and ``length`` are read. Other columns are carried through the shuffle, so drop
    ``token_ids`` first if only the assignments are needed. Chunks of equal length are ordered by hash, which makes
    the result independent of row order and partitioning. Sequence ids are unique but not consecutive.
    """
    ship_package(chunks.sparkSession)
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    n_groups = max(1, math.ceil(chunks.count() / group_pieces))
    group_col = unused_column_name(chunks, "group")

    def pack_group(table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_hash", "ascending"),
            ("start", "ascending"),
        ]
        table = table.take(pc.sort_indices(table, sort_keys))
        bins, offsets = first_fit(table["length"].to_numpy().tolist(), capacity)
        sequence_ids = np.array(bins) * n_groups + table[group_col][0].as_py()
        table = table.drop_columns(group_col).append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return table.append_column("offset", pa.array(offsets, pa.int64()))

    with_group = chunks.withColumn(
        group_col,
        pmod(random_bits("packing", seed, "doc_hash", "start"), lit(n_groups)),
    )
    schema = StructType(
        [*chunks.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return with_group.groupBy(group_col).applyInArrow(pack_group, schema)


def build_sequences(
    assignments: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, its chunks' ``doc_ids`` and ``offsets``, and binary ``token_ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two, which a trainer can batch as is.
    """
    chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = assignments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks.alias("pieces")
    )
    ids = aggregate("pieces.token_ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded = rpad(
        ids, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("token_ids"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in input order, to the first bin it fits in. Return the bin indices and in-bin offsets.

    The bins are the leaves of a tournament tree in which each node holds the maximum free space in its subtree.
    Finding a bin and updating the tree each traverse one path between root and leaf (Johnson 1974).
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"A piece of {max(lengths)} tokens cannot fit in a sequence of {capacity}"
        )
    n_leaves = 1 << (len(lengths) - 1).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets
