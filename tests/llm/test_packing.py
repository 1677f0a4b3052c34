import random
import zlib
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelmill.llm import queries
from modelmill.llm.tokens.packing import (
    build_sequences,
    chunk_documents,
    first_fit,
    assign_chunks_to_sequences,
)
from tests.llm.corpus import (
    DOC_SCHEMA,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support import read_records, rows

TOKENIZER = "word_bpe_49k.json"


def sequence_lengths(chunks, capacity):
    """Return the length of each sequence, asserting that its chunks are contiguous and fit within ``capacity``."""
    lengths = []
    for _, sequence_chunks in groupby(
        sorted((c.sequence_id, c.offset, c.length) for c in chunks),
        lambda chunk: chunk[0],
    ):
        _, offsets, sizes = zip(*sequence_chunks)
        assert list(offsets) == list(accumulate(sizes[:-1], initial=0))
        lengths.append(sum(sizes))
    assert max(lengths) <= capacity
    return lengths


@given(st.lists(st.integers(1, 20), max_size=40))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads = [0] * len(lengths)
    bins = []
    offsets = []
    for length in lengths:
        bins.append(
            next(index for index, load in enumerate(bin_loads) if load + length <= 20)
        )
        offsets.append(bin_loads[bins[-1]])
        bin_loads[bins[-1]] += length
    assert first_fit(lengths, 20) == (bins, offsets)


def test_first_fit_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="cannot fit"):
        first_fit([21], 20)


def test_assigns_longest_chunks_first_and_preserves_extra_columns(table):
    schema = "doc_hash long, start long, length long, group string, offset string"
    chunks = table(
        schema,
        *(
            (index, 0, length, "mine", "old")
            for index, length in enumerate([3, 4, 7, 6, 3])
        ),
    )
    assert rows(
        assign_chunks_to_sequences(chunks, capacity=10),
        "sequence_id",
        "offset",
        "doc_hash",
        "group",
    ) == [
        (0, 0, 2, "mine"),
        (0, 7, 0, "mine"),
        (1, 0, 3, "mine"),
        (1, 6, 1, "mine"),
        (2, 0, 4, "mine"),
    ]


def test_packing_round_trips_documents_regardless_of_partitioning(table):
    rng = random.Random(0)
    docs = [
        *make_edge_case_rows(),
        (None, "no id"),
        *((doc_id, generate_text(rng, rng.randint(1, 90))) for doc_id in range(1, 300)),
    ]
    docs_df = table(
        f"{DOC_SCHEMA}, length int", *((*doc, 0) for doc in docs + docs[-5:])
    )
    assigned_df = assign_chunks_to_sequences(
        chunk_documents(docs_df, TOKENIZER, 2, 128), 128, group_pieces=200
    )
    assert rows(assigned_df) == rows(
        assign_chunks_to_sequences(
            chunk_documents(docs_df.repartition(3), TOKENIZER, 2, 128), 128, 200
        )
    )

    chunks = assigned_df.collect()
    sequences = {
        row.sequence_id: row for row in build_sequences(assigned_df, 9, 128).collect()
    }
    assert sorted(sequence_lengths(chunks, 128)) == sorted(
        row.n_tokens for row in sequences.values()
    )
    restored = {doc_id: [] for doc_id, _ in docs}
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = np.frombuffer(sequences[chunk.sequence_id].token_ids, "<u4")
        restored[chunk.doc_id] += token_ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert restored == {
        doc_id: reference_token_ids(text) + [2] for doc_id, text in docs
    }
    for row in sequences.values():
        padding = np.frombuffer(row.token_ids, "<u4")[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [9] * (128 - row.n_tokens)
        )


def test_handles_empty_input(table):
    assert (
        rows(
            build_sequences(
                assign_chunks_to_sequences(
                    chunk_documents(table(DOC_SCHEMA), TOKENIZER, 2)
                ),
                0,
            )
        )
        == []
    )


def test_packing_query_covers_all_tokens_with_under_one_percent_padding(spark, medium):
    chunks = queries.packed_pieces(spark, medium).collect()
    expected = []
    for doc in read_records(medium, "documents"):
        token_ids = np.array(reference_token_ids(doc["text"]) + [2], "<u4")
        chunks_by_start = {
            start: token_ids[start : start + 4096]
            for start in range(0, len(token_ids), 4096)
        }
        expected += [
            (doc["doc_id"], start, len(chunk), zlib.crc32(chunk), len(token_ids))
            for start, chunk in chunks_by_start.items()
        ]
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    assert np.mean(sequence_lengths(chunks, 4096)) > 0.99 * 4096
