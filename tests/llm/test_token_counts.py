import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from modelmill.llm import queries
from modelmill.llm.hashing import HashTable, hash_bytes
from modelmill.llm.tokens.counts import count_tokens, compute_frequent_lengths
from modelmill.llm.tokens.encoding import CachingEncoder
from modelmill.llm.tokens.pretokens import TokenizerFile, load_codec
from tests.llm.corpus import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    tokenizer_path,
)
from tests.support import physical_plan, read_records, rows

SENTENCEPIECE_PROCESSOR = SentencePieceProcessor(
    model_file=tokenizer_path("piece_bpe_32k.model")
)
TOKENIZER_NAMES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = sorted(
    {
        *"".join(filter(None, EDGE_CASE_TEXTS)),
        "<|endoftext|>",
        "'s",
        "'ll",
        " the",
        "  ",
    }
)


def expected_ids(text, name):
    return (
        SENTENCEPIECE_PROCESSOR.encode(text or "")
        if name.endswith(".model")
        else reference_token_ids(text, name)
    )


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_caching_encoder_matches_reference_when_cache_overflows(name):
    encoder = CachingEncoder(load_codec(TokenizerFile.read(name)), entries=16)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.just(" "), max_size=25).map(
                "".join
            ),
            min_size=1,
            max_size=5,
        )
    )
    def check_encoding(texts):
        lengths, ids = encoder.encode(pa.array(texts), 7)
        actual = [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        assert actual == [expected_ids(text, name) + [7] for text in texts]

    check_encoding()
    assert len(encoder.codec.split(pa.array(["three short words"])).codes) == 3


def test_hash_table_stores_entries_up_to_capacity():
    keys = np.arange(1, 1001, dtype=np.uint64) << np.uint64(8)
    hash_table = HashTable(600, np.int64)
    hash_table.put(keys[:700], np.arange(700))
    found, values = hash_table.get(keys)
    assert found.tolist() == [True] * 600 + [False] * 400
    assert values[:600].tolist() == list(range(600))


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_count_tokens_handles_edge_cases_duplicates_and_null_ids(table, name):
    docs = [*make_edge_case_rows(), (None, "no id"), (1, "twice"), (1, "twice")]
    counts_df = count_tokens(
        table(f"{DOC_SCHEMA}, n_tokens string", *((*doc, "old") for doc in docs)), name
    )
    expected = [
        (doc_id, len((text or "").encode()), len(expected_ids(text, name)))
        for doc_id, text in docs
    ]
    assert rows(counts_df, "doc_id", "n_bytes", "n_tokens") == rows(
        table("a long, b long, c long", *expected)
    )


def test_frequent_lengths_lookup_contains_common_words_and_preserves_counts(table):
    rng = random.Random(0)
    docs = [(doc_id, generate_text(rng, 300)) for doc_id in range(40)]
    frequent_lengths = compute_frequent_lengths(
        table(DOC_SCHEMA, *docs), TOKENIZER_NAMES[0], entries=4
    )
    assert frequent_lengths.get(hash_bytes([b" the", b" of", b" and", b" to"]))[0].all()
    counts_df = count_tokens(
        table(DOC_SCHEMA, *docs), TOKENIZER_NAMES[0], frequent_lengths
    )
    assert rows(counts_df, "doc_id", "n_tokens") == [
        (doc_id, len(SENTENCEPIECE_PROCESSOR.encode(text))) for doc_id, text in docs
    ]
    assert "Exchange" not in physical_plan(counts_df)


def test_empty_input_returns_no_rows(table):
    assert rows(count_tokens(table(DOC_SCHEMA), TOKENIZER_NAMES[0])) == []


def test_token_counts_query_matches_reference_tokenizer(spark, medium):
    records = read_records(medium, "documents")
    sizes = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            len(SENTENCEPIECE_PROCESSOR.encode(doc["text"])),
        )
        for doc in records
    ]
    assert rows(queries.token_counts(spark, medium)) == sorted(
        (*size, size[2] > 4096) for size in sizes
    )
