import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelmill.llm import queries
from modelmill.llm.tokens import dac
from modelmill.llm.tokens.store import (
    to_arrow_uri,
    open_shard,
    read_token_store,
    lookup_tokens,
    write_token_store,
)
from tests.llm.corpus import (
    DOC_SCHEMA,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support import read_records, rows

TOKENIZER = "word_bpe_49k.json"


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 150_000),
    st.sampled_from([1, 2, 255, 256, 257, 5000, 200_000]),
    st.floats(1.01, 3),
)
def test_dac_round_trip_and_random_access(size, vocab_size, skew):
    rng = np.random.default_rng(size)
    ids = (rng.zipf(skew, size) % vocab_size).astype(np.uint32)
    codes = dac.encode(ids)
    positions = rng.permutation(size)
    assert (dac.decode(codes) == ids).all()
    assert (dac.access(codes, positions) == ids[positions]).all()


def test_frequent_ids_take_fewer_bits():
    ids = (np.random.default_rng(0).zipf(1.3, 500_000) * 7919 % 50_000).astype(
        np.uint32
    )
    codes = dac.encode(ids)
    assert len(codes["widths"]) > 1
    assert sum(array.nbytes for array in codes.values()) < 1.2 * len(ids)
    with pytest.raises(IndexError):
        dac.access(codes, [len(ids)])


def test_sharded_store_supports_full_scan_and_position_lookup(spark, table, tmp_path):
    rng = random.Random(0)
    store_dir = str(tmp_path / "störe 1")
    docs = sorted(
        [
            *make_edge_case_rows(),
            *((doc_id, generate_text(rng, 50)) for doc_id in range(1, 200)),
        ],
        key=lambda doc: doc[0],
    )
    docs = [(None, "no id"), *docs]
    docs_df = table(
        f"{DOC_SCHEMA}, start int",
        *((*doc, 0) for doc in rng.sample(docs + docs[:9], len(docs) + 9)),
    )
    assert (
        write_token_store(docs_df, store_dir, TOKENIZER, 2, shard_tokens=1000).count()
        > 20
    )
    # Simulate a partial shard left by a lost executor, which is not listed in the manifest.
    (tmp_path / "störe 1" / "shards" / "000000-000000-torn.dac").write_bytes(
        b"made-up torn file"
    )

    token_ids = [reference_token_ids(text) + [2] for _, text in docs]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for doc, start, ids in zip(docs, starts, token_ids)
    ]
    assert rows(read_token_store(spark, store_dir)) == expected

    stream = [token for ids in token_ids for token in ids]
    positions = [0, 0, len(stream) - 1, *rng.sample(range(len(stream)), 500)]
    positions_df = table(
        "position long",
        *((position,) for position in [*positions, -1, len(stream), None]),
    )
    assert rows(lookup_tokens(positions_df, store_dir)) == sorted(
        (position, stream[position]) for position in positions
    )

    with pytest.raises(FileExistsError):
        write_token_store(docs_df, store_dir, TOKENIZER, 2)
    with pytest.raises(ValueError, match="not a token shard"):
        open_shard(
            (tmp_path / "störe 1" / "shards" / "000000-000000-torn.dac").as_uri()
        )


def test_converts_hadoop_uris_to_arrow_uris():
    assert (
        to_arrow_uri("s3a://bucket/s3a:/stö%20re") == "s3://bucket/s3a:/st%C3%B6%20re"
    )
    assert to_arrow_uri("hdfs://user@host:8020/store") == "hdfs://user@host:8020/store"


def test_empty_input_produces_empty_store(spark, table, tmp_path):
    assert rows(write_token_store(table(DOC_SCHEMA), str(tmp_path), TOKENIZER, 2)) == []
    assert rows(read_token_store(spark, str(tmp_path))) == []
    assert rows(lookup_tokens(table("position long", (0,)), str(tmp_path))) == []


def test_stored_tokens_query_matches_reference_tokenizer(spark, small):
    expected, start = [], 0
    for doc in sorted(read_records(small, "documents"), key=lambda doc: doc["doc_id"]):
        ids = np.array(reference_token_ids(doc["text"]) + [2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows(queries.stored_tokens(spark, small)) == expected
