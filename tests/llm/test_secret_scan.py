"""All credentials in this file are made up for the tests."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from modelmill.llm import queries
from modelmill.llm.secret_scan import redact_secrets, scan_secrets, window_entropies
from tests.llm.corpus import DOC_SCHEMA, make_edge_case_rows, generate_text
from tests.support import collect_column, physical_plan, rows

FAKE_SECRET = "q8Zr3Lw0XvB7nK2pYt6HdM9sFj4C"
RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
NON_SECRET_TEXTS = [
    "Donaudampfschifffahrtsgesellschaftskapitaen",
    "THEQUICKBROWNFOXJUMPSOVERTHELAZYDOG",
    "AbstractSingletonProxyFactoryBean getElementsByTagNameNS parseHTTPResponseWithJSONBody",
    "base64EncodedStringValue MAX_CONCURRENT_DOWNLOAD_JOBS_2",
    "/usr/local/share/python3/site-packages/numpy_core",
    "3f2b8c1e-9a47-4d06-b5e3-7c81d0f6a294",
    "sha256-q8Zr3Lw0XvB7nK2pYt6HdM9sFj4C",
    "31415926535897932384626",
    "q8Zr3Lw0XvB7EXAMPLEKEY",
    "A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
]


def reference_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def scan_secret_spans(table, texts, **options):
    return collect_column(
        scan_secrets(table(DOC_SCHEMA, *enumerate(texts)), **options),
        "secrets",
        "doc_id",
    )


@given(st.lists(st.integers(0, 5), min_size=8, max_size=60), st.integers(1, 8))
def test_incremental_entropy_matches_shannon_formula(symbols, window):
    windows = [
        Counter(symbols[start : start + window])
        for start in range(len(symbols) - window + 1)
    ]
    expected = [
        -sum(n / window * math.log2(n / window) for n in counts.values())
        for counts in windows
    ]
    assert np.allclose(window_entropies(np.array(symbols), window), expected, atol=1e-6)


def test_detects_full_span_of_random_keys_in_each_alphabet(table):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(200)
    ]
    actual = scan_secret_spans(table, [f"é\U0001f600 {key}." for key in keys])
    assert sum(spans == [("entropy", 3, 35)] for spans in actual) >= 0.98 * len(keys)


def test_allow_list_suppresses_false_positives_but_not_pattern_matches(table):
    assert scan_secret_spans(table, NON_SECRET_TEXTS) == [[]] * len(NON_SECRET_TEXTS)
    assert all(
        scan_secret_spans(
            table, [NON_SECRET_TEXTS[1], NON_SECRET_TEXTS[6]], allow_list=[]
        )
    )
    assert scan_secret_spans(table, [f"token={FAKE_SECRET}"], allow_list=[".*"]) == [
        [("assign", 0, 34)]
    ]


def test_sliding_window_detects_key_in_low_entropy_string(table):
    [[(kind, start, end)]] = scan_secret_spans(
        table, ["z" * 300 + FAKE_SECRET + "z" * 300]
    )
    assert kind == "entropy" and 290 <= start <= 300 and 328 <= end <= 338


def test_redaction_preserves_rows_columns_and_surrounding_text(table):
    filler = generate_text(random.Random(1), 30)
    docs = [
        *make_edge_case_rows(),
        (1, f"\U0001f600 token = {FAKE_SECRET}\ufeff and {FAKE_SECRET}"),
        (None, f"{filler} {FAKE_SECRET} " * 20_000),
    ]
    docs_df = table(
        f"{DOC_SCHEMA}, secrets int", *((*doc, 5) for doc in docs + docs[-2:-1])
    )
    redacted_docs = [(1, "\U0001f600 [ASSIGN]\ufeff and [ENTROPY]")] * 2 + [
        (None, f"{filler} [ENTROPY] " * 20_000)
    ]
    assert Counter(rows(redact_secrets(docs_df))) == Counter(
        (*doc, 5) for doc in make_edge_case_rows() + redacted_docs
    )
    assert "Exchange" not in physical_plan(redact_secrets(docs_df))
    assert (
        rows(redact_secrets(table(DOC_SCHEMA)))
        == rows(scan_secrets(table(DOC_SCHEMA)))
        == []
    )


def test_secrets_query_matches_reference_regexes(spark, table, tmp_path):
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "apikey",
        "toKen",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "é",
    ]
    fragments += [
        "\U0001f600",
        "AKIA",
        "ABCD2345",
        "0a1b2c3d4e5f",
        "abc",
        "token=",
        "secret: ",
    ]
    docs = [
        *make_edge_case_rows(),
        *((doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(1, 2000)),
    ]
    table(DOC_SCHEMA, *docs).write.parquet(f"{tmp_path}/documents.parquet")
    results_by_id = {
        row.doc_id: row for row in queries.secrets(spark, str(tmp_path)).collect()
    }
    for doc_id, text in docs:
        row, spans = results_by_id[doc_id], reference_spans(text)
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert list(row[1:4]) == [
            sum(span.startswith(rule[0]) for span in spans) for rule in RULES
        ]
        assert spans == [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("entropy")
        ]
