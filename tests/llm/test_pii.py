"""All personal data in this file is made up for the tests."""

import random
import re

import pytest
from pyspark.sql.functions import size

from modelmill.llm.pii.detection import find_pii, redact_pii
from modelmill.llm.pii.examples import generate_synthetic_examples
from modelmill.llm.pii.model import calibrate, fit_span_model
from tests.llm.corpus import DOC_SCHEMA, make_edge_case_rows, generate_text
from tests.support import collect_column, physical_plan, read_records, rows

REDACTION_CASES = {
    "Write to jo.doe@example.org or jo [at] example [dot] org.": "Write to [EMAIL] or [EMAIL].",
    "Call (415) 555-0134, +44 20 7946 0958 or phone 4155550134.": "Call [PHONE], [PHONE] or phone [PHONE].",
    "\U0001f600 4111111111111111 5500005555555559 paid": "\U0001f600 [CARD] [CARD] paid",
    "from 192.0.2.17 and 2001:db8::8a2e:370:7334": "from [IP] and [IP]",
    "SSN 219-09-9999, born 12/03/1984": "SSN [SSN], born [BIRTHDATE]",
    "pay DE89 3704 0044 0532 0130 00 today": "pay [IBAN] today",
}
NON_PII_TEXTS = [
    "order 4155550134 was shipped",
    "published 12/03/1984 and again 1990-2005",
    "it took 1700000000123 ms, from 12:30:45",
    "ISBN 978-3-161-48410-0 costs 1 234 567 EUR",
    "pi is 3.14159265 in version 300.400.500.600",
]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def digits(value):
    return re.sub("[^0-9]", "", value)


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and is_luhn_valid(digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def rule_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_spans_marked_certain_match_reference_rules(table, model, small):
    rng = random.Random(0)
    fragments = [*"0129..@@+- ()_a\né\U0001f600", "255", "256", "007", "1.2.", "b.cd"]
    fragments += ["4111111111111111", "4111 1111", "+1 555"]
    texts = [text for _, text in make_edge_case_rows()] + [
        doc["text"] for doc in read_records(small, "documents")
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(4000)] + [
        "a@b.c_x@y.z",
        "1.2.3.4.5.6.7.8",
        "0" * 14,
    ]
    actual = collect_column(
        find_pii(table(DOC_SCHEMA, *enumerate(texts)), model), "pii", "doc_id"
    )
    assert [[span[:3] for span in spans if span.certain] for spans in actual] == list(
        map(rule_spans, texts)
    )
    assert {
        span.kind for spans in actual for span in spans if span.certain
    } == RULES.keys()


def test_redaction_uses_format_and_context(table, model):
    redacted_df = redact_pii(
        table(DOC_SCHEMA, *enumerate([*REDACTION_CASES, *NON_PII_TEXTS])), model
    )
    assert collect_column(redacted_df, "text", "doc_id") == [
        *REDACTION_CASES.values(),
        *NON_PII_TEXTS,
    ]


def test_precision_and_recall_on_held_out_examples(spark, model):
    pii_df = find_pii(generate_synthetic_examples(spark, 3000, seed=1), model)
    counts = {
        row[:2]: row[2]
        for row in pii_df.groupBy(size("spans") > 0, size("pii") > 0).count().collect()
    }
    assert counts[True, True] > 20 * counts.get((True, False), 0)
    assert counts[True, True] > 15 * counts.get((False, True), 0)


def test_higher_target_probability_raises_threshold(table):
    positives_by_margin = {-2.0: 0, 0.0: 4, 1.0: 7, 2.0: 10}
    labelled = [
        (("ip", margin), float(i < n_pos))
        for margin, n_pos in positives_by_margin.items()
        for i in range(10)
    ]
    candidates_df = table(
        "span struct<kind: string, margin: double>, label double",
        *labelled,
        (("ssn", 3.0), 0.0),
    )
    assert calibrate(candidates_df, "span.margin", 0.3) == {"ip": -1.0, "ssn": 4.0}
    assert calibrate(candidates_df, "span.margin", 0.9) == {"ip": 1.5, "ssn": 4.0}


def test_redaction_handles_long_strings_and_many_spans(table, model):
    texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "x@" + "y." * 100_000 + "z",
        "10.0.0.1 and " * 10_000,
    ]
    assert collect_column(
        redact_pii(table(DOC_SCHEMA, *enumerate(texts)), model), "text", "doc_id"
    ) == [
        *texts[:2],
        "[EMAIL]",
        "[IP] and " * 10_000,
    ]


def test_redaction_handles_edge_cases_without_shuffle_or_python_udfs(
    spark, table, model, tmp_path
):
    docs = [
        (None, None, 1),
        (1, "", 2),
        (2, "a@b.cd", 3),
        (2, "a@b.cd", 3),
        (3, generate_text(random.Random(1), 500), None),
    ]
    table(f"{DOC_SCHEMA}, pii int", *docs).write.parquet(str(tmp_path / "docs"))
    redacted_df = redact_pii(spark.read.parquet(str(tmp_path / "docs")), model)
    assert rows(redacted_df) == [
        *docs[:2],
        (2, "[EMAIL]", 3),
        (2, "[EMAIL]", 3),
        docs[4],
    ]
    assert not re.search("Exchange|Python|Arrow|Pandas", physical_plan(redacted_df))
    assert rows(find_pii(table(DOC_SCHEMA), model)) == []


def test_fit_raises_without_candidate_spans(table):
    with pytest.raises(ValueError, match="nothing"):
        fit_span_model(
            table(
                "text string, spans array<struct<kind: string, start: int, end: int>>",
                (None, None),
            )
        )
