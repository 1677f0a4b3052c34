"""Test response parsing against the stdlib JSON parser and on inputs exceeding its limits. All data is synthetic."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from modelmill.functions.replies import is_simple_reply, parse_reply_text
from modelmill.operators.completions import parse_responses
from tests.support import collect_column

JSON_KEYS = st.sampled_from(
    ["predictions", "generated_text", "output", "text", "other"]
)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-2, 2)
    | st.text('a"\\\né\U0001f600', max_size=3),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(JSON_KEYS, children, max_size=3),
)
JSON_FRAGMENTS = [
    "{",
    "}",
    "[",
    "]",
    ":",
    ",",
    '"a"',
    '"text"',
    "1",
    "01",
    "-",
    "null",
    " ",
    '"',
    "NaN",
]


def plain_text(body):
    try:
        value = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    while isinstance(value, dict) and "predictions" in value:
        value = value["predictions"]
    if isinstance(value, dict):
        value = (
            value.get("generated_text")
            or value.get("output")
            or value.get("text")
            or value
        )
    elif isinstance(value, list) and value:
        value = value[0]
    return (
        value
        if isinstance(value, str)
        else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    )


def parse_response_bodies(table, bodies):
    return collect_column(
        parse_responses(table("id int, response_body string", *enumerate(bodies))),
        "response_text",
    )


@settings(max_examples=500)
@given(JSON_VALUES, st.sampled_from([None, 1]))
def test_parser_matches_reference_on_valid_json(value, indent):
    body = json.dumps(value, indent=indent)
    assert parse_reply_text(body) == plain_text(body)


def test_parser_returns_text_only_for_valid_json():
    rng = random.Random(0)
    for body in (
        "".join(rng.choices(JSON_FRAGMENTS, k=rng.randint(0, 6))) for _ in range(50_000)
    ):
        assert (parse_reply_text(body) is None) == (plain_text(body) is None), body


def test_parser_handles_arbitrary_precision_numbers_and_deep_nesting(table):
    expected_by_body = {
        "[1e400]": "1e400",
        '{"score": 0.12345678901234567890123, "output": -0.0e3}': '{"score":0.12345678901234567890123,"output":-0.0e3}',
        '{"id": ' + "7" * 5000 + ', "text": "long"}': "long",
        '{"predictions":' * 20_000 + '["deep"]' + "}" * 20_000: "deep",
        '["\\ud83d"]': "\N{REPLACEMENT CHARACTER}",
    }
    assert parse_response_bodies(table, expected_by_body) == list(
        expected_by_body.values()
    )


def test_jvm_fast_path_matches_reference_parser(table):
    texts = [
        "",
        "null",
        " a ",
        '{"a": [1]}',
        'quote " and \\ and /',
        "\n\t\x00\x7f",
        "é 家",
        "\\n" * 100_000,
        "x:{",
    ]
    values = [
        value
        for text in texts
        for value in (text, [text], [text, "b"], {"predictions": [text]})
    ]
    bodies = [
        json.dumps(value, indent=indent, ensure_ascii=not indent)
        for value in values
        for indent in (None, 2)
    ]
    assert table("body string", *zip(bodies)).filter(
        is_simple_reply(col("body"))
    ).count() == len(bodies)
    bodies += ['["a"', '["a"] x', '["a\nb"]', '["a",]']
    bodies += ['{"predictions": ["a"], "predictions": "b"}', '"\\ud83d\\ude00"']
    assert parse_response_bodies(table, bodies) == list(map(plain_text, bodies))
