"""Extract generated text from a model service's JSON reply.

Simple replies are fully matched by a regex and handled in the JVM. The rest are parsed in Python, because Spark's
JSON path functions accept malformed documents and its variant type reorders keys. The Python parser preserves
number literals verbatim and has no limit on precision or nesting depth.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    get_json_object,
    lit,
    regexp_extract,
)

# Reply keys: the wrapper key, and the keys that can hold the text, in priority order.
WRAPPER_KEY = "predictions"
TEXT_KEYS = ("generated_text", "output", "text")

SPACE = r"[ \t\n\r]*+"
STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
TOKEN = re.compile(
    rf"{SPACE}({STRING}|{NUMBER}|true|false|null|[\[\]{{}}:,]){SPACE}|(?s:.+)"
)
EMPTY_VALUE = re.compile(r'null|false|""|\[]|{}|-?0(?:\.0+)?(?:[eE].+)?')
LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")

# A string or string array, at the top level or as a wrapper's only field. Escaped surrogates fall back to Python.
_PLAIN_STRING = STRING.replace(r"\\u", r"\\u(?![dD][89a-fA-F])")
_STRING_OR_ARRAY = rf"(?:{_PLAIN_STRING}|\[{SPACE}{_PLAIN_STRING}{SPACE}(?:,{SPACE}{STRING}{SPACE})*+\])"
SIMPLE_REPLY = rf'\A{SPACE}(?:{_STRING_OR_ARRAY}|\{{{SPACE}"{WRAPPER_KEY}"{SPACE}:{SPACE}{_STRING_OR_ARRAY}{SPACE}\}}){SPACE}\z'
FIRST_STRING_VALUE = rf'\A(?:[^"]*\{{[^:]++)?[^"]*+({STRING})'


def is_simple_reply(body: Column) -> Column:
    return body.rlike(SIMPLE_REPLY)


def extract_simple_reply_text(body: Column) -> Column:
    """Extract the text from a reply that satisfies :func:`is_simple_reply`."""
    return get_json_object(
        concat(lit("["), regexp_extract(body, FIRST_STRING_VALUE, 1), lit("]")), "$[0]"
    )


def extract_reply_text(body: Column) -> Column:
    """Extract the text from any reply. Returns null for invalid JSON, and compact JSON for a non-string value."""

    @arrow_udf("string")
    def reply_texts(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [parse_reply_text(body) if body else None for body in bodies.to_pylist()],
            pa.string(),
        )

    return reply_texts(body)


def parse_reply_text(body: str) -> str | None:
    tokens = TOKEN.findall(body)
    ends = _find_value_ends(tokens)
    if ends is None:
        return None

    def iter_fields(start: int) -> Iterator[tuple[str, int]]:
        key_idx = start + 1
        while tokens[start] == "{" and key_idx < ends[start] - 1:
            yield json.loads(tokens[key_idx]), key_idx + 2
            key_idx = ends[key_idx + 2] + 1

    def to_compact_json(start: int) -> str:
        parts = tokens[start : ends[start]]
        return "".join(
            json.dumps(json.loads(part), ensure_ascii=False) if "\\" in part else part
            for part in parts
        )

    value_idx = 0
    while WRAPPER_KEY in (fields := dict(iter_fields(value_idx))):
        value_idx = fields[WRAPPER_KEY]
    if tokens[value_idx] == "[" and tokens[value_idx + 1] != "]":
        value_idx += 1
    candidates = (fields[name] for name in TEXT_KEYS if name in fields)
    value_idx = next(
        (
            start
            for start in candidates
            if not EMPTY_VALUE.fullmatch(to_compact_json(start))
        ),
        value_idx,
    )
    text = (
        json.loads(tokens[value_idx])
        if tokens[value_idx].startswith('"')
        else to_compact_json(value_idx)
    )
    # JSON escapes can produce lone surrogates, which UTF-8 cannot encode.
    return LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)


def _find_value_ends(tokens: list[str]) -> list[int] | None:
    """Map each value's start index to its exclusive end. Returns ``None`` unless the tokens form one JSON value."""
    ends = list(range(1, len(tokens) + 1))
    stack = []
    expected = "value"
    for i, token in enumerate(tokens):
        open_bracket = tokens[stack[-1]] if stack else None
        if (open_bracket, token) in (("[", "]"), ("{", "}")) and (
            expected == "," or stack[-1] == i - 1
        ):
            ends[stack.pop()], expected = i + 1, ","
        elif expected == "value" and token in ("[", "{"):
            stack.append(i)
            expected = "key" if token == "{" else "value"
        elif expected == "value" and token not in ("", "]", "}", ":", ","):
            expected = ","
        elif expected == "key" and token.startswith('"'):
            expected = ":"
        elif token == expected and open_bracket:
            expected = "key" if (open_bracket, token) == ("{", ",") else "value"
        else:
            return None
    return ends if expected == "," and not stack else None
