"""Detect credentials in text using known patterns and entropy.

Pattern matches are always reported. In addition, any long run of a single character class is a candidate and is
scanned with a sliding window. If a window's Shannon entropy reaches the class's threshold, the candidate is reported
as a likely key unless it matches the allow list.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from modelmill.llm.batches import lengths_to_offsets, map_texts
from modelmill.llm.documents import unused_column_name
from modelmill.llm.spans import redact

Span = tuple[str, int, int]


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet (the body of a regex character class) with its window size and entropy threshold."""

    characters: str
    window: int
    min_bits: float


# Largest alphabet first. A single random window meets its threshold at least 97% of the time, and longer keys
# contain many windows.
CHARACTER_CLASSES = (
    CharacterClass("A-Za-z0-9+/_-", window=20, min_bits=3.7),
    CharacterClass("A-Z2-7", window=20, min_bits=3.4),
    CharacterClass("0-9A-Fa-f", window=24, min_bits=3.0),
)

_NAME_PART = r"(?:[A-Z]{0,5}[a-z]{3,}+[0-9]{0,4}+|[A-Z][a-z]{1,2}+|(?<![A-Za-z0-9])[a-z]++)*+[A-Z]*+[0-9]*+"
ALLOW_LIST = (
    rf"{_NAME_PART}(?:[/_+-]++{_NAME_PART})*+",  # Words, numbers, identifiers and paths.
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs.
    r"sha(?:1|256|384|512)-.*",  # Integrity digests of packages and scripts.
    r"(?i).*?(?:example|placeholder|changeme|xxxxxxxx|abcdefghijkl|0123456789).*",  # Placeholders and alphabets.
)

ASSIGNMENT = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=]"""
MIN_ASSIGNED_LENGTH = 6
PATTERNS = {
    "assign": re.compile(
        rf"""{ASSIGNMENT} *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
FIXED_POINT_SCALE = 1 << 24


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column of ``assign``, ``access``, ``hex`` and ``entropy`` spans, which may overlap.

    Spans are sorted by start offset, with ties broken by kind in the order above. An entropy candidate is skipped if
    it fully matches a pattern in ``allow_list``; the allow list never applies to the other three kinds.

    Each row is scanned independently, including duplicates and rows with a null id. Null or empty text has no spans,
    long text is not truncated, and empty input produces an empty result. Other columns are preserved, but an
    existing ``secrets`` column is overwritten.
    """
    return docs.withColumn("secrets", _secret_spans(classes, allow_list))


def redact_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace spans found by :func:`scan_secrets` with markers such as ``[ASSIGN]``, keeping all rows and columns."""
    spans_col = unused_column_name(docs, "secrets")
    with_spans = docs.withColumn(spans_col, _secret_spans(classes, allow_list))
    return with_spans.withColumn("text", redact(col("text"), col(spans_col))).drop(
        spans_col
    )


def window_entropies(symbols: np.ndarray, window: int) -> np.ndarray:
    """Return the Shannon entropy, in bits per symbol, of each sliding window of ``window`` symbols.

    The entropy is log2(window) - sum(c log2 c) / window over the symbol counts c. Each step changes two counts by
    one, so the sum is updated incrementally by adding the entering symbol's delta and subtracting the leaving
    symbol's. Sums use fixed-point arithmetic to avoid accumulating rounding error on long inputs.
    """
    counts = np.arange(window + 1)
    deltas = np.diff(
        np.round(counts * np.log2(np.maximum(counts, 1)) * FIXED_POINT_SCALE).astype(
            np.int64
        )
    )
    # Sort by (symbol, position) so that a symbol's occurrences within a window form a short contiguous range.
    order = np.argsort(symbols, kind="stable")
    keys = symbols[order].astype(np.int64) * (len(symbols) + window) + order
    ranks = np.arange(len(symbols))
    entering = np.empty_like(ranks)
    leaving = np.empty_like(ranks)
    entering[order] = deltas[ranks - np.searchsorted(keys, keys - window + 1)]
    leaving[order] = deltas[np.searchsorted(keys, keys + window) - ranks - 1]
    return np.log2(window) - (
        lengths_to_offsets(entering)[window:] - lengths_to_offsets(leaving)[:-window]
    ) / (window * FIXED_POINT_SCALE)


def _secret_spans(
    classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    allow_patterns = [re.compile(pattern) for pattern in allow_list]
    prefilters = [
        f"(?i:{ASSIGNMENT})",
        PATTERNS["access"].pattern,
        PATTERNS["hex"].pattern,
        *map(_candidate_pattern, classes),
    ]

    def scan_batch(texts: pa.Array) -> pa.Array:
        # Prefilter with Arrow's regex engine, which rules out most texts much faster than Python can search them.
        has_match = np.any(
            [pc.match_substring_regex(texts, pattern) for pattern in prefilters], axis=0
        )
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(has_match):
            text = texts[row].as_py()
            spans[row] = sorted(
                [
                    *_find_pattern_spans(text),
                    *_find_high_entropy_spans(text, classes, allow_patterns),
                ],
                key=lambda span: span[1],
            )
        return pa.array(spans, SPANS_TYPE)

    return map_texts(
        scan_batch, "array<struct<kind: string, start: int, end: int>>", "text"
    )


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, pattern in PATTERNS.items():
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[1]) >= MIN_ASSIGNED_LENGTH:
                yield kind, *match.span()


def _find_high_entropy_spans(
    text: str, classes: Sequence[CharacterClass], allow_patterns: Sequence[re.Pattern]
) -> Iterator[Span]:
    """Yield the span from each candidate's first high-entropy window to its last.

    Candidates contained in an already reported or allow-listed span are skipped.
    """
    is_covered = np.zeros(len(text), bool)
    for char_class in classes:
        for match in re.finditer(_candidate_pattern(char_class), text):
            if is_covered[match.start() : match.end()].all():
                continue
            if any(pattern.fullmatch(match[0]) for pattern in allow_patterns):
                is_covered[match.start() : match.end()] = True
                continue
            symbols = np.frombuffer(match[0].encode("utf-32-le"), "<u4")
            hits = match.start() + np.flatnonzero(
                window_entropies(symbols, char_class.window) >= char_class.min_bits
            )
            if len(hits):
                # Include any prefix or suffix shorter than a window: it cannot be ruled out as part of the key.
                start = int(hits[0])
                end = int(hits[-1]) + char_class.window
                start = (
                    match.start()
                    if start - match.start() < char_class.window
                    else start
                )
                end = match.end() if match.end() - end < char_class.window else end
                is_covered[start:end] = True
                yield "entropy", start, end


def _candidate_pattern(kind: CharacterClass) -> str:
    return f"[{kind.characters}]{{{kind.window},}}"
