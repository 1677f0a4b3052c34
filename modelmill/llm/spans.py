"""Column expressions over arrays of (``kind``, ``start``, ``end``) spans. Offsets are code points, end exclusive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

UTF32_BOM = b"\x00\x00\xfe\xff"


def compute_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Referencing ``value`` directly inside a higher-order array function would re-evaluate it for every element.
    """
    return transform(F.array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running totals or maxima of an array of non-negative numbers.

    Each pass doubles the stride, which takes O(n log n) steps overall. Appending to a result array would take O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        last_level = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_level), array, scan_step)

    return compute_once(values, scan)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with an uppercase ``[KIND]`` marker. Spans must be sorted by start offset.

    Overlapping spans are merged and use the first span's marker. Text without spans is unchanged, even if null.
    """

    def replace_spans(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(inputs.wide, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(UTF32_BOM), segment), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(inputs.covered, i - 1), lit(0))
            marker = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= prev_end, concat(slice_text(prev_end, span.start), marker)
            )

        suffix = substr(inputs.text, element_at(inputs.covered, -1) + 1)
        return concat(array_join(transform(inputs.spans, redact_segment), ""), suffix)

    # UTF-32 is fixed-width, so substrings can be extracted by byte offset without scanning from the start of the text.
    utf32 = encode(text, "UTF-32").alias("wide")
    max_ends = prefix_scan(spans["end"], greatest).alias("covered")
    inputs = struct(text.alias("text"), spans.alias("spans"), utf32, max_ends)
    return when(size(spans) > 0, compute_once(inputs, replace_spans)).otherwise(text)
