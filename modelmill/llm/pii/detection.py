"""Detect PII in a corpus. Candidate generation, scoring and selection run as one projection, with no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from modelmill.llm.batches import whole_text
from modelmill.llm.documents import unused_column_name
from modelmill.llm.pii.candidates import KINDS, find_candidates
from modelmill.llm.pii.model import SpanModel
from modelmill.llm.spans import compute_once, redact, prefix_scan


def find_pii(docs: DataFrame, model: SpanModel, output_col: str = "pii") -> DataFrame:
    """Add a column of PII spans, sorted by start and then kind. Spans validated by a rule are marked ``certain``.

    Rule-validated spans are always included. Other candidates are included if the model accepts them and no
    earlier span already covers them.

    Every row is scanned independently and in full, including duplicate rows and rows without an id. Null or empty
    text yields no spans, and an empty DataFrame stays empty. Existing columns are preserved, except that
    ``output_col`` is overwritten if present.
    """
    accepted = expr(f"filter(`{output_col}`, span -> span.certain OR {model.accepts})")
    spans = compute_once(
        sort_array(transform(accepted, _sort_key)), _drop_covered_spans
    )
    return docs.withColumn(output_col, find_candidates(whole_text("text"))).withColumn(
        output_col, spans
    )


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace spans found by :func:`find_pii` with placeholders such as ``[EMAIL]``, keeping all rows and columns."""
    spans_col = unused_column_name(docs, "pii")
    redacted = compute_once(col(spans_col), lambda spans: redact(col("text"), spans))
    return find_pii(docs, model, spans_col).withColumn("text", redacted).drop(spans_col)


def _sort_key(span: Column) -> Column:
    return struct(
        span.start.alias("start"),
        array_position(lit(list(KINDS)), span.kind).alias("rank"),
        (~span.certain).alias("is_guess"),
        (-span.end).alias("longest_first"),
        span.dropFields("features").alias("span"),
    )


def _drop_covered_spans(ordered: Column) -> Column:
    spans = ordered["span"]

    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span.certain
            | (span.end > zeroifnull(get(max_ends, i - 1))),
        )

    return compute_once(prefix_scan(spans["end"], greatest), filter_spans)
