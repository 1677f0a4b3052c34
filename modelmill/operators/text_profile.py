"""Descriptive statistics for an instruction corpus.

Exact quantiles are computed from record counts per length. That table stays small, because d distinct lengths
require at least d * (d - 1) / 2 characters, and neither text nor per-record values need to be shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    lower,
    percentile_approx,
    sha2,
    split,
    struct,
    unhex,
)

from modelmill.execution import coalesce_to_task_slots
from modelmill.functions.text import (
    ASCII_WHITE_SPACE_RUN,
    has_content,
    null_to_empty,
    word_count,
)
from modelmill.operators.ordering import rank_top_n

# Maps each text field to the prefix of its derived columns.
FIELD_PREFIXES = {
    "instruction": "instruction",
    "input_text": "input",
    "output_text": "output",
    "full_text": "text",
}
TEXT_FIELDS = tuple(FIELD_PREFIXES)
# Quantiles reported in the corpus profile, as (output column, field, percentile).
PROFILE_QUANTILES = (
    ("instruction_len_median", "instruction", 50),
    ("output_len_median", "output_text", 50),
    ("text_len_median", "full_text", 50),
    ("output_len_p95", "output_text", 95),
)


def add_text_lengths(
    df: DataFrame,
    prefixes: Mapping[str, str] = FIELD_PREFIXES,
    input_column: str = "input_text",
) -> DataFrame:
    """Add ``<prefix>_len`` and ``<prefix>_words`` for each field, and ``has_input``. Nulls are treated as empty."""
    columns = {}
    for field, prefix in prefixes.items():
        columns[f"{prefix}_len"] = length(null_to_empty(field))
        columns[f"{prefix}_words"] = word_count(field)
    return df.withColumns({**columns, "has_input": has_content(input_column)})


def filter_has_input(
    df: DataFrame, present: bool = True, input_column: str = "input_text"
) -> DataFrame:
    """Keep records with non-blank input, or those with blank input if ``present`` is false."""
    return df.filter(has_content(input_column) == present)


def find_duplicates(df: DataFrame, column: str = "instruction") -> DataFrame:
    """Return the exact duplicate values of ``column``, with their counts in ``n_records``."""
    return df.groupBy(column).agg(count("*").alias("n_records")).filter("n_records > 1")


def top_words(df: DataFrame, n: int = 25, column: str = "instruction") -> DataFrame:
    """Return the ``n`` most frequent lowercased words. Punctuation and stop words are not removed."""
    words = df.select(
        explode(split(lower(column), ASCII_WHITE_SPACE_RUN)).alias("word")
    )
    counts = (
        words.filter("word != ''")
        .groupBy("word")
        .agg(count("*").alias("n_occurrences"))
    )
    return rank_top_n(counts, n, "n_occurrences", "word").select(
        "word", "rank", "n_occurrences"
    )


def length_quantiles(
    df: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    fields: Sequence[str] = TEXT_FIELDS,
) -> DataFrame:
    """Compute exact percentiles per field: the smallest ``length`` with at least ``pct``% of records at or below it."""
    return (
        _length_counts(df, fields)
        .withColumn("pct", explode(lit(list(percentiles))))
        .filter("100 * n_at_most >= pct * n_all")
        .groupBy("field_name", "pct")
        .agg(F.min("length").alias("length"), F.max("n_all").alias("n_records"))
    )


def approx_length_quantiles(
    df: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    fields: Sequence[str] = TEXT_FIELDS,
    rank_error: float = 1e-4,
) -> DataFrame:
    """Compute approximate length percentiles per field, with a relative rank error of at most ``rank_error``.

    Each task emits one sketch per field, whose size depends on the error bound rather than on the lengths.
    """
    probs = [percentile / 100 for percentile in percentiles]
    accuracy = round(2 / rank_error)
    sketches = [
        percentile_approx(length(null_to_empty(field)), probs, accuracy).alias(field)
        for field in fields
    ]
    summary = coalesce_to_task_slots(df).agg(count("*").alias("n_records"), *sketches)
    quantiles = inline(arrays_zip(lit(list(percentiles)), "lengths")).alias(
        "pct", "approx_len"
    )
    unpivoted = summary.filter("n_records > 0").unpivot(
        "n_records", list(fields), "field_name", "lengths"
    )
    return unpivoted.select("field_name", quantiles, "n_records")


def length_histogram(
    df: DataFrame,
    fields: Sequence[str] = TEXT_FIELDS,
    bin_width: int = 50,
    clip_percentile: int = 99,
) -> DataFrame:
    """Count records per field and length bin, excluding lengths above the field's percentile cutoff ``clip_len``."""
    clip_sql = f"min(if(100 * n_at_most >= {clip_percentile} * n_all, length, NULL)) OVER (PARTITION BY field_name)"
    return (
        _length_counts(df, fields)
        .withColumn("clip_len", expr(clip_sql))
        .filter("length <= clip_len")
        .groupBy("field_name", expr(f"length - length % {bin_width} AS bin_start"))
        .agg(F.sum("count").alias("n_records"), F.max("clip_len").alias("clip_len"))
    )


def text_profile(df: DataFrame) -> DataFrame:
    """Return a one-row profile: row count, duplicate instructions, empty input percentage and length quantiles.

    All values are zero for an empty DataFrame.
    """
    digests = df.select(unhex(sha2("instruction", 256)).alias("digest"))
    quantiles = [
        expr(
            f"coalesce(min(length) FILTER (WHERE field_name = '{field}' "
            f"AND 100 * n_at_most >= {percentile} * n_all), 0) AS {name}"
        )
        for name, field, percentile in PROFILE_QUANTILES
    ]
    length_counts = _length_counts(
        df, sorted({field for _, field, _ in PROFILE_QUANTILES})
    )
    scalar_subqueries = {
        "n_repeated_instructions": find_duplicates(digests, "digest")
        .agg(count("*"))
        .scalar(),
        "quantiles": length_counts.agg(struct(*quantiles)).scalar(),
    }
    totals = df.agg(
        count("*").alias("n_rows"),
        count_if(~has_content("input_text")).alias("n_empty"),
    )
    return totals.withColumns(scalar_subqueries).selectExpr(
        "n_rows",
        "n_repeated_instructions",
        "coalesce(rint(try_divide(10000 * n_empty, n_rows)) / 100, 0d) AS empty_input_pct",
        "quantiles.*",
    )


def _length_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    lengths = df.select(
        *[length(null_to_empty(field)).alias(field) for field in fields]
    )
    counts = (
        lengths.unpivot([], list(fields), "field_name", "length")
        .groupBy("field_name", "length")
        .count()
    )
    return counts.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY field_name ORDER BY length) AS n_at_most",
        "sum(count) OVER (PARTITION BY field_name) AS n_all",
    )
