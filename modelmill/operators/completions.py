"""Post-process language model completions and inference service responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from modelmill.execution import ship_package
from modelmill.functions.prompts import EVALUATION_REFUSALS, STOP_SEQUENCES, is_refusal
from modelmill.functions.replies import (
    extract_reply_text,
    is_simple_reply,
    extract_simple_reply_text,
)
from modelmill.functions.text import before, strip_right


def trim_completions(
    df: DataFrame,
    text_col: str = "prediction",
    output: str = "completion",
    stops: Sequence[str] = STOP_SEQUENCES,
) -> DataFrame:
    """Add the text truncated and right-stripped at each stop sequence in turn. Text with no match is unchanged."""
    completion = col(output)
    df = df.withColumn(output, col(text_col))
    for stop in stops:
        truncated = strip_right(before(completion, stop))
        df = df.withColumn(
            output, when(completion.contains(stop), truncated).otherwise(completion)
        )
    return df


def flag_refusals(
    df: DataFrame,
    text_col: str = "prediction",
    output: str = "is_refusal",
    patterns: Sequence[str] = EVALUATION_REFUSALS,
) -> DataFrame:
    """Add a boolean column that flags completions matching a refusal pattern."""
    return df.withColumn(output, is_refusal(text_col, patterns))


def parse_responses(
    df: DataFrame, body_col: str = "response_body", output: str = "response_text"
) -> DataFrame:
    """Add the generated text from a response body. Invalid JSON yields null; non-string values yield compact JSON."""
    ship_package(df.sparkSession)
    body = col(body_col)
    is_simple = col("_is_usual")
    text = when(is_simple, extract_simple_reply_text(body)).otherwise(
        extract_reply_text(when(~is_simple, body))
    )
    return (
        df.withColumn("_is_usual", is_simple_reply(body))
        .withColumn(output, text)
        .drop("_is_usual")
    )
