"""Building, parsing and normalizing prompts over whole tables, with native expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from modelmill.functions.prompts import (
    INSTRUCTION_HEADER,
    PREAMBLE,
    RESPONSE_HEADER,
    RESPONSE_MARKER,
    format_prompt,
    extract_input,
    extract_instruction,
)
from modelmill.functions.text import after, before, null_to_empty, strip, strip_left


def build_prompts(
    df: DataFrame,
    preamble: str = PREAMBLE,
    response_header: bool = True,
    instruction: str = "instruction",
    input_text: str = "input_text",
) -> DataFrame:
    """Add the ``prompt`` made from each record's instruction and optional input."""
    return df.withColumn(
        "prompt", format_prompt(instruction, input_text, preamble, response_header)
    )


def parse_prompts(
    df: DataFrame, text: Column | str = "prompt", bare_as_instruction: bool = False
) -> DataFrame:
    """Add ``parsed_instruction`` and ``parsed_input``, which are empty where a section is missing.

    ``is_bare`` marks a text without an instruction header. Clients send those, and with
    ``bare_as_instruction`` the whole text is then the instruction.
    """
    source = col("_source")
    is_bare = ~source.contains(INSTRUCTION_HEADER)
    instruction = extract_instruction(source)
    if bare_as_instruction:
        instruction = when(is_bare, strip(source)).otherwise(instruction)
    parsed = {
        "parsed_instruction": instruction,
        "parsed_input": extract_input(source),
        "is_bare": is_bare,
    }
    return (
        df.withColumn("_source", null_to_empty(text))
        .withColumns(parsed)
        .drop("_source")
    )


def extract_references(
    df: DataFrame, text: str = "full_text", output: str = "reference_text"
) -> DataFrame:
    """Add the wanted answer: all that follows the first response marker, stripped; empty without a marker."""
    return df.withColumn(output, strip(after(text, RESPONSE_MARKER)))


def parse_records(df: DataFrame, text: str = "full_text") -> DataFrame:
    """Add ``parsed_instruction``, ``parsed_input`` and ``parsed_response`` of a formatted training text."""
    parsed = parse_prompts(df, strip(before(strip(text), RESPONSE_MARKER))).drop(
        "is_bare"
    )
    return extract_references(parsed, text, "parsed_response")


def build_generation_prompts(
    df: DataFrame,
    text: str = "full_text",
    instruction: str = "instruction",
    input_text: str = "input_text",
) -> DataFrame:
    """Add the ``prompt`` as it was trained on: the text up to its response marker.

    Where the text has no marker, ``from_text`` is false and the prompt is built from the record's fields.
    """
    from_text = col("_stripped").contains(RESPONSE_MARKER)
    prompt = when(from_text, _truncate_after_marker("_stripped")).otherwise(
        format_prompt(instruction, input_text)
    )
    stripped = df.withColumn("_stripped", strip(null_to_empty(text)))
    return stripped.withColumns({"prompt": prompt, "from_text": from_text}).drop(
        "_stripped"
    )


def eval_pairs(df: DataFrame, text: str = "full_text") -> DataFrame:
    """Cut each training text into ``prompt`` and ``reference_text``, dropping those without an answer."""
    answered = df.filter(col(text).rlike(rf"(?U){RESPONSE_MARKER}\s*+\S"))
    return extract_references(
        answered.withColumn("prompt", _truncate_after_marker(strip_left(text))), text
    )


def normalize_prompts(df: DataFrame, text: str = "prompt") -> DataFrame:
    """Add ``normalized_prompt``: a client prompt in the training format, ending in one response marker.

    A prompt that ``was_complete``, with both headers, is cut after its response header. Any other is rebuilt
    from the columns of :func:`parse_prompts`, which are added too.
    """
    prompt = null_to_empty(text)
    was_complete = prompt.contains(INSTRUCTION_HEADER) & prompt.contains(
        RESPONSE_HEADER
    )
    cut = concat(strip_left(before(prompt, RESPONSE_HEADER)), lit(RESPONSE_MARKER))
    normalized = when(was_complete, cut).otherwise(
        format_prompt("parsed_instruction", "parsed_input")
    )
    parsed = parse_prompts(df, text, bare_as_instruction=True)
    return parsed.withColumns(
        {"normalized_prompt": normalized, "was_complete": was_complete}
    )


def _truncate_after_marker(text: Column | str) -> Column:
    return concat(before(text, RESPONSE_MARKER), lit(RESPONSE_MARKER))
