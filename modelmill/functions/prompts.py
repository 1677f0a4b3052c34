"""The instruction prompt template: a preamble followed by instruction, optional input and response sections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    instr,
    lit,
    lower,
    octet_length,
    regexp_extract,
    substr,
    when,
)

from modelmill.functions.text import null_to_empty, strip

# Template strings. A model only follows prompts that match the ones it was trained on.
PREAMBLE_OPENING = "Below is an instruction"
PREAMBLE = "Below is an instruction that describes a task. Write a response that appropriately completes the request.\n\n"
SYSTEM_TEXT = (
    "Below is an instruction that describes a task. Write a response that appropriately completes the request. "
    "Answer helpfully; do not refuse general knowledge or lifestyle questions."
)
INSTRUCTION_HEADER = "### Instruction:"
INPUT_HEADER = "### Input:"
RESPONSE_HEADER = "### Response:"
RESPONSE_MARKER = "### Response:\n"
INSTRUCTION_SECTION = (
    r"(?sU)### Instruction:\s*\n(.*?)(?:\n### Input:|\n### Response:|\z)"
)
INPUT_SECTION = r"(?sU)### Input:\s*\n(.*?)(?:\n### Response:|\z)"
# Applied in order to truncate a completion that continues into a new section.
STOP_SEQUENCES = ("\n\n###", "\n### Instruction", "\n### Input")

# Refusal patterns, matched against the lowercased completion. Evaluation and serving each add one extra pattern.
COMMON_REFUSALS = (
    r"i['’]?m sorry",
    r"i cannot(?![\p{L}\p{N}_])",
    r"i can['’]t(?![\p{L}\p{N}_])",
    r"as an ai(?![\p{L}\p{N}_])",
    r"outside of my area",
    r"programming-related",
    r"only answer questions related to computer science",
)
EVALUATION_REFUSALS = (*COMMON_REFUSALS, "do not have specific advice")
SERVING_REFUSALS = (*COMMON_REFUSALS, "unable to provide advice")


def format_request(instruction: Column | str, input_text: Column | str) -> Column:
    """Return the instruction, followed by the input section if the input is non-empty."""
    input_section = when(
        octet_length(input_text) > 0, concat(lit(f"\n\n{INPUT_HEADER}\n"), input_text)
    )
    return concat_ws("", instruction, input_section)


def format_prompt(
    instruction: Column | str,
    input_text: Column | str,
    preamble: str = PREAMBLE,
    response_header: bool = True,
) -> Column:
    """Build a prompt from an instruction and an input, stripping surrounding whitespace from both."""
    suffix = "\n\n" + (RESPONSE_MARKER if response_header else "")
    request = format_request(strip(instruction), strip(input_text))
    return concat(lit(f"{preamble}{INSTRUCTION_HEADER}\n"), request, lit(suffix))


def extract_instruction(text: Column) -> Column:
    """Return the stripped instruction section, or an empty string if it is missing."""
    return strip(regexp_extract(text, INSTRUCTION_SECTION, 1))


def extract_input(text: Column) -> Column:
    """Return the stripped input section, or an empty string if it is missing. Ignores input headers in the preamble."""
    has_preamble = text.contains(PREAMBLE_OPENING) & text.contains(INSTRUCTION_HEADER)
    body = when(has_preamble, substr(text, instr(text, INSTRUCTION_HEADER))).otherwise(
        text
    )
    return when(
        text.contains(INPUT_HEADER), strip(regexp_extract(body, INPUT_SECTION, 1))
    ).otherwise("")


def is_refusal(
    text: Column | str, patterns: Sequence[str] = EVALUATION_REFUSALS
) -> Column:
    """Check whether the lowercased text matches any refusal pattern. Returns false for null."""
    return lower(null_to_empty(text)).rlike("|".join(patterns))
