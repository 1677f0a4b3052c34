"""Convert instruction records to chat messages and render chats as model input strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    struct,
    transform,
    when,
)

from modelmill.functions.prompts import RESPONSE_HEADER, SYSTEM_TEXT, format_request
from modelmill.functions.text import null_to_empty
from modelmill.operators.prompts import normalize_prompts, parse_records

# Message prefix and suffix for each role.
ROLE_AFFIXES = {
    "system": ("", ""),
    "user": ("### Instruction:\n", ""),
    "assistant": ("### Response:\n", "\n<|EOT|>"),
}
PROMPT_MODES = ("given", "plain", "chat")


@dataclass(frozen=True)
class ChatFormat:
    """A template for rendering a chat as one string. Messages whose role is not in ``role_affixes`` are skipped."""

    start_token: str = "<|endoftext|>"
    system_text: str = SYSTEM_TEXT
    role_affixes: Mapping[str, tuple[str, str]] = field(
        default_factory=ROLE_AFFIXES.copy
    )
    generation_suffix: str = RESPONSE_HEADER

    def render(
        self, messages: Column | str, add_generation_prompt: bool = False
    ) -> Column:
        def render_message(message: Column) -> Column:
            content = null_to_empty(message["content"])
            role_cases = [
                when(message["role"] == role, concat(lit(prefix), content, lit(suffix)))
                for role, (prefix, suffix) in self.role_affixes.items()
            ]
            return coalesce(*role_cases)

        turns = array_join(transform(messages, render_message), "")
        generation_prompt = self.generation_suffix if add_generation_prompt else ""
        return concat(lit(self.start_token), turns, lit(generation_prompt))


DEFAULT_CHAT = ChatFormat()


def build_chat_messages(
    df: DataFrame, text_col: str = "full_text", system_text: str = SYSTEM_TEXT
) -> DataFrame:
    """Add ``messages``: a system turn, a user turn and, if the text has a response, an assistant turn."""
    turns = array(
        *_build_prompt_messages(system_text),
        _build_message("assistant", col("parsed_response")),
    )
    messages = F.slice(turns, 1, expr("if(parsed_response = '', 2, 3)"))
    return parse_records(df, text_col).select(*df.columns, messages.alias("messages"))


def render_chats(
    df: DataFrame,
    chat: ChatFormat = DEFAULT_CHAT,
    add_generation_prompt: bool = False,
    messages_col: str = "messages",
) -> DataFrame:
    """Add ``chat_text`` by applying the chat template to an array column of role and content structs."""
    return df.withColumn("chat_text", chat.render(messages_col, add_generation_prompt))


def build_inference_inputs(
    df: DataFrame,
    modes: Sequence[str] = PROMPT_MODES,
    text_col: str = "prompt",
    chat: ChatFormat = DEFAULT_CHAT,
) -> DataFrame:
    """Return one row per client prompt and ``mode``, with the ``model_input`` to generate from.

    'given' is the raw prompt, 'plain' the normalized prompt, and 'chat' a rendered chat with a generation prompt.
    """
    if not modes or set(modes) - set(PROMPT_MODES):
        raise ValueError(f"Modes must be among {PROMPT_MODES}, not {modes}")
    inputs_by_mode = {
        "given": null_to_empty(text_col),
        "plain": col("normalized_prompt"),
        "chat": chat.render(
            array(*_build_prompt_messages(chat.system_text)), add_generation_prompt=True
        ),
    }
    variants = [
        struct(lit(mode).alias("mode"), inputs_by_mode[mode].alias("model_input"))
        for mode in modes
    ]
    return normalize_prompts(df, text_col).select(*df.columns, inline(array(*variants)))


def _build_prompt_messages(system_text: str) -> list[Column]:
    request = format_request("parsed_instruction", "parsed_input")
    return [_build_message("system", lit(system_text)), _build_message("user", request)]


def _build_message(role: str, content: Column) -> Column:
    return struct(lit(role).alias("role"), content.alias("content"))
