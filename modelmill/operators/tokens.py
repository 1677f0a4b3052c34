"""Tokenizing training texts and prompts, and decoding model outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, size, substr, when

from modelmill.functions.text import null_to_empty, strip_left
from modelmill.functions.tokens import Vocabulary, decode, encode
from modelmill.operators.chats import (
    DEFAULT_CHAT,
    PROMPT_MODES,
    ChatFormat,
    build_chat_messages,
    build_inference_inputs,
    render_chats,
)


def tokenize_texts(
    df: DataFrame,
    vocabulary: Vocabulary,
    max_length: int | None = None,
    text_column: str = "full_text",
) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask``, truncated and right-padded to ``max_length``.

    Without ``max_length``, ids are truncated to the model's context length and not padded. Padding is added in
    the JVM, so pad tokens are never serialized from Python.
    """
    ids = encode(
        df.sparkSession,
        vocabulary,
        text_column,
        max_length or vocabulary.context_length,
    )
    pad_length = f"{max_length} - size(_ids)" if max_length else "0"
    padded_columns = {
        "input_ids": expr(
            f"concat(_ids, array_repeat({vocabulary.padding}, {pad_length}))"
        ),
        "attention_mask": expr(
            f"concat(array_repeat(1, size(_ids)), array_repeat(0, {pad_length}))"
        ),
    }
    return df.withColumn("_ids", ids).withColumns(padded_columns).drop("_ids")


def tokenize_chats(
    df: DataFrame,
    vocabulary: Vocabulary,
    max_length: int | None = None,
    text_column: str = "full_text",
    chat: ChatFormat = DEFAULT_CHAT,
) -> DataFrame:
    """Render each training text as a chat and tokenize it with :func:`tokenize_texts`."""
    chats = render_chats(build_chat_messages(df, text_column, chat.system_text), chat)
    return tokenize_texts(chats, vocabulary, max_length, "chat_text").drop(
        "messages", "chat_text"
    )


def encode_prompts(
    df: DataFrame,
    vocabulary: Vocabulary,
    modes: Sequence[str] = PROMPT_MODES,
    text_column: str = "prompt",
    chat: ChatFormat = DEFAULT_CHAT,
) -> DataFrame:
    """Return :func:`build_inference_inputs` rows with ``input_ids`` (no truncation or padding) and ``n_tokens``."""
    ids = encode(df.sparkSession, vocabulary, "model_input")
    encoded = build_inference_inputs(df, modes, text_column, chat).withColumn(
        "input_ids", ids
    )
    return encoded.withColumn("n_tokens", size("input_ids"))


def decode_completions(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "output_ids"
) -> DataFrame:
    """Add ``completion`` by decoding the model's output ids and stripping the leading prompt.

    ``df`` must have the ``mode``, ``model_input`` and ``n_tokens`` columns from :func:`encode_prompts`. Chat prompts
    contain special tokens that decoding drops, so they are stripped by token count. Other prompts are stripped as
    a text prefix, and the full decoded text is kept if it does not start with the prompt.
    """
    ids = expr(
        f"if(mode = 'chat', slice(`{ids_column}`, n_tokens + 1, size(`{ids_column}`)), `{ids_column}`)"
    )
    text = col("_decoded")
    prompt = null_to_empty("model_input")
    completion = (
        when(col("mode") == "chat", strip_left(text))
        .when(text.startswith(prompt), strip_left(substr(text, length(prompt) + 1)))
        .otherwise(text)
    )
    decoded = df.withColumn("_decoded", decode(df.sparkSession, vocabulary, ids))
    return decoded.withColumn("completion", completion).drop("_decoded")
