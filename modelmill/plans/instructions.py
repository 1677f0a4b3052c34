"""Queries that profile the instruction corpus and prepare it for training.

The corpus has no primary key, so per-record results include ``text_md5``, the hash of the original ``full_text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, exp, md5, posexplode_outer

from modelmill.execution import materialize, repartition_if_small
from modelmill.functions.text import strip
from modelmill.functions.tokens import Vocabulary, encode
from modelmill.jobs.finetuning import finetune_and_publish
from modelmill.jobs.profiles import profile_instructions
from modelmill.jobs.training_sets import TokenProfile, prepare_training_sets
from modelmill.operators import chats, prompts, text_profile
from modelmill.operators.language_model import count_bigrams, cross_entropy
from modelmill.operators.splits import train_eval_split
from modelmill.sources.storage import make_temp_path
from modelmill.sources.tables import load_table

SAMPLE_SIZE = 500


def _load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "instructions")


def _text_md5() -> Column:
    return md5("full_text").alias("text_md5")


def _build_training_sets(
    spark: SparkSession, data_dir: str, *profiles: TokenProfile
) -> DataFrame:
    return prepare_training_sets(
        _load_corpus(spark, data_dir), profiles, make_temp_path(spark, "tokens")
    ).combined()


def instruction_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row count, duplicates, empty-input rate and text lengths in one row; also write the chart tables."""
    return profile_instructions(
        _load_corpus(spark, data_dir), make_temp_path(spark, "instruction-profile")
    )["summary"]


def instruction_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count characters and words in each record's four text fields and flag records with input."""
    records = _load_corpus(spark, data_dir).select(_text_md5(), "*")
    return text_profile.add_text_lengths(records).drop(*text_profile.TEXT_FIELDS)


def records_with_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with non-blank input text."""
    return text_profile.filter_has_input(_load_corpus(spark, data_dir)).drop(
        "full_text"
    )


def repeated_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate instructions with their counts."""
    return text_profile.find_duplicates(_load_corpus(spark, data_dir))


def length_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per field and 50-character length bin, excluding lengths above the 99th percentile."""
    return text_profile.length_histogram(_load_corpus(spark, data_dir))


def length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 95th and 99th percentile of each field's length."""
    return text_profile.length_quantiles(_load_corpus(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``length_quantiles`` with one sketch per field, within a relative rank error of 0.0001."""
    return text_profile.approx_length_quantiles(_load_corpus(spark, data_dir))


def top_instruction_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent words in the instructions."""
    return text_profile.top_words(_load_corpus(spark, data_dir))


def sample_and_split_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a reproducible random sample of 500 non-blank training texts into train and eval sets."""
    return train_eval_split(
        _load_corpus(spark, data_dir).select("full_text"), max_samples=SAMPLE_SIZE
    )


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard prompt for each record from its instruction and optional input."""
    return prompts.build_prompts(_load_corpus(spark, data_dir)).select(
        _text_md5(), "prompt"
    )


def parse_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each training text into sections and check whether they match the record's source fields."""
    section_cols = ["parsed_instruction", "parsed_input", "parsed_response"]
    matches_fields = array(*section_cols) == array(
        *map(strip, ["instruction", "input_text", "output_text"])
    )
    parsed = prompts.parse_records(_load_corpus(spark, data_dir))
    return parsed.select(
        _text_md5(), *section_cols, matches_fields.alias("matches_fields")
    )


def generation_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's generation prompt from its training text, falling back to building it from its fields."""
    return prompts.build_generation_prompts(_load_corpus(spark, data_dir)).select(
        _text_md5(), "prompt", "from_text"
    )


def evaluation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a (prompt, reference) pair for each training text that has a response."""
    return prompts.eval_pairs(_load_corpus(spark, data_dir)).select(
        _text_md5(), "prompt", "reference_text"
    )


def chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each training text to system, user and assistant messages, one row per message."""
    # The array is never empty; posexplode_outer avoids an inferred non-empty filter that would re-parse each text.
    turns = posexplode_outer("messages").alias("turn", "message")
    messages = chats.build_chat_messages(
        _load_corpus(spark, data_dir).select(_text_md5(), "full_text")
    )
    return messages.select("text_md5", turns).select("text_md5", "turn", "message.*")


def render_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each training text as a single string using the chat template."""
    return chats.render_chats(
        chats.build_chat_messages(_load_corpus(spark, data_dir))
    ).select(_text_md5(), "chat_text")


def prepare_plain_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build train and eval sets of 256-token sequences for a plain causal language model."""
    return _build_training_sets(
        spark, data_dir, TokenProfile("plain", Vocabulary.byte_bpe_50k(), 256)
    ).drop("profile")


def prepare_chat_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build train and eval sets of 128-token sequences for a chat model."""
    profile = TokenProfile("chat", Vocabulary.byte_bpe_50k(), 128, chats.DEFAULT_CHAT)
    return _build_training_sets(spark, data_dir, profile).drop("profile")


def prepare_both_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unpadded plain sequences and 512-token chat sequences from the same train/eval split."""
    vocabulary = Vocabulary.byte_bpe_50k()
    plain = TokenProfile("plain", vocabulary)
    chat = TokenProfile("chat", vocabulary, 512, chats.DEFAULT_CHAT)
    return _build_training_sets(spark, data_dir, plain, chat)


def _split_and_tokenize(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary
) -> DataFrame:
    corpus = repartition_if_small(
        train_eval_split(_load_corpus(spark, data_dir).select("full_text"))
    )
    return corpus.withColumn("input_ids", encode(spark, vocabulary, "full_text"))


def bigram_baseline_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train and eval loss of a baseline bigram model fitted on the train split."""
    vocabulary = Vocabulary.byte_bpe_50k()
    eos_id = vocabulary.end_of_text_id
    counts = materialize(
        count_bigrams(
            _split_and_tokenize(spark, data_dir, vocabulary), eos_id, ["split"]
        )
    )
    losses = cross_entropy(
        counts.filter("split = 'train'").drop("split"), counts, eos_id + 1, ["split"]
    )
    return losses.withColumn("perplexity", exp("loss"))


def finetune_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune and publish the pretrained language model; return its train and eval loss before and after."""
    vocabulary = Vocabulary.byte_bpe_50k()
    pretrained = load_table(spark, data_dir, "pretrained_lm")
    tokens = _split_and_tokenize(spark, data_dir, vocabulary)
    return finetune_and_publish(
        pretrained,
        tokens,
        vocabulary.end_of_text_id,
        make_temp_path(spark, "finetuning"),
    )
