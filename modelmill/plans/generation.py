"""Queries over serving prompts, completions and generation quality metrics.

The text generation queries use the echo model, which exercises batching, storage and retries without loading
model weights. For real completions, call the underlying jobs with your own ``TextModel``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelmill.execution import repartition_if_small
from modelmill.functions.prompts import SERVING_REFUSALS
from modelmill.functions.tokens import Vocabulary
from modelmill.jobs import generation
from modelmill.operators import completions, prompts, text_metrics
from modelmill.operators.generation import echo_model
from modelmill.operators.tokens import encode_prompts
from modelmill.plans.instructions import evaluation_pairs, generation_prompts
from modelmill.sources.storage import make_temp_path
from modelmill.sources.tables import load_table


def _load_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "generations")


def parse_serving_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each serving prompt into instruction and input. A prompt without headers is a bare instruction."""
    parsed = prompts.parse_prompts(
        _load_generations(spark, data_dir), bare_as_instruction=True
    )
    return parsed.select("call_id", "parsed_instruction", "parsed_input", "is_bare")


def normalize_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each serving prompt to the training format."""
    return prompts.normalize_prompts(_load_generations(spark, data_dir)).select(
        "call_id", "normalized_prompt", "was_complete"
    )


def encode_inference_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each serving prompt in its raw, normalized and chat formats."""
    encoded = encode_prompts(
        repartition_if_small(_load_generations(spark, data_dir)),
        Vocabulary.byte_bpe_50k(),
    )
    return encoded.select("call_id", "mode", "input_ids", "n_tokens")


def trim_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each completion at the first stop sequence, which marks a new section."""
    trimmed = completions.trim_completions(_load_generations(spark, data_dir))
    return trimmed.selectExpr(
        "call_id", "completion", "NOT (completion <=> prediction) AS was_cut"
    )


def flag_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag refusals separately with the evaluation patterns and the serving patterns."""
    flagged = completions.flag_refusals(_load_generations(spark, data_dir))
    flagged = completions.flag_refusals(
        flagged, output="needs_retry", patterns=SERVING_REFUSALS
    )
    return flagged.select("call_id", "is_refusal", "needs_retry")


def parse_serve_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the generated text from each raw service response."""
    return completions.parse_responses(_load_generations(spark, data_dir)).select(
        "call_id", "response_text"
    )


def rouge_l_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ROUGE-L per model."""
    return text_metrics.rouge_l(
        repartition_if_small(_load_generations(spark, data_dir)), ["model_name"]
    )


def chrf_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus-level chrF++ per model."""
    return text_metrics.chrf(
        repartition_if_small(_load_generations(spark, data_dir)), ["model_name"]
    )


def generation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refusal rate and mean completion length per model."""
    return text_metrics.generation_stats(
        _load_generations(spark, data_dir), ["model_name"]
    )


def evaluate_served_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each deployed model from its raw service responses."""
    return generation.evaluate_service_log(
        _load_generations(spark, data_dir), make_temp_path(spark, "service-evaluation")
    )


def generate_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and store a trimmed completion for each instruction record's prompt."""
    records = generation_prompts(spark, data_dir).drop("from_text")
    return generation.complete_prompts(
        records, echo_model(), make_temp_path(spark, "completions")
    )


def generate_with_refusal_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a completion for each serving prompt, retrying once in chat format on refusal."""
    requests = _load_generations(spark, data_dir).select("call_id", "prompt")
    return generation.answer_prompts(
        requests, echo_model(), make_temp_path(spark, "answers")
    )


def generate_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate completions for all records with a reference response and return one row of quality metrics."""
    pairs = evaluation_pairs(spark, data_dir)
    return generation.evaluate_generation(
        pairs, echo_model(), make_temp_path(spark, "evaluation")
    )
