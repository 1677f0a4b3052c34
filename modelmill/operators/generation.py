"""Run batch inference over a DataFrame of prompts with a caller-supplied text model."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from modelmill.execution import map_batches, materialize
from modelmill.functions.prompts import SERVING_REFUSALS
from modelmill.operators.chats import DEFAULT_CHAT, ChatFormat, build_inference_inputs
from modelmill.operators.completions import flag_refusals, trim_completions

log = logging.getLogger(__name__)

FALLBACK_MODE = {"plain": "chat", "chat": "plain"}


@dataclass(frozen=True)
class GenerationSettings:
    """Decoding parameters for every model call. ``temperature`` and ``top_p`` only apply with ``do_sample``."""

    max_new_tokens: int = 80
    do_sample: bool = False
    repetition_penalty: float = 1.15
    no_repeat_ngram_size: int = 3
    temperature: float = 0.7
    top_p: float = 0.9


DEFAULT_SETTINGS = GenerationSettings()
Predictor = Callable[[list[str], GenerationSettings], Sequence[str]]

_predictor_cache: dict[str, Predictor] = {}


@dataclass(frozen=True)
class TextModel:
    """A text model that runs on executors. ``load`` must be picklable and is called once per Python worker.

    ``load`` returns a predictor that takes a list of prompts and the settings and returns one completion per prompt.
    """

    name: str
    load: Callable[[], Predictor]
    batch_size: int = 64
    attempts: int = 5
    pause_seconds: float = 1.0
    _instance: str = field(
        default_factory=lambda: uuid.uuid4().hex, init=False, repr=False
    )

    def answer(self, prompts: list[str], settings: GenerationSettings) -> list[str]:
        """Generate one completion per prompt, in batches of ``batch_size``."""
        completions: list[str] = []
        for start in range(0, len(prompts), self.batch_size):
            batch = prompts[start : start + self.batch_size]
            batch_completions = self._call_patiently(batch, settings)
            if len(batch_completions) != len(batch):
                raise ValueError(
                    f"{self.name} gave {len(batch_completions)} answers to {len(batch)} prompts"
                )
            completions.extend(batch_completions)
        return completions

    def _call_patiently(
        self, prompts: list[str], settings: GenerationSettings
    ) -> Sequence[str]:
        if self._instance not in _predictor_cache:
            _predictor_cache.clear()
            _predictor_cache[self._instance] = self.load()
        predict = _predictor_cache[self._instance]
        for attempt in range(1, self.attempts):
            try:
                return predict(prompts, settings)
            except Exception:
                log.warning(
                    "%s failed (attempt %d of %d)",
                    self.name,
                    attempt,
                    self.attempts,
                    exc_info=True,
                )
                time.sleep(self.pause_seconds * attempt)
        return predict(prompts, settings)


def echo_model() -> TextModel:
    """Return a stub model for dry runs that echoes the last ``max_new_tokens`` characters of each prompt."""

    def echo(prompts: list[str], settings: GenerationSettings) -> list[str]:
        return [
            prompt[max(len(prompt) - settings.max_new_tokens, 0) :]
            for prompt in prompts
        ]

    return TextModel("echo", lambda: echo)


def batch_generate(
    df: DataFrame,
    model: TextModel,
    settings: GenerationSettings = DEFAULT_SETTINGS,
    prompt_col: str = "prompt",
    output: str = "completion",
) -> DataFrame:
    """Add the trimmed completion for each prompt. Persist the result before reuse to avoid rerunning inference."""

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            completions = model.answer(
                batch[prompt_col].fill_null("").to_pylist(), settings
            )
            yield batch.append_column(
                "_answer", pa.array(completions, batch[prompt_col].type)
            )

    completions_df = map_batches(
        df, generate, StructType([*df.schema, StructField("_answer", StringType())])
    )
    return trim_completions(completions_df, "_answer", output).drop("_answer")


def retry_refusals(
    df: DataFrame,
    model: TextModel,
    first_mode: str = "plain",
    settings: GenerationSettings = DEFAULT_SETTINGS,
    chat: ChatFormat = DEFAULT_CHAT,
) -> DataFrame:
    """Generate a completion for each client ``prompt``, retrying refusals once in the fallback format.

    Adds ``mode``, ``attempts``, ``completion`` and ``still_refused``. The retry's result is kept even if it is
    another refusal. First attempts are checkpointed so that only refused rows are sent to the model again.
    """
    if first_mode not in FALLBACK_MODE:
        raise ValueError(
            f"The first format must be one of {list(FALLBACK_MODE)}, not {first_mode!r}"
        )

    def run_attempt(prompts_df: DataFrame, mode: str, attempt: int) -> DataFrame:
        inputs_df = build_inference_inputs(prompts_df, [mode], chat=chat).withColumn(
            "attempts", lit(attempt)
        )
        completions_df = batch_generate(inputs_df, model, settings, "model_input").drop(
            "model_input"
        )
        return flag_refusals(
            completions_df, "completion", "still_refused", SERVING_REFUSALS
        )

    initial_df = materialize(run_attempt(df, first_mode, 1))
    retried_df = run_attempt(
        initial_df.filter("still_refused").select(*df.columns),
        FALLBACK_MODE[first_mode],
        2,
    )
    return initial_df.filter("NOT still_refused").unionByName(retried_df)
