"""Test batching, retries and resuming with a user-supplied model. All models and prompts are synthetic."""

import sys
import uuid
from collections import Counter

import pytest
from pyspark import cloudpickle

from modelmill.jobs import generation
from modelmill.operators.generation import (
    DEFAULT_SETTINGS,
    GenerationSettings,
    TextModel,
    batch_generate,
    echo_model,
)
from modelmill.sources.tables import load_table
from tests.support import rows

# Pickle by value because the Python workers cannot import this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_recording_model(log_dir, completion_fn, **options):
    """Build a model that writes one file to ``log_dir`` for each prompt it completes."""
    log_dir.mkdir()

    def predict(prompts, settings):
        completions = list(map(completion_fn, prompts))
        for prompt in prompts:
            (log_dir / uuid.uuid4().hex).write_text(prompt)
        return completions

    return TextModel("recorder", lambda: predict, pause_seconds=0, **options)


def count_recorded_prompts(log_dir):
    return Counter(path.read_text() for path in log_dir.iterdir())


@pytest.mark.parametrize("batch_size", [1, 7, 100])
def test_batch_generate_aligns_completions_with_prompts_and_passes_settings(
    spark, batch_size
):
    def predict(prompts, settings):
        assert len(prompts) <= batch_size
        assert (
            settings.do_sample,
            settings.repetition_penalty,
            settings.no_repeat_ngram_size,
        ) == (False, 1.15, 3)
        return [
            f"{prompt}/{settings.max_new_tokens} \n\n### more" for prompt in prompts
        ]

    prompts = spark.range(30, numPartitions=2).selectExpr("string(id) AS prompt")
    result = batch_generate(prompts, TextModel("m", lambda: predict, batch_size))
    assert rows(result) == sorted((str(i), f"{i}/80") for i in range(30))


@pytest.mark.parametrize("failures", [4, 5])
def test_failing_call_is_attempted_up_to_five_times(failures):
    calls = []

    def flaky_predict(prompts, settings):
        calls.append(prompts)
        if len(calls) <= failures:
            raise ConnectionError
        return prompts

    model = TextModel("flaky", lambda: flaky_predict, pause_seconds=0)
    if failures < 5:
        assert model.answer(["a"], DEFAULT_SETTINGS) == ["a"]
    else:
        with pytest.raises(ConnectionError):
            model.answer(["a"], DEFAULT_SETTINGS)
    assert len(calls) == 5


def test_model_loads_once_and_validates_completion_count():
    loads = []
    model = TextModel(
        "short",
        lambda: loads.append(None) or (lambda prompts, settings: prompts[:1]),
        batch_size=2,
    )
    assert model.answer(["a"], DEFAULT_SETTINGS) == ["a"]
    with pytest.raises(ValueError, match="1 answers to 2 prompts"):
        model.answer(["a", "b"], DEFAULT_SETTINGS)
    assert len(loads) == 1


def test_resumed_run_generates_only_missing_completions(spark, tmp_path):
    records = spark.range(80).selectExpr("id", "concat('p', id % 40) AS prompt")
    store = tmp_path / "store"

    def fail_after_first_commit(prompt):
        if (store / "_SUCCESS").exists():
            raise ConnectionError("the model went away")
        return prompt.upper()

    with pytest.raises(Exception, match="went away"):
        failing_model = make_recording_model(
            tmp_path / "first", fail_after_first_commit
        )
        generation.complete_prompts(
            records, failing_model, str(store), prompts_per_commit=30
        )
    resumed = generation.complete_prompts(
        records, make_recording_model(tmp_path / "second", str.upper), str(store)
    )

    assert rows(resumed) == [(i, f"p{i % 40}", f"P{i % 40}") for i in range(80)]
    first_run = count_recorded_prompts(tmp_path / "first")
    second_run = count_recorded_prompts(tmp_path / "second")
    assert (
        first_run
        and second_run
        and first_run + second_run == Counter(f"p{i}" for i in range(40))
    )


def test_different_settings_do_not_reuse_cached_completions(table, tmp_path):
    records = table("prompt string", ("abcdef",), (None,), ("",))
    for max_new_tokens, expected in [(2, "ef"), (3, "def")]:
        result = generation.complete_prompts(
            records, echo_model(), str(tmp_path), GenerationSettings(max_new_tokens)
        )
        assert rows(result) == [(None, ""), ("", ""), ("abcdef", expected)]


@pytest.mark.parametrize(
    ("first_mode", "second_mode"), [("plain", "chat"), ("chat", "plain")]
)
def test_only_refused_prompts_are_retried(table, tmp_path, first_mode, second_mode):
    def complete(text):
        is_first_mode = text.startswith("<|endoftext|>") == (first_mode == "chat")
        return (
            "I cannot."
            if "never" in text or ("shy" in text and is_first_mode)
            else "Sure."
        )

    prompts = table("id int, prompt string", (1, "easy"), (2, "shy"), (3, "never"))
    model = make_recording_model(tmp_path / "seen", complete)
    assert rows(
        generation.answer_prompts(prompts, model, str(tmp_path / "answers"), first_mode)
    ) == [
        (1, first_mode, 1, "Sure.", False),
        (2, second_mode, 2, "Sure.", False),
        (3, second_mode, 2, "I cannot.", True),
    ]
    assert count_recorded_prompts(tmp_path / "seen").total() == 5


def test_evaluation_without_pairs_raises(spark, awkward, tmp_path):
    unanswered = load_table(spark, awkward, "generations").filter(
        "model_name = 'no-answers'"
    )
    with pytest.raises(ValueError, match="no pair"):
        generation.evaluate_service_log(unanswered, str(tmp_path))
    with pytest.raises(ValueError, match="no pair"):
        generation.evaluate_generation(unanswered, echo_model(), str(tmp_path))
