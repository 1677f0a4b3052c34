"""Batch text generation and evaluation of local and deployed language models."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from modelmill.execution import run_concurrently, repartition_if_small, get_task_slots
from modelmill.functions.text import strip
from modelmill.operators.columns import preview
from modelmill.operators.completions import parse_responses
from modelmill.operators.generation import (
    DEFAULT_SETTINGS,
    GenerationSettings,
    TextModel,
    batch_generate,
    retry_refusals,
)
from modelmill.operators.splits import random_sample
from modelmill.operators.text_metrics import QUALITY_FIGURES, generation_metrics
from modelmill.sources import storage
from modelmill.sources.parquet import parquet_overwrite
from modelmill.sources.tables import create_local_df
from modelmill.sources.tracking import FINISHED, RunLog

EXPERIMENT = "generation"
EVALUATION_SETTINGS = GenerationSettings(max_new_tokens=128)
COMPLETION_SCHEMA = "prompt_key binary, completion string"
PROMPTS_PER_TASK = 10_000
N_EXAMPLES = 3
MAX_EXAMPLE_CHARACTERS = 400


def complete_prompts(
    df: DataFrame,
    model: TextModel,
    path: str,
    settings: GenerationSettings = DEFAULT_SETTINGS,
    prompts_per_commit: int | None = None,
) -> DataFrame:
    """Add a ``completion`` for each ``prompt``, generating only those not already cached at ``path``.

    Completions are keyed by a hash of the model name, settings and prompt, so duplicate prompts are generated
    once. Results are appended in batches, so an interrupted run loses only the uncommitted batch.
    """
    spark = df.sparkSession
    cache_key = unhex(
        sha2(concat_ws("\n", lit(f"{model.name} {settings}"), "prompt"), 256)
    )
    keyed = df.withColumn("prompt_key", cache_key)
    read_cache = partial(spark.read.schema(COMPLETION_SCHEMA).parquet, path)
    pending = keyed.select(
        "prompt_key", expr("coalesce(prompt, '') AS prompt")
    ).distinct()
    if storage.exists(spark, path):
        pending = pending.join(read_cache(), "prompt_key", "left_anti")

    n_commits = math.ceil(
        df.count() / (prompts_per_commit or PROMPTS_PER_TASK * get_task_slots(spark))
    )
    for batch in _split_into_commit_batches(pending, n_commits):
        completions = batch_generate(
            batch.repartition(get_task_slots(spark), "prompt_key"), model, settings
        )
        completions.drop("prompt").write.mode("append").parquet(path)
    return keyed.join(read_cache(), "prompt_key").drop("prompt_key")


def _split_into_commit_batches(
    prompts: DataFrame, n_batches: int
) -> Iterator[DataFrame]:
    """Yield about ``n_batches`` batches, staged once so that each batch reads only its own partition."""
    if n_batches <= 1:
        yield prompts
        return
    spark = prompts.sparkSession
    staging_path = storage.make_temp_path(spark, "pending-prompts")
    bucketed = prompts.withColumn(
        "commit", pmod(xxhash64("prompt_key"), lit(n_batches))
    )
    bucketed.hint("rebalance", "commit").write.partitionBy("commit").parquet(
        staging_path
    )
    for name in storage.list_names(spark, staging_path):
        if name.startswith("commit="):
            yield spark.read.schema(prompts.schema).parquet(f"{staging_path}/{name}")


def answer_prompts(
    df: DataFrame,
    model: TextModel,
    path: str,
    first_mode: str = "plain",
    settings: GenerationSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the final answer to each client ``prompt``, retrying refusals once in the other prompt format."""
    return parquet_overwrite(
        retry_refusals(repartition_if_small(df), model, first_mode, settings).drop(
            "prompt"
        ),
        path,
    )


def evaluate_generation(
    pairs: DataFrame,
    model: TextModel,
    folder: str,
    settings: GenerationSettings = EVALUATION_SETTINGS,
    max_samples: int | None = None,
) -> DataFrame:
    """Generate a prediction for each ``prompt`` and return one row of quality metrics against ``reference_text``.

    Inference runs once: ``predictions`` is written under ``folder``, and the metrics, the logged run and the
    ``examples`` are all derived from that table.
    """
    spark = pairs.sparkSession
    pairs = _drop_blank_pairs(pairs).select(
        strip("prompt").alias("prompt"), strip("reference_text").alias("reference_text")
    )
    generated = batch_generate(
        repartition_if_small(random_sample(pairs, max_samples)),
        model,
        settings,
        output="prediction",
    )
    predictions = parquet_overwrite(generated, f"{folder}/predictions")
    examples = preview(predictions, N_EXAMPLES, MAX_EXAMPLE_CHARACTERS)
    metrics = generation_metrics(predictions)
    actions = {
        "figures": metrics.first,
        "examples": partial(parquet_overwrite, examples, f"{folder}/examples"),
    }
    metrics_row = run_concurrently(spark, actions)["figures"]
    if metrics_row.n_samples == 0:
        raise ValueError("There is no pair of a prompt and a wanted answer to evaluate")
    RunLog(spark, f"{folder}/runs").start(
        EXPERIMENT, model.name, asdict(settings), metrics_row.asDict(), FINISHED
    )
    return create_local_df(spark, [metrics_row], metrics.schema.toDDL())


def evaluate_service_log(calls: DataFrame, folder: str) -> DataFrame:
    """Compute quality metrics per ``model_name`` from raw service responses and log one run per model.

    Responses that cannot be parsed are counted in ``n_failed`` and excluded from the metrics.
    """
    spark = calls.sparkSession
    responses = repartition_if_small(
        _drop_blank_pairs(calls).select("model_name", "reference_text", "response_body")
    )
    predictions = parse_responses(responses, output="prediction").withColumn(
        "failed", isnull("prediction")
    )
    metrics = (
        generation_metrics(predictions, ["model_name", "failed"])
        .groupBy("model_name")
        .agg(
            expr("sum(if(failed, 0, n_samples)) AS n_samples"),
            expr("sum(if(failed, n_samples, 0)) AS n_failed"),
            *[
                expr(f"max({name}) FILTER (WHERE NOT failed) AS {name}")
                for name in QUALITY_FIGURES
            ],
        )
    )
    written = parquet_overwrite(metrics, f"{folder}/figures")
    run_log = RunLog(spark, f"{folder}/runs")
    run_ids = [
        run_log.start(
            EXPERIMENT,
            name,
            {"source": "service log"},
            dict(zip(written.columns[1:], values)),
            FINISHED,
        )
        for name, *values in written.toLocalIterator()
    ]
    if not run_ids:
        raise ValueError("There is no pair of a prompt and a wanted answer to evaluate")
    return written


def _drop_blank_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter(
        col("prompt").rlike(r"(?U)\S") & col("reference_text").rlike(r"(?U)\S")
    )
