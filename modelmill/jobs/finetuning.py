"""Fine-tune a pretrained language model on a tokenized corpus and publish it."""

from __future__ import annotations

import math
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from modelmill.execution import materialize, run_concurrently
from modelmill.operators.bilinear_model import BilinearModel
from modelmill.operators.language_model import count_bigrams
from modelmill.sources.parquet import parquet_overwrite
from modelmill.sources.tables import create_local_df
from modelmill.sources.tracking import FINISHED, PRODUCTION, ModelRegistry, RunLog

EXPERIMENT = "finetuning"
REPORT_SCHEMA = (
    "model string, split string, n_tokens bigint, loss double, perplexity double"
)


def finetune_and_publish(
    pretrained: DataFrame,
    tokens: DataFrame,
    end_of_text_id: int,
    folder: str,
    steps: int = 10,
    learning_rate: float = 0.15,
) -> DataFrame:
    """Fine-tune a :class:`BilinearModel` on the train split of ``tokens``, log the run, and publish the weights.

    ``tokens`` needs ``split`` and ``input_ids`` columns, as in the prepared training sets. Returns the train and eval
    loss of the 'pretrained' and 'finetuned' models. The logged run also includes the train loss before each step.
    """
    spark = tokens.sparkSession
    counts = materialize(count_bigrams(tokens, end_of_text_id, ["split"]))
    n_tokens = dict(counts.groupBy("split").sum("weight").collect())
    if "train" not in n_tokens:
        raise ValueError("There is no training text to fine-tune on")
    models = {"pretrained": BilinearModel.of(pretrained)}
    models["finetuned"], history = models["pretrained"].finetune(
        counts.filter("split = 'train'"), steps, learning_rate
    )

    losses = {("pretrained", "train"): history[0], ("finetuned", "train"): history[-1]}
    if "eval" in n_tokens:
        eval_counts = counts.filter("split = 'eval'")
        losses |= run_concurrently(
            spark,
            {
                (name, "eval"): partial(models[name].loss, eval_counts)
                for name in models
            },
        )

    model_path = f"{folder}/models/{uuid.uuid4().hex}"
    parquet_overwrite(models["finetuned"].table(spark), f"{model_path}/weights")
    metrics = {
        f"{split}_loss": loss
        for (name, split), loss in losses.items()
        if name == "finetuned"
    }
    metrics |= {f"train_loss_at_step_{step}": loss for step, loss in enumerate(history)}
    params = {"steps": steps, "learning_rate": learning_rate}
    run_id = RunLog(spark, f"{folder}/runs").start(
        EXPERIMENT, "bilinear", params, metrics, FINISHED, model_path
    )
    ModelRegistry(spark, f"{folder}/registry").register(
        run_id, model_path, ["weights"], PRODUCTION
    )
    report = [
        (name, split, int(n_tokens[split]), loss, math.exp(loss))
        for (name, split), loss in losses.items()
    ]
    return create_local_df(spark, report, REPORT_SCHEMA)


def load_published_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Load the Production model's weights, which can be used as the pretrained model for a later run."""
    version = ModelRegistry(spark, f"{folder}/registry").require(PRODUCTION)
    return spark.read.parquet(f"{version.model_path}/weights")
