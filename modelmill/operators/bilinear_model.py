"""A log-bilinear language model, fine-tuned on bigram counts.

The probability that token b follows token a is proportional to ``exp(input[a] . output[b] + bias[b])``. The loss
depends on the corpus only through its bigram counts, so the corpus is scanned once and the cost of each training
step is independent of its size. The distinct context tokens are partitioned across tasks, and each task computes
the exact softmax for its contexts and returns a gradient. The weights scale with the vocabulary, not the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, struct

from modelmill.arrays import list_parts, lists_of_matrix, lists_to_matrix
from modelmill.execution import cached, collect_if_small, get_task_slots
from modelmill.operators.sums import sum_partitions

MAX_VOCABULARY = 500_000
SCORES_PER_CHUNK = 1 << 21
# Adam's beta1 and beta2 (Kingma and Ba 2015). beta2 is low because training takes only a few steps on exact gradients.
MEAN_DECAY, SQUARE_DECAY = 0.6, 0.9


@dataclass(frozen=True)
class BilinearModel:
    """A log-bilinear model with one row of ``weights`` per token id: input vector, output vector and bias."""

    weights: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> BilinearModel:
        """Load from ``token_id`` (unique, contiguous from 0), ``input_vector``, ``output_vector`` and ``bias``."""
        rows = collect_if_small(df, MAX_VOCABULARY)
        if not rows or (np.sort(rows["token_id"]) != np.arange(len(rows))).any():
            raise ValueError(
                f"A model needs one row for each token id from 0 up, and at most {MAX_VOCABULARY}"
            )
        rows = rows.sort_by("token_id")
        blocks = [
            lists_to_matrix(rows["input_vector"]),
            lists_to_matrix(rows["output_vector"]),
            rows["bias"],
        ]
        return cls(np.column_stack(blocks).astype(np.float32))

    def table(self, spark: SparkSession) -> DataFrame:
        inputs, outputs = map(lists_of_matrix, np.hsplit(self.weights[:, :-1], 2))
        columns = {
            "token_id": np.arange(len(inputs)),
            "input_vector": inputs,
            "output_vector": outputs,
        }
        return spark.createDataFrame(pa.table(columns | {"bias": self.weights[:, -1]}))

    def loss(self, counts: DataFrame) -> float:
        """Return the mean negative log-likelihood per token for bigram counts (``previous``, ``token``, ``weight``)."""
        return self.loss_and_gradient(group_by_context(counts))[0]

    def loss_and_gradient(self, contexts: DataFrame) -> tuple[float, np.ndarray]:
        broadcast_weights = contexts.sparkSession.sparkContext.broadcast(self.weights)
        shape = (len(self.weights) + 1, self.weights.shape[1])
        sums = sum_partitions(
            contexts,
            lambda batches: _sum_gradients(broadcast_weights.value, batches),
            shape,
        )
        broadcast_weights.unpersist()
        total_loss, n_tokens = sums[-1, :2]
        return total_loss / n_tokens, sums[:-1] / n_tokens

    def finetune(
        self, counts: DataFrame, steps: int, learning_rate: float
    ) -> tuple[BilinearModel, list[float]]:
        """Run ``steps`` of full-batch Adam. Return the model and the loss before each step and after the last."""
        model = self
        losses = []
        exp_avg = 0.0
        exp_avg_sq = 0.0
        with cached(group_by_context(counts)) as contexts:
            for step in range(1, steps + 1):
                loss, gradient = model.loss_and_gradient(contexts)
                exp_avg = MEAN_DECAY * exp_avg + (1 - MEAN_DECAY) * gradient
                exp_avg_sq = (
                    SQUARE_DECAY * exp_avg_sq + (1 - SQUARE_DECAY) * gradient**2
                )
                update = (
                    exp_avg
                    / (1 - MEAN_DECAY**step)
                    / (np.sqrt(exp_avg_sq / (1 - SQUARE_DECAY**step)) + 1e-8)
                )
                model = BilinearModel(
                    (model.weights - learning_rate * update).astype(np.float32)
                )
                losses.append(loss)
            return model, [*losses, model.loss_and_gradient(contexts)[0]]


def group_by_context(counts: DataFrame) -> DataFrame:
    """Collect the next tokens and their weights per previous token. The vocabulary size bounds each list."""
    grouped = counts.repartition(
        get_task_slots(counts.sparkSession), "previous"
    ).groupBy("previous")
    pairs_df = grouped.agg(collect_list(struct("token", "weight")).alias("pairs"))
    return pairs_df.select("previous", "pairs.token", "pairs.weight")


def _sum_gradients(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Return the gradient of the total loss, plus a final row that starts with that loss and the token count."""
    rank = weights.shape[1] // 2
    chunk_size = max(1, SCORES_PER_CHUNK // len(weights))
    outputs = np.ascontiguousarray(weights[:, rank:])
    sums = np.zeros((len(weights) + 1, weights.shape[1]))
    output_grads = np.zeros_like(outputs)
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        prev_ids, (lengths, tokens), (_, counts) = chunk["previous"].to_numpy(), *map(
            list_parts, chunk.columns[1:]
        )
        row = np.repeat(np.arange(len(chunk)), lengths)
        inputs = np.pad(weights[prev_ids, :rank], ((0, 0), (0, 1)), constant_values=1)
        totals = np.bincount(row, counts)

        logits = inputs @ outputs.T
        logits -= logits.max(axis=1, keepdims=True)
        target_logits = logits[row, tokens]
        logit_grads = np.exp(logits, out=logits)
        normalizers = logit_grads.sum(axis=1)
        logit_grads *= (totals / normalizers).astype(np.float32)[:, None]
        logit_grads[row, tokens] -= counts

        sums[prev_ids, :rank] = (logit_grads @ outputs)[:, :rank]
        output_grads += logit_grads.T @ inputs
        sums[-1, :2] += (
            totals @ np.log(normalizers) - counts @ target_logits,
            counts.sum(),
        )
    sums[:-1, rank:] = output_grads
    return sums
