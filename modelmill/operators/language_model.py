"""A bigram language model trained natively in Spark: it predicts each token from the previous one.

The model is a table of ``previous`` and ``token`` ids with a ``weight``. It is a baseline and a sanity check for a
prepared corpus, not a substitute for a neural model. Bigrams are pre-aggregated before any shuffle, so join keys
are unique and frequent tokens cause no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    inline,
    log,
    zeroifnull,
)

BIGRAM_COLUMNS = ["previous", "token"]
MODEL_SCHEMA = "previous int, token int, weight double"


def count_bigrams(
    tokens: DataFrame, end_of_text_id: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count the bigrams in ``input_ids`` as ``weight``. The result can be used directly as a model.

    The end-of-text token is added to both ends of each text. Padding is excluded if ``attention_mask`` is present.
    """
    ids_expr = "input_ids"
    if "attention_mask" in tokens.columns:
        ids_expr = "slice(input_ids, 1, size(array_remove(attention_mask, 0)))"
    shifted = tokens.select(
        *by,
        expr(f"array_prepend({ids_expr}, {end_of_text_id}) AS previous"),
        expr(f"array_append({ids_expr}, {end_of_text_id}) AS token"),
    )
    bigrams = shifted.select(*by, inline(arrays_zip(*BIGRAM_COLUMNS)))
    return bigrams.groupBy(*by, *BIGRAM_COLUMNS).agg(expr("double(count(*)) AS weight"))


def cross_entropy(
    model: DataFrame, counts: DataFrame, vocabulary_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_tokens`` and ``loss``, the mean negative log-likelihood per token, from bigram counts.

    Uses Witten-Bell (1991) smoothing, interpolating with add-one smoothed unigram probabilities.
    """
    # Both tables have at most one row per vocabulary token, so they are safe to broadcast.
    contexts = model.groupBy("previous").agg(
        F.sum("weight").alias("seen"), count("*").alias("followers")
    )
    frequencies = model.groupBy("token").agg(F.sum("weight").alias("frequency"))
    total_weight = zeroifnull(model.agg(F.sum("weight")).scalar())
    unigram_prob = (zeroifnull("frequency") + 1) / (total_weight + vocabulary_size)
    interpolated_prob = (
        zeroifnull("together") + col("followers") * unigram_prob
    ) / expr("seen + followers")
    neg_log_prob = -log(coalesce(interpolated_prob, unigram_prob))
    return (
        counts.join(
            model.withColumnRenamed("weight", "together"), BIGRAM_COLUMNS, "left"
        )
        .join(broadcast(contexts), "previous", "left")
        .join(broadcast(frequencies), "token", "left")
        .withColumn("surprise", neg_log_prob)
        .groupBy(*by)
        .agg(
            expr("bigint(sum(weight)) AS n_tokens"),
            expr("sum(weight * surprise) / sum(weight) AS loss"),
        )
    )
