"""Quality figures for generated text.

``pairs`` has ``prediction`` and ``reference_text``, where null counts as empty. Each figure is a function of
sums, which every task forms before the shuffle, so a model with most of the rows is no bottleneck.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, count_if, expr, length, try_divide

from modelmill.execution import ship_package
from modelmill.functions.overlap import chrf_words, ngram_counts, rouge_l_score
from modelmill.functions.prompts import is_refusal
from modelmill.functions.text import null_to_empty

# chrF++ (Popovic 2017): character n-grams up to 6, word n-grams up to 2, recall weighted twice.
CHAR_ORDER = 6
WORD_ORDER = 2
BETA = 2
QUALITY_FIGURES = ("rouge_l", "chrf", "refusal_rate", "avg_gen_chars")


def completion_aggregates() -> list[Column]:
    """``n_samples``, ``n_refusals``, ``refusal_rate`` and ``avg_gen_chars`` of ``prediction``."""
    n_samples = count("*")
    n_refusals = count_if(is_refusal("prediction"))
    return [
        n_samples.alias("n_samples"),
        n_refusals.alias("n_refusals"),
        try_divide(n_refusals, n_samples).alias("refusal_rate"),
        avg(length(null_to_empty("prediction"))).alias("avg_gen_chars"),
    ]


def generation_stats(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The share of refusals and the mean completion length per group."""
    return pairs.groupBy(*by).agg(*completion_aggregates()).drop("n_refusals")


def generation_metrics(
    pairs: DataFrame,
    by: Sequence[str] = (),
    stem: bool = True,
    word_order: int = WORD_ORDER,
) -> DataFrame:
    """``n_samples`` and all ``QUALITY_FIGURES`` per group, in one pass. Figures not selected are not computed."""
    ship_package(pairs.sparkSession)
    words = chrf_words("prediction"), chrf_words("reference_text")
    per_row = {
        "_rouge_l": rouge_l_score("prediction", "reference_text", stem),
        "_ngrams": ngram_counts(*words, CHAR_ORDER, word_order),
    }
    orders = ", ".join(
        f"struct(sum(_ngrams[{i}]) AS predicted, sum(_ngrams[{i + 1}]) AS wanted, sum(_ngrams[{i + 2}]) AS matched)"
        for i in range(0, 3 * (CHAR_ORDER + word_order), 3)
    )
    totals = (
        pairs.withColumns(per_row)
        .groupBy(*by)
        .agg(
            *completion_aggregates(),
            avg("_rouge_l").alias("rouge_l"),
            expr(
                f"filter(array({orders}), o -> o.predicted > 0 AND o.wanted > 0) AS orders"
            ),
        )
    )
    means = {
        name: expr(
            f"aggregate(orders, 0d, (mean, o) -> mean + o.matched / o.{total} / size(orders))"
        )
        for name, total in (("p", "predicted"), ("r", "wanted"))
    }
    f_score = expr(
        f"coalesce(try_divide(100 * {1 + BETA**2} * p * r, {BETA**2} * p + r), 0d)"
    )
    return (
        totals.withColumns(means)
        .withColumn("chrf", f_score)
        .select(*by, "n_samples", *QUALITY_FIGURES)
    )


def rouge_l(pairs: DataFrame, by: Sequence[str] = (), stem: bool = True) -> DataFrame:
    """The mean ROUGE-L F-measure per group, from 0 to 1. A row without tokens scores 0 and still counts."""
    return generation_metrics(pairs, by, stem=stem).select(*by, "n_samples", "rouge_l")


def chrf(
    pairs: DataFrame, by: Sequence[str] = (), word_order: int = WORD_ORDER
) -> DataFrame:
    """Corpus-level chrF++ per group, from 0 to 100. It pools the n-gram counts; it is no mean of row scores."""
    return generation_metrics(pairs, by, word_order=word_order).select(
        *by, "n_samples", "chrf"
    )
