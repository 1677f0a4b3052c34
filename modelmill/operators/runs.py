"""Comparing tracked training runs.

A run table has ``run_id``, ``experiment``, ``run_name``, ``classifier``, ``status``, ``started_at`` and one
column per metric. Only finished runs are included, NaN is treated as null, and ties go to the most recent run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull

from modelmill.functions.numeric import nan_to_null
from modelmill.operators.ordering import MIN_SLICE_ROWS, rank_within_groups

COMPARISON_METRICS = ("test_f1", "test_roc_auc", "accuracy_real", "holdout_f1")
SELECTION_METRICS = ("test_f1", "test_roc_auc", "accuracy_real")
# The negated start time as an interval, so that an ascending sort puts the most recent run first.
RECENCY_SORT_KEY = "TIMESTAMP_NTZ '1970-01-01 00:00:00' - started_at"


def run_leaderboard(
    runs: DataFrame,
    metrics: Sequence[str] = COMPARISON_METRICS,
    slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Rank runs within each experiment as ``place``, ordered by the first metric descending with nulls last."""
    sort_keys = [
        isnull(metrics[0]),
        0.0 - col(metrics[0]),
        expr(RECENCY_SORT_KEY),
        "run_id",
    ]
    ranked = rank_within_groups(
        _filter_finished_runs(runs, metrics),
        ["experiment"],
        sort_keys,
        slice_rows=slice_rows,
    )
    return ranked.select(
        "run_id",
        "experiment",
        col("position").alias("place"),
        "run_name",
        "classifier",
        *metrics,
    )


def select_best_runs(
    runs: DataFrame,
    metrics: Sequence[str] = SELECTION_METRICS,
    higher_is_better: bool = True,
) -> DataFrame:
    """Return each experiment's best run, using the first of ``metrics`` that any of its runs reports.

    Each run is represented by its first non-null metric. Runs are compared by metric priority before metric
    value, so a single aggregation selects both the experiment's metric and its best run.
    """
    sign = -1 if higher_is_better else 1
    candidates = [
        expr(
            f"if(`{metric}` IS NULL, NULL, struct({priority} AS priority, {sign} * `{metric}` AS loss, "
            f"{RECENCY_SORT_KEY} AS age, run_id, classifier, '{metric}' AS metric, `{metric}` AS metric_value))"
        )
        for priority, metric in enumerate(metrics)
    ]
    best = (
        _filter_finished_runs(runs, metrics)
        .groupBy("experiment")
        .agg(F.min(coalesce(*candidates)).alias("best"))
    )
    return best.filter("best IS NOT NULL").select(
        "experiment",
        "best.run_id",
        "best.classifier",
        "best.metric",
        "best.metric_value",
    )


def _filter_finished_runs(runs: DataFrame, metrics: Sequence[str]) -> DataFrame:
    cleaned_columns = {metric: nan_to_null(metric) for metric in metrics}
    cleaned_columns["classifier"] = expr("coalesce(nullif(classifier, ''), run_name)")
    return runs.filter("status = 'FINISHED'").withColumns(cleaned_columns)
