"""Streaming daily metrics, updated as logs arrive.

There is no watermark, so late rows are always counted. The aggregations keep one small state row per day and model.
Each micro-batch writes the complete result to its own directory, so a failed batch leaves the previous metrics
readable. Only the latest committed directory is read, and older ones can be expired.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.streaming import StreamingQuery

from modelmill.execution import MAX_LOOKUP_ROWS, get_task_slots
from modelmill.functions.numeric import utc_date
from modelmill.operators.classification_metrics import (
    ACCURACY,
    F1,
    confusion_aggregates,
)
from modelmill.operators.rating_feed import valid_ratings
from modelmill.operators.rating_profile import rating_aggregates
from modelmill.operators.text_metrics import completion_aggregates
from modelmill.streaming import files
from modelmill.streaming.redeliveries import deduplicate_stream

MAX_SALTS = 64


def monitor_ratings(
    feed: DataFrame,
    movies: DataFrame,
    folder: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Track the count, range, mean and standard deviation of valid ratings by the UTC date of ``rated_at``.

    Redelivered messages are deduplicated however late they arrive, which requires one state key per ``feed_id``.
    """
    # Adaptive query execution is disabled for stateful streams, so broadcast or salt the catalog join to avoid skew.
    if movies.count() <= MAX_LOOKUP_ROWS:
        valid_df = valid_ratings(feed, broadcast(movies.select("movie_id")))
    else:
        valid_df = valid_ratings(
            feed,
            movies,
            min(MAX_SALTS, state_partitions or get_task_slots(feed.sparkSession)),
        )
    dated_df = valid_df.select(
        "feed_id", "rating", utc_date("rated_at").alias("rated_day")
    )
    deduplicated_df = deduplicate_stream(
        dated_df.filter("rated_day IS NOT NULL"), "feed_id"
    )
    metrics_df = deduplicated_df.groupBy("rated_day").agg(
        count("*").alias("n_ratings"), *rating_aggregates()
    )
    return _start_metrics_query(
        metrics_df,
        folder,
        interval,
        files.get_rocksdb_state_conf(feed.sparkSession, state_partitions),
    )


def monitor_generations(
    calls: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track calls, refusals and mean completion length per language model and day."""
    grouped = calls.groupBy(
        "model_name", col("called_at").cast("date").alias("call_day")
    )
    return _start_metrics_query(
        grouped.agg(*completion_aggregates()).withColumnRenamed("n_samples", "n_calls"),
        folder,
        interval,
    )


def monitor_classifiers(
    score_log: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track the entry count, confusion matrix, accuracy and positive-class F1 per classifier and day."""
    grouped = score_log.groupBy(
        "model_name", col("scored_at").cast("date").alias("scored_day")
    )
    counts_df = grouped.agg(count("*").alias("n_entries"), *confusion_aggregates())
    return _start_metrics_query(
        counts_df.selectExpr("*", f"{ACCURACY} AS accuracy", f"{F1} AS pos_f1"),
        folder,
        interval,
    )


def read_latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the metrics from the latest batch committed by the monitor in ``folder``."""
    committed_batches = files.list_committed_batches(spark, f"{folder}/figures")
    if not committed_batches:
        raise LookupError(f"The monitor in {folder} has not finished a batch yet")
    return spark.read.parquet(
        files.batch_path(f"{folder}/figures", committed_batches[-1])
    )


def _start_metrics_query(
    figures: DataFrame,
    folder: str,
    interval: str | None,
    conf: Mapping[str, str] = files.SMALL_STATE,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        files.append_batch(batch_df, f"{folder}/figures", batch_id)

    return files.start(figures, folder, write_batch, interval, "complete", conf)
