"""Streaming upserts into a merge-on-read ratings table.

Each micro-batch appends its valid rows to ``changes``, so its write cost is independent of the table size. Readers
upsert later changes into the latest entry in ``snapshots``. That result is periodically compacted into a new
snapshot, numbered by the first batch it does not include. Older data is never read again and can be expired.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from modelmill.execution import cached, run_concurrently
from modelmill.operators.rating_feed import conform_ratings, upsert_ratings, with_fault
from modelmill.sources.tables import SCHEMAS
from modelmill.streaming import files

TABLE_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, rated_at bigint, feed_id bigint"
)
BATCHES_PER_SNAPSHOT = 100


def upsert_rating_stream(
    feed: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    folder: str,
    interval: str | None = None,
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
) -> StreamingQuery:
    """Upsert the feed into a table seeded from ``ratings`` on the first run. Invalid rows go to ``quarantine``."""
    spark = feed.sparkSession
    snapshots_dir = f"{folder}/snapshots"
    if not files.list_committed_batches(spark, snapshots_dir):
        files.append_batch(conform_ratings(ratings), snapshots_dir, 0)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(with_fault(batch_df, movies)) as validated_df:
            is_valid = validated_df["fault"].isNull()
            outputs = {
                "changes": validated_df.filter(is_valid).drop("fault"),
                "quarantine": validated_df.filter(~is_valid),
            }
            writes = {
                name: partial(files.append_batch, df, f"{folder}/{name}", batch_id)
                for name, df in outputs.items()
            }
            run_concurrently(spark, writes)
        next_batch_id = batch_id + 1
        if (
            next_batch_id % batches_per_snapshot == 0
            and next_batch_id not in files.list_committed_batches(spark, snapshots_dir)
        ):
            files.append_batch(
                read_current_ratings(spark, folder), snapshots_dir, next_batch_id
            )

    return files.start(feed, folder, process_batch, interval)


def read_current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current rating per user and movie, with the ``feed_id`` that set it (null for an initial rating)."""
    latest_snapshot_id = files.list_committed_batches(spark, f"{folder}/snapshots")[-1]
    snapshot = spark.read.schema(TABLE_SCHEMA).parquet(
        files.batch_path(f"{folder}/snapshots", latest_snapshot_id)
    )
    if latest_snapshot_id not in files.list_committed_batches(
        spark, f"{folder}/changes"
    ):
        return snapshot
    changes = files.read_batches(
        spark, f"{folder}/changes", TABLE_SCHEMA, first=latest_snapshot_id
    )
    return upsert_ratings(snapshot, changes).drop("outcome")


def read_quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read all quarantined feed rows, with the rejection reason in ``fault``."""
    return files.read_batches(
        spark, f"{folder}/quarantine", f"{SCHEMAS['rating_feed']}, fault string"
    )
