"""Streaming deduplication of redelivered messages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelmill.execution import map_batches


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate on a non-null integer ``key``. There is no watermark, so the state store retains every key."""
    return deduplicate_within_batches(stream, key).dropDuplicates([key])


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` in each Arrow batch.

    Streaming deduplication has no map-side combine before its shuffle. Without this step, all duplicates of a
    repeatedly redelivered message would go to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return map_batches(df, deduplicate_batches, df.schema)
