"""Streaming file sources and idempotent Parquet sinks.

Each stream stores its checkpoint and output tables in one directory. On restart, Spark replays the uncommitted
micro-batch with the same rows and batch ID, and each sink overwrites that batch's previous output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from modelmill.execution import get_task_slots
from modelmill.sources import storage
from modelmill.sources.parquet import parquet_overwrite
from modelmill.sources.tables import SCHEMAS

BATCH_PREFIX = "batch-"
STATE_PARTITIONS = "spark.sql.shuffle.partitions"
# Each shuffle partition has its own state store, so limit that overhead for daily aggregates of a few thousand rows.
SMALL_STATE = {STATE_PARTITIONS: "2"}


def get_rocksdb_state_conf(
    spark: SparkSession, partitions: int | None = None
) -> dict[str, str]:
    """Return RocksDB state store settings for per-message state that would not fit on the JVM heap.

    The partition count defaults to one per core and is fixed when a stream first starts.
    """
    return {
        STATE_PARTITIONS: str(partitions or get_task_slots(spark)),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` using a standard table's declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(folder)


def start(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume a stream. Without an ``interval`` such as '1 minute', it processes available data and stops.

    The query clones the session at startup, so ``settings`` are set on the caller's session only while it starts.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _override_conf(stream.sparkSession, settings or {}):
        return writer.start(checkpointLocation=f"{folder}/checkpoint")


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def batch_path(table: str, batch_id: int) -> str:
    return f"{table}/{BATCH_PREFIX}{batch_id:010d}"


def append_batch(batch: DataFrame, table: str, batch_id: int) -> None:
    """Write a micro-batch to its own subdirectory of ``table``."""
    parquet_overwrite(batch, batch_path(table, batch_id))


def list_committed_batches(spark: SparkSession, table: str) -> list[int]:
    """Return committed batch IDs in ascending order. Only the last batch can be incomplete, and is skipped if so."""
    batch_dirs = [
        name
        for name in storage.list_names(spark, table)
        if name.startswith(BATCH_PREFIX)
    ]
    if batch_dirs and not storage.exists(spark, f"{table}/{batch_dirs[-1]}/_SUCCESS"):
        batch_dirs.pop()
    return [int(name.removeprefix(BATCH_PREFIX)) for name in batch_dirs]


def read_batches(
    spark: SparkSession, table: str, schema: StructType | str, first: int = 0
) -> DataFrame:
    """Read a table's committed batches, starting at batch ID ``first``."""
    paths = [
        batch_path(table, batch_id)
        for batch_id in list_committed_batches(spark, table)
        if batch_id >= first
    ]
    return spark.read.schema(schema).parquet(*paths)
