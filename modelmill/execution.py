"""Execution helpers for partitioning, checkpointing, and size-limited collects and broadcasts."""

from __future__ import annotations

import math
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import islice
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count
from pyspark.sql.types import StructType

from modelmill.sources import storage

K = TypeVar("K")
T = TypeVar("T")
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]

MIN_TASK_BYTES = 128 * 1024
MIN_TASK_ROWS = 10_000
FILE_SPLIT_BYTES = 128 * 1024 * 1024
MAX_BROADCAST_ROWS = 10_000
MAX_LOOKUP_ROWS = 200_000
MAX_CONCURRENT_ACTIONS = 16
WAVES = 4

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, once per application."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was already distributed through --py-files.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        # Spark serves the archive to all executors, even those added later, and deletes its root directory on exit.
        path = (
            Path(SparkFiles.getRootDirectory())
            / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        with zipfile.ZipFile(
            path, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(path))
        _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this package importable on the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it survives executor loss."""
    storage.shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet (much smaller for many narrow rows) and clean up shuffle files."""
    path = storage.make_temp_path(df.sparkSession, "rows")
    with shuffled_once(df) as shuffled_df:
        shuffled_df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffled_once(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a copy of ``df`` that reuses its shuffle files across actions, and clean them up on exit.

    Without explicit cleanup, shuffle files accumulate across steps until the JVM runs garbage collection.
    """
    spark, jdf = df.sparkSession, df.select("*")._jdf
    rdd = jdf.rdd()
    try:
        yield DataFrame(spark._jsparkSession.createDataFrame(rdd, jdf.schema()), spark)
    finally:
        rdd.cleanShuffleDependencies(False)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for repeated scans until exit. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame, growth: int = 1) -> DataFrame:
    """Repartition to use idle cores before expensive per-row work, or before each row expands to ``growth`` rows.

    Only inputs with a few small files are shuffled. An input that already has one split per core is unchanged.
    Round-robin repartitioning sorts rows first, so they must be deterministic, including array element order.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    slots = get_task_slots(spark)
    files = list(islice(storage.iter_input_files(df), slots))
    if len(files) == slots:
        return df
    total_bytes = sum(storage.get_file_size(spark, uri) for uri in files)
    n_partitions = min(slots, math.ceil(growth * total_bytes / MIN_TASK_BYTES))
    return (
        df.repartition(n_partitions)
        if n_partitions > max(len(files), total_bytes // FILE_SPLIT_BYTES)
        else df
    )


def coalesce_to_task_slots(df: DataFrame) -> DataFrame:
    """Coalesce to a few partitions per core, without a shuffle.

    Use before a step that emits a large partial aggregate per task, such as a sketch. The number of partial
    aggregates to merge then scales with cluster size rather than input size.
    """
    spark = df.sparkSession
    return df.coalesce(
        WAVES * max(get_task_slots(spark), get_shuffle_partitions(spark))
    )


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return ``None`` if it has more than ``max_rows`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Collect ``df`` and mark it for broadcast if it has at most ``max_rows`` rows; otherwise return it unchanged.

    Spark estimates an aggregate's size from its input, so without the hint it would shuffle the large side
    of a join even when the aggregate has only a few rows.
    """
    table = collect_if_small(df, max_rows)
    return (
        df
        if table is None
        else broadcast(df.sparkSession.createDataFrame(table, df.schema))
    )


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count. Intended for narrow tables in iterative jobs.

    Small results are coalesced to a few partitions. Spark's size estimate, which a checkpoint would keep, is dropped:
    every join multiplies the estimates, and after about thirty joins the huge values stall query planning.
    """
    spark = df.sparkSession
    observation = Observation()
    jdf = materialize(df.observe(observation, count("*").alias("n_rows")))._jdf
    n_rows = observation.get["n_rows"]
    df_without_stats = DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )
    return df_without_stats.coalesce(1 + n_rows // MIN_TASK_ROWS), n_rows


def lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and mark it for broadcast if it is small enough.

    Larger tables are reshuffled by each join. This lets adaptive query execution split skewed keys on the other
    side, which it cannot do when joining to an aggregate that is already partitioned by the join key.
    """
    lookup_df, n_rows = materialize_with_count(df)
    return broadcast(lookup_df) if n_rows <= MAX_LOOKUP_ROWS else lookup_df


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}
