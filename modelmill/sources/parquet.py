"""Read and write Parquet snapshots. A snapshot directory is replaced in full, and only after a successful write."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from modelmill.execution import run_concurrently
from modelmill.sources import storage

log = logging.getLogger(__name__)

# Lowercase error message substrings indicating that storage is temporarily read-only.
READ_ONLY_ERROR_MARKERS = ("safemodeexception", "safe mode", "read-only file system")
# Name prefixes of the files and directories left by a completed or interrupted Spark write.
SPARK_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging",
    "__magic",
)
# Streams detect completed writes by the _SUCCESS marker, which some clusters disable by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def parquet_scan(
    spark: SparkSession, path: str, recursive: bool = False, names: str | None = None
) -> DataFrame:
    """Read a Parquet file or directory with its stored schema. ``names`` is an optional glob filter on file names."""
    try:
        return spark.read.parquet(
            path, pathGlobFilter=names, recursiveFileLookup=recursive
        )
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"No Parquet file in {path}") from error
        raise


def parquet_overwrite(
    df: DataFrame,
    path: str,
    files: int | None = None,
    attempts: int = 3,
    pause_seconds: float = 15.0,
    verify: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite the snapshot at ``path`` with at most ``files`` files, and return a DataFrame that reads it.

    ``verify`` is called on the written data before it replaces the old snapshot, and can raise to abort the overwrite.
    """
    reader = df.sparkSession.read.schema(df.schema)
    writer = (
        (df.coalesce(files) if files else df)
        .write.mode("overwrite")
        .options(**SUCCESS_MARKER_OPTIONS)
    )

    def write_and_verify(output_dir: str) -> None:
        retry_while_read_only(
            partial(writer.parquet, output_dir), attempts, pause_seconds
        )
        if verify:
            verify(reader.parquet(output_dir))

    overwrite_folder(df, path, write_and_verify)
    return reader.parquet(path)


def overwrite_folder(df: DataFrame, path: str, write_fn: Callable[[str], None]) -> None:
    """Write ``df`` to ``path`` using ``write_fn``, via a staging directory if ``path`` already exists.

    The previous output stays readable until the new write completes. It is then moved under the sibling
    directory ``_<name>.versions``, from which it can be restored.
    """
    spark = df.sparkSession
    if not storage.exists(spark, path):
        return write_fn(path)
    validate_overwrite_path(df, path)
    parent, _, name = storage.qualify_path(spark, path).rpartition("/")
    version_prefix = f"{parent}/_{name}.versions/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    write_fn(f"{version_prefix}-draft")
    storage.rename(spark, path, f"{version_prefix}-replaced")
    storage.rename(spark, f"{version_prefix}-draft", path)
    spark.catalog.refreshByPath(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write independent tables concurrently to ``<output_dir>/<name>``, and return DataFrames that read them."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = {
        name: partial(parquet_overwrite, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    }
    return run_concurrently(spark, write_tasks)


def retry_while_read_only(
    write_fn: Callable[[], None], attempts: int, pause_seconds: float
) -> None:
    """Retry a write while storage is read-only, such as during startup. Other errors are raised immediately."""
    for attempt in range(1, attempts):
        try:
            return write_fn()
        except Exception as error:
            if not any(
                marker in str(error).lower() for marker in READ_ONLY_ERROR_MARKERS
            ):
                raise
            log.warning("Storage is read-only (attempt %d of %d)", attempt, attempts)
            time.sleep(pause_seconds)
    return write_fn()


def validate_overwrite_path(df: DataFrame, path: str) -> None:
    """Raise ``ValueError`` if ``path`` contains input files of ``df`` or anything other than Spark output."""
    spark = df.sparkSession
    target_uri = storage.qualify_uri(spark, path)
    if any(
        f"{uri}/".startswith(f"{target_uri}/") for uri in storage.iter_input_files(df)
    ):
        raise ValueError(f"Cannot replace {path}: it holds the input")
    unexpected_names = [
        name
        for name in storage.list_names(spark, path)
        if not name.startswith(SPARK_OUTPUT_PREFIXES)
    ]
    if unexpected_names:
        raise ValueError(
            f"Cannot replace {path}: {unexpected_names[0]} is not part of an earlier output"
        )
