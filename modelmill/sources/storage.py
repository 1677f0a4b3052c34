"""Small-file I/O through the Hadoop FileSystem API, which supports any path that Spark can access."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all nodes, which is also where ``checkpoint()`` writes.

    On a cluster, it must be configured with ``spark.checkpoint.dir``. It is optional only in local mode.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="modelmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def make_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return :func:`qualify_path` as a percent-encoded URI, in the format used by :func:`iter_input_files`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return _normalize_uri(fs.makeQualified(hadoop_path).toUri().toString()).rstrip("/")


def iter_input_files(df: DataFrame) -> Iterator[str]:
    """Iterate over a DataFrame's input file URIs. Unlike ``DataFrame.inputFiles``, fetch them lazily from the JVM."""
    return map(_normalize_uri, df._jdf.inputFiles())


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the file size in bytes for a URI from :func:`iter_input_files`."""
    fs, hadoop_path = _get_fs_and_path(spark, getattr(spark._jvm, "java.net.URI")(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"Cannot rename {path} to {new_path}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a file atomically, so readers never see partial content. The file must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    staging_path = hadoop_path.getParent().suffix(f"/_draft-{uuid.uuid4().hex}")
    stream = fs.create(staging_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_bytes(spark, path, json.dumps(document, ensure_ascii=False).encode())


def _get_fs_and_path(spark: SparkSession, path: Any) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _normalize_uri(uri: str) -> str:
    return uri.replace(":///", ":/", 1)
