"""Store a corpus as a single stream of token ids, in binary shards with random access to any token.

A store is a directory containing ``shards/*.dac`` and a Parquet ``manifest`` that lists each shard with the stream
offset of its first token. Each task attempt writes its own files. The manifest is written last and only lists files
from attempts that Spark accepts, so a lost executor can leave orphaned files but cannot corrupt the store.

A shard consists of ``MAGIC``, an 8-byte header length, a JSON header, and arrays padded to 8-byte alignment. The header
lists each array's name, NumPy dtype and length. The arrays are those of :mod:`modelmill.llm.tokens.dac`, plus
``doc_ids``, ``lacks_id`` and ``doc_bounds``, where document i spans tokens ``doc_bounds[i]:doc_bounds[i + 1]``.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnull, when, xxhash64

from modelmill.execution import (
    WAVES,
    lookup_table,
    map_batches,
    materialize,
    get_shuffle_partitions,
    get_task_slots,
)
from modelmill.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    iter_text_slices,
    whole_text,
)
from modelmill.llm.documents import deduplicate_documents
from modelmill.llm.tokens import dac
from modelmill.llm.tokens.encoding import worker_encoder
from modelmill.llm.tokens.pretokens import TokenizerFile
from modelmill.operators.ordering import add_running_totals
from modelmill.sources import storage

MAGIC = b"MILLDAC1"
SHARD_TOKENS = 1 << 22
MANIFEST_SCHEMA = (
    "file string, first_token long, n_tokens long, n_docs long, n_bytes long"
)


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize the documents, append ``eos_id`` to each, write them in ascending id order, and return the manifest.

    ``store_dir`` must not already contain a store, and must be accessible to both Spark and PyArrow. A shard is
    flushed once it reaches ``shard_tokens``; documents never span shards, regardless of length. Null or empty text
    encodes to just ``eos_id``. Rows are deduplicated with :func:`deduplicate_documents`, and null ids sort first.
    Other columns are ignored, and empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    if storage.exists(spark, f"{store_dir}/manifest"):
        raise FileExistsError(f"{store_dir} already holds a token store")
    shard_dir = _shard_folder_uri(spark, store_dir)
    # Fail fast, before shuffling the corpus, if PyArrow does not support the file system.
    FileSystem.from_uri(shard_dir)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        for i, (doc_ids, lengths, ids) in enumerate(
            _split_into_shards(batches, tokenizer_file, eos_id, shard_tokens)
        ):
            doc_index = {
                "doc_ids": doc_ids.fill_null(0).to_numpy().astype("<i8"),
                "lacks_id": doc_ids.is_null().to_numpy(zero_copy_only=False),
                "doc_bounds": lengths_to_offsets(lengths).astype("<i8"),
            }
            filename = f"{partition_id:06d}-{i:06d}-{attempt_id}.dac"
            n_bytes = _write_shard(
                f"{shard_dir}/{filename}", doc_index | dac.encode(ids)
            )
            stats = {"n_tokens": len(ids), "n_docs": len(lengths), "n_bytes": n_bytes}
            yield pa.RecordBatch.from_pylist(
                [{"part": partition_id, "number": i, "file": filename, **stats}]
            )

    deduped_df = deduplicate_documents(
        docs.select(col("doc_id").cast("long"), whole_text("text").alias("text"))
    )
    sort_keys = ["doc_id", when(isnull("doc_id"), xxhash64("text"))]
    sorted_df = deduped_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    schema = (
        "part long, number long, file string, n_tokens long, n_docs long, n_bytes long"
    )
    shards_df = materialize(map_batches(sorted_df, write_shards, schema))
    totals_df = add_running_totals(
        shards_df, [], ["part", "number"], {"tokens": "n_tokens"}
    )
    manifest = totals_df.selectExpr(
        "file",
        "tokens_so_far - n_tokens AS first_token",
        "n_tokens",
        "n_docs",
        "n_bytes",
    )
    manifest.write.parquet(f"{store_dir}/manifest")
    return read_manifest(spark, store_dir)


def read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{store_dir}/manifest")


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and binary ``token_ids``."""
    shard_dir = _shard_folder_uri(spark, store_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = open_shard(f"{shard_dir}/{entry['file']}")
            offsets = shard["doc_bounds"]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], mask=shard["lacks_id"]),
                    "start": entry["first_token"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": build_binary_array(dac.decode(shard), offsets),
                }
            )

    manifest = read_manifest(spark, store_dir).select("file", "first_token")
    n_partitions = max(
        1,
        min(
            manifest.count(),
            max(WAVES * get_task_slots(spark), get_shuffle_partitions(spark)),
        ),
    )
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return map_batches(manifest.repartition(n_partitions), read_shards, schema)


def lookup_tokens(requests: DataFrame, store_dir: str) -> DataFrame:
    """Return ``position`` and ``token_id`` for each row of ``requests`` whose ``position`` is within the stream.

    Requests are resolved in their own partition rather than grouped by shard, so a hot shard does not cause skew.
    """
    spark = requests.sparkSession
    manifest = read_manifest(spark, store_dir)
    shard_dir = _shard_folder_uri(spark, store_dir)

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_offsets, starts, counts = np.unique(
                batch["first_token"], return_index=True, return_counts=True
            )
            for shard_offset, start, count in zip(shard_offsets, starts, counts):
                shard = open_shard(f"{shard_dir}/{batch['file'][start]}")
                positions = batch["position"].slice(start, count).to_numpy()
                ids = dac.access(shard, positions - shard_offset)
                yield pa.record_batch(
                    {"position": positions, "token_id": ids.astype(np.int64)}
                )

    # Bin positions by the average shard size to turn the range join into an equi-join.
    bin_size = int(manifest.agg(avg("n_tokens")).first()[0] or 1)
    bins_sql = f"sequence(first_token DIV {bin_size}, (first_token + n_tokens - 1) DIV {bin_size})"
    shards_df = lookup_table(
        manifest.selectExpr(
            "file", "first_token", "n_tokens", f"explode({bins_sql}) AS stretch"
        )
    )
    matched_df = (
        requests.selectExpr(
            "CAST(position AS long) AS position", f"position DIV {bin_size} AS stretch"
        )
        .join(shards_df, "stretch")
        .filter("position >= first_token AND position < first_token + n_tokens")
        .select("position", "file", "first_token")
    )
    return map_batches(
        matched_df.sortWithinPartitions("position"),
        lookup_partition,
        "position long, token_id long",
    )


def open_shard(uri: str) -> dict[str, np.ndarray]:
    """Load a shard's arrays for ``dac.access``. Local files are memory-mapped; remote files are read in full."""
    fs, path = FileSystem.from_uri(uri)
    with (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    ) as stream:
        if stream.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        header = json.loads(stream.read(int.from_bytes(stream.read(8), "little")))
        buffer = stream.read_buffer()
    arrays, offset = {}, 0
    for name, dtype, length in header:
        arrays[name] = np.frombuffer(buffer, dtype, length, offset)
        offset += _align_to_8_bytes(arrays[name].nbytes)
    return arrays


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI for PyArrow: percent-encode non-ASCII characters and normalize S3 schemes to ``s3``."""
    return quote(re.sub("^s3[an]:", "s3:", hadoop_uri), safe="%/:@")


def _write_shard(uri: str, arrays: dict[str, np.ndarray]) -> int:
    header = json.dumps(
        [(name, array.dtype.str, len(array)) for name, array in arrays.items()]
    ).encode()
    header = header.ljust(_align_to_8_bytes(len(header)))
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(posixpath.dirname(path))
    with fs.open_output_stream(path) as stream:
        stream.write(MAGIC + len(header).to_bytes(8, "little") + header)
        for array in arrays.values():
            stream.write(array.tobytes().ljust(_align_to_8_bytes(array.nbytes), b"\0"))
        return stream.tell()


def _split_into_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer_file: TokenizerFile,
    eos_id: int,
    shard_tokens: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize a partition and yield the document ids, document lengths and token ids of each shard."""
    doc_ids, lengths, ids = [], [], []
    for chunk in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    ):
        chunk_lengths, chunk_ids = worker_encoder(tokenizer_file).encode(
            chunk["text"], eos_id
        )
        offsets = lengths_to_offsets(chunk_lengths)
        start = 0
        while start < len(chunk):
            remaining_capacity = shard_tokens - sum(map(len, ids))
            stop = min(
                np.searchsorted(offsets, offsets[start] + remaining_capacity),
                len(chunk),
            )
            doc_ids.append(chunk["doc_id"][start:stop])
            lengths.append(chunk_lengths[start:stop])
            ids.append(chunk_ids[offsets[start] : offsets[stop]])
            start = stop
            if len(ids[-1]) >= remaining_capacity:
                yield pa.concat_arrays(doc_ids), np.concatenate(
                    lengths
                ), np.concatenate(ids)
                doc_ids, lengths, ids = [], [], []
    if ids:
        yield pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)


def _shard_folder_uri(spark: SparkSession, store_dir: str) -> str:
    return to_arrow_uri(storage.qualify_uri(spark, f"{store_dir}/shards"))


def _align_to_8_bytes(n_bytes: int) -> int:
    return n_bytes + -n_bytes % 8
