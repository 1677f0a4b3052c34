"""Build training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
return the ``documents`` schema and drop any extra input columns. Empty input produces empty output, and no stage
truncates text before evaluating it.

Run with ``spark-submit corpus_pipeline.py <tables> <output>``. Rerun with the same arguments to resume after a failure.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, zeroifnull

from modelmill.execution import repartition_if_small
from modelmill.llm.decontamination import drop_contaminated
from modelmill.llm.dedup.near_duplicates import drop_near_duplicates
from modelmill.llm.quality.sites import drop_rejected
from modelmill.llm.queries import (
    END_OF_TEXT_ID,
    SITE_COLUMNS,
    TRAINING_TOKENIZER,
    train_document_model,
    read_table,
)
from modelmill.llm.secret_scan import redact_secrets
from modelmill.llm.tokens.packing import chunk_documents, assign_chunks_to_sequences
from modelmill.session import build_session
from modelmill.sources import storage
from modelmill.sources.parquet import parquet_overwrite

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely junk or toxic documents, using a model trained on the labelled documents in ``sf_dir``.

    Null text is treated as empty, and a null source or language counts as a separate site. Duplicate rows and
    rows with a null id are scored like any other row.
    """
    return drop_rejected(
        _select_documents(docs), train_document_model(spark, sf_dir), **SITE_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates (five-word shingles, similarity >= 0.8), keeping the smallest id in each cluster.

    Rows with the same id are deduplicated to one. Rows with no words or a null id never match and are kept.
    """
    return drop_near_duplicates(_select_documents(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that are at least 5% benchmark text, regardless of id. Rows with no words are kept."""
    return drop_contaminated(
        _select_documents(docs), read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and update ``n_chars`` to match. Preserves all rows and null values."""
    redacted = redact_secrets(
        _select_documents(docs).withColumn("old_length", length("text"))
    )
    length_delta = zeroifnull(length("text") - col("old_length"))
    return redacted.withColumn("n_chars", col("n_chars") + length_delta).select(
        DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its offset in a sequence of at most 4096 tokens.

    Null or empty text yields only the end-of-text token. Duplicate rows are packed once, and null ids are included.
    """
    packed = assign_chunks_to_sequences(
        chunk_documents(_select_documents(docs), TRAINING_TOKENIZER, END_OF_TEXT_ID)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes its output to ``<folder>/<stage>`` for the next stage to read.

    ``folder`` defaults to a new directory in shared storage. Pass the folder of an interrupted run to resume from its
    first incomplete stage; the input tables must be unchanged. Raises ``ValueError`` if the input path differs.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = folder or storage.make_temp_path(spark, "corpus-pipeline")
    can_reuse = _check_or_write_run_marker(spark, folder, sf_dir)
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        can_reuse = can_reuse and storage.exists(spark, f"{path}/_SUCCESS")
        docs = (
            spark.read.parquet(path)
            if can_reuse
            else parquet_overwrite(stage(spark, docs, sf_dir), path)
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents, labels and benchmark, each as <name>.parquet",
    )
    parser.add_argument("output", help="the folder for the result of every stage")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    run(spark, args.tables, args.output)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(f'{args.output}/{name}').count()} rows")


def _check_or_write_run_marker(spark: SparkSession, folder: str, sf_dir: str) -> bool:
    """Validate the input path in the run marker, or write the marker if missing. Return whether it already existed."""
    path = f"{folder}/input.json"
    marker = {"tables": storage.qualify_path(spark, sf_dir)}
    if not storage.exists(spark, path):
        storage.write_json(spark, path, marker)
        return False
    if (existing_marker := storage.read_json(spark, path)) != marker:
        raise ValueError(f"{folder} holds a run over {existing_marker['tables']}")
    return True


def _select_documents(docs: DataFrame) -> DataFrame:
    return repartition_if_small(docs.select(DOCUMENT_COLUMNS))


if __name__ == "__main__":
    main()
