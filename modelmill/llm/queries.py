"""Predefined corpus queries. Each takes a Spark session and a data directory, and processes its entire input table.

Queries return digests that are small enough to compare between runs. Use the underlying operators to get the full
texts, token ids and files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from modelmill.execution import repartition_if_small
from modelmill.llm.decontamination import find_contamination
from modelmill.llm.dedup.near_duplicates import near_duplicate_groups
from modelmill.llm.dedup.shingles import SimilarityRule
from modelmill.llm.pages.extraction import extract_text
from modelmill.llm.pii.detection import find_pii
from modelmill.llm.pii.examples import generate_synthetic_examples
from modelmill.llm.pii.model import fit_span_model
from modelmill.llm.quality.model import DocumentModel, fit_document_model
from modelmill.llm.quality.sites import classify_documents
from modelmill.llm.secret_scan import PATTERNS, scan_secrets
from modelmill.llm.spans import format_spans
from modelmill.llm.tokens.counts import count_tokens
from modelmill.llm.tokens.packing import (
    SEQUENCE_TOKENS,
    chunk_documents,
    assign_chunks_to_sequences,
)
from modelmill.llm.tokens.store import read_token_store, write_token_store
from modelmill.sources.storage import make_temp_path
from modelmill.sources.tables import table_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT_ID = 2
DEFECTS = {"low_quality": "quality = 0", "toxic": "toxic = 1"}
# Documents have no URL, so use the source as the host and the language as the path.
SITE_COLUMNS = {"host": "source", "path": "lang"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def train_document_model(spark: SparkSession, data_dir: str) -> DocumentModel:
    return fit_document_model(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels"), DEFECTS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityRule(shingle_words=4)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts = count_tokens(read_documents(spark, data_dir), COUNTING_TOKENIZER)
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {SEQUENCE_TOKENS} AS over_limit"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's training sequence and offset, with a checksum of its token ids."""
    chunks = chunk_documents(
        read_documents(spark, data_dir), TRAINING_TOKENIZER, END_OF_TEXT_ID
    )
    assignments = assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )
    return assignments.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving its rendered layout."""
    return extract_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    ).select("page_id", "url", "text")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document: counts and a digest of the pattern matches, plus all spans."""
    matches = F.filter("secrets", lambda span: span.kind.isin(*PATTERNS))
    return _span_report(
        scan_secrets(read_documents(spark, data_dir)),
        col("secrets"),
        matches,
        list(PATTERNS),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item ids."""
    overlap = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's low-quality and toxicity probabilities given its text and site, and whether to keep it."""
    return classify_documents(
        read_documents(spark, data_dir),
        train_document_model(spark, data_dir),
        **SITE_COLUMNS,
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, read it back, and report each document's offset and checksum."""
    store_dir = make_temp_path(spark, "token-store")
    write_token_store(
        read_table(spark, data_dir, "documents"),
        store_dir,
        TRAINING_TOKENIZER,
        END_OF_TEXT_ID,
    )
    stored = read_token_store(spark, store_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the spans flagged ``certain``, plus all spans."""
    detections = find_pii(
        read_documents(spark, data_dir),
        fit_span_model(generate_synthetic_examples(spark)),
    )
    certain_spans = F.filter("pii", lambda span: span.certain)
    return _span_report(
        detections, col("pii"), certain_spans, ["email", "ip", "card", "phone"]
    )


def _span_report(
    detections: DataFrame, spans: Column, base_spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of the rule-based ``base_spans``, plus all ``spans`` formatted as text."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, base_kinds),
        digest,
        format_spans(spans).alias("spans"),
    )
