"""Helpers for document DataFrames that may have duplicate or null ids and arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    isnull,
    max_by,
    sha2,
    struct,
    when,
)

from modelmill.execution import MAX_LOOKUP_ROWS, materialize, materialize_with_count
from modelmill.llm.batches import whole_text


def deduplicate_documents(
    docs: DataFrame, max_lookup_rows: int = MAX_LOOKUP_ROWS
) -> DataFrame:
    """Return one row per document.

    Rows are deduplicated by ``doc_id``, keeping the row whose text sorts last. Rows with a null id are
    deduplicated by text.

    The ids are checked first. Up to ``max_lookup_rows`` duplicate ids are broadcast, so only their rows are shuffled
    rather than the whole corpus. Above that limit, all rows are aggregated, which gives the same result.
    """
    n_rows, n_ids = docs.agg(count("*"), count_distinct("doc_id")).first()
    if n_rows == n_ids:
        return docs
    join_key = unused_column_name(docs, "repeated_id")
    counts = docs.groupBy(col("doc_id").alias(join_key)).count()
    duplicate_ids, n_duplicate_ids = materialize_with_count(
        counts.filter("count > 1").select(join_key)
    )
    if n_duplicate_ids > max_lookup_rows:
        return _keep_one_row_per_document(docs)
    join_condition = col("doc_id").eqNullSafe(col(join_key))
    unique_docs, duplicate_docs = (
        docs.join(broadcast(duplicate_ids), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_docs.union(materialize(_keep_one_row_per_document(duplicate_docs)))


def _keep_one_row_per_document(docs: DataFrame) -> DataFrame:
    rows = docs.select(
        "doc_id", whole_text("text").alias("text"), struct("*").alias("row")
    )
    grouped = rows.groupBy("doc_id", when(isnull("doc_id"), sha2("text", 256)))
    return grouped.agg(
        max_by("row", struct("text", col("row").cast("string"))).alias("row")
    ).select("row.*")


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct only once."""
    name = unused_column_name(df, "record")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)
