"""Conform DataFrames to an expected schema and preview their rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substring, xxhash64


def conform_columns(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Select columns by canonical name or alias and rename them to their canonical names.

    Each candidate is matched exactly, then case-insensitively, before the next alias is tried.
    """
    positional_df = df.toDF(*[f"column_{i}" for i in range(len(df.columns))])
    indices = {
        name: _find_column(df.columns, [name, *alias_names])
        for name, alias_names in aliases.items()
    }
    return positional_df.select(*[f"column_{i}" for i in indices.values()]).toDF(
        *indices
    )


def _find_column(columns: Sequence[str], candidates: Sequence[str]) -> int:
    lowercase_columns = [name.lower() for name in columns]
    for name in candidates:
        if name in columns:
            return columns.index(name)
        if name.lower() in lowercase_columns:
            return lowercase_columns.index(name.lower())
    raise ValueError(
        f"Wanted one of the columns {list(candidates)}, but the table has {list(columns)}"
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns, leaving the others unchanged."""
    return df.withColumns(
        {name: col(name).cast(data_type) for name, data_type in types.items()}
    )


def with_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add missing columns with default values. As with SQL DEFAULT, nulls in existing columns are preserved."""
    existing = {name.lower() for name in df.columns}
    return df.withColumns(
        {
            name: lit(value)
            for name, value in defaults.items()
            if name.lower() not in existing
        }
    )


def preview(
    df: DataFrame, n: int, truncate: int, order_by: Sequence[Column | str] | None = None
) -> DataFrame:
    """Return the first ``n`` rows, with strings truncated to ``truncate`` characters.

    By default, rows are ordered by their hash, which is arbitrary but deterministic.
    """
    head_df = df.orderBy(*(order_by or [xxhash64(*df.columns), *df.columns])).limit(n)
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return head_df.withColumns(
        {name: substring(name, 1, truncate) for name in string_cols}
    )
