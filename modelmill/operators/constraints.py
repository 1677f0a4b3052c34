"""Data quality checks for constraints that databases enforce but Parquet does not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from modelmill.operators.columns import with_defaults


def check_rows(
    df: DataFrame,
    not_null: Sequence[str] = (),
    checks: Mapping[str, Column] | None = None,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return one row per rule with its ``n_violations`` and the ``n_rows`` checked, using a single scan.

    As with a SQL CHECK constraint, a false condition is a violation but a null one is not.
    """
    violations = {f"{name}_not_null": isnull(name) for name in not_null}
    violations |= {name: ~condition for name, condition in (checks or {}).items()}
    counts = [
        struct(
            lit(name).alias("rule_name"), count_if(is_violation).alias("n_violations")
        )
        for name, is_violation in violations.items()
    ]
    totals_df = with_defaults(df, defaults or {}).agg(
        array(*counts).alias("rules"), F.count("*").alias("n_rows")
    )
    return totals_df.select(inline("rules"), "n_rows")


def check_primary_key(
    df: DataFrame, keys: Sequence[str], message_id: str | None = None
) -> DataFrame:
    """Return the key values that contain nulls (``null_key``) or are duplicated (``repeated_key``).

    If ``message_id`` is set, ``n_messages`` counts its distinct values to distinguish redeliveries from conflicts.
    """
    counts = {"n_rows": F.count("*")}
    if message_id:
        counts["n_messages"] = count_distinct(message_id)
    key_counts_df = df.groupBy(*keys).agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    violation = when(reduce(or_, map(isnull, keys)), "null_key").when(
        col("n_rows") > 1, "repeated_key"
    )
    return key_counts_df.select(*keys, violation.alias("problem"), *counts).filter(
        "problem IS NOT NULL"
    )


def check_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``child_df`` with no match in ``parent_df``, ignoring rows with a null key column."""
    orphans_df = child_df.dropna(subset=list(keys)).join(
        parent_df.select(*keys), list(keys), "left_anti"
    )
    return orphans_df.select(*child_df.columns)
