"""Numeric and date expressions."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    exp,
    expr,
    floor,
    lit,
    nanvl,
    when,
)

SECONDS_PER_DAY = 86_400
LAST_SECOND_OF_9999 = 253_402_300_799


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above every number."""
    return F.abs(value) <= sys.float_info.max


def all_finite(columns: Sequence[str]) -> Column:
    return reduce(and_, map(is_finite, columns))


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None))


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def dot_product(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two array columns in double precision, summing in index order.

    The sum is unrolled because whole-stage codegen does not support higher-order functions. Raises an error if
    either array does not have ``length`` elements.
    """
    terms = (
        " + ".join(
            f"double(`{left}`[{i}]) * double(`{right}`[{i}])" for i in range(length)
        )
        or "0d"
    )
    length_mismatch = (
        f"abs(array_size(`{left}`) - {length}) + abs(array_size(`{right}`) - {length})"
    )
    return expr(
        f"if({length_mismatch} > 0, raise_error('Vectors must have {length} values'), {terms})"
    )


def utc_date(epoch_seconds: str) -> Column:
    """Convert a Unix timestamp to a UTC date, ignoring the session time zone. Returns null outside 1970 to 9999."""
    seconds = col(epoch_seconds)
    epoch_day = floor(seconds / SECONDS_PER_DAY).cast("int")
    return when(seconds.between(0, LAST_SECOND_OF_9999), date_from_unix_date(epoch_day))
