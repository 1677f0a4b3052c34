"""Skew-resistant ranks and running totals within groups.

A window function sorts each group in a single task, so these operators first sample the data to detect skewed
groups. Those are range-partitioned into slices by sort key, the window runs within each slice, and the totals of
preceding slices are added as offsets. Sampling only determines the slice boundaries; results are always exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    isnotnull,
    lit,
    negative,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from modelmill.execution import get_shuffle_partitions

MIN_SLICE_ROWS = 50_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 20


def rank_top_n(df: DataFrame, n: int, count_col: str, key_col: str) -> DataFrame:
    """Return the top ``n`` rows by ``count_col`` with a 1-based ``rank``, breaking ties by ascending ``key_col``."""
    top_rows = df.orderBy(desc(count_col), key_col).limit(n)
    entry = struct(negative(count_col), key_col, struct(*df.columns).alias("row"))
    sorted_entries = top_rows.agg(sort_array(collect_list(entry)).alias("entries"))
    return sorted_entries.select(posexplode("entries.row")).selectExpr(
        "pos + 1 AS rank", "col.*"
    )


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    probe: DataFrame | None = None,
    slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``."""
    with_counts = add_running_totals(
        df, keys, order_by, {"rows": lit(1)}, probe, slice_rows
    )
    return with_counts.withColumnsRenamed(
        {"rows_so_far": "position", "rows_total": "group_size"}
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column | str],
    probe: DataFrame | None = None,
    slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add the inclusive running total ``<name>_so_far`` and the group total ``<name>_total`` for each measure.

    ``order_by`` is ascending and should be unique within a group. Pass ``probe`` to sample a different table
    that has the same keys and sort values but is cheaper to read than ``df``.
    """
    sliced = _slice_skewed_groups(
        df, df if probe is None else probe, keys, order_by, slice_rows
    )
    if sliced is None:
        return df.withColumns(_window_sums(measures, keys, order_by))

    # Safe to broadcast: there is one row per slice of a skewed group, and the number of slices is bounded.
    slices = sliced.filter("_is_hot").groupBy("_group", "_slice")
    slices = slices.agg(*[F.sum(value).alias(name) for name, value in measures.items()])
    offsets = slices.withColumns(
        _window_sums({name: name for name in measures}, ["_group"], ["_slice"])
    ).select(
        "_group",
        "_slice",
        struct(
            *[(col(f"{name}_so_far") - col(name)).alias(name) for name in measures]
        ).alias("_before"),
        struct(*[col(f"{name}_total").alias(name) for name in measures]).alias(
            "_whole"
        ),
    )
    adjusted_totals = {}
    for name in measures:
        adjusted_totals[f"{name}_so_far"] = col(f"{name}_so_far") + zeroifnull(
            f"_before.{name}"
        )
        adjusted_totals[f"{name}_total"] = coalesce(f"_whole.{name}", f"{name}_total")
    # Repartition explicitly, or the window could reuse a join's partitioning and keep a group's slices in one task.
    return (
        sliced.drop("_group", "_is_hot")
        .repartition(*keys, "_slice")
        .withColumns(_window_sums(measures, [*keys, "_slice"], order_by))
        .withColumn("_group", _group(keys))
        .join(broadcast(offsets), ["_group", "_slice"], "left")
        .withColumns(adjusted_totals)
        .select(*df.columns, *adjusted_totals)
    )


def count_at_most(
    df: DataFrame,
    sorted_array_col: str,
    value: Column,
    max_length: int,
    output_col: str,
) -> DataFrame:
    """Add the number of elements in a sorted array column that are at most ``value``, using binary search."""
    count = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_length.bit_length())):
        stride = 1 << bit
        can_advance = get(sorted_array_col, count + (stride - 1)) <= value
        df = df.withColumn(
            output_col, when(can_advance, count + stride).otherwise(count)
        )
    return df


def _window_sums(
    measures: Mapping[str, Column | str],
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        f"{name}_{suffix}": F.sum(value).over(frame)
        for name, value in measures.items()
        for suffix, frame in (("so_far", running_frame), ("total", full_frame))
    }


def _group(keys: Sequence[str]) -> Column:
    """Combine the grouping keys into a single join key. Using a struct makes the join null-safe."""
    return struct(*keys) if keys else lit(0)


def _slice_skewed_groups(
    df: DataFrame,
    probe: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_rows: int,
) -> DataFrame | None:
    """Add ``_group``, ``_is_hot`` and ``_slice``, or return ``None`` if no group is large enough for two slices."""
    sample, samples_per_slice = _sample_for_slicing(probe, slice_rows)
    if (
        sample.groupBy(*keys)
        .count()
        .filter(f"count >= {2 * samples_per_slice}")
        .isEmpty()
    ):
        return None

    # Slices grow with the table, so the sample size and boundary count depend on partition count, not data volume.
    max_slices = SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    sample, samples_per_slice = _sample_for_slicing(
        probe, max(slice_rows, probe.count() // max_slices)
    )
    sort_key = struct(*order_by)
    skewed_groups = (
        sample.groupBy(_group(keys).alias("_group"))
        .agg(sort_array(collect_list(sort_key)).alias("sample"))
        .filter(f"size(sample) >= {2 * samples_per_slice}")
        .selectExpr(
            "_group",
            f"filter(sample, (value, i) -> i > 0 AND i % {samples_per_slice} = 0) AS _cuts",
        )
    )
    boundaries = skewed_groups.toArrow()
    if boundaries.num_rows == 0:
        return None

    with_boundaries = (
        df.withColumn("_group", _group(keys))
        .join(
            broadcast(
                df.sparkSession.createDataFrame(boundaries, skewed_groups.schema)
            ),
            "_group",
            "left",
        )
        .withColumn("_is_hot", isnotnull("_cuts"))
    )
    max_boundaries = pc.max(pc.list_value_length(boundaries["_cuts"])).as_py()
    return count_at_most(
        with_boundaries, "_cuts", sort_key, max_boundaries, "_slice"
    ).drop("_cuts")


def _sample_for_slicing(df: DataFrame, slice_rows: int) -> tuple[DataFrame, int]:
    """Return a sample of ``df`` and the expected number of sampled rows per slice."""
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    return df.sample(fraction=samples_per_slice / slice_rows, seed=0), samples_per_slice
