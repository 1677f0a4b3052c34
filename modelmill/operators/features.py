"""Prepare and profile binary classifier input: numeric feature columns and a ``label``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, get, lit, when

from modelmill.arrays import columns_to_matrix
from modelmill.execution import broadcast_if_small, repartition_if_small
from modelmill.functions.draws import DEFAULT_SEED, normal, uniform
from modelmill.functions.numeric import all_finite, is_finite
from modelmill.functions.text import strip
from modelmill.operators.columns import cast_columns

# Oversampling factor, applied again on each retry when deduplication leaves too few points.
ROWS_PER_POINT = 8


def prepare_features_and_label(
    df: DataFrame, features: Sequence[str], class_col: str, positive: str
) -> DataFrame:
    """Cast the features to double and add ``label``: 1 where the stripped ``class_col`` is ``positive``, else 0."""
    label = strip(class_col).eqNullSafe(positive).cast("int")
    return cast_columns(df, dict.fromkeys(features, "double")).withColumn(
        "label", label
    )


def filter_valid_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the rows whose features are all non-null and finite."""
    return df.filter(all_finite(features))


def filter_training_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the rows with valid features and a non-null label."""
    return filter_valid_rows(df, features).filter("label IS NOT NULL")


def sample_distinct_points(
    df: DataFrame, n_rows: int, n_points: int, salt: str, seed: int
) -> np.ndarray:
    """Deterministically sample up to ``n_points`` distinct points by taking those with the smallest hashes."""
    row_hash = uniform(salt, seed, *df.columns)
    fraction = n_points / n_rows
    while True:
        fraction *= ROWS_PER_POINT
        sample = (
            df.filter(row_hash < fraction)
            .distinct()
            .orderBy(row_hash, *df.columns)
            .limit(n_points)
            .toArrow()
        )
        if len(sample) == n_points or fraction >= 1:
            return columns_to_matrix(sample, df.columns)


@dataclass(frozen=True)
class Scaler:
    """Feature means, population standard deviations and class counts of the training rows.

    Constant features get a standard deviation of 1. If there are no training rows, the means are ``None``.
    """

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    n_rows: int
    n_positive: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        stddevs = [
            expr(f"if(min(`{name}`) < max(`{name}`), stddev_pop(`{name}`), 1d)")
            for name in features
        ]
        stats_df = filter_training_rows(df, features).agg(
            array(*map(avg, features)),
            array(*stddevs),
            count("*"),
            expr("count_if(label = 1)"),
        )
        return cls(list(features), *stats_df.collect()[0])

    def z_scores(self) -> list[Column]:
        """Return one z-score column per feature, null where the value is missing or not finite."""
        return [
            when(is_finite(name), (col(name) - lit(mean)) / stddev)
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]

    def require_both_classes(self) -> None:
        if not 0 < self.n_positive < self.n_rows:
            raise ValueError("Training needs usable rows of both classes")


def standard_scale(
    train_df: DataFrame, df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``<feature>_z`` z-score columns to ``df``, fitting the scaler only on the training rows of ``train_df``."""
    z_scores = Scaler.fit(train_df, features).z_scores()
    return df.withColumns(
        {f"{name}_z": column for name, column in zip(features, z_scores)}
    )


def class_counts(df: DataFrame) -> DataFrame:
    """Count the rows per non-null label as ``class_size``."""
    return (
        df.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(count("*").alias("class_size"))
    )


def class_feature_histogram(
    df: DataFrame, features: Sequence[str], bins: int = 15
) -> DataFrame:
    """Compute a histogram of finite values per class and feature, with equal-width bins over that class's range.

    Empty bins are included, the last bin contains the maximum, and a constant feature gets a range of width 1.
    """
    values_df = df.filter("label IS NOT NULL").unpivot(
        "label", list(features), "feature", "value"
    )
    values_df = values_df.withColumn(
        "value", when(is_finite("value"), col("value").cast("double"))
    )
    ranges_df = values_df.groupBy("label", "feature").agg(
        expr("min(value) - if(min(value) = max(value), 0.5d, 0d) AS low"),
        expr("max(value) + if(min(value) = max(value), 0.5d, 0d) AS high"),
        count("*").alias("class_size"),
    )
    ranges_df = broadcast_if_small(ranges_df.filter("low IS NOT NULL"))
    binned_df = (
        values_df.filter("value IS NOT NULL")
        .join(ranges_df, ["label", "feature"])
        .selectExpr(
            *ranges_df.columns,
            f"int(least(floor(try_divide({bins} * (value - low), high - low)), {bins - 1})) AS bin",
            "1 AS n",
        )
    )
    all_bins_df = ranges_df.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin", "0 AS n"
    )
    counts_df = (
        binned_df.unionByName(all_bins_df)
        .groupBy(*ranges_df.columns, "bin")
        .agg(F.sum("n").alias("n_samples"))
    )
    return counts_df.selectExpr(
        "label",
        "feature",
        "bin",
        f"low + bin * (high - low) / {bins} AS bin_low",
        f"low + (bin + 1) * (high - low) / {bins} AS bin_high",
        "n_samples",
        "class_size",
    )


def augment_classes(
    df: DataFrame,
    key: str,
    stddevs: Mapping[str, tuple[float, float]],
    rows_per_source: int = 80,
    seed: int = DEFAULT_SEED,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Expand each training row into samples with Gaussian noise added to its features, numbered by ``draw``.

    ``stddevs`` maps each feature to its noise standard deviations for labels 0 and 1. ``passthrough_cols`` are
    copied unchanged from the source row.
    """
    noisy_features = {
        name: col(name)
        + get(lit(list(stddev_by_label)), "label") * normal(name, seed, key, "draw")
        for name, stddev_by_label in stddevs.items()
    }
    draws = expr(f"posexplode(array_repeat(0, {rows_per_source})) AS (draw, _)")
    source_df = repartition_if_small(
        filter_training_rows(df, list(stddevs)), growth=rows_per_source
    )
    exploded_df = source_df.select(key, "label", *stddevs, *passthrough_cols, draws)
    return exploded_df.withColumns(noisy_features).select(
        key, "draw", "label", *stddevs, *passthrough_cols
    )
