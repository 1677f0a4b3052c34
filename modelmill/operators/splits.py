"""Samples and train/test splits that do not depend on row order or partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    isnotnull,
    isnull,
    log2,
    row_number,
    shiftright,
    struct,
    when,
)

from modelmill.execution import broadcast_if_small, materialize
from modelmill.functions.draws import (
    DEFAULT_SEED,
    random_exponential,
    random_bits,
    uniform,
)
from modelmill.functions.text import has_content
from modelmill.operators.ordering import MIN_SLICE_ROWS, rank_within_groups

DRAW_BUCKET_BITS = 16
MAX_BROADCAST_DIGESTS = 1_000_000
MAX_MERGED_DRAWS = 2_000
BUCKETS_PER_DOUBLING = 4096


def temporal_split(
    ratings: DataFrame,
    train_frac: float = 0.8,
    user: str = "user_id",
    order: Sequence[str] = ("rated_at", "movie_id"),
    slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add ``split``: each user's earliest ``max(floor(train_frac * n), 1)`` rows are train, the rest test."""
    part, whole = _to_integer_ratio(train_frac)
    split = expr(
        f"if(position = 1 OR position * {whole} <= group_size * {part}, 'train', 'test') AS split"
    )
    return rank_within_groups(ratings, [user], order, slice_rows=slice_rows).select(
        *ratings.columns, split
    )


def drop_blank_text(df: DataFrame, text: str = "full_text") -> DataFrame:
    """Drop the rows whose text is null, empty or only spaces."""
    return df.filter(has_content(text))


def random_sample(df: DataFrame, n: int | None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw ``n`` rows without replacement, or keep all if ``n`` is 0 or ``None``. The table needs no key.

    Every row gets a waiting time, and the ``n`` shortest win. Copies of a row cannot be told apart, so they
    are counted, and only the ``n`` shortest times of a group are generated, as a running sum of scaled
    exponential gaps (Renyi 1953). Only digests are shuffled; the winners are fetched by a second scan.
    """
    if not n:
        return df
    # A hash skips nulls, so their positions are hashed too.
    content = [*df.columns, *map(isnull, df.columns)]
    keyed = df.withColumn(
        "_digest",
        struct(random_bits("high", 0, *content), random_bits("low", 0, *content)),
    )
    gap = random_exponential("sample", seed, "_digest", "copy") / expr(
        "count - copy + 1"
    )
    waits = (
        keyed.groupBy("_digest")
        .count()
        .withColumn("copy", expr(f"explode(sequence(1, least(count, {n})))"))
        .select(
            "_digest",
            F.sum(gap)
            .over(Window.partitionBy("_digest").orderBy("copy"))
            .alias("wait"),
        )
    )
    drawn = (
        _take_smallest_draws(waits, n)
        .groupBy("_digest")
        .agg(count("*").alias("_times"))
    )
    winners = keyed.join(
        broadcast_if_small(drawn, MAX_BROADCAST_DIGESTS), "_digest"
    ).distinct()
    return winners.withColumn("_times", expr("explode(sequence(1, _times))")).select(
        *df.columns
    )


def _take_smallest_draws(waits: DataFrame, n: int) -> DataFrame:
    """The ``n`` shortest. A few are merged in one task; for more, a histogram finds the one bucket to be sorted."""
    if n <= MAX_MERGED_DRAWS:
        return waits.orderBy("wait", "_digest").limit(n)
    waits = materialize(
        waits.withColumn("bucket", floor(log2("wait") * BUCKETS_PER_DOUBLING))
    )
    n_before = F.sum("count").over(Window.orderBy("bucket")) - col("count")
    buckets = (
        waits.groupBy("bucket").count().select("bucket", n_before.alias("n_before"))
    )
    last = buckets.filter(col("n_before") < n).orderBy(desc("bucket")).first()
    if last is None:
        return waits
    on_the_edge = (
        waits.filter(col("bucket") == last.bucket)
        .orderBy("wait", "_digest")
        .limit(n - last.n_before)
    )
    return waits.filter(col("bucket") < last.bucket).union(on_the_edge)


def train_eval_split(
    df: DataFrame,
    text: str = "full_text",
    max_samples: int | None = None,
    eval_frac: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Drop blank texts, optionally draw a sample, and add ``split``, which is 'eval' with chance ``eval_frac``.

    The side is drawn from the text itself, so copies of a text never leak from train into eval.
    """
    kept = random_sample(drop_blank_text(df, text), max_samples, seed)
    is_eval = uniform("eval side", seed, text) < _validate_fraction(eval_frac)
    return kept.withColumn("split", when(is_eval, "eval").otherwise("train"))


def stratified_split(
    df: DataFrame,
    key: str,
    label: str = "label",
    test_frac: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``floor(test_frac * n + 0.5)`` of each class's n rows, else 'train'.

    Rows without a label are 'unlabelled'. ``key`` must be unique. The test rows are those with the smallest
    random draws, so each class needs only its last test draw. A histogram of the draws finds the bucket that
    holds it, and only that bucket is sorted: the table itself is never shuffled.
    """
    draw = random_bits("stratified split", seed, key)
    ticket = struct(draw.alias("draw"), col(key).alias("key"))
    tickets = df.filter(isnotnull(label)).select(
        label,
        shiftright(draw, 64 - DRAW_BUCKET_BITS).alias("bucket"),
        ticket.alias("_last_test"),
    )
    by_class = Window.partitionBy(label)
    part, whole = _to_integer_ratio(test_frac)
    last_buckets = (
        tickets.groupBy(label, "bucket")
        .count()
        .withColumn("n_class", F.sum("count").over(by_class))
        .withColumn("n_so_far", F.sum("count").over(by_class.orderBy("bucket")))
        .withColumn(
            "n_missing",
            expr(
                f"({2 * part} * n_class + {whole}) div {2 * whole} - (n_so_far - count)"
            ),
        )
        .filter("n_missing BETWEEN 1 AND count")
    )
    last_tickets = (
        tickets.join(broadcast_if_small(last_buckets), [label, "bucket"])
        .withColumn("place", row_number().over(by_class.orderBy("_last_test")))
        .filter("place = n_missing")
        .select(label, "_last_test")
    )
    split = (
        when(isnull(label), "unlabelled")
        .when(ticket <= col("_last_test"), "test")
        .otherwise("train")
    )
    return df.join(broadcast_if_small(last_tickets), label, "left").select(
        *df.columns, split.alias("split")
    )


def _validate_fraction(share: float) -> float:
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {share}")
    return share


def _to_integer_ratio(share: float) -> tuple[int, int]:
    """A share as two integers. In floating point, 0.29 of 100 rows would be 28."""
    return Fraction(_validate_fraction(share)).limit_denominator().as_integer_ratio()
