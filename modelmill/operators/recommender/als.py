"""Alternating least squares (ALS) with sharded user and movie factors, using the same algorithm at any scale.

Ratings are packed into blocks once and never reshuffled. They are sharded by user, or by movie for heavy users.
In each half-step, a shard solves for its own users or movies and sends messages to the other side. It sends their
factor vectors to the shards that store some of their ratings. For locally stored ratings, it sends pre-aggregated
normal equations, only for the partners in those ratings. As a result, no single task collects all the ratings of
a popular movie or a heavy user, and the factors stay distributed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from modelmill.arrays import lists_of_matrix
from modelmill.execution import (
    cached,
    lookup_table,
    map_batches,
    materialize,
    run_concurrently,
    get_task_slots,
)
from modelmill.operators.recommender.blocks import (
    BLOCK_SCHEMA,
    pack_blocks,
    solve_nonnegative,
    solve_ridge,
)
from modelmill.operators.recommender.factors import FactorModel, export_factors
from modelmill.operators.recommender.shards import (
    MESSAGE_SCHEMA,
    RESULT_SHARD,
    HalfStep,
    read_messages,
    shard_column,
)
from modelmill.sources.storage import make_temp_path
from modelmill.sources.tables import create_local_df

# These limits only affect partitioning. At rank 16, a full shard's normal equations use about 250 MB per task.
MAX_SHARD_ENTITIES = 200_000
MIN_SHARD_RATINGS = 70_000
MIN_SHARD_SUMS = 8_000
MAX_SHARD_RATINGS = 8_000_000
HEAVY_USER_RATINGS = 50_000
# With a single partition, Spark would reshuffle the data in every step.
MIN_SHARDS = 2

ITERATIONS_PER_CHECKPOINT = 3
TOLERANCE = 1e-2
FINAL_TOLERANCE = 2e-4


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. The loss is the sum over ratings of ``(rating - u.m)**2 + reg * (|u|**2 + |m|**2)``."""

    rank: int = 16
    iterations: int = 12
    reg: float = 0.1
    nonnegative: bool = True
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.reg <= 0:
            raise ValueError("Rank, iterations and regularization must be positive")


DEFAULT_ALS = AlsSettings()


def als_fit(
    ratings: DataFrame,
    settings: AlsSettings = DEFAULT_ALS,
    output_dir: str | None = None,
    shard_entities: int = MAX_SHARD_ENTITIES,
) -> FactorModel:
    """Fit factors for every user and rated movie, and write them to ``output_dir`` or a new shared temp directory.

    ``ratings`` is scanned several times, so materialize expensive inputs first. A final pass refits user factors.
    """
    spark = ratings.sparkSession
    ratings = ratings.selectExpr("bigint(user_id)", "bigint(movie_id)", "float(rating)")
    layout = _ShardLayout.of(ratings, shard_entities)
    init_fn = partial(_init_factors, settings, layout.mean_rating)
    user_step = HalfStep(
        settings.rank,
        layout.n_movie_shards,
        partial(_solve_factors, settings, TOLERANCE),
        init_fn,
    )
    movie_step = HalfStep(settings.rank, layout.n_user_shards, user_step.solver)

    user_blocks, movie_blocks = layout.blocks(ratings)
    with cached(user_blocks), cached(movie_blocks):
        # Spark only knows a cached table's partitioning once the cache is materialized.
        run_concurrently(
            spark, {"users": user_blocks.count, "movies": movie_blocks.count}
        )
        update_users = partial(_run_half_step, user_blocks, layout.n_user_shards)
        update_movies = partial(_run_half_step, movie_blocks, layout.n_movie_shards)

        movie_messages = update_movies(
            replace(movie_step, solver=init_fn),
            create_local_df(spark, [], MESSAGE_SCHEMA),
        )
        for iteration in range(1, settings.iterations + 1):
            is_last = iteration == settings.iterations
            movie_messages = update_movies(
                replace(movie_step, reports=is_last),
                update_users(user_step, movie_messages),
            )
            if is_last or iteration % ITERATIONS_PER_CHECKPOINT == 0:
                movie_messages = materialize(movie_messages)
        final_step = replace(
            user_step,
            solver=partial(_solve_factors, settings, FINAL_TOLERANCE),
            reports=True,
        )
        user_messages = update_users(
            final_step, movie_messages.where(col("shard") != RESULT_SHARD)
        )
        model = FactorModel(
            _extract_factors(user_messages, "user_id"),
            _extract_factors(movie_messages, "movie_id"),
            settings.rank,
        )
        return export_factors(model, output_dir or make_temp_path(spark, "factors"))


@dataclass(frozen=True)
class _ShardLayout:
    n_user_shards: int
    n_movie_shards: int
    heavy_users: DataFrame | None
    mean_rating: float

    @classmethod
    def of(cls, ratings: DataFrame, shard_entities: int) -> _ShardLayout:
        spark = ratings.sparkSession
        totals = ratings.selectExpr(
            "count(*)", "approx_count_distinct(movie_id)", "nvl(avg(abs(rating)), 0)"
        )
        heavy_users = (
            ratings.groupBy("user_id").count().where(f"count > {HEAVY_USER_RATINGS}")
        )
        actions = {
            "totals": totals.collect,
            "heavy": partial(lookup_table, heavy_users),
        }
        [(n_ratings, n_movies, mean_rating)], heavy_users = run_concurrently(
            spark, actions
        ).values()
        n_heavy_ratings = heavy_users.selectExpr("nvl(sum(count), 0)").collect()[0][0]

        # The number of distinct movies in a user shard is bounded by both its rating count and the total movie count.
        max_ratings = (
            MAX_SHARD_RATINGS
            if n_movies <= shard_entities
            else max(shard_entities, MIN_SHARD_RATINGS)
        )

        def get_shard_count(load: int, min_size: int, max_size: int) -> int:
            return max(
                MIN_SHARDS,
                min(get_task_slots(spark), math.ceil(load / min_size)),
                math.ceil(load / max_size),
            )

        n_user_shards = get_shard_count(n_ratings, MIN_SHARD_RATINGS, max_ratings)
        n_equation_shards = get_shard_count(
            min(n_user_shards * n_movies, n_ratings), MIN_SHARD_SUMS, shard_entities
        )
        n_movie_shards = max(
            n_equation_shards,
            get_shard_count(n_heavy_ratings, MIN_SHARD_RATINGS, max_ratings),
        )
        return cls(
            n_user_shards,
            n_movie_shards,
            heavy_users if n_heavy_ratings else None,
            mean_rating,
        )

    def blocks(self, ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Build the rating blocks for the user shards and the movie shards."""
        regular, heavy = ratings, ratings.limit(0)
        if self.heavy_users is not None:
            regular, heavy = (
                ratings.join(self.heavy_users, "user_id", how)
                for how in ("left_anti", "left_semi")
            )
        return (
            _build_rating_blocks(
                regular.select("user_id", "movie_id", "rating"), self.n_user_shards
            ),
            _build_rating_blocks(
                heavy.select("movie_id", "user_id", "rating"), self.n_movie_shards
            ),
        )


def _build_rating_blocks(ratings: DataFrame, n_shards: int) -> DataFrame:
    with_shard = ratings.toDF("owner", "partner", "rating").select(
        shard_column("owner", n_shards), "*"
    )
    sorted_by_owner = with_shard.repartitionById(
        n_shards, "shard"
    ).sortWithinPartitions("owner")
    blocks = map_batches(sorted_by_owner, pack_blocks, BLOCK_SCHEMA)
    # Spark loses partitioning metadata after a Python UDF. Restore it so half-steps don't reshuffle the blocks.
    return blocks.repartitionById(n_shards, "shard").sortWithinPartitions("shard")


def _run_half_step(
    blocks: DataFrame, n_shards: int, step: HalfStep, messages: DataFrame
) -> DataFrame:
    shards = blocks.groupBy("shard").cogroup(
        messages.repartitionById(n_shards, "shard").groupBy("shard")
    )
    return shards.applyInArrow(
        lambda key, packed, incoming: step.run(key, packed, incoming), MESSAGE_SCHEMA
    )


def _extract_factors(messages: DataFrame, key: str) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for message in (
            message for batch in batches for message in read_messages(batch)
        ):
            yield pa.record_batch(
                {key: message.ids, "features": lists_of_matrix(message.numbers)}
            )

    return map_batches(
        messages.where(col("shard") == RESULT_SHARD),
        decode,
        f"{key} bigint, features array<float>",
    )


def _solve_factors(
    settings: AlsSettings,
    tolerance: float,
    ids: np.ndarray,
    equations: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    ridge = (settings.reg * counts).astype(np.float32)
    return (
        solve_nonnegative(equations, ridge, tolerance)
        if settings.nonnegative
        else solve_ridge(equations, ridge)
    )


def _init_factors(
    settings: AlsSettings, mean_rating: float, movie_ids: np.ndarray, *_: np.ndarray
) -> np.ndarray:
    """Initialize factors to predict the mean, jittered by id hash. Fully random factors leave noise in the fit."""
    hash_keys = pd.util.hash_array(movie_ids)[:, None] ^ np.random.PCG64(
        settings.seed
    ).random_raw(settings.rank)
    jitter = pd.util.hash_array(hash_keys.ravel()).reshape(hash_keys.shape) / 2**64
    return (math.sqrt(mean_rating / settings.rank) * (0.9 + 0.2 * jitter)).astype(
        np.float32
    )
