"""Exact maximum inner product search over movie factors.

The user-movie cross join is never materialized as rows. Each task multiplies a chunk of users by a movie matrix and
emits only the top k per user. A small catalog is broadcast to avoid a shuffle join. A larger one is partitioned into
blocks that are cogrouped with user blocks, and the per-block top-k results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr
from pyspark.sql.types import StructType

from modelmill.arrays import (
    build_list_array,
    list_parts,
    lists_to_matrix,
    positions_within_groups,
)
from modelmill.execution import (
    collect_if_small,
    map_batches,
    ship_package,
    repartition_if_small,
)
from modelmill.operators.recommender.factors import FactorModel
from modelmill.operators.recommender.ranking import top_k_per_user

# Maximum number of catalog factor values per task: 64 MB, or a million movies at rank 16.
MAX_CATALOG_VALUES = 16_000_000
USERS_PER_BLOCK = 200_000
SCORES_PER_CHUNK = 1 << 20
ENTRIES_PER_BATCH = 1 << 21
SCREEN_GROUP = 8
FIRST_TIER_MOVIES = 512


class MovieMatrix:
    """In-memory movie vectors, sorted by ascending id."""

    def __init__(self, movies: pa.Table) -> None:
        movies = movies.sort_by("movie_id")
        self.ids = movies["movie_id"].to_numpy()
        self.columns = np.ascontiguousarray(lists_to_matrix(movies["features"]).T)
        max_norm = np.linalg.norm(self.columns.astype(np.float64), axis=0).max(
            initial=0
        )
        self.scaled = (self.columns / (max_norm or 1)).astype(np.float32)

    def best(
        self, users: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return user indices, movie ids and scores for each user's top k, where ``limits`` holds k per user.

        Results are sorted by user, descending score and movie id.
        """
        limits = np.clip(limits, 0, len(self.ids))
        active_rows = np.argsort(limits, kind="stable")[np.count_nonzero(limits == 0) :]
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        chunk_size = max(1, SCORES_PER_CHUNK // max(len(self.ids), 1))
        for start in range(0, len(active_rows), chunk_size):
            chunk_rows = active_rows[start : start + chunk_size]
            vectors = users[chunk_rows].astype(np.float64)
            user_idx, movie_idx = self._contenders(vectors, limits[chunk_rows])
            # Sum in a fixed order so that identical vectors get identical scores, which BLAS does not guarantee.
            scores = sum(
                left[user_idx] * right[movie_idx]
                for left, right in zip(vectors.T, self.columns)
            )
            top_idx = np.lexsort((-scores, user_idx))[
                positions_within_groups(user_idx) < limits[chunk_rows][user_idx]
            ]
            results.append(
                (
                    chunk_rows[user_idx[top_idx]],
                    self.ids[movie_idx[top_idx]],
                    scores[top_idx],
                )
            )
        user_idx, movie_idx, scores = map(np.concatenate, zip(*results))
        user_order = np.argsort(user_idx, kind="stable")
        return user_idx[user_order], movie_idx[user_order], scores[user_order]

    def _contenders(
        self, users: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (user, movie) index pairs that pass a float32 prefilter, allowing for its rounding error."""
        n_movies = len(self.ids)
        norms = np.linalg.norm(users, axis=1)
        approx = (users / np.where(norms > 0, norms, 1)[:, None]).astype(
            np.float32
        ) @ self.scaled
        # A zero vector scores all movies equally, so break ties by smallest id.
        approx[norms == 0] = -np.arange(n_movies)
        # The k-th highest of a few group maxima is a cheap lower bound on the k-th highest score.
        n_groups = n_movies // SCREEN_GROUP
        maxima = approx
        if 2 * limits.max() <= n_groups:
            maxima = (
                approx[:, : n_groups * SCREEN_GROUP]
                .reshape(len(users), SCREEN_GROUP, n_groups)
                .max(axis=1)
            )
        lower_bounds = np.sort(maxima, axis=1)[np.arange(len(users)), -limits]
        tolerance = 2 * (users.shape[1] + 2) * np.finfo(np.float32).eps
        return np.divmod(
            np.flatnonzero(approx >= (lower_bounds - tolerance)[:, None]), n_movies
        )


class TieredMatrix:
    """Movie vectors grouped into tiers by descending norm, searched with per-user early termination.

    A score is bounded by the product of the two norms, so a user's search stops once their k-th score exceeds
    ``reach`` times that bound for the next tier (Teflioudi and Gemulla 2016). Results are exact when ``reach`` is 1.
    For smaller values, no omitted movie scores more than ``1 / reach`` times the user's k-th score.
    """

    def __init__(self, movies: pa.Table, reach: float) -> None:
        norms = np.linalg.norm(
            lists_to_matrix(movies["features"]).astype(np.float64), axis=1
        )
        self.ids = movies["movie_id"].to_numpy()
        self.reach = reach
        boundaries = FIRST_TIER_MOVIES * 2 ** np.arange(
            (len(norms) // FIRST_TIER_MOVIES).bit_length()
        )
        tiers = filter(len, np.split(np.lexsort((self.ids, -norms)), boundaries))
        self.tiers = [
            (norms[rows[0]], MovieMatrix(movies.take(rows))) for rows in tiers
        ]

    def best(
        self, users: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each user's top-k movies in the same format as :meth:`MovieMatrix.best`."""
        rows, ids, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        scaled_norms = (
            self.reach * np.linalg.norm(users.astype(np.float64), axis=1) * (1 + 1e-12)
        )
        kth_scores = np.full(len(users), -np.inf)
        for max_norm, tier in self.tiers:
            tier_top = tier.best(
                users, np.where(scaled_norms * max_norm >= kth_scores, limits, 0)
            )
            qualifies = tier_top[2] >= kth_scores[tier_top[0]]
            if qualifies.any():
                rows, ids, scores = (
                    np.r_[old, new[qualifies]]
                    for old, new in zip((rows, ids, scores), tier_top)
                )
                order = np.lexsort((ids, -scores, rows))
                n_remaining = (
                    limits[rows[order]] - 1 - positions_within_groups(rows[order])
                )
                kth_scores[rows[order[n_remaining == 0]]] = scores[
                    order[n_remaining == 0]
                ]
                rows, ids, scores = (
                    values[order[n_remaining >= 0]] for values in (rows, ids, scores)
                )
        return rows, ids, scores


def broadcast_catalog(
    model: FactorModel, max_values: int, reach: float | None = None
) -> Broadcast | None:
    """Broadcast the movie matrix, tiered if ``reach`` is set. Return ``None`` if its size exceeds ``max_values``."""
    movies = collect_if_small(model.movies, max_values // max(model.rank, 1))
    return (
        None
        if movies is None
        else model.movies.sparkSession.sparkContext.broadcast(
            _build_movie_matrix(movies, reach)
        )
    )


def broadcast_search(
    users: DataFrame, catalog: Broadcast, pool: int | None = None
) -> DataFrame:
    """Replace ``features`` and ``k`` with top-k ``movie_ids`` and ``scores`` arrays, empty for null features.

    If ``users`` has ``seen_movies``, those are excluded, and only a user's top ``pool`` movies are eligible. A
    ``user_id`` duplicated within a batch is searched only once.
    """
    passthrough_fields = [
        field
        for field in users.schema
        if field.name not in ("features", "k", "seen_movies")
    ]
    passthrough_names = [field.name for field in passthrough_fields]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, lengths, movie_ids, scores in _search_batch(
                catalog.value, batch, pool
            ):
                lists = {
                    "movie_ids": build_list_array(lengths, movie_ids),
                    "scores": build_list_array(lengths, scores),
                }
                yield pa.record_batch(
                    {name: rows[name] for name in passthrough_names} | lists
                )

    schema = StructType(
        [
            *passthrough_fields,
            *StructType.fromDDL("movie_ids array<bigint>, scores array<double>"),
        ]
    )
    return map_batches(repartition_if_small(users), search, schema)


def _build_movie_matrix(
    movies: pa.Table, reach: float | None
) -> MovieMatrix | TieredMatrix:
    return MovieMatrix(movies) if reach is None else TieredMatrix(movies, reach)


def _search_batch(
    matrix: MovieMatrix | TieredMatrix, batch: pa.RecordBatch, pool: int | None = None
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield memory-bounded slices of the batch, each with per-row result lengths and flat movie ids and scores."""
    exclude_seen = "seen_movies" in batch.schema.names
    k_values = np.where(
        np.asarray(batch["features"].is_valid()),
        batch["k"].to_numpy().astype(np.int64).clip(0),
        0,
    )
    n_seen = list_parts(batch["seen_movies"])[0] if exclude_seen else 0
    limits = np.minimum(
        (k_values > 0) * (k_values + n_seen),
        min(pool or len(matrix.ids), len(matrix.ids)),
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(limits) // ENTRIES_PER_BATCH)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, batch.num_rows]):
        rows = batch.slice(start, end - start)
        active_idx = np.flatnonzero(limits[start:end])
        _, first_idx, row_to_user = np.unique(
            rows["user_id"].take(active_idx), return_index=True, return_inverse=True
        )
        users = rows.take(active_idx[first_idx])
        max_limits = np.zeros(len(first_idx), np.int64)
        np.maximum.at(max_limits, row_to_user, limits[start:end][active_idx])
        user_idx, movie_ids, scores = matrix.best(
            lists_to_matrix(users["features"]), max_limits
        )
        if exclude_seen:
            is_unseen = ~_is_in_row_list(user_idx, movie_ids, users["seen_movies"])
            user_idx = user_idx[is_unseen]
            movie_ids = movie_ids[is_unseen]
            scores = scores[is_unseen]

        n_results = np.bincount(user_idx, minlength=len(first_idx))
        lengths = np.zeros(len(rows), np.int64)
        lengths[active_idx] = np.minimum(
            k_values[start:end][active_idx], n_results[row_to_user]
        )
        row_idx = np.repeat(np.arange(len(active_idx)), lengths[active_idx])
        result_idx = (np.cumsum(n_results) - n_results)[
            row_to_user[row_idx]
        ] + positions_within_groups(row_idx)
        yield rows, lengths, movie_ids[result_idx], scores[result_idx]


def _is_in_row_list(
    rows: np.ndarray, values: np.ndarray, lists: pa.Array
) -> np.ndarray:
    """Return a boolean mask that is true where ``values[i]`` is in ``lists[rows[i]]``."""
    lengths, flat_values = list_parts(lists)
    codes = pa.array(np.r_[values, flat_values]).dictionary_encode().indices.to_numpy()
    keys = np.r_[rows, np.repeat(np.arange(len(lists)), lengths)] << 32 | codes
    query_keys = keys[: len(rows)]
    sorted_keys = np.sort(np.r_[keys[len(rows) :], np.iinfo(np.int64).max])
    return sorted_keys[np.searchsorted(sorted_keys, query_keys)] == query_keys


def blocked_search(
    model: FactorModel,
    requests: DataFrame,
    max_values: int = MAX_CATALOG_VALUES,
    history: DataFrame | None = None,
    reach: float | None = None,
) -> DataFrame:
    """Return the top ``k`` movies for each ``user_id`` in ``requests``, as rows with ``score`` and ``rank``.

    Pairs in ``history`` are excluded within each block, so a block emits at most ``k`` rows even for a heavy user.
    """
    n_user_blocks = max(1, math.ceil(model.users.count() / USERS_PER_BLOCK))
    n_movie_blocks = max(1, math.ceil(model.movies.count() * model.rank / max_values))
    movie_block = expr(f"pmod(hash(bigint(movie_id)), {n_movie_blocks}) AS movie_block")
    users = model.users.join(requests, "user_id").selectExpr(
        "user_id",
        "features",
        "bigint(k)",
        f"pmod(hash(user_id), {n_user_blocks}) AS user_block",
        f"explode(sequence(0, {n_movie_blocks - 1})) AS movie_block",
    )
    if history is not None:
        scorable = history.join(model.movies, "movie_id", "left_semi")
        seen = scorable.groupBy("user_id", movie_block).agg(
            collect_list("movie_id").alias("seen_movies")
        )
        users = users.join(seen, ["user_id", "movie_block"], "left")
    user_blocks = expr(f"explode(sequence(0, {n_user_blocks - 1})) AS user_block")
    movies = model.movies.select("movie_id", "features", user_blocks, movie_block)

    def search_blocks(user_block: pa.Table, movie_block: pa.Table) -> pa.Table:
        matrix = _build_movie_matrix(movie_block, reach)
        tables = [pa.table({})]
        for batch in user_block.to_batches():
            for rows, lengths, ids, scores in _search_batch(matrix, batch):
                exploded = rows.select(["user_id", "k"]).take(
                    np.repeat(np.arange(len(rows)), lengths)
                )
                tables.append(
                    pa.table(exploded)
                    .append_column("movie_id", [ids])
                    .append_column("score", [scores])
                )
        return pa.concat_tables(tables, promote_options="default")

    ship_package(requests.sparkSession)
    block_keys = ["user_block", "movie_block"]
    candidates = (
        users.groupBy(block_keys)
        .cogroup(movies.groupBy(block_keys))
        .applyInArrow(
            search_blocks, "user_id bigint, k bigint, movie_id bigint, score double"
        )
    )
    return top_k_per_user(candidates, col("k")).drop("k")
