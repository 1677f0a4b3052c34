"""Top-k recommendations from a factor model.

Each operator uses the broadcast search if the catalog has at most ``max_values`` factor values, and falls back to
the blocked search otherwise. Both return the same rows. Per-user movie sets are collected only on the broadcast
path and contain only catalog movies, so their size is bounded too.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, count, expr, lit, sort_array

from modelmill.execution import lookup_table, materialize
from modelmill.operators.columns import with_defaults
from modelmill.operators.rating_profile import join_item_metadata
from modelmill.operators.recommender import ranking
from modelmill.operators.recommender.factors import FactorModel
from modelmill.operators.recommender.search import (
    MAX_CATALOG_VALUES,
    blocked_search,
    broadcast_search,
    broadcast_catalog,
)

DEFAULT_K = 10
RANKED_COLUMNS = ["user_id", "rank", "movie_id", "score"]


def recommend_top_k(
    requests: DataFrame,
    model: FactorModel,
    default_k: int = DEFAULT_K,
    max_values: int = MAX_CATALOG_VALUES,
) -> DataFrame:
    """Replace each request's ``k`` with the user's top-k ``movie_ids`` and ``scores``, including rated movies.

    A missing or null ``k`` defaults to ``default_k``. An unknown user or a ``k`` below 1 yields empty lists.
    """
    return make_request_scorer(model, default_k, max_values)(requests)


def make_request_scorer(
    model: FactorModel, default_k: int = DEFAULT_K, max_values: int = MAX_CATALOG_VALUES
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable :func:`recommend_top_k` scorer, e.g. for micro-batches. The catalog is broadcast only once."""
    catalog = broadcast_catalog(model, max_values)

    def score(requests: DataFrame) -> DataFrame:
        if "user_id" not in requests.columns:
            raise ValueError(
                f"Requests need a user_id column, but have {requests.columns}"
            )
        requests = with_defaults(requests, {"k": default_k}).fillna(default_k, "k")
        # Adaptive query execution (AQE) handles skew from users with many requests. The model is on the left of
        # each join so that it is planned in the model's session, because a stateful stream's session disables AQE.
        if catalog is not None:
            queries = model.users.join(requests, "user_id", "right").select(
                *requests.columns, "features"
            )
            return broadcast_search(queries, catalog)

        max_k_per_user = requests.groupBy("user_id").agg(F.max("k").alias("k"))
        ranked_lists = materialize(
            ranking.collect_ranked_lists(
                blocked_search(model, max_k_per_user, max_values)
            )
        )
        top_k = [
            expr(f"slice(nvl({name}, array()), 1, greatest(k, 0)) AS {name}")
            for name in ("movie_ids", "scores")
        ]
        return (
            ranked_lists.join(requests, "user_id", "right")
            .select(*requests.columns, *top_k)
            .drop("k")
        )

    return score


def recommend_candidates(
    model: FactorModel,
    n: int,
    users: DataFrame | None = None,
    max_values: int = MAX_CATALOG_VALUES,
    reach: float | None = None,
) -> DataFrame:
    """Return the top ``n`` movies for each of ``users`` (default: all users with factors) as ranked rows.

    A ``reach`` below 1 makes the search approximate, with the same error bound for every user: a movie can be
    missed only if it scores less than ``1 / reach`` times the lowest returned score.
    """
    if users is not None:
        model = replace(
            model,
            users=model.users.join(
                users.select("user_id").distinct(), "user_id", "left_semi"
            ),
        )
    queries = model.users.withColumn("k", lit(n))
    catalog = broadcast_catalog(model, max_values, reach)
    if catalog is None:
        return blocked_search(
            model, queries.drop("features"), max_values, reach=reach
        ).select(RANKED_COLUMNS)
    return ranking.explode_ranked_lists(broadcast_search(queries, catalog))


def recommend_unseen(
    model: FactorModel,
    history: DataFrame,
    movies: DataFrame,
    n: int = DEFAULT_K,
    max_values: int = MAX_CATALOG_VALUES,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``n`` unrated movies, joined with the movie metadata.

    Ranks are assigned before the join, so a movie missing from ``movies`` leaves a gap. If ``users`` is given
    (duplicates are allowed), only those users are scored, and ``n_seen`` holds each user's row count in ``history``.
    """
    if users is not None:
        user_ids = lookup_table(users.select("user_id").distinct())
        model = replace(model, users=model.users.join(user_ids, "user_id", "left_semi"))
        history = history.join(user_ids, "user_id", "left_semi")
        seen_counts = history.groupBy("user_id").agg(count("*").alias("n_seen"))
        recommendations = recommend_unseen(model, history, movies, n, max_values)
        return recommendations.join(seen_counts, "user_id", "left").fillna(0, "n_seen")

    catalog = broadcast_catalog(model, max_values)
    queries = model.users.withColumn("k", lit(n))
    if catalog is None:
        ranked = blocked_search(model, queries.drop("features"), max_values, history)
    else:
        scorable = history.join(
            broadcast(model.movies.select("movie_id")), "movie_id", "left_semi"
        )
        seen = scorable.groupBy("user_id").agg(
            sort_array(collect_list("movie_id")).alias("seen_movies")
        )
        ranked = ranking.explode_ranked_lists(
            broadcast_search(queries.join(seen, "user_id", "left"), catalog)
        )
    return join_item_metadata(ranked.select(RANKED_COLUMNS), movies)


def factor_hit_lists(
    model: FactorModel,
    split: DataFrame,
    k: int = DEFAULT_K,
    pool: int = ranking.CANDIDATE_POOL_SIZE,
    max_values: int = MAX_CATALOG_VALUES,
) -> DataFrame:
    """Build hit lists for the test users. Training movies are excluded after selecting the top ``pool`` candidates."""
    pool = max(pool, k)
    catalog = broadcast_catalog(model, max_values)
    if catalog is None:
        candidates = recommend_candidates(
            model, pool, split.filter("split = 'test'"), max_values
        )
        return ranking.hit_lists_from_candidates(candidates, split, k)

    scorable = broadcast(model.movies.selectExpr("movie_id", "true AS _is_scorable"))
    item_sets = ranking.collect_user_item_sets(
        split.join(scorable, "movie_id", "left"), keep="_is_scorable"
    )
    queries = (
        item_sets.filter("n_relevant > 0")
        .join(model.users, "user_id")
        .withColumn("k", lit(k))
    )
    return ranking.hit_lists_from_sets(broadcast_search(queries, catalog, pool))
