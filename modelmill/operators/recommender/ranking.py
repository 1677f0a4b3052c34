"""Evaluate ranked recommendations against held-out ratings.

The metrics take *hit lists* as input: one row per user with the ranked ``movie_ids`` and their ``scores``, the
``hit_ranks`` at which test movies appear, and ``n_relevant``, the user's number of test rows. All three
arrays are bounded by the length of the recommendation list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    desc,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    try_divide,
    zeroifnull,
)

from modelmill.execution import materialize
from modelmill.operators.ordering import rank_within_groups
from modelmill.sources.tables import create_local_df

USER_MOVIE_KEYS = ["user_id", "movie_id"]
REPORT_KS = (5, 10)
CANDIDATE_POOL_SIZE = 100
# Each user's contribution to the metrics. ``hits`` is their hit count; ``precisions`` sums the precision at each hit.
USER_METRIC_EXPRS = {
    "users": "1",
    "users_with_hit": "int(hits > 0)",
    "precision": "hits / k",
    "recall": "hits / n_relevant",
    "precision_per_hit": "try_divide(precisions, hits)",
    "average_precision": "precisions / least(k, n_relevant)",
}


def get_user_history(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return the movies rated by ``users``, which may contain duplicates, with each user's count as ``n_seen``."""
    # Spark's skew join optimization only applies if both sides come directly from a shuffle and the next step doesn't
    # reuse the join's partitioning. So materialize the users, and join on a key other than the window's partition key.
    join_key = bitwise_not("user_id")
    distinct_users = materialize(users.select(join_key.alias("chosen")).distinct())
    history = ratings.select(USER_MOVIE_KEYS).join(
        distinct_users, join_key == col("chosen"), "left_semi"
    )
    return rank_within_groups(
        history, ["user_id"], ["movie_id"], probe=ratings
    ).selectExpr(*USER_MOVIE_KEYS, "group_size AS n_seen")


def collect_user_item_sets(split_ratings: DataFrame, keep: str = "true") -> DataFrame:
    """Collect each user's sorted ``seen_movies`` (train) and ``relevant_movies`` (test), and count ``n_relevant``.

    The arrays only include rows matching the SQL predicate ``keep``, which callers use to bound their size.
    """
    return split_ratings.groupBy("user_id").agg(
        F.expr(
            f"sort_array(collect_list(if(split = 'train' AND ({keep}), movie_id, NULL))) AS seen_movies"
        ),
        F.expr(
            f"sort_array(collect_list(if(split = 'test' AND ({keep}), movie_id, NULL))) AS relevant_movies"
        ),
        F.expr("count_if(split = 'test') AS n_relevant"),
    )


def exclude_seen(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Remove candidate movies that the user has already rated."""
    return candidates.join(history, USER_MOVIE_KEYS, "left_anti")


def top_k_per_user(scores: DataFrame, k: int | Column) -> DataFrame:
    """Return each user's top ``k`` rows by score with a 1-based ``rank``, breaking ties by ascending movie id."""
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "movie_id")
    return scores.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def mark_hits(top_k: DataFrame, test: DataFrame) -> DataFrame:
    """Filter to users who have test rows, and add ``is_hit`` and ``n_relevant``."""
    relevant = test.select(USER_MOVIE_KEYS).withColumn("is_hit", lit(True))
    relevant_counts = test.groupBy("user_id").agg(count("*").alias("n_relevant"))
    return (
        top_k.join(relevant, USER_MOVIE_KEYS, "left")
        .fillna(False, "is_hit")
        .join(relevant_counts, "user_id")
    )


def collect_ranked_lists(top_k: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Collect each user's top-k rows into ``movie_ids`` and ``scores`` arrays, ordered by rank. Assumes a small k."""
    entries_expr = "sort_array(collect_list(struct(rank, movie_id, score)))"
    list_cols = F.expr(f"{entries_expr}.movie_id AS movie_ids"), F.expr(
        f"{entries_expr}.score AS scores"
    )
    return top_k.groupBy("user_id").agg(*list_cols, *extra_aggregates)


def explode_ranked_lists(
    ranked_lists: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Invert :func:`collect_ranked_lists`. With ``keep_empty``, an empty list yields one row with rank 0."""
    other_cols = [
        f"`{name}`"
        for name in ranked_lists.columns
        if name not in ("movie_ids", "scores")
    ]
    entries = (posexplode_outer if keep_empty else posexplode)("movie_ids").alias(
        "_place", "movie_id"
    )
    return ranked_lists.select("*", entries).selectExpr(
        *other_cols,
        "coalesce(_place + 1, 0) AS rank",
        "movie_id",
        "scores[_place] AS score",
    )


def hit_lists_from_candidates(
    candidates: DataFrame, split_ratings: DataFrame, k: int
) -> DataFrame:
    """Build hit lists from any scored user-movie pairs using only joins, excluding each user's training movies."""
    split_ratings = materialize(split_ratings.select(*USER_MOVIE_KEYS, "split"))
    train = split_ratings.filter("split = 'train'")
    test = split_ratings.filter("split = 'test'")
    known_user_candidates = candidates.join(
        train.select("user_id").distinct(), "user_id", "left_semi"
    )
    return hit_lists_from_ranks(
        top_k_per_user(exclude_seen(known_user_candidates, train), k), test
    )


def hit_lists_from_ranks(top_k: DataFrame, test: DataFrame) -> DataFrame:
    """Build hit lists for users who have test rows, without reranking or filtering their recommendations."""
    return collect_ranked_lists(
        mark_hits(top_k, test),
        F.expr("sort_array(collect_list(if(is_hit, rank, NULL))) AS hit_ranks"),
        F.expr("max(n_relevant) AS n_relevant"),
    )


def hit_lists_from_sets(ranked_lists: DataFrame) -> DataFrame:
    """Build hit lists without a shuffle from ranked lists that already include ``relevant_movies``."""
    ranks_expr = "transform(array_intersect(movie_ids, relevant_movies), hit -> int(array_position(movie_ids, hit)))"
    return ranked_lists.selectExpr(
        "user_id", "movie_ids", "scores", f"{ranks_expr} AS hit_ranks", "n_relevant"
    )


def popularity_hit_lists(
    split_ratings: DataFrame,
    k: int = max(REPORT_KS),
    pool_size: int = CANDIDATE_POOL_SIZE,
) -> DataFrame:
    """Build baseline hit lists from the ``pool_size`` most rated training movies, excluding those a user has seen."""
    split_ratings = materialize(split_ratings.select(*USER_MOVIE_KEYS, "split"))
    rating_counts = split_ratings.filter("split = 'train'").groupBy("movie_id").count()
    popular_movies = (
        rating_counts.orderBy(desc("count"), "movie_id").limit(pool_size).collect()
    )
    id_literals = ", ".join(f"{row.movie_id}L" for row in popular_movies) or "NULL"
    item_sets = collect_user_item_sets(
        split_ratings, keep=f"movie_id IN ({id_literals})"
    ).filter("n_relevant > 0")
    unseen_expr = f"array_except(slice(array({id_literals}), 1, {k} + size(seen_movies)), seen_movies)"
    list_cols = {
        "movie_ids": F.expr(f"slice({unseen_expr}, 1, {k})"),
        "scores": lit(None).cast("array<double>"),
    }
    return hit_lists_from_sets(item_sets.withColumns(list_cols))


def running_precision(hit_lists: DataFrame) -> DataFrame:
    """Return one row per recommendation with ``is_hit``, ``hits_so_far`` and, for hits, ``precision_at_rank``."""
    return (
        explode_ranked_lists(hit_lists)
        .selectExpr(
            "user_id",
            "rank",
            "movie_id",
            "score",
            "array_contains(hit_ranks, rank) AS is_hit",
            "n_relevant",
            "size(filter(hit_ranks, hit -> hit <= rank)) AS hits_so_far",
        )
        .withColumn("precision_at_rank", F.expr("if(is_hit, hits_so_far / rank, NULL)"))
    )


def ranking_metrics(hit_lists: DataFrame, ks: Sequence[int] = REPORT_KS) -> DataFrame:
    """Compute ``n_listed_movies`` and metrics averaged over users with recommendations, per ``k``, in one pass.

    ``map_at_k`` divides a user's summed precision by their hit count and excludes users with no hits, which
    inflates the score. ``map_standard`` divides by ``min(k, n_relevant)`` and includes those users.
    """
    per_user = (
        hit_lists.withColumn("k", explode(lit(sorted(set(ks)))))
        .withColumn("hit_ranks", F.expr("filter(hit_ranks, rank -> rank <= k)"))
        .selectExpr(
            "*",
            "size(hit_ranks) AS hits",
            "aggregate(transform(hit_ranks, (rank, i) -> (i + 1) / rank), 0d, (a, b) -> a + b) AS precisions",
        )
    )
    # Group by movie to count distinct recommended movies. Each user's metrics count once, on their first movie.
    per_movie = (
        per_user.selectExpr(
            "*", "posexplode(slice(movie_ids, 1, k)) AS (place, movie_id)"
        )
        .groupBy("k", "movie_id")
        .agg(
            *[
                F.expr(f"sum({expr}) FILTER (WHERE place = 0) AS {name}")
                for name, expr in USER_METRIC_EXPRS.items()
            ]
        )
    )
    all_ks = create_local_df(hit_lists.sparkSession, [(k,) for k in ks], "k int")
    return (
        per_movie.unionByName(all_ks, allowMissingColumns=True)
        .groupBy("k")
        .agg(
            F.expr("coalesce(sum(users), 0) AS n_users"),
            F.expr("sum(precision) / sum(users) AS precision_at_k"),
            F.expr("sum(recall) / sum(users) AS recall_at_k"),
            F.expr("sum(users_with_hit) / sum(users) AS hit_rate"),
            F.expr(
                "try_divide(sum(precision_per_hit), sum(users_with_hit)) AS map_at_k"
            ),
            F.expr("sum(average_precision) / sum(users) AS map_standard"),
            F.expr("count(movie_id) AS n_listed_movies"),
        )
    )


def ranking_report(
    hit_lists: DataFrame, movies: DataFrame, ks: Sequence[int] = REPORT_KS
) -> DataFrame:
    """Return :func:`ranking_metrics` with ``coverage``, the ratio of distinct recommended movies to catalog size."""
    coverage = zeroifnull(
        try_divide("n_listed_movies", movies.agg(count("*")).scalar())
    )
    return (
        ranking_metrics(hit_lists, ks)
        .withColumn("coverage", coverage)
        .drop("n_listed_movies")
    )


def precision_recall_at_k(hit_lists: DataFrame, k: int) -> DataFrame:
    """Compute precision and recall at ``k``, averaged over users. Precision divides by ``k`` even for shorter lists."""
    return ranking_metrics(hit_lists, [k]).select("k", "precision_at_k", "recall_at_k")


def hit_rate_at_k(hit_lists: DataFrame, k: int) -> DataFrame:
    """Compute the fraction of users with at least one hit in their top ``k``."""
    return ranking_metrics(hit_lists, [k]).select("k", "hit_rate")


def map_at_k(hit_lists: DataFrame, k: int) -> DataFrame:
    """Compute both variants of mean average precision described in :func:`ranking_metrics`."""
    return ranking_metrics(hit_lists, [k]).select("k", "map_at_k", "map_standard")


def catalog_coverage(hit_lists: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """Compute the ratio of distinct recommended movies to catalog size, or 0 for an empty catalog."""
    return ranking_report(hit_lists, movies, [k]).select("k", "coverage")
