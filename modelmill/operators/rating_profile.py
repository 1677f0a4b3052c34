"""Summary statistics for a rating matrix and its movie catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    split,
    struct,
    year,
)

from modelmill.execution import coalesce_to_task_slots
from modelmill.functions.numeric import utc_date
from modelmill.operators.ordering import rank_top_n

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14


def rating_aggregates() -> list[Column]:
    """Return aggregates for the min, max, mean and sample standard deviation (0 for one row) of ``rating``."""
    return [
        expr("min(double(rating)) AS min_rating"),
        expr("max(double(rating)) AS max_rating"),
        expr("avg(double(rating)) AS avg_rating"),
        expr("coalesce(stddev_samp(double(rating)), 0d) AS std_rating"),
    ]


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute :func:`rating_aggregates` over all ratings as a single row."""
    return ratings.agg(*rating_aggregates())


def user_activity(ratings: DataFrame) -> DataFrame:
    """Count ``users`` by their number of ``ratings``. For n ratings, the result has under ``sqrt(2 * n)`` rows."""
    per_user = ratings.groupBy("user_id").agg(count("*").alias("ratings"))
    return per_user.groupBy("ratings").agg(count("*").alias("users"))


def user_activity_stats(ratings: DataFrame) -> DataFrame:
    """Return one row with the user and rating counts and the min, max and mean number of ratings per user."""
    return user_activity(ratings).selectExpr(
        "coalesce(sum(users), 0) AS n_users",
        "coalesce(sum(users * ratings), 0) AS n_ratings",
        "min(ratings) AS min_user_ratings",
        "max(ratings) AS max_user_ratings",
        "coalesce(sum(users * ratings) / sum(users), 0d) AS ratings_per_user",
    )


def matrix_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row with the matrix size and density, :func:`rating_stats` and :func:`user_activity_stats`."""
    subqueries = {
        "n_movies": movies.agg(count("*")).scalar(),
        "stats": rating_stats(ratings).select(struct("*")).scalar(),
    }
    return (
        user_activity_stats(ratings)
        .withColumns(subqueries)
        .selectExpr(
            "n_users",
            "n_movies",
            "n_ratings",
            "coalesce(try_divide(100d * n_ratings, double(n_users) * n_movies), 0d) AS density_pct",
            "ratings_per_user",
            "stats.*",
            "min_user_ratings",
            "max_user_ratings",
        )
    )


def approx_matrix_summary(ratings: DataFrame) -> DataFrame:
    """Count ratings and approximate distinct users and movies per UTC year, plus an overall 'all' row.

    Only HyperLogLog sketches are shuffled. The overall row merges the yearly sketches, so it counts each user once.
    """
    yearly_sketches = (
        coalesce_to_task_slots(ratings)
        .groupBy(year(utc_date("rated_at")).alias("year"))
        .agg(
            count("*").alias("n_ratings"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
            hll_sketch_agg("movie_id", SKETCH_BITS).alias("movies"),
        )
    )
    zero_row = ratings.sparkSession.sql("SELECT 0L AS n_ratings")
    return (
        yearly_sketches.unionByName(zero_row, allowMissingColumns=True)
        .withColumn(
            "time_span", expr("explode(array_compact(array(string(year), 'all')))")
        )
        .groupBy("time_span")
        .agg(
            expr("sum(n_ratings) AS n_ratings"),
            expr("hll_sketch_estimate(hll_union_agg(users)) AS approx_users"),
            expr("hll_sketch_estimate(hll_union_agg(movies)) AS approx_movies"),
        )
        .selectExpr(
            "*", "coalesce(try_divide(n_ratings, approx_users), 0d) AS ratings_per_user"
        )
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Count ratings per rating value."""
    return (
        ratings.groupBy("rating")
        .count()
        .selectExpr("double(rating) AS rating", "count AS n_ratings")
    )


def user_activity_buckets(ratings: DataFrame, cap: int = 200) -> DataFrame:
    """Count users by their number of ratings, grouping those above ``cap`` into the '<cap>+' bucket."""
    bucket = expr(f"if(ratings > {cap}, '{cap}+', string(ratings)) AS activity_bucket")
    return user_activity(ratings).groupBy(bucket).agg(F.sum("users").alias("n_users"))


def join_item_metadata(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Join the catalog columns onto ``df``, dropping rows whose movie is not in the catalog."""
    metadata_cols = [name for name in movies.columns if name != "movie_id"]
    return df.join(movies, "movie_id").select(*df.columns, *metadata_cols)


def item_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``n_ratings`` and ``avg_rating`` to every catalog row. Unrated movies get 0 and null, respectively."""
    aggregates = expr("count(*) AS n_ratings"), expr(
        "avg(double(rating)) AS avg_rating"
    )
    return movies.join(
        ratings.groupBy("movie_id").agg(*aggregates), "movie_id", "left"
    ).fillna(0, "n_ratings")


def top_items(ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most rated catalog movies with their title, rating count and mean rating."""
    movie_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("n_ratings"), expr("avg(double(rating)) AS avg_rating")
    )
    ranked = rank_top_n(
        join_item_metadata(movie_stats, movies.select("movie_id", "title")),
        n,
        "n_ratings",
        "movie_id",
    )
    return ranked.select("movie_id", "rank", "title", "n_ratings", "avg_rating")


def top_tags(movies: DataFrame, n: int = 12, tags_col: str = "genres") -> DataFrame:
    """Return the ``n`` most frequent tags in a pipe-delimited column, without trimming or normalizing them."""
    tags = movies.select(explode(split(tags_col, r"\|")).alias("genre"))
    tag_counts = tags.groupBy("genre").agg(count("*").alias("n_mentions"))
    return rank_top_n(tag_counts, n, "n_mentions", "genre").select(
        "genre", "rank", "n_mentions"
    )
