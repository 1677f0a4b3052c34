"""Profiles and splits of the rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelmill.jobs.profiles import profile_ratings
from modelmill.operators import rating_profile
from modelmill.operators.columns import cast_columns
from modelmill.operators.recommender.ranking import (
    get_user_history,
    collect_user_item_sets,
)
from modelmill.operators.splits import temporal_split
from modelmill.sources.storage import make_temp_path
from modelmill.sources.tables import load_table


def ratings_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize matrix size, density, rating statistics and user activity in one row; also write the chart tables."""
    ratings = load_table(spark, data_dir, "ratings")
    movies = load_table(spark, data_dir, "movies")
    return profile_ratings(ratings, movies, make_temp_path(spark, "rating-profile"))[
        "summary"
    ]


def approx_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating counts and approximate distinct user and movie counts, per year and overall."""
    return rating_profile.approx_matrix_summary(load_table(spark, data_dir, "ratings"))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per rating value."""
    return rating_profile.rating_distribution(load_table(spark, data_dir, "ratings"))


def user_activity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by number of ratings, with a single bucket for counts above 200."""
    return rating_profile.user_activity_buckets(load_table(spark, data_dir, "ratings"))


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-rated movies in the movies table, with their mean rating."""
    return rating_profile.top_items(
        load_table(spark, data_dir, "ratings"), load_table(spark, data_dir, "movies")
    )


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve most frequent genres in the movies table."""
    return rating_profile.top_tags(load_table(spark, data_dir, "movies"))


def ratings_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to train or test, holding out the latest 20% of each user's ratings."""
    return temporal_split(
        cast_columns(load_table(spark, data_dir, "ratings"), {"rating": "double"})
    )


def user_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's train and test movies into two sorted arrays."""
    return collect_user_item_sets(
        temporal_split(load_table(spark, data_dir, "ratings"))
    )


def requested_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies already rated by users who requested recommendations."""
    return get_user_history(
        load_table(spark, data_dir, "ratings"),
        load_table(spark, data_dir, "rec_requests"),
    )
