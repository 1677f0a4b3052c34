"""Data profiling reports, each stored as a one-row summary plus the tables used for charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelmill.execution import cached
from modelmill.operators import rating_profile, text_profile
from modelmill.operators.columns import preview
from modelmill.sources.catalog import read_catalog_table
from modelmill.sources.parquet import write_tables
from modelmill.sources.tables import conform_table

PREVIEW_RECORDS = 3
PREVIEW_CHARACTERS = 70


def profile_ratings(
    ratings: DataFrame, movies: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Profile a rating matrix, write one table per report section and return the tables by name."""
    report = {
        "summary": rating_profile.matrix_summary(ratings, movies),
        "rating_distribution": rating_profile.rating_distribution(ratings),
        "user_activity": rating_profile.user_activity_buckets(ratings),
        "top_movies": rating_profile.top_items(ratings, movies),
        "top_genres": rating_profile.top_tags(movies),
    }
    # Cache the per-user counts: they are the only large shuffle, and two sections use them.
    with cached(rating_profile.user_activity(ratings)):
        return write_tables(report, folder)


def profile_catalog(
    spark: SparkSession,
    database: str,
    folder: str,
    movies_table: str = "movies",
    ratings_table: str = "ratings",
) -> DataFrame:
    """Run :func:`profile_ratings` on two catalog tables and return each movie with its rating count and mean.

    Schema drift in column order, case and names is tolerated. A column that cannot be resolved raises an error.
    """
    movies = conform_table(read_catalog_table(spark, database, movies_table), "movies")
    ratings = conform_table(
        read_catalog_table(spark, database, ratings_table), "ratings"
    )
    profile_ratings(ratings, movies, folder)
    return rating_profile.item_stats(ratings, movies)


def profile_instructions(instructions: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Profile an instruction corpus, write one table per report section and return the tables by name."""
    report = {
        "summary": text_profile.text_profile(instructions),
        "length_histograms": text_profile.length_histogram(instructions),
        "top_words": text_profile.top_words(instructions),
        "preview": preview(
            text_profile.filter_has_input(instructions),
            PREVIEW_RECORDS,
            PREVIEW_CHARACTERS,
        ),
    }
    return write_tables(report, folder)
