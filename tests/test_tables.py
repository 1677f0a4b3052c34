"""Standard tables load from directories and from the catalog despite schema drift."""

from datetime import datetime

import pytest

from modelmill.jobs.ingest import Snapshot, ingest_tables
from modelmill.jobs.profiles import profile_catalog, profile_ratings
from modelmill.plans import ratings
from modelmill.sources.tables import conform_table, load_table
from tests.support import assert_same_rows, rows


def test_load_table_normalizes_column_names_and_preserves_values(
    spark, table, tmp_path
):
    source_df = table(
        "timestamp int, RATING double, movieId bigint, userId int, extra int",
        (4, 3.25, 2**40, 1, 0),
    )
    source_df.write.parquet(str(tmp_path / "ratings.parquet"))
    loaded_df = load_table(spark, str(tmp_path), "ratings")
    assert loaded_df.columns == ["user_id", "movie_id", "rating", "rated_at"]
    assert rows(loaded_df) == [(1, 2**40, 3.25, 4)]


def test_conform_table_raises_on_missing_column(table):
    with pytest.raises(ValueError, match=r"\['genres'\].*\['movieid', 'Title'\]"):
        conform_table(table("movieid int, Title string"), "movies")


def test_timezone_aware_timestamp_is_read_as_utc(spark):
    source_df = spark.sql(
        "SELECT 1 AS request_id, 2 AS user_id, 3 AS k, timestamp_seconds(86400) AS requested_at"
    )
    assert rows(conform_table(source_df, "rec_requests"), "requested_at") == [
        (datetime(1970, 1, 2),)
    ]


def test_queries_and_profiles_handle_schema_drift_in_catalog_tables(
    spark, awkward, tmp_path
):
    movies_df = load_table(spark, awkward, "movies")
    ratings_df = load_table(spark, awkward, "ratings")
    drifted_tables = {
        "movies": movies_df.selectExpr(
            "genres AS GENRES", "title AS Title", "movie_id AS movieid"
        ),
        "ratings": ratings_df.toDF("userId", "MOVIEID", "Rating", "timestamp"),
    }
    ingest_tables(
        [
            Snapshot(df, str(tmp_path / name), name)
            for name, df in drifted_tables.items()
        ],
        "drifted",
    )
    assert_same_rows(
        rows(ratings.top_movies(spark, "catalog:drifted")),
        rows(ratings.top_movies(spark, awkward)),
    )

    ratings_by_movie = {
        movie: [float(row[2]) for row in rows(ratings_df) if row[1] == movie[0]]
        for movie in rows(movies_df)
    }
    expected = [
        (*movie, len(values), sum(values) / len(values) if values else None)
        for movie, values in ratings_by_movie.items()
    ]
    assert_same_rows(
        rows(profile_catalog(spark, "drifted", str(tmp_path / "profile"))), expected
    )
    for name, expected_df in profile_ratings(
        ratings_df, movies_df, str(tmp_path / "undrifted")
    ).items():
        assert_same_rows(
            rows(spark.read.parquet(str(tmp_path / "profile" / name))),
            rows(expected_df),
        )
