"""Snapshots, exports and audits of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from modelmill.jobs import ingest
from modelmill.operators.constraints import (
    check_foreign_key,
    check_primary_key,
    check_rows,
)
from modelmill.operators.rating_feed import RATING_COLUMNS, RATING_KEY, rating_in_range
from modelmill.sources.catalog import (
    describe_database,
    create_database,
    register_external_table,
)
from modelmill.sources.csv import parquet_to_csv
from modelmill.sources.storage import make_temp_path
from modelmill.sources.tables import load_table, table_path

SNAPSHOT_DATABASE = "modelmill_snapshots"
SOURCE_DATABASE = "modelmill_sources"
SOURCE_TABLES = ("movies", "ratings", "instructions", "spells")


def ingest_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot and register movies and ratings; read them from the catalog and left join ratings to movies."""
    output_dir = make_temp_path(spark, "ingest")
    sources = load_table(spark, data_dir, "movies"), load_table(
        spark, data_dir, "ratings"
    )
    snapshots = ingest.build_movie_rating_snapshots(
        *sources, f"{output_dir}/movies", f"{output_dir}/ratings"
    )
    movies, ratings = ingest.ingest_tables(
        snapshots, SNAPSHOT_DATABASE, f"{output_dir}/database"
    )
    return ratings.join(movies, "movie_id", "left").select(
        *RATING_COLUMNS, "title", "genres"
    )


def ingest_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot and register the instruction corpus; return the catalog table."""
    output_dir = make_temp_path(spark, "ingest")
    snapshot = ingest.build_instruction_snapshot(
        load_table(spark, data_dir, "instructions"), f"{output_dir}/instructions"
    )
    return ingest.ingest_table(snapshot, SNAPSHOT_DATABASE, f"{output_dir}/database")


def ingest_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot and register the spells table; return the catalog table."""
    output_dir = make_temp_path(spark, "ingest")
    snapshot = ingest.Snapshot(
        load_table(spark, data_dir, "spells"), f"{output_dir}/spells", "spells"
    )
    return ingest.ingest_table(snapshot, SNAPSHOT_DATABASE, f"{output_dir}/database")


def describe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the sources as external tables and return their column metadata from the catalog."""
    create_database(spark, SOURCE_DATABASE, make_temp_path(spark, "database"))
    for name in SOURCE_TABLES:
        register_external_table(
            spark, SOURCE_DATABASE, name, table_path(data_dir, name)
        )
    return describe_database(spark, SOURCE_DATABASE)


def export_snapshot_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the instruction corpus to CSV and return the rows read back from the export."""
    return parquet_to_csv(
        spark, table_path(data_dir, "instructions"), make_temp_path(spark, "export")
    ).rows


def audit_rating_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows that violate each not-null constraint and the rating range check."""
    feed = load_table(spark, data_dir, "rating_feed")
    return check_rows(
        feed, not_null=RATING_COLUMNS, checks={"rating_range": rating_in_range()}
    )


def audit_rating_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (user, movie) keys in the feed that contain nulls or are duplicated."""
    return check_primary_key(
        load_table(spark, data_dir, "rating_feed"), RATING_KEY, message_id="feed_id"
    )


def audit_orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed messages with no match in the movies table and count the deliveries of each."""
    feed = load_table(spark, data_dir, "rating_feed")
    movies = load_table(spark, data_dir, "movies")
    orphans = check_foreign_key(feed, movies, ["movie_id"])
    return orphans.groupBy("feed_id", *RATING_KEY).agg(count("*").alias("n_rows"))


def merge_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings table with the feed upserted, including each row's merge outcome."""
    tables = (
        load_table(spark, data_dir, name)
        for name in ("ratings", "rating_feed", "movies")
    )
    return ingest.merge_feed(*tables, make_temp_path(spark, "merge"))["ratings"].drop(
        "feed_id"
    )
