"""Ingestion of database snapshots, CSV files and the rating feed into Parquet."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from modelmill.execution import run_concurrently
from modelmill.operators.columns import cast_columns, with_defaults
from modelmill.operators.constraints import check_primary_key
from modelmill.operators.rating_feed import (
    RATING_COLUMNS,
    RATING_KEY,
    conform_ratings,
    invalid_ratings,
    upsert_ratings,
    valid_ratings,
    with_fault,
)
from modelmill.sources.catalog import (
    read_catalog_table,
    create_database,
    register_external_table,
)
from modelmill.sources.csv import read_csv
from modelmill.sources.parquet import parquet_overwrite, parquet_scan, write_tables
from modelmill.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

RATING_LINE_SCHEMA = (
    "feed_id bigint, user_id bigint, movie_id bigint, rating double, rated_at bigint"
)


@dataclass(frozen=True)
class Snapshot:
    """A source table, its target folder and catalog table, and the rules applied during ingestion."""

    source: DataFrame
    folder: str
    table: str
    casts: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    not_null: Sequence[str] = ()
    max_files: int | None = None


def ingest_tables(
    snapshots: Sequence[Snapshot], database: str, location: str | None = None
) -> list[DataFrame]:
    """Overwrite and verify each snapshot in order, then register them all and return the catalog tables.

    Every step is idempotent, so the job can be rerun after a failure at any point.
    """
    spark = snapshots[0].source.sparkSession
    written = [_write_snapshot(snapshot) for snapshot in snapshots]
    create_database(spark, database, location)
    for snapshot, df in zip(snapshots, written):
        register_external_table(
            spark, database, snapshot.table, snapshot.folder, df.schema
        )
    return [
        read_catalog_table(spark, database, snapshot.table) for snapshot in snapshots
    ]


def ingest_table(
    snapshot: Snapshot, database: str, location: str | None = None
) -> DataFrame:
    """Ingest a single table. See :func:`ingest_tables`."""
    return ingest_tables([snapshot], database, location)[0]


def _write_snapshot(snapshot: Snapshot) -> DataFrame:
    df = cast_columns(with_defaults(snapshot.source, snapshot.defaults), snapshot.casts)
    # Check for nulls before overwriting the previous snapshot. The filter is pushed down to the source.
    if (
        snapshot.not_null
        and not df.filter(
            " OR ".join(f"`{name}` IS NULL" for name in snapshot.not_null)
        ).isEmpty()
    ):
        raise ValueError(f"{snapshot.table} has nulls in {list(snapshot.not_null)}")

    def verify_row_counts(written: DataFrame) -> None:
        counts = run_concurrently(
            df.sparkSession, {"source": df.count, "snapshot": written.count}
        )
        if counts["source"] != counts["snapshot"]:
            raise RuntimeError(f"Row counts of {snapshot.table} differ: {counts}")
        log.info(
            "Wrote %d rows of %s for %s",
            counts["snapshot"],
            snapshot.table,
            snapshot.folder,
        )

    return parquet_overwrite(
        df, snapshot.folder, snapshot.max_files, verify=verify_row_counts
    )


def build_movie_rating_snapshots(
    movies: DataFrame,
    ratings: DataFrame,
    movies_folder: str,
    ratings_folder: str,
    movies_table: str = "movies",
    ratings_table: str = "ratings",
) -> list[Snapshot]:
    """Build the movie and rating snapshots, in that order, with ``rating`` cast to double."""
    return [
        Snapshot(movies, movies_folder, movies_table),
        Snapshot(ratings, ratings_folder, ratings_table, casts={"rating": "double"}),
    ]


def build_instruction_snapshot(
    source: DataFrame, folder: str, table: str = "instructions"
) -> Snapshot:
    """Build an instruction corpus snapshot that rejects nulls and defaults ``input_text`` to an empty string."""
    return Snapshot(
        source, folder, table, defaults={"input_text": ""}, not_null=source.columns
    )


def read_rating_snapshots(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union the rating snapshots. Each is read with its own schema because column names and types drift."""
    snapshots = run_concurrently(
        spark, {path: partial(parquet_scan, spark, path) for path in paths}
    )
    return reduce(DataFrame.unionByName, map(conform_ratings, snapshots.values()))


def load_rating_files(
    spark: SparkSession, movies_csv: str, ratings_csv: str, folder: str
) -> dict[str, DataFrame]:
    """Validate the CSV files and load them into the ``movies``, ``ratings`` and ``quarantine`` tables.

    An invalid movie catalog fails the load. Valid ratings are deduplicated by user and movie, keeping the smallest
    ``feed_id``. All other rows are quarantined with the reason in ``verdict``; ``n_lines`` counts identical rows.
    """
    raw_movies = read_csv(spark, movies_csv, SCHEMAS["movies"], multiline=True)
    null_titles = raw_movies.filter("title IS NULL").select("movie_id")
    if (
        violations := check_primary_key(raw_movies, ["movie_id"])
        .select("movie_id")
        .union(null_titles)
        .take(1)
    ):
        raise ValueError(
            f"Movie {violations[0].movie_id} in {movies_csv} lacks a unique id or a title"
        )
    movies = parquet_overwrite(raw_movies, f"{folder}/movies")

    columns = ["feed_id", *RATING_COLUMNS]
    checked_ratings = with_fault(
        read_csv(spark, ratings_csv, RATING_LINE_SCHEMA), movies
    )
    first_record = expr(
        "min(struct(feed_id IS NULL, feed_id, rating, rated_at)) AS first"
    )
    deduped = (
        checked_ratings.filter("fault IS NULL")
        .groupBy(*RATING_KEY)
        .agg(first_record)
        .select(*RATING_KEY, "first.*")
    )
    ratings = parquet_overwrite(deduped.select(columns), f"{folder}/ratings")

    # Subtract loaded rows with a sum, which combines duplicates map-side. A window would sort a hot key in one task.
    quarantine = (
        checked_ratings.withColumn("n_lines", lit(1))
        .unionByName(ratings.withColumn("n_lines", lit(-1)), allowMissingColumns=True)
        .groupBy(*columns, expr("coalesce(fault, 'repeated_key') AS verdict"))
        .agg(F.sum("n_lines").alias("n_lines"))
        .filter("n_lines > 0")
    )
    return {
        "movies": movies,
        "ratings": ratings,
        "quarantine": parquet_overwrite(quarantine, f"{folder}/quarantine"),
    }


def merge_feed(
    ratings: DataFrame, feed: DataFrame, movies: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write ``ratings`` with the valid feed rows upserted, and write the invalid rows to ``quarantine``.

    The input table is not modified, so an interrupted job is safe to rerun.
    """
    merged = upsert_ratings(ratings, valid_ratings(feed, movies))
    return write_tables(
        {"ratings": merged, "quarantine": invalid_ratings(feed, movies)}, folder
    )
