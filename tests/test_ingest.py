"""Test the ingest jobs and their data quality checks."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, desc

from modelmill.jobs import ingest
from modelmill.operators.columns import conform_columns, preview
from modelmill.operators.constraints import (
    check_foreign_key,
    check_primary_key,
    check_rows,
)
from modelmill.sources.csv import overwrite_csv
from modelmill.sources.tables import load_table
from tests.support import rows


def test_ingest_overwrites_previous_snapshot(spark, table, tmp_path):
    for values in [(1, 2, 3), (4, 4)]:
        source = table("rating decimal(2,1)", *[(Decimal(value),) for value in values])
        snapshot = ingest.Snapshot(
            source, str(tmp_path), "ratings", casts={"rating": "double"}, max_files=1
        )
        stored = ingest.ingest_table(snapshot, "reruns")
    assert stored.dtypes == [("rating", "double")]
    assert rows(stored) == rows(spark.read.parquet(str(tmp_path))) == [(4.0,), (4.0,)]


def test_failed_null_check_preserves_previous_snapshot(table, tmp_path):
    schema = "instruction string, output_text string, full_text string"
    stored = ingest.ingest_table(
        ingest.build_instruction_snapshot(
            table(schema, ("a", "b", "c")), str(tmp_path)
        ),
        "corpora",
    )
    with pytest.raises(ValueError, match="has nulls"):
        ingest.ingest_table(
            ingest.build_instruction_snapshot(
                table(schema, ("a", None, "c")), str(tmp_path)
            ),
            "corpora",
        )
    assert rows(stored, "instruction", "input_text") == [("a", "")]


def test_source_failure_during_ingest_preserves_previous_snapshot(spark, tmp_path):
    def ingest_ids(source):
        return ingest.ingest_table(
            ingest.Snapshot(source, str(tmp_path / "ids"), "ids"), "interrupted"
        )

    ingest_ids(spark.range(100))
    with pytest.raises(Exception, match="connection lost"):
        ingest_ids(
            spark.range(50, numPartitions=4).selectExpr(
                "if(id < 49, id, raise_error('connection lost')) AS id"
            )
        )
    assert (
        spark.table("interrupted.ids").count()
        == spark.read.parquet(str(tmp_path / "ids")).count()
        == 100
    )
    assert rows(ingest_ids(spark.range(2))) == [(0,), (1,)]


def test_snapshot_with_row_count_mismatch_is_not_registered(
    spark, tmp_path, monkeypatch
):
    write = ingest.parquet_overwrite
    write(spark.range(5), str(tmp_path))
    monkeypatch.setattr(
        ingest,
        "parquet_overwrite",
        lambda df, *args, **options: write(df.limit(1), *args, **options),
    )
    with pytest.raises(RuntimeError, match="Row counts"):
        ingest.ingest_table(
            ingest.Snapshot(spark.range(2), str(tmp_path), "ids"), "never_created"
        )
    assert not spark.catalog.databaseExists("never_created")
    assert spark.read.parquet(str(tmp_path)).count() == 5


def test_snapshots_with_schema_drift_are_unioned(spark, table, tmp_path):
    snapshots = {
        "a": table("userid int, movieid int, rating int, timestamp int", (1, 2, 3, 4)),
        "b": table(
            "RATED_AT int, RATING decimal(2,1), MOVIE_ID bigint, userId bigint",
            (8, Decimal("0.5"), 2**40, 5),
        ),
    }
    for name, snapshot in snapshots.items():
        snapshot.write.parquet(str(tmp_path / name))
    combined = ingest.read_rating_snapshots(
        spark, [str(tmp_path / name) for name in snapshots]
    )
    assert rows(combined) == [(1, 2, 3.0, 4), (5, 2**40, 0.5, 8)]
    assert [data_type for _, data_type in combined.dtypes] == [
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]


def test_conform_columns_prefers_exact_case_and_reports_missing_columns(spark):
    source = spark.sql("SELECT 1 AS ID, 2 AS id, 3 AS `other.name`")
    assert rows(conform_columns(source, {"id": [], "name": ["Other.Name"]})) == [(2, 3)]
    with pytest.raises(
        ValueError, match=r"\['score', 'rating'\].*\['ID', 'id', 'other.name'\]"
    ):
        conform_columns(source, {"score": ["rating"]})


def test_csv_load_accepts_or_quarantines_each_row_once(spark, awkward, tmp_path):
    movies = load_table(spark, awkward, "movies")
    feed = load_table(spark, awkward, "rating_feed")
    paths = str(tmp_path / "movies"), str(tmp_path / "ratings")
    overwrite_csv(movies, paths[0])
    overwrite_csv(feed.drop("received_at").repartition(3), paths[1])
    for _ in range(2):
        tables = ingest.load_rating_files(spark, *paths, str(tmp_path / "out"))
    assert rows(tables["movies"]) == rows(movies)
    assert rows(tables["ratings"], "feed_id") == [(1,), (3,), (4,), (13,), (14,)]
    assert rows(tables["quarantine"].groupBy("verdict").sum("n_lines")) == [
        ("missing_value", 5),
        ("out_of_range", 3),
        ("repeated_key", 3),
        ("unknown_movie", 2),
    ]


@pytest.mark.parametrize("lines", ["1,a,\n1,b,\n", "1,,x\n", ",a,x\n"])
def test_csv_load_rejects_invalid_movie_catalog(spark, tmp_path, lines):
    (tmp_path / "movies.csv").write_text("movie_id,title,genres\n" + lines)
    with pytest.raises(ValueError, match="unique id or a title"):
        ingest.load_rating_files(
            spark, str(tmp_path / "movies.csv"), "unused", str(tmp_path / "out")
        )


def test_merge_feed_is_idempotent(spark, awkward, tmp_path):
    ratings, feed, movies = (
        load_table(spark, awkward, name)
        for name in ("ratings", "rating_feed", "movies")
    )
    merged = ingest.merge_feed(ratings, feed, movies, str(tmp_path / "once"))
    remerged = ingest.merge_feed(
        merged["ratings"], feed, movies, str(tmp_path / "twice")
    )
    assert rows(remerged["ratings"].drop("outcome")) == rows(
        merged["ratings"].drop("outcome")
    )
    assert [feed_id for feed_id, in rows(merged["quarantine"], "feed_id")] == [
        6,
        7,
        8,
        9,
        10,
        11,
        12,
        12,
        15,
        16,
    ]


def test_constraint_checks_support_arbitrary_columns(table):
    child = table("a int, b int", (1, 1), (1, 1), (1, None), (2, 9))
    audit = check_rows(child, ["b", "c"], {"b_small": col("b") < 5}, defaults={"c": ""})
    assert rows(audit) == [
        ("b_not_null", 1, 4),
        ("b_small", 1, 4),
        ("c_not_null", 0, 4),
    ]
    assert rows(check_primary_key(child, ["a", "b"])) == [
        (1, None, "null_key", 1),
        (1, 1, "repeated_key", 2),
    ]
    assert rows(
        check_foreign_key(child, table("b int, a int", (1, 1), (9, 1)), ["a", "b"])
    ) == [(2, 9)]


def test_preview_is_deterministic_and_truncates_strings(spark):
    texts = spark.range(50).selectExpr("id", "repeat('ab', 9) AS text")
    assert rows(preview(texts, 3, 5)) == rows(preview(texts.repartition(7), 3, 5))
    assert rows(preview(texts, 2, 5, [desc("id")])) == [(48, "ababa"), (49, "ababa")]
