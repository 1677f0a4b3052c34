"""Streaming results match batch results, regardless of micro-batch boundaries or crashes."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, raise_error
from modelmill.operators.recommender.recommend import recommend_top_k
from modelmill.operators.text_metrics import generation_stats
from modelmill.plans.spells import FEATURES
from modelmill.sources.tables import load_table
from modelmill.streaming import files, monitors, upserts
from tests.support import assert_same_rows, rows


@pytest.fixture
def load(spark, awkward):
    return partial(load_table, spark, awkward)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "stream")


@pytest.fixture
def run_with_crash(spark, load, tmp_path, monkeypatch):
    """Stream a table in three micro-batches. The second fails between write and commit, so the restart replays it."""
    original_start, batch_ids = files.start, []

    def start_with_injected_failure(stream, folder, write_batch, *args, **options):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            batch_ids.append(batch_id)
            if batch_ids == [0, 1]:
                raise ConnectionError("lost before the commit")

        return original_start(stream, folder, write_then_crash, *args, **options)

    def run(table_name, start_stream):
        input_path = str(tmp_path / "incoming")
        load(table_name).repartition(3).write.parquet(input_path)
        stream = files.read_file_stream(
            spark, input_path, table_name, files_per_batch=1
        )
        with pytest.raises(StreamingQueryException, match="lost before the commit"):
            start_stream(stream).awaitTermination()
        start_stream(stream).awaitTermination()
        assert batch_ids == [0, 1, 1, 2]

    monkeypatch.setattr(files, "start", start_with_injected_failure)
    return run


def test_upsert_target_is_readable_before_first_batch(spark, load, folder, tmp_path):
    (tmp_path / "quiet").mkdir()
    feed = files.read_file_stream(spark, str(tmp_path / "quiet"), "rating_feed")
    upserts.upsert_rating_stream(
        feed, load("ratings"), load("movies"), folder
    ).awaitTermination()
    assert (
        upserts.read_current_ratings(spark, folder).count() == load("ratings").count()
    )
    assert upserts.read_quarantined_rows(spark, folder).isEmpty()


def test_read_batches_skips_incomplete_batch(spark, tmp_path):
    no_marker_session = spark.newSession()
    no_marker_session.conf.set(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    files.append_batch(no_marker_session.range(2), str(tmp_path), 0)
    no_marker_session.range(5, 7).write.parquet(files.batch_path(str(tmp_path), 1))
    assert rows(files.read_batches(spark, str(tmp_path), "id bigint")) == [(0,), (1,)]


@pytest.mark.parametrize("broadcast_limit", [0, monitors.MAX_LOOKUP_ROWS])
def test_daily_rating_stats(
    spark, load, folder, run_with_crash, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(monitors, "MAX_LOOKUP_ROWS", broadcast_limit)
    original_conf = spark.conf.getAll
    run_with_crash(
        "rating_feed",
        lambda feed: monitors.monitor_ratings(feed, load("movies"), folder),
    )
    expected = [
        (date(1970, 1, 1), 2, 0.5, 5.0, 2.75, 4.5 / 2**0.5),
        (date(1970, 1, 2), 1, 1.0, 1.0, 1.0, 0.0),
        (date(2020, 9, 13), 2, 2.25, 4.0, 3.125, 1.75 / 2**0.5),
    ]
    assert_same_rows(rows(monitors.read_latest_metrics(spark, folder)), expected)
    assert spark.conf.getAll == original_conf


def test_daily_generation_stats(spark, load, folder, run_with_crash):
    run_with_crash(
        "generations", lambda calls: monitors.monitor_generations(calls, folder)
    )
    calls = load("generations").withColumn("day", expr("date(called_at)"))
    expected = generation_stats(calls, ["model_name", "day"])
    assert_same_rows(
        rows(monitors.read_latest_metrics(spark, folder).drop("n_refusals")),
        rows(expected),
    )


def test_failed_write_leaves_previous_metrics_readable(
    spark, load, folder, tmp_path, monkeypatch
):
    write = files.parquet_overwrite
    input_path = str(tmp_path / "incoming")

    def run_monitor():
        monitors.monitor_classifiers(
            files.read_file_stream(spark, input_path, "score_log"), folder
        ).awaitTermination()

    def read_entry_count():
        return (
            monitors.read_latest_metrics(spark, folder)
            .agg(F.sum("n_entries"))
            .first()[0]
        )

    load("score_log").write.parquet(input_path)
    run_monitor()
    load("score_log").write.mode("append").parquet(input_path)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk lost"
    ):
        error_col = raise_error("disk lost").cast("long")
        patch.setattr(
            files,
            "parquet_overwrite",
            lambda df, path: write(df.withColumn("tp", error_col), path),
        )
        run_monitor()
    assert read_entry_count() == load("score_log").count()
    run_monitor()
    assert read_entry_count() == 2 * load("score_log").count()
