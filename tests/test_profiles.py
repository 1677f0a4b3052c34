"""Test edge cases of profiling statistics, approximation error bounds and stored reports."""

from collections import defaultdict
from datetime import UTC, datetime

import pytest

from modelmill.jobs.profiles import profile_instructions, profile_ratings
from modelmill.operators import rating_profile, text_profile
from modelmill.plans import instructions, ratings
from modelmill.sources.tables import load_table
from tests.support import collect_column, read_records, rows


def test_only_counts_above_cap_use_overflow_bucket(spark):
    ratings_df = spark.range(401).selectExpr("int(id < 200) AS user_id")
    assert rows(rating_profile.user_activity_buckets(ratings_df)) == [
        ("200", 1),
        ("200+", 1),
    ]


def test_single_rating_has_zero_stddev(table):
    assert rows(rating_profile.rating_stats(table("rating int", (4,)))) == [
        (4.0, 4.0, 4.0, 0.0)
    ]


def test_word_counts_include_empty_tokens(table):
    texts = table(
        "id int, input_text string", *enumerate(["", " a b ", "\na b\n", None])
    )
    with_lengths = text_profile.add_text_lengths(texts, {"input_text": "input"})
    assert collect_column(with_lengths, "input_words") == [1, 2, 4, 1]
    assert collect_column(
        text_profile.filter_has_input(texts, present=False), "id"
    ) == [0, 3]


@pytest.mark.parametrize(("n_empty", "percent"), [(1, 0.12), (3, 0.38), (5, 0.62)])
def test_empty_input_pct_rounds_half_to_even(spark, n_empty, percent):
    corpus = spark.range(800).selectExpr(
        "'a' AS instruction",
        f"if(id < {n_empty}, ' ', 'x') AS input_text",
        "'' AS output_text",
        "'' AS full_text",
    )
    assert text_profile.text_profile(corpus).first().empty_input_pct == percent


def test_quantiles_across_partitions_have_no_rank_error(spark):
    n = 120_000
    texts = spark.range(n, numPartitions=6).selectExpr(
        f"repeat('x', int(id * 7919 % {n} div 100)) AS text"
    )
    for _, percent, length, n_records in rows(
        text_profile.length_quantiles(texts, fields=["text"])
    ):
        min_rank = 100 * length + 1
        max_rank = 100 * length + 100
        assert n_records == n and min_rank <= n * percent / 100 <= max_rank


def test_approx_quantiles_are_exact_for_small_tables(spark, medium, empty):
    estimated = rows(instructions.approx_length_quantiles(spark, medium))
    assert estimated == rows(instructions.length_quantiles(spark, medium))
    assert instructions.approx_length_quantiles(spark, empty).isEmpty()


def test_approx_distinct_counts_are_within_five_percent(spark, medium):
    by_span = defaultdict(list)
    for rating in read_records(medium, "ratings"):
        for span in ("all", str(datetime.fromtimestamp(rating["rated_at"], UTC).year)):
            by_span[span].append(rating)
    summary = ratings.approx_matrix_summary(spark, medium).collect()
    assert {row.time_span: row.n_ratings for row in summary} == {
        span: len(group) for span, group in by_span.items()
    }
    for row in summary:
        assert row.approx_users == pytest.approx(
            len({r["user_id"] for r in by_span[row.time_span]}), rel=0.05
        )
        assert row.approx_movies == pytest.approx(
            len({r["movie_id"] for r in by_span[row.time_span]}), rel=0.05
        )


def test_years_use_utc_and_out_of_range_timestamps_count_only_in_total(
    spark, table, empty
):
    df = table(
        "user_id bigint, movie_id bigint, rated_at bigint",
        (1, 1, 31_535_999),
        (1, 2, -1),
        (2, 2, 2**62),
    )
    assert rows(rating_profile.approx_matrix_summary(df)) == [
        ("1970", 1, 1, 1, 1.0),
        ("all", 3, 2, 2, 1.5),
    ]
    assert rows(ratings.approx_matrix_summary(spark, empty)) == [("all", 0, 0, 0, 0.0)]


def test_profile_jobs_write_chart_tables(spark, small, tmp_path):
    profile_ratings(
        load_table(spark, small, "ratings"),
        load_table(spark, small, "movies"),
        str(tmp_path / "r"),
    )
    profile_instructions(load_table(spark, small, "instructions"), str(tmp_path / "i"))
    stored = {
        str(path.relative_to(tmp_path)): spark.read.parquet(str(path))
        for path in tmp_path.glob("*/*")
    }
    assert rows(stored["r/rating_distribution"]) == rows(
        ratings.rating_distribution(spark, small)
    )
    assert rows(stored["r/user_activity"]) == rows(
        ratings.user_activity_buckets(spark, small)
    )
    assert rows(stored["i/length_histograms"]) == rows(
        instructions.length_histograms(spark, small)
    )
    assert [
        stored[name].count() for name in ("r/top_movies", "r/top_genres", "i/top_words")
    ] == [10, 12, 25]
    preview_rows = stored["i/preview"].collect()
    assert len(preview_rows) == 3 and all(
        row.input_text and max(map(len, row)) <= 70 for row in preview_rows
    )


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_approx_length_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    records = read_records(data_dir, "instructions")
    actual = rows(instructions.approx_length_quantiles(spark, data_dir))
    assert len(actual) == (12 if records else 0)
    for field, pct, length, n in actual:
        sorted_lengths = sorted(len(record[field]) for record in records)
        ranks = [
            rank for rank, value in enumerate(sorted_lengths, 1) if value == length
        ]
        assert (
            n == len(records)
            and min(abs(rank - n * pct / 100) for rank in ranks) <= n / 10_000 + 1
        )
