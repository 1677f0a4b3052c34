"""Test that slicing skewed groups changes how the sort is partitioned without changing the results."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, row_number
from modelmill.operators.ordering import count_at_most, rank_within_groups
from modelmill.operators.runs import run_leaderboard
from modelmill.operators.splits import temporal_split
from modelmill.plans import ratings_sql
from modelmill.sources.tables import load_table
from tests.support import assert_matches_sql, collect_column, physical_plan, rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a DataFrame with a third of the rows on a hot key, a third on a null key, and the rest in small groups."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 101) END AS key"
    return spark.range(6000).selectExpr(
        "id", key_expr, "nullif(pmod(hash(id), 40), 0) AS value"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_ranks_match_window_row_number(skewed, keys):
    window = Window.partitionBy(*keys)
    expected = skewed.select(
        "*", row_number().over(window.orderBy("value", "id")), count("*").over(window)
    )
    ranked = rank_within_groups(skewed, keys, ["value", "id"], slice_rows=100)
    assert "_slice" in physical_plan(ranked)
    assert rows(ranked) == rows(expected)


def test_ranking_below_skew_threshold_uses_single_shuffle(skewed):
    plan = physical_plan(rank_within_groups(skewed, ["key"], ["id"]))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_sliced_temporal_split_matches_sql(spark, awkward):
    ratings = load_table(spark, awkward, "ratings").withColumn(
        "rating", col("rating").cast("double")
    )
    split = temporal_split(ratings, slice_rows=2)
    assert "_slice" in physical_plan(split)
    assert_matches_sql(split, ratings_sql.RATINGS_TIME_SPLIT, awkward)


def test_count_at_most_includes_equal_values(spark):
    values = spark.range(7).selectExpr("id", "array(1L, 2L, 2L, 2L, 5L) AS cuts")
    assert collect_column(count_at_most(values, "cuts", col("id"), 5, "n"), "n") == [
        0,
        1,
        4,
        4,
        4,
        5,
        5,
    ]
