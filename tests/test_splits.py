"""Splits and samples have the expected sizes, are unbiased, and do not depend on row order."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, rand

from modelmill.operators import splits
from modelmill.operators.splits import (
    random_sample,
    stratified_split,
    temporal_split,
    train_eval_split,
)
from modelmill.plans import instructions, spells
from tests.support import physical_plan, read_records, rows


def shuffle_rows(df):
    return df.repartition(5).sortWithinPartitions(rand(1))


@pytest.mark.parametrize(
    ("share", "n", "n_train"),
    [(0.8, 1, 1), (0.8, 2, 1), (0.8, 5, 4), (0.8, 7, 5), (0.29, 100, 29)],
)
def test_temporal_split_assigns_earliest_rows_to_train(spark, share, n, n_train):
    ratings = spark.range(n).selectExpr(
        "1 AS user_id", "id AS movie_id", "id div 2 AS rated_at"
    )
    train = temporal_split(shuffle_rows(ratings), share).filter("split = 'train'")
    assert rows(train, "movie_id") == [(i,) for i in range(n_train)]


def test_stratified_split_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        stratified_split(
            spark.range(1).selectExpr("id", "0 AS label"), "id", test_frac=25
        )


def test_stratified_split_is_exact_for_tiny_classes(spark):
    samples = spark.sql("SELECT explode(sequence(0, 7)) AS size").selectExpr(
        "nullif(size, 7) AS label", "explode(sequence(100 * size, 101 * size)) AS id"
    )
    split_df = stratified_split(samples, "id")
    test_counts = Counter(
        label for label, split in rows(split_df, "label", "split") if split == "test"
    )
    assert [test_counts[label] for label in range(7)] == [0, 1, 1, 1, 1, 2, 2]
    assert rows(split_df.filter("label IS NULL"), "split") == [("unlabelled",)] * 8


def test_stratified_split_is_unbiased_deterministic_and_avoids_shuffle(spark, medium):
    split_df = spells.stratified_split(spark, medium)
    assert "hashpartitioning" not in physical_plan(split_df)
    samples = split_df.drop("split")
    assert rows(stratified_split(shuffle_rows(samples), "sample_id")) == rows(split_df)
    assert rows(stratified_split(samples, "sample_id", seed=1)) != rows(split_df)
    for label in (0, 1):
        is_test = [
            split == "test"
            for _, _, split in rows(split_df.filter(col("label") == label))
        ]
        n = len(is_test)
        assert sum(is_test) == math.floor(n / 4 + 0.5)
        assert abs(sum(is_test[: n // 2]) / (n // 2) - 0.25) < 2.5 / math.sqrt(n)


def test_duplicates_are_sampled_at_same_rate_as_unique_rows(spark):
    texts = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'one' WHEN 1 THEN concat('few ', id % 999) ELSE concat('own ', id) END AS text"
    )
    sample = rows(random_sample(texts, 900))
    assert len(sample) == 900
    assert all(
        abs(count - 300) < 60
        for count in Counter(text[:3] for text, in sample).values()
    )
    assert rows(random_sample(shuffle_rows(texts), 900)) == sample
    assert rows(random_sample(texts, 900, seed=1)) != sample


@pytest.mark.parametrize("n", [None, 0, 5, 99])
def test_full_sample_preserves_nulls_and_duplicates(table, n):
    pairs = table(
        "a string, b string",
        ("x", None),
        (None, "x"),
        ("x", None),
        ("", "x"),
        (None, None),
    )
    assert rows(random_sample(pairs, n)) == rows(pairs)


def test_train_eval_split_drops_null_empty_and_space_only_text(table):
    texts = table("full_text string", (None,), ("",), ("  ",), ("\n",), ("a",))
    assert rows(train_eval_split(texts, eval_frac=1)) == [("\n", "eval"), ("a", "eval")]


def test_eval_split_is_about_ten_percent_of_sampled_corpus(spark, medium):
    sample = rows(instructions.sample_and_split_instructions(spark, medium))
    corpus = Counter(
        record["full_text"] for record in read_records(medium, "instructions")
    )
    assert len(sample) == 500 and Counter(text for text, _ in sample) <= corpus
    split_by_text = dict(sample)
    assert len(split_by_text) == len(set(sample))
    assert (
        abs(list(split_by_text.values()).count("eval") - len(split_by_text) / 10)
        <= 1.5 * math.sqrt(len(split_by_text)) + 1
    )


@pytest.mark.parametrize("n", [1, 700, 5000])
def test_histogram_sample_matches_top_n_without_single_task_merge(
    spark, monkeypatch, n
):
    values = spark.range(3000).selectExpr("id % 1100 AS value")
    top_n_rows = rows(random_sample(values, n))
    monkeypatch.setattr(splits, "MAX_MERGED_DRAWS", 0)
    monkeypatch.setattr(splits, "MAX_BROADCAST_DIGESTS", 0)
    histogram_sample = random_sample(values, n)
    assert rows(histogram_sample) == top_n_rows and len(top_n_rows) == min(n, 3000)
    assert "limit=700" not in physical_plan(histogram_sample)
    assert rows(random_sample(values.limit(0), n)) == []
