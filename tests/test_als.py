"""Test that ALS minimizes its objective, predicts held-out ratings, and publishes accurate results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand

from modelmill.jobs.recommender import (
    fit_and_recommend,
    load_published_model,
    train_and_publish,
)
from modelmill.operators.recommender import als, blocks, shards
from modelmill.operators.recommender.als import AlsSettings, als_fit
from modelmill.operators.recommender.factors import (
    load_factors,
    predict_ratings,
    regression_metrics,
)
from modelmill.plans import recommender, recommender_sql
from modelmill.sources.tables import load_table
from tests.support import duck, physical_plan, rows

FAST_SETTINGS = AlsSettings(rank=3, iterations=2)


def collect_factors(factors_df):
    return {key: np.array(features) for key, features in factors_df.collect()}


@pytest.fixture(scope="module")
def low_rank(spark):
    """Return a 2:1 train/test split of a rank-2 ratings matrix with 64-bit IDs."""
    rng = np.random.default_rng(0)
    matrix = rng.uniform(0.3, 1.6, (90, 2)) @ rng.uniform(0.3, 1.6, (2, 40))
    users, movies = np.indices(matrix.shape).reshape(2, -1)
    ratings_pdf = pd.DataFrame(
        {
            "user_id": (users - 5) << 33,
            "movie_id": movies << 32,
            "rating": matrix.ravel(),
        }
    )
    is_train = rng.random(len(ratings_pdf)) < 2 / 3
    return spark.createDataFrame(ratings_pdf[is_train]), spark.createDataFrame(
        ratings_pdf[~is_train]
    )


@pytest.mark.parametrize(
    ("nonnegative", "limit"), [(True, 1000), (False, 1000), (True, 15)]
)
def test_recovers_low_rank_matrix_with_one_or_more_movie_shards(
    low_rank, nonnegative, limit
):
    train_df, test_df = low_rank
    model = als_fit(
        train_df,
        AlsSettings(rank=2, iterations=10, reg=0.005, nonnegative=nonnegative),
        None,
        limit,
    )
    metrics = regression_metrics(predict_ratings(model, test_df)).first()
    assert metrics.n_predictions == test_df.count() and metrics.r2 > 0.97


@pytest.mark.parametrize("heavy_from", [10**6, 27, 0])
def test_fit_is_independent_of_row_order_and_sharding(
    low_rank, monkeypatch, heavy_from
):
    train_df, _ = low_rank
    baseline_model = als_fit(train_df, FAST_SETTINGS)
    monkeypatch.setattr(als, "MIN_SHARD_RATINGS", 500)
    monkeypatch.setattr(als, "HEAVY_USER_RATINGS", heavy_from)
    sharded_model = als_fit(train_df.orderBy(rand(1)), FAST_SETTINGS, shard_entities=50)
    for side in ("users", "movies"):
        actual, expected = rows(getattr(sharded_model, side)), rows(
            getattr(baseline_model, side)
        )
        assert [key for key, _ in actual] == [key for key, _ in expected]
        np.testing.assert_allclose(
            [vector for _, vector in actual],
            [vector for _, vector in expected],
            atol=1e-4,
        )


def test_hot_keys_are_split_and_half_step_does_not_shuffle_ratings(
    spark, table, monkeypatch
):
    monkeypatch.setattr(als, "MIN_SHARD_RATINGS", 2000)
    monkeypatch.setattr(als, "HEAVY_USER_RATINGS", 1000)
    ratings_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS user_id",
        "if(id % 3 = 1, -1, id) AS movie_id",
        "float(3) AS rating",
    )
    layout = als._ShardLayout.of(ratings_df, shard_entities=2000)
    block_dfs = layout.blocks(ratings_df)
    shard_size_dfs = [
        df.groupBy("shard").agg(F.sum(F.size("rating_by_owner"))) for df in block_dfs
    ]
    shard_sizes = [size for df in shard_size_dfs for _, size in df.collect()]
    assert sum(shard_sizes) == 30_000 and max(shard_sizes) < 2500

    block_dfs[0].persist().count()
    messages_df = table(shards.MESSAGE_SCHEMA, (0, 0, False, [1], bytes(4)))
    step_df = als._run_half_step(
        block_dfs[0], layout.n_user_shards, shards.HalfStep(1, 1, np.zeros), messages_df
    )
    assert "Exchange" not in physical_plan(step_df).partition("InMemoryTableScan")[0]
    block_dfs[0].unpersist()


def test_nonnegative_solver_raises_on_non_convergence(monkeypatch):
    equations = np.float32([[[1, 0.999, 1.5], [0.999, 1, 1.4995]]])
    ridge = np.float32([1e-6])
    np.testing.assert_allclose(
        blocks.solve_nonnegative(equations, ridge, 1e-5), [[1, 0.5]], atol=0.01
    )
    monkeypatch.setattr(blocks, "MAX_CHECKS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        blocks.solve_nonnegative(equations, ridge, 1e-5)


def test_large_shard_with_hot_movie_is_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(als, "MIN_SHARD_RATINGS", als.MAX_SHARD_RATINGS)
    n_users = 2 * blocks.BLOCK_RATINGS
    ratings_df = spark.range(n_users).selectExpr(
        "id AS user_id",
        "explode(array(0L, 1 + id % 50)) AS movie_id",
        "1 + id % 4 AS rating",
    )
    model = als_fit(ratings_df, AlsSettings(rank=2, iterations=3, reg=0.01))
    assert (
        model.users.select("user_id").distinct().count()
        == model.users.count()
        == n_users
    )
    assert regression_metrics(predict_ratings(model, ratings_df)).first().rmse < 0.05


def test_user_factors_are_optimal_given_movie_factors(spark, small):
    factors_df = recommender.fit_rating_factors(spark, small)
    users, movies = (
        collect_factors(factors_df.where(col("side") == side).drop("side"))
        for side in ("user", "movie")
    )
    assert all(
        vector.shape == (16,) and vector.min() >= 0
        for vector in [*users.values(), *movies.values()]
    )
    squared_errors = []
    for user_id, user_ratings in (
        load_table(spark, small, "ratings").toPandas().groupby("user_id")
    ):
        design_matrix = np.array(
            [movies[movie_id] for movie_id in user_ratings.movie_id]
        )
        errors = design_matrix @ users[user_id] - user_ratings.rating.to_numpy(float)
        gradient = errors @ design_matrix / len(user_ratings) + 0.1 * users[user_id]
        assert (
            np.abs(
                np.where(users[user_id] > 0, gradient, np.minimum(gradient, 0))
            ).max()
            < 1e-3
        )
        squared_errors.extend(errors**2)
    assert np.sqrt(np.mean(squared_errors)) < 0.5


def test_held_out_predictions_beat_mean_baseline(spark, medium):
    assert (
        regression_metrics(recommender.predict_heldout_ratings(spark, medium))
        .first()
        .r2
        > 0.35
    )


def test_empty_ratings_produce_no_factors_or_recommendations(spark, empty):
    assert recommender.fit_rating_factors(spark, empty).isEmpty()
    assert recommender.train_and_recommend(spark, empty).isEmpty()


def with_factor_tables(sql, model_dir):
    """Wrap `sql` with CTEs that read the factor tables from `model_dir`."""
    ctes = ", ".join(
        f"{name} AS (FROM '{model_dir}/{name}/*.parquet')"
        for name in ("user_factors", "movie_factors")
    )
    return f"WITH {ctes} FROM ({sql})"


def test_recommendations_match_reference_sql_on_saved_factors(spark, awkward, tmp_path):
    tables = load_table(spark, awkward, "ratings"), load_table(spark, awkward, "movies")
    recommendations_df = fit_and_recommend(*tables, str(tmp_path), FAST_SETTINGS)
    expected = (
        duck(awkward)
        .sql(with_factor_tables(recommender_sql.RECOMMEND_UNSEEN_MOVIES, tmp_path))
        .fetchall()
    )
    assert expected and rows(recommendations_df) == [
        pytest.approx(row) for row in sorted(expected)
    ]
    assert load_factors(spark, str(tmp_path)).rank == FAST_SETTINGS.rank
