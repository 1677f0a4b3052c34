"""Test recommendations and their metrics against brute-force results for both search strategies."""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelmill.arrays import lists_of_matrix
from modelmill.jobs.recommender import serve_requests
from modelmill.operators.recommender import ranking, recommend, search
from modelmill.operators.recommender.factors import (
    FactorModel,
    predict_ratings,
    regression_metrics,
)
from modelmill.plans import ratings, recommender, recommender_sql
from modelmill.sources.tables import load_table
from tests import awkward_tables
from tests.support import assert_matches_sql, physical_plan, rows


def load_factor_model(spark, data_dir):
    return FactorModel(
        load_table(spark, data_dir, "user_factors"),
        load_table(spark, data_dir, "movie_factors"),
        16,
    )


def make_random_model(spark, n_users, n_movies):
    vectors = np.random.default_rng(0).standard_normal(
        (n_users + n_movies, 8), np.float32
    )
    users = pa.table(
        {"user_id": np.arange(n_users), "features": lists_of_matrix(vectors[:n_users])}
    )
    movies = pa.table(
        {
            "movie_id": np.arange(n_movies),
            "features": lists_of_matrix(vectors[n_users:]),
        }
    )
    return FactorModel(spark.createDataFrame(users), spark.createDataFrame(movies), 8)


@settings(deadline=None, max_examples=60)
@given(
    seed=st.integers(0, 10**6),
    n_movies=st.integers(1, 400),
    scale=st.sampled_from([1e-30, 1, 1e30]),
)
def test_matrix_search_is_exact_for_ties_near_ties_and_extreme_scales(
    seed, n_movies, scale
):
    rng = np.random.default_rng(seed)
    base_vectors = rng.standard_normal((30, 5)) * rng.integers(0, 2, (30, 1))
    jitter = 1 + 2e-7 * rng.integers(0, 2, (n_movies, 5))
    movies = (scale * base_vectors[rng.integers(0, 30, n_movies)] * jitter).astype(
        np.float32
    )
    users = (scale * base_vectors[:12]).astype(np.float32)
    ids = rng.permutation(n_movies) - 7
    k_per_user = rng.integers(-1, rng.choice([5, 500]), len(users))
    matrix = search.MovieMatrix(
        pa.table({"movie_id": ids, "features": lists_of_matrix(movies)})
    )

    expected = []
    for row, (user, k) in enumerate(zip(users, k_per_user)):
        scores = np.cumsum(movies.astype(float) * user.astype(float), axis=1)[:, -1]
        expected += [
            (row, ids[i], scores[i]) for i in np.lexsort((ids, -scores))[: max(k, 0)]
        ]
    assert list(zip(*matrix.best(users, k_per_user))) == expected


@pytest.fixture(params=["awkward", "small"])
def oversized(request, monkeypatch):
    """Return a data directory and a size limit that splits its movie catalog into multiple blocks."""
    monkeypatch.setattr(
        search, "USERS_PER_BLOCK", {"awkward": 2, "small": 150}[request.param]
    )
    return (
        request.getfixturevalue(request.param),
        {"awkward": 32, "small": 20_000}[request.param],
    )


def test_blocked_search_top_k_matches_sql(spark, oversized):
    data_dir, limit = oversized
    requests = (
        load_table(spark, data_dir, "rec_requests").drop("requested_at").distinct()
    )
    recs = recommend.recommend_top_k(
        requests, load_factor_model(spark, data_dir), max_values=limit
    )
    result = ranking.explode_ranked_lists(recs, keep_empty=True).select(
        "request_id", "rank", "user_id", "movie_id", "score"
    )
    assert_matches_sql(result, recommender_sql.ANSWER_RECOMMENDATION_REQUESTS, data_dir)


def test_blocked_search_recommends_unseen_movies(spark, oversized):
    data_dir, limit = oversized
    history = load_table(spark, data_dir, "ratings")
    movies = load_table(spark, data_dir, "movies")
    unseen = recommend.recommend_unseen(
        load_factor_model(spark, data_dir), history, movies, max_values=limit
    )
    assert "CoGroups" in physical_plan(unseen)
    assert_matches_sql(unseen, recommender_sql.RECOMMEND_UNSEEN_MOVIES, data_dir)


def test_blocked_search_hits_match_sql(spark, oversized):
    data_dir, limit = oversized
    split = ratings.ratings_time_split(spark, data_dir)
    hit_lists = recommend.factor_hit_lists(
        load_factor_model(spark, data_dir), split, max_values=limit
    )
    assert_matches_sql(
        ranking.running_precision(hit_lists), recommender_sql.RANKED_HITS, data_dir
    )


@pytest.mark.parametrize("limit", [1, search.MAX_CATALOG_VALUES])
def test_candidate_pool_is_truncated_before_filtering_seen_movies(table, limit):
    model = FactorModel(
        table("user_id bigint, features array<float>", (1, [1.0])),
        table(
            "movie_id bigint, features array<float>",
            *[(i, [10.0 - i]) for i in range(6)],
        ),
        rank=1,
    )
    split = table(
        "user_id bigint, movie_id bigint, split string",
        (1, 0, "train"),
        (1, 2, "train"),
        (1, 3, "test"),
    )
    hit_lists = recommend.factor_hit_lists(model, split, k=2, pool=3, max_values=limit)
    assert rows(hit_lists, "movie_ids", "hit_ranks") == [([1], [])]


def test_requests_require_user_id_but_not_k(spark, table, tmp_path):
    model = make_random_model(spark, 3, 30)
    assert (
        serve_requests(
            table("request_id int, user_id int", (1, 2)), model, str(tmp_path)
        ).count()
        == 10
    )
    with pytest.raises(ValueError, match="user_id"):
        serve_requests(table("request_id int, k int", (1, 2)), model, str(tmp_path))


def test_ranking_metrics_match_hand_computed_values(spark, table):
    recs = {1: [1, 2, 3], 2: [1, 4, 5], 3: [1]}
    candidates = [
        (user, movie, -float(i))
        for user, movies in recs.items()
        for i, movie in enumerate([0, *movies])
    ]
    test_pairs = [(1, 1), (1, 3), (1, 8), (1, 9), (2, 7), (3, 1)]
    split = [
        (1, 0, "train"),
        (2, 0, "train"),
        *[(*pair, "test") for pair in test_pairs],
    ]
    hit_lists = ranking.hit_lists_from_candidates(
        table("user_id int, movie_id int, score double", *candidates),
        table("user_id int, movie_id int, split string", *split),
        k=3,
    )
    assert ranking.precision_recall_at_k(hit_lists, 3).first() == pytest.approx(
        (3, 1 / 3, 1 / 4)
    )
    assert ranking.hit_rate_at_k(hit_lists, 3).first() == (3, 1 / 2)
    assert ranking.map_at_k(hit_lists, 3).first() == pytest.approx((3, 5 / 6, 5 / 18))
    assert ranking.catalog_coverage(hit_lists, spark.range(10), 3).first() == (3, 1 / 2)


def test_regression_metrics_match_hand_computed_values(table):
    predictions = [
        ("a", 1.0, 1.0),
        ("a", 2.0, 2.0),
        ("a", 3.0, 5.0),
        ("a", 9.0, None),
        *[("b", 0.1, 1.1)] * 3,
    ]
    metrics = regression_metrics(
        table("model string, rating double, prediction double", *predictions),
        by=["model"],
    )
    assert rows(metrics) == [
        pytest.approx(("a", 4, 3, (4 / 3) ** 0.5, 2 / 3, -1)),
        pytest.approx(("b", 3, 3, 1, 1, None)),
    ]


def recall(approximate, exact):
    tenth_best = {user: score for user, rank, _, score in rows(exact) if rank == 10}
    is_hit = np.reshape(
        [score >= tenth_best[user] for user, _, _, score in rows(approximate)],
        (len(tenth_best), 10),
    )
    return is_hit.mean(), (is_hit.sum(axis=1) >= 5).mean()


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_approx_recommendations_meet_recall_thresholds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    recs = recommender.approx_top_recommendations(
        spark, data_dir
    ), recommender.top_recommendations(spark, data_dir)
    mean_recall, user_pass_rate = recall(*recs)
    assert mean_recall >= 0.97 and user_pass_rate >= 0.99


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_candidate_search_over_full_catalog_is_exact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    recs = recommend.recommend_candidates(
        load_factor_model(spark, data_dir), 10, reach=1
    )
    assert_matches_sql(recs, recommender_sql.TOP_RECOMMENDATIONS, data_dir)


def test_approx_recommendations_find_top_movies_for_outlier_user(spark, tmp_path):
    users = [(user, [1.0, 0.0]) for user in range(10_000)] + [(-1, [0.0, 1.0])]
    movies = [(movie, [1 + movie / 100, 0.0]) for movie in range(3000)] + [
        (-i, [0.0, i / 100]) for i in range(1, 11)
    ]
    data_dir = awkward_tables.write(
        {"user_factors": users, "movie_factors": movies}, tmp_path
    )
    recs = recommender.approx_top_recommendations(spark, data_dir)
    assert rows(recs.filter("user_id = -1"), "rank", "movie_id") == [
        (rank, rank - 11) for rank in range(1, 11)
    ]


def test_served_recommendations_include_already_rated_movies(spark, tmp_path):
    tables = {
        "movies": [(movie, "title", None) for movie in range(20)],
        "user_factors": [(1, [1.0])],
        "movie_factors": [(movie, [20.0 - movie]) for movie in range(20)],
        "ratings": [(1, movie, Decimal(4), movie) for movie in (0, 1, 2, 3, 4, 5, 19)],
        "rec_requests": [(1, 1, 15, datetime(2025, 1, 1))],
    }
    report = recommender.served_ranking_report(
        spark, awkward_tables.write(tables, tmp_path)
    )
    assert rows(report, "k", "hit_rate", "precision_at_k", "map_at_k") == [
        (5, 0, 0, None),
        (10, 1, 0.1, 1 / 6),
    ]


@pytest.mark.parametrize("rank", [8, 32])
def test_rating_error_metrics_support_any_factor_rank(spark, tmp_path, rank):
    users, movies = np.random.default_rng(0).random((2, 5, rank), np.float32)
    tables = {
        "user_factors": list(enumerate(users.tolist())),
        "movie_factors": list(enumerate(movies.tolist())),
        "ratings": [
            (user, movie, Decimal(3), movie) for user in range(5) for movie in range(5)
        ],
    }
    metrics = recommender.rating_error_metrics(
        spark, awkward_tables.write(tables, tmp_path)
    ).first()
    assert metrics.rmse == pytest.approx(np.sqrt(np.mean((users @ movies[4] - 3) ** 2)))


def test_factor_dimension_mismatch_raises(spark, table):
    model = make_random_model(spark, 1, 1)
    with pytest.raises(Exception, match="must have 4 values"):
        predict_ratings(
            FactorModel(model.users, model.movies, 4),
            table("user_id int, movie_id int", (0, 0)),
        ).collect()


@pytest.mark.parametrize("limit", [20_000, search.MAX_CATALOG_VALUES])
def test_user_subset_recommendations_match_full_run(spark, small, limit):
    history, movies, requests = (
        load_table(spark, small, name) for name in ("ratings", "movies", "rec_requests")
    )
    subset_recs = recommend.recommend_unseen(
        load_factor_model(spark, small),
        history,
        movies,
        max_values=limit,
        users=requests,
    )
    all_recs = recommender.recommend_unseen_movies(spark, small)
    assert (
        rows(subset_recs.drop("n_seen"))
        == rows(all_recs.join(requests, "user_id", "left_semi"))
        != []
    )


def test_each_block_emits_only_k_candidates_for_user_with_large_history(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "top_k_per_user", lambda candidates, _: candidates)
    history = spark.range(900).selectExpr("0L AS user_id", "id AS movie_id")
    requests = spark.sql("SELECT 0L AS user_id, 3 AS k")
    assert (
        search.blocked_search(
            make_random_model(spark, 1, 1000), requests, 2000, history
        ).count()
        == 4 * 3
    )
