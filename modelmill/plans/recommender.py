"""Training, evaluation and serving queries for the movie recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from modelmill.execution import materialize
from modelmill.jobs import recommender
from modelmill.operators.recommender import ranking, recommend
from modelmill.operators.recommender.als import als_fit
from modelmill.operators.recommender.factors import (
    FactorModel,
    predict_ratings,
    regression_metrics,
)
from modelmill.plans.ratings import ratings_time_split
from modelmill.sources.storage import make_temp_path
from modelmill.sources.tables import load_table

APPROXIMATE_REACH = 0.9


def _load_factor_model(spark: SparkSession, data_dir: str) -> FactorModel:
    return FactorModel.of(
        load_table(spark, data_dir, "user_factors"),
        load_table(spark, data_dir, "movie_factors"),
    )


def answer_recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k movies from the stored factors, using each request's ``k``, with one row per rank."""
    requests = load_table(spark, data_dir, "rec_requests")
    model = _load_factor_model(spark, data_dir)
    responses = recommender.serve_requests(
        requests, model, make_temp_path(spark, "answers")
    )
    return responses.select("request_id", "rank", "user_id", "movie_id", "score")


def recommend_unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 unrated movies, with title and genres, for each user with stored factors."""
    ratings = load_table(spark, data_dir, "ratings")
    movies = load_table(spark, data_dir, "movies")
    path = make_temp_path(spark, "recommendations")
    return recommender.store_recommendations(
        _load_factor_model(spark, data_dir), ratings, movies, path
    )


def recommend_unseen_for_requested_users(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the top 10 unrated movies and the rated movie count for each user who sent a request."""
    ratings, movies, requests = (
        load_table(spark, data_dir, name)
        for name in ("ratings", "movies", "rec_requests")
    )
    return recommend.recommend_unseen(
        _load_factor_model(spark, data_dir), ratings, movies, users=requests
    )


def top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's exact top 10 movies from the stored factors, including already rated movies."""
    return recommend.recommend_candidates(
        _load_factor_model(spark, data_dir), recommend.DEFAULT_K
    )


def approx_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top 10. Any movie above 10/9 of the tenth result's score is included."""
    return recommend.recommend_candidates(
        _load_factor_model(spark, data_dir),
        recommend.DEFAULT_K,
        reach=APPROXIMATE_REACH,
    )


def rating_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared for the stored factors on each user's latest ratings."""
    test = ratings_time_split(spark, data_dir).filter("split = 'test'")
    predictions = predict_ratings(
        _load_factor_model(spark, data_dir), test, keep_unknown=True
    )
    return regression_metrics(predictions).withColumnRenamed("n_rows", "n_test")


def ranked_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test user's top 10 from the stored factors, with hit flags and the precision at each hit."""
    hit_lists = recommend.factor_hit_lists(
        _load_factor_model(spark, data_dir), ratings_time_split(spark, data_dir)
    )
    return ranking.running_precision(hit_lists)


def ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, hit rate, MAP and coverage for the stored factors at k=5 and k=10."""
    hit_lists = recommend.factor_hit_lists(
        _load_factor_model(spark, data_dir), ratings_time_split(spark, data_dir)
    )
    return ranking.ranking_report(hit_lists, load_table(spark, data_dir, "movies"))


def popularity_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for a baseline that recommends the most rated movies to every user."""
    hit_lists = ranking.popularity_hit_lists(ratings_time_split(spark, data_dir))
    return ranking.ranking_report(hit_lists, load_table(spark, data_dir, "movies"))


def served_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for the served recommendations, which include already rated movies."""
    requests = load_table(spark, data_dir, "rec_requests").fillna(
        recommend.DEFAULT_K, "k"
    )
    user_max_k = requests.groupBy("user_id").agg(
        least(F.max("k"), lit(max(ranking.REPORT_KS))).alias("k")
    )
    served = ranking.explode_ranked_lists(
        recommend.recommend_top_k(user_max_k, _load_factor_model(spark, data_dir))
    )
    test = materialize(
        ratings_time_split(spark, data_dir)
        .filter("split = 'test'")
        .select(ranking.USER_MOVIE_KEYS)
    )
    hit_lists = ranking.hit_lists_from_ranks(served, test)
    return ranking.ranking_report(hit_lists, load_table(spark, data_dir, "movies"))


def fit_rating_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit non-negative factors for each user and rated movie on all ratings, and read them back from storage."""
    model = als_fit(load_table(spark, data_dir, "ratings"))
    user_factors = model.users.selectExpr(
        "'user' AS side", "user_id AS entity_id", "features"
    )
    return user_factors.union(
        model.movies.selectExpr("'movie'", "movie_id", "features")
    )


def predict_heldout_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on all users' earlier ratings and predict their held-out later ratings."""
    split = materialize(ratings_time_split(spark, data_dir).drop("rated_at"))
    test = split.filter("split = 'test'").select("user_id", "movie_id", "rating")
    return predict_ratings(als_fit(split.filter("split = 'train'")), test)


def train_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new model and return each user's top 10 unrated movies, with titles."""
    ratings = load_table(spark, data_dir, "ratings")
    titles = load_table(spark, data_dir, "movies").drop("genres")
    return recommender.fit_and_recommend(
        ratings, titles, make_temp_path(spark, "recommender")
    )


def recommender_train_evaluate_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and publish a recommender. Return its error metrics and ranking metrics at k=5 and k=10."""
    ratings = load_table(spark, data_dir, "ratings")
    movies = load_table(spark, data_dir, "movies")
    return recommender.train_and_publish(
        ratings, movies, make_temp_path(spark, "recommender")
    )
