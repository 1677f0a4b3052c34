"""Training, publishing and serving the matrix factorization recommender."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession

from modelmill.execution import materialize, run_concurrently
from modelmill.operators.recommender.als import DEFAULT_ALS, AlsSettings, als_fit
from modelmill.operators.recommender.factors import (
    FACTOR_TABLES,
    FactorModel,
    load_factors,
    predict_ratings,
    regression_metrics,
)
from modelmill.operators.recommender.ranking import (
    REPORT_KS,
    explode_ranked_lists,
    ranking_report,
)
from modelmill.operators.recommender.recommend import (
    DEFAULT_K,
    factor_hit_lists,
    recommend_top_k,
    recommend_unseen,
)
from modelmill.operators.splits import temporal_split
from modelmill.sources.parquet import parquet_overwrite
from modelmill.sources.tables import create_local_df
from modelmill.sources.tracking import FINISHED, PRODUCTION, ModelRegistry, RunLog

EXPERIMENT = "recommender"
ERROR_METRICS = ("rmse", "mae", "r2")
LIST_METRICS = ("precision_at_k", "recall_at_k", "map_at_k", "hit_rate", "coverage")
REPORT_SCHEMA = (
    "k int, n_train bigint, n_test bigint, n_predictions bigint, "
    + ", ".join(f"{name} double" for name in ERROR_METRICS + LIST_METRICS)
)


def train_and_publish(
    ratings: DataFrame,
    movies: DataFrame,
    folder: str,
    settings: AlsSettings = DEFAULT_ALS,
    ks: Sequence[int] = REPORT_KS,
    train_frac: float = 0.8,
) -> DataFrame:
    """Train and evaluate an ALS model on a per-user temporal split, then publish it to Production.

    Adds one entry each to ``models``, ``runs`` and ``registry`` under ``folder``. Earlier versions are retained, so
    the model being served is never modified. Returns one row of metrics per cutoff in ``ks``.
    """
    spark = ratings.sparkSession
    model_path = f"{folder}/models/{uuid.uuid4().hex}"
    split = materialize(temporal_split(ratings, train_frac).drop("rated_at"))
    model = als_fit(split.filter("split = 'train'"), settings, model_path)
    overall, by_k = _evaluate_model(model, split, movies, ks)

    metrics = overall | {
        f"{name.removesuffix('_at_k')}_at_{k}": by_k[k][name]
        for k in ks
        for name in LIST_METRICS
    }
    params = asdict(settings) | {"train_frac": train_frac}
    run_id = RunLog(spark, f"{folder}/runs").start(
        EXPERIMENT, "als", params, metrics, FINISHED, model_path
    )
    ModelRegistry(spark, f"{folder}/registry").register(
        run_id, model_path, FACTOR_TABLES, PRODUCTION
    )
    report = [
        (k, *overall.values(), *(by_k[k][name] for name in LIST_METRICS)) for k in ks
    ]
    return create_local_df(spark, report, REPORT_SCHEMA)


def _evaluate_model(
    model: FactorModel, split: DataFrame, movies: DataFrame, ks: Sequence[int]
) -> tuple[dict[str, float | None], dict[int, Row]]:
    """Return the overall row counts and regression metrics, and the ranking metrics keyed by ``k``."""
    train = split.filter("split = 'train'")
    test = split.filter("split = 'test'")
    actions = {
        "n_train": train.count,
        "errors": lambda: regression_metrics(
            predict_ratings(model, test, keep_unknown=True)
        ).first(),
        "lists": lambda: ranking_report(
            factor_hit_lists(model, split, max(ks)), movies, ks
        ).collect(),
    }
    n_train, regression_row, ranking_rows = run_concurrently(
        split.sparkSession, actions
    ).values()
    counts = {
        "n_train": n_train,
        "n_test": regression_row.n_rows,
        "n_predictions": regression_row.n_predictions,
    }
    return counts | {f"test_{name}": regression_row[name] for name in ERROR_METRICS}, {
        row.k: row for row in ranking_rows
    }


def load_published_model(spark: SparkSession, folder: str) -> FactorModel:
    """Load the latest model published to Production by :func:`train_and_publish`."""
    version = ModelRegistry(spark, f"{folder}/registry").require(PRODUCTION)
    return load_factors(spark, version.model_path)


def serve_requests(requests: DataFrame, model: FactorModel, path: str) -> DataFrame:
    """Deduplicate requests and write their ranked recommendations. An empty result is one row with rank 0."""
    deduped = requests.select(
        [name for name in ("request_id", "user_id", "k") if name in requests.columns]
    ).distinct()
    return parquet_overwrite(
        explode_ranked_lists(recommend_top_k(deduped, model), keep_empty=True), path
    )


def store_recommendations(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    path: str,
    n: int = DEFAULT_K,
    users: DataFrame | None = None,
) -> DataFrame:
    """Write the top ``n`` unrated movies for ``users`` (all users by default), with the movie catalog's columns."""
    return parquet_overwrite(
        recommend_unseen(model, ratings, movies, n, users=users), path
    )


def fit_and_recommend(
    ratings: DataFrame,
    movies: DataFrame,
    folder: str,
    settings: AlsSettings = DEFAULT_ALS,
    n: int = DEFAULT_K,
) -> DataFrame:
    """Fit on each user's earlier ratings, then write the factors and the top ``n`` unrated movies per user."""
    train = materialize(
        temporal_split(ratings)
        .filter("split = 'train'")
        .select("user_id", "movie_id", "rating")
    )
    model = als_fit(train, settings, folder)
    return store_recommendations(model, ratings, movies, f"{folder}/recommendations", n)
