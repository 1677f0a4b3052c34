"""The matrix factorization model, with one factor vector per user and movie, and its rating predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from modelmill.functions.numeric import dot_product
from modelmill.sources.parquet import write_tables
from modelmill.sources.tables import SCHEMAS

FACTOR_TABLES = ("user_factors", "movie_factors")


@dataclass(frozen=True)
class FactorModel:
    """Factor vectors of length ``rank`` per ``user_id`` and ``movie_id``. A pair's score is their dot product."""

    users: DataFrame
    movies: DataFrame
    rank: int

    @classmethod
    def of(cls, users: DataFrame, movies: DataFrame) -> FactorModel:
        """Create a model from two stored factor tables, inferring the rank from the vector length."""
        first_row = movies.select(size("features")).first()
        return cls(users, movies, first_row[0] if first_row else 0)


def export_factors(model: FactorModel, output_dir: str) -> FactorModel:
    """Write ``user_factors`` and ``movie_factors`` under ``output_dir`` and return a model backed by those files."""
    users, movies = write_tables(
        dict(zip(FACTOR_TABLES, (model.users, model.movies))), output_dir
    ).values()
    return FactorModel(users, movies, model.rank)


def load_factors(spark: SparkSession, model_dir: str) -> FactorModel:
    """Load a model written by :func:`export_factors`."""
    return FactorModel.of(
        *(
            spark.read.schema(SCHEMAS[name]).parquet(f"{model_dir}/{name}")
            for name in FACTOR_TABLES
        )
    )


def predict_ratings(
    model: FactorModel, pairs: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Add the unclipped ``prediction``. Pairs without factors are dropped, or get null if ``keep_unknown`` is set."""
    how = "left" if keep_unknown else "inner"
    return (
        pairs.join(model.users.withColumnRenamed("features", "_user"), "user_id", how)
        .join(model.movies.withColumnRenamed("features", "_movie"), "movie_id", how)
        .select(
            *pairs.columns,
            dot_product("_user", "_movie", model.rank).alias("prediction"),
        )
    )


def regression_metrics(
    predictions: DataFrame, label_col: str = "rating", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, plus RMSE, MAE and R-squared over the ``n_predictions`` rows that have a prediction.

    R-squared is null if those rows all have the same label.
    """
    errors = predictions.select(
        *by,
        expr(f"prediction - double(`{label_col}`) AS error"),
        expr(f"if(prediction IS NULL, NULL, double(`{label_col}`)) AS truth"),
    )
    return errors.groupBy(*by).agg(
        expr("count(*) AS n_rows"),
        expr("count(error) AS n_predictions"),
        expr("sqrt(avg(error * error)) AS rmse"),
        expr("avg(abs(error)) AS mae"),
        expr(
            "if(min(truth) < max(truth), 1 - try_divide(avg(error * error), var_pop(truth)), NULL) AS r2"
        ),
    )
