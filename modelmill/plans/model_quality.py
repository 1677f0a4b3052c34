"""Evaluation metrics for deployed classifiers and tracked training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelmill.operators import classification_metrics, runs
from modelmill.sources.tables import load_table

BY_MODEL = ("model_name",)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion matrix, accuracy, and positive-class precision, recall and F1."""
    return classification_metrics.binary_metrics(
        load_table(spark, data_dir, "score_log"), BY_MODEL
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's per-class precision, recall, F1 and support, with macro and weighted averages."""
    return classification_metrics.classification_report(
        load_table(spark, data_dir, "score_log"), BY_MODEL
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's full ROC curve, with one point per distinct score."""
    return classification_metrics.roc_curve(
        load_table(spark, data_dir, "score_log"), BY_MODEL
    )


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact ROC AUC."""
    return classification_metrics.roc_auc(
        load_table(spark, data_dir, "score_log"), BY_MODEL
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each classifier's ROC AUC to within 0.002, without sorting or shuffling the score log."""
    return classification_metrics.approx_roc_auc(
        load_table(spark, data_dir, "score_log"), BY_MODEL
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's finished runs by descending test F1."""
    return runs.run_leaderboard(load_table(spark, data_dir, "model_runs"))


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each experiment's best finished run by test F1, or by a fallback metric if no run reports it."""
    return runs.select_best_runs(load_table(spark, data_dir, "model_runs"))
