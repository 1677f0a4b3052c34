"""Queries for classifying spells as lightning or fireball by mana cost and damage."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from modelmill.execution import run_concurrently
from modelmill.jobs import classifiers
from modelmill.operators import features, splits
from modelmill.operators.classifiers import base
from modelmill.operators.classifiers.kinds import TRAINERS
from modelmill.operators.classifiers.neighbours import knn_classifier
from modelmill.sources.storage import make_temp_path
from modelmill.sources.tables import load_table

FEATURES = ("mana_cost", "damage")
# The spell names of class 0 (fireball) and class 1 (lightning).
CLASS_NAMES = ("Огненный шар", "Молния")
# Per-feature standard deviations of the synthetic samples, for class 0 and class 1.
SYNTHETIC_DEVIATIONS = {"mana_cost": (0.35, 0.25), "damage": (0.4, 0.4)}
GRID_BOUNDS = {"mana_cost": (0.0, 5.5), "damage": (4.5, 7.5)}
GRID_CLASSIFIERS = ("logistic", "forest")


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "spell_samples")


def _fit_on_all_and_score(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    samples = features.filter_valid_rows(_load_samples(spark, data_dir), FEATURES)
    model = classifiers.fit_and_save(
        TRAINERS[kind], samples, FEATURES, make_temp_path(spark, kind)
    )
    return base.batch_predict(model, samples).drop(*FEATURES)


def _fit_on_split_and_score(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    samples = splits.stratified_split(
        features.filter_valid_rows(_load_samples(spark, data_dir), FEATURES),
        "sample_id",
    )
    train = samples.filter("split = 'train'")
    model = classifiers.fit_and_save(
        TRAINERS[kind], train, FEATURES, make_temp_path(spark, kind)
    )
    return base.batch_predict(model, samples).drop(*FEATURES)


def spell_label_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spell's two features and a label derived from its name."""
    spells = load_table(spark, data_dir, "spells")
    labelled = features.prepare_features_and_label(
        spells, FEATURES, "spell_name", positive=CLASS_NAMES[1]
    )
    return labelled.select("spell_id", *FEATURES, "label")


def synthesize_class_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 80 synthetic training samples per real spell by adding Gaussian noise."""
    return features.augment_classes(
        spell_label_features(spark, data_dir), "spell_id", SYNTHETIC_DEVIATIONS
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training samples in each class."""
    return features.class_counts(_load_samples(spark, data_dir))


def class_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 15-bin histogram for each class and feature."""
    return features.class_feature_histogram(_load_samples(spark, data_dir), FEATURES)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all samples' features to z-scores, fitting the scaler on labelled samples only."""
    samples = _load_samples(spark, data_dir)
    return features.standard_scale(samples, samples, FEATURES).drop(*FEATURES)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled samples, randomly holding out exactly a quarter of each class."""
    labelled = (
        _load_samples(spark, data_dir).filter("label IS NOT NULL").drop(*FEATURES)
    )
    return splits.stratified_split(labelled, "sample_id")


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the labelled samples and score all samples."""
    return _fit_on_all_and_score(spark, data_dir, "logistic")


def discriminant_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear discriminant analysis model on the labelled samples and score all samples."""
    return _fit_on_all_and_score(spark, data_dir, "lda")


def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree of depth 4 on a stratified training split and score all samples."""
    return _fit_on_split_and_score(spark, data_dir, "tree")


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest of 50 trees on a stratified training split and score all samples."""
    return _fit_on_split_and_score(spark, data_dir, "forest")


def kernel_svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an RBF-kernel SVM on a stratified training split and score all samples."""
    return _fit_on_split_and_score(spark, data_dir, "svm")


def nearest_neighbor_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled sample by majority vote of its five nearest labelled neighbours."""
    samples = features.filter_valid_rows(_load_samples(spark, data_dir), FEATURES)
    predictions = base.batch_predict(
        knn_classifier(samples, FEATURES), samples.filter("label IS NULL")
    )
    return predictions.filter("score IS NOT NULL").select(
        "sample_id", "score", "prediction"
    )


def decision_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression and random forest predictions on a 200 x 200 grid of mana cost and damage."""
    samples = _load_samples(spark, data_dir)
    models = run_concurrently(
        spark,
        {kind: partial(TRAINERS[kind], samples, FEATURES) for kind in GRID_CLASSIFIERS},
    )
    grids = [
        base.decision_grid(spark, model, GRID_BOUNDS).select(
            lit(kind).alias("classifier"), "*"
        )
        for kind, model in models.items()
    ]
    return reduce(DataFrame.unionByName, grids)


def compare_spell_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six classifiers on held-out samples and the real spells, logging a run for each."""
    samples = _load_samples(spark, data_dir)
    spells = spell_label_features(spark, data_dir)
    return classifiers.compare_classifiers(
        samples, spells, FEATURES, make_temp_path(spark, "classifiers")
    )


def compare_on_synthetic_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the six classifiers on synthetic samples and test on samples generated from held-out spells."""
    spells = spell_label_features(spark, data_dir)
    output_dir = make_temp_path(spark, "classifiers")
    return classifiers.compare_on_synthetic_points(
        spells, "spell_id", SYNTHETIC_DEVIATIONS, output_dir
    )


def promote_best_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classifiers on the samples, promote the best to Production, and reload it to classify every spell."""
    samples = _load_samples(spark, data_dir)
    spells = spell_label_features(spark, data_dir)
    output_dir = make_temp_path(spark, "classifiers")
    classifiers.compare_classifiers(samples, spells, FEATURES, output_dir)
    classifiers.promote_best(spark, output_dir)
    predictions = classifiers.predict_by_stage(spells, output_dir, CLASS_NAMES)
    return predictions.select(
        "spell_id", "label", "classifier", "score", "prediction", "class_name"
    )
