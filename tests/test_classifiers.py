"""Test each classifier against a brute-force reference or on held-out accuracy, before and after reloading."""

import math

import numpy as np
import pandas as pd
import pytest
from modelmill.operators.features import (
    augment_classes,
    standard_scale,
    filter_training_rows,
)
from modelmill.plans import spells
from modelmill.plans.spells import FEATURES
from modelmill.sources.tables import load_table
from tests.support import rows

NAN, INF = float("nan"), float("inf")
POINT_SCHEMA = "sample_id bigint, x double, y double, label int"


@pytest.fixture(scope="module")
def rings(spark):
    """Return concentric classes (1 inside, 0 outside) with features on very different scales."""
    rng = np.random.default_rng(0)
    label = np.arange(900, dtype=np.int32) % 2
    angle = rng.uniform(0, 2 * np.pi, 900)
    radius = 3 - 2 * label + rng.normal(0, 0.2, 900)
    points = {
        "x": 1000 * radius * np.cos(angle),
        "y": 5 + radius * np.sin(angle) / 1000,
    }
    return spark.createDataFrame(
        pd.DataFrame({"sample_id": np.arange(900), **points, "label": label})
    ).coalesce(2)


def fit_reference_logistic(train_pdf):
    """Fit L2-regularized logistic regression by Newton's method and return a function that predicts probabilities."""
    features = train_pdf[list(FEATURES)].to_numpy()

    def build_design_matrix(values):
        return np.column_stack(
            [
                (values - features.mean(axis=0)) / features.std(axis=0),
                np.ones(len(values)),
            ]
        )

    z, weights, ridge = (
        build_design_matrix(features),
        np.zeros(3),
        np.diag([1.0, 1.0, 0.0]),
    )
    for _ in range(30):
        p = 1 / (1 + np.exp(-z @ weights))
        weights -= np.linalg.solve(
            (z.T * p * (1 - p)) @ z + ridge,
            z.T @ (p - train_pdf.label) + ridge @ weights,
        )
    return lambda pdf: 1 / (
        1 + np.exp(-build_design_matrix(pdf[list(FEATURES)].to_numpy()) @ weights)
    )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_logistic_scores_match_reference_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    samples_df = load_table(spark, data_dir, "spell_samples")
    scored_pdf = (
        spells.logistic_classifier(spark, data_dir)
        .join(samples_df.drop("label"), "sample_id")
        .toPandas()
    )
    np.testing.assert_allclose(
        scored_pdf.score,
        fit_reference_logistic(filter_training_rows(samples_df, FEATURES).toPandas())(
            scored_pdf
        ),
        1e-3,
    )


def test_tree_scores_equal_leaf_positive_rates(spark, medium):
    scored_pdf = spells.tree_classifier(spark, medium).toPandas()
    positive_rates = (
        scored_pdf[scored_pdf.split == "train"].groupby("score").label.mean()
    )
    assert len(positive_rates) == scored_pdf.score.nunique() <= 16
    np.testing.assert_allclose(positive_rates, positive_rates.index)
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert (test_pdf.label == test_pdf.prediction).mean() >= 0.9


def test_empty_training_set_produces_no_predictions(spark, awkward, tmp_path):
    unlabelled_df = load_table(spark, awkward, "spell_samples").where("label IS NULL")
    unlabelled_df.write.parquet(str(tmp_path / "spell_samples.parquet"))
    assert spells.nearest_neighbor_classifier(spark, str(tmp_path)).isEmpty()


def test_decision_grid_matches_model_predictions(spark, medium):
    grid_pdf = spells.decision_grid(spark, medium).toPandas()
    train_pdf = filter_training_rows(
        load_table(spark, medium, "spell_samples"), FEATURES
    ).toPandas()
    assert (
        len(grid_pdf)
        == len(grid_pdf.drop_duplicates(["classifier", "ix", "iy"]))
        == 80_000
    )
    assert (grid_pdf.mana_cost == 5.5 * grid_pdf.ix / 199).all() and (
        grid_pdf.damage == 4.5 + 3 * grid_pdf.iy / 199
    ).all()

    logistic_pdf = grid_pdf[grid_pdf.classifier == "logistic"]
    expected_scores = fit_reference_logistic(train_pdf)(logistic_pdf)
    assert (logistic_pdf.prediction == (expected_scores > 0.5))[
        abs(expected_scores - 0.5) > 0.001
    ].all()
    snapped_pdf = train_pdf.assign(
        ix=(train_pdf.mana_cost / 5.5 * 199).round(),
        iy=((train_pdf.damage - 4.5) / 3 * 199).round(),
    )
    matched_pdf = snapped_pdf.merge(
        grid_pdf[grid_pdf.classifier == "forest"], on=["ix", "iy"]
    )
    assert (matched_pdf.prediction == matched_pdf.label).mean() >= 0.9


def test_scaling_uses_population_stddev_and_handles_zero_variance(table):
    samples_df = table(
        POINT_SCHEMA,
        (1, 0.0, 0.1, 0),
        (2, 1.0, 0.1, 1),
        (3, 2.0, 2.1, None),
        (4, 50.0, NAN, 1),
    )
    scaled_df = standard_scale(samples_df, samples_df, ["x", "y"])
    assert rows(scaled_df, "x_z", "y_z") == [(-1, 0), (1, 0), (3, 2), (99, None)]


def test_augmentation_repartitions_single_small_file(spark, tmp_path):
    spark.range(0, 5000, 1, 1).selectExpr(
        "id", "id % 2 AS label", "id / 7 AS x"
    ).write.parquet(str(tmp_path / "rows"))
    augmented_df = augment_classes(
        spark.read.parquet(str(tmp_path / "rows")), "id", {"x": (1.0, 1.0)}
    )
    assert augmented_df.rdd.getNumPartitions() >= min(
        4, spark.sparkContext.defaultParallelism
    )


def test_synthetic_points_are_independent_normal_draws(spark, small):
    centres_df = spells.spell_label_features(spark, small)
    synthetic_df = spells.synthesize_class_samples(spark, small)
    assert rows(
        augment_classes(
            centres_df.repartition(5), "spell_id", spells.SYNTHETIC_DEVIATIONS
        )
    ) == rows(synthetic_df)
    valid_centres_pdf = centres_df.toPandas().dropna()
    points_pdf = synthetic_df.toPandas().merge(
        valid_centres_pdf, "outer", ["spell_id", "label"], suffixes=["", "_centre"]
    )
    assert (
        points_pdf.groupby("spell_id").draw.apply(sorted).tolist()
        == [list(range(80))] * points_pdf.spell_id.nunique()
    )
    assert points_pdf.damage.is_unique
    for label, group in points_pdf.groupby("label"):
        cost_z = (group.mana_cost - group.mana_cost_centre) / (0.35, 0.25)[label]
        damage_z = (group.damage - group.damage_centre) / 0.4
        std_error = 1 / math.sqrt(len(group))
        assert abs(cost_z.corr(damage_z)) < 5 * std_error
        for z in (cost_z, damage_z):
            assert abs(z.mean()) < 5 * std_error and abs(z.std() - 1) < 5 * std_error
            assert abs((z.abs() <= 1).mean() - 0.683) < 3 * std_error
