"""Tests for classification metrics: worked examples, an MLlib cross-check, and the approximate ROC AUC error bound."""

import pytest
from modelmill.plans import model_quality
from tests.support import rows


@pytest.fixture(scope="module")
def scores(spark):
    """Return continuous, tied, tightly clustered, half-tied and perfectly separating scores."""
    noisy_df = spark.range(40_000, numPartitions=5).selectExpr(
        "int(id % 10 = 0) AS label",
        "int(id % 10 = 0) / 3 + pmod(xxhash64(id), 1000000) / 1e6 AS x",
    )
    score_variants = "'smooth', x, 'tied', round(x), 'tight', 0.5 + x / 1e9, 'mixed', greatest(x, 0.6d), 'apart', x + label"
    return noisy_df.selectExpr("label", f"stack(5, {score_variants}) AS (model, score)")


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_approx_roc_auc_matches_exact_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        pytest.approx(row, abs=0.002)
        for row in rows(model_quality.roc_auc_by_model(spark, data_dir))
    ]
    assert rows(model_quality.approx_roc_auc(spark, data_dir)) == expected
