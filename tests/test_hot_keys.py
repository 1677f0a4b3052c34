"""Test that a hot key holding a third of the rows is spread across partitions when broadcast joins are disabled."""

import pytest

from modelmill.jobs.generation import complete_prompts
from modelmill.operators.generation import echo_model
from modelmill.operators.recommender.factors import FactorModel, predict_ratings
from modelmill.operators.recommender.ranking import get_user_history
from modelmill.operators.recommender.recommend import recommend_top_k
from modelmill.streaming.redeliveries import deduplicate_within_batches
from tests.support import physical_plan, rows

N_ROWS = 30_000
# Adaptive query execution (AQE) thresholds, scaled down to the size of the test tables.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
}


@pytest.fixture(scope="module", params=["recommended", "plain"])
def session(spark, request):
    skew_session = spark.newSession()
    skew_session.conf.set(
        "spark.sql.adaptive.forceOptimizeSkewedJoin", request.param == "recommended"
    )
    for name, value in SKEW_JOIN_CONF.items():
        skew_session.conf.set(name, value)
    return skew_session


@pytest.fixture(scope="module")
def skewed(session):
    return session.range(N_ROWS, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 0, id) AS key"
    )


@pytest.fixture(scope="module")
def model(session):
    factors = session.range(100).selectExpr("id", "array(float(id))")
    return FactorModel(
        factors.toDF("user_id", "features"),
        factors.toDF("movie_id", "features"),
        rank=1,
    )


def assert_skew_join(joined, n_rows=N_ROWS):
    assert len(joined.collect()) == n_rows
    assert "skew=true" in physical_plan(joined)


def test_recommend_top_k_uses_skew_join_for_hot_user(skewed, model):
    assert_skew_join(
        recommend_top_k(skewed.toDF("request_id", "user_id"), model, default_k=1)
    )


def test_get_user_history_uses_skew_join_for_hot_user(skewed, model):
    assert_skew_join(
        get_user_history(skewed.toDF("movie_id", "user_id"), model.users),
        n_rows=N_ROWS // 3 + 66,
    )


def test_predict_ratings_uses_skew_join_for_hot_user(skewed, model):
    assert_skew_join(
        predict_ratings(model, skewed.toDF("movie_id", "user_id"), keep_unknown=True)
    )


def test_complete_prompts_uses_skew_join_for_repeated_prompt(skewed, tmp_path):
    assert_skew_join(
        complete_prompts(
            skewed.selectExpr("id", "string(key) AS prompt"),
            echo_model(),
            str(tmp_path),
        )
    )


def test_redelivered_message_is_deduplicated_within_batches(skewed):
    key_counts = deduplicate_within_batches(skewed, "key").groupBy("key").count()
    assert key_counts.selectExpr("count(*)", "max(count)").first() == (
        2 * N_ROWS // 3 + 1,
        8,
    )
