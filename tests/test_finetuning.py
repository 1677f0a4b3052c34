"""Test that the count-based baseline is a probability distribution and that fine-tuning uses the correct gradient."""

import math
from collections import Counter

import numpy as np
import pytest
from modelmill.jobs.finetuning import (
    finetune_and_publish,
    load_published_language_model,
)
from modelmill.jobs.training_sets import TokenProfile, prepare_training_sets
from modelmill.operators.bilinear_model import BilinearModel, group_by_context
from modelmill.operators.language_model import (
    MODEL_SCHEMA,
    count_bigrams,
    cross_entropy,
)
from tests.support import rows

END, SIZE = 4, 5
TINY_MODEL = BilinearModel(
    np.random.default_rng(0).standard_normal((SIZE, 5), np.float32)
)


def test_bigrams_include_boundary_tokens_and_exclude_padding(table):
    tokens = table(
        "input_ids array<int>, attention_mask array<int>",
        ([1, 1, 1, END], [1, 1, 1, 0]),
        ([], []),
    )
    assert rows(count_bigrams(tokens, END)) == [
        (1, 1, 2),
        (1, END, 1),
        (END, 1, 1),
        (END, END, 1),
    ]


@pytest.mark.parametrize("weights", [[], [(0, 1, 2.5), (0, 2, 1.0), (1, 1, 4.0)]])
def test_next_token_probabilities_sum_to_one(table, weights):
    all_bigrams = table(
        MODEL_SCHEMA, *[(a, b, 1.0) for a in range(SIZE) for b in range(SIZE)]
    )
    totals = Counter()
    for row in cross_entropy(
        table(MODEL_SCHEMA, *weights), all_bigrams, SIZE, ["previous", "token"]
    ).collect():
        totals[row.previous] += math.exp(-row.loss)
    assert totals == pytest.approx(dict.fromkeys(range(SIZE), 1))


def test_baseline_loss_matches_hand_computed_value(table):
    model = table(MODEL_SCHEMA, (0, 1, 2.0), (0, 2, 1.0))
    # With add-one smoothing, P(1) = 3/8. Token 0 occurs 3 times with 2 distinct successors: P(1|0) = (2 + 2 * 3/8) / 5.
    expected = -(2 * math.log(0.55) + math.log(1 / 8)) / 3
    counts = table(MODEL_SCHEMA, (0, 1, 2.0), (3, 4, 1.0))
    assert cross_entropy(model, counts, SIZE).first() == pytest.approx((3, expected))


def test_loss_and_gradient_match_numerical_reference(table):
    bigrams = [(0, 1, 3.0), (0, 2, 1.0), (3, 3, 2.0), (END, 0, 1.0)]

    def reference_loss(weights):
        logits = weights[:, :2] @ weights[:, 2:4].T + weights[:, 4]
        return (
            -sum(
                n * (logits[a, b] - np.log(np.exp(logits[a]).sum()))
                for a, b, n in bigrams
            )
            / 7
        )

    weights = TINY_MODEL.weights.astype(float)
    deltas = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    numerical_grad = [
        (reference_loss(weights + delta) - reference_loss(weights - delta)) / 2e-6
        for delta in deltas
    ]
    loss, gradient = TINY_MODEL.loss_and_gradient(
        group_by_context(table(MODEL_SCHEMA, *bigrams))
    )
    assert loss == pytest.approx(reference_loss(weights), rel=1e-5)
    np.testing.assert_allclose(gradient.ravel(), numerical_grad, atol=1e-5)


def test_finetuning_uses_only_train_split(spark, table, tmp_path):
    published_weights = []
    for eval_ids in ([3, 3], [2]):
        tokens = table(
            "split string, input_ids array<int>",
            ("train", [0, 1, 0, 1]),
            ("eval", eval_ids),
        )
        finetune_and_publish(
            TINY_MODEL.table(spark), tokens, END, str(tmp_path), steps=2
        )
        published_weights.append(
            BilinearModel.of(
                load_published_language_model(spark, str(tmp_path))
            ).weights
        )
    np.testing.assert_allclose(*published_weights, atol=1e-6)
    assert not np.allclose(published_weights[0], TINY_MODEL.weights)
    with pytest.raises(ValueError, match="no training text"):
        finetune_and_publish(
            TINY_MODEL.table(spark), tokens.filter("split = 'eval'"), END, str(tmp_path)
        )
    with pytest.raises(ValueError, match="each token id"):
        BilinearModel.of(TINY_MODEL.table(spark).filter("token_id != 2"))
