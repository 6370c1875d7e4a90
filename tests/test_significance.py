"""Check the ROC AUC significance test against a brute-force comparison of all positive-negative pairs."""

import numpy as np
import pytest

from journeykit.models.significance import model_difference_test, pair_model_scores
from journeykit.operators.shapes import create_literal_df
from tests.compare import assert_rows

SCORES_SCHEMA = "split_name STRING, y_true INT, prob_new DOUBLE, prob_old DOUBLE"


def run_model_comparison(spark, rows):
    return model_difference_test(
        pair_model_scores(create_literal_df(spark, SCORES_SCHEMA, rows))
    )


def brute_force_auc_comparison(labels, new_probs, old_probs):
    wins = [
        (1 + np.sign(np.subtract.outer(scores[labels], scores[~labels]))) / 2
        for scores in (new_probs, old_probs)
    ]
    diffs = [(wins[0] - wins[1]).mean(axis=axis) for axis in (0, 1)]
    se = np.sqrt(sum(diff.var(ddof=1) / len(diff) for diff in diffs))
    delta = wins[0].mean() - wins[1].mean()
    return (
        *wins[0].shape,
        *map(float, (wins[0].mean(), wins[1].mean(), delta, se)),
        bool(abs(delta) > 1.96 * se),
    )


@pytest.mark.parametrize(("edge", "significant"), [(0.0, False), (0.3, True)])
def test_standard_error_matches_brute_force_with_tied_scores(
    spark, tiny_tasks, edge, significant
):
    rng = np.random.default_rng(0)
    labels = rng.random(150) < 0.4
    new_probs = np.clip(rng.normal(0.4 + (0.1 + edge) * labels, 0.2), 0, 1)
    old_probs = np.where(
        rng.random(150) < 1 / 3,
        0.5,
        np.clip(rng.normal(0.4 + 0.15 * labels, 0.2), 0, 1).round(1),
    )
    expected = brute_force_auc_comparison(labels, new_probs, old_probs)
    assert expected[-1] is significant
    rows = [
        ("run", *sample) for sample in zip(labels.astype(int), new_probs, old_probs)
    ]
    assert_rows(run_model_comparison(spark, rows), [("run", "new", "old", *expected)])


def test_returns_nulls_for_too_few_samples_and_zero_difference_for_identical_models(
    spark,
):
    rows = [
        ("one class", 1, 0.2, 0.3),
        ("one class", 0, float("nan"), 0.3),
        ("unusable", None, 0.1, 0.1),
    ]
    rows += [
        ("one buyer", 1, 0.9, 0.0),
        ("one buyer", 0, 0.1, -0.0),
        ("one buyer", 0, 0.2, 0.5),
    ]
    rows += [("equal", label, score, score) for label in (0, 1) for score in (0.3, 0.6)]
    assert_rows(
        run_model_comparison(spark, rows).drop("model_a", "model_b"),
        [
            ("one class", 1, 0, None, None, None, None, None),
            ("one buyer", 1, 2, 1.0, 0.25, 0.75, None, None),
            ("equal", 2, 2, 0.5, 0.5, 0.0, 0.0, False),
        ],
    )
