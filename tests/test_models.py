"""Tests for evaluation metrics and for classifiers, using held-out users and an exact reference solution."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from journeykit.models import evaluation
from journeykit.operators.features import FEATURES
from journeykit.operators.shapes import create_literal_df
from journeykit.plans.layout import SESSIONS
from journeykit.plans.training import read_report
from journeykit.queries import modelling, upkeep
from journeykit.queries.common_sql import (
    ANCHOR,
    CUTOFF,
    LABEL_END,
    LOG_EVENTS,
    feature_ctes,
    session_ctes,
)
from journeykit.queries.features_sql import STRICT_TIME_TRAINING_SET
from journeykit.queries.modelling_sql import (
    STANDARDIZE_FEATURES,
    STRATIFIED_SPLIT,
    TIME_SPLIT,
)
from journeykit.queries.reports_sql import WINDOW_ANCHOR
from journeykit.runtime import run_together
from journeykit.sources.scratch import checkpoint
from tests.compare import assert_rows, run_sql


def rank_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def reference_logistic_probabilities(
    train_pdf: pd.DataFrame, test_pdf: pd.DataFrame
) -> np.ndarray:
    """Predict with a class-balanced, L2-regularised logistic regression fitted on z-scores by Newton's method."""
    x = train_pdf[list(FEATURES)].to_numpy(float)
    y = train_pdf.bought.to_numpy()
    mean = x.mean(axis=0)
    std = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1.0)

    def build_design_matrix(users: pd.DataFrame) -> np.ndarray:
        return np.c_[
            (users[list(FEATURES)].to_numpy(float) - mean) / std, np.ones(len(users))
        ]

    z = build_design_matrix(train_pdf)
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([1.0] * len(FEATURES) + [0.0])
    beta = np.zeros(len(FEATURES) + 1)
    for _ in range(50):
        p = (1 + np.tanh(z @ beta / 2)) / 2
        hessian = z.T * (weights * p * (1 - p)) @ z + penalty
        beta -= np.linalg.solve(hessian, z.T @ (weights * (p - y)) + penalty @ beta)
    return (1 + np.tanh(build_design_matrix(test_pdf) @ beta / 2)) / 2


@pytest.fixture(scope="module")
def planted(spark):
    """Generate users whose label depends only on ``n_cart``, with a positive rate of about 10%."""
    feature_exprs = [
        f"double(pmod(xxhash64(id, '{name}'), 100)) AS {name}" for name in FEATURES
    ]
    users = spark.range(1200).selectExpr("id AS user_id", *feature_exprs)
    return checkpoint(users.withColumn("bought", (F.col("n_cart") >= 90).cast("int")))


@pytest.fixture(scope="module")
def default_fits(spark, medium_shop, large_shop):
    """Run the model queries with default settings, concurrently because boosting leaves most cores idle."""

    def run_query(query, data_dir: str) -> pd.DataFrame:
        return query(spark, data_dir).toPandas()

    medium_queries = [
        modelling.forest_model,
        modelling.boosted_model,
        modelling.feature_importance,
    ]
    large_queries = [modelling.train_time_split_models, upkeep.run_all_steps]
    data_dirs = dict.fromkeys(medium_queries, medium_shop) | dict.fromkeys(
        large_queries, large_shop
    )
    return run_together(
        spark,
        {
            query: partial(run_query, query, data_dir)
            for query, data_dir in data_dirs.items()
        },
    )


def test_metrics_match_worked_example(spark):
    scores = zip(
        range(8),
        [1, 0, 1, 1, 0, 1, 0, 0],
        [0.9, 0.9, 0.8, 0.6, 0.5, 0.4, 0.3, 0.1],
        ["run"] * 8,
    )
    scored_df = create_literal_df(
        spark,
        "user_id BIGINT, y_true INT, prob_m DOUBLE, split_name STRING",
        list(scores),
    )
    predictions = evaluation.unpivot_scores(scored_df)
    expected = {
        "roc_auc": 0.71875,
        "pr_auc": 0.66875,
        "precision": 0.6,
        "recall": 0.75,
        "f1": 2 / 3,
        "mcc": 4 / 240**0.5,
        "youden_threshold": 0.6,
        "f1_youden": 0.75,
        "precision_top10": 1.0,
    }
    assert_rows(
        evaluation.model_comparison(predictions).select(*expected), [expected.values()]
    )
    confusion_df = evaluation.confusion_matrix(
        evaluation.curve_points(predictions), threshold=0.5
    )
    assert_rows(
        confusion_df.select("y_true", "y_pred", "n_cases"),
        [(0, 0, 2), (0, 1, 2), (1, 0, 1), (1, 1, 3)],
    )


def test_metrics_do_not_overflow_on_large_counts(spark):
    n = 10**10
    schema = "score DOUBLE, n_positive BIGINT, n_negative BIGINT, tp BIGINT, fp BIGINT"
    points = create_literal_df(
        spark, schema, [(0.9, 3 * n, n, 3 * n, n), (0.1, n, 3 * n, 4 * n, 4 * n)]
    )
    constants = {
        "split_name": "run",
        "model": "m",
        "total_tp": 4 * n,
        "total_fp": 4 * n,
    }
    metrics = evaluation.curve_metrics(
        points.withColumns({name: F.lit(value) for name, value in constants.items()})
    )
    assert_rows(metrics.select("roc_auc", "mcc", "youden_j"), [(0.75, 0.5, 0.5)])


@pytest.mark.parametrize("shop_name", ["medium_shop", "odd_shop"])
def test_logistic_model_converges_to_reference_solution(spark, request, shop_name):
    data_dir = request.getfixturevalue(shop_name)
    users = run_sql(data_dir, STANDARDIZE_FEATURES).to_pandas().sort_values("user_id")
    test_pdf = users[users.is_test]
    actual = modelling.logistic_model(spark, data_dir).toPandas().sort_values("user_id")
    assert (
        actual[["user_id", "y_true"]].to_numpy().tolist()
        == test_pdf[["user_id", "bought"]].to_numpy().tolist()
    )
    assert actual.probability.to_numpy() == pytest.approx(
        reference_logistic_probabilities(users[~users.is_test], test_pdf), abs=0.01
    )


@pytest.mark.parametrize("query", [modelling.forest_model, modelling.boosted_model])
def test_tree_models_meet_minimum_holdout_auc(default_fits, medium_shop, query):
    users = run_sql(medium_shop, STRATIFIED_SPLIT).to_pandas()
    predictions = default_fits[query]
    assert sorted(predictions.user_id) == sorted(users.user_id[users.is_test])
    assert predictions.probability.between(0, 1).all()
    assert rank_auc(predictions.y_true, predictions.probability) > 0.7


def test_time_split_models_beat_chance_without_leakage(default_fits):
    metrics = default_fits[modelling.train_time_split_models]
    assert (
        len(metrics) == 3
        and metrics.n_test.ge(1000).all()
        and metrics.roc_auc.between(0.6, 0.85).all()
    )


def test_full_pipeline_meets_minimum_holdout_auc(default_fits):
    predictions = default_fits[upkeep.run_all_steps]
    assert (
        min(
            rank_auc(predictions.y_true, predictions[column])
            for column in ("prob_logistic", "prob_forest")
        )
        >= 0.65
    )


@pytest.mark.parametrize(
    "query", [modelling.logistic_model, modelling.score_current_users]
)
def test_empty_log_returns_no_scores(spark, empty_shop, query):
    scores = query(spark, empty_shop)
    assert ("probability", "double") in scores.dtypes and scores.isEmpty()


def test_backtest_matches_reference_model_for_each_cutoff_day(
    spark, medium_shop, empty_shop
):
    def build_snapshot(day: int) -> pd.DataFrame:
        statement = STRICT_TIME_TRAINING_SET
        for boundary_sql, days in ((CUTOFF, day), (LABEL_END, day + 3)):
            statement = statement.replace(
                boundary_sql, f"(SELECT anchor_s + {days * 86400} FROM anchor)"
            )
        return run_sql(medium_shop, statement).to_pandas()

    report = (
        modelling.backtest_purchase_model(spark, medium_shop)
        .orderBy("cutoff_day")
        .collect()
    )
    for day, row in zip(range(4, 8), report, strict=True):
        train_pdf = build_snapshot(day - 3)
        test_pdf = build_snapshot(day)
        assert row[:4] == pytest.approx(
            (day, len(train_pdf), len(test_pdf), test_pdf.bought.mean())
        )
        expected_auc = rank_auc(
            test_pdf.bought,
            pd.Series(reference_logistic_probabilities(train_pdf, test_pdf)),
        )
        assert row.roc_auc == pytest.approx(expected_auc, abs=0.01)
    assert_rows(
        modelling.backtest_purchase_model(spark, empty_shop),
        [(day, 0, 0, *[None] * 4) for day in range(4, 8)],
    )


def test_scores_current_users_with_saved_model(spark, medium_shop):
    recent_features_sql = f"""
        WITH {LOG_EVENTS}, {ANCHOR},
        recent AS (FROM ev WHERE epoch_s > {LABEL_END} - 7 * 86400 AND epoch_s <= {LABEL_END}),
        {session_ctes("recent")}, {feature_ctes("recent")}
        SELECT * FROM (SELECT coalesce(COLUMNS(*), 0) FROM features)
        JOIN (SELECT user_id, count(*) AS n FROM recent GROUP BY 1) USING (user_id) ORDER BY user_id"""
    users = run_sql(medium_shop, recent_features_sql).to_pandas()
    expected = reference_logistic_probabilities(
        run_sql(medium_shop, STRICT_TIME_TRAINING_SET).to_pandas(), users
    )
    actual = (
        modelling.score_current_users(spark, medium_shop)
        .toPandas()
        .sort_values("user_id")
    )
    assert list(zip(actual.user_id, actual.n_recent_events)) == list(
        zip(users.user_id, users.n)
    )
    assert actual.probability.to_numpy() == pytest.approx(expected, abs=0.01)
    top_decile = actual.sort_values(
        ["probability", "user_id"], ascending=[False, True]
    ).head(-(-len(actual) // 10))
    assert set(actual.user_id[actual.in_top_decile]) == set(top_decile.user_id)
