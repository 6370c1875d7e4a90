"""Distinct item and category counts on a large log shuffle once by user; only skewed users are partitioned by item."""

import re

import pytest

from journeykit.models.splits import time_training_set
from journeykit.operators import features
from journeykit.operators.observation import ObservationWindow
from journeykit.operators.sessions import build_sessions
from journeykit.runtime import session_settings
from journeykit.sizing import ROWS_PER_TASK_SETTING
from tests.compare import assert_rows

SMALL_TASK_SETTINGS = {ROWS_PER_TASK_SETTING: 100}


def make_shop_log(spark, user_id_expr: str = "id % 40"):
    """Build events with null IDs, repeated items, items in multiple categories, and a user (7) with no items."""
    return spark.range(1200).selectExpr(
        f"{user_id_expr} AS user_id",
        "if(id % 11 = 0 OR id % 40 = 7, NULL, id % 13) AS item_id",
        "if(id % 9 = 0 OR id % 40 = 8, NULL, id % 7) AS category_id",
        "if(id % 17 = 0, 'buy', 'pv') AS behavior_type",
        "id * 60 AS epoch_s",
    )


def assert_same_rows_without_a_shuffle_by_item(spark, build_features) -> None:
    expected = build_features().collect()
    with session_settings(spark, SMALL_TASK_SETTINGS):
        users = build_features()
        assert not re.search(
            r"hashpartitioning\([^)]*item_id",
            users._jdf.queryExecution().executedPlan().toString(),
        )
        assert_rows(users, expected)


def test_user_table_avoids_shuffle_by_item(spark):
    log = make_shop_log(spark)
    assert_same_rows_without_a_shuffle_by_item(
        spark, lambda: features.labelled_features(log, build_sessions(log))
    )


def test_skewed_users_get_exact_counts_and_bypass_single_task_aggregation(
    spark, monkeypatch
):
    log = make_shop_log(
        spark, "CASE WHEN id < 300 THEN -1 WHEN id >= 600 THEN id % 40 END"
    )
    expected = features._diversity_features(log).collect()
    original_agg = features._looks_by_user
    seen_users = set()

    def agg_spy(interactions):
        seen_users.update(row.user_id for row in interactions.collect())
        return original_agg(interactions)

    monkeypatch.setattr(features, "_looks_by_user", agg_spy)
    with session_settings(spark, SMALL_TASK_SETTINGS):
        assert_rows(features._diversity_features(log), expected)
    assert seen_users == set(range(40)) and {
        row.user_id for row in expected
    } == seen_users | {-1, None}


def test_time_split_avoids_shuffle_by_item(spark):
    log = make_shop_log(spark)
    window = ObservationWindow(0, 50_000, 70_000)
    assert_same_rows_without_a_shuffle_by_item(
        spark, lambda: time_training_set(log, build_sessions(log), window)
    )


def test_features_without_precomputed_sessions_avoid_shuffle_by_item(spark):
    log = make_shop_log(spark)
    assert_same_rows_without_a_shuffle_by_item(
        spark, lambda: features.labelled_features(log)
    )
