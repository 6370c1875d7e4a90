"""Tests for user features and purchase labels."""

import pytest

from journeykit.errors import DataError
from journeykit.models.splits import strict_time_training_set, time_training_set
from journeykit.operators import features
from journeykit.operators.features import FEATURES
from journeykit.operators.observation import ObservationWindow
from journeykit.operators.sessions import build_sessions
from journeykit.operators.shapes import create_literal_df
from journeykit.operators.timeline import Timeline
from journeykit.queries.common import log_events
from tests.compare import assert_rows
from tests.shop import DAY, START, make_events_df, utc

HOUR = 3600


def test_computes_all_user_features_from_supplied_sessions(spark):
    events = make_events_df(
        spark,
        (1, 17 * HOUR, "pv", 100, 10),
        (1, 18 * HOUR, "pv", 101, 10),
        (1, 23 * HOUR, "cart", 101, 20),
        (1, 24 * HOUR, "fav", None, None),
        (1, 25 * HOUR, "buy", 102, 10),
    )
    schema = "user_id BIGINT, session_start TIMESTAMP_NTZ, raw_length BIGINT, duration_minutes DOUBLE"
    sessions = create_literal_df(
        spark, schema, [(1, utc(START), 2, 60.0), (1, utc(START), 3, 120.0)]
    )
    assert features.user_features(events, sessions).first().asDict() == {
        "user_id": 1,
        "total_events": 4,
        "n_pv": 2,
        "n_cart": 1,
        "n_fav": 1,
        "n_categories": 2,
        "n_items": 3,
        "n_active_days": 2,
        "evening_ratio": 0.4,
        "mean_inter_event_gap_min": 120.0,
        "n_sessions": 2,
        "avg_session_len": 2.5,
        "median_session_len": 2.5,
        "avg_session_duration_min": 90.0,
        "max_session_duration_min": 120.0,
        "cart_rate": 0.5,
        "fav_rate": 0.5,
        "interaction_rate": 0.5,
        "sessions_per_active_day": 1.0,
        "avg_events_per_active_day": 2.0,
        "activity_span_days": 1,
        "items_per_session": 1.5,
        "top1_category_share": 0.75,
        "has_cart_and_fav": 1,
    }


def test_top_category_share_excludes_null_categories(spark):
    events = make_events_df(
        spark,
        *((1, 0, "pv", 7, category) for category in (1, 1, 1, 2, None)),
        (2, 0, "pv", 7, None)
    )
    assert_rows(features.top_category_share(events), [(1, 2, 0.75), (2, 0, None)])


def test_undefined_features_are_null_and_zero_filled_in_feature_matrix(spark):
    events = make_events_df(spark, (1, 0, "buy", None, None))
    users = features.labelled_features(events, build_sessions(events))
    null_columns = [
        "mean_inter_event_gap_min",
        "interaction_rate",
        "top1_category_share",
    ]
    assert_rows(users.select(null_columns), [(None, None, None)])
    matrix = features.feature_matrix(users.select(sorted(users.columns)))
    assert matrix.columns == ["user_id", *FEATURES, "bought"]
    assert_rows(matrix.select(null_columns), [(0.0, 0.0, 0.0)])


@pytest.mark.parametrize("gap_minutes", [50, 3000])
def test_features_match_for_inline_and_precomputed_sessions(
    spark, odd_shop, gap_minutes
):
    events = log_events(spark, odd_shop)
    timeline = Timeline(gap_minutes)
    cutoff = START + 5 * DAY + 1000
    expected_df = features.features_as_of(
        events, build_sessions(events, timeline), cutoff
    )
    assert_rows(
        features.features_as_of(events, timeline, cutoff), expected_df.collect()
    )


def test_only_strict_time_split_prevents_temporal_leakage(spark):
    events = make_events_df(
        spark,
        (1, DAY - 60, "pv"),
        (1, DAY, "buy"),
        (1, DAY + 60, "pv"),
        (2, DAY + 1, "buy"),
    )
    window = ObservationWindow(START, START + DAY, START + 2 * DAY)
    columns = ["user_id", "n_pv", "avg_session_len", "bought"]
    assert_rows(
        time_training_set(events, build_sessions(events), window).select(columns),
        [(1, 1, 3.0, 1)],
    )
    assert_rows(
        strict_time_training_set(events, window).select(columns), [(1, 1, 2.0, 0)]
    )


def test_leak_free_features_ignore_purchases(spark):
    browsing_events = [(0, "pv", 1, 1), (3000, "cart", 2, 2)]
    events = make_events_df(
        spark,
        *((user, *event) for user in (1, 2) for event in browsing_events),
        (2, 1500, "buy", 3, 3)
    )
    non_buyer, buyer = features.leak_free_features(events).orderBy("user_id").collect()
    assert [non_buyer[name] for name in FEATURES] == [buyer[name] for name in FEATURES]
    assert (non_buyer.bought, buyer.bought) == (0, 1)


@pytest.mark.parametrize(
    ("start", "end", "buyers"),
    [
        (None, None, {1, 2}),
        ("2025-03-04", None, {2}),
        (None, utc(START), {1}),
        (START + 1, START + DAY - 1, set()),
    ],
)
def test_label_bounds_are_optional_and_inclusive(spark, start, end, buyers):
    log = make_events_df(
        spark, (1, 0, "buy"), (1, 0, "buy"), (2, DAY, "buy"), (3, 5, "pv")
    )
    users = create_literal_df(spark, "user_id BIGINT", [(1,), (2,), (3,), (4,)])
    labels = features.purchase_labels(users, log, start, end)
    assert_rows(labels, [(user, int(user in buyers)) for user in (1, 2, 3, 4)])


@pytest.mark.parametrize("name", ["n_buy", "buy", "bought"])
def test_rejects_label_like_feature_names(spark, name):
    events = make_events_df(spark, (1, 0, "buy"))
    with pytest.raises(DataError, match=name):
        features.labelled_features(events, build_sessions(events), ["n_pv", name])
    with pytest.raises(DataError, match=name):
        features.feature_matrix(events, [name])
