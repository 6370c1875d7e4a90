"""Tests for reports on small inputs with hand-calculated expected values."""

import math
from datetime import date

import pytest

from journeykit.models import evaluation, monitoring, scaling, splits
from journeykit.operators import (
    cohorts,
    funnels,
    losses,
    observation,
    quality,
    reports,
    retention,
    segments,
    sessions,
)
from journeykit.operators.events import filter_behavior, normalize_events
from journeykit.operators.shapes import create_literal_df
from tests.compare import assert_rows
from tests.shop import DAY, START, make_events_df, utc


@pytest.fixture(scope="module")
def tracked(spark):
    """Sessionized events: user 1 buys, 2 and 3 view without buying and share session ``c``, and 4 has no views."""
    events = [
        *(
            ("a", 1, 0, "pv"),
            ("a", 1, 1, "cart"),
            ("a", 1, 4, "buy"),
            ("b", 1, 100, "pv"),
        ),
        *(
            ("c", 2, 0, "pv"),
            ("c", 2, 2, "cart"),
            ("c", 3, 10, "pv"),
            ("d", 3, 200, "fav"),
            ("e", 4, 0, "cart"),
        ),
    ]
    rows = [
        (n, sid, user, START + 60 * minute, behavior)
        for n, (sid, user, minute, behavior) in enumerate(events)
    ]
    schema = "event_id BIGINT, session_id STRING, user_id BIGINT, epoch_s BIGINT, behavior_type STRING"
    return create_literal_df(spark, schema, rows)


@pytest.fixture(scope="module")
def ten_events(spark):
    """Five views, two cart adds, a favorite, a purchase and an unknown behavior, on three items in two categories."""
    buyer_events = [
        (1, 0, "pv", 1, 7),
        (1, 1, "pv", 2, 7),
        (1, 2, "cart", 2, 7),
        (1, 3, "buy", 2, 7),
    ]
    non_buyer_events = [
        (2, 4, "pv", 3, 8),
        (2, 5, "pv", 3, None),
        (2, 6, "cart", 3, 8),
        (2, 7, "fav", None, 8),
    ]
    return make_events_df(
        spark,
        *buyer_events,
        *non_buyer_events,
        (3, 8, "pv", 1, 7),
        (3, DAY, "PV", 1, 7)
    )


@pytest.fixture(scope="module")
def cases(spark):
    rows = [
        (n, *sample, "run")
        for n, sample in enumerate([(1, 0.9), (0, 0.6), (1, 0.6), (0, 0.3), (0, 0.3)])
    ]
    schema = "user_id BIGINT, y_true INT, prob_m DOUBLE, split_name STRING"
    return evaluation.unpivot_scores(create_literal_df(spark, schema, rows))


def test_normalize_events_keeps_rows_with_unparseable_timestamps(spark):
    rows = [
        ("2025-03-03 00:01:05", "pv"),
        ("1969-12-31 23:59:59", "PV"),
        ("2025-02-30 10:00:00", "buy"),
        (None, None),
    ]
    log = normalize_events(
        create_literal_df(spark, "at STRING, behavior_type STRING", rows), "at"
    )
    expected = [
        (START + 65, utc(START + 65), True),
        (-1, utc(-1), False),
        (None, None, True),
        (None, None, False),
    ]
    assert_rows(log.select("epoch_s", "ts", "is_known"), expected)


def test_filter_behavior_matches_exactly(ten_events):
    assert_rows(
        filter_behavior(ten_events, "pv", "buy").groupBy("user_id").count(),
        [(1, 3), (2, 2), (3, 1)],
    )


def test_dataset_profile_and_behavior_distribution(ten_events):
    assert_rows(
        reports.dataset_profile(ten_events),
        [(10, 5, 2, 1, 1, 1, 3, 3, 2, utc(START), utc(START + DAY))],
    )
    expected = [
        ("pv", 5, 5 / 9),
        ("cart", 2, 2 / 9),
        ("fav", 1, 1 / 9),
        ("buy", 1, 1 / 9),
    ]
    assert_rows(reports.behavior_distribution(ten_events), expected)


def test_sample_vs_full(ten_events):
    assert_rows(
        quality.sample_vs_full(ten_events, ten_events.filter("user_id = 1")),
        [
            ("pv_share", 50.0, 50.0, 0.0),
            ("cart_share", 20.0, 25.0, 5.0),
            ("fav_share", 10.0, 0.0, 10.0),
            ("buy_share", 10.0, 25.0, 15.0),
            ("buy_per_pv", 20.0, 50.0, 30.0),
        ],
    )


def test_user_and_session_funnels(tracked):
    assert_rows(funnels.user_funnel(tracked), [(4, 3, 3, 1, 1.0, 1 / 3, 1 / 3)])
    by_user = [
        ("user", "pv", 3, 1.0, None),
        ("user", "cart", 3, 1.0, 1.0),
        ("user", "buy", 1, 1 / 3, 1 / 3),
    ]
    by_session = [
        ("session", "pv", 5, 1.0, None),
        ("session", "cart", 3, 0.6, 0.6),
        ("session", "buy", 1, 0.2, 1 / 3),
    ]
    assert_rows(
        funnels.funnel_stages(tracked, sessions.supplied_sessions(tracked)),
        by_user + by_session,
    )


def test_high_value_users(spark):
    purchases = [(user, second, "buy") for user in (2, 3, 4) for second in range(user)]
    assert_rows(
        segments.high_value_users(
            make_events_df(spark, *purchases, (2, 9, "cart")), min_buys=3
        ),
        [(3, 3), (4, 4)],
    )


def test_cohort_means_ignore_nulls(spark):
    users = create_literal_df(
        spark, "bought INT, n_cart BIGINT", [(1, 4), (1, 1), (0, 3), (0, None), (0, 0)]
    )
    assert_rows(cohorts.cohort_means(users, ["n_cart"]), [("n_cart", 2.5, 1.5)])


def test_time_split_label_window_bounds_are_inclusive(spark):
    window = observation.ObservationWindow(START, START + 7 * DAY, START + 10 * DAY)
    in_window = [(1, 7 * DAY, "buy"), (2, 0, "pv"), (2, 10 * DAY, "buy")]
    out_of_window = [
        (3, 7 * DAY - 1, "buy"),
        (3, 10 * DAY + 1, "buy"),
        (4, 7 * DAY + 1, "buy"),
    ]
    users = splits.time_split(make_events_df(spark, *in_window, *out_of_window), window)
    assert_rows(users.select("user_id", "bought"), [(1, 1), (2, 1), (3, 0)])


def test_core_summary(tracked):
    summary = reports.core_summary(tracked, sessions.supplied_sessions(tracked))
    assert_rows(
        summary, [(9, 5, 1, 2, 3, 1, 0.6, 0.2, 0.4, 2 / 3, 1, 2, 1, 0.25, 0.5, 0.25)]
    )


def test_viewer_cohort_means(tracked):
    expected = [
        ("n_cart", 1.0, 0.5),
        ("n_fav", 0.0, 0.5),
        ("avg_session_len", 2.0, 1.5),
    ]
    assert_rows(
        cohorts.viewer_cohort_means(tracked),
        [*expected, ("avg_session_duration_min", 2.0, 7.5)],
    )


def test_session_stats_and_loss_distribution(tracked):
    sessions_df = sessions.supplied_sessions(tracked)
    assert_rows(
        sessions.session_stats(sessions_df), [(5, 1, 1.8, 1.0, 3, 3, 1, 1, 0.2)]
    )
    expected = [
        ("pure_pv", 1, 4, 0.25),
        ("cart_abandoned", 2, 4, 0.5),
        ("fav_only", 1, 4, 0.25),
    ]
    assert_rows(losses.loss_distribution(sessions_df), expected)


def test_segments_and_daily_events(tracked):
    summary = segments.segment_summary(tracked)
    assert_rows(
        summary.select("n_viewers", "n_buyers", "n_high_value", "n_lost"),
        [(3, 1, 0, 2)],
    )
    assert_rows(segments.purchase_histogram(tracked), [(1, 1)])
    assert_rows(observation.daily_events(tracked), [(date(2025, 3, 3), 9)])


def test_cohort_distribution(spark):
    rows = [(1, value) for value in (1, 2, 3, 4, 100)] + [(0, 0), (0, 10), (0, None)]
    stats = cohorts.cohort_distribution(
        create_literal_df(spark, "bought INT, n_cart BIGINT", rows), ["n_cart"]
    )
    assert_rows(
        stats.drop("metric"),
        [
            ("converted", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1),
            ("lost", 2, 2.5, 5.0, 7.5, 0.0, 10.0, 0),
        ],
    )


def test_class_weights(spark):
    users = spark.range(20).selectExpr("id AS user_id", "int(id < 5) AS bought")
    assert_rows(
        scaling.class_weights(users),
        [(0, 12, 3, 0.75, 2 / 3, 1.0), (1, 4, 1, 0.25, 2.0, 3.0)],
    )


def test_roc_and_pr_curves(cases):
    points = evaluation.curve_points(cases)
    assert_rows(
        evaluation.roc_curve(points).select("point_no", "threshold", "tpr", "fpr"),
        [
            (0, None, 0.0, 0.0),
            (1, 0.9, 0.5, 0.0),
            (2, 0.6, 1.0, 1 / 3),
            (3, 0.3, 1.0, 1.0),
        ],
    )
    assert_rows(
        evaluation.pr_curve(points).select("point_no", "precision", "recall"),
        [(0, 1.0, 0.0), (1, 1.0, 0.5), (2, 2 / 3, 1.0), (3, 0.4, 1.0)],
    )


def test_threshold_metrics(cases):
    metrics = evaluation.threshold_metrics(cases, [30, 60, 61, 95])
    assert_rows(
        metrics.select("threshold_pct", "tp", "fp", "precision", "recall", "f1", "mcc"),
        [
            (30, 2, 3, 0.4, 1.0, 4 / 7, 0.0),
            (60, 2, 1, 2 / 3, 1.0, 0.8, 2 / 3),
            (61, 1, 0, 1.0, 0.5, 2 / 3, 3 / 24**0.5),
            (95, 0, 0, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_score_calibration_breaks_ties_by_user_id(cases):
    deciles = evaluation.score_calibration(cases).select(
        "decile", "mean_score", "purchase_rate"
    )
    assert_rows(
        deciles,
        [(1, 0.9, 1.0), (3, 0.6, 0.0), (5, 0.6, 1.0), (7, 0.3, 0.0), (9, 0.3, 0.0)],
    )


def test_user_retention(spark):
    events = make_events_df(
        spark,
        (1, 0, "pv"),
        (1, 9, "pv"),
        (1, 3 * DAY, "buy"),
        (2, DAY - 1, "pv"),
        (3, 3 * DAY, "pv"),
    )
    day_0, day_3 = date(2025, 3, 3), date(2025, 3, 6)
    expected = [
        (day_0, day_0, 0, 2, 2, 1.0),
        (day_0, day_3, 3, 2, 1, 0.5),
        (day_3, day_3, 0, 1, 1, 1.0),
    ]
    assert_rows(retention.user_retention(events), expected)


def test_purchase_lead_times(spark):
    history = [(0, "fav"), (90, "pv"), (90, "buy"), (90, "cart"), (500, "buy")]
    events = make_events_df(
        spark, *((1, *event) for event in history), (2, 5, "buy"), (3, 5, "pv")
    )
    assert_rows(
        retention.purchase_lead_times(events),
        [
            (1, 1, 2, utc(START + 90), 0.0, 1.5, None, "fav", 1.5),
            (2, 1, 1, utc(START + 5), *[None] * 5),
        ],
    )


def test_feature_drift(spark):
    training = spark.range(1, 11).selectExpr(
        "double(id) AS steady", "double(id) AS moved"
    )
    current = training.selectExpr("steady", "99D AS moved")
    psi = 9 * (0.0001 - 0.1) * math.log(0.0001 / 0.1) + 0.9 * math.log(10)
    drift = monitoring.feature_drift(training, current, ["steady", "moved"])
    assert_rows(
        drift, [("steady", 10, 10, 5.5, 5.5, 0.0), ("moved", 10, 10, 5.5, 99.0, psi)]
    )
