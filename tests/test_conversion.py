"""Tests for funnels, loss patterns and reports against hand-computed results."""

from datetime import date

import pytest

from journeykit.operators import funnels, losses
from journeykit.operators.observation import window_anchor
from journeykit.operators.paths import session_summary
from journeykit.operators.quality import distribution_check, invariant_checks
from journeykit.operators.reports import overview_kpis
from journeykit.operators.segments import lost_users
from journeykit.operators.sessions import build_sessions
from journeykit.operators.shapes import create_literal_df
from tests.compare import assert_rows
from tests.shop import DAY, START, make_events_df, utc


def test_loss_patterns_require_only_the_path_column(spark):
    expected = {
        "pv": "pure_pv",
        "pv→cart": "cart_abandoned",
        "pv→fav": "fav_only",
        "fav→cart": "cart_abandoned",
        "pv→cart→buy": None,
        "pv→uncart": None,
    }
    sessions = create_literal_df(
        spark, "compressed_sequence STRING", [(path,) for path in expected]
    )
    assert_rows(
        losses.loss_patterns(sessions).select("compressed_sequence", "loss_pattern"),
        expected.items(),
    )


def test_invariant_checks_flag_non_buying_session_without_loss_pattern(spark):
    sessions = session_summary(
        make_events_df(
            spark, (1, 0, "pv"), (1, 9, "share"), (2, 0, "pv"), (3, 0, "buy")
        )
    )
    assert_rows(
        invariant_checks(sessions),
        [
            ("compression_not_longer", 3, 0, True),
            ("non_buying_has_pattern", 2, 1, False),
        ],
    )


def test_stages_are_independent_and_zero_denominators_give_zero(spark):
    sessions = build_sessions(
        make_events_df(spark, (1, 0, "buy"), (2, 0, "buy"), (3, 0, "cart"))
    )
    columns = ["pv", "cart", "buy", "cart_to_buy", "cart_to_buy_loss"]
    assert_rows(
        funnels.session_funnel(sessions).select(columns), [(3, 1, 2, 2.0, -1.0)]
    )
    assert_rows(
        funnels.session_funnel(sessions.filter("has_buy")).select(columns),
        [(2, 0, 2, 0.0, 0.0)],
    )


def test_ordered_funnel_requires_cart_between_view_and_purchase(spark):
    out_of_order = [
        (1, 1000 * n, step) for n, step in enumerate(["cart", "pv", "buy", "cart"])
    ]
    across_sessions = [(2, 0, "pv"), (2, DAY, "cart"), (2, 2 * DAY, "buy")]
    same_timestamp = [(3, 0, "buy"), (3, 0, "pv"), (3, 0, "cart"), (3, 0, "buy")]
    funnel = funnels.ordered_funnel(
        make_events_df(spark, *out_of_order, *across_sessions, *same_timestamp)
    )
    assert_rows(
        funnel, [("user", 3, 3, 2, 1.0, 2 / 3), ("session", 3, 2, 1, 2 / 3, 0.5)]
    )


def test_purchase_recovers_all_earlier_carts_for_same_item(spark):
    carts = [
        (1, DAY, "cart", 5),
        (1, DAY + 60, "cart", 5),
        (1, 2 * DAY, "cart", 5),
        (1, 2 * DAY, "cart", 6),
    ]
    purchases = [
        (1, 0, "buy", 6),
        (1, 3 * DAY, "buy", 5),
        (1, 4 * DAY, "buy", 5),
        (2, 3 * DAY, "buy", 6),
    ]
    events = make_events_df(spark, *carts, *purchases)
    assert_rows(
        losses.cart_recovery(events, build_sessions(events)),
        [
            (1, utc(START + DAY), 5, 2, utc(START + 3 * DAY), 2879.0),
            (1, utc(START + 2 * DAY), 5, 1, utc(START + 3 * DAY), 1440.0),
            (1, utc(START + 2 * DAY), 6, 1, None, None),
        ],
    )


def test_lost_users_have_views_but_no_purchases(spark):
    log = make_events_df(
        spark,
        (1, 0, "cart"),
        (2, 0, "pv"),
        (3, 0, "pv"),
        (3, 1, "buy"),
        (None, 0, "buy"),
    )
    assert_rows(lost_users(log), [(2, 1)])


@pytest.mark.parametrize(
    ("n_ordinary", "anchor"),
    [
        (0, date(2025, 2, 21)),
        (50, date(2025, 2, 26)),
        (49, date(2025, 2, 25)),
        (100, date(2025, 3, 3)),
    ],
)
def test_window_anchor_interpolates_between_outlier_and_other_events(
    spark, n_ordinary, anchor
):
    events = make_events_df(
        spark, (1, -10 * DAY, "pv"), *((1, n, "pv") for n in range(n_ordinary))
    )
    assert window_anchor(events).first().anchor_date == anchor


def test_avg_session_length_rounds_half_up(spark):
    events = make_events_df(
        spark, (0, 1, "pv"), *((user, 0, "pv") for user in range(200))
    )
    assert overview_kpis(build_sessions(events)).first().avg_session_length == 1.01


def test_share_exactly_at_tolerance_is_not_flagged(spark):
    log = make_events_df(
        spark,
        *[(1, 0, "pv")] * 911,
        *[(1, 0, "cart")] * 71,
        *[(1, 0, "buy")] * 9,
        *[(1, 0, "?")] * 9
    )
    flags = distribution_check(log).select("behavior_type", "deviates")
    assert_rows(flags, [("pv", False), ("cart", True), ("fav", True), ("buy", False)])
