"""Tests that repaired streaming output matches the result expected if all events had arrived on time."""

import random

import pytest

from journeykit.cli import main
from journeykit.errors import DataError
from journeykit.sources.tables import read_table
from journeykit.streaming import carts, repair, sessions
from journeykit.streaming.hourly_table import HourlyTable
from journeykit.streaming.windowed import BEHIND_WATERMARK, report_excluded_events
from tests.compare import assert_rows
from tests.feed import FeedHarness
from tests.shop import DAY, START, utc


def paths(output):
    return repair.repaired_sessions(output).select(
        "user_id", "compressed_sequence", "is_repaired"
    )


def test_late_events_merge_extend_and_create_sessions(spark, tmp_path, monkeypatch):
    feed = FeedHarness(spark, tmp_path, sessions.start_sessions)
    on_time_events = [
        (1, 1, 0, "pv", 0),
        (2, 1, 3600, "buy", 0),
        (3, 2, 3600, "pv", 0),
        (4, 3, 0, "pv", 0),
    ]
    merging_event = (5, 1, 1800, "cart", DAY)
    extending_event = (6, 2, 1800, "fav", DAY)
    new_session_event = (7, 3, 1801, "cart", DAY)
    clock_skew_event = (8, 3, 5, "buy", -1)
    null_user_event = (9, None, 0, "buy", DAY)
    feed.land(
        *on_time_events,
        merging_event,
        merging_event,
        extending_event,
        new_session_event,
        clock_skew_event,
        null_user_event,
    )
    feed.close()

    expected = [
        (1, "pv→cart→buy", True),
        (2, "fav→pv", True),
        (3, "pv", False),
        (3, "cart", True),
    ]
    assert main(["repair", "sessions", "--output", feed.output.root]) == 0
    assert repair.correct_sessions(feed.output) == 6
    assert_rows(paths(feed.output), expected)
    expected_deltas = [
        (utc(START), 2, 2, 1, -1, 1, 1),
        (utc(START + 3600), -2, 0, -1, -1, 0, 0),
    ]
    assert_rows(repair.funnel_corrections(feed.output), expected_deltas)

    original_read = HourlyTable.read
    monkeypatch.setattr(
        HourlyTable,
        "read",
        lambda table, spans: original_read(table, spans).filter(f"second > {START}"),
    )
    with pytest.raises(DataError, match="1 events .* are no longer stored"):
        repair.correct_sessions(feed.output)
    assert_rows(paths(feed.output), expected)


def test_late_event_merges_into_session_after_it_closes(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, sessions.start_sessions)
    feed.deliver((1, 1, 0, "pv", 0), (2, 1, 60, "buy", 7201))
    repair.correct_sessions(feed.output)
    assert_rows(paths(feed.output), [(1, "buy", True)])
    feed.close()
    assert_rows(paths(feed.output), [(1, "buy", True), (1, "pv", False)])
    repair.correct_sessions(feed.output)
    assert_rows(paths(feed.output), [(1, "pv→buy", True)])


def test_repair_of_out_of_order_files_matches_batch_sessionization(spark, tmp_path):
    rng = random.Random(0)
    feed = FeedHarness(spark, tmp_path, sessions.start_sessions)
    events = [
        (
            event_id,
            rng.choice([0, rng.randrange(9)]),
            rng.randrange(0, DAY, 900) + rng.randrange(2),
            "pv",
            delay,
        )
        for event_id, delay in enumerate(rng.choices([0, 7200, 7201], k=300))
    ]
    feed.deliver(*events[:200])
    feed.land(*events[150:])
    feed.close()
    assert report_excluded_events(feed.output, sessions.SESSIONS)[BEHIND_WATERMARK] > 30

    expected_sessions = []
    for user, epoch_s in sorted((event[1], START + event[2]) for event in events):
        if (
            not expected_sessions
            or expected_sessions[-1][0] != user
            or epoch_s - expected_sessions[-1][-1] > 1800
        ):
            expected_sessions.append([user])
        expected_sessions[-1].append(epoch_s)
    repair.correct_sessions(feed.output)
    actual = repair.repaired_sessions(feed.output).select(
        "user_id", "session_start", "session_end", "raw_length"
    )
    assert_rows(
        actual,
        [
            (user, utc(timestamps[0]), utc(timestamps[-1]), len(timestamps))
            for user, *timestamps in expected_sessions
        ],
    )


def test_alert_is_withdrawn_only_for_purchase_within_timeout(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, carts.start_cart_alerts)
    purchase_offsets = [-1, 0, 1699, 1700, 1800, 1801]
    feed.deliver(
        *((user, user, 100, "cart", 0) for user in range(7)), (7, 7, DAY, "pv", 0)
    )
    late_purchases = [
        (10 + user, user, 100 + offset, "buy", DAY)
        for user, offset in enumerate(purchase_offsets)
    ]
    second_purchase = (20, 1, 1900, "buy", DAY)
    late_file_purchase = (21, 6, 200, "buy", 0)
    feed.land(*late_purchases, second_purchase, late_file_purchase)
    feed.close()
    assert main(["repair", "cart-alerts", "--output", feed.output.root]) == 0
    withdrawn_alerts = read_table(spark, feed.output.path(repair.WITHDRAWN_ALERTS))
    assert_rows(
        withdrawn_alerts,
        [(user, user, 1, utc(START + 100)) for user in (1, 2, 3, 4, 6)],
    )


@pytest.mark.parametrize("job", ["sessions", "cart-alerts"])
def test_repair_fails_without_stream_output(workspace, job, caplog):
    assert main(["repair", job, "--output", workspace.root]) == 1
    assert "no stream has written" in caplog.text
