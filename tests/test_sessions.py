"""Tests for session boundaries and session numbering."""

from itertools import groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from journeykit.operators.paths import session_summary
from journeykit.operators.sessions import (
    build_sessions,
    event_gaps,
    join_sessions,
    sessionize,
)
from journeykit.operators.shapes import create_literal_df
from journeykit.operators.timeline import Timeline
from tests.compare import assert_rows
from tests.shop import START, make_events_df


def brute_force_sessions(
    events: list[tuple], gap_seconds: float
) -> dict[str, list[tuple]]:
    """Map each session ID to its ordered ``(offset, event_id, behavior)`` steps, computed in plain Python."""
    sessions = {}
    last_offsets = {}
    session_counts = {}
    for offset, event_id, user_id, behavior in sorted(
        (e[1], n, e[0], e[2]) for n, e in enumerate(events)
    ):
        if user_id not in last_offsets or offset - last_offsets[user_id] > gap_seconds:
            session_counts[user_id] = session_counts.get(user_id, 0) + 1
        last_offsets[user_id] = offset
        sessions.setdefault(f"{user_id}_{session_counts[user_id]:03d}", []).append(
            (offset, event_id, behavior)
        )
    return sessions


@pytest.mark.parametrize(
    ("offsets", "lengths"),
    [
        ([0, 60, 1740, 1799], {"7_001": 4}),
        ([0, 1800], {"7_001": 2}),
        ([0, 1801], {"7_001": 1, "7_002": 1}),
        ([1799, 3599, 5399, 7200], {"7_001": 3, "7_002": 1}),
        ([-START - 1000, -START + 1000], {"7_001": 1, "7_002": 1}),
    ],
    ids=[
        "short pauses",
        "exactly the gap",
        "a second more",
        "a chain of slices",
        "either side of 1970",
    ],
)
def test_new_session_starts_only_when_inactivity_exceeds_gap(spark, offsets, lengths):
    sessions = build_sessions(
        make_events_df(spark, *((7, offset, "pv") for offset in offsets))
    )
    assert_rows(sessions.select("session_id", "raw_length"), lengths.items())


def test_users_never_share_a_session(spark):
    sessions = build_sessions(
        make_events_df(spark, (1, 0, "pv"), (1, 0, "cart"), (2, 0, "pv"))
    )
    assert_rows(
        sessions.select("session_id", "has_cart"), [("1_001", True), ("2_001", False)]
    )


def test_session_numbers_are_zero_padded_without_truncation(spark):
    sessionized = sessionize(
        make_events_df(spark, *((7, 3600 * hour, "pv") for hour in range(1001)))
    )
    assert_rows(
        sessionized.select("event_id", "session_id"),
        [(n, f"7_{n + 1:03d}") for n in range(1001)],
    )


def test_session_gap_respects_microsecond_precision(spark):
    rows = [(1, "pv", 0), (1, "pv", 1_800_000_000), (1, "pv", 3_600_000_001)]
    events = create_literal_df(
        spark, "user_id BIGINT, behavior_type STRING, us BIGINT", rows
    )
    sessions = build_sessions(events, Timeline(clock="us", ticks_per_second=1_000_000))
    assert_rows(
        sessions.select("session_id", "duration_minutes"),
        [("1_001", 30.0), ("1_002", 0.0)],
    )


def test_event_gaps_span_time_slices_and_sessions(spark):
    gaps = event_gaps(
        make_events_df(
            spark,
            (1, 0, "pv"),
            (1, 0, "pv"),
            (1, 90, "pv"),
            (1, 6090, "pv"),
            (2, 5, "pv"),
        )
    )
    assert_rows(
        gaps.select("event_id", "gap_minutes"),
        [(0, None), (1, 0.0), (2, 1.5), (3, 100.0), (4, None)],
    )


def test_timeline_rejects_negative_gap():
    with pytest.raises(ValueError, match="negative"):
        Timeline(-1)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(
        st.tuples(
            st.integers(1, 2),
            st.integers(-300, 300),
            st.sampled_from(["pv", "pv", "cart", ""]),
        ),
        min_size=30,
        max_size=60,
    ),
    gap_minutes=st.sampled_from([0, 0.25, 0.51, 2]),
)
def test_sessions_match_brute_force_for_any_gap(spark, tiny_tasks, rows, gap_minutes):
    events = make_events_df(spark, *rows)
    timeline = Timeline(gap_minutes)
    expected = brute_force_sessions(rows, gap_minutes * 60)
    paths = {
        sid: [behavior for _, _, behavior in steps] for sid, steps in expected.items()
    }

    summary = session_summary(events, timeline)
    assert_rows(
        summary.select("session_id", "raw_sequence", "compressed_sequence"),
        [
            (sid, "→".join(path), "→".join(step for step, _ in groupby(path)))
            for sid, path in paths.items()
        ],
    )
    sessionized = join_sessions(
        events, build_sessions(events, timeline), ["session_id"], timeline
    )
    assert_rows(
        sessionized.select("event_id", "session_id"),
        [
            (event_id, sid)
            for sid, steps in expected.items()
            for _, event_id, _ in steps
        ],
    )


def test_session_summary_is_independent_of_row_order_and_partitioning(spark):
    events = make_events_df(
        spark,
        *((n % 3, n * 700 % 9000, ["pv", "cart", "buy"][n % 7 % 3]) for n in range(60)),
    )
    shuffled = events.repartition(5, F.xxhash64("event_id")).sortWithinPartitions(
        F.desc("event_id")
    )
    assert_rows(session_summary(shuffled), session_summary(events).collect())
