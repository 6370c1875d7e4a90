"""Tests for output timing, state retention and restart recovery in the streaming jobs."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from journeykit.errors import JourneyError
from journeykit.plans.layout import LOG, QUARANTINE
from journeykit.queries import live, live_sql
from journeykit.queries.common_sql import RAW_LINES
from journeykit.sources.catalog import read_input
from journeykit.sources.keyed_table import KeyedTable
from journeykit.sources.raw_csv import stream_lines
from journeykit.streaming import carts, counters, ledger, sessions
from journeykit.streaming.feed import read_feed
from journeykit.streaming.hourly_table import HourlyTable
from journeykit.streaming.raw_files import start_raw_ingest
from journeykit.streaming.sinks import StreamOutput, await_all
from journeykit.streaming.windowed import (
    BEHIND_WATERMARK,
    excluded_events_table_name,
    report_excluded_events,
)
from tests.compare import assert_matches_sql, assert_rows
from tests.feed import FeedHarness
from tests.shop import DAY, START, utc


def inject_failure_after(
    patch: pytest.MonkeyPatch, target_class: type, method_name: str
) -> None:
    """Patch a method to raise after it completes, so the job fails before the batch is committed."""
    original_method = getattr(target_class, method_name)

    def call_then_fail(*args, **kwargs):
        original_method(*args, **kwargs)
        raise OSError("stopped")

    patch.setattr(target_class, method_name, call_then_fail)


def backdate(files, days: int) -> None:
    for file in files:
        os.utime(file, (time.time() - days * DAY,) * 2)


def test_session_waits_for_late_events_then_evicts_state(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, sessions.start_sessions)
    columns = ["user_id", "raw_length", "compressed_sequence"]
    feed.deliver(
        (1, 1, 0, "pv", 0),
        (2, 1, 3600, "buy", 0),
        (3, 2, 9000, "pv", 0),
        (4, 3, 300 * DAY, "pv", -300 * DAY),
    )
    assert feed.output.read(sessions.SESSIONS).isEmpty()

    session_merging_event = (5, 1, 1800, "cart", 7200)
    too_late = (6, 1, 1800, "fav", 7201)
    feed.deliver(
        session_merging_event,
        too_late,
        too_late,
        (2, 1, 3600, "buy", 0),
        (7, 2, DAY, "pv", 0),
    )
    closed_sessions = [(1, 3, "pv→cart→buy"), (2, 1, "pv")]
    assert_rows(feed.output.read(sessions.SESSIONS).select(columns), closed_sessions)

    assert feed.close() == 0
    assert_rows(
        feed.output.read(sessions.SESSIONS).select(columns),
        [*closed_sessions, (2, 1, "pv")],
    )
    assert report_excluded_events(feed.output, sessions.SESSIONS) == {
        "early": 1,
        "late": 1,
    }


def test_cart_alert_is_emitted_only_after_allowed_lateness(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, carts.start_cart_alerts)
    feed.deliver(
        *((user, user, 100, "cart", 0) for user in (1, 2, 3)),
        (4, 3, 99, "buy", 1),
        (5, 4, 9100, "cart", 0),
    )
    assert feed.output.read(carts.CART_ALERTS).isEmpty()
    feed.deliver((6, 1, 1900, "buy", 7200), (7, 2, 1901, "buy", 7200))
    assert feed.close() == 0
    assert_rows(
        feed.output.read(carts.CART_ALERTS).select("user_id"), [(2,), (3,), (4,)]
    )


def test_user_segments_are_updated_and_redeliveries_are_deduplicated(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, counters.start_user_segments)
    first_batch = [
        (1, 1, 0, "pv", 0),
        (2, 2, 5, "buy", 0),
        (3, 2, 60, "buy", 0),
        (4, 3, 9, "fav", 0),
    ]
    feed.deliver(*first_batch)
    assert_rows(
        feed.output.read(counters.USER_SEGMENTS),
        [(1, 1, 0, "lost"), (2, 0, 2, "buyer"), (3, 0, 0, "other")],
    )
    feed.deliver(*first_batch, (5, 1, -5 * DAY, "buy", 6 * DAY), (6, 2, 60, "buy", 0))
    assert_rows(
        feed.output.read(counters.USER_SEGMENTS),
        [(1, 1, 1, "buyer"), (2, 0, 3, "high_value"), (3, 0, 0, "other")],
    )


def test_retry_of_written_but_uncommitted_batch_is_idempotent(
    spark, tmp_path, monkeypatch
):
    feed = FeedHarness(spark, tmp_path, sessions.start_hourly_funnel)
    feed.deliver((1, 1, 0, "pv", 0), (2, 2, 3000, "cart", 0), (3, 3, 9500, "buy", 0))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure_after(patch, KeyedTable, "upsert")
        feed.close()
    assert feed.run() == 0
    hourly_funnel = feed.output.read(sessions.HOURLY_FUNNEL)
    assert_rows(
        hourly_funnel,
        [(utc(START), 2, 1, 0, 1, 1, 0), (utc(START + 7200), 1, 0, 1, 0, 0, 0)],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (counters.start_daily_events, counters.DAILY_EVENTS),
        (counters.start_user_segments, counters.USER_SEGMENTS),
    ],
)
def test_late_file_is_counted_once_after_failure_and_redelivery(
    spark, tmp_path, monkeypatch, job, table
):
    feed = FeedHarness(spark, tmp_path, job)
    late_event = (2, 1, 0, "pv", 0)
    feed.output = StreamOutput(spark, feed.output.root, compact_after=1)
    feed.deliver((1, 1, 0, "pv", DAY))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure_after(patch, HourlyTable, "append")
        feed.deliver(late_event)
    feed.deliver(late_event, (3, 1, 0, "pv", 0))
    assert_rows(feed.output.read(table).select("n_pv"), [(3,)])


def test_rows_behind_watermark_are_logged_while_query_is_active(
    spark, tmp_path, caplog
):
    feed = FeedHarness(spark, tmp_path, counters.start_mix_watch)
    feed.deliver((1, 1, DAY, "pv", 0))
    feed.land((2, 1, 0, "pv", 0))
    (query,) = feed.job(
        read_feed(spark, feed.landing),
        StreamOutput(spark, feed.output.root, "1 second"),
    )
    with ThreadPoolExecutor() as pool:
        pool.submit(await_all, [query])
        deadline = time.monotonic() + 120
        while (
            "behind the watermark" not in caplog.text
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        reported_while_running = (
            query.isActive
            and "at least 1 rows landed behind the watermark" in caplog.text
        )
        query.stop()
    assert reported_while_running


@pytest.mark.parametrize(
    ("job", "table", "n_counted", "last_dropped"),
    [
        (sessions.start_sessions, sessions.SESSIONS, "sum(raw_length)", 0),
        (sessions.start_hourly_funnel, sessions.HOURLY_FUNNEL, "sum(n_sessions)", 0),
        (carts.start_cart_alerts, carts.CART_ALERTS, "count(*)", -1801),
        (counters.start_mix_watch, counters.MIX_WINDOWS, "sum(n_events) / 6", 0),
    ],
)
def test_every_event_is_counted_or_excluded_exactly_once(
    spark, tmp_path, job, table, n_counted, last_dropped
):
    feed = FeedHarness(spark, tmp_path, partial(job, slack_seconds=1000))
    on_time = (1, 1, 0, "cart", 0)
    too_late = (2, 2, 0, "cart", 7201)
    null_user_event = (3, None, 0, "cart", 0)
    feed.deliver(on_time, too_late, (4, 4, DAY + 7200 + 1000, "cart", 0))

    # The watermark has now advanced to DAY.
    late_events = [
        (10 + n, 10 + n, DAY + offset, "cart", 0)
        for n, offset in enumerate([-DAY, -1801, -1800, 0, 1])
    ]
    feed.deliver(*late_events, late_events[0], on_time, too_late, null_user_event)
    feed.land(*late_events)
    assert feed.close() == 0

    dropped = [
        (event[0], BEHIND_WATERMARK)
        for event in late_events
        if event[2] <= DAY + last_dropped
    ]
    excluded = feed.output.read(excluded_events_table_name(table)).select(
        "event_id", "reason"
    )
    assert_rows(excluded, [(2, "late"), (3, "incomplete"), *dropped])
    assert feed.output.read(table).selectExpr(n_counted).first()[0] == 2 + len(
        late_events
    ) - len(dropped)


def test_batch_reads_only_hour_partitions_of_sessions_it_closes(
    spark, tmp_path, monkeypatch
):
    hours_read, original_read = [], HourlyTable.read

    def read_spy(table, spans):
        df = original_read(table, spans)
        hours_read.append(
            {
                int(Path(file).parent.name[5:]) - START // 3600
                for file in df.inputFiles()
            }
        )
        return df

    monkeypatch.setattr(HourlyTable, "read", read_spy)
    feed = FeedHarness(spark, tmp_path, sessions.start_sessions)
    feed.deliver(*((hour, hour, hour * 3600, "pv", 0) for hour in range(8)))
    feed.deliver((8, 8, 8 * 3600, "pv", 0))
    assert list(filter(None, hours_read)) == [{0, 1, 2, 3, 4}, {5}]


def test_ledger_handles_out_of_order_delivery_and_restart(
    spark, odd_shop, tmp_path, monkeypatch
):
    feed = FeedHarness(spark, tmp_path, ledger.start_event_ledger)
    events = read_input(spark, odd_shop, "behavior_feed")
    for delivery in range(3):
        events.filter(F.monotonically_increasing_id() % 3 == delivery).write.mode(
            "append"
        ).parquet(feed.landing)
        if delivery == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                inject_failure_after(patch, HourlyTable, "append")
                feed.run()
        assert feed.run() == 0
    assert_matches_sql(
        ledger.read_ledger(feed.output), odd_shop, live_sql.STREAM_EVENT_LEDGER
    )
    assert not feed.output.read(ledger.REDELIVERIES).isEmpty()
    statuses = {
        ledger.ACCEPTED_EVENTS: ["accepted"],
        ledger.SET_ASIDE: ["early", "incomplete", "late"],
    }
    for table, expected in statuses.items():
        assert_rows(feed.output.read(table).select("status").distinct(), zip(expected))
    event_count_sql = (
        f"SELECT sum(raw_length)::BIGINT AS count FROM ({live_sql.STREAM_SESSIONS})"
    )
    assert_matches_sql(
        feed.output.read(ledger.ACCEPTED_EVENTS).groupBy().count(),
        odd_shop,
        event_count_sql,
    )


def test_files_modified_a_month_ago_are_loaded_once(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, counters.start_daily_events)
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for index, age_days in enumerate([0, 30]):
        existing_files = {*raw_dir.iterdir(), *Path(feed.landing).glob("*")}
        feed.land((index, 1, 0, "pv", 0))
        (raw_dir / f"{index}.csv").write_text(f"{index},2,3,pv,4\n")
        backdate(
            {*raw_dir.iterdir(), *Path(feed.landing).glob("*")} - existing_files,
            age_days,
        )
        for _ in range(1 + index):
            feed.run()
            await_all(start_raw_ingest(stream_lines(spark, str(raw_dir)), feed.output))
    assert_rows(feed.output.read(counters.DAILY_EVENTS).select("n_events"), [(2,)])
    assert_rows(feed.output.read(LOG).select("user_id"), [(0,), (1,)])


def test_open_guest_session_does_not_store_path_in_state(spark, tmp_path, monkeypatch):
    feed = FeedHarness(spark, tmp_path, sessions.start_sessions)
    guest_events = [(n, 0, n // 10 * 30, ("pv", "cart")[n % 2], 0) for n in range(5000)]
    feed.deliver(
        *guest_events, *((5000 + n, 1 + n % 500, n, "pv", 0) for n in range(10_000))
    )
    checkpoint = feed.output.path(f"checkpoints/{sessions.SESSIONS}")
    stores = [
        spark.read.load(checkpoint, "statestore", operatorId=name)
        for name in os.listdir(f"{checkpoint}/state")
    ]
    assert any(store.filter("key.user_id = 0").count() for store in stores)
    assert not any(
        dtype in store.schema.simpleString()
        for store in stores
        for dtype in ("array", "binary", "string")
    )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure_after(patch, StreamOutput, "append_batch")
        feed.close()
    assert feed.run() == 0
    paths = (
        feed.output.read(sessions.SESSIONS)
        .filter("user_id = 0")
        .select("raw_length", "compressed_sequence")
    )
    assert_rows(paths, [(5000, "→".join(["pv", "cart"] * 2500))])


def test_cart_salt_buckets_scale_with_peak_burst_without_changing_alerts(
    spark, odd_shop
):
    burst = spark.range(95).selectExpr(
        "1L AS user_id", "1L AS item_id", "'cart' AS behavior_type", "id AS epoch_s"
    )
    assert carts.estimate_salt_buckets(burst, carts_per_lane=10) == 10
    assert (
        carts.estimate_salt_buckets(read_input(spark, odd_shop, "behavior_feed"))
        == carts.DEFAULT_SALT_BUCKETS
    )
    alerts = live.stream_cart_abandonment(spark, odd_shop, lanes=10)
    assert_matches_sql(alerts, odd_shop, live_sql.STREAM_CART_ABANDONMENT)


@pytest.mark.parametrize(
    "name", ["stream_sessions", "stream_cart_abandonment", "stream_distribution_check"]
)
def test_results_are_independent_of_batch_boundaries(spark, odd_shop, name):
    assert_matches_sql(
        getattr(live, name)(spark, odd_shop, deliveries=5),
        odd_shop,
        getattr(live_sql, name.upper()),
    )


def test_landing_files_are_loaded_once_and_malformed_lines_are_quarantined(
    spark, odd_shop, tmp_path
):
    loaded = live.stream_raw_files(spark, odd_shop, str(tmp_path), deliveries=4)
    assert_matches_sql(loaded, odd_shop, live_sql.STREAM_RAW_FILES)
    quarantined = StreamOutput(spark, str(tmp_path)).read(QUARANTINE)
    malformed_sql = f"WITH {RAW_LINES} SELECT file_name, line_text, verdict FROM judged WHERE verdict LIKE 'bad%'"
    assert_matches_sql(quarantined, odd_shop, malformed_sql)
    with pytest.raises(JourneyError, match="already holds a replay"):
        live.stream_raw_files(spark, odd_shop, str(tmp_path))
