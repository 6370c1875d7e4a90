"""The data that streaming tasks report to the driver must not grow quadratically with input size."""

import pytest

from journeykit.streaming import carts, counters, repair, sessions
from journeykit.streaming.hourly_table import HourlyTable
from journeykit.streaming.replay import estimate_state_partitions
from journeykit.streaming.windowed import excluded_events_table_name
from tests.feed import FeedHarness


@pytest.fixture
def reads_state(monkeypatch):
    """Record whether each appended micro-batch still has a state store in its RDD lineage."""
    has_state_lineage = []
    original_append = HourlyTable.append

    def append_spy(table, df, batch_id):
        has_state_lineage.append(b"StateStore" in df.rdd.toDebugString())
        original_append(table, df, batch_id)

    monkeypatch.setattr(HourlyTable, "append", append_spy)
    return has_state_lineage


def run_cart_and_late_buy(spark, folder, job):
    feed = FeedHarness(spark, folder, job)
    feed.land((1, 1, 0, "cart", 0), (2, 1, 60, "buy", 9000))
    assert feed.close() == 0
    return feed.output


@pytest.mark.parametrize(
    ("megabytes", "n_stores"), [(1, 4), (10, 10), (50, 12), (800, 100)]
)
def test_state_partitions_exceed_core_count_only_for_large_inputs(megabytes, n_stores):
    assert estimate_state_partitions(megabytes << 20, n_cores=12) == n_stores


@pytest.mark.parametrize(
    ("job", "table", "n_rows"),
    [
        (
            sessions.start_hourly_funnel,
            excluded_events_table_name(sessions.HOURLY_FUNNEL),
            1,
        ),
        (sessions.start_hourly_funnel, sessions.HOURLY_FUNNEL, 1),
        (counters.start_mix_watch, counters.MIX_WINDOWS, 6),
        (sessions.start_sessions, sessions.SESSIONS, 1),
        (carts.start_cart_alerts, carts.CART_ALERTS, 1),
    ],
)
def test_batch_is_written_without_state_store_lineage(
    spark, tmp_path, reads_state, job, table, n_rows
):
    assert run_cart_and_late_buy(spark, tmp_path, job).read(table).count() == n_rows
    assert reads_state and not any(reads_state)


@pytest.mark.parametrize(
    ("read", "column", "value"),
    [
        (repair.repaired_sessions, "compressed_sequence", "cart→buy"),
        (repair.funnel_corrections, "n_cart_abandoned", -1),
    ],
)
def test_written_sessions_can_be_corrected(
    spark, tmp_path, reads_state, read, column, value
):
    output = run_cart_and_late_buy(spark, tmp_path, sessions.start_sessions)
    repair.correct_sessions(output)
    assert [row[column] for row in read(output).collect()] == [value]
    assert reads_state and not any(reads_state)


def test_written_cart_alerts_can_be_withdrawn(spark, tmp_path, reads_state):
    assert (
        repair.withdraw_cart_alerts(
            run_cart_and_late_buy(spark, tmp_path, carts.start_cart_alerts)
        )
        == 1
    )
    assert reads_state and not any(reads_state)
