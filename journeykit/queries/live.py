"""Streaming jobs run as backfills: each replays the recorded input and returns the job's final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from journeykit.plans.layout import LOG
from journeykit.sources.catalog import read_input
from journeykit.sources.raw_csv import RAW_SCHEMA
from journeykit.sources.scratch import create_scratch_folder
from journeykit.sources.tables import read_table
from journeykit.streaming import carts, counters, ledger, repair, sessions
from journeykit.streaming.raw_files import start_raw_ingest
from journeykit.streaming.replay import (
    DELIVERIES,
    LANDING,
    StreamJob,
    replay_feed,
    replay_files,
)
from journeykit.streaming.sinks import StreamOutput
from journeykit.streaming.windowed import (
    excluded_events_table_name,
    report_excluded_events,
)


def _open_output(spark: SparkSession, output: str | None) -> StreamOutput:
    return StreamOutput(spark, output or create_scratch_folder(spark, "stream"))


def _backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    job: StreamJob,
    deliveries: int,
) -> StreamOutput:
    tables = _open_output(spark, output)
    replay_feed(read_input(spark, data_dir, "behavior_feed"), job, tables, deliveries)
    return tables


def stream_raw_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Ingest raw CSV files as they arrive, processing each line exactly once."""
    tables = _open_output(spark, output)
    job = partial(start_raw_ingest, archive=tables.path(LANDING))
    replay_files(read_input(spark, data_dir, "raw_log_lines"), job, tables, deliveries)
    return tables.read(LOG, RAW_SCHEMA)


def stream_event_ledger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Audit every feed row: deduplicate accepted events and store rejected ones separately with a reason."""
    return ledger.read_ledger(
        _backfill(spark, data_dir, output, ledger.start_event_ledger, deliveries)
    )


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Sessionize the feed and emit each session with its compressed path once it closes."""
    tables = _backfill(spark, data_dir, output, sessions.start_sessions, deliveries)
    report_excluded_events(tables, sessions.SESSIONS)
    return tables.read(sessions.SESSIONS)


def repair_live_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Merge late-arriving events into the sessions already emitted by the stream."""
    tables = _backfill(spark, data_dir, output, sessions.start_sessions, deliveries)
    repair.correct_sessions(tables)
    return repair.repaired_sessions(tables)


def live_funnel_corrections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Return the hourly deltas that correct the streaming funnel for late-arriving events."""
    tables = _backfill(spark, data_dir, output, sessions.start_sessions, deliveries)
    repair.correct_sessions(tables)
    return repair.funnel_corrections(tables)


def stream_left_out_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Return the deduplicated events excluded from the streaming hourly funnel, each with a reason."""
    tables = _backfill(
        spark, data_dir, output, sessions.start_hourly_funnel, deliveries
    )
    return tables.read(excluded_events_table_name(sessions.HOURLY_FUNNEL))


def stream_loss_patterns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain an hourly session funnel with loss pattern counts."""
    tables = _backfill(
        spark, data_dir, output, sessions.start_hourly_funnel, deliveries
    )
    return tables.read(sessions.HOURLY_FUNNEL).drop("batch_no")


def stream_cart_abandonment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
    lanes: int | None = None,
) -> DataFrame:
    """Emit an alert for each item added to a cart that the user does not buy within 30 minutes."""
    job = partial(
        carts.start_cart_alerts,
        lanes=lanes
        or carts.estimate_salt_buckets(read_input(spark, data_dir, "behavior_feed")),
    )
    return _backfill(spark, data_dir, output, job, deliveries).read(carts.CART_ALERTS)


def withdrawn_cart_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Return the false-positive cart alerts caused by late-arriving purchase events."""
    tables = _open_output(spark, output)
    stream_cart_abandonment(spark, data_dir, tables.root, deliveries)
    repair.withdraw_cart_alerts(tables)
    return read_table(spark, tables.path(repair.WITHDRAWN_ALERTS))


def stream_daily_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain daily event and behaviour counts, regardless of how late events arrive."""
    return _backfill(
        spark, data_dir, output, counters.start_daily_events, deliveries
    ).read(counters.DAILY_EVENTS)


def stream_user_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Update each user's segment as their view and purchase counts change."""
    tables = _backfill(
        spark, data_dir, output, counters.start_user_segments, deliveries
    )
    return tables.read(counters.USER_SEGMENTS)


def stream_distribution_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Monitor the feed's behaviour distribution in sliding windows and flag drift from the expected shares."""
    return _backfill(
        spark, data_dir, output, counters.start_mix_watch, deliveries
    ).read(counters.MIX_WINDOWS)
