"""Sessionization and session-level summaries and statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeykit.definitions import SESSION_GAP_MINUTES
from journeykit.functions.clock import MICROS_PER_SECOND, epoch_micros
from journeykit.operators import paths, sessions, sketches
from journeykit.operators.quality import invariant_checks
from journeykit.operators.timeline import Timeline
from journeykit.queries.common import (
    export_events,
    log_events,
    log_sessions,
    open_workspace,
)
from journeykit.sources.catalog import read_input


def sessionize_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gap_minutes: float = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Write each event with its session ID and the gap since the user's previous event, and read them back."""
    workspace = open_workspace(spark, output)
    events = log_events(spark, data_dir).select(
        "event_id", "user_id", "behavior_type", "epoch_s"
    )
    sessionized = sessions.sessionize(events, Timeline(gap_minutes)).select(
        "event_id",
        "user_id",
        "behavior_type",
        "ts",
        "gap_minutes",
        "new_session",
        "session_id",
    )
    workspace.write("sessionized_events", sessionized)
    return workspace.read("sessionized_events")


def session_summary(
    spark: SparkSession, data_dir: str, gap_minutes: float = SESSION_GAP_MINUTES
) -> DataFrame:
    """Summarise each session: start time, behaviour flags, length, duration and compressed path."""
    return paths.session_summary(
        log_events(spark, data_dir), Timeline(gap_minutes)
    ).select(
        "session_id",
        "user_id",
        "session_start",
        "start_hour",
        "has_buy",
        "has_cart",
        "has_fav",
        "raw_length",
        "duration_minutes",
        "compressed_sequence",
        "compressed_length",
    )


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count, length statistics and counts of cart, favourite and purchase sessions."""
    return sessions.session_stats(log_sessions(spark, data_dir))


def session_invariant_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that compression never lengthens a path and that every non-buying session has a loss pattern."""
    return invariant_checks(paths.path_lengths(log_events(spark, data_dir)))


def session_gap_sensitivity(
    spark: SparkSession,
    data_dir: str,
    gaps_minutes: Sequence[int] = sessions.COMPARED_GAPS_MINUTES,
) -> DataFrame:
    """Compare session, funnel and cart abandonment metrics across inactivity gap thresholds."""
    return sessions.gap_sensitivity(log_events(spark, data_dir), gaps_minutes)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of session length, session duration and the time between events."""
    return sketches.session_quantiles(log_events(spark, data_dir))


def generic_event_paths(
    spark: SparkSession, data_dir: str, gap_minutes: float = 720
) -> DataFrame:
    """Build sessions and paths from another application's event log with microsecond timestamps."""
    valid_rows = read_input(spark, data_dir, "events").dropna(
        subset=["user_id", "ts", "event_type"]
    )
    events = valid_rows.select(
        "event_id",
        "user_id",
        F.col("event_type").alias("behavior_type"),
        epoch_micros("ts").alias("epoch_us"),
    )
    timeline = Timeline(
        gap_minutes, clock="epoch_us", ticks_per_second=MICROS_PER_SECOND
    )
    return paths.session_summary(events, timeline).select(
        "session_id",
        "user_id",
        "session_start",
        "raw_length",
        "duration_minutes",
        "compressed_sequence",
    )


def export_session_sequences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the raw and compressed paths of each tracker-assigned session as CSV, and read them back."""
    workspace = open_workspace(spark, output)
    sequences = paths.supplied_session_summary(export_events(spark, data_dir)).select(
        "session_id",
        "user_id",
        "has_buy",
        "has_cart",
        "has_fav",
        "raw_sequence",
        "compressed_sequence",
        "raw_length",
        "compressed_length",
    )
    workspace.write("session_sequences", sequences, "csv")
    return workspace.read("session_sequences")
