"""Sessionize the live feed and aggregate the sessions into an hourly funnel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from journeykit.definitions import LOSS_PATTERNS, SESSION_GAP_MINUTES
from journeykit.functions.behaviors import (
    flag_counts,
    loss_counts,
    merge_session_flags,
    session_flags,
)
from journeykit.functions.clock import HOUR_SECONDS, to_utc_time
from journeykit.functions.columns import floor_div
from journeykit.operators.paths import session_summary
from journeykit.operators.sessions import join_sessions
from journeykit.streaming.feed import ARRIVAL_GRACE_SECONDS, event_seconds
from journeykit.streaming.sinks import StreamOutput
from journeykit.streaming.windowed import WindowedJob

SESSIONS = "sessions"
HOURLY_FUNNEL = "hourly_funnel"

SESSION_COLUMNS = (
    *("user_id", "session_start", "session_end", "raw_length"),
    *("has_buy", "has_cart", "has_fav", "compressed_sequence"),
)


def closed_sessions(events: DataFrame) -> DataFrame:
    """Emit each session's user, time range and flags once the watermark passes its end, then evict its state.

    State rows have a fixed size and are unaffected by duplicate events. Events are pre-aggregated
    per second to limit the rows that a high-volume account sends to its session window.
    """
    flags_per_second = events.groupBy("user_id", "event_time").agg(*session_flags())
    by_session = flags_per_second.groupBy(
        "user_id", F.session_window("event_time", f"{SESSION_GAP_MINUTES} minutes")
    )
    epoch_s = event_seconds("event_time")
    return by_session.agg(
        F.min(epoch_s).alias("first_at"),
        F.max(epoch_s).alias("last_at"),
        *merge_session_flags(),
    )


def sessions_job(
    output: StreamOutput, slack_seconds: int = ARRIVAL_GRACE_SECONDS
) -> WindowedJob:
    """Create the ``sessions`` job, which persists the event columns needed to build session paths."""
    return WindowedJob(
        SESSIONS,
        output,
        slack_seconds,
        remembered=("user_id", "behavior_type", "epoch_s"),
    )


def session_events(job: WindowedJob, sessions: DataFrame) -> DataFrame:
    """Return the distinct events that the job counted in the given ``(user_id, first_at, last_at)`` sessions."""
    events = job.counted_events(sessions.select("first_at", "last_at"))
    candidates = join_sessions(events, sessions, ["first_at", "last_at"])
    return (
        candidates.filter("epoch_s BETWEEN first_at AND last_at")
        .select(events.columns)
        .distinct()
    )


def start_sessions(
    feed: DataFrame, output: StreamOutput, slack_seconds: int = ARRIVAL_GRACE_SECONDS
) -> list[StreamingQuery]:
    """Append closed sessions to ``sessions`` and excluded events to ``sessions_left_out``.

    Paths are not kept in the state store. Events are buffered in the ``sessions_events`` table, and each path is
    built in chunks when its session closes. A batch reads only the hour partitions of the sessions that it closes.
    """
    job = sessions_job(output, slack_seconds)

    def write_batch(sessions: DataFrame, batch_id: int) -> None:
        output.append_batch(
            SESSIONS,
            session_summary(session_events(job, sessions)).select(*SESSION_COLUMNS),
            batch_id,
        )

    return [job.start(feed, closed_sessions, write_batch)]


def start_hourly_funnel(
    feed: DataFrame, output: StreamOutput, slack_seconds: int = ARRIVAL_GRACE_SECONDS
) -> list[StreamingQuery]:
    """Update ``hourly_funnel`` as sessions close, counting each in the UTC hour in which it started."""

    def update_counts(sessions: DataFrame, batch_id: int) -> None:
        hour_start = to_utc_time(
            floor_div("first_at", HOUR_SECONDS) * HOUR_SECONDS
        ).alias("hour_start")
        increments = sessions.groupBy(hour_start).agg(
            F.count("*").alias("n_sessions"),
            *flag_counts("cart", "buy"),
            *loss_counts(*LOSS_PATTERNS),
        )
        output.add_counts(HOURLY_FUNNEL, increments, "hour_start", batch_id)

    return [
        WindowedJob(HOURLY_FUNNEL, output, slack_seconds).start(
            feed, closed_sessions, update_counts
        )
    ]
