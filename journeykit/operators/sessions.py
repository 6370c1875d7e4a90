"""Sessionization: build sessions, assign events to them and compute session statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeykit.functions.behaviors import (
    flag_counts,
    merge_session_flags,
    session_flags,
)
from journeykit.functions.clock import utc_hour, to_utc_time
from journeykit.functions.columns import parse_expressions
from journeykit.operators.skew import SkewDetector, salted_join
from journeykit.operators.timeline import (
    BY_GAP,
    SUPPLIED,
    Timeline,
    number_sessions,
    cumulative_window,
    with_chunks,
    with_slices,
)
from journeykit.sizing import bounded_tasks, fits_one_task
from journeykit.sources.scratch import materialize

COMPARED_GAPS_MINUTES = (5, 15, 30, 60, 120)


def event_aggregates(timeline: Timeline) -> list[Column]:
    """Return aggregate expressions for the time range, event count and flags of a group of events."""
    return [*timeline.span(), F.count("*").alias("raw_length"), *session_flags()]


def merge_aggregates() -> list[Column]:
    """Return aggregate expressions that merge the ``event_aggregates`` of a session's slices or chunks."""
    aggregates = parse_expressions(
        "min(first_at) AS first_at",
        "max(last_at) AS last_at",
        "sum(raw_length) AS raw_length",
    )
    return [*aggregates, *merge_session_flags()]


def _session_id(timeline: Timeline) -> Column:
    """Build the ``<user>_<number>`` id, zero-padding the number to three digits without truncation: 7_001, 7_1000."""
    padded_number = (
        "if(session_no < 100, lpad(string(session_no), 3, '0'), string(session_no))"
    )
    return F.expr(f"concat(string(`{timeline.owner}`), '_', {padded_number})")


def with_session_attributes(sessions: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the session id, UTC start and end times, start hour and duration to session-level aggregates."""
    first_at = F.col("first_at")
    last_at = F.col("last_at")
    resolution = timeline.ticks_per_second
    return sessions.withColumns(
        {
            "session_id": (
                F.col("session_id")
                if timeline.owner == "session_id"
                else _session_id(timeline)
            ),
            "session_start": to_utc_time(first_at, resolution),
            "session_end": to_utc_time(last_at, resolution),
            "start_hour": utc_hour(first_at, resolution),
            "duration_minutes": (last_at - first_at) / timeline.ticks_per_minute,
        }
    )


def aggregate_slices(events: DataFrame, timeline: Timeline) -> DataFrame:
    """Aggregate events to one row per slice. Map-side aggregation keeps high-volume users from causing skew."""
    return (
        with_slices(events, timeline)
        .groupBy(*timeline.piece_key)
        .agg(*event_aggregates(timeline))
    )


def build_sessions(events: DataFrame, timeline: Timeline = BY_GAP) -> DataFrame:
    """Return one row per session with its id, times, length and flags.

    This does not sort the events. ``paths.session_summary`` adds the path, at the cost of a sort.
    """
    slices = number_sessions(aggregate_slices(events, timeline), timeline)
    return with_session_attributes(
        slices.groupBy(timeline.owner, "session_no").agg(*merge_aggregates()), timeline
    )


def supplied_sessions(events: DataFrame) -> DataFrame:
    """Like ``build_sessions``, for events that have a ``session_id``. Each session is attributed to its first user."""
    first_user = F.min_by("user_id", F.struct(*SUPPLIED.order(events))).alias("user_id")
    return with_session_attributes(
        events.groupBy("session_id").agg(first_user, *event_aggregates(SUPPLIED)),
        SUPPLIED,
    )


def sessionize(events: DataFrame, timeline: Timeline = BY_GAP) -> DataFrame:
    """Add ``ts``, ``gap_minutes``, ``new_session`` and ``session_id`` to every event.

    Events are shuffled and sorted once, by chunk, for both the window and the join to the numbered
    chunks. The join supplies the session id and the timestamp preceding each chunk's first event.
    """
    chunks = with_chunks(events, timeline)
    event_time = F.col(timeline.clock)
    numbered = number_sessions(
        chunks.groupBy(*timeline.piece_key).agg(*timeline.span()), timeline
    )
    session_lookup = numbered.select(
        *timeline.piece_key, "previous_at", _session_id(timeline).alias("session_id")
    )
    lagged = chunks.withColumn(
        "previous_in_piece", F.lag(event_time).over(timeline.within_piece(events))
    )
    previous_at = F.coalesce("previous_in_piece", "previous_at")
    sessionized = (
        lagged.drop("session_id")
        .join(session_lookup, timeline.piece_key)
        .withColumns(
            {
                "ts": to_utc_time(event_time, timeline.ticks_per_second),
                "gap_minutes": (event_time - previous_at) / timeline.ticks_per_minute,
                "new_session": timeline.is_border(previous_at, event_time),
            }
        )
    )
    return sessionized.drop("slice", "part", "previous_in_piece", "previous_at")


def event_gaps(events: DataFrame, timeline: Timeline = BY_GAP) -> DataFrame:
    """Add ``gap_minutes``, the time since the user's previous event (null for the first event)."""
    return sessionize(events, timeline).select(*events.columns, "gap_minutes")


def join_sessions(
    events: DataFrame,
    sessions: DataFrame,
    columns: Sequence[str],
    timeline: Timeline = BY_GAP,
    skew_detector: SkewDetector | None = None,
) -> DataFrame:
    """Join session columns onto each event, dropping events whose session is not in ``sessions``.

    The sessions must come from the same log and timeline. A session covers consecutive slices
    and shares none with another, so this is an equi-join, not a range join. Pass the events'
    ``skewed_slice_detector`` as ``skew_detector`` to reuse its result.
    """
    session_slices = F.sequence(
        timeline.slice_of(F.col("first_at")), timeline.slice_of(F.col("last_at"))
    )
    session_lookup = sessions.select(
        timeline.owner, F.explode(session_slices).alias("slice"), *columns
    )
    joined = salted_join(
        with_slices(events, timeline),
        session_lookup,
        [timeline.owner, "slice"],
        search=skew_detector,
    )
    return joined.select(*events.columns, *columns)


def session_stats(sessions: DataFrame) -> DataFrame:
    """Return one row with the session count, length statistics and counts of cart, favourite and buy sessions.

    The exact median keeps a count per distinct length, and n events give at most sqrt(2n) distinct lengths.
    """
    stats = sessions.agg(
        F.count("*").alias("n_sessions"),
        F.min("raw_length").alias("min_length"),
        F.avg("raw_length").alias("mean_length"),
        F.median("raw_length").alias("median_length"),
        F.max("raw_length").alias("max_length"),
        *flag_counts("cart", "fav", "buy"),
    )
    return stats.withColumn("buy_share", F.try_divide("n_buy_sessions", "n_sessions"))


def gap_sensitivity(
    events: DataFrame, gaps_minutes: Sequence[int] = COMPARED_GAPS_MINUTES
) -> DataFrame:
    """Return one row of session, funnel and cart abandonment metrics per inactivity gap.

    Slices for the shortest gap are reused for the longer ones, so the log is read and shuffled once. Sessions are
    counted in one pass over the slices, without being held in memory. For a large log, the result is computed eagerly.
    """
    gaps = sorted(set(gaps_minutes))
    min_gap_timeline = Timeline(gaps[0])
    slice_window = min_gap_timeline.across_pieces()
    first_at = F.col("first_at")
    last_at = F.col("last_at")

    def latest_slice_start(condition: Column) -> Column:
        return F.max(F.when(condition, first_at)).over(cumulative_window(slice_window))

    slices = aggregate_slices(events, min_gap_timeline).withColumns(
        {
            "previous_at": F.lag(last_at).over(slice_window),
            "next_at": F.lead(first_at).over(slice_window),
            **{
                f"{name}_at": latest_slice_start(F.col(f"has_{name}"))
                for name in ("cart", "buy")
            },
        }
    )
    with_starts = slices.withColumns(
        {
            f"start_{gap}": latest_slice_start(
                Timeline(gap).is_border(F.col("previous_at"), first_at)
            )
            for gap in gaps
        }
    )

    def build_gap_metrics(gap: int) -> Column:
        start = F.col(f"start_{gap}")
        is_session_end = Timeline(gap).is_border(last_at, F.col("next_at"))
        has_cart, has_buy = (
            F.coalesce(F.col(f"{name}_at") >= start, F.lit(False))
            for name in ("cart", "buy")
        )
        n_sessions = F.count_if(is_session_end)
        return F.struct(
            F.lit(gap).cast("int").alias("gap_minutes"),
            n_sessions.alias("n_sessions"),
            F.count_if(is_session_end & has_cart).alias("n_cart_sessions"),
            F.count_if(is_session_end & has_buy).alias("n_buy_sessions"),
            F.count_if(is_session_end & has_cart & ~has_buy).alias("n_cart_abandoned"),
            F.try_divide(F.sum("raw_length"), n_sessions).alias("avg_session_len"),
            (F.avg(F.when(is_session_end, last_at - start)) / 60).alias(
                "avg_duration_min"
            ),
        )

    per_gap = with_starts.agg(
        F.array(*map(build_gap_metrics, gaps)).alias("gaps")
    ).select(F.inline("gaps"))
    if fits_one_task(events):
        return per_gap
    with bounded_tasks(events.sparkSession):
        return materialize(per_gap)
