"""Order each user's events without putting the user's whole history into one task.

A window partitioned by user is the standard way to sessionize, but a shared guest account or
a crawler then causes a straggler task. To avoid this skew, each history is split first:

* A *slice* is a user's events within one fixed time bucket as long as the session gap. No two
  of its events can be further apart than that gap, so a slice always lies within one session.
* A *chunk* (``piece`` in ``Timeline``) is a slice, or a run of consecutive events from a slice that
  is too large for one task. Plain aggregations are partially computed before the shuffle and need
  only slices; operations that depend on event order need chunks.

Events are processed per slice or chunk. Only one row for each then enters the window partitioned
by user, so its size depends on the time range covered, not on the user's event volume.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from journeykit.definitions import BEHAVIORS, SESSION_GAP_MINUTES
from journeykit.functions.columns import parse_expressions, floor_div
from journeykit.operators.skew import SkewDetector, crowded_keys, range_partition_blocks


@dataclass(frozen=True)
class Timeline:
    """Configuration for ordering a log's events and splitting them into sessions.

    Attributes:
        gap_minutes: Inactivity timeout. A strictly longer gap starts a new session; ``None`` disables it.
        owner: The column that events are partitioned by.
        clock: The integer event time column.
        ticks_per_second: The resolution of the event time column.
    """

    gap_minutes: float | None = SESSION_GAP_MINUTES
    owner: str = "user_id"
    clock: str = "epoch_s"
    ticks_per_second: int = 1

    def __post_init__(self) -> None:
        if self.gap_minutes is not None and self.gap_minutes < 0:
            raise ValueError("the session gap cannot be negative")

    @property
    def ticks_per_minute(self) -> int:
        """The number of clock ticks in a minute."""
        return 60 * self.ticks_per_second

    @property
    def piece_key(self) -> list[str]:
        """The columns that identify a slice or chunk."""
        return [self.owner, "slice", "part"]

    def _ticks(self, minutes: float) -> int:
        return int(Fraction(str(minutes)) * self.ticks_per_minute)

    def slice_of(self, event_time: Column) -> Column:
        """Return the number of the slice that contains an event time, given in ticks."""
        minutes = SESSION_GAP_MINUTES if self.gap_minutes is None else self.gap_minutes
        return floor_div(event_time, max(self._ticks(minutes), 1))

    def is_border(self, earlier: Column, later: Column) -> Column:
        """Return whether a session boundary lies between consecutive event times; null means no adjacent event."""
        gap = later - earlier
        if self.gap_minutes is None:
            return gap.isNull()
        return gap.isNull() | (gap > self._ticks(self.gap_minutes))

    def span(self) -> list[Column]:
        """Return aggregate expressions for the earliest (``first_at``) and latest (``last_at``) event time."""
        return parse_expressions(
            f"min(`{self.clock}`) AS first_at", f"max(`{self.clock}`) AS last_at"
        )

    def order(self, events: DataFrame) -> list[Column]:
        """Return the sort keys: time, ``event_id``, then behaviour. Without ids, ties sort as pv, cart, fav, buy."""
        behavior = F.col("behavior_type")
        has_ids = "event_id" in events.columns
        tiebreaker = (
            F.col("event_id")
            if has_ids
            else F.array_position(F.lit(list(BEHAVIORS)), behavior)
        )
        return [F.col(self.clock), tiebreaker, behavior]

    def within_piece(self, events: DataFrame) -> WindowSpec:
        """Return an ordered window over the events of each chunk."""
        return Window.partitionBy(*self.piece_key).orderBy(*self.order(events))

    def across_pieces(self, *extra_keys: str) -> WindowSpec:
        """Return an ordered window over slices or chunks, partitioned by ``owner`` and ``extra_keys``."""
        return Window.partitionBy(self.owner, *extra_keys).orderBy("slice", "part")


# Sessionize by the default inactivity gap, or by tracker-supplied session ids.
BY_GAP = Timeline()
SUPPLIED = Timeline(gap_minutes=None, owner="session_id")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows up to and including the current one."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_slices(events: DataFrame, timeline: Timeline) -> DataFrame:
    """Add each event's ``slice`` and set ``part`` to 0."""
    return events.withColumns(
        {"slice": timeline.slice_of(F.col(timeline.clock)), "part": F.lit(0)}
    )


def skewed_slice_detector(events: DataFrame, timeline: Timeline) -> SkewDetector:
    """Return a detector for slices too large for one task. It is memoized, so plans that share it scan events once."""
    slice_key = [timeline.owner, "slice"]
    return cache(
        partial(
            crowded_keys, with_slices(events, timeline).select(*slice_key), slice_key
        )
    )


def with_chunks(
    events: DataFrame, timeline: Timeline, skew_detector: SkewDetector | None = None
) -> DataFrame:
    """Add each event's ``slice`` and ``part``, splitting only skewed slices into multiple parts."""
    sliced = with_slices(events, timeline)
    slice_key = [timeline.owner, "slice"]
    skewed_slices = (skew_detector or skewed_slice_detector(events, timeline))()
    if skewed_slices is None:
        return sliced
    skewed_events = sliced.join(skewed_slices, slice_key, "left_semi").drop("part")
    chunks = range_partition_blocks(
        skewed_events, [timeline.owner, *timeline.order(events)]
    )
    return sliced.join(skewed_slices, slice_key, "left_anti").unionByName(
        chunks.withColumnRenamed("block", "part")
    )


def number_sessions(chunks: DataFrame, timeline: Timeline) -> DataFrame:
    """Add a 1-based ``session_no`` and ``previous_at`` (the preceding ``last_at``) to aggregated slices or chunks."""
    window = timeline.across_pieces()
    lagged = chunks.withColumn("previous_at", F.lag("last_at").over(window))
    is_session_start = timeline.is_border(F.col("previous_at"), F.col("first_at"))
    return lagged.withColumn(
        "session_no", F.count_if(is_session_start).over(cumulative_window(window))
    )
