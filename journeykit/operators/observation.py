"""Detect a log's main observation window, tolerating outlier timestamps from incorrect clocks.

The window starts at the *anchor*: the UTC midnight at or before the 1% quantile of event times.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeykit.definitions import FEATURE_DAYS, WINDOW_DAYS
from journeykit.functions.clock import (
    DAY_SECONDS,
    epoch_day_to_date,
    epoch_day,
    to_utc_time,
)
from journeykit.functions.columns import floor_div, total
from journeykit.operators.timeline import cumulative_window

ANCHOR_PERCENTILE = 1


@dataclass(frozen=True)
class ObservationWindow:
    """The window start, feature cutoff and end of the label period, in Unix seconds."""

    anchor: int
    feature_cutoff: int
    label_end: int


def _daily_counts_with_anchor(events: DataFrame) -> DataFrame:
    """Return one row per UTC ``day`` with its event count and the log's ``anchor_day``.

    Only the quantile's date is needed, so it can be computed exactly without sorting events. If the
    two events around it share a day, that is the date. Otherwise it is interpolated between the last
    event of one day and the first of the next. The unpartitioned windows run over daily aggregates:
    under 50,000 rows for 32-bit timestamps.
    """
    daily_counts = events.groupBy(epoch_day("epoch_s").alias("day")).agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("epoch_s") % DAY_SECONDS == 0).alias("n_at_midnight"),
        F.min("epoch_s").alias("first_at"),
        F.max("epoch_s").alias("last_at"),
    )
    global_window = Window.partitionBy()
    cumulative_counts = daily_counts.withColumns(
        {
            "seen": F.sum("n_events").over(cumulative_window(Window.orderBy("day"))),
            "hundredths": (F.sum("n_events").over(global_window) - 1)
            * ANCHOR_PERCENTILE,
            "next_at": F.lead("first_at").over(Window.orderBy("day")),
        }
    )
    running_count = F.col("seen")
    last_at = F.col("last_at")
    rank = floor_div("hundredths", 100)
    offset = floor_div(
        (F.coalesce("next_at", last_at) - last_at) * (F.col("hundredths") % 100), 100
    )
    candidate = F.when(rank == running_count - 1, epoch_day(last_at + offset)).when(
        rank < running_count, F.col("day")
    )
    return cumulative_counts.withColumn(
        "anchor_day", F.min(candidate).over(global_window)
    )


def observation_window(events: DataFrame) -> ObservationWindow:
    """Compute the window eagerly so downstream filters use literals and are pushed down to the scan."""
    anchor = (
        _daily_counts_with_anchor(events).agg(F.max("anchor_day")).first()[0] or 0
    ) * DAY_SECONDS
    return ObservationWindow(
        anchor, anchor + FEATURE_DAYS * DAY_SECONDS, anchor + WINDOW_DAYS * DAY_SECONDS
    )


def window_anchor(events: DataFrame) -> DataFrame:
    """Return one row with the window's dates and event counts before, inside (bounds inclusive) and after it."""
    anchor = F.max("anchor_day")
    day_offset = F.col("day") - F.col("anchor_day")
    n_events = F.col("n_events")
    n_before = F.when(day_offset < 0, n_events).otherwise(0)
    n_after = (
        F.when(day_offset > WINDOW_DAYS, n_events)
        .when(day_offset == WINDOW_DAYS, n_events - F.col("n_at_midnight"))
        .otherwise(0)
    )

    def midnight_after(days: int) -> Column:
        return to_utc_time((anchor + days) * DAY_SECONDS)

    return _daily_counts_with_anchor(events).agg(
        epoch_day_to_date(anchor).alias("anchor_date"),
        midnight_after(FEATURE_DAYS).alias("feature_cutoff"),
        midnight_after(WINDOW_DAYS).alias("label_end"),
        total(n_before).alias("n_before"),
        total(n_events - n_before - n_after).alias("n_inside"),
        total(n_after).alias("n_after"),
    )


def daily_events(events: DataFrame) -> DataFrame:
    """Count events per UTC date, starting at the anchor. Dates without events are omitted."""
    daily_counts = _daily_counts_with_anchor(events).filter(
        F.col("day") >= F.col("anchor_day")
    )
    return daily_counts.select(epoch_day_to_date("day").alias("event_date"), "n_events")
