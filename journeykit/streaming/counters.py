"""Streaming aggregations over the feed: daily event counts, user segments and the behaviour distribution."""

import operator
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from journeykit.definitions import BEHAVIORS, EXPECTED_BEHAVIOR_PCT
from journeykit.functions.behaviors import behavior_counts, segment, exceeds_tolerance
from journeykit.functions.clock import (
    epoch_day_to_date,
    epoch_day,
    epoch_seconds,
    to_utc_time,
)
from journeykit.functions.columns import percent
from journeykit.streaming.feed import (
    ARRIVAL_GRACE_SECONDS,
    event_seconds,
    deduplicate_within_watermark,
)
from journeykit.streaming.hourly_table import HourlyTable
from journeykit.streaming.sinks import StreamOutput
from journeykit.streaming.windowed import WindowedJob

DAILY_EVENTS = "daily_events"
USER_SEGMENTS = "user_segments"
MIX_WINDOWS = "mix_windows"


def _start_deduplicated_query(
    name: str,
    stream: DataFrame,
    output: StreamOutput,
    write_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Pass each micro-batch to ``write_batch``, deduplicated across batches however late or out of order rows arrive.

    A watermark cannot guarantee that. Processed IDs are stored in ``<name>_ids``, partitioned by arrival
    hour. Duplicates share an arrival time, so each batch is checked only against its own time range.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        path = output.path(f"{name}_ids")
        schema = batch_df.select("event_id").schema
        seen_ids = HourlyTable(
            batch_df.sparkSession, path, schema, epoch_seconds("arrived_at")
        )
        write_batch(
            seen_ids.unseen(batch_df, batch_id).dropDuplicates(["event_id"]), batch_id
        )
        seen_ids.append(batch_df, batch_id)

    return output.each_batch(name, stream, process_batch)


def start_daily_events(feed: DataFrame, output: StreamOutput) -> list[StreamingQuery]:
    """Incrementally update ``daily_events``. Days are never finalized, so late rows are always counted."""

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        by_day = batch_df.groupBy(
            epoch_day_to_date(epoch_day("epoch_s")).alias("event_date")
        )
        increments = by_day.agg(
            F.count("*").alias("n_events"), *behavior_counts(*BEHAVIORS)
        )
        output.add_counts(DAILY_EVENTS, increments, "event_date", batch_id)

    return [
        _start_deduplicated_query(
            DAILY_EVENTS,
            feed.filter(F.col("epoch_s").isNotNull()),
            output,
            update_counts,
        )
    ]


def start_user_segments(feed: DataFrame, output: StreamOutput) -> list[StreamingQuery]:
    """Incrementally update ``user_segments``. Each micro-batch writes only the users that it contains."""

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        increments = (
            batch_df.groupBy("user_id")
            .agg(*behavior_counts("pv", "buy"))
            .withColumnRenamed("n_buy", "n_buys")
        )
        output.add_counts(
            USER_SEGMENTS,
            increments,
            "user_id",
            batch_id,
            {"segment": segment("n_pv", "n_buys")},
        )

    return [
        _start_deduplicated_query(
            USER_SEGMENTS,
            feed.filter(F.col("user_id").isNotNull()),
            output,
            update_counts,
        )
    ]


def sliding_behavior_distribution(
    events: DataFrame, window_duration: str = "6 hours", slide_duration: str = "1 hour"
) -> DataFrame:
    """Compute behaviour percentages per sliding event-time window and flag deviations from the expected values."""
    by_window = events.groupBy(F.window("event_time", window_duration, slide_duration))
    deviation_flags = (
        exceeds_tolerance(expected, f"n_{name}", "n_events")
        for name, expected in EXPECTED_BEHAVIOR_PCT.items()
    )
    return by_window.agg(
        F.count("*").alias("n_events"), *behavior_counts(*BEHAVIORS)
    ).select(
        to_utc_time(event_seconds("window.start")).alias("window_start"),
        "n_events",
        *(percent(f"n_{name}", "n_events").alias(f"{name}_pct") for name in BEHAVIORS),
        reduce(operator.or_, deviation_flags).alias("deviates"),
    )


def start_mix_watch(
    feed: DataFrame, output: StreamOutput, slack_seconds: int = ARRIVAL_GRACE_SECONDS
) -> list[StreamingQuery]:
    """Append each six-hour window's behaviour distribution to ``mix_windows`` once the window closes."""
    job = WindowedJob(MIX_WINDOWS, output, slack_seconds)
    write_batch = partial(output.append_batch, MIX_WINDOWS)
    return [
        job.start(
            feed,
            lambda events: sliding_behavior_distribution(
                deduplicate_within_watermark(events)
            ),
            write_batch,
        )
    ]
