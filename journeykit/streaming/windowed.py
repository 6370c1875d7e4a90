"""Shared logic for windowed streaming jobs: every ingested event is either counted or excluded, exactly once.

Spark drops rows that arrive behind the watermark because their window state has been evicted. These jobs therefore
also pass the raw rows through unaggregated, and write those excluded from the windows to a side table.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from journeykit.functions.clock import epoch_seconds
from journeykit.operators.shapes import union_by_name
from journeykit.sources.catalog import SCHEMAS
from journeykit.sources.files import exists
from journeykit.streaming.feed import (
    ACCEPTED,
    drop_end_marker,
    on_time_events,
    status,
    watermark_second,
)
from journeykit.streaming.hourly_table import HourlyTable
from journeykit.streaming.sinks import StreamOutput

logger = logging.getLogger(__name__)

# Exclusion reason for an event that arrived on time, but in a file that landed after its window had closed.
BEHIND_WATERMARK = "behind_watermark"


def excluded_events_table_name(job_name: str) -> str:
    """Return the name of a job's excluded events table, which has the feed's columns and a ``reason``."""
    return f"{job_name}_left_out"


def report_excluded_events(output: StreamOutput, job_name: str) -> dict[str, int]:
    """Log and return the number of events a job has excluded so far, by reason."""
    counts = {}
    table = excluded_events_table_name(job_name)
    if exists(output.spark, output.path(table)):
        counts = dict(
            output.read(table, StructType().add("reason", "string"))
            .groupBy("reason")
            .count()
            .collect()
        )
    logger.info("events left out of the %s: %s", job_name, counts)
    return counts


@dataclass(frozen=True)
class WindowedJob:
    """A streaming job that computes windowed aggregations over the feed's on-time events.

    Attributes:
        slack_seconds: Allowed lateness for input files. Windows close that much later.
        remembered: Feed columns that ``counted_events`` returns in addition to the event ID.
    """

    name: str
    output: StreamOutput
    slack_seconds: int
    remembered: Sequence[str] = ()

    def start(
        self,
        feed: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        sink: Callable[[DataFrame, int], None],
        expiry: Column | None = None,
    ) -> StreamingQuery:
        """Apply ``aggregate`` to the on-time events, pass each result batch to ``sink``, and record excluded events.

        ``expiry`` is the watermark, in epoch seconds, at which ``aggregate`` drops an event (default: its event time).
        """
        expiry = F.col("epoch_s") if expiry is None else expiry

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            raw, closed = (
                batch_df.filter(F.col(tag).isNotNull()).select(f"{tag}.*")
                for tag in ("landed", "closed")
            )
            is_open = expiry > watermark_second(
                self.output.watermark_before(self.name, batch_no)
            )
            self._account_for(
                raw.withColumn("counted", (status() == ACCEPTED) & is_open), batch_no
            )
            sink(closed, batch_no)

        # Union raw events and closed windows into one query so that they share micro-batches and a watermark.
        streams = {
            "landed": drop_end_marker(feed),
            "closed": aggregate(on_time_events(feed, self.slack_seconds)),
        }
        combined_df = union_by_name(
            df.select(F.struct("*").alias(tag)) for tag, df in streams.items()
        )
        return self.output.each_stored_batch(self.name, combined_df, process_batch)

    def counted_events(self, time_ranges: DataFrame) -> DataFrame:
        """Return the counted events in each time range. May include duplicates and events outside the ranges."""
        return (
            self._events(time_ranges)
            .read(time_ranges)
            .filter("counted")
            .select("event_id", *self.remembered)
        )

    def _events(self, batch_df: DataFrame) -> HourlyTable:
        """Return the event table. Events with bad or null timestamps use arrival time to limit partitions per batch."""
        full_schema = StructType.fromDDL(f"{SCHEMAS['behavior_feed']}, counted BOOLEAN")
        schema = StructType(
            [full_schema[name] for name in ("event_id", *self.remembered, "counted")]
        )
        partition_time = F.when(status() == ACCEPTED, F.col("epoch_s")).otherwise(
            epoch_seconds("arrived_at")
        )
        return HourlyTable(
            batch_df.sparkSession,
            self.output.path(f"{self.name}_events"),
            schema,
            partition_time,
        )

    def _account_for(self, batch_df: DataFrame, batch_no: int) -> None:
        event_table = self._events(batch_df)
        reason = F.coalesce(
            F.nullif(status(), F.lit(ACCEPTED)), F.lit(BEHIND_WATERMARK)
        )
        excluded = event_table.unseen(
            batch_df.filter("NOT counted").drop("counted"), batch_no
        ).distinct()
        self.output.append_batch(
            excluded_events_table_name(self.name),
            excluded.withColumn("reason", reason),
            batch_no,
        )
        event_table.append(batch_df, batch_no)
