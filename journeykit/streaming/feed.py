"""The live feed: Parquet files that arrive in a landing folder in ``arrived_at`` order.

Delivery is at-least-once, and a redelivered row is an exact duplicate. A watermark only advances
when newer rows arrive, so a finished feed is closed with an end-of-feed marker row. This flushes the
sessions, carts and windows that are still open.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from journeykit.functions.behaviors import is_valid_event
from journeykit.functions.clock import DAY_SECONDS, exact_epoch_seconds, to_epoch_s
from journeykit.operators.shapes import create_literal_df
from journeykit.sources.catalog import SCHEMAS
from journeykit.sources.files import UNLIMITED_FILE_AGE

# An event is on time if its arrival delay is between zero and this limit, inclusive.
MAX_LATENESS_SECONDS = 7200

# Default grace period that windowed jobs allow for out-of-order files.
ARRIVAL_GRACE_SECONDS = 300

ACCEPTED = "accepted"
INCOMPLETE = "incomplete"
EARLY = "early"
LATE = "late"

_END_OF_FEED_MARKER = "end_of_feed"
_END_OF_FEED_EPOCH_S = to_epoch_s("9000-01-01")

# The watermark starts at 1970 and drops anything earlier, so ``event_time`` is shifted forward enough to make
# any signed 32-bit timestamp positive. The offset is a whole number of days to keep window boundaries aligned.
_EVENT_TIME_OFFSET_SECONDS = 25_000 * DAY_SECONDS


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder as a stream, regardless of file age."""
    reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    return reader.schema(
        f"{SCHEMAS['behavior_feed']}, {_END_OF_FEED_MARKER} BOOLEAN"
    ).parquet(folder)


def close_feed(spark: SparkSession, folder: str) -> None:
    """Write the end-of-feed marker to tell consumers of the folder that no more data will arrive."""
    create_literal_df(spark, f"{_END_OF_FEED_MARKER} BOOLEAN", [(True,)]).write.mode(
        "append"
    ).parquet(folder)


def drop_end_marker(feed: DataFrame) -> DataFrame:
    """Remove the end-of-feed marker row and column."""
    return feed.filter(F.col(_END_OF_FEED_MARKER).isNull()).drop(_END_OF_FEED_MARKER)


def delay_seconds() -> Column:
    """Return the seconds from event time to arrival, as a decimal with microsecond precision."""
    return exact_epoch_seconds("arrived_at") - F.col("epoch_s")


def status() -> Column:
    """Classify a row as ``accepted`` (a valid, on-time event), ``incomplete``, ``early`` or ``late``."""
    timing_status = F.when(delay_seconds() < 0, EARLY).when(
        delay_seconds() > MAX_LATENESS_SECONDS, LATE
    )
    return F.when(
        is_valid_event() & F.col("arrived_at").isNotNull(),
        timing_status.otherwise(ACCEPTED),
    ).otherwise(INCOMPLETE)


def on_time_events(
    feed: DataFrame, slack_seconds: int = ARRIVAL_GRACE_SECONDS
) -> DataFrame:
    """Return on-time events, including duplicates, with an event-time watermark.

    Lateness depends only on a row's event and arrival times. If files are at most ``slack_seconds`` out of order,
    the watermark drops nothing, so results do not depend on batch boundaries. A bad clock set to 2038 cannot
    advance the watermark. The end marker advances it past all events. Read ``event_time`` with ``event_seconds``.
    """
    if slack_seconds < 1:
        raise ValueError(
            "the slack must be at least a second, since files can end in the middle of one"
        )
    shifted_epoch_s = F.when(
        F.col(_END_OF_FEED_MARKER), _END_OF_FEED_EPOCH_S
    ).otherwise(F.col("epoch_s") + _EVENT_TIME_OFFSET_SECONDS)
    timestamped = feed.filter(
        (status() == ACCEPTED) | F.col(_END_OF_FEED_MARKER)
    ).withColumn("event_time", F.timestamp_seconds(shifted_epoch_s))
    watermarked = timestamped.withWatermark(
        "event_time", f"{MAX_LATENESS_SECONDS + slack_seconds} seconds"
    )
    # observe() blocks predicate pushdown, which would otherwise filter out the marker before the watermark sees it.
    observed = watermarked.observe("feed", F.count("event_id").alias("rows_accepted"))
    return drop_end_marker(observed)


def deduplicate_within_watermark(events: DataFrame) -> DataFrame:
    """Deduplicate watermarked events. An ID is evicted from state once the watermark passes its event time."""
    return events.dropDuplicates(["event_id", "event_time"])


def event_seconds(column_name: str) -> Column:
    """Convert ``event_time``, or a window boundary derived from it, to Unix seconds with the offset removed."""
    return F.unix_seconds(column_name) - _EVENT_TIME_OFFSET_SECONDS


def watermark_second(watermark_ms: int) -> int:
    """Convert a watermark on ``event_time`` to Unix seconds with the offset removed."""
    return watermark_ms // 1000 - _EVENT_TIME_OFFSET_SECONDS
