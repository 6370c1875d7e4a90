"""Event log preprocessing: timestamp normalization, filtering and type downcasting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, TimestampType

from journeykit.definitions import BEHAVIORS
from journeykit.functions.behaviors import is_valid_event
from journeykit.functions.clock import (
    TimeLike,
    epoch_seconds,
    parse_time,
    to_epoch_s,
    to_utc_time,
)
from journeykit.operators.shapes import explode_records

ID_COLUMNS = ("user_id", "item_id", "category_id")


def valid_events(log: DataFrame) -> DataFrame:
    """Keep rows that have a user, a behaviour and a timestamp. Duplicates and unknown behaviours are retained."""
    return log.filter(is_valid_event())


def normalize_events(log: DataFrame, time_column: str = "epoch_s") -> DataFrame:
    """Add the time columns ``epoch_s`` and ``ts`` (UTC), and an ``is_known`` flag for known behaviours.

    The time column may hold Unix seconds, timestamps or ``YYYY-MM-DD HH:MM:SS`` strings. No rows are
    dropped: unparseable times become null.
    """
    raw_time = F.col(time_column)
    data_type = log.schema[time_column].dataType
    if isinstance(data_type, IntegralType | TimestampType):
        epoch_s = raw_time.cast("long")
        ts = to_utc_time(epoch_s)
    else:
        ts = (
            parse_time(raw_time)
            if isinstance(data_type, StringType)
            else raw_time.cast("timestamp_ntz")
        )
        epoch_s = epoch_seconds(ts)
    is_known = F.coalesce(F.col("behavior_type").isin(*BEHAVIORS), F.lit(False))
    return log.withColumns({"epoch_s": epoch_s, "ts": ts, "is_known": is_known})


def tracked_events(export: DataFrame) -> DataFrame:
    """Return a tracker export's valid events that have a session ID, renaming ``row_no`` to ``event_id``."""
    events = valid_events(normalize_events(export, "event_time"))
    return events.filter(F.col("session_id").isNotNull()).withColumnRenamed(
        "row_no", "event_id"
    )


def time_window(
    events: DataFrame, start: TimeLike | None = None, end: TimeLike | None = None
) -> DataFrame:
    """Keep rows between ``start`` and ``end``. Both bounds are inclusive and optional."""
    if start is not None:
        events = events.filter(F.col("epoch_s") >= to_epoch_s(start))
    if end is not None:
        events = events.filter(F.col("epoch_s") <= to_epoch_s(end))
    return events


def filter_behavior(events: DataFrame, *behaviors: str) -> DataFrame:
    """Keep rows whose ``behavior_type`` exactly matches one of the given behaviours."""
    return events.filter(F.col("behavior_type").isin(*behaviors))


def _smallest_int_type(min_value: Column, max_value: Column) -> Column:
    def overflows(bits: int) -> Column:
        return (min_value < -(2 ** (bits - 1))) | (max_value >= 2 ** (bits - 1))

    return (
        F.when(overflows(32), "bigint").when(overflows(16), "int").otherwise("smallint")
    )


def id_ranges(log: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Return one row per column with its min, max and the smallest integer type that fits both."""
    bounds = log.agg(
        *(F.min(name).alias(f"min_{name}") for name in columns),
        *(F.max(name).alias(f"max_{name}") for name in columns),
    )
    ranges = bounds.select(
        explode_records(
            {
                "column_name": name,
                "min_value": F.col(f"min_{name}"),
                "max_value": F.col(f"max_{name}"),
            }
            for name in columns
        )
    )
    return ranges.withColumn(
        "narrow_type", _smallest_int_type(F.col("min_value"), F.col("max_value"))
    )


def downcast_ids(log: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Cast ID columns to the types selected by ``id_ranges``."""
    target_types = (
        (id_ranges(log) if ranges is None else ranges)
        .select("column_name", "narrow_type")
        .collect()
    )
    return log.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in target_types}
    )
