"""UTC time arithmetic that does not depend on the session's time zone.

Operators order and compare events on an integer clock (Unix seconds, or microseconds for finer
logs) and turn it into zone-less timestamps only for output.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from journeykit.functions.columns import ColumnOrName, as_column, floor_div

HOUR_SECONDS = 3600
DAY_SECONDS = 86400
MICROS_PER_SECOND = 1_000_000

# A point in time given by a caller: Unix seconds, ISO text or a datetime. No zone means UTC.
TimeLike = int | str | datetime

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def _unix_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_utc_time(ticks: ColumnOrName, ticks_per_second: int = 1) -> Column:
    """The UTC time of a clock reading; null if no timestamp can hold it."""
    seconds = as_column(ticks)
    if ticks_per_second != 1:
        seconds = seconds.cast("decimal(19,0)") / ticks_per_second
    return F.try_add(_unix_epoch(), seconds.try_cast("interval second"))


def epoch_day(epoch_s: ColumnOrName) -> Column:
    """Whole UTC days since 1970-01-01, a cheaper grouping key than a date."""
    return floor_div(epoch_s, DAY_SECONDS)


def epoch_day_to_date(day: ColumnOrName) -> Column:
    """The date that a ``day_number`` stands for."""
    return F.date_from_unix_date(as_column(day).try_cast("int"))


def utc_hour(ticks: ColumnOrName, ticks_per_second: int = 1) -> Column:
    """The UTC hour of a clock reading, 0 to 23."""
    within_day = F.pmod(as_column(ticks), F.lit(DAY_SECONDS * ticks_per_second))
    return (within_day / (HOUR_SECONDS * ticks_per_second)).cast("int")


def exact_epoch_seconds(ts: ColumnOrName) -> Column:
    """Unix seconds of a zone-less UTC timestamp, as a decimal with all six places."""
    return (as_column(ts) - _unix_epoch()).cast("decimal(18,6)")


def epoch_micros(ts: ColumnOrName) -> Column:
    """Unix microseconds of a zone-less UTC timestamp."""
    return (exact_epoch_seconds(ts) * MICROS_PER_SECOND).cast("long")


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Unix seconds of a zone-less UTC timestamp, without any fraction."""
    return (as_column(ts) - _unix_epoch()).cast("long")


def parse_time(text: ColumnOrName) -> Column:
    """Read text that is exactly a real ``YYYY-MM-DD HH:MM:SS`` time; anything else gives null."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def to_epoch_s(moment: TimeLike) -> int:
    """Unix seconds of a caller's point in time."""
    if isinstance(moment, int):
        return moment
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return int(moment.replace(tzinfo=moment.tzinfo or UTC, microsecond=0).timestamp())
