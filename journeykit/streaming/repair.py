"""Reconcile streaming output with late-arriving events.

A late event can extend an emitted session, merge two, or create a new one, and a late purchase can invalidate
a cart alert. The streaming tables are never rewritten. Corrections are stored separately and derived only from
those tables, so a repair is safe to rerun at any time, even while the stream is running.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeykit.definitions import LOSS_PATTERNS, SESSION_GAP_MINUTES
from journeykit.errors import DataError, MissingInputError
from journeykit.functions.behaviors import is_behavior, loss_pattern
from journeykit.functions.clock import HOUR_SECONDS, epoch_seconds, to_utc_time
from journeykit.functions.columns import floor_div, total
from journeykit.operators.paths import session_summary
from journeykit.operators.shapes import explode_records
from journeykit.operators.skew import skew_aware_join
from journeykit.operators.timeline import BY_GAP, with_slices
from journeykit.sources.files import exists
from journeykit.sources.scratch import materialize, passing_scratch
from journeykit.sources.tables import read_table, write_table
from journeykit.streaming.carts import CART_ALERTS, PURCHASE_WAIT_SECONDS
from journeykit.streaming.feed import LATE
from journeykit.streaming.sessions import (
    SESSION_COLUMNS,
    SESSIONS,
    session_events,
    sessions_job,
)
from journeykit.streaming.sinks import StreamOutput
from journeykit.streaming.windowed import BEHIND_WATERMARK, excluded_events_table_name

SESSION_CORRECTIONS = "sessions_corrections"
WITHDRAWN_ALERTS = "cart_alerts_withdrawn"

_GAP_SECONDS = 60 * SESSION_GAP_MINUTES


def read_late_events(output: StreamOutput, job_name: str) -> DataFrame:
    """Read the events that a job excluded only for arriving late. Early events have bad timestamps and stay excluded."""
    if not exists(output.spark, f"{output.path(job_name)}/*/*.parquet"):
        raise MissingInputError(f"no stream has written {job_name} under {output.root}")
    return output.read(excluded_events_table_name(job_name)).filter(
        F.col("reason").isin(LATE, BEHIND_WATERMARK)
    )


def correct_sessions(output: StreamOutput) -> int:
    """Overwrite ``sessions_corrections`` with corrections for all late events so far, and return the row count.

    Each row is a session with a ``sign``: -1 retracts an emitted session, and 1 inserts a rebuilt one. Only sessions
    within the session gap of a late event are rebuilt, from their hour partitions of ``sessions_events``. If those
    have expired, the repair fails and keeps the previous corrections. Late events for a session that is still open
    are merged into it by the first repair after it closes; until then they form separate sessions.
    """
    with passing_scratch(output.spark):
        late_events = read_late_events(output, SESSIONS)
        affected = materialize(
            _find_affected_sessions(output.read(SESSIONS), late_events)
        )
        stored_events = session_events(sessions_job(output), affected)
        rebuilt = session_summary(
            materialize(
                stored_events.unionByName(late_events.select(stored_events.columns))
            )
        )
        retractions = affected.select(*SESSION_COLUMNS, F.lit(-1).alias("sign"))
        corrections = materialize(
            retractions.union(rebuilt.select(*SESSION_COLUMNS, F.lit(1)))
        )
        if (
            n_missing := late_events.count()
            - corrections.agg(total(F.col("sign") * F.col("raw_length"))).first()[0]
        ):
            raise DataError(
                f"{n_missing} events of the sessions to be rebuilt are no longer stored"
            )
        return write_table(corrections, output.path(SESSION_CORRECTIONS))


def repaired_sessions(output: StreamOutput) -> DataFrame:
    """Apply the stored corrections to the emitted sessions. Sessions with a late event are flagged ``is_repaired``."""
    corrections = read_table(output.spark, output.path(SESSION_CORRECTIONS))
    join_keys = ["user_id", "session_start"]
    unchanged = output.read(SESSIONS).join(
        corrections.filter("sign < 0").select(join_keys), join_keys, "left_anti"
    )
    rebuilt = corrections.filter("sign > 0").select(
        *SESSION_COLUMNS, F.lit(True).alias("is_repaired")
    )
    return rebuilt.unionByName(unchanged.withColumn("is_repaired", F.lit(False)))


def funnel_corrections(output: StreamOutput) -> DataFrame:
    """Compute hourly funnel count deltas from the stored corrections, omitting hours with no change.

    A session is counted in the hour it starts, so a late event before its start can move it to an earlier hour.
    """
    corrections = read_table(output.spark, output.path(SESSION_CORRECTIONS))
    conditions = {
        "n_sessions": F.lit(True),
        **{f"n_{name}_sessions": F.col(f"has_{name}") for name in ("cart", "buy")},
        **{f"n_{name}": loss_pattern().eqNullSafe(name) for name in LOSS_PATTERNS},
    }
    hour_start = to_utc_time(
        floor_div(epoch_seconds("session_start"), HOUR_SECONDS) * HOUR_SECONDS
    ).alias("hour_start")
    by_hour = corrections.withColumn(
        "only_pv", F.col("compressed_sequence") == "pv"
    ).groupBy(hour_start)
    deltas = by_hour.agg(
        *(
            F.sum(F.col("sign") * condition.cast("int")).alias(name)
            for name, condition in conditions.items()
        )
    )
    return deltas.filter(" OR ".join(f"{name} != 0" for name in conditions))


def withdraw_cart_alerts(output: StreamOutput) -> int:
    """Overwrite ``cart_alerts_withdrawn`` with the alerts invalidated by a late purchase, and return the row count.

    Time is bucketed by the purchase wait period. A bucket's purchases of an item cover carts in that bucket and the
    previous one, from one wait period before the first purchase up to the last purchase. Each alert therefore joins
    to at most two rows, however often a shared account buys the item.
    """
    wait_seconds = PURCHASE_WAIT_SECONDS
    join_keys = ["user_id", "item_id", "stretch"]
    late_purchases = read_late_events(output, CART_ALERTS).filter(is_behavior("buy"))
    purchase_ranges = late_purchases.groupBy(
        "user_id", "item_id", floor_div("epoch_s", wait_seconds).alias("own")
    ).agg(*BY_GAP.span())
    exploded_ranges = purchase_ranges.select(
        "*", explode_records({"stretch": F.col("own") - offset} for offset in (0, 1))
    )

    alerts = output.read(CART_ALERTS)
    cart_epoch_s = epoch_seconds("carted_at")
    candidates = skew_aware_join(
        alerts.withColumn("stretch", floor_div(cart_epoch_s, wait_seconds)),
        exploded_ranges,
        join_keys,
    )
    invalidated = candidates.filter(
        cart_epoch_s.between(F.col("first_at") - wait_seconds, F.col("last_at"))
    )
    return write_table(
        invalidated.select(alerts.columns).distinct(), output.path(WITHDRAWN_ALERTS)
    )


def _find_affected_sessions(
    emitted_sessions: DataFrame, late_events: DataFrame
) -> DataFrame:
    """Return the sessions within the session gap of a late event, with their ``first_at`` and ``last_at``.

    Late events are aggregated to one time range per slice, and few sessions are near a slice, so the join has no hot keys.
    """
    late_ranges = (
        with_slices(late_events, BY_GAP).groupBy("user_id", "slice").agg(*BY_GAP.span())
    )
    session_ranges = emitted_sessions.withColumns(
        {
            "first_at": epoch_seconds("session_start"),
            "last_at": epoch_seconds("session_end"),
        }
    )
    lower_bound = F.col("first_at") - _GAP_SECONDS
    upper_bound = F.col("last_at") + _GAP_SECONDS
    session_slices = session_ranges.withColumn(
        "slice",
        F.explode(
            F.sequence(BY_GAP.slice_of(lower_bound), BY_GAP.slice_of(upper_bound))
        ),
    )
    candidates = session_slices.join(
        late_ranges.toDF("user_id", "slice", "first_late", "last_late"),
        ["user_id", "slice"],
    )
    affected = candidates.filter(
        (F.col("first_late") <= upper_bound) & (F.col("last_late") >= lower_bound)
    )
    return affected.select(session_ranges.columns).distinct()
