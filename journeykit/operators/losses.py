"""Analysis of sessions without a purchase: drop-off patterns, hourly outcomes and abandoned cart recovery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeykit.definitions import LOSS_PATTERNS
from journeykit.functions.behaviors import is_behavior, loss_counts, loss_pattern
from journeykit.functions.clock import to_utc_time
from journeykit.operators.journeys import path_steps
from journeykit.operators.sessions import join_sessions
from journeykit.operators.shapes import explode_records, union_by_name
from journeykit.operators.timeline import (
    BY_GAP,
    Timeline,
    cumulative_window,
    with_slices,
)


def loss_patterns(sessions: DataFrame) -> DataFrame:
    """Add ``loss_pattern``: the first match among ``cart_abandoned``, ``fav_only`` and ``pure_pv`` (views only).

    It is null for sessions with a purchase or no matching pattern. Missing flag columns are
    derived from ``compressed_sequence``.
    """
    derived_flags = {
        f"has_{name}": F.array_contains(path_steps(), name)
        for name in ("buy", "cart", "fav")
    }
    derived_flags["only_pv"] = F.col("compressed_sequence") == "pv"
    missing_flags = {
        name: flag
        for name, flag in derived_flags.items()
        if name not in sessions.columns
    }
    return sessions.withColumns(missing_flags).withColumn(
        "loss_pattern", loss_pattern()
    )


def loss_totals(sessions: DataFrame) -> DataFrame:
    """Return one row with ``n_<pattern>`` for each loss pattern, plus ``total_non_buying``."""
    non_buying = loss_patterns(sessions).filter(~F.col("has_buy"))
    return non_buying.agg(
        *loss_counts(*LOSS_PATTERNS), F.count("*").alias("total_non_buying")
    )


def loss_distribution(sessions: DataFrame) -> DataFrame:
    """Return the count and share of each observed loss pattern among all sessions without a purchase."""
    patterns = explode_records(
        {"loss_pattern": name, "n_sessions": F.col(f"n_{name}")}
        for name in LOSS_PATTERNS
    )
    pattern_counts = (
        loss_totals(sessions)
        .select(patterns, "total_non_buying")
        .filter(F.col("n_sessions") > 0)
    )
    return pattern_counts.withColumn(
        "share", F.col("n_sessions") / F.col("total_non_buying")
    )


def hourly_outcomes(sessions: DataFrame) -> DataFrame:
    """Aggregate session outcomes by the hour of day (UTC) in which the session started."""
    hourly_counts = sessions.groupBy("start_hour").agg(
        F.count("*").alias("n_sessions"),
        F.count_if("has_buy").alias("n_buying"),
        *loss_counts("cart_abandoned", "fav_only", "pure_pv"),
        F.count_if(~F.col("has_buy") & loss_pattern().isNull()).alias("n_no_pattern"),
    )
    return hourly_counts.withColumn("buy_rate", F.col("n_buying") / F.col("n_sessions"))


def cart_recovery(
    events: DataFrame, sessions: DataFrame, timeline: Timeline = BY_GAP
) -> DataFrame:
    """Find the user's first subsequent purchase, if any, of each item in an abandoned cart.

    Carts and purchases are unioned rather than joined, then scanned in reverse time order per user and item.
    Only a slice's first purchase of an item can be the first after another session, so each window
    partition has at most one row per slice, even for hot keys such as a guest account and a bestseller.
    """
    item_events = events.filter(F.col("item_id").isNotNull())
    abandoned_sessions = sessions.filter(F.col("has_cart") & ~F.col("has_buy"))
    carts = join_sessions(
        item_events.filter(is_behavior("cart")),
        abandoned_sessions,
        ["first_at", "last_at"],
        timeline,
    )
    abandoned_items = carts.groupBy(
        "user_id", "item_id", "first_at", F.col("last_at").alias("at")
    ).agg(F.count("*").alias("n_carts"))
    buys = with_slices(item_events.filter(is_behavior("buy")), timeline).groupBy(
        "user_id", "item_id", "slice"
    )
    item_history = union_by_name(
        [abandoned_items, buys.agg(F.min(timeline.clock).alias("at"))]
    )

    is_buy = F.col("n_carts").isNull()
    lookahead_window = cumulative_window(
        Window.partitionBy("user_id", "item_id").orderBy(F.desc("at"))
    )
    with_next_buy = item_history.withColumn(
        "bought_at", F.min(F.when(is_buy, F.col("at"))).over(lookahead_window)
    )
    return with_next_buy.filter(~is_buy).select(
        "user_id",
        to_utc_time("first_at", timeline.ticks_per_second).alias("session_start"),
        "item_id",
        "n_carts",
        to_utc_time("bought_at", timeline.ticks_per_second).alias("recovered_at"),
        ((F.col("bought_at") - F.col("at")) / timeline.ticks_per_minute).alias(
            "minutes_to_recovery"
        ),
    )
