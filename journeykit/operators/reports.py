"""Summary statistics and KPIs for an event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeykit.definitions import BEHAVIORS, LOSS_PATTERNS
from journeykit.functions.behaviors import behavior_counts, flag_counts, loss_counts
from journeykit.functions.clock import to_utc_time
from journeykit.functions.columns import ratio, rounded_ratio, ratio_complement, total
from journeykit.operators.segments import segment_summary
from journeykit.operators.shapes import explode_records, cross_join_all


def dataset_profile(log: DataFrame) -> DataFrame:
    """Return a single-row profile of the whole log: behaviour counts, exact distinct id counts and time range."""
    count_cols = [f"n_{name}" for name in BEHAVIORS]
    stats = log.agg(
        F.count("*").alias("n_rows"),
        *behavior_counts(*BEHAVIORS),
        to_utc_time(F.min("epoch_s")).alias("first_ts"),
        to_utc_time(F.max("epoch_s")).alias("last_ts"),
    )
    # Scan each id column separately; multiple distinct counts in one aggregate would copy every row per column.
    id_cols = {
        "n_users": "user_id",
        "n_items": "item_id",
        "n_categories": "category_id",
    }
    distinct_counts = (
        log.agg(F.count_distinct(column).alias(name))
        for name, column in id_cols.items()
    )
    n_other = F.col("n_rows") - sum(F.col(name) for name in count_cols)
    return cross_join_all(stats, *distinct_counts).select(
        "n_rows", *count_cols, n_other.alias("n_other"), *id_cols, "first_ts", "last_ts"
    )


def behavior_distribution(log: DataFrame) -> DataFrame:
    """Return each behaviour's count and share among the four known behaviours, omitting those with no events."""
    n_known = sum(F.col(f"n_{name}") for name in BEHAVIORS)
    behaviors = explode_records(
        {
            "behavior_type": name,
            "n_events": F.col(f"n_{name}"),
            "share": ratio(f"n_{name}", n_known),
        }
        for name in BEHAVIORS
    )
    return (
        log.agg(*behavior_counts(*BEHAVIORS))
        .select(behaviors)
        .filter(F.col("n_events") > 0)
    )


def overview_kpis(sessions: DataFrame) -> DataFrame:
    """Return one row with event, user, session and conversion counts, mean session length and the date range."""
    user_stats = sessions.groupBy("user_id").agg(
        F.sum("raw_length").alias("n_events"),
        F.count("*").alias("n_sessions"),
        *flag_counts("buy"),
        F.min("session_start").alias("first_ts"),
        F.max("session_end").alias("last_ts"),
    )
    return user_stats.agg(
        total("n_events").alias("n_events"),
        F.count("*").alias("n_users"),
        total("n_sessions").alias("n_sessions"),
        F.count_if(F.col("n_buy_sessions") > 0).alias("n_converted_users"),
        total("n_buy_sessions").alias("n_converted_sessions"),
        rounded_ratio(F.sum("n_events"), F.sum("n_sessions")).alias(
            "avg_session_length"
        ),
        F.min("first_ts").cast("date").alias("first_date"),
        F.max("last_ts").cast("date").alias("last_date"),
    )


def core_summary(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row with event, buyer and lost user counts, the session funnel and loss pattern shares."""
    session_counts = sessions.agg(
        total("raw_length").alias("n_events"),
        F.count("*").alias("n_sessions"),
        *flag_counts("cart", "buy"),
        *loss_counts(*LOSS_PATTERNS),
    )
    n_non_buying = F.col("n_sessions") - F.col("n_buy_sessions")
    return cross_join_all(
        session_counts, segment_summary(events).select("n_buyers", "n_lost")
    ).select(
        "n_events",
        "n_sessions",
        "n_buyers",
        F.col("n_lost").alias("n_lost_users"),
        "n_cart_sessions",
        "n_buy_sessions",
        ratio("n_cart_sessions", "n_sessions").alias("cart_rate"),
        ratio("n_buy_sessions", "n_sessions").alias("buy_rate"),
        ratio_complement("n_cart_sessions", "n_sessions").alias("pv_to_cart_loss"),
        ratio_complement("n_buy_sessions", "n_cart_sessions").alias("cart_to_buy_loss"),
        *(f"n_{name}" for name in LOSS_PATTERNS),
        *(
            ratio(f"n_{name}", n_non_buying).alias(f"{name}_share")
            for name in LOSS_PATTERNS
        ),
    )
