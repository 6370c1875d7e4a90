"""User segmentation by views and purchases. Any row with a user id counts, regardless of its timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeykit.definitions import BEHAVIORS, HIGH_VALUE_BUYS
from journeykit.functions.behaviors import behavior_counts
from journeykit.functions.columns import percent
from journeykit.operators.events import filter_behavior


def user_counts(log: DataFrame) -> DataFrame:
    """Return one row per user with ``n_pv``, ``n_cart``, ``n_fav`` and ``n_buy``."""
    return (
        log.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*behavior_counts(*BEHAVIORS))
    )


def is_lost() -> Column:
    """Return whether a ``user_counts`` row has views but no purchases."""
    return (F.col("n_pv") > 0) & (F.col("n_buy") == 0)


def _buyers(log: DataFrame) -> DataFrame:
    return user_counts(filter_behavior(log, "buy")).select(
        "user_id", F.col("n_buy").alias("n_buys")
    )


def high_value_users(log: DataFrame, min_buys: int = HIGH_VALUE_BUYS) -> DataFrame:
    """Return users with at least ``min_buys`` purchases."""
    return _buyers(log).filter(F.col("n_buys") >= min_buys)


def lost_users(log: DataFrame) -> DataFrame:
    """Return users who viewed but never purchased, with their view counts."""
    return user_counts(log).filter(is_lost()).select("user_id", "n_pv")


def segment_summary(log: DataFrame, min_buys: int = HIGH_VALUE_BUYS) -> DataFrame:
    """Count viewers, buyers, high-value and lost users in one row, the last two also as a percentage of viewers."""
    segment_sizes = user_counts(log).agg(
        F.count_if(F.col("n_pv") > 0).alias("n_viewers"),
        F.count_if(F.col("n_buy") > 0).alias("n_buyers"),
        F.count_if(F.col("n_buy") >= min_buys).alias("n_high_value"),
        F.count_if(is_lost()).alias("n_lost"),
    )
    return segment_sizes.withColumns(
        {
            "high_value_pct": percent("n_high_value", "n_viewers"),
            "lost_pct": percent("n_lost", "n_viewers"),
        }
    )


def purchase_histogram(log: DataFrame, max_buys: int = 10) -> DataFrame:
    """Count users by number of purchases, from 1 to ``max_buys``."""
    buyers_in_range = _buyers(log).filter(F.col("n_buys") <= max_buys)
    return buyers_in_range.groupBy("n_buys").agg(F.count("*").alias("n_users"))
