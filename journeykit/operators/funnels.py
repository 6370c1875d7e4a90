"""Conversion funnels: view, cart, purchase.

Except in ``ordered_funnel``, stages are counted independently. A user can buy without adding to cart,
so ``cart_to_buy`` is a ratio of two counts and may exceed 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeykit.functions.behaviors import behavior_counts, is_behavior
from journeykit.functions.columns import ratio, ratio_complement, total
from journeykit.operators.segments import is_lost, user_counts
from journeykit.operators.shapes import explode_records, union_by_name
from journeykit.operators.timeline import (
    BY_GAP,
    Timeline,
    number_sessions,
    cumulative_window,
    with_chunks,
)

STAGES = ("pv", "cart", "buy")
_ORDERED_STAGES = ("n_pv", "n_pv_cart", "n_pv_cart_buy")


def _users_per_stage() -> list[Column]:
    return [F.count_if(F.col(f"n_{stage}") > 0).alias(stage) for stage in STAGES]


def _stage_rates() -> dict[str, Column]:
    return {
        "cart_rate_from_pv": ratio("cart", "pv"),
        "buy_rate_from_pv": ratio("buy", "pv"),
        "cart_to_buy": ratio("buy", "cart"),
    }


def user_funnel(events: DataFrame) -> DataFrame:
    """Return one row with the total user count, users per stage and conversion rates."""
    stages = user_counts(events).agg(F.count("*").alias("n_users"), *_users_per_stage())
    return stages.withColumns(_stage_rates())


def session_funnel(sessions: DataFrame) -> DataFrame:
    """Return one row with sessions per stage (``pv`` counts all sessions), conversion rates and drop-off rates."""
    stages = sessions.agg(
        F.count("*").alias("pv"),
        F.count_if("has_cart").alias("cart"),
        F.count_if("has_buy").alias("buy"),
    )
    drop_offs = {
        "pv_to_cart_loss": ratio_complement("cart", "pv"),
        "cart_to_buy_loss": ratio_complement("buy", "cart"),
    }
    return stages.withColumns(_stage_rates() | drop_offs)


def funnel_stages(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Unpivot both funnels to one row per level and stage, with its share of the first and previous stages."""
    funnels = {"user": user_funnel(events), "session": session_funnel(sessions)}
    levels = union_by_name(
        funnel.select(F.lit(level).alias("level"), *STAGES)
        for level, funnel in funnels.items()
    )
    stages = explode_records(
        {
            "stage": stage,
            "n": F.col(stage),
            "share_of_first": ratio(stage, STAGES[0]),
            "share_of_previous": ratio(stage, previous) if previous else None,
        }
        for previous, stage in zip((None, *STAGES), STAGES)
    )
    return levels.select("level", stages)


def category_funnel(events: DataFrame) -> DataFrame:
    """Compute the user funnel per category, including the number of viewers who did not buy in that category."""
    by_category_user = events.filter(F.col("category_id").isNotNull()).groupBy(
        "category_id", "user_id"
    )
    by_category = by_category_user.agg(*behavior_counts(*STAGES)).groupBy("category_id")
    stages = by_category.agg(*_users_per_stage(), F.count_if(is_lost()).alias("n_lost"))
    return stages.withColumns(_stage_rates())


def ordered_funnel(events: DataFrame, timeline: Timeline = BY_GAP) -> DataFrame:
    """Compute user and session funnels that require a view, a cart event and a purchase in that order.

    Conversion is based on the first cart event after a view: it converts if the number of purchases before
    it is less than the total. That count is computed within each chunk, then offset by the earlier chunks.
    """
    running_window = cumulative_window(timeline.within_piece(events))
    running_counts = with_chunks(events, timeline).withColumns(
        {
            f"{name}_so_far": F.count_if(is_behavior(name)).over(running_window)
            for name in ("pv", "buy")
        }
    )
    buys_before_cart = F.when(is_behavior("cart"), F.col("buy_so_far"))
    chunks = running_counts.groupBy(*timeline.piece_key).agg(
        *timeline.span(),
        *behavior_counts("pv", "buy"),
        F.min(buys_before_cart).alias("before_any_cart"),
        F.min(F.when(F.col("pv_so_far") > 0, buys_before_cart)).alias(
            "before_viewed_cart"
        ),
    )

    def count_buys_before_cart(*partition_cols: str) -> Column:
        window = cumulative_window(timeline.across_pieces(*partition_cols))
        prior_views, prior_buys = (
            F.sum(name).over(window) - F.col(name) for name in ("n_pv", "n_buy")
        )
        return prior_buys + F.when(prior_views > 0, F.col("before_any_cart")).otherwise(
            F.col("before_viewed_cart")
        )

    def count_by_stage(level: str) -> list[Column]:
        prior_buys = F.col(f"{level}_mark")
        conditions = (
            F.col("n_pv") > 0,
            prior_buys.isNotNull(),
            prior_buys < F.col("n_buy"),
        )
        return [
            F.count_if(cond).alias(f"{level}_{stage}")
            for stage, cond in zip(_ORDERED_STAGES, conditions)
        ]

    session_chunks = number_sessions(chunks, timeline).withColumns(
        {
            "user_mark": count_buys_before_cart(),
            "session_mark": count_buys_before_cart("session_no"),
        }
    )
    common_aggs = [
        F.sum("n_pv").alias("n_pv"),
        F.sum("n_buy").alias("n_buy"),
        F.min("user_mark").alias("user_mark"),
    ]
    sessions = session_chunks.groupBy(timeline.owner, "session_no").agg(
        *common_aggs, F.min("session_mark").alias("session_mark")
    )
    users = sessions.groupBy(timeline.owner).agg(
        *common_aggs, *count_by_stage("session")
    )
    counts = users.agg(
        *count_by_stage("user"),
        *(
            total(f"session_{stage}").alias(f"session_{stage}")
            for stage in _ORDERED_STAGES
        ),
    )
    levels = explode_records(
        {
            "level": level,
            **{stage: F.col(f"{level}_{stage}") for stage in _ORDERED_STAGES},
        }
        for level in ("user", "session")
    )
    return counts.select(levels).withColumns(
        {
            "pv_to_cart": ratio("n_pv_cart", "n_pv"),
            "cart_to_buy": ratio("n_pv_cart_buy", "n_pv_cart"),
        }
    )
