"""Abandoned cart alerts for items that were added to the cart and not purchased soon after."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from journeykit.functions.behaviors import is_behavior
from journeykit.functions.clock import to_utc_time
from journeykit.functions.columns import floor_div
from journeykit.streaming.feed import ARRIVAL_GRACE_SECONDS, event_seconds
from journeykit.streaming.sinks import StreamOutput
from journeykit.streaming.windowed import WindowedJob

CART_ALERTS = "cart_alerts"

PURCHASE_WAIT_SECONDS = 1800

# Each salt bucket keeps its cart events for a user, item and half hour in one state row. The bucket count
# determines the state key, so it must not change when a job resumes from a checkpoint.
DEFAULT_SALT_BUCKETS = 4
CARTS_PER_BUCKET = 10_000


def estimate_salt_buckets(
    recorded_feed: DataFrame, carts_per_lane: int = CARTS_PER_BUCKET
) -> int:
    """Estimate the salt buckets needed for the hottest (user, item, half hour) key in a recorded feed."""
    half_hour = floor_div("epoch_s", PURCHASE_WAIT_SECONDS)
    cart_counts = (
        recorded_feed.filter(is_behavior("cart"))
        .groupBy("user_id", "item_id", half_hour)
        .count()
    )
    return max(
        DEFAULT_SALT_BUCKETS,
        math.ceil((cart_counts.agg(F.max("count")).first()[0] or 0) / carts_per_lane),
    )


def abandoned_carts(
    events: DataFrame,
    wait_seconds: int = PURCHASE_WAIT_SECONDS,
    lanes: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Return cart events where the user did not purchase the item within ``wait_seconds``.

    A range join would pair every cart event with every purchase on a hot key, such as a guest account and a bestseller.
    Instead, each cart event goes to the sliding window of ``2 * wait_seconds`` whose first half contains it. Two
    timestamps then resolve all carts in a window: the last purchase in its first half and the first in its second.
    Cart events for a user and item are salted across ``lanes`` buckets, and purchases are replicated to every bucket.
    """
    is_cart = is_behavior("cart")
    is_buy = is_behavior("buy")
    epoch_s = F.col("epoch_s")
    cart_salt = F.array(F.pmod(F.hash("event_id"), F.lit(lanes)))
    salted = events.filter(
        (is_cart | is_buy) & F.col("item_id").isNotNull()
    ).withColumn(
        "lane",
        F.explode(F.when(is_cart, cart_salt).otherwise(F.lit(list(range(lanes))))),
    )
    windowed = salted.withColumn(
        "window",
        F.window(
            "event_time", f"{2 * wait_seconds} seconds", f"{wait_seconds} seconds"
        ),
    ).drop("event_time")
    in_first_half = epoch_s < event_seconds("window.start") + wait_seconds
    pending_carts = (
        windowed.filter(is_buy | in_first_half)
        .groupBy("user_id", "item_id", "lane", "window")
        .agg(
            F.collect_set(F.when(is_cart, F.struct("event_id", "epoch_s"))).alias(
                "carts"
            ),
            F.max(F.when(is_buy & in_first_half, epoch_s)).alias("last_early_buy"),
            F.min(F.when(is_buy & ~in_first_half, epoch_s)).alias("first_late_buy"),
        )
    )
    is_purchased = (F.col("last_early_buy") >= epoch_s) | (
        F.col("first_late_buy") <= epoch_s + wait_seconds
    )
    abandoned = pending_carts.select("*", F.inline("carts")).filter(
        ~F.coalesce(is_purchased, F.lit(False))
    )
    return abandoned.select(
        "event_id", "user_id", "item_id", to_utc_time(epoch_s).alias("carted_at")
    )


def start_cart_alerts(
    feed: DataFrame,
    output: StreamOutput,
    lanes: int = DEFAULT_SALT_BUCKETS,
    slack_seconds: int = ARRIVAL_GRACE_SECONDS,
) -> list[StreamingQuery]:
    """Append an alert to ``cart_alerts`` when an abandoned cart's window closes, and evict the cart from state.

    A cart event that arrives after its window has closed goes to ``cart_alerts_left_out``. So does a purchase that
    missed either of its two windows, since it may have arrived too late to suppress an alert.
    """
    expiry_bucket = floor_div("epoch_s", PURCHASE_WAIT_SECONDS) + F.when(
        is_behavior("cart"), 2
    ).otherwise(1)
    build_alerts = partial(abandoned_carts, lanes=lanes)
    write_batch = partial(output.append_batch, CART_ALERTS)
    job = WindowedJob(CART_ALERTS, output, slack_seconds)
    return [
        job.start(
            feed,
            build_alerts,
            write_batch,
            expiry=expiry_bucket * PURCHASE_WAIT_SECONDS,
        )
    ]
