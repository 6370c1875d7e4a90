"""Daily cohort retention and lead times from first touch to purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeykit.functions.behaviors import is_behavior
from journeykit.functions.clock import epoch_day_to_date, epoch_day, to_utc_time

# The behaviours that can lead up to a purchase.
TOUCHPOINT_BEHAVIORS = ("pv", "fav", "cart")


def user_retention(events: DataFrame) -> DataFrame:
    """Compute daily active users and retention for each cohort, defined by the user's first active UTC date.

    Events are deduplicated by user and day before any window, so high-volume users do not cause skew.
    """
    user_days = events.select("user_id", epoch_day("epoch_s").alias("day")).distinct()
    cohort = F.min("day").over(Window.partitionBy("user_id"))
    counts = (
        user_days.withColumn("cohort", cohort)
        .groupBy("cohort", "day")
        .agg(F.count("*").alias("n_active"))
    )
    # Every user in a cohort is active on its first day, so the maximum is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort"))
    return counts.select(
        epoch_day_to_date("cohort").alias("cohort_date"),
        epoch_day_to_date("day").alias("activity_date"),
        (F.col("day") - F.col("cohort")).cast("int").alias("days_since"),
        cohort_size.alias("cohort_size"),
        "n_active",
        (F.col("n_active") / cohort_size).alias("retention"),
    )


def purchase_lead_times(events: DataFrame) -> DataFrame:
    """Compute minutes from the first view, favourite and cart to the first purchase, per user and purchased item.

    A touchpoint counts if it precedes that purchase, ordered by time and then ``event_id``. ``first_touch`` names
    the earliest, from which ``lead_minutes`` is measured. A single aggregation avoids sorting user histories.
    """
    event_key = F.struct("epoch_s", "event_id", "behavior_type")
    first_events = (
        events.filter(
            F.col("item_id").isNotNull()
            & F.col("behavior_type").isin(*TOUCHPOINT_BEHAVIORS, "buy")
        )
        .groupBy("user_id", "item_id")
        .agg(
            F.count_if(is_behavior("buy")).alias("n_buys"),
            *(
                F.min(F.when(is_behavior(name), event_key)).alias(name)
                for name in (*TOUCHPOINT_BEHAVIORS, "buy")
            ),
        )
    )
    touchpoints = {
        name: F.when(F.col(name) < F.col("buy"), F.col(name))
        for name in TOUCHPOINT_BEHAVIORS
    }
    first_touch = F.least(*touchpoints.values())
    bought_at = F.col("buy.epoch_s")
    return first_events.filter("n_buys > 0").select(
        "user_id",
        "item_id",
        "n_buys",
        to_utc_time(bought_at).alias("bought_at"),
        *(
            ((bought_at - touch.epoch_s) / 60).alias(f"minutes_from_{name}")
            for name, touch in touchpoints.items()
        ),
        first_touch.behavior_type.alias("first_touch"),
        ((bought_at - first_touch.epoch_s) / 60).alias("lead_minutes"),
    )
