"""Metrics computed from sketches of the log, to avoid shuffling or sorting all of its values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeykit.functions.behaviors import is_behavior
from journeykit.functions.clock import epoch_day_to_date, epoch_day
from journeykit.functions.columns import total
from journeykit.operators.shapes import explode_records
from journeykit.operators.skew import running_totals
from journeykit.operators.timeline import (
    BY_GAP,
    Timeline,
    number_sessions,
    cumulative_window,
    with_chunks,
)
from journeykit.sources.scratch import materialize

REPORTED_PERCENTILES = (25, 50, 75, 90, 99)


def daily_reach(events: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct users, buyers, items and categories per UTC date and overall (period ``all``).

    Only HyperLogLog sketches of ``2 ** precision`` registers are shuffled (a standard error of 0.8%
    by default), and the overall sketch is the union of the daily ones.
    """
    id_columns = {
        "approx_users": F.col("user_id"),
        "approx_buyers": F.when(is_behavior("buy"), F.col("user_id")),
        "approx_items": F.col("item_id"),
        "approx_categories": F.col("category_id"),
    }
    daily = events.groupBy(epoch_day("epoch_s").alias("day")).agg(
        F.count("*").alias("n_events"),
        *(
            F.hll_sketch_agg(ids, precision).alias(name)
            for name, ids in id_columns.items()
        ),
    )
    overall = daily.agg(
        total("n_events").alias("n_events"),
        *(F.hll_union_agg(name).alias(name) for name in id_columns),
    )
    return daily.unionByName(overall, allowMissingColumns=True).select(
        F.coalesce(epoch_day_to_date("day").cast("string"), F.lit("all")).alias(
            "period"
        ),
        "n_events",
        *(
            F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).alias(name)
            for name in id_columns
        ),
    )


def session_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = REPORTED_PERCENTILES,
    timeline: Timeline = BY_GAP,
) -> DataFrame:
    """Compute nearest-rank percentiles of session length, session duration and the gap between a user's events.

    These metrics have low cardinality, so a count per distinct value is the cheapest sketch. It is
    aggregated before the shuffle, in generated code, and is exact.
    """
    chunks = with_chunks(events, timeline)
    event_time = F.col(timeline.clock)
    chunk_window = Window.partitionBy(*timeline.piece_key).orderBy(event_time)
    intra_chunk_gap = (
        event_time - F.lag(event_time).over(chunk_window)
    ) / timeline.ticks_per_minute
    within_chunks = chunks.select(
        F.lit("gap_minutes").alias("metric"), intra_chunk_gap.alias("value")
    )

    chunk_totals = chunks.groupBy(*timeline.piece_key).agg(
        *timeline.span(), F.count("*").alias("n_events")
    )
    session_window = timeline.across_pieces("session_no")
    is_session_end = F.lead("first_at").over(session_window).isNull()
    duration = F.col("last_at") - F.first("first_at").over(
        cumulative_window(session_window)
    )
    metric_columns = {
        "gap_minutes": (F.col("first_at") - F.col("previous_at"))
        / timeline.ticks_per_minute,
        "raw_length": F.when(
            is_session_end, F.sum("n_events").over(cumulative_window(session_window))
        ),
        "duration_minutes": F.when(
            is_session_end, duration / timeline.ticks_per_minute
        ),
    }
    chunk_metrics = number_sessions(chunk_totals, timeline).withColumns(metric_columns)
    across_chunks = chunk_metrics.unpivot([], list(metric_columns), "metric", "value")

    counts = (
        within_chunks.union(across_chunks)
        .filter(F.col("value").isNotNull())
        .groupBy("metric", "value")
        .count()
    )
    cumulative_counts = running_totals(
        materialize(counts), ["metric"], ["value"], {"seen": F.col("count")}
    )
    rank_conditions = {
        pct: F.col("seen") * 100 >= F.col("total_seen") * pct for pct in percentiles
    }
    metrics = cumulative_counts.groupBy("metric").agg(
        F.sum("count").alias("n_values"),
        *(
            F.min(F.when(condition, F.col("value"))).alias(f"p{pct}")
            for pct, condition in rank_conditions.items()
        ),
    )
    percentile_rows = explode_records(
        {
            "percentile": pct,
            "n_values": F.col("n_values"),
            "approx_value": F.col(f"p{pct}"),
        }
        for pct in rank_conditions
    )
    return metrics.select("metric", percentile_rows)
