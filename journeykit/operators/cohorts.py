"""Cohort comparisons between buyers ("converted") and non-buyers ("lost")."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeykit.definitions import BEHAVIORS
from journeykit.functions.behaviors import behavior_counts
from journeykit.functions.columns import total
from journeykit.operators.shapes import explode_records
from journeykit.operators.skew import running_totals, skew_aware_join
from journeykit.operators.timeline import SUPPLIED
from journeykit.sources.scratch import materialize

# Per-user metrics used to compare the cohorts.
VIEWER_METRICS = ("n_cart", "n_fav", "avg_session_len", "avg_session_duration_min")
COHORT_METRICS = (*VIEWER_METRICS, "n_active_days", "n_sessions")

# Maximum whisker length in IQRs. The tolerance keeps values exactly on a fence from counting as outliers.
_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9


def cohort_means(
    users: DataFrame, metrics: Sequence[str] = COHORT_METRICS
) -> DataFrame:
    """Return one row per metric with its mean for buyers (``bought`` is 1) and for non-buyers."""
    cohorts = {"converted": F.col("bought") == 1, "lost": F.col("bought") == 0}
    means = users.agg(
        *(
            F.avg(F.when(is_member, F.col(metric))).alias(f"{cohort}_{metric}")
            for cohort, is_member in cohorts.items()
            for metric in metrics
        )
    )
    return means.select(
        explode_records(
            {
                "metric": metric,
                **{cohort: F.col(f"{cohort}_{metric}") for cohort in cohorts},
            }
            for metric in metrics
        )
    )


def viewer_cohort_means(events: DataFrame) -> DataFrame:
    """Compare buyers with viewers who never bought, using events with a supplied ``session_id``.

    If several users share a session, its full duration is attributed to each of them.
    """
    user_sessions = materialize(
        events.groupBy("session_id", "user_id").agg(
            F.count("*").alias("n_events"),
            *behavior_counts(*BEHAVIORS),
            *SUPPLIED.span(),
        )
    )
    minutes = (
        (F.max("last_at") - F.min("first_at")) / SUPPLIED.ticks_per_minute
    ).alias("minutes")
    with_duration = skew_aware_join(
        user_sessions, user_sessions.groupBy("session_id").agg(minutes), ["session_id"]
    )
    users = with_duration.groupBy("user_id").agg(
        *(F.sum(f"n_{name}").alias(f"n_{name}") for name in ("pv", "cart", "fav")),
        F.avg("n_events").alias("avg_session_len"),
        F.avg("minutes").alias("avg_session_duration_min"),
        (F.sum("n_buy") > 0).cast("int").alias("bought"),
    )
    return cohort_means(
        users.filter((F.col("bought") == 1) | (F.col("n_pv") > 0)), VIEWER_METRICS
    )


def exact_quantiles(
    counts: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles per group from a frequency table of ``value`` and ``count``.

    Unlike Spark's ``percentile``, this does not hold all of a group's distinct values in one task.
    """
    cumulative = running_totals(counts, group_cols, ["value"], {"seen": F.col("count")})

    def quantile(probability: float) -> Column:
        position = (F.col("total_seen") - 1) * probability
        lower = F.min(F.when(F.col("seen") > F.floor(position), F.col("value")))
        upper = F.min(F.when(F.col("seen") > F.ceil(position), F.col("value")))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative.groupBy(*group_cols).agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )


def cohort_distribution(
    users: DataFrame, metrics: Sequence[str] = COHORT_METRICS
) -> DataFrame:
    """Compute box plot statistics per metric and cohort: exact quartiles, whiskers and outlier count."""
    group_cols = ["metric", "cohort"]
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    values = users.select(
        F.when(F.col("bought") == 1, "converted").otherwise("lost").alias("cohort"),
        explode_records(
            {"metric": metric, "value": F.col(metric).cast("double")}
            for metric in metrics
        ),
    )
    counts = materialize(
        values.filter(F.col("value").isNotNull()).groupBy(*group_cols, "value").count()
    )
    # Safe to broadcast: at most two rows per metric.
    cohort_quartiles = F.broadcast(exact_quantiles(counts, group_cols, quartiles))

    fence_offset = (F.col("q3") - F.col("q1")) * _IQR_MULTIPLIER + _FENCE_TOLERANCE
    is_inlier = F.col("value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return (
        counts.join(cohort_quartiles, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("n_users"),
            *(F.max(name).alias(name) for name in quartiles),
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            total(F.when(~is_inlier, F.col("count"))).alias("n_outliers"),
        )
    )
