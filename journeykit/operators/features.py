"""Per-user behaviour features and the purchase label.

Features are computed in two passes: one over each user's timeline, and one over their items and categories.
Neither pass groups more of a user's events than fit in one task, and neither collects a set per user.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeykit.definitions import BEHAVIORS, EVENING_HOUR
from journeykit.errors import DataError
from journeykit.functions.behaviors import is_behavior
from journeykit.functions.clock import (
    DAY_SECONDS,
    HOUR_SECONDS,
    TimeLike,
    epoch_day,
    to_epoch_s,
    to_utc_time,
)
from journeykit.functions.columns import parse_expressions, floor_div
from journeykit.operators.events import time_window
from journeykit.operators.skew import crowded_keys
from journeykit.operators.timeline import BY_GAP, Timeline, number_sessions, with_slices
from journeykit.sizing import fits_one_task

# Feature matrix columns, in a fixed order.
FEATURES = (
    "total_events",
    "n_pv",
    "n_cart",
    "n_fav",
    "n_categories",
    "n_items",
    "n_active_days",
    "evening_ratio",
    "mean_inter_event_gap_min",
    "n_sessions",
    "avg_session_len",
    "median_session_len",
    "avg_session_duration_min",
    "max_session_duration_min",
    "cart_rate",
    "fav_rate",
    "interaction_rate",
    "sessions_per_active_day",
    "avg_events_per_active_day",
    "activity_span_days",
    "items_per_session",
    "top1_category_share",
    "has_cart_and_fav",
)

# Columns that would leak the label if used as features.
LABEL_NAMES = ("n_buy", "buy", "bought")

# SQL predicates for the counts computed over each day or time slice of a user's events.
_TALLIES = {
    "n_events": "true",
    "n_evening": f"pmod(epoch_s, {DAY_SECONDS}) >= {EVENING_HOUR * HOUR_SECONDS}",
    **{f"n_{name}": f"behavior_type = '{name}'" for name in BEHAVIORS},
}

_SPAN = "(max(last_seen_at) - min(first_at))"
_ACTIVITY_FEATURES = {
    "total_events": "sum(n_events) - sum(n_buy)",
    "n_pv": "sum(n_pv)",
    "n_cart": "sum(n_cart)",
    "n_fav": "sum(n_fav)",
    "n_active_days": "sum(n_new_days)",
    "evening_ratio": "sum(n_evening) / sum(n_events)",
    # The gaps sum to the total time span, so their mean can be computed without sorting.
    "mean_inter_event_gap_min": f"try_divide({_SPAN} / 60, sum(n_events) - 1)",
    "activity_span_days": f"{_SPAN} div {DAY_SECONDS} + 1",
    "bought": "int(sum(n_buy) > 0)",
}

_SESSION_FEATURES = {
    "n_sessions": "count(*)",
    "avg_session_len": "avg(raw_length)",
    "median_session_len": "median(raw_length)",
    # Whole microseconds sum exactly in any order, so identical activity yields bit-identical features.
    "avg_session_duration_min": "avg(rint(duration_minutes * 6e7)) / 6e7",
    "max_session_duration_min": "max(duration_minutes)",
}

_DERIVED_FEATURES = {
    "cart_rate": "n_cart / greatest(n_pv, 1)",
    "fav_rate": "n_fav / greatest(n_pv, 1)",
    "interaction_rate": "try_divide(n_cart + n_fav, total_events)",
    "sessions_per_active_day": "n_sessions / n_active_days",
    "avg_events_per_active_day": "total_events / n_active_days",
    "items_per_session": "n_items / greatest(n_sessions, 1)",
    "has_cart_and_fav": "int(n_cart > 0 AND n_fav > 0)",
}


def check_no_label_features(features: Iterable[str]) -> None:
    """Raise ``DataError`` if any feature name is in ``LABEL_NAMES``."""
    if leaking := [name for name in features if name in LABEL_NAMES]:
        raise DataError(
            f"these features would give the label away: {', '.join(leaking)}"
        )


def _aliased_expressions(expressions: dict[str, str]) -> list[Column]:
    return parse_expressions(
        *(f"{expression} AS {name}" for name, expression in expressions.items())
    )


def _activity_aggregates(in_window: str = "true") -> list[Column]:
    counts = {
        name: f"count_if({predicate} AND {in_window})"
        for name, predicate in _TALLIES.items()
    }
    return _aliased_expressions(
        {
            **counts,
            "first_at": "min(epoch_s)",
            "last_seen_at": f"max(if({in_window}, epoch_s, NULL))",
        }
    )


def _category_counts_by_value(looks: DataFrame) -> DataFrame:
    """Compute ``_user_category_counts`` with grouping sets, distributing even a single user across all tasks.

    Partial aggregation before the second shuffle (by user) becomes less effective as the task count grows.
    """
    grouping_sets = [["user_id", "category_id"], ["user_id", "item_id"]]
    counts = looks.groupingSets(grouping_sets, "user_id", "category_id", "item_id").agg(
        F.count("*").alias("n")
    )
    return counts.selectExpr(
        "user_id", "category_id", "n", "bigint(item_id IS NOT NULL) AS n_new_items"
    )


def _looks_by_user(looks: DataFrame) -> DataFrame:
    """Compute ``_user_category_counts`` for users who each fit in a task. Per-user totals reuse its single shuffle."""
    item = F.col("item_id")
    is_new = item.isNotNull() & ~item.eqNullSafe(
        F.lag(item).over(Window.partitionBy("user_id").orderBy(item))
    )
    per_category = looks.withColumn("is_new", is_new).groupBy("user_id", "category_id")
    return per_category.agg(
        *_aliased_expressions({"n": "count(*)", "n_new_items": "count_if(is_new)"})
    )


def _user_category_counts(events: DataFrame) -> DataFrame:
    """Count events (``n``) per user and category. ``n_new_items`` sums to each user's distinct item count."""
    interactions = events.select("user_id", "category_id", "item_id")
    if fits_one_task(events):
        return _category_counts_by_value(interactions)
    hot_keys = crowded_keys(events, ["user_id"])
    if hot_keys is None:
        return _looks_by_user(interactions)
    hot_users = hot_keys.selectExpr("user_id AS busy_user")
    join_condition = F.expr("user_id <=> busy_user")
    unskewed = _looks_by_user(interactions.join(hot_users, join_condition, "left_anti"))
    return unskewed.unionByName(
        _category_counts_by_value(
            interactions.join(hot_users, join_condition, "left_semi")
        )
    )


def _diversity_features(events: DataFrame) -> DataFrame:
    """Compute each user's distinct item and category counts and top category share."""
    category_count = "if(category_id IS NULL, NULL, n)"
    aggregates = {
        "n_categories": "count(category_id)",
        "n_items": "sum(n_new_items)",
        "top1_category_share": f"max({category_count}) / sum({category_count})",
    }
    return (
        _user_category_counts(events)
        .groupBy("user_id")
        .agg(*_aliased_expressions(aggregates))
    )


def top_category_share(events: DataFrame) -> DataFrame:
    """Compute each user's distinct category count and their top category's share of categorized events."""
    return _diversity_features(
        events.withColumn("item_id", F.lit(None).cast("long"))
    ).drop("n_items")


def event_features(events: DataFrame) -> DataFrame:
    """Compute the per-user features that do not depend on sessions, plus ``bought`` in the same pass.

    This uses an outer join on a unique key, which Spark eliminates when the joined columns are unused.
    """
    days = events.groupBy("user_id", epoch_day("epoch_s")).agg(
        *_activity_aggregates(), F.lit(1).alias("n_new_days")
    )
    return (
        days.groupBy("user_id")
        .agg(*_aliased_expressions(_ACTIVITY_FEATURES))
        .join(_diversity_features(events), "user_id", "left")
    )


def session_features(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add session count, length and duration features, defaulting to 0 for users without sessions."""
    per_user = sessions.groupBy("user_id").agg(*_aliased_expressions(_SESSION_FEATURES))
    return users.join(per_user, "user_id", "left").fillna(0, list(_SESSION_FEATURES))


def _timeline_features(
    events: DataFrame, timeline: Timeline, cutoff: int | None
) -> DataFrame:
    """Compute activity and session features in the same pass as sessionization.

    Slices are split at hour boundaries so that none spans two days, regardless of the session gap.
    """
    bucketed_events = with_slices(events, timeline).withColumn(
        "part", floor_div("epoch_s", HOUR_SECONDS)
    )
    slices = bucketed_events.groupBy(*timeline.piece_key).agg(
        *_activity_aggregates("true" if cutoff is None else f"epoch_s <= {cutoff}"),
        *_aliased_expressions({"last_at": "max(epoch_s)", "raw_length": "count(*)"}),
    )
    is_new_day = (F.col("n_events") > 0) & ~epoch_day("first_at").eqNullSafe(
        epoch_day("previous_at")
    )
    aggregates = {name: f"sum({name})" for name in (*_TALLIES, "raw_length")} | {
        "first_at": "min(first_at)",
        "last_seen_at": "max(last_seen_at)",
        "duration_minutes": "(max(last_at) - min(first_at)) / 60",
    }
    sessions = (
        number_sessions(slices, timeline)
        .groupBy("user_id", "session_no")
        .agg(
            *_aliased_expressions(aggregates),
            F.count_if(is_new_day).alias("n_new_days"),
        )
    )
    return (
        sessions.filter("n_events > 0")
        .groupBy("user_id")
        .agg(*_aliased_expressions(_ACTIVITY_FEATURES | _SESSION_FEATURES))
    )


def _all_features(
    events: DataFrame, sessions: DataFrame | Timeline, cutoff: int | None = None
) -> DataFrame:
    feature_events = time_window(events, end=cutoff)
    if isinstance(sessions, Timeline):
        users = _timeline_features(events, sessions, cutoff).join(
            _diversity_features(feature_events), "user_id", "left"
        )
    else:
        feature_sessions = (
            sessions
            if cutoff is None
            else sessions.filter(F.col("session_start") <= to_utc_time(F.lit(cutoff)))
        )
        users = session_features(event_features(feature_events), feature_sessions)
    return users.select("*", *_aliased_expressions(_DERIVED_FEATURES))


def labelled_features(
    events: DataFrame,
    sessions: DataFrame | Timeline = BY_GAP,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return one row per user with the features (null if undefined) and ``bought`` (1 for any purchase).

    ``sessions`` is either a precomputed sessions DataFrame or the timeline used to sessionize the events.

    Session lengths include purchases while ``total_events`` does not, so these features can leak
    the label. Use ``leak_free_features`` or a strict time split to prevent this.
    """
    check_no_label_features(features)
    return _all_features(events, sessions).select("user_id", *features, "bought")


def user_features(
    events: DataFrame, sessions: DataFrame | Timeline = BY_GAP
) -> DataFrame:
    """Return the same rows as ``labelled_features``, without the label."""
    return _all_features(events, sessions).select("user_id", *FEATURES)


def features_as_of(
    events: DataFrame, sessions: DataFrame | Timeline, cutoff: TimeLike
) -> DataFrame:
    """Compute features from events up to the cutoff. Sessions started by then are counted in full."""
    return _all_features(events, sessions, to_epoch_s(cutoff)).select(
        "user_id", *FEATURES
    )


def purchase_labels(
    users: DataFrame,
    log: DataFrame,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Add ``bought``: 1 for a purchase from ``start`` through ``end``, otherwise 0 (including users not in the log)."""
    buyers = (
        time_window(log, start, end)
        .filter(is_behavior("buy"))
        .select("user_id")
        .distinct()
    )
    return users.join(buyers.withColumn("bought", F.lit(1)), "user_id", "left").fillna(
        0, ["bought"]
    )


def leak_free_features(events: DataFrame, timeline: Timeline = BY_GAP) -> DataFrame:
    """Return labelled features, excluding purchases from feature computation to prevent label leakage."""
    non_purchase_events = events.filter(~is_behavior("buy"))
    return purchase_labels(user_features(non_purchase_events, timeline), events)


def feature_matrix(users: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Select ``user_id``, the features in order as doubles (nulls filled with 0), then any remaining columns."""
    check_no_label_features(features)
    feature_exprs = (f"coalesce(double(`{name}`), 0) AS `{name}`" for name in features)
    other_cols = (
        f"`{name}`"
        for name in users.columns
        if name != "user_id" and name not in features
    )
    return users.selectExpr("user_id", *feature_exprs, *other_cols)
