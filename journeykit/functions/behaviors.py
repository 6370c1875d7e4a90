"""User behaviour rules shared by the batch and streaming jobs."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from journeykit.definitions import HIGH_VALUE_BUYS, BEHAVIOR_TOLERANCE_POINTS
from journeykit.functions.columns import ColumnOrName, as_column, parse_expressions

_LOSS_PATTERN = """
    CASE WHEN has_buy THEN NULL
         WHEN has_cart THEN 'cart_abandoned'
         WHEN has_fav THEN 'fav_only'
         WHEN only_pv THEN 'pure_pv' END"""


def is_valid_event() -> Column:
    """Return whether the row has a non-null user id, behaviour type and event time."""
    return F.expr(
        "user_id IS NOT NULL AND behavior_type IS NOT NULL AND epoch_s IS NOT NULL"
    )


def is_behavior(behavior: str) -> Column:
    """Return whether the row's behaviour type exactly matches ``behavior``."""
    return F.col("behavior_type") == behavior


def behavior_counts(*behaviors: str) -> list[Column]:
    """Return ``n_<behavior>`` aggregates that count the rows for each of the given known behaviours."""
    return parse_expressions(
        *(
            f"count_if(behavior_type = '{behavior}') AS n_{behavior}"
            for behavior in behaviors
        )
    )


def session_flags() -> list[Column]:
    """Return aggregates that reduce events to the boolean flags used by ``loss_pattern``."""
    return parse_expressions(
        "bool_or(behavior_type = 'buy') AS has_buy",
        "bool_or(behavior_type = 'cart') AS has_cart",
        "bool_or(behavior_type = 'fav') AS has_fav",
        "bool_and(behavior_type = 'pv') AS only_pv",
    )


def merge_session_flags() -> list[Column]:
    """Return aggregates that merge partial ``session_flags`` for the same session."""
    return parse_expressions(
        "bool_or(has_buy) AS has_buy",
        "bool_or(has_cart) AS has_cart",
        "bool_or(has_fav) AS has_fav",
        "bool_and(only_pv) AS only_pv",
    )


def flag_counts(*behaviors: str) -> list[Column]:
    """Return ``n_<behavior>_sessions`` aggregates that count the sessions containing each behaviour."""
    return parse_expressions(
        *(
            f"count_if(has_{behavior}) AS n_{behavior}_sessions"
            for behavior in behaviors
        )
    )


def loss_pattern() -> Column:
    """Classify how a session failed to convert; null if it converted or matches no pattern."""
    return F.expr(_LOSS_PATTERN)


def loss_counts(*patterns: str) -> list[Column]:
    """Return ``n_<pattern>`` aggregates that count the sessions with each loss pattern."""
    return parse_expressions(
        *(
            f"count_if({_LOSS_PATTERN} = '{pattern}') AS n_{pattern}"
            for pattern in patterns
        )
    )


def segment(
    n_views: ColumnOrName, n_buys: ColumnOrName, high_value_buys: int = HIGH_VALUE_BUYS
) -> Column:
    """Return the user's segment: ``high_value``, ``buyer``, ``lost`` (viewed, never bought) or ``other``."""
    n_buys = as_column(n_buys)
    return (
        F.when(n_buys >= high_value_buys, "high_value")
        .when(n_buys > 0, "buyer")
        .when(as_column(n_views) > 0, "lost")
        .otherwise("other")
    )


def exceeds_tolerance(
    expected_pct: float,
    count: ColumnOrName,
    total_count: ColumnOrName,
    tolerance: float = BEHAVIOR_TOLERANCE_POINTS,
) -> Column:
    """Return whether the observed percentage deviates from ``expected_pct`` by more than ``tolerance`` points.

    The comparison uses decimal arithmetic, so a deviation exactly at the tolerance is never flagged. If
    ``total_count`` is 0, the observed percentage is treated as 0.
    """
    total_count = F.greatest(as_column(total_count), F.lit(1))
    expected = F.lit(Decimal(str(expected_pct)))
    max_deviation = F.lit(Decimal(str(tolerance)))
    return (
        F.abs(as_column(count) * 100 - expected * total_count)
        > max_deviation * total_count
    )
