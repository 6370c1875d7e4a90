"""Panels: named lists of users whose histories are extracted and validated together.

A panel's members are its distinct non-null user ids; a user may be on several panels.
"""

from pyspark.sql import DataFrame

from journeykit.definitions import BEHAVIORS
from journeykit.functions.columns import total
from journeykit.operators.quality import (
    compare_behavior_shares,
    behavior_count_aggregates,
    sample_integrity,
)
from journeykit.operators.skew import skew_aware_join


def _entries(panels: DataFrame) -> DataFrame:
    """Deduplicate panel memberships. One null id per panel may remain, so empty panels still appear in reports."""
    return panels.select("panel", "user_id").distinct()


def panel_histories(log: DataFrame, panels: DataFrame) -> DataFrame:
    """Return each member's log rows, once per panel they belong to."""
    return skew_aware_join(log, _entries(panels), ["user_id"]).select(
        "panel", *log.columns
    )


def panel_integrity(log: DataFrame, panels: DataFrame) -> DataFrame:
    """Count the members found in the log and their rows, per panel."""
    return sample_integrity(log, _entries(panels), by=["panel"])


def panel_distribution_check(log: DataFrame, panels: DataFrame) -> DataFrame:
    """Compare each behaviour's share of a panel's events with its expected share."""
    count_cols = ["n_total", *(f"n_{name}" for name in BEHAVIORS)]
    members = _entries(panels).join(
        log.groupBy("user_id").agg(*behavior_count_aggregates()), "user_id", "left"
    )
    return compare_behavior_shares(
        members.groupBy("panel").agg(*(total(name).alias(name) for name in count_cols)),
        ["panel"],
    )
