"""Data quality checks. Each returns a report; the caller decides whether to fail."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeykit.definitions import BEHAVIORS, EXPECTED_BEHAVIOR_PCT
from journeykit.functions.behaviors import behavior_counts, exceeds_tolerance
from journeykit.functions.columns import percent, total
from journeykit.operators.losses import loss_patterns
from journeykit.operators.shapes import explode_records, cross_join_all
from journeykit.sources.raw_csv import (
    BAD_FIELDS,
    BAD_NUMBER,
    BLANK,
    GOOD,
    is_malformed_line,
    parse_lines,
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Report each raw file's line counts by status, first malformed ``line_no`` and whether a strict load passes."""
    statuses = (BLANK, BAD_FIELDS, BAD_NUMBER, GOOD)
    file_stats = (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.count_if(F.col("verdict") == status).alias(f"n_{status}")
                for status in statuses
            ),
            F.min(F.when(is_malformed_line(), F.col("line_no"))).alias(
                "first_bad_line"
            ),
        )
    )
    return file_stats.withColumn(
        "loadable", F.col(f"n_{BAD_FIELDS}") + F.col(f"n_{BAD_NUMBER}") == 0
    )


def sample_integrity(
    log: DataFrame, expected_users: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the expected users found in the log and their total rows.

    ``expected_users`` must be unique on ``user_id`` and the ``by`` columns.
    """
    joined = expected_users.join(log.groupBy("user_id").count(), "user_id", "left")
    n_listed = F.count("user_id")
    n_found = F.count("count")
    n_events = total("count")
    return joined.groupBy(*by).agg(
        n_listed.alias("n_listed"),
        n_found.alias("n_found"),
        (n_listed - n_found).alias("n_missing"),
        n_events.alias("n_events"),
        F.try_divide(n_events, n_found).alias("events_per_user"),
        (n_listed == n_found).alias("is_complete"),
    )


def behavior_count_aggregates() -> list[Column]:
    """Return aggregates for ``compare_behavior_shares``: per-behaviour counts and the non-null count ``n_total``."""
    return [F.count("behavior_type").alias("n_total"), *behavior_counts(*BEHAVIORS)]


def compare_behavior_shares(
    counts: DataFrame, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``behavior_count_aggregates`` results to one row per behaviour, flagging shares outside tolerance."""
    behaviors = explode_records(
        {
            "behavior_type": name,
            "n_events": F.col(f"n_{name}"),
            "pct": percent(f"n_{name}", "n_total"),
            "expected_pct": expected,
            "deviates": exceeds_tolerance(expected, f"n_{name}", "n_total"),
        }
        for name, expected in EXPECTED_BEHAVIOR_PCT.items()
    )
    return counts.select(*id_cols, behaviors)


def distribution_check(log: DataFrame) -> DataFrame:
    """Compare each behaviour's share of the log with its expected share. An absent behaviour has share 0."""
    return compare_behavior_shares(log.agg(*behavior_count_aggregates()))


def sample_vs_full(log: DataFrame, sample: DataFrame) -> DataFrame:
    """Compare behaviour shares and purchases per view between the full log and a sample, in percent."""
    metrics = {f"{name}_share": percent(f"n_{name}", "n_rows") for name in BEHAVIORS}
    metrics["buy_per_pv"] = percent("n_buy", "n_pv")

    def compute_metrics(df: DataFrame, prefix: str) -> DataFrame:
        counts = df.agg(F.count("*").alias("n_rows"), *behavior_counts(*BEHAVIORS))
        return counts.select(
            *(value.alias(f"{prefix}_{name}") for name, value in metrics.items())
        )

    comparison = cross_join_all(
        compute_metrics(log, "full"), compute_metrics(sample, "sample")
    ).select(
        explode_records(
            {
                "metric": name,
                "full_pct": F.col(f"full_{name}"),
                "sample_pct": F.col(f"sample_{name}"),
            }
            for name in metrics
        )
    )
    return comparison.withColumn(
        "abs_diff", F.abs(F.col("full_pct") - F.col("sample_pct"))
    )


def path_exceeds_event_count() -> Column:
    """Return whether a session's compressed path has more steps than the session has events."""
    return F.col("compressed_length") > F.col("raw_length")


def invariant_checks(sessions: DataFrame) -> DataFrame:
    """Return one row per session invariant, with counts of sessions checked and violations."""
    rules = {
        "compression_not_longer": (F.lit(True), path_exceeds_event_count()),
        "non_buying_has_pattern": (~F.col("has_buy"), F.col("loss_pattern").isNull()),
    }
    counts = loss_patterns(sessions).agg(
        *(
            F.count_if(applies).alias(f"{rule}_checked")
            for rule, (applies, _) in rules.items()
        ),
        *(
            F.count_if(applies & violated).alias(f"{rule}_broken")
            for rule, (applies, violated) in rules.items()
        ),
    )
    report = explode_records(
        {
            "rule": rule,
            "n_checked": F.col(f"{rule}_checked"),
            "n_violations": F.col(f"{rule}_broken"),
        }
        for rule in rules
    )
    return counts.select(report).withColumn("passed", F.col("n_violations") == 0)
