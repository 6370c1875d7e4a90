"""Exact and sketch-based rankings of the most frequent behaviour paths."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeykit.functions.behaviors import loss_pattern
from journeykit.operators.paths import COMPRESSED, RAW, bounded_paths
from journeykit.operators.timeline import BY_GAP, Timeline
from journeykit.sources.scratch import checkpoint

# On the first pass, paths longer than this are grouped by length only; see ``top_paths``.
_FIRST_PASS_CHARS = 4096

# Counters per potentially frequent path; keeps the estimation error below 7% of the threshold.
_SKETCH_COUNTERS_PER_PATH = 50

# Pre-merge the per-partition sketches into this many buckets so no single task merges them all.
_SKETCH_MERGE_BUCKETS = 64


def _count_paths(sessions: DataFrame, *group_cols: str) -> DataFrame:
    return sessions.groupBy(*group_cols, "path", "path_chars").agg(
        F.count("*").alias("n_sessions")
    )


def _top_k_per_group(counts: DataFrame, k: int, *group_cols: str) -> DataFrame:
    """Keep the top ``k`` paths per group. Spark also limits each task to ``k`` rows per group before the shuffle."""
    order = F.desc("n_sessions"), F.asc_nulls_first("path"), F.desc("path_chars")
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return counts.withColumn("path_rank", rank).filter(F.col("path_rank") <= k)


def _rank_by_outcome(sessions: DataFrame, k: int) -> DataFrame:
    outcome = F.when(F.col("has_buy"), "bought").otherwise(loss_pattern())
    counts = _count_paths(
        sessions.withColumn("outcome", outcome).filter(F.col("outcome").isNotNull()),
        "outcome",
    )
    totals = counts.groupBy("outcome").agg(F.sum("n_sessions").alias("n_outcome"))
    ranked = _top_k_per_group(counts, k, "outcome").join(totals, "outcome")
    return ranked.withColumn("share", F.col("n_sessions") / F.col("n_outcome")).drop(
        "n_outcome"
    )


def top_paths(
    events: DataFrame,
    kind: str,
    k: int,
    by_outcome: bool = False,
    timeline: Timeline = BY_GAP,
) -> DataFrame:
    """Return the exact top ``k`` paths by frequency, breaking ties by path in ascending code point order.

    With ``by_outcome``, paths are ranked separately for purchases and for each loss pattern, and
    include their ``share`` of the outcome's sessions.

    A crawler's path can reach gigabytes and rarely makes the top ``k``. Long paths are therefore
    grouped by length at first, which gives an upper bound on their counts. If such a group makes the
    top ``k``, the ranking is recomputed with paths of that length built in full.
    """
    max_chars = _FIRST_PASS_CHARS
    while True:
        sessions = bounded_paths(events, timeline, kind, max_chars)
        ranked = checkpoint(
            _rank_by_outcome(sessions, k)
            if by_outcome
            else _top_k_per_group(_count_paths(sessions), k)
        )
        oversized_paths = (
            ranked.filter(F.col("path").isNull()).select("path_chars").collect()
        )
        if not oversized_paths:
            return ranked.drop("path_chars")
        max_chars = max(2 * max_chars, *(row.path_chars for row in oversized_paths))


def top_raw_paths(
    events: DataFrame, k: int = 20, timeline: Timeline = BY_GAP
) -> DataFrame:
    """Return the most frequent uncompressed paths."""
    return top_paths(events, RAW, k, timeline=timeline)


def top_compressed_paths(
    events: DataFrame, k: int = 10, timeline: Timeline = BY_GAP
) -> DataFrame:
    """Return the most frequent paths after collapsing consecutive repeated behaviours."""
    return top_paths(events, COMPRESSED, k, timeline=timeline)


def _sketch_paths(sessions: DataFrame, k: int, n_counters: int) -> DataFrame:
    """Return one row with the approximate top ``k`` ``paths`` and session counts, or no rows for empty input."""
    partial_sketches = sessions.groupBy(
        (F.spark_partition_id() % _SKETCH_MERGE_BUCKETS).alias("lane")
    ).agg(
        F.expr(f"approx_top_k_accumulate(path, {n_counters})").alias("sketch"),
        F.count("*").alias("n_sessions"),
        F.count("path").alias("n_spelled"),
    )
    return partial_sketches.groupBy(F.lit(True).alias("has_sessions")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {k})"
        ).alias("paths"),
        F.sum("n_sessions").alias("total_sessions"),
        F.sum(F.col("n_sessions") - F.col("n_spelled")).alias("n_unspelled"),
    )


def frequent_paths(
    events: DataFrame, min_share: float = 0.005, timeline: Timeline = BY_GAP
) -> DataFrame:
    """Return every raw path followed by at least ``min_share`` of sessions, with an approximate count.

    Fixed-size sketches avoid shuffling the long tail of rare paths. The threshold is 10% below
    ``min_share`` to prevent false negatives, so paths just under ``min_share`` may be included.
    As in ``top_paths``, long paths are built in full only if there are enough to affect the result.
    """
    threshold = 0.9 * min_share * F.col("total_sessions")
    k = math.ceil(2 / min_share)
    n_counters = math.ceil(_SKETCH_COUNTERS_PER_PATH / min_share)
    max_chars = _FIRST_PASS_CHARS
    while True:
        summary = checkpoint(
            _sketch_paths(
                bounded_paths(events, timeline, RAW, max_chars), k, n_counters
            )
        )
        if summary.filter(F.col("n_unspelled") >= threshold).isEmpty():
            break
        max_chars *= 16
    candidates = summary.select(
        F.inline("paths").alias("path", "approx_sessions"), "total_sessions"
    )
    return candidates.filter(
        F.col("path").isNotNull() & (F.col("approx_sessions") >= threshold)
    )
