"""Skew handling: keep tasks small when one key holds a large share of the rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeykit.functions.columns import ColumnOrName, floor_div
from journeykit.sizing import fits_one_task, rows_per_task
from journeykit.sources.scratch import checkpoint, materialize

# Expected number of rows that skew detection samples from a key that exactly fills one task.
_SAMPLE_ROWS_PER_TASK = 100

# Size limit for the broadcast list of skewed keys. A key beyond the limit holds less than
# 1/100,000 of the rows, and is treated as not skewed.
_MAX_SKEWED_KEYS = 100_000

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)

# ``crowded_keys`` with its arguments bound, so that several plans over the same rows can share it.
SkewDetector = Callable[[], DataFrame | None]


def crowded_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Find skewed keys (too many rows for one task), with the number of salt buckets each needs in ``lanes``.

    Row counts are estimated from a small sample; they only affect how rows are distributed. The result
    is bounded in size and marked for broadcast, or ``None`` if no key is skewed.
    """
    if fits_one_task(frame):
        return None
    sample_per_task = min(_SAMPLE_ROWS_PER_TASK, rows_per_task(frame))
    key_counts = (
        frame.select(*keys)
        .sample(sample_per_task / rows_per_task(frame), seed=0)
        .groupBy(*keys)
        .count()
    )
    top_keys = (
        key_counts.filter(F.col("count") > sample_per_task)
        .orderBy(F.desc("count"))
        .limit(_MAX_SKEWED_KEYS)
    )
    skewed = checkpoint(
        top_keys.select(*keys, F.ceil(F.col("count") / sample_per_task).alias("lanes"))
    )
    return None if skewed.isEmpty() else F.broadcast(skewed)


def skew_aware_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join skewed facts to a lookup, broadcasting it if it is known to be small and using ``salted_join`` otherwise."""
    if fits_one_task(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    search: SkewDetector | None = None,
) -> DataFrame:
    """Join skewed facts to a lookup of any size that has few rows per key. Supports inner, left, semi and anti joins.

    Fact rows with a skewed key are salted by their input partition id, which spreads even identical
    rows. Only the lookup rows of skewed keys are replicated to every salt bucket.
    """
    skewed = search() if search else crowded_keys(facts, keys)
    if skewed is None:
        return facts.join(lookup, keys, how)
    n_buckets = F.coalesce("lanes", F.lit(1))
    salted = facts.join(skewed, keys, "left").withColumn(
        "lane", F.spark_partition_id() % n_buckets
    )
    replicated = lookup.join(skewed, keys, "left").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return (
        salted.drop("lanes")
        .join(replicated.drop("lanes"), [*keys, "lane"], how)
        .drop("lane")
    )


def range_partition_blocks(
    frame: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition a DataFrame into task-sized blocks of consecutive rows, numbered by an ascending ``block``.

    Range partition boundaries are recomputed in every plan, so the result is materialized:
    all consumers must see the same blocks.
    """
    ordered = frame.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    block_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(rows_per_task(frame))
    )
    return materialize(ordered.withColumn("block", block_id))


def running_totals(
    frame: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add ``<name>`` (the running sum including the current row) and ``total_<name>`` for each amount.

    A window partitioned by group would put the whole group in one task, so it is only used when the
    DataFrame is known to be small. Group columns must not be null.
    """
    if not fits_one_task(frame):
        return block_running_totals(frame, group_by, order_by, amounts)
    group_window = Window.partitionBy(*group_by)
    running_window = group_window.orderBy(*order_by).rowsBetween(*_CUMULATIVE_FRAME)
    return frame.select(
        "*",
        *(
            F.sum(amount).over(running_window).alias(name)
            for name, amount in amounts.items()
        ),
        *(
            F.sum(amount).over(group_window).alias(f"total_{name}")
            for name, amount in amounts.items()
        ),
    )


def block_running_totals(
    frame: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute ``running_totals`` for groups of any size: sum within each block, then add the earlier blocks' total."""
    partitioned = range_partition_blocks(frame, [*group_by, *order_by])
    block_key = [*group_by, "block"]
    block_totals = partitioned.groupBy(*block_key).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    group_window = Window.partitionBy(*group_by)
    offset_window = group_window.orderBy("block").rowsBetween(*_CUMULATIVE_FRAME)
    offsets = block_totals.select(
        *block_key,
        *(
            (F.sum(name).over(offset_window) - F.col(name)).alias(name)
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in amounts),
    )
    block_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order_by)
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        partitioned.join(offsets, block_key)
        .withColumns(
            {
                name: F.col(name) + F.sum(amount).over(block_window)
                for name, amount in amounts.items()
            }
        )
        .drop("block")
    )


def flag_top_percent(
    frame: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    pct: int,
    flag_column: str,
) -> DataFrame:
    """Flag exactly the first ``ceil(pct% of n)`` of each group's n rows."""
    ranked = running_totals(frame, group_by, order_by, {"place": F.lit(1)})
    cutoff_rank = floor_div(F.col("total_place") * pct + 99, 100)
    return ranked.withColumn(flag_column, F.col("place") <= cutoff_rank).drop(
        "place", "total_place"
    )
