"""Reproducible sampling of users with their full histories, and of the first rows of a log."""

from collections import Counter
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeykit.definitions import SAMPLE_USERS, SEED
from journeykit.errors import DataError
from journeykit.operators.sieve import BloomFilter, has_compatible_key_type
from journeykit.operators.skew import skew_aware_join
from journeykit.operators.timeline import cumulative_window
from journeykit.sizing import fits_one_task
from journeykit.sources.scratch import checkpoint, materialize

HEAD_ROWS = 100_000

# Hashes are bucketed by this many leading hexadecimal digits, giving 4,096 equally likely buckets.
_PREFIX_DIGITS = 3


def distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids."""
    return df.select("user_id").filter(F.col("user_id").isNotNull()).distinct()


def stratified_sample_filter(
    users: DataFrame,
    stratum: Column,
    allocate_quotas: Callable[[Counter], Mapping[int, int]],
    seed: int,
) -> Column:
    """Build a predicate that selects an exact number of users per stratum: those with the lowest hashes.

    A user's hash is the MD5 of ``<seed>:<user_id>``, so the sample does not depend on row order or
    partitioning. ``allocate_quotas`` takes the stratum sizes and returns the sample size for each.

    To avoid a global sort, a histogram of hash prefixes locates the bucket where each quota is
    reached, and only that bucket is ranked. ``users`` is scanned twice, so it should be materialized.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("user_id").cast("string")))
    hashes = users.select(
        stratum.alias("stratum"),
        digest.alias("lot"),
        digest.substr(1, _PREFIX_DIGITS).alias("prefix"),
    )
    histogram = sorted(hashes.groupBy("stratum", "prefix").count().collect())
    stratum_sizes = Counter()
    for stratum_id, _, count in histogram:
        stratum_sizes[stratum_id] += count

    remaining_quotas = dict(allocate_quotas(stratum_sizes))
    cutoff_rank = F.lit(None)
    for stratum_id, prefix, count in histogram:
        if 0 < remaining_quotas[stratum_id] <= count:
            is_cutoff_bucket = (F.col("stratum") == stratum_id) & (
                F.col("prefix") == prefix
            )
            cutoff_rank = F.when(
                is_cutoff_bucket, remaining_quotas[stratum_id]
            ).otherwise(cutoff_rank)
        remaining_quotas[stratum_id] -= count

    rank = F.row_number().over(Window.partitionBy("stratum", "prefix").orderBy("lot"))
    ranked = hashes.filter(cutoff_rank.isNotNull()).withColumn("place", rank)
    is_sampled = F.lit(False)
    for stratum_id, cutoff_digest in (
        ranked.filter(F.col("place") == cutoff_rank).select("stratum", "lot").collect()
    ):
        is_sampled |= (stratum == stratum_id) & (digest <= cutoff_digest)
    return is_sampled


def sample_users(df: DataFrame, size: int | None = None, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` distinct users, raising ``DataError`` if there are fewer.

    The default size is 5,000 or half of the users (rounded up), whichever is smaller.
    """
    if size is not None and size < 0:
        raise ValueError("the sample size cannot be negative")

    def allocate_quotas(stratum_sizes: Counter) -> dict[int, int]:
        if size is None:
            return {0: min(SAMPLE_USERS, (stratum_sizes[0] + 1) // 2)}
        if size > stratum_sizes[0]:
            raise DataError(f"cannot draw {size} users from {stratum_sizes[0]}")
        return {0: size}

    users = checkpoint(distinct_users(df))
    return users.filter(
        stratified_sample_filter(users, F.lit(0), allocate_quotas, seed)
    )


def sample_events(log: DataFrame, users: DataFrame) -> DataFrame:
    """Return all log rows for the given users.

    If there are too many users to broadcast, apply a Bloom filter and remove its false positives with an anti join.
    """
    ids = users.select("user_id")
    if fits_one_task(ids) or not has_compatible_key_type(log, ids, "user_id"):
        return skew_aware_join(log, ids, ["user_id"], "left_semi").select(*log.columns)
    ids = materialize(ids)
    candidates = BloomFilter(ids, key="user_id").hits(
        log.filter(F.col("user_id").isNotNull())
    )
    false_positives = materialize(
        distinct_users(candidates).join(ids, "user_id", "left_anti")
    )
    return skew_aware_join(
        candidates, false_positives, ["user_id"], "left_anti"
    ).select(*log.columns)


def head_sample(log: DataFrame, size: int = HEAD_ROWS) -> DataFrame:
    """Return the ``size`` rows with the lowest ``event_id``.

    A plain top-k sends ``size`` rows from every task to a single partition. For large logs, ids are
    first counted in log2 buckets of their offset from the minimum, giving an upper bound for the scan.
    """
    ids = log.select("event_id")
    if not fits_one_task(ids):
        min_id = ids.agg(F.min("event_id")).first()[0] or 0
        bucket = F.floor(F.log2(F.col("event_id").cast("double") - float(min_id) + 1))
        histogram = ids.groupBy(bucket).agg(
            F.count("*").alias("n"), F.max("event_id").alias("highest")
        )
        # The unpartitioned window covers at most 65 buckets.
        cumulative_counts = histogram.withColumn(
            "seen", F.sum("n").over(cumulative_window(Window.orderBy("highest")))
        )
        upper_bound = (
            cumulative_counts.filter(F.col("seen") >= size)
            .agg(F.min("highest"))
            .first()[0]
        )
        if upper_bound is not None:
            log = log.filter(F.col("event_id") <= upper_bound)
    return log.orderBy("event_id").limit(size)
