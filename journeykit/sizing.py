"""Per-task size limits and DataFrame size estimates.

The row limit comes from the session setting ``spark.journeykit.rowsPerTask``. It affects query plans, never results.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from journeykit.runtime import session_settings

ROWS_PER_TASK_SETTING = "spark.journeykit.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# Approximate size of one event in a compressed columnar file.
_STORED_BYTES_PER_ROW = 8

TASK_BYTES = 16 << 20
TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
HASH_JOIN_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

# Contexts can overlap across threads. The first to enter applies the settings, and the last to exit reverts them.
_settings_ref_counts: Counter[tuple] = Counter()
_settings_exit_stacks: dict[tuple, ExitStack] = {}
_BOUNDING = Lock()


def rows_per_task(df: DataFrame) -> int:
    """Return the maximum number of rows a single task may sort or hold in memory."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the estimated size fits in one task (8 MB on disk by default), without running a job."""
    return estimated_bytes(df) <= rows_per_task(df) * _STORED_BYTES_PER_ROW


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap scan partitions and coalesced shuffle partitions at ``TASK_BYTES`` for actions in a ``with`` block.

    An event takes over ten times its on-disk size in an aggregation or sort, so Spark's default sizes cause spills.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_limits = {
        key: min(TASK_BYTES, parse_bytes(spark.conf.get(key, str(TASK_BYTES))))
        for key in TASK_SIZE_SETTINGS
    }
    with _shared_settings(spark, size_limits):
        yield


@contextmanager
def bounded_hash_joins(spark: SparkSession) -> Iterator[None]:
    """Apply ``bounded_tasks`` and prefer shuffled hash joins over sort-merge joins.

    A hash table cannot spill, so Spark still uses sort-merge if any build-side partition exceeds ``TASK_BYTES``.
    """
    with bounded_tasks(spark), _shared_settings(spark, {HASH_JOIN_SETTING: TASK_BYTES}):
        yield


@contextmanager
def _shared_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    context_key = spark, *settings
    with _BOUNDING:
        if not _settings_ref_counts[context_key]:
            _settings_exit_stacks[context_key] = ExitStack()
            _settings_exit_stacks[context_key].enter_context(
                session_settings(spark, settings)
            )
        _settings_ref_counts[context_key] += 1
    try:
        yield
    finally:
        with _BOUNDING:
            _settings_ref_counts[context_key] -= 1
            if not _settings_ref_counts[context_key]:
                del _settings_ref_counts[context_key]
                _settings_exit_stacks.pop(context_key).close()
