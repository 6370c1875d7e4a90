"""Backfill by replaying recorded input through a streaming job.

The input is written to a landing folder in a few deliveries. After each one, the job resumes from its checkpoint,
processes the new data and stops, just like a scheduled run.
"""

import math
from collections.abc import Callable
from itertools import pairwise
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from journeykit.errors import JourneyError
from journeykit.functions.clock import epoch_seconds, to_utc_time
from journeykit.runtime import session_settings
from journeykit.sizing import estimated_bytes
from journeykit.sources.files import exists, resolve_hadoop_path
from journeykit.sources.raw_csv import stream_lines, unpack_archive
from journeykit.streaming.feed import close_feed, read_feed
from journeykit.streaming.sinks import StreamOutput, await_all

StreamJob = Callable[[DataFrame, StreamOutput], list[StreamingQuery]]

DELIVERIES = 2

# Subfolder of a job's output that receives the replayed input.
LANDING = "landing"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MIN_FEED_BYTES_PER_STORE = 1 << 20
_MAX_FEED_BYTES_PER_STORE = 8 << 20
_MIN_STATE_STORES = 4
_QUERY_START_LOCK = Lock()

# On a local file system, Spark's default checkpoint file manager spawns several processes per rename.
_CHECKPOINT_MANAGER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def estimate_state_partitions(feed_bytes: int, n_cores: int) -> int:
    """Estimate the number of state store partitions: up to one per core, and more once those reach their size limit.

    Extra stores are costly because each store's task reports on all of them.
    """
    partitions_for_cores = min(
        n_cores, math.ceil(feed_bytes / _MIN_FEED_BYTES_PER_STORE)
    )
    return max(
        _MIN_STATE_STORES,
        partitions_for_cores,
        math.ceil(feed_bytes / _MAX_FEED_BYTES_PER_STORE),
    )


def _replay_settings(
    input_df: DataFrame, output: StreamOutput, is_last: bool
) -> dict[str, object]:
    """Return session settings that reduce per-batch overhead."""
    state_partitions = estimate_state_partitions(
        estimated_bytes(input_df), output.spark.sparkContext.defaultParallelism
    )
    file_system, _ = resolve_hadoop_path(output.spark, output.root)
    return {
        # AQE does not coalesce streaming partitions, and each partition commits its state on every batch.
        _SHUFFLE_PARTITIONS: min(
            int(output.spark.conf.get(_SHUFFLE_PARTITIONS)), state_partitions
        ),
        # Only the last delivery needs a no-data micro-batch to flush state; earlier ones are flushed by the next.
        "spark.sql.streaming.noDataMicroBatches.enabled": is_last,
        **(_CHECKPOINT_MANAGER_SETTINGS if file_system.getScheme() == "file" else {}),
    }


def _process_available_data(
    job: StreamJob, stream: DataFrame, output: StreamOutput, settings: dict[str, object]
) -> None:
    """Start the job with the given settings and wait for its queries to finish.

    A query copies the session settings at startup, so the lock stops concurrent replays from using each other's.
    """
    with _QUERY_START_LOCK, session_settings(output.spark, settings):
        queries = job(stream, output)
    await_all(queries)


def _landing_folder(output: StreamOutput) -> str:
    landing_path = output.path(LANDING)
    if exists(output.spark, landing_path):
        raise JourneyError(
            f"{output.root} already holds a replay; a second one would count every row again"
        )
    return landing_path


def replay_feed(
    feed: DataFrame,
    job: StreamJob,
    output: StreamOutput,
    n_deliveries: int = DELIVERIES,
) -> None:
    """Run a job over a recorded feed, split by arrival time into roughly equal deliveries, and close the feed."""
    spark = output.spark
    landing_path = _landing_folder(output)
    arrived_at = F.col("arrived_at")
    probabilities = [index / n_deliveries for index in range(1, n_deliveries)]
    boundaries = feed.select(epoch_seconds(arrived_at).alias("second")).approxQuantile(
        "second", probabilities, 0.01
    )
    for start, end in pairwise(
        [None, *(to_utc_time(F.lit(int(boundary))) for boundary in boundaries), None]
    ):
        delivery_df = feed if start is None else feed.filter(arrived_at >= start)
        delivery_df = (
            delivery_df if end is None else delivery_df.filter(arrived_at < end)
        )
        delivery_df.write.mode("append").parquet(landing_path)
        is_last = end is None
        if is_last:
            close_feed(spark, landing_path)
        _process_available_data(
            job,
            read_feed(spark, landing_path),
            output,
            _replay_settings(feed, output, is_last),
        )


def replay_files(
    lines: DataFrame,
    job: StreamJob,
    output: StreamOutput,
    n_deliveries: int = DELIVERIES,
) -> None:
    """Run a job over archived raw lines, keeping each file within a single delivery."""
    landing_path = _landing_folder(output)
    for index in range(n_deliveries):
        unpack_archive(
            lines.filter(F.pmod(F.hash("file_name"), F.lit(n_deliveries)) == index),
            landing_path,
        )
        settings = _replay_settings(lines, output, is_last=index == n_deliveries - 1)
        _process_available_data(
            job, stream_lines(output.spark, landing_path), output, settings
        )
