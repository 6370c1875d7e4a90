"""Table and checkpoint sinks for streaming jobs."""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from journeykit.operators.skew import skew_aware_join
from journeykit.sources.files import read_bytes
from journeykit.sources.keyed_table import KeyedTable
from journeykit.sources.scratch import materialize, passing_scratch

logger = logging.getLogger(__name__)

_BATCH_NO = "batch_no"


@dataclass(frozen=True)
class StreamOutput:
    """An output directory on shared storage for the tables and checkpoints of streaming jobs.

    Attributes:
        interval: Processing-time trigger interval, such as ``1 minute``. If unset, a job processes
            all available files and stops.
        compact_after: Number of upserts after which a counts table is compacted.
    """

    spark: SparkSession
    root: str
    interval: str | None = None
    compact_after: int = 30

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root.rstrip('/')}/{name}"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the named table. ``schema`` is required until its first batch has been written."""
        if KeyedTable.exists(self.spark, self.path(name)):
            return KeyedTable(self.spark, self.path(name)).read()
        return (
            (self.spark.read.schema(schema) if schema else self.spark.read)
            .parquet(self.path(name))
            .drop(_BATCH_NO)
        )

    def append(self, name: str, df: DataFrame) -> StreamingQuery:
        """Append finalized rows to a Parquet table with exactly-once semantics."""
        return self._writer(name, df).format("parquet").start(self.path(name))

    def each_batch(
        self, name: str, df: DataFrame, sink: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``sink`` with each micro-batch and its number. The last batch may be replayed after a restart."""

        def cache_and_write(batch_df: DataFrame, batch_no: int) -> None:
            batch_df.persist()
            try:
                # State is committed only for fully consumed partitions, and the sink may not consume them all.
                batch_df.count()
                with passing_scratch(self.spark):
                    sink(batch_df, batch_no)
            finally:
                batch_df.unpersist()

        return self._writer(name, df).foreachBatch(cache_and_write).start()

    def each_stored_batch(
        self, name: str, df: DataFrame, sink: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Like ``each_batch``, but for stateful queries: materialize each batch to a scratch table for ``sink``.

        A cached batch keeps its lineage, so every task that reads it sends the driver a metric for every state store.
        """

        def materialize_and_write(batch_df: DataFrame, batch_no: int) -> None:
            with passing_scratch(self.spark):
                sink(materialize(batch_df), batch_no)

        return self._writer(name, df).foreachBatch(materialize_and_write).start()

    def append_batch(self, name: str, df: DataFrame, batch_no: int) -> None:
        """Append a batch to a Parquet table idempotently by overwriting that batch's partition."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/{_BATCH_NO}={batch_no}")

    def add_counts(
        self,
        name: str,
        counts: DataFrame,
        key: str,
        batch_no: int,
        derived: Mapping[str, Column] | None = None,
    ) -> None:
        """Idempotently add a batch's counts to the stored totals, upserting only the affected keys.

        The first batch creates the table. ``derived`` columns are computed from the new totals.
        """
        if not KeyedTable.exists(self.spark, self.path(name)):
            KeyedTable.create(
                counts.withColumns(derived or {}),
                self.path(name),
                key,
                batch_no=batch_no,
            )
            return
        table = KeyedTable(counts.sparkSession, self.path(name))
        if table.batch_no == batch_no or counts.isEmpty():
            return
        existing = skew_aware_join(
            table.read().select(counts.columns), counts.select(key), [key], "left_semi"
        )
        sums = (
            F.sum(column).alias(column) for column in counts.columns if column != key
        )
        table.upsert(
            counts.unionByName(existing)
            .groupBy(key)
            .agg(*sums)
            .withColumns(derived or {}),
            batch_no=batch_no,
        )
        if table.n_changes >= self.compact_after:
            table.compact()

    def watermark_before(self, name: str, batch_no: int) -> int:
        """Return the previous batch's watermark in milliseconds. The given batch drops rows at or behind it.

        Spark does not expose the watermark to ``foreachBatch``, and a restarted query has no progress history.
        It is therefore read from the checkpoint, where it is on the second line of each batch's offset log file.
        """
        if not batch_no:
            return 0
        offset_log = read_bytes(
            self.spark, f"{self._checkpoint(name)}/offsets/{batch_no - 1}"
        )
        return json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]

    def _checkpoint(self, name: str) -> str:
        return self.path(f"checkpoints/{name}")

    def _writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.trigger(**trigger).option(
            "checkpointLocation", self._checkpoint(name)
        )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    While waiting, log a warning for every batch in which the watermark dropped late rows.
    """
    last_seen = dict.fromkeys(queries, "")
    try:
        terminated = False
        while not terminated:
            terminated = all([query.awaitTermination(1) for query in queries])
            last_seen = {
                query: _warn_of_dropped_rows(query, since)
                for query, since in last_seen.items()
            }
    finally:
        for query in queries:
            query.stop()


def _warn_of_dropped_rows(query: StreamingQuery, since: str) -> str:
    """Warn about late rows dropped by batches that started after ``since``, and return the latest batch timestamp."""
    last_progress = query.lastProgress
    if last_progress is None or last_progress.timestamp <= since:
        return since
    updates = [
        progress for progress in query.recentProgress if progress.timestamp > since
    ]
    for progress in updates:
        if n_dropped := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            message = "batch %d: at least %d rows landed behind the watermark: old copies, or files out of order"
            logger.warning(message, progress.batchId, n_dropped)
    return updates[-1].timestamp
