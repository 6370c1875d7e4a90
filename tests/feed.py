"""Test harness for running a streaming job on handwritten events."""

from pathlib import Path

from journeykit.operators.shapes import create_literal_df
from journeykit.runtime import session_settings
from journeykit.sources.catalog import SCHEMAS
from journeykit.streaming.feed import close_feed, read_feed
from journeykit.streaming.sinks import StreamOutput, await_all
from tests.shop import START, utc


class FeedHarness:
    """Writes events to a landing directory and restarts the streaming job for each delivery."""

    def __init__(self, spark, folder: Path, job):
        self.spark, self.job = spark, job
        self.landing = str(folder / "landing")
        self.output = StreamOutput(spark, str(folder / "output"))

    def land(self, *events: tuple) -> None:
        """Write ``(event_id, user, offset, behaviour, delay)`` events to the landing directory."""
        rows = [
            (id_, user, 1, 1, kind, START + ts, utc(START + ts + delay))
            for id_, user, ts, kind, delay in events
        ]
        create_literal_df(self.spark, SCHEMAS["behavior_feed"], rows).write.mode(
            "append"
        ).parquet(self.landing)

    def deliver(self, *events: tuple) -> int:
        """Write the events, run the job, and return the number of rows left in the state store."""
        self.land(*events)
        return self.run()

    def close(self) -> int:
        close_feed(self.spark, self.landing)
        return self.run()

    def run(self) -> int:
        with session_settings(self.spark, {"spark.sql.shuffle.partitions": 2}):
            queries = self.job(read_feed(self.spark, self.landing), self.output)
        await_all(queries)
        return sum(
            operator.numRowsTotal for operator in queries[0].lastProgress.stateOperators
        )
