"""An audit ledger of every feed row: accepted events in one table, and rejected events with the reason in another.

The job uses no watermark or state store. Status depends only on an event's own event and arrival times, and processed
IDs are stored in a table partitioned by arrival hour, so files may arrive in any order and duplicates after any delay.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from journeykit.functions.clock import epoch_seconds
from journeykit.runtime import run_together
from journeykit.sources.scratch import materialize
from journeykit.streaming.feed import ACCEPTED, delay_seconds, drop_end_marker, status
from journeykit.streaming.hourly_table import HourlyTable
from journeykit.streaming.sinks import StreamOutput

ACCEPTED_EVENTS = "accepted_events"
SET_ASIDE = "set_aside_events"
REDELIVERIES = "redeliveries"


def start_event_ledger(feed: DataFrame, output: StreamOutput) -> list[StreamingQuery]:
    """Append each event exactly once to ``accepted_events`` or ``set_aside_events``, with its ``status`` and delay.

    Stored rows are immutable. Their ``n_deliveries`` counts deliveries within the same batch, and duplicates
    in later batches are counted in ``redeliveries``.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        path = output.path("ledger_ids")
        schema = batch_df.select("event_id").schema
        seen_ids = HourlyTable(
            batch_df.sparkSession, path, schema, epoch_seconds("arrived_at")
        )
        n_deliveries = F.count("*").alias("n_deliveries")
        first_seen = (
            seen_ids.unseen(batch_df, batch_id)
            .groupBy(batch_df.columns)
            .agg(n_deliveries)
        )
        new_events = materialize(
            first_seen.withColumns(
                {"delay_seconds": delay_seconds().cast("double"), "status": status()}
            )
        )
        tables = {
            ACCEPTED_EVENTS: new_events.filter(F.col("status") == ACCEPTED),
            SET_ASIDE: new_events.filter(F.col("status") != ACCEPTED),
            REDELIVERIES: batch_df.groupBy("event_id")
            .agg(n_deliveries)
            .join(new_events, "event_id", "left_anti"),
        }
        writes = {
            name: partial(output.append_batch, name, df, batch_id)
            for name, df in tables.items()
        }
        run_together(
            batch_df.sparkSession,
            {**writes, "ids": partial(seen_ids.append, new_events, batch_id)},
        )

    return [output.each_batch("ledger", drop_end_marker(feed), write_batch)]


def read_ledger(output: StreamOutput) -> DataFrame:
    """Return accepted and rejected events, each with its total delivery count so far."""
    events = output.read(ACCEPTED_EVENTS).unionByName(output.read(SET_ASIDE))
    redelivery_counts = (
        output.read(REDELIVERIES)
        .groupBy("event_id")
        .agg(F.sum("n_deliveries").alias("n_again"))
    )
    total_deliveries = F.col("n_deliveries") + F.coalesce("n_again", F.lit(0))
    return (
        events.join(redelivery_counts, "event_id", "left")
        .withColumn("n_deliveries", total_deliveries)
        .drop("n_again")
    )
