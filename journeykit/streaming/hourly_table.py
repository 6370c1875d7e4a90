"""Stream history kept outside the state store, in Parquet partitioned by hour so a batch reads only what it needs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from journeykit.functions.clock import HOUR_SECONDS
from journeykit.functions.columns import floor_div
from journeykit.sources.files import list_names


@dataclass(frozen=True)
class HourlyTable:
    """Stores the ``schema`` columns of events, including ``event_id``, partitioned by the hour of ``second``.

    Duplicates of an event must have the same ``second``. The table is append-only: a retried batch
    appends its rows again, so readers must tolerate duplicates.
    """

    spark: SparkSession
    path: str
    schema: StructType
    second: Column

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the rows of a micro-batch."""
        timestamped = batch_df.select(
            *self.schema.names,
            self.second.alias("second"),
            F.expr(f"{batch_id:d}L AS batch_no"),
        )
        timestamped.withColumn("hour", _epoch_hour("second")).write.mode(
            "append"
        ).partitionBy("hour").parquet(self.path)

    def read(self, time_ranges: DataFrame) -> DataFrame:
        """Return a superset of the rows in ``time_ranges``, whose two columns are inclusive start and end seconds.

        Only hour partitions that overlap a range are read, and within them only files inside the overall time bounds.
        """
        hours = time_ranges.toDF("first", "last").withColumn(
            "hour", F.explode(F.sequence(_epoch_hour("first"), _epoch_hour("last")))
        )
        hour_ranges = (
            hours.groupBy("hour")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .collect()
        )
        partitions = {f"hour={row.hour}" for row in hour_ranges}.intersection(
            list_names(self.spark, self.path)
        )
        schema = (
            StructType(list(self.schema)).add("second", "long").add("batch_no", "long")
        )
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in sorted(partitions))
        )
        bounds = min((row.first for row in hour_ranges), default=0), max(
            (row.last for row in hour_ranges), default=0
        )
        return df.filter(F.col("second").between(*bounds))

    def unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows whose ``event_id`` was not stored by an earlier batch."""
        if not batch_id:
            return batch_df
        seen_df = self.read(batch_df.select(self.second, self.second)).filter(
            F.col("batch_no") < batch_id
        )
        return batch_df.join(seen_df.select("event_id"), "event_id", "left_anti")


def _epoch_hour(seconds_col: str) -> Column:
    return floor_div(seconds_col, HOUR_SECONDS)
