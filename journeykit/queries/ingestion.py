"""Raw log ingestion, validation and normalization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeykit.functions.clock import TimeLike, to_utc_time
from journeykit.operators import reports
from journeykit.operators.events import filter_behavior, normalize_events, time_window
from journeykit.operators.quality import validate_lines
from journeykit.plans.ingest import export_compact_log, ingest_log, salvage_quarantine
from journeykit.plans.layout import LOG, SALVAGE
from journeykit.queries.common import log_rows, open_workspace, raw_files
from journeykit.sources.catalog import read_input
from journeykit.sources.salvage import build_corruption_report, select_recovered_events


def ingest_raw_log(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the headerless CSV files into a typed table and return it, quarantining malformed lines."""
    workspace = open_workspace(spark, output)
    ingest_log(workspace, raw_files(spark, data_dir), strict)
    return workspace.read(LOG)


def _run_salvage(spark: SparkSession, data_dir: str, output: str | None) -> DataFrame:
    workspace = open_workspace(spark, output)
    ingest_log(workspace, raw_files(spark, data_dir))
    salvage_quarantine(workspace)
    return workspace.read(SALVAGE)


def salvage_raw_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the events losslessly recovered from malformed lines, with the repairs applied to each."""
    return select_recovered_events(_run_salvage(spark, data_dir, output))


def raw_damage_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize each raw file's malformed records by corruption type and recoverability."""
    return build_corruption_report(_run_salvage(spark, data_dir, output))


def validate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw file would pass a strict load, and its first malformed line."""
    return validate_lines(read_input(spark, data_dir, "raw_log_lines"))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the log: rows per behaviour, distinct users, items and categories, and the time range."""
    return reports.dataset_profile(log_rows(spark, data_dir))


def compact_log_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the log as CSV with the narrowest ID types, and report each ID column's range and type."""
    return export_compact_log(open_workspace(spark, output), log_rows(spark, data_dir))


def normalize_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the log's Unix seconds and the export's timestamp strings to one UTC timestamp column."""

    def read_normalized_events(
        origin: str, table: str, id_column: str, time_column: str
    ) -> DataFrame:
        events = normalize_events(read_input(spark, data_dir, table), time_column)
        lineage_columns = F.lit(origin).alias("origin"), F.col(id_column).alias(
            "row_id"
        )
        return events.select(
            *lineage_columns, "user_id", "behavior_type", "is_known", "ts"
        )

    log_df = read_normalized_events("log", "behavior_log", "event_id", "epoch_s")
    return log_df.unionByName(
        read_normalized_events("export", "tagged_events", "row_no", "event_time")
    )


def events_in_window(
    spark: SparkSession,
    data_dir: str,
    behaviors: Sequence[str] = ("cart", "fav", "buy"),
    start: TimeLike | None = "2025-03-08",
    end: TimeLike | None = "2025-03-10",
) -> DataFrame:
    """Filter events by behaviour and inclusive time range; both predicates are pushed down to the scan."""
    events = time_window(
        filter_behavior(log_rows(spark, data_dir), *behaviors), start, end
    )
    return events.withColumn("ts", to_utc_time("epoch_s")).drop("epoch_s")
