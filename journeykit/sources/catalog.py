"""Schemas and readers for the shop's input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from journeykit.errors import MissingInputError
from journeykit.sources.files import exists

_INTERACTION = (
    "user_id BIGINT, item_id BIGINT, category_id BIGINT, behavior_type STRING"
)

SCHEMAS = {
    # The main event log. event_id is unique and breaks ties between equal timestamps.
    "behavior_log": f"event_id BIGINT, {_INTERACTION}, epoch_s BIGINT",
    # The recorded live feed: new and corrected events, with at-least-once delivery.
    "behavior_feed": f"event_id BIGINT, {_INTERACTION}, epoch_s BIGINT, arrived_at TIMESTAMP_NTZ",
    # An archive of headerless CSV files, one row per line.
    "raw_log_lines": "line_no BIGINT, file_name STRING, line_text STRING",
    # An export with string timestamps and tracker-assigned session IDs.
    "tagged_events": f"row_no BIGINT, {_INTERACTION}, event_time STRING, session_id STRING",
    # Panel membership. A panel is a named list of users.
    "user_panels": "user_id BIGINT, panel STRING",
    # Purchase probabilities from earlier scoring runs, with ground-truth labels.
    "scored_users": (
        "user_id BIGINT, y_true INT, prob_logistic DOUBLE, prob_forest DOUBLE, prob_boosted DOUBLE, "
        "split_name STRING"
    ),
    # Another application's log, with its own event types and microsecond timestamps.
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING",
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of the named input table."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files with the table's declared schema to avoid inferring it from the file footers."""
    if not exists(spark, path):
        raise MissingInputError(f"there is no {table_name} at {path}")
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return read_with_schema(spark, input_path(data_dir, table_name), table_name)
