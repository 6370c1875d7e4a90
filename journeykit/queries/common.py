"""Input loaders and output workspace helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from journeykit.operators.events import tracked_events, valid_events
from journeykit.operators.features import labelled_features
from journeykit.operators.sessions import build_sessions
from journeykit.sources.catalog import read_input
from journeykit.sources.raw_csv import unpack_archive
from journeykit.sources.scratch import create_scratch_folder
from journeykit.sources.tables import Workspace


def log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the behaviour log, including invalid ones."""
    return read_input(spark, data_dir, "behavior_log")


def log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the behaviour log rows with a non-null user, behaviour type and timestamp."""
    return valid_events(log_rows(spark, data_dir))


def log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the behaviour log using a 30-minute inactivity gap, without computing paths."""
    return build_sessions(log_events(spark, data_dir))


def log_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and label for each user in the behaviour log."""
    return labelled_features(log_events(spark, data_dir))


def export_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid events from the tracker export, keeping the tracker's session IDs."""
    return tracked_events(read_input(spark, data_dir, "tagged_events"))


def raw_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack the raw CSV archive into a scratch directory and return its path."""
    raw_dir = create_scratch_folder(spark, "raw")
    unpack_archive(read_input(spark, data_dir, "raw_log_lines"), raw_dir)
    return raw_dir


def open_workspace(
    spark: SparkSession, output: str | None, file_format: str = "parquet"
) -> Workspace:
    """Open the workspace at ``output``, defaulting to a new scratch directory."""
    return Workspace(
        spark, output or create_scratch_folder(spark, "output"), file_format
    )
