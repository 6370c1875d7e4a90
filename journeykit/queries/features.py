"""User features and labels."""

from pyspark.sql import DataFrame, SparkSession

from journeykit.functions.clock import TimeLike
from journeykit.models import splits
from journeykit.operators import features
from journeykit.operators.observation import observation_window
from journeykit.operators.sampling import distinct_users
from journeykit.operators.sessions import supplied_sessions
from journeykit.operators.timeline import BY_GAP
from journeykit.plans.layout import USERS
from journeykit.plans.user_tables import build_tables
from journeykit.queries.common import (
    export_events,
    log_events,
    log_rows,
    open_workspace,
)
from journeykit.sources.catalog import read_input


def build_user_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the event, session and user tables, and return each user's 23 features and label."""
    workspace = open_workspace(spark, output, file_format)
    build_tables(workspace, log_rows(spark, data_dir))
    return workspace.read(USERS)


def features_as_of(
    spark: SparkSession, data_dir: str, cutoff: TimeLike | None = None
) -> DataFrame:
    """Compute user features as of a cutoff, by default seven days into the observation window."""
    events = log_events(spark, data_dir)
    if cutoff is None:
        cutoff = observation_window(events).feature_cutoff
    return features.features_as_of(events, BY_GAP, cutoff)


def strict_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features and labels from non-overlapping time windows."""
    events = log_events(spark, data_dir)
    return splits.strict_time_training_set(events, observation_window(events))


def leak_free_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix without purchase events to prevent label leakage."""
    return features.feature_matrix(
        features.leak_free_features(log_events(spark, data_dir))
    )


def supplied_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's session features from tracker-supplied sessions instead of gap-based sessions."""
    events = export_events(spark, data_dir)
    return features.session_features(distinct_users(events), supplied_sessions(events))


def purchase_labels(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike | None = "2025-03-10",
    end: TimeLike | None = "2025-03-13",
) -> DataFrame:
    """Label each panel user by whether they purchased between ``start`` and ``end``, inclusive."""
    panel_users = distinct_users(read_input(spark, data_dir, "user_panels"))
    return features.purchase_labels(panel_users, log_rows(spark, data_dir), start, end)
