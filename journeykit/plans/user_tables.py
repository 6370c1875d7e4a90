"""Build the event, session and user tables used for analysis and training."""

import logging
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from journeykit.definitions import SESSION_GAP_MINUTES
from journeykit.errors import DataError, MissingInputError
from journeykit.functions.clock import to_utc_time
from journeykit.operators.events import valid_events
from journeykit.operators.features import labelled_features
from journeykit.operators.paths import session_summary
from journeykit.operators.quality import path_exceeds_event_count
from journeykit.operators.sessions import build_sessions, join_sessions
from journeykit.operators.timeline import Timeline, skewed_slice_detector
from journeykit.plans.layout import EVENTS, SESSIONS, USERS
from journeykit.runtime import run_together
from journeykit.sizing import bounded_hash_joins, bounded_tasks
from journeykit.sources.files import read_metadata, write_metadata
from journeykit.sources.tables import Workspace

logger = logging.getLogger(__name__)

_BUILD_MANIFEST = "_build.json"


@dataclass(frozen=True)
class TablesReport:
    """Row counts for each table written, and the share of users who made a purchase."""

    n_events: int | None
    n_sessions: int
    n_users: int
    buyer_share: float | None


def build_tables(
    workspace: Workspace,
    event_log: DataFrame,
    gap_minutes: float = SESSION_GAP_MINUTES,
    with_paths: bool = True,
    with_events: bool = True,
) -> TablesReport:
    """Build and overwrite the ``events``, ``sessions`` and ``users`` tables from an event log.

    Sessions are computed once and written first, then read back to build the other two tables.
    Session paths require sorting the log and are not used by analysis or training. Training on
    full user histories does not need the ``events`` table.
    """
    events = valid_events(event_log)
    timeline = Timeline(gap_minutes)
    label_metrics = Observation()
    write_metadata(workspace.spark, workspace.path(_BUILD_MANIFEST), {})
    skew_detector = skewed_slice_detector(events, timeline)
    with bounded_tasks(workspace.spark):
        if with_paths:
            n_sessions = _store_sessions_with_paths(
                workspace, session_summary(events, timeline, skew_detector)
            )
        else:
            n_sessions = workspace.write(SESSIONS, build_sessions(events, timeline))

    sessions = workspace.read(SESSIONS)
    tables = {
        USERS: labelled_features(events, sessions).observe(
            label_metrics, F.avg("bought").alias("buyer_share")
        )
    }
    if with_events:
        sessionized_events = join_sessions(
            events, sessions, ["session_id"], timeline, skew_detector
        )
        tables[EVENTS] = sessionized_events.withColumn("ts", to_utc_time("epoch_s"))
    write_jobs = {
        name: partial(workspace.write, name, df) for name, df in tables.items()
    }
    with bounded_hash_joins(workspace.spark):
        row_counts = run_together(workspace.spark, write_jobs)
    report = TablesReport(
        row_counts.get(EVENTS),
        n_sessions,
        row_counts[USERS],
        label_metrics.get["buyer_share"],
    )
    manifest = {
        "gap_minutes": gap_minutes,
        "tables": [SESSIONS, *tables],
        **asdict(report),
    }
    write_metadata(workspace.spark, workspace.path(_BUILD_MANIFEST), manifest)
    logger.info("%s", report)
    return report


def _store_sessions_with_paths(workspace: Workspace, sessions: DataFrame) -> int:
    path_metrics = Observation()
    summary = sessions.drop("raw_sequence")
    n_sessions = workspace.write(
        SESSIONS,
        summary.observe(
            path_metrics, F.count_if(path_exceeds_event_count()).alias("lengthened")
        ),
    )
    if n_lengthened := path_metrics.get["lengthened"]:
        raise DataError(f"compression lengthened the paths of {n_lengthened} sessions")
    return n_sessions


def read_built_tables(workspace: Workspace, *table_names: str) -> list[DataFrame]:
    """Read tables written by the latest ``build_tables`` run.

    Raises if that run did not finish or skipped a requested table, as the tables would be inconsistent.
    """
    built_tables = read_metadata(workspace.spark, workspace.path(_BUILD_MANIFEST)).get(
        "tables", []
    )
    if missing := [name for name in table_names if name not in built_tables]:
        raise MissingInputError(f"{workspace.root} holds no finished tables {missing}")
    return [workspace.read(name) for name in table_names]
