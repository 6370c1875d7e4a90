"""Incrementally refresh the stored log, sessions and user features from the feed.

Feed rows are upserted by ``event_id``, replacing the entire log row. Derived tables are refreshed
before the feed is merged into the log, because only the old log identifies the previous user of a
corrected event. Every step is idempotent and writes only the rows that it changes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeykit.operators.events import valid_events
from journeykit.operators.features import labelled_features
from journeykit.operators.sampling import distinct_users, sample_events
from journeykit.operators.sessions import build_sessions
from journeykit.operators.sieve import BloomJoiner
from journeykit.plans.layout import LIVE_LOG, LIVE_SESSIONS, LIVE_USERS
from journeykit.sizing import bounded_tasks
from journeykit.sources.keyed_table import KeyedTable
from journeykit.sources.scratch import materialize
from journeykit.sources.tables import Workspace


@dataclass(frozen=True)
class PerUserTable:
    """A table derived from the log in which each user's rows depend only on that user's events.

    Attributes:
        name: The table's name in a workspace.
        build: Builds the table from log rows.
        rereads_log: Whether ``build`` scans its input more than once.
    """

    name: str
    build: Callable[[DataFrame], DataFrame]
    rereads_log: bool


def _build_sessions_table(log: DataFrame) -> DataFrame:
    return build_sessions(valid_events(log)).select(
        "session_id",
        "user_id",
        "session_start",
        "session_end",
        "raw_length",
        "has_buy",
        "has_cart",
        "has_fav",
    )


def _build_users_table(log: DataFrame) -> DataFrame:
    return labelled_features(valid_events(log))


SESSIONS_TABLE = PerUserTable(LIVE_SESSIONS, _build_sessions_table, rereads_log=False)
USERS_TABLE = PerUserTable(LIVE_USERS, _build_users_table, rereads_log=True)


def _deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate feed events. Redelivered rows are identical apart from ``arrived_at``, which is dropped."""
    return feed.drop("arrived_at").distinct()


def store_log(workspace: Workspace, log: DataFrame) -> KeyedTable:
    """Write a log as a keyed table that feeds can be merged into, with ``origin`` set to ``kept`` on every row."""
    with_origin = log.withColumn("origin", F.lit("kept"))
    return KeyedTable.create(
        with_origin, workspace.path(LIVE_LOG), "event_id", sort_by="user_id"
    )


def merge_feed(log: KeyedTable, feed: DataFrame) -> None:
    """Upsert a feed into the stored log. ``origin`` is ``replaced`` for ids in the initial log, else ``inserted``."""
    updates = _deduplicate_feed(feed)
    original_ids = (
        log.read(near=feed).filter(F.col("origin") != "inserted").select("event_id")
    )
    with bounded_tasks(log.spark):
        # Filter the log to the feed's ids first to avoid shuffling all of it.
        replaced = (
            BloomJoiner(feed, "event_id")
            .matching(original_ids)
            .withColumn("origin", F.lit("replaced"))
        )
        log.upsert(
            updates.join(replaced, "event_id", "left").fillna("inserted", ["origin"])
        )


def store_per_user(
    workspace: Workspace, table: PerUserTable, log: DataFrame
) -> KeyedTable:
    """Build a derived table from the full log and store it keyed by ``user_id``."""
    return KeyedTable.create(table.build(log), workspace.path(table.name), "user_id")


def refresh_per_user(
    workspace: Workspace,
    tables: Sequence[PerUserTable],
    log: DataFrame,
    feed: DataFrame,
) -> None:
    """Rebuild the rows of users with an added, removed or updated event, leaving all other rows unchanged.

    A late event can merge or renumber any of a user's sessions, so affected users are fully recomputed. Users
    with no remaining events are deleted. The affected users' histories are extracted once for all tables,
    during the log scan; only events that the feed may replace are shuffled in that step.
    """
    targets = [
        KeyedTable(workspace.spark, workspace.path(table.name)) for table in tables
    ]
    updates = _deduplicate_feed(feed)
    with bounded_tasks(workspace.spark):
        feed_joiner = BloomJoiner(feed, "event_id")
        previous_users = feed_joiner.matching(log).select("user_id")
        affected_users = materialize(
            distinct_users(feed.select("user_id").union(previous_users))
        )
        unchanged_events = feed_joiner.others(
            sample_events(log.select(*updates.columns), affected_users)
        )
        histories = unchanged_events.unionByName(updates)
        if len(tables) > 1 or tables[0].rereads_log:
            histories = materialize(histories)
        for table, target in zip(tables, targets):
            target.upsert(table.build(histories), keys=affected_users)


def create_live_tables(workspace: Workspace, log: DataFrame) -> None:
    """Create or overwrite the live log, session and user feature tables that ``apply_feed`` updates."""
    for table in (SESSIONS_TABLE, USERS_TABLE):
        store_per_user(workspace, table, log)
    store_log(workspace, log)


def apply_feed(workspace: Workspace, feed: DataFrame) -> None:
    """Apply a feed to the derived tables and then to the log. If interrupted, rerun with the same feed."""
    log = KeyedTable(workspace.spark, workspace.path(LIVE_LOG))
    refresh_per_user(workspace, [SESSIONS_TABLE, USERS_TABLE], log.read(), feed)
    merge_feed(log, feed)


def compact_live_tables(workspace: Workspace) -> None:
    """Compact the three live tables. This rewrites them, so run it far less often than ``apply_feed``."""
    for name in (LIVE_SESSIONS, LIVE_USERS, LIVE_LOG):
        KeyedTable(workspace.spark, workspace.path(name)).compact()
