"""Tests that semi and anti joins on large key sets are exact and avoid shuffling most rows."""

import pytest

from journeykit.operators.sampling import sample_events
from journeykit.operators.sieve import MAX_BYTES, BloomJoiner
from journeykit.plans import refresh
from journeykit.runtime import session_settings
from journeykit.sizing import ROWS_PER_TASK_SETTING
from journeykit.sources.keyed_table import KeyedTable
from tests.compare import assert_rows


@pytest.fixture
def log(spark):
    """Yield 20,000 rows, some with null keys, under settings that prevent broadcasting thousands of keys."""
    with session_settings(
        spark, {ROWS_PER_TASK_SETTING: 500, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield spark.range(20_000).selectExpr(
            "nullif(id, 7) AS event_id", "nullif(id div 2, 5) AS user_id"
        )


def count_shuffled_rows(df) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize(
    ("kind", "max_bytes"), [("bigint", MAX_BYTES), ("bigint", 64), ("int", MAX_BYTES)]
)
def test_bloom_joiner_matches_plain_joins_with_null_and_duplicate_keys(
    spark, log, kind, max_bytes
):
    keys = spark.range(4000).selectExpr(f"{kind}(nullif(id div 2 * 11, 0)) AS user_id")
    joiner = BloomJoiner(keys, "user_id", max_bytes)
    for actual, join_type in (
        (joiner.matching(log), "left_semi"),
        (joiner.others(log), "left_anti"),
    ):
        assert_rows(
            actual, log.join(keys, "user_id", join_type).select(log.columns).collect()
        )


def test_sample_events_avoids_shuffle_for_large_user_set(spark, log):
    users = spark.range(6000).selectExpr("nullif(id div 2 * 3, 0) AS user_id")
    sampled_df = sample_events(log, users)
    assert_rows(
        sampled_df,
        log.filter("user_id % 3 = 0 AND user_id BETWEEN 1 AND 8999").collect(),
    )
    assert count_shuffled_rows(sampled_df) == 0


def test_read_after_large_upsert_shuffles_few_unchanged_rows(spark, log, tmp_path):
    base_df = log.dropna()
    table = KeyedTable.create(base_df, str(tmp_path), "event_id")
    updates_df = base_df.filter("event_id % 10 = 0").selectExpr(
        "event_id", "-1L AS user_id"
    )
    table.upsert(updates_df)
    current_df = table.read()
    assert_rows(
        current_df, base_df.filter("event_id % 10 > 0").union(updates_df).collect()
    )
    assert count_shuffled_rows(current_df) < 12_000


def test_refresh_reads_user_histories_without_shuffling_full_log(log, workspace):
    shuffle_counts = []
    table = refresh.PerUserTable(
        "copy",
        lambda df: shuffle_counts.append(count_shuffled_rows(df)) or df,
        rereads_log=False,
    )
    events = log.dropna().selectExpr("event_id", "event_id div 10 AS user_id")
    KeyedTable.create(events, workspace.path(table.name), "user_id")
    refresh.refresh_per_user(
        workspace, [table], events, events.filter("event_id % 10 = 0")
    )
    assert_rows(
        KeyedTable(workspace.spark, workspace.path(table.name)).read(), events.collect()
    )
    assert shuffle_counts[0] < 8000
