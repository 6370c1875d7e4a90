"""Table builds use a sort-merge join only when a sessions partition is too large for a shuffled hash join."""

import pytest

from journeykit import sizing
from journeykit.plans.layout import EVENTS
from journeykit.plans.user_tables import build_tables
from journeykit.runtime import session_settings
from journeykit.sources.tables import Workspace
from tests.compare import assert_rows


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def get_join_strategies(df) -> set[str]:
    df.collect()
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    return {
        strategy
        for strategy in ("ShuffledHashJoin", "SortMergeJoin")
        if strategy in plan
    }


def test_events_join_sessions_with_shuffled_hash_join(spark, workspace, monkeypatch):
    strategies_by_table = {}
    original_write = Workspace.write

    def write_spy(target, name, df):
        strategies_by_table[name] = get_join_strategies(df)
        return original_write(target, name, df)

    monkeypatch.setattr(Workspace, "write", write_spy)
    id_exprs = (
        "id AS event_id",
        "id % 3 AS user_id",
        "id AS item_id",
        "id % 2 AS category_id",
    )
    log = spark.range(12).selectExpr(
        *id_exprs, "'pv' AS behavior_type", "id div 6 * 7200 + id AS epoch_s"
    )
    build_tables(workspace, log, with_paths=False)
    assert strategies_by_table[EVENTS] == {"ShuffledHashJoin"}
    expected = [
        (event_id, f"{event_id % 3}_00{event_id // 6 + 1}") for event_id in range(12)
    ]
    assert_rows(workspace.read(EVENTS).select("event_id", "session_id"), expected)


@pytest.mark.parametrize(
    ("n_rows", "kind"), [(100, "ShuffledHashJoin"), (50_000, "SortMergeJoin")]
)
def test_oversized_build_side_falls_back_to_sort_merge_join(
    spark, monkeypatch, n_rows, kind
):
    monkeypatch.setattr(sizing, "TASK_BYTES", 4096)
    with sizing.bounded_hash_joins(spark):
        assert get_join_strategies(
            spark.range(n_rows).join(spark.range(n_rows - 1, 2 * n_rows), "id")
        ) == {kind}
    assert spark.conf.get(sizing.HASH_JOIN_SETTING, None) is None
