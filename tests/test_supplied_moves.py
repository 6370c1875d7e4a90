"""Transitions within supplied sessions shuffle the events once, unless a session exceeds the per-task row limit."""

from journeykit.operators.journeys import transitions
from journeykit.operators.timeline import SUPPLIED
from journeykit.runtime import session_settings
from journeykit.sizing import ROWS_PER_TASK_SETTING
from tests.compare import assert_rows


def test_only_oversized_sessions_are_split_into_chunks(spark, capsys):
    events = spark.range(200).selectExpr(
        "string(if(id < 100, 0, id div 2)) AS session_id",
        "id * 1000 AS epoch_s",
        "if(id % 2 = 0, 'pv', 'buy') AS behavior_type",
    )
    for rows_per_task, expect_split in ((1000, False), (10, True)):
        with session_settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
            transition_counts = transitions(events, SUPPLIED)
        transition_counts.explain()
        assert ("slice#" in capsys.readouterr().out) == expect_split
        assert_rows(
            transition_counts,
            [
                ("start", "pv", 51),
                ("pv", "buy", 100),
                ("buy", "pv", 49),
                ("buy", "end", 51),
            ],
        )
