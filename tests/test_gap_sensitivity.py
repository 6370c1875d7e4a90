"""Tests that sessions are counted for multiple gap thresholds in one pass, without grouping by session."""

from journeykit.operators.sessions import gap_sensitivity
from journeykit.operators.shapes import create_literal_df
from tests.compare import assert_rows


def test_counts_sessions_per_gap_and_groups_by_slice(spark, capsys):
    rows = [
        (1, "buy", 0),
        (1, "pv", 300),
        (1, "cart", 601),
        (1, "pv", 4000),
        (2, "cart", -1),
    ]
    events = create_literal_df(
        spark, "user_id BIGINT, behavior_type STRING, epoch_s BIGINT", rows
    )
    metrics = gap_sensitivity(events, [15, 5])
    metrics.explain()
    aggregate_lines = [
        line for line in capsys.readouterr().out.splitlines() if "keys=[user_id" in line
    ]
    assert aggregate_lines and all("slice#" in line for line in aggregate_lines)
    assert_rows(
        metrics,
        [(5, 4, 2, 1, 2, 5 / 4, 300 / 4 / 60), (15, 3, 2, 1, 1, 5 / 3, 601 / 3 / 60)],
    )
