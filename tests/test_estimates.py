"""Tests for sketch error bounds and Markov chain absorption probabilities."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from journeykit.errors import DataError
from journeykit.models import evaluation as metrics
from journeykit.operators.markov import absorption_probability
from journeykit.operators.shapes import create_literal_df
from journeykit.operators.sketches import daily_reach
from journeykit.queries import evaluation, journeys, reports, sessions
from journeykit.queries.common_sql import LOG_EVENTS, LOG_SESSIONS, session_ctes, utc
from journeykit.queries.evaluation_sql import CURVE_AREAS
from journeykit.queries.journeys_sql import JOURNEY_TRANSITIONS
from journeykit.sources.files import list_names
from journeykit.sources.scratch import get_checkpoint_root
from tests.compare import assert_rows, run_sql, table_rows

TRANSITION_SCHEMA = "state INT, next_state INT, n BIGINT, wins BOOLEAN"


@pytest.fixture(params=["medium_shop", "odd_shop", "empty_shop"])
def any_shop(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir: str, sql: str) -> list[tuple]:
    return table_rows(run_sql(data_dir, sql))


def run_value_iteration(edges: list[tuple], terminal_values: dict) -> tuple[dict, dict]:
    """Run value iteration to convergence and return each source's total outgoing weight and each node's value."""
    n_out, values = defaultdict(int), defaultdict(float, terminal_values)
    for source, _, n in edges:
        n_out[source] += n
    while True:
        next_values = defaultdict(float)
        for source, target, n in edges:
            next_values[source] += n / n_out[source] * values[target]
        next_values.update(terminal_values)
        if all(
            abs(value - values[node]) < 1e-13 for node, value in next_values.items()
        ):
            return n_out, next_values
        values = next_values


def test_daily_reach(spark, any_shop):
    exact_rows = query_exact_rows(
        any_shop,
        f"""WITH {LOG_EVENTS}
        SELECT coalesce(day::VARCHAR, 'all'), count(*), count(DISTINCT user_id),
               count(DISTINCT user_id) FILTER (behavior_type = 'buy'), count(DISTINCT item_id),
               count(DISTINCT category_id)
        FROM (SELECT *, {utc("epoch_s")}::DATE AS day FROM ev) GROUP BY ROLLUP (day)""",
    )
    actual = sorted(reports.approx_daily_reach(spark, any_shop).collect())
    for row, expected in zip(actual, sorted(exact_rows), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_daily_reach_with_cardinality_far_above_sketch_size(spark):
    events = spark.range(400_000).selectExpr(
        "id AS user_id",
        "id div 2 AS item_id",
        "id % 9 AS category_id",
        "'buy' AS behavior_type",
        "id AS epoch_s",
    )
    overall = daily_reach(events).filter("period = 'all'").first()
    assert overall[1:] == pytest.approx(
        (400_000, 400_000, 400_000, 200_000, 9), rel=0.03
    )


def test_session_quantiles(spark, any_shop):
    values = dict(
        query_exact_rows(
            any_shop,
            f"""WITH {LOG_SESSIONS}
            SELECT metric, list(x ORDER BY x) FROM (
                SELECT 'raw_length' AS metric, raw_length AS x FROM sessions
                UNION ALL SELECT 'duration_minutes', duration_minutes FROM sessions
                UNION ALL SELECT 'gap_minutes', gap_s / 60 FROM gaps WHERE gap_s IS NOT NULL
            ) GROUP BY metric""",
        )
    )
    actual = sessions.approx_session_quantiles(spark, any_shop).collect()
    assert sorted(row[:2] for row in actual) == [
        (name, p) for name in sorted(values) for p in (25, 50, 75, 90, 99)
    ]
    for metric, percentile, n_values, value in actual:
        min_rank = bisect_left(values[metric], value) + 1
        max_rank = bisect_right(values[metric], value)
        tolerance = 0.001 * n_values + 1
        assert n_values == len(values[metric]) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= percentile / 100 * n_values <= max_rank + tolerance
        )


def test_frequent_paths(spark, any_shop):
    counts = dict(
        query_exact_rows(
            any_shop,
            f"WITH {LOG_SESSIONS} SELECT raw_sequence, count(*) FROM sessions GROUP BY 1",
        )
    )
    n_sessions = sum(counts.values())
    actual = journeys.approx_frequent_paths(spark, any_shop).collect()
    assert {path for path, n in counts.items() if n >= 0.005 * n_sessions} <= {
        row.path for row in actual
    }
    for path, estimate, total in actual:
        assert total == n_sessions and counts[path] >= 0.004 * n_sessions
        assert abs(estimate - counts[path]) <= 0.001 * n_sessions


def test_roc_auc(spark, any_shop):
    actual = sorted(evaluation.approx_roc_auc(spark, any_shop).collect())
    for row, (*group, n_cases, n_positive, exact_auc, _) in zip(
        actual, sorted(query_exact_rows(any_shop, CURVE_AREAS)), strict=True
    ):
        assert row[:4] == (*group, n_positive, n_cases - n_positive)
        assert row.approx_auc == pytest.approx(exact_auc, abs=0.003)


def test_roc_auc_with_nearly_identical_scores(spark):
    predictions = spark.range(50_000).selectExpr(
        "'run' AS split_name",
        "'m' AS model",
        "int(hash(id) % 30000 + 25000 < id) AS y_true",
        "0.5D + id * 1e-14 AS score",
    )
    exact_auc = metrics.curve_metrics(metrics.curve_points(predictions)).first().roc_auc
    assert exact_auc > 0.7
    assert metrics.approx_roc_auc(predictions).first().approx_auc == pytest.approx(
        exact_auc, abs=0.003
    )


def test_journey_buy_probability(spark, any_shop):
    edges = query_exact_rows(any_shop, JOURNEY_TRANSITIONS)
    n_out, probabilities = run_value_iteration(edges, {"buy": 1.0, "end": 0.0})
    nodes = {node for edge in edges for node in edge[:2]}
    assert_rows(
        journeys.journey_buy_probability(spark, any_shop),
        [(node, n_out[node], probabilities[node]) for node in nodes],
    )


def test_category_buy_probability(spark, any_shop):
    edges = query_exact_rows(
        any_shop,
        f"""WITH {LOG_EVENTS}, known AS (FROM ev WHERE category_id IS NOT NULL), {session_ctes("known")}
        SELECT category_id::VARCHAR, if(following = 'buy', 'buy', coalesce(onward::VARCHAR, 'end')), count(*)
        FROM (SELECT *, lead(category_id) OVER (PARTITION BY session_id ORDER BY step_no) AS onward FROM steps)
        WHERE behavior_type <> 'buy' GROUP BY ALL""",
    )
    n_out, probabilities = run_value_iteration(edges, {"buy": 1.0, "end": 0.0})
    expected = [
        (int(category), n, probabilities[category]) for category, n in n_out.items()
    ]
    assert_rows(journeys.category_buy_probability(spark, any_shop), expected)


def test_absorption_probability_with_cycles_and_hub_state(spark, tiny_tasks):
    transitions = []
    for state in range(8):
        transitions += [
            (state, (state + 1) % 8, 1, False),
            (state, 0, 1, False),
            (state, state, 500, False),
        ]
        transitions += [(state, None, 10 * state, True), (state, None, 90, False)]
    outcomes = {True: "won", False: "lost"}
    edges = [
        (state, outcomes[is_success] if target is None else target, n)
        for state, target, n, is_success in transitions
    ]
    n_out, probabilities = run_value_iteration(edges, {"won": 1.0, "lost": 0.0})
    actual = absorption_probability(
        create_literal_df(spark, TRANSITION_SCHEMA, transitions)
    )
    assert_rows(
        actual, [(state, n, probabilities[state]) for state, n in n_out.items()]
    )
    with pytest.raises(DataError, match="did not settle"):
        absorption_probability(
            create_literal_df(spark, TRANSITION_SCHEMA, transitions), max_steps=1
        )


def test_slowly_absorbing_chain_converges_early_and_leaves_one_scratch_table(spark):
    def list_scratch_tables() -> set[str]:
        return {
            name
            for name in list_names(spark, get_checkpoint_root(spark))
            if "table" in name
        }

    transitions = [
        (state, next_state, 10_000, False)
        for state in range(10)
        for next_state in range(10)
    ]
    transitions += [(0, None, 3, True), (1, None, 1, False)]
    coefficients = np.diag([100_003, 100_001, *[100_000] * 8]) - 10_000
    probabilities = np.linalg.solve(coefficients, [3] + [0] * 9).tolist()
    tables_before = list_scratch_tables()
    actual = absorption_probability(
        create_literal_df(spark, TRANSITION_SCHEMA, transitions), max_steps=30
    )
    assert_rows(actual.select("state", "probability"), enumerate(probabilities))
    assert len(list_scratch_tables() - tables_before) == 1
