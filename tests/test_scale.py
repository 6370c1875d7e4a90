"""Query plan properties required to scale to large, skewed event logs."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from journeykit.operators.skew import crowded_keys, running_totals, skew_aware_join
from journeykit.operators.timeline import BY_GAP, with_chunks
from journeykit.plans.user_tables import build_tables
from journeykit.queries import (
    audience,
    conversion,
    evaluation,
    features,
    ingestion,
    journeys,
    reports,
    sessions,
)
from journeykit.queries.common import log_users
from journeykit.runtime import session_settings
from journeykit.sizing import ROWS_PER_TASK_SETTING
from tests.compare import assert_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        with session_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}
        ):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stuck_clock(spark):
    """Yield 30,000 events, a third from one user in a single second, with a limit of 1,000 rows per task."""
    with session_settings(
        spark, {ROWS_PER_TASK_SETTING: 1000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield spark.range(30_000).selectExpr(
            "id AS event_id",
            "if(id % 3 = 0, -1, id % 2000) AS user_id",
            "if(id % 3 = 0, 0, id) AS epoch_s",
            "'pv' AS behavior_type",
        )


def test_only_keys_over_task_row_limit_are_flagged_as_skewed(stuck_clock):
    ((user_id, salt_buckets),) = crowded_keys(stuck_clock, ["user_id"]).collect()
    assert user_id == -1 and 8 <= salt_buckets <= 13
    assert crowded_keys(stuck_clock, ["event_id"]) is None


def test_chunks_respect_row_limit_and_stay_ordered_when_timestamps_tie(stuck_clock):
    chunks = with_chunks(stuck_clock, BY_GAP).groupBy(*BY_GAP.piece_key)
    id_range = F.min("event_id").alias("low"), F.max("event_id").alias("high")
    rows = chunks.agg(F.count("*").alias("n"), *id_range).collect()
    assert sum(row.n for row in rows) == 30_000 and max(row.n for row in rows) <= 1000
    hot_key_chunks = sorted(
        (row.part, row.low, row.high) for row in rows if row.user_id == -1
    )
    assert all(
        earlier[2] < later[1]
        for earlier, later in zip(hot_key_chunks, hot_key_chunks[1:])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_join_salts_hot_key_and_matches_plain_join(
    spark, stuck_clock, plan_of, how
):
    lookup = spark.range(3000).selectExpr("id div 2 - 1 AS user_id", "id AS note")
    joined = skew_aware_join(stuck_clock, lookup, ["user_id"], how)
    assert re.search(r"hashpartitioning\(user_id#\w+, lane#", plan_of(joined))
    assert_rows(joined, stuck_clock.join(lookup, "user_id", how).collect())


def test_build_tables_runs_skew_detection_once(stuck_clock, workspace, monkeypatch):
    skew_detection_spy = Mock(wraps=crowded_keys)
    for module in ("skew", "timeline"):
        monkeypatch.setattr(
            f"journeykit.operators.{module}.crowded_keys", skew_detection_spy
        )
    report = build_tables(
        workspace, stuck_clock.selectExpr("*", "1L AS item_id", "1L AS category_id")
    )
    assert (skew_detection_spy.call_count, report.n_events, report.n_users) == (
        1,
        30_000,
        2001,
    )


def test_running_totals_partitions_large_group_into_blocks(stuck_clock, plan_of):
    totals = running_totals(
        stuck_clock, ["behavior_type"], [F.desc("event_id")], {"n": F.lit(1)}
    )
    assert re.search(r"hashpartitioning\(behavior_type#\w+, block#", plan_of(totals))
    assert_rows(
        totals.select("event_id", "n", "total_n"),
        [(n, 30_000 - n, 30_000) for n in range(30_000)],
    )


def test_sessionization_scans_once_and_shuffles_only_aggregates(
    spark, small_shop, plan_of
):
    plan = plan_of(conversion.loss_patterns(spark, small_shop))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2
    assert "partial_min" in plan.rpartition("Exchange")[2]
    assert (
        "ReadSchema: struct<user_id:bigint,behavior_type:string,epoch_s:bigint>" in plan
    )


def test_time_and_behavior_filters_are_pushed_down(spark, small_shop, plan_of):
    pushed = plan_of(ingestion.events_in_window(spark, small_shop)).partition(
        "PushedFilters"
    )[2]
    assert all(
        expr in pushed
        for expr in (
            "In(behavior_type",
            "GreaterThanOrEqual(epoch_s",
            "LessThanOrEqual(epoch_s",
        )
    )


@pytest.mark.parametrize("query", [log_users, features.features_as_of])
def test_full_feature_set_uses_two_scans(spark, small_shop, plan_of, query):
    plan = plan_of(query(spark, small_shop))
    assert plan.count("FileScan") == 2 and plan.count("Exchange hashpartitioning") == 4


def test_unused_features_are_pruned(spark, small_shop, plan_of):
    plan = plan_of(audience.cohort_means(spark, small_shop))
    assert "item_id" not in plan and "category_id" not in plan


@pytest.mark.parametrize(
    "query",
    [
        sessions.session_invariant_checks,
        sessions.session_gap_sensitivity,
        journeys.journey_transitions,
        conversion.ordered_funnel,
        conversion.abandoned_cart_recovery,
        audience.user_retention,
        audience.purchase_lead_times,
        reports.core_summary,
        reports.daily_events,
        features.leak_free_feature_matrix,
        evaluation.model_comparison,
        evaluation.threshold_metrics,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_collect_aggregates(
    spark, small_shop, plan_of, query
):
    assert not re.search(
        "Python|Cartesian|NestedLoop|collect_", plan_of(query(spark, small_shop))
    )
