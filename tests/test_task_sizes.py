"""Jobs that scan the full log use bounded task sizes and restore the Spark session config afterwards."""

from contextlib import ExitStack

import pytest

from journeykit.queries import modelling, reports, sessions, upkeep
from journeykit.runtime import session_settings
from journeykit.sizing import TASK_BYTES, TASK_SIZE_SETTINGS, bounded_tasks


def get_task_size_settings(spark) -> list[str | None]:
    return [spark.conf.get(key, None) for key in TASK_SIZE_SETTINGS]


def test_overlapping_contexts_preserve_smaller_size_and_restore_config_on_last_exit(
    spark,
):
    with session_settings(spark, {TASK_SIZE_SETTINGS[0]: "1k"}):
        with ExitStack() as first_context:
            first_context.enter_context(bounded_tasks(spark))
            with bounded_tasks(spark):
                first_context.close()
                assert get_task_size_settings(spark) == ["1024", str(TASK_BYTES)]
        assert get_task_size_settings(spark) == ["1k", None]


@pytest.mark.parametrize(
    ("query", "action"),
    [
        (modelling.tune_forest_depth, "models.splits.checkpoint"),
        (upkeep.resume_and_rerun_steps, "plans.user_tables._store_sessions_with_paths"),
        (sessions.session_gap_sensitivity, "operators.sessions.materialize"),
        (modelling.publish_model_reports, "plans.user_tables.run_together"),
        (modelling.train_time_split_models, "models.splits.checkpoint"),
        (modelling.score_current_users, "plans.scoring.checkpoint"),
        (modelling.train_group_split_models, "plans.user_tables.run_together"),
        (modelling.backtest_purchase_model, "models.monitoring.materialize"),
        (reports.publish_analysis_metrics, "plans.analysis.run_together"),
        (modelling.feature_importance, "models.splits.checkpoint"),
    ],
)
def test_full_log_scan_uses_bounded_task_sizes(
    spark, small_shop, tiny_tasks, monkeypatch, query, action
):
    def raise_with_settings(*_):
        raise InterruptedError(get_task_size_settings(spark))

    monkeypatch.setattr(f"journeykit.{action}", raise_with_settings)
    with pytest.raises(InterruptedError) as exc_info:
        query(spark, small_shop)
    assert exc_info.value.args == ([str(TASK_BYTES)] * 2,) and get_task_size_settings(
        spark
    ) == [None, None]
