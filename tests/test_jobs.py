"""Tests for batch job outputs, reports, validation and idempotency."""

import json
from pathlib import Path

import pytest

from journeykit.cli import main
from journeykit.errors import DataError, MissingInputError
from journeykit.operators.shapes import create_literal_df
from journeykit.plans import layout, refresh, sample, user_tables
from journeykit.plans.analysis import DOCUMENTS, publish_metrics, read_metrics
from journeykit.plans.ingest import IngestReport, ingest_log
from journeykit.plans.steps import RunOptions, run_steps
from journeykit.queries import live_sql, upkeep_sql
from journeykit.queries.common import raw_files
from journeykit.queries.common_sql import LOG_SESSIONS, RAW_LINES, utc
from journeykit.queries.features_sql import BUILD_USER_TABLES
from journeykit.queries.reports_sql import (
    BEHAVIOR_DISTRIBUTION,
    OVERVIEW_KPIS,
    PUBLISH_ANALYSIS_METRICS,
)
from journeykit.queries.samples_sql import SAMPLE_COMPLETE_USERS
from journeykit.sources.catalog import input_path, read_input
from journeykit.sources.keyed_table import KeyedTable
from journeykit.sources.raw_csv import read_lines, unpack_archive, with_archived_names
from journeykit.sources.tables import Workspace
from tests.compare import assert_matches_sql, assert_rows, run_sql
from tests.shop import MALFORMED_LINES, make_events_df


def read_output_lines(workspace: Workspace, name: str) -> list[str]:
    return [
        line
        for part in Path(workspace.path(name)).glob("part-*")
        for line in part.read_text("utf-8").splitlines()
    ]


@pytest.fixture
def raw_file(tmp_path):
    """Write a CSV file with two valid lines, one blank line and the synthetic malformed lines."""
    path = tmp_path / "log.csv"
    path.write_text(
        "\n".join(["1,2,3,pv,4", "", *MALFORMED_LINES, "-1,+2,03,,4"]) + "\n", "utf-8"
    )
    return path


def test_ingestion_counts_all_lines_and_is_idempotent(workspace, raw_file):
    for _ in range(2):
        assert ingest_log(workspace, str(raw_file)) == IngestReport(
            2, len(MALFORMED_LINES), 1
        )
    assert_rows(workspace.read(layout.LOG), [(1, 2, 3, "pv", 4), (-1, 2, 3, None, 4)])
    assert_rows(
        workspace.read(layout.QUARANTINE).select("line_text"), zip(MALFORMED_LINES)
    )


def test_unpacked_archive_preserves_validation_results_and_file_names(
    spark, odd_shop, workspace
):
    report = ingest_log(workspace, raw_files(spark, odd_shop))
    statuses = run_sql(
        odd_shop, f"WITH {RAW_LINES} SELECT verdict[:3] AS kind FROM judged"
    )["kind"].to_pylist()
    assert report == IngestReport(*map(statuses.count, ("goo", "bad", "bla")))
    bad_lines_sql = f"WITH {RAW_LINES} SELECT file_name, line_text, verdict FROM judged WHERE verdict LIKE 'bad%'"
    assert_matches_sql(workspace.read(layout.QUARANTINE), odd_shop, bad_lines_sql)


def test_archive_with_regular_names_unpacks_in_one_job_and_restores_names_without_join(
    spark, tmp_path
):
    lines = [(name, "1,2") for name in ("", "a.csv", "A.csv", "%2F/=x", "é" * 60)]
    sc, output_dir = spark.sparkContext, str(tmp_path)
    sc.setLocalProperty("spark.jobGroup.id", "unpacking")
    try:
        unpack_archive(
            create_literal_df(spark, "file_name STRING, line_text STRING", lines),
            output_dir,
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("unpacking")) == 1
    restored_df = with_archived_names(read_lines(spark, output_dir), output_dir)
    assert not any(file.endswith(".parquet") for file in restored_df.inputFiles())
    assert_rows(restored_df, lines)


def test_failed_strict_load_preserves_existing_table(workspace, raw_file, tmp_path):
    valid_file = tmp_path / "clean.csv"
    valid_file.write_bytes(b"5,6,7,buy,8\r\n\r\n")
    ingest_log(workspace, str(valid_file), strict=True)
    with pytest.raises(DataError, match=f"{len(MALFORMED_LINES)} bad lines"):
        ingest_log(workspace, str(raw_file), strict=True)
    assert_rows(workspace.read(layout.LOG), [(5, 6, 7, "buy", 8)])


def test_sampling_writes_events_and_user_ids_and_flags_unexpected_distribution(
    spark, workspace
):
    behaviors = ["pv"] * 18 + ["cart", "share"]
    log = make_events_df(
        spark, *((user, 0, behavior) for user in range(6) for behavior in behaviors)
    )
    assert sample.draw_sample(workspace, log, size=2) == sample.SampleReport(
        40, 2, 20.0, ("fav", "buy")
    )
    header, *sampled_ids = read_output_lines(workspace, layout.SAMPLED_USERS)
    assert header == "user_id"
    assert_rows(
        workspace.read(layout.SAMPLE).groupBy("user_id").count(),
        [(int(user), 20) for user in sampled_ids],
    )


@pytest.mark.parametrize(
    "extract",
    [lambda log, users: log, lambda log, users: log.limit(0)],
    ids=["more", "fewer"],
)
def test_sampling_fails_on_user_mismatch(spark, workspace, monkeypatch, extract):
    monkeypatch.setattr(sample, "sample_events", extract)
    with pytest.raises(DataError, match="the sample lacks"):
        sample.draw_sample(
            workspace, make_events_df(spark, (1, 0, "pv"), (2, 0, "pv")), size=1
        )


def test_builds_tables_and_documents_in_csv_workspace(spark, odd_shop, tmp_path):
    workspace = Workspace(spark, str(tmp_path), "csv")
    reports = run_steps(
        workspace,
        RunOptions(log_path=input_path(odd_shop, "behavior_log")),
        ["analysis", "tables"],
    )

    (totals,) = run_sql(odd_shop, OVERVIEW_KPIS).to_pylist()
    row_counts = [totals[name] for name in ("n_events", "n_sessions", "n_users")]
    assert list(vars(reports["tables"]).values()) == [
        *row_counts,
        totals["n_converted_users"] / totals["n_users"],
    ]
    unexplained_sql = (
        f"WITH {LOG_SESSIONS} FROM sessions WHERE NOT has_buy AND loss_pattern IS NULL"
    )
    assert (
        reports["analysis"].n_unexplained_sessions
        == run_sql(odd_shop, unexplained_sql).num_rows
        > 0
    )

    events_sql = f"WITH {LOG_SESSIONS} SELECT * EXCLUDE (gap_s), {utc('epoch_s')} AS ts FROM tagged"
    assert_matches_sql(workspace.read(layout.EVENTS), odd_shop, events_sql)
    assert_matches_sql(workspace.read(layout.USERS), odd_shop, BUILD_USER_TABLES)
    assert_matches_sql(read_metrics(workspace), odd_shop, PUBLISH_ANALYSIS_METRICS)
    assert read_output_lines(workspace, layout.USERS)[0].startswith(
        "user_id,total_events,"
    )
    documents = {
        name: list(map(json.loads, read_output_lines(workspace, f"metrics/{name}")))
        for name in DOCUMENTS
    }
    assert (
        documents["funnel"][0]["session"]["pv"]
        == documents["overview"][0]["n_sessions"]
        == totals["n_sessions"]
    )


def test_analysis_runs_without_paths_and_rejects_stale_events(spark, workspace):
    log = make_events_df(
        spark, (1, 0, "start"), (1, 1, "a→b"), (1, 2, "\\"), (1, 3, "_end")
    )
    user_tables.build_tables(workspace, log, with_paths=False)
    assert "compressed_sequence" not in workspace.read(layout.SESSIONS).columns
    publish_metrics(workspace)
    edges = ["start→_start", r"_start→a\→b", r"a\→b→\\", r"\\→__end", "__end→end"]
    assert_rows(
        read_metrics(workspace).filter("document = 'transitions'").select("metric"),
        zip(edges),
    )
    user_tables.build_tables(workspace, log, with_paths=False, with_events=False)
    with pytest.raises(MissingInputError, match="events"):
        publish_metrics(workspace)


@pytest.mark.parametrize("step", ["sample", "tables", "analysis", "models"])
def test_step_fails_on_missing_input(workspace, step):
    with pytest.raises(MissingInputError):
        run_steps(workspace, RunOptions(raw_path=workspace.path("absent.csv")), [step])


def test_partial_feed_then_replay_matches_full_rebuild(spark, odd_shop, workspace):
    feed = read_input(spark, odd_shop, "behavior_feed")
    refresh.create_live_tables(workspace, read_input(spark, odd_shop, "behavior_log"))
    refresh.apply_feed(workspace, feed.filter("event_id % 2 = 0"))
    rebuild_sql_by_table = {
        layout.LIVE_LOG: upkeep_sql.MERGE_FEED_INTO_LOG,
        layout.LIVE_SESSIONS: upkeep_sql.REFRESH_SESSIONS,
        layout.LIVE_USERS: upkeep_sql.REFRESH_USER_FEATURES,
    }
    for _ in range(2):
        refresh.apply_feed(workspace, feed)
        for name, statement in rebuild_sql_by_table.items():
            assert_matches_sql(
                KeyedTable(spark, workspace.path(name)).read(), odd_shop, statement
            )


def test_small_feed_does_not_rewrite_existing_files(spark, small_shop, workspace):
    def get_file_mtimes() -> dict[Path, int]:
        return {
            file: file.stat().st_mtime_ns
            for file in Path(workspace.root).rglob("*.parquet")
        }

    refresh.create_live_tables(workspace, read_input(spark, small_shop, "behavior_log"))
    mtimes_before = get_file_mtimes()
    feed = read_input(spark, small_shop, "behavior_feed")
    refresh.apply_feed(workspace, feed.distinct().orderBy("event_id").limit(20))
    assert mtimes_before.items() < get_file_mtimes().items()
    new_log_files = [
        str(file)
        for file in get_file_mtimes().keys() - mtimes_before.keys()
        if layout.LIVE_LOG in file.parts
    ]
    assert spark.read.parquet(*new_log_files).count() == 20


def test_cli_stops_at_failed_step_with_nonzero_exit_code(workspace, raw_file):
    assert (
        main(
            [
                "run",
                "--raw",
                str(raw_file),
                "--sample-size",
                "3",
                "--output",
                workspace.root,
            ]
        )
        == 1
    )
    assert not Path(workspace.path(layout.SESSIONS)).exists()
    assert (
        main(["ingest", "--raw", str(raw_file), "--strict", "--output", workspace.root])
        == 1
    )


def test_cli_lists_queries_and_writes_results(workspace, small_shop, capsys):
    assert main(["list"]) == 0
    assert "behavior_distribution" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "behavior_distribution",
                "--data",
                small_shop,
                "--output",
                workspace.path("mix"),
            ]
        )
        == 0
    )
    assert_matches_sql(workspace.read("mix"), small_shop, BEHAVIOR_DISTRIBUTION)


def test_cli_applies_feed(spark, workspace, small_shop):
    log_path, feed_path = (
        input_path(small_shop, name) for name in ("behavior_log", "behavior_feed")
    )
    assert main(["refresh", "--output", workspace.root, "--feed", feed_path]) == 1
    assert (
        main(
            [
                "refresh",
                "--output",
                workspace.root,
                "--log",
                log_path,
                "--feed",
                feed_path,
                "--compact",
            ]
        )
        == 0
    )
    stored_df = KeyedTable(spark, workspace.path(layout.LIVE_SESSIONS)).read()
    assert_matches_sql(stored_df, small_shop, upkeep_sql.REFRESH_SESSIONS)


def test_cli_streams_from_landing_directory(spark, workspace, small_shop):
    landing_dir = workspace.path("landing")
    read_input(spark, small_shop, "behavior_feed").write.parquet(landing_dir)
    assert (
        main(
            [
                "stream",
                "daily-events",
                "--landing",
                landing_dir,
                "--output",
                workspace.root,
            ]
        )
        == 0
    )
    stored_df = KeyedTable(spark, workspace.path("daily_events")).read()
    assert_matches_sql(stored_df, small_shop, live_sql.STREAM_DAILY_EVENTS)


def test_cli_logs_events_excluded_from_sessions(spark, workspace, small_shop, caplog):
    landing_dir = workspace.path("landing")
    read_input(spark, small_shop, "behavior_feed").write.parquet(landing_dir)
    assert (
        main(
            ["stream", "sessions", "--landing", landing_dir, "--output", workspace.root]
        )
        == 0
    )
    assert "events left out of the sessions" in caplog.text and "'late'" in caplog.text
