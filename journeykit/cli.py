"""Command-line interface for batch pipelines, individual queries, ingestion, refreshes and streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from journeykit.definitions import SEED, SESSION_GAP_MINUTES, TEST_SHARE
from journeykit.errors import JourneyError
from journeykit.models.classifiers import MAX_TREE_DEPTH, ModelSettings
from journeykit.plans import refresh, tuning
from journeykit.plans.ingest import ingest_log, salvage_quarantine
from journeykit.plans.layout import USERS
from journeykit.plans.steps import STEPS, RunOptions, run_steps
from journeykit.plans.training import GROUP_SPLIT, SPLITS
from journeykit.plans.user_tables import read_built_tables
from journeykit.queries.directory import all_queries
from journeykit.runtime import get_session
from journeykit.sources.catalog import read_with_schema
from journeykit.sources.raw_csv import stream_lines
from journeykit.sources.tables import FORMATS, Workspace, write_table
from journeykit.streaming import carts, counters, ledger, repair, sessions
from journeykit.streaming.feed import ARRIVAL_GRACE_SECONDS, read_feed
from journeykit.streaming.raw_files import start_raw_ingest
from journeykit.streaming.sinks import StreamOutput, await_all
from journeykit.streaming.windowed import report_excluded_events

logger = logging.getLogger("journeykit")

# Maps each streaming job to its start function and the reader for its landing directory.
STREAMS = {
    "raw-files": (start_raw_ingest, stream_lines),
    "ledger": (ledger.start_event_ledger, read_feed),
    "sessions": (sessions.start_sessions, read_feed),
    "hourly-funnel": (sessions.start_hourly_funnel, read_feed),
    "cart-alerts": (carts.start_cart_alerts, read_feed),
    "daily-events": (counters.start_daily_events, read_feed),
    "user-segments": (counters.start_user_segments, read_feed),
    "mix-watch": (counters.start_mix_watch, read_feed),
}

# Maps each windowed streaming job to its output table.
WINDOWED = {
    "sessions": sessions.SESSIONS,
    "hourly-funnel": sessions.HOURLY_FUNNEL,
    "cart-alerts": carts.CART_ALERTS,
    "mix-watch": counters.MIX_WINDOWS,
}

# Streaming jobs whose results can be corrected for late-arriving events.
REPAIRS = {
    "sessions": repair.correct_sessions,
    "cart-alerts": repair.withdraw_cart_alerts,
}


def _list_queries(args: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    result_df = all_queries()[args.name](get_session(args.master), args.data)
    if args.output:
        write_table(result_df, args.output, args.format)
    else:
        result_df.show(args.rows, truncate=60)


def _run_pipeline(args: argparse.Namespace) -> None:
    options = RunOptions(
        raw_path=args.raw,
        log_path=args.log,
        sample_size=args.sample_size,
        seed=args.seed,
        gap_minutes=args.gap_minutes,
        split_name=args.split,
        test_share=args.test_share,
        boosted=not args.no_boosted,
        model_settings=ModelSettings(
            n_trees=args.trees, forest_depth=args.forest_depth
        ),
    )
    steps = args.steps or [
        step for step in STEPS if not (args.log and step == "sample")
    ]
    run_steps(
        Workspace(get_session(args.master), args.output, args.format), options, steps
    )


def _tune(args: argparse.Namespace) -> None:
    workspace = Workspace(get_session(args.master), args.output)
    settings = ModelSettings(seed=args.seed, n_trees=args.trees)
    tuning.tune_forest_depth(
        workspace,
        read_built_tables(workspace, USERS)[0],
        args.depths,
        args.test_share,
        settings,
    )


def _ingest(args: argparse.Namespace) -> None:
    workspace = Workspace(get_session(args.master), args.output)
    ingest_log(workspace, args.raw, args.strict)
    if args.salvage:
        salvage_quarantine(workspace)


def _refresh(args: argparse.Namespace) -> None:
    workspace = Workspace(get_session(args.master), args.output)
    if args.log:
        refresh.create_live_tables(
            workspace, read_with_schema(workspace.spark, args.log, "behavior_log")
        )
    if args.feed:
        refresh.apply_feed(
            workspace, read_with_schema(workspace.spark, args.feed, "behavior_feed")
        )
    if args.compact:
        refresh.compact_live_tables(workspace)


def _stream(args: argparse.Namespace) -> None:
    spark, (start_job, read_stream) = get_session(args.master), STREAMS[args.job]
    output = StreamOutput(spark, args.output, args.interval)
    options = {"lanes": args.lanes} if start_job is carts.start_cart_alerts else {}
    if args.job in WINDOWED:
        options["slack_seconds"] = args.slack_seconds
    await_all(start_job(read_stream(spark, args.landing), output, **options))
    if args.job in WINDOWED:
        report_excluded_events(output, WINDOWED[args.job])


def _repair(args: argparse.Namespace) -> None:
    REPAIRS[args.job](StreamOutput(get_session(args.master), args.output))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="journeykit", description="Clickstream analytics on Apache Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    subparsers.add_parser("list", help="name the ready-made queries").set_defaults(
        action=_list_queries
    )

    query_cmd = subparsers.add_parser(
        "query", help="show or store the result of one ready-made query"
    )
    query_cmd.set_defaults(action=_run_query)
    query_cmd.add_argument("name", choices=all_queries(), metavar="name")
    query_cmd.add_argument("--data", required=True, help="folder of the input tables")
    query_cmd.add_argument("--output", help="table to replace with the result")
    query_cmd.add_argument("--format", choices=FORMATS, default="parquet")
    query_cmd.add_argument(
        "--rows", type=int, default=30, help="rows to show when nothing is stored"
    )

    training_parser = argparse.ArgumentParser(add_help=False)
    training_parser.add_argument("--output", required=True, help="workspace folder")
    training_parser.add_argument("--seed", type=int, default=SEED)
    training_parser.add_argument("--test-share", type=float, default=TEST_SHARE)
    training_parser.add_argument(
        "--trees",
        type=int,
        default=ModelSettings.n_trees,
        help="trees of each ensemble",
    )
    depth_kwargs = {
        "type": int,
        "choices": range(MAX_TREE_DEPTH + 1),
        "metavar": "DEPTH",
    }

    run_cmd = subparsers.add_parser(
        "run", parents=[training_parser], help="sample, build tables, analyse and train"
    )
    run_cmd.set_defaults(action=_run_pipeline)
    source_group = run_cmd.add_mutually_exclusive_group()
    source_group.add_argument("--raw", help="headerless CSV files to sample users from")
    source_group.add_argument(
        "--log", help="Parquet log to take whole, without sampling"
    )
    run_cmd.add_argument("--steps", nargs="+", choices=STEPS, help="default: all")
    run_cmd.add_argument(
        "--sample-size",
        type=int,
        help="default: 5,000 users, or half of them if that is less",
    )
    run_cmd.add_argument("--gap-minutes", type=float, default=SESSION_GAP_MINUTES)
    run_cmd.add_argument("--split", choices=SPLITS, default=GROUP_SPLIT)
    run_cmd.add_argument(
        "--forest-depth",
        default=ModelSettings.forest_depth,
        help=f"up to {MAX_TREE_DEPTH}",
        **depth_kwargs,
    )
    run_cmd.add_argument(
        "--no-boosted", action="store_true", help="skip the gradient-boosted trees"
    )
    run_cmd.add_argument(
        "--format",
        choices=FORMATS,
        default="parquet",
        help="format of the stored tables",
    )

    tune_cmd = subparsers.add_parser(
        "tune",
        parents=[training_parser],
        help="choose the forest's depth on a run's stored users",
    )
    tune_cmd.set_defaults(action=_tune)
    tune_cmd.add_argument("--depths", nargs="+", default=tuning.DEPTHS, **depth_kwargs)

    ingest_cmd = subparsers.add_parser(
        "ingest", help="load raw CSV files into a typed table"
    )
    ingest_cmd.set_defaults(action=_ingest)
    ingest_cmd.add_argument("--raw", required=True, help="headerless CSV files")
    ingest_cmd.add_argument("--output", required=True, help="workspace folder")
    error_mode_group = ingest_cmd.add_mutually_exclusive_group()
    error_mode_group.add_argument(
        "--strict", action="store_true", help="fail on any bad line"
    )
    error_mode_group.add_argument(
        "--salvage",
        action="store_true",
        help="get the events that can be saved out of bad lines",
    )

    refresh_cmd = subparsers.add_parser(
        "refresh", help="keep the stored log, sessions and user features current"
    )
    refresh_cmd.set_defaults(action=_refresh)
    refresh_cmd.add_argument("--output", required=True, help="workspace folder")
    refresh_cmd.add_argument(
        "--log", help="Parquet log to build the three tables from anew"
    )
    refresh_cmd.add_argument("--feed", help="Parquet feed to apply to them")
    refresh_cmd.add_argument(
        "--compact",
        action="store_true",
        help="then fold all applied feeds into the tables",
    )

    stream_cmd = subparsers.add_parser("stream", help="start or resume a streaming job")
    stream_cmd.set_defaults(action=_stream)
    stream_cmd.add_argument("job", choices=STREAMS)
    stream_cmd.add_argument(
        "--landing", required=True, help="folder in which files arrive"
    )
    stream_cmd.add_argument(
        "--output", required=True, help="folder of the job's tables and checkpoints"
    )
    stream_cmd.add_argument(
        "--interval",
        help="such as '1 minute'; default: work off what has landed and stop",
    )
    stream_cmd.add_argument(
        "--lanes",
        type=int,
        default=carts.DEFAULT_SALT_BUCKETS,
        help="cart-alerts: state rows per user and item; keep it on resuming",
    )
    stream_cmd.add_argument(
        "--slack-seconds",
        type=int,
        default=ARRIVAL_GRACE_SECONDS,
        help="jobs that close windows: how long to wait for files that land out of order",
    )

    repair_cmd = subparsers.add_parser(
        "repair",
        help="correct a streaming job's results with the events that came too late",
    )
    repair_cmd.set_defaults(action=_repair)
    repair_cmd.add_argument("job", choices=REPAIRS)
    repair_cmd.add_argument(
        "--output", required=True, help="folder of the job's tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.action(args)
    except JourneyError as error:
        logger.error("%s", error)
        return 1
    return 0
