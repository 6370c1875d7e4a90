"""Damage that lost nothing is undone, and no value is ever guessed. All damaged lines are made up for the tests."""

import random

import pytest

from journeykit.cli import main
from journeykit.errors import MissingInputError
from journeykit.operators.shapes import create_literal_df
from journeykit.plans.ingest import read_repaired_log, salvage_quarantine
from journeykit.plans.layout import LOG
from journeykit.queries import ingestion, ingestion_sql
from journeykit.sources.raw_csv import RAW_SCHEMA
from journeykit.sources.salvage import build_corruption_report, salvage_lines
from tests.compare import assert_matches_sql, assert_rows
from tests.shop import DAY, START, utc, write_shop

RECOVERABLE_LINES = {
    "1,2,,pv,5": (1, 2, None, "pv", 5, "missing_id"),
    "1,NaN,\\N,buy,5": (1, None, None, "buy", 5, "missing_id"),
    "1;2;3;pv;5": (1, 2, 3, "pv", 5, "separator"),
    "1\t2\t3\t\t-5": (1, 2, 3, None, -5, "separator"),
    "1,2,3,a;b,5,": (1, 2, 3, "a;b", 5, "trailing_comma"),
    " 1,2 ,3, pv,5": (1, 2, 3, " pv", 5, "padding"),
    "1,4417.00,3,pv,5.0": (1, 4417, 3, "pv", 5, "whole_decimal"),
    "1,2,3,pv,2025-03-09 02:30:00": (1, 2, 3, "pv", 1741487400, "text_time"),
    "\ufeff1|2.0||pv|5": (
        1,
        2,
        None,
        "pv",
        5,
        "byte_order_mark+separator+whole_decimal+missing_id",
    ),
}
UNRECOVERABLE_LINES = {
    "user_id,item_id,category_id,behavior_type,timestamp": "header",
    "1,2,3,pv": "field_count",
    "1;2|3;pv;5": "field_count",
    "1,2,3,pv,,": "field_count",
    "x" * 10_000: "field_count",
    f"1,2,3,pv,0{2**40},2,3,pv,{START}": "field_count",
    f"1,2,3,pv,{START}7,2,3,pv,{START + 30 * DAY + 1}": "field_count",
    None: "field_count",
    ",2,3,pv,5": "user_id",
    "guest,2,,pv,5": "user_id",
    "١,2,3,pv,5": "user_id",
    "1,2.5,3,pv,5": "item_id",
    "1,9007199254740992.0,3,pv,5": "item_id",
    "1,2,99999999999999999999,pv,5": "category_id",
    "1,2,3,pv,1.7411e9": "epoch_s",
    "1,2,3,pv,2025-02-30 10:00:00": "epoch_s",
    "1,2,3,pv,": "epoch_s",
}
CONCATENATED_LINE = f"1,x,3,pv,{START}77,8,,buy,{START + 9}"


def run_salvage(spark, lines):
    return salvage_lines(
        create_literal_df(
            spark, "file_name STRING, line_text STRING", [("a", line) for line in lines]
        )
    )


def test_recovered_lines_list_applied_repairs(spark):
    expected = [
        ("a", line, 1, *event, None) for line, event in RECOVERABLE_LINES.items()
    ]
    assert_rows(run_salvage(spark, RECOVERABLE_LINES), expected)


def test_unrecoverable_lines_have_null_fields_and_failure_reason(spark):
    assert_rows(
        run_salvage(spark, UNRECOVERABLE_LINES),
        [
            ("a", line, 1, *[None] * 6, reason)
            for line, reason in UNRECOVERABLE_LINES.items()
        ],
    )


def test_concatenated_records_are_validated_independently(spark):
    records = run_salvage(spark, [CONCATENATED_LINE, CONCATENATED_LINE, "1,2"])
    expected_records = [
        (1, *[None] * 6, "item_id"),
        (2, 77, 8, None, "buy", START + 9, "glued+missing_id", None),
    ]
    assert_rows(
        records.filter("line_text != '1,2'").drop("file_name", "line_text"),
        expected_records * 2,
    )
    expected_report = [
        ("item_id", False, 2, 0, 0.4),
        ("glued+missing_id", True, 2, 2, 0.4),
        ("field_count", False, 1, 0, 0.2),
    ]
    assert_rows(build_corruption_report(records).drop("file_name"), expected_report)


def test_queries_match_reference_sql_for_all_corruption_types(spark, tmp_path):
    lines = [
        (index, f"{index % 2}.csv", line)
        for index, line in enumerate(
            [*RECOVERABLE_LINES, *UNRECOVERABLE_LINES, CONCATENATED_LINE, "1,2,3,pv,4"]
        )
    ]
    data_dir = write_shop(tmp_path, raw_log_lines=lines)
    assert_matches_sql(
        ingestion.salvage_raw_lines(spark, data_dir),
        data_dir,
        ingestion_sql.SALVAGE_RAW_LINES,
    )
    assert_matches_sql(
        ingestion.raw_damage_report(spark, data_dir),
        data_dir,
        ingestion_sql.RAW_DAMAGE_REPORT,
    )


def test_log_with_lossless_corruption_is_fully_recovered(workspace, tmp_path):
    rng = random.Random(0)
    events = [
        (
            rng.randrange(2**40),
            rng.choice([None, 7, 4417]),
            rng.randrange(-1, 9),
            "pv",
            START + rng.randrange(DAY),
        )
        for _ in range(400)
    ]

    def format_line(fields, separator=","):
        return separator.join(
            rng.choice(["", "NaN"]) if field is None else str(field) for field in fields
        )

    corruption_fns = [
        format_line,
        lambda event: format_line(event, rng.choice(";|\t")),
        lambda event: "\ufeff" + format_line(event) + ",",
        lambda event: format_line([float(event[0]), *event[1:4], utc(event[4])]),
    ]
    concatenated_lines = [
        format_line(first) + format_line(second)
        for first, second in zip(events[:50], events[50:100])
    ]
    raw_path = tmp_path / "raw.csv"
    raw_path.write_text(
        "\n".join(
            [
                *concatenated_lines,
                *(rng.choice(corruption_fns)(event) for event in events[100:]),
                "junk",
            ]
        ),
        "utf-8",
    )

    with pytest.raises(MissingInputError):
        salvage_quarantine(workspace)
    assert (
        main(
            ["ingest", "--raw", str(raw_path), "--output", workspace.root, "--salvage"]
        )
        == 0
    )
    assert (
        salvage_quarantine(workspace) == len(events) - workspace.read(LOG).count() > 300
    )
    assert read_repaired_log(workspace).schema == RAW_SCHEMA
    assert_rows(read_repaired_log(workspace), events)
