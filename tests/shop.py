"""Small test datasets. All rows, including the malformed ones, are synthetic."""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from journeykit.operators.shapes import create_literal_df
from journeykit.sizing import ROWS_PER_TASK_SETTING
from journeykit.sources.catalog import SCHEMAS, input_path

DAY = 86400

# 2025-03-03 00:00:00 UTC.
START = 1_740_960_000

GUEST_USER_ID = 7

# Limit tasks to a few rows and disable automatic broadcast joins so small inputs exercise the large-scale query plans.
TINY_TASK_SETTINGS = {
    ROWS_PER_TASK_SETTING: 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

_EDGE_CASE_BEHAVIORS = [
    None,
    "",
    "PV",
    " pv",
    "uncart",
    "préféré",
    'rate,"5"',
    "pv→buy",
    "a\nb",
    "\\",
    "😀",
    "ｐｖ",
    "x" * 1500,
]

MALFORMED_LINES = [
    "user_id,item_id,category_id,behavior_type,timestamp",
    "1,2,3,pv",
    "1,2,3,pv,4,",
    "1;2;3;pv;4",
    " 1,2,3,pv,4",
    "1,2,3,pv,4 ",
    "1,,3,pv,4",
    "1,2.0,3,pv,4",
    "1,2,3,pv,1e9",
    "１,2,3,pv,4",
    "9223372036854775808,2,3,pv,4",
    '1,2,3,"a,b",4',
    "+,2,3,pv,4",
    "1,2,3,pv,4 ",
    "   ",
]


def utc(epoch_s: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_s)


def make_log_rows(*events: tuple) -> list[tuple]:
    """Build log rows with sequential event IDs from ``(user, seconds after START, behavior[, item[, category]])``."""
    padded = ((*event, 1, 1)[:5] for event in events)
    return [
        (event_id, user, item, category, behavior, START + offset)
        for event_id, (user, offset, behavior, item, category) in enumerate(padded)
    ]


def make_events_df(spark: SparkSession, *events: tuple) -> DataFrame:
    return create_literal_df(spark, SCHEMAS["behavior_log"], make_log_rows(*events))


def write_shop(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[sql_type])
            for column, sql_type in map(str.split, ddl.split(", "))
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), input_path(str(folder), name)
        )
    return str(folder)


def _generate_interactions(
    rng: random.Random, start: int, n_days: int, n_visits: int
) -> list[tuple]:
    """Generate visits with ties, gaps at the session timeout, nulls and bad timestamps; a third use the guest ID."""

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.03 else value

    rows = []
    for _ in range(n_visits):
        user = (
            GUEST_USER_ID
            if rng.random() < 0.33
            else rng.choice([-5, 2**40, *range(10, 50)])
        )
        epoch_s = (
            start
            + rng.randrange(n_days + 1) * DAY
            + rng.choice([0, -60, 1799, rng.randrange(DAY)])
        )
        if rng.random() < 0.01:
            epoch_s = rng.choice([0, -28800, 2**31 - 20_000])
        for _ in range(rng.choice([1, 2, 3, 6, 12])):
            standard_behavior = rng.choices(
                ["pv", "cart", "fav", "buy"], [10, 4, 2, user % 3]
            )[0]
            behavior = (
                rng.choice(_EDGE_CASE_BEHAVIORS)
                if rng.random() < 0.08
                else standard_behavior
            )
            ids = (
                maybe_null(user),
                maybe_null(rng.randrange(4)),
                maybe_null(rng.randrange(-1, 5)),
            )
            rows += [(*ids, behavior, maybe_null(epoch_s))] * (
                2 if rng.random() < 0.05 else 1
            )
            epoch_s += rng.choice([0, 0, 1, 40, 300, 301, 1800, 1801])
    same_timestamp_rows = [
        (GUEST_USER_ID, 1, 1, rng.choice(["pv", "pv", "cart", "buy"]), start + 5000)
        for _ in range(40)
    ]
    purchase_only_row = (99, None, None, "buy", start + 10)
    rows += [*same_timestamp_rows, purchase_only_row]
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: random.Random, log: list[tuple]) -> list[tuple]:
    inserts = [
        (10_000 + i, *row)
        for i, row in enumerate(_generate_interactions(rng, START + 6 * DAY, 1, 80))
    ]
    updates = [
        (original[0], *rng.choice(log)[1:])
        for original in rng.sample([row for row in log if row[1] != 99], 20)
    ]
    null_user_updates = [(row[0], None, *row[2:]) for row in log if row[1] == 99]
    rows = []
    for row in inserts + updates + null_user_updates:
        delay = rng.choice(
            [0, 0.5, 2, 2, 2, 60, 3000, 7200, 7200.000001, -0.000001, 3 * DAY]
        )
        arrived_at = utc(min(max(row[-1] or 0, START), START + 12 * DAY)) + timedelta(
            seconds=delay
        )
        rows += [(*row, arrived_at)] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    before_1970 = [(-(2**31), "pv"), (-100, "cart"), (0, "pv")]
    return rows + [
        (20_000 + n, 60, 1, 1, behavior, epoch_s, utc(epoch_s + 5))
        for n, (epoch_s, behavior) in enumerate(before_1970)
    ]


def _generate_raw_lines(rng: random.Random) -> list[tuple]:
    rows = _generate_interactions(rng, START, 10, 120)
    csv_lines = [
        ",".join("" if value is None else str(value).replace("\n", "") for value in row)
        for row in rows
    ]
    numeric_edge_cases = [
        "+5,-0,007,buy,-1",
        "-9223372036854775808,9223372036854775807,3,,000000000000000000004",
    ]
    lines = [*csv_lines, *numeric_edge_cases, *MALFORMED_LINES, "", None]
    rng.shuffle(lines)
    file_lines = [
        (rng.choice(["a.csv", "A.csv", "_ünï/c d.csv", ""]), line) for line in lines
    ]
    file_lines += [("clean.csv", "1,2,3,pv,4"), ("clean.csv", ""), ("blank.csv", None)]
    bom_line = "\ufeff77,2,3,pv,4"
    file_lines += [
        ("n" * 300, bom_line),
        ("n" * 300, "78,2,3,pv,4"),
        ("日志" * 20, "79,2,3,pv,4"),
        ("日志" * 20, bom_line),
    ]
    return [(3 * i, *line) for i, line in enumerate(file_lines)]


def _generate_export(rng: random.Random) -> list[tuple]:
    invalid_timestamps = [
        None,
        "",
        "NaT",
        "2025-02-30 10:00:00",
        "2025-03-03 24:00:00",
        "2025-3-3 1:00:00",
    ]
    invalid_timestamps += [
        "2025-03-03T10:00:00",
        "2025-03-03 10:00:00 ",
        "2025-03-03 10:00:60",
        "0000-00-00 00:00:00",
    ]
    rows = []
    for row_no, (*interaction, epoch_s) in enumerate(
        _generate_interactions(rng, START + 5 * DAY, 2, 100)
    ):
        timestamp_str = (
            str(utc(epoch_s))
            if epoch_s is not None and rng.random() > 0.08
            else rng.choice(invalid_timestamps)
        )
        cookie = (
            rng.choice([None, "", "S1", "s1 ", "shared"])
            if rng.random() < 0.15
            else f"s{interaction[0]}"
        )
        rows.append((row_no, *interaction, timestamp_str, cookie))
    return rows


def _generate_scores(rng: random.Random) -> list[tuple]:
    rows = []
    for user in range(150):
        label = rng.choice([0, 0, 1, 1, 1, None, 2])
        split_name = rng.choice(["group", "time"])
        continuous_score = rng.choice(
            [rng.random(), rng.random(), 0.0, 0.5, 1.0, float("nan"), 0.29, 0.57]
        )
        discrete_score = rng.randrange(3 + 2 * (label == 1)) / 5
        rows += [
            (
                user,
                label,
                continuous_score,
                discrete_score,
                rng.choice([None, -1.0, 0.07]),
                split_name,
            )
        ] * rng.choice([1, 1, 2])
    for user in range(12):
        rows.append((user, 0, user / 12, 0.5, None, "no buyer"))
        rows.append((user, 1, user / 12, 0.5, 1.5, "all buyers"))
        rows.append((user, user % 2, 1 - user % 2, 0.3, 0.3, "no skill"))
    return rows


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Build small versions of all input tables, covering the dirty data their specifications allow."""
    rng = random.Random(seed)
    log = [
        (3 * i - 50, *row)
        for i, row in enumerate(_generate_interactions(rng, START, 10, 220))
    ]
    sentinel_like_behaviors = ["start", "pv", "_start", "end", "__end", "end\n"]
    log += [
        (-100 - n, 61, 1, 1, behavior, START + DAY + n)
        for n, behavior in enumerate(sentinel_like_behaviors)
    ]
    events = [
        (
            i // 2,
            (
                None
                if epoch_s is None
                else utc(START + (epoch_s - START) % DAY * 24 + i % 2 / 1e6)
            ),
            user,
            event_type,
        )
        for i, (user, _, _, event_type, epoch_s) in enumerate(
            _generate_interactions(rng, START, 1, 60)
        )
    ]
    panels = [
        (
            rng.choice([None, GUEST_USER_ID, 1000, *range(10, 30)]),
            rng.choice(["a", "A", "b"]),
        )
        for _ in range(40)
    ]
    return {
        "behavior_log": log,
        "behavior_feed": _generate_feed(rng, log),
        "raw_log_lines": _generate_raw_lines(rng),
        "tagged_events": _generate_export(rng),
        "user_panels": [
            *panels,
            (GUEST_USER_ID, "a"),
            (GUEST_USER_ID, "b"),
            (None, "nobody"),
            (1001, "strangers"),
        ],
        "scored_users": _generate_scores(rng),
        "events": events + events[:10],
    }
