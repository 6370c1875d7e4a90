"""Behaviour paths: a session's behaviours in order, raw or with consecutive repeats collapsed.

A path string is built for each chunk of a session (see ``timeline``), and only those strings are
merged. No task collects the events of a whole session or user.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeykit.definitions import PATH_SEPARATOR
from journeykit.functions.behaviors import session_flags
from journeykit.functions.columns import parse_expressions
from journeykit.operators.sessions import (
    with_session_attributes,
    merge_aggregates,
    aggregate_slices,
)
from journeykit.operators.skew import SkewDetector
from journeykit.operators.timeline import (
    BY_GAP,
    SUPPLIED,
    Timeline,
    number_sessions,
    cumulative_window,
    with_chunks,
)

RAW, COMPRESSED = "raw", "compressed"


def _run_length_encode(
    events: DataFrame, timeline: Timeline, search: SkewDetector | None = None
) -> DataFrame:
    """Keep the last event of each run of identical behaviours in a chunk (about a third of all events).

    Run lengths can be derived from ``place``, the row number within the chunk. Each row also has the
    timestamp and user of the chunk's first event.
    """
    chunk_window = timeline.within_piece(events)
    behavior = F.col("behavior_type")
    numbered = with_chunks(events, timeline, search).withColumns(
        {
            "place": F.row_number().over(chunk_window),
            "ends_run": ~behavior.eqNullSafe(F.lead(behavior).over(chunk_window)),
            "first_at": F.first(timeline.clock).over(cumulative_window(chunk_window)),
            "first_user": F.first("user_id").over(cumulative_window(chunk_window)),
        }
    )
    return numbered.filter("ends_run")


def _build_chunk_paths(
    events: DataFrame,
    timeline: Timeline,
    *extra_cols: str,
    search: SkewDetector | None = None,
) -> DataFrame:
    """Return one row per chunk with its totals and each ``<kind>_text``, with a separator before every step.

    All columns are derived from a single array of runs, because additional aggregates are slow
    alongside ``collect_list``. Unused text columns are pruned and never computed.
    """
    run_struct = f"struct(place, `{timeline.clock}` AS at, behavior_type AS step)"
    chunks = _run_length_encode(events, timeline, search).groupBy(
        *timeline.piece_key, "first_at", *extra_cols
    )
    run_text = f"repeat('{PATH_SEPARATOR}' || run.step, run.place - coalesce(get(runs, i - 1).place, 0))"
    chunk_paths = chunks.agg(
        F.expr(f"sort_array(collect_list({run_struct})) AS runs")
    ).selectExpr(
        "* EXCEPT (runs)",
        "element_at(runs, -1).at AS last_at",
        "element_at(runs, 1).step AS first_step",
        "element_at(runs, -1).step AS last_step",
        "bigint(element_at(runs, -1).place) AS raw_length",
        "bigint(size(runs)) AS compressed_length",
        *(
            f"array_contains(runs.step, '{name}') AS has_{name}"
            for name in ("buy", "cart", "fav")
        ),
        "runs.step = array('pv') AS only_pv",
        f"concat_ws('', transform(runs, (run, i) -> {run_text})) AS raw_text",
        f"concat_ws('{PATH_SEPARATOR}', '', runs.step) AS compressed_text",
    )
    return chunk_paths.selectExpr(
        "*", *(f"length({kind}_text) AS {kind}_chars" for kind in (RAW, COMPRESSED))
    )


def _deduplicate_boundary_runs(chunks: DataFrame, timeline: Timeline) -> DataFrame:
    """Count a run spanning a session's chunks only in the first; ``repeated`` is 1 in chunks that continue it."""
    continues_run = (
        F.lag("last_step")
        .over(timeline.across_pieces("session_no"))
        .eqNullSafe(F.col("first_step"))
    )
    flagged = chunks.withColumn("repeated", continues_run.cast("int"))
    return flagged.withColumn(
        "compressed_length", F.expr("compressed_length - repeated")
    )


def _merge_chunks(
    chunks: DataFrame, timeline: Timeline, *extra_aggs: Column
) -> DataFrame:
    """Merge numbered chunks into sessions with each ``<kind>_sequence`` and its length ``<kind>_chars``."""
    repeated_chars = f"repeated * length('{PATH_SEPARATOR}' || first_step)"
    trimmed = _deduplicate_boundary_runs(chunks, timeline).withColumns(
        {
            "compressed_text": F.expr(f"substr(compressed_text, {repeated_chars} + 1)"),
            "compressed_chars": F.expr(f"compressed_chars - {repeated_chars}"),
        }
    )
    aggs = ["sum(compressed_length) AS compressed_length"]
    for kind in (RAW, COMPRESSED):
        ordered_texts = (
            f"sort_array(collect_list(struct(slice, part, {kind}_text AS text))).text"
        )
        aggs.append(
            f"substr(concat_ws('', {ordered_texts}), {len(PATH_SEPARATOR) + 1}) AS {kind}_sequence"
        )
        aggs.append(f"sum({kind}_chars) AS {kind}_chars")
    sessions = trimmed.groupBy(timeline.owner, "session_no")
    return with_session_attributes(
        sessions.agg(*merge_aggregates(), *extra_aggs, *parse_expressions(*aggs)),
        timeline,
    )


def session_summary(
    events: DataFrame, timeline: Timeline = BY_GAP, search: SkewDetector | None = None
) -> DataFrame:
    """Return the rows of ``build_sessions`` with ``raw_sequence``, ``compressed_sequence`` and its length.

    Session numbers are computed on narrow slice aggregates and joined to the chunk paths, so a
    high-volume user's sessions are merged in different tasks. Paths are never truncated. ``search``
    optionally supplies the events' ``skewed_slice_detector``.
    """
    slice_key = [timeline.owner, "slice"]
    session_numbers = number_sessions(
        aggregate_slices(events, timeline), timeline
    ).select(*slice_key, "session_no")
    chunks = _build_chunk_paths(events, timeline, search=search).join(
        session_numbers, slice_key
    )
    return _merge_chunks(chunks, timeline).drop("raw_chars", "compressed_chars")


def supplied_session_summary(events: DataFrame) -> DataFrame:
    """Like ``session_summary`` for events with a ``session_id``. Each session is attributed to its first user."""
    chunks = _build_chunk_paths(events, SUPPLIED, "first_user").withColumn(
        "session_no", F.lit(1)
    )
    sessions = _merge_chunks(
        chunks, SUPPLIED, F.expr("min_by(first_user, struct(slice, part)) AS user_id")
    )
    return sessions.drop("session_no", "raw_chars", "compressed_chars")


def raw_paths(events: DataFrame, timeline: Timeline = BY_GAP) -> DataFrame:
    """Return each session's behaviours in order as an arrow-delimited string."""
    sessions = session_summary(events, timeline)
    return sessions.select("session_id", "user_id", "raw_sequence", "raw_length")


def compressed_paths(events: DataFrame, timeline: Timeline = BY_GAP) -> DataFrame:
    """Return each session's behaviours in order as an arrow-delimited string, collapsing consecutive repeats."""
    sessions = session_summary(events, timeline)
    return sessions.select(
        "session_id", "user_id", "compressed_sequence", "compressed_length"
    )


def bounded_paths(
    events: DataFrame, timeline: Timeline, kind: str, max_chars: int
) -> DataFrame:
    """Return every session with ``path_chars`` and its ``path``, which is null if it exceeds ``max_chars``.

    Bounded-length strings are small enough to pass through the per-user window, saving a join and a scan.
    """
    is_short = F.col(f"{kind}_chars") <= max_chars
    chunks = _build_chunk_paths(events, timeline).withColumn(
        f"{kind}_text", F.when(is_short, F.col(f"{kind}_text"))
    )
    return _merge_chunks(number_sessions(chunks, timeline), timeline).withColumns(
        {
            "path": F.when(is_short, F.col(f"{kind}_sequence")),
            "path_chars": F.col(f"{kind}_chars"),
        }
    )


def path_lengths(events: DataFrame, timeline: Timeline = BY_GAP) -> DataFrame:
    """Return the rows of ``build_sessions`` with ``compressed_length``, counting runs without building paths."""
    aggs = parse_expressions(
        f"max(`{timeline.clock}`) AS last_at",
        "max(place) AS raw_length",
        "count(*) AS compressed_length",
        "min_by(behavior_type, place) AS first_step",
        "max_by(behavior_type, place) AS last_step",
    )
    chunks = (
        _run_length_encode(events, timeline)
        .groupBy(*timeline.piece_key, "first_at")
        .agg(*aggs, *session_flags())
    )
    sessions = _deduplicate_boundary_runs(
        number_sessions(chunks, timeline), timeline
    ).groupBy(timeline.owner, "session_no")
    length = F.sum("compressed_length").alias("compressed_length")
    return with_session_attributes(sessions.agg(*merge_aggregates(), length), timeline)
