"""The journey graph: transitions between behaviours or categories within sessions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeykit.definitions import BEHAVIORS, END_NODE, PATH_SEPARATOR, START_NODE
from journeykit.functions.behaviors import is_behavior
from journeykit.operators.markov import absorption_probability
from journeykit.operators.shapes import explode_records
from journeykit.operators.skew import crowded_keys
from journeykit.operators.timeline import (
    BY_GAP,
    SUPPLIED,
    Timeline,
    cumulative_window,
    with_chunks,
)

# Flow diagram nodes, in index order.
FLOW_NODES = (START_NODE, *BEHAVIORS, END_NODE)


def _count_transitions(
    events: DataFrame, state: Column, timeline: Timeline
) -> DataFrame:
    """Return partial counts ``n`` of transitions from each event's state (``source``) to the next (``target``).

    Ignore ``target`` when ``closes`` is true. When ``opens`` is true, ``first_state`` is the session's initial state.

    Supplied sessions are chunked only if they are too large for one task, which saves two shuffles for the rest.
    """
    if timeline != SUPPLIED:
        return _transitions_by_chunk(events, state, timeline)
    hot_keys = crowded_keys(events, [timeline.owner])
    if hot_keys is None:
        return _transitions_by_session(events, state)
    skewed, unskewed = (
        events.join(hot_keys, timeline.owner, how) for how in ("left_semi", "left_anti")
    )
    return _transitions_by_session(unskewed, state).unionByName(
        _transitions_by_chunk(skewed, state, timeline)
    )


def _transitions_by_session(events: DataFrame, state: Column) -> DataFrame:
    session_window = Window.partitionBy(SUPPLIED.owner).orderBy(*SUPPLIED.order(events))
    return events.select(
        state.alias("source"),
        F.lead(state).over(session_window).alias("target"),
        F.lead(SUPPLIED.clock).over(session_window).isNull().alias("closes"),
        F.lag(SUPPLIED.clock).over(session_window).isNull().alias("opens"),
        state.alias("first_state"),
        F.lit(1).cast("long").alias("n"),
    )


def _transitions_by_chunk(
    events: DataFrame, state: Column, timeline: Timeline
) -> DataFrame:
    """Pre-aggregate transitions within chunks, then resolve those that cross chunk boundaries.

    Only each chunk's last event retains the chunk key, to link it to the next chunk. Full paths are never built.
    """
    chunk_window = timeline.within_piece(events)
    is_last = F.col("is_last")
    event_pairs = with_chunks(events, timeline).select(
        *timeline.piece_key,
        state.alias("source"),
        F.lead(state).over(chunk_window).alias("target"),
        F.lead(timeline.clock).over(chunk_window).isNull().alias("is_last"),
        F.first(state).over(cumulative_window(chunk_window)).alias("first_state"),
        F.first(timeline.clock).over(cumulative_window(chunk_window)).alias("first_at"),
        F.col(timeline.clock).alias("last_at"),
    )
    chunk_cols = [*timeline.piece_key, "first_state", "first_at", "last_at"]
    counts = event_pairs.groupBy(
        "source",
        "target",
        "is_last",
        *(F.when(is_last, F.col(name)).alias(name) for name in chunk_cols),
    ).agg(F.count("*").alias("n"))

    # Pre-aggregated rows have a null partition key, so salt them by state to avoid skew. They pass through unchanged.
    salted = counts.withColumn("spread", F.when(~is_last, F.hash("source", "target")))
    boundary_window = timeline.across_pieces("spread")
    return salted.select(
        "source",
        F.when(is_last, F.lead("first_state").over(boundary_window))
        .otherwise(F.col("target"))
        .alias("target"),
        (
            is_last
            & timeline.is_border(
                F.col("last_at"), F.lead("first_at").over(boundary_window)
            )
        ).alias("closes"),
        (
            is_last
            & timeline.is_border(
                F.lag("last_at").over(boundary_window), F.col("first_at")
            )
        ).alias("opens"),
        "first_state",
        "n",
    )


def _escape_node_name(behavior: Column) -> Column:
    """Prefix an underscore if the behaviour matches a pseudo-node name, ignoring leading underscores."""
    return F.regexp_replace(behavior, rf"\A(_*(?:{START_NODE}|{END_NODE}))\z", "_$1")


def transitions(events: DataFrame, timeline: Timeline = BY_GAP) -> DataFrame:
    """Count transitions between different behaviours within sessions, including from ``start`` and to ``end``.

    Behaviour names are escaped to avoid collisions: ``start`` becomes ``_start``, ``_end`` becomes ``__end``, etc.
    """
    source = F.col("source")
    target = F.col("target")
    is_session_end = F.col("closes")
    edges = explode_records(
        [
            {"source": None, "target": F.col("first_state"), "is_made": F.col("opens")},
            {
                "source": source,
                "target": target,
                "is_made": ~is_session_end & (source != target),
            },
            {"source": source, "target": None, "is_made": is_session_end},
        ]
    )
    partial_counts = (
        _count_transitions(events, F.col("behavior_type"), timeline)
        .select(edges, "n")
        .filter("is_made")
    )
    return _edges(partial_counts)


def _edges(partial_counts: DataFrame) -> DataFrame:
    """Sum the transition counts ``n`` per edge, mapping null sources and targets to the pseudo-nodes."""
    return (
        partial_counts.groupBy("source", "target")
        .agg(F.sum("n").alias("n_transitions"))
        .select(
            F.coalesce(_escape_node_name(F.col("source")), F.lit(START_NODE)).alias(
                "source"
            ),
            F.coalesce(_escape_node_name(F.col("target")), F.lit(END_NODE)).alias(
                "target"
            ),
            "n_transitions",
        )
    )


def path_steps() -> Column:
    """Split a session's ``compressed_sequence`` into an array of behaviours."""
    return F.split("compressed_sequence", PATH_SEPARATOR)


def path_transitions(sessions: DataFrame) -> DataFrame:
    """Compute the same rows as ``transitions`` from compressed session paths.

    Prefer ``transitions`` when events are available: here each path is split in a single task, and an arrow
    in a behaviour name is treated as a separator.
    """
    paths = (
        sessions.groupBy("compressed_sequence")
        .agg(F.count("*").alias("n"))
        .withColumn("steps", path_steps())
    )
    pairs = F.arrays_zip(
        F.array_prepend("steps", F.lit(None).cast("string")), F.col("steps")
    )
    return _edges(paths.select(F.inline(pairs).alias("source", "target"), "n"))


def journey_links(
    edges: DataFrame, nodes: Sequence[str] = FLOW_NODES, show_pseudo: bool = True
) -> DataFrame:
    """Keep the edges between the given nodes and map their endpoints to node indices for a flow diagram.

    ``is_pseudo`` flags links from ``start`` and to ``end``. Set ``show_pseudo=False`` to exclude them.
    """
    source = F.col("source")
    target = F.col("target")
    pseudo_nodes = (START_NODE, END_NODE)

    def get_node_index(node: Column) -> Column:
        return (F.array_position(F.lit(list(nodes)), node) - 1).cast("int")

    links = edges.filter(source.isin(*nodes) & target.isin(*nodes)).select(
        get_node_index(source).alias("source_index"),
        get_node_index(target).alias("target_index"),
        "n_transitions",
        (source.isin(*pseudo_nodes) | target.isin(*pseudo_nodes)).alias("is_pseudo"),
    )
    return links if show_pseudo else links.filter(~F.col("is_pseudo"))


def journey_buy_probability(edges: DataFrame) -> DataFrame:
    """Compute the probability of reaching ``buy`` before ``end`` from each node of the journey graph."""
    source = F.col("source")
    target = F.col("target")
    n = F.col("n_transitions")
    is_terminal = source.isin("buy", END_NODE) | target.isin("buy", END_NODE)
    is_conversion = (source == "buy") | ((source != END_NODE) & (target == "buy"))
    state_transitions = explode_records(
        [
            {
                "state": source,
                "next_state": F.when(~is_terminal, target),
                "n": n,
                "wins": is_conversion,
            },
            # Add a zero-weight transition so that nodes without outgoing edges are included as states.
            {"state": target, "next_state": None, "n": 0, "wins": False},
        ]
    )
    probabilities = absorption_probability(edges.select(state_transitions))
    return probabilities.withColumnsRenamed(
        {"state": "node", "probability": "buy_probability"}
    )


def category_buy_probability(
    events: DataFrame, timeline: Timeline = BY_GAP
) -> DataFrame:
    """Compute, for each category, the probability that a session browsing it leads to a purchase.

    Transition probabilities come from the frequencies observed in the log. Events without a category are
    dropped before sessionization.
    """
    categorized = events.filter(F.col("category_id").isNotNull())
    # A null state represents a purchase.
    partial_counts = _count_transitions(
        categorized, F.when(~is_behavior("buy"), F.col("category_id")), timeline
    )
    has_next = ~F.col("closes")
    target = F.col("target")
    by_transition = partial_counts.filter(F.col("source").isNotNull()).groupBy(
        F.col("source").alias("state"),
        F.when(has_next, target).alias("next_state"),
        (has_next & target.isNull()).alias("wins"),
    )
    probabilities = absorption_probability(by_transition.agg(F.sum("n").alias("n")))
    column_mapping = {
        "state": "category_id",
        "n_out": "n_events",
        "probability": "buy_probability",
    }
    return probabilities.withColumnsRenamed(column_mapping)
