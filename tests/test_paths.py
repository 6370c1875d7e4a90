"""Tests for session paths, path rankings and the journey graph."""

from collections import Counter

import pytest

from journeykit.operators import path_rankings, paths
from journeykit.operators.journeys import journey_links, path_transitions, transitions
from tests.compare import assert_rows
from tests.shop import make_events_df


def make_session_events(spark, *session_paths: list[str]):
    """Create one single-session user per path, with events ten minutes apart."""
    rows = (
        (user, 600 * n, step)
        for user, path in enumerate(session_paths)
        for n, step in enumerate(path)
    )
    return make_events_df(spark, *rows)


def test_collapses_consecutive_duplicates_only_within_session(spark):
    first_session = [
        (1, 900 * n, step)
        for n, step in enumerate(["pv", "pv", "pv", "cart", "cart", "fav", "pv"])
    ]
    events = make_events_df(
        spark, *first_session, (1, 50_000, "pv"), (1, 50_060, "pv"), (1, 50_120, "buy")
    )
    assert_rows(
        paths.compressed_paths(events),
        [("1_001", 1, "pv→cart→fav→pv", 4), ("1_002", 1, "pv→buy", 2)],
    )
    assert_rows(
        paths.raw_paths(events),
        [("1_001", 1, "pv→pv→pv→cart→cart→fav→pv", 7), ("1_002", 1, "pv→pv→buy", 3)],
    )


def test_breaks_timestamp_ties_by_event_id_with_funnel_order_fallback(spark):
    events = make_events_df(spark, (1, 0, "cart"), (1, 0, "pv"))
    assert paths.compressed_paths(events).first().compressed_sequence == "cart→pv"
    assert (
        paths.compressed_paths(events.drop("event_id")).first().compressed_sequence
        == "pv→cart"
    )


def test_top_paths_breaks_ties_lexicographically(spark):
    events = make_session_events(spark, ["pv"], ["pv"], ["fav"], ["Pv"], ["cart"])
    assert_rows(
        path_rankings.top_raw_paths(events, k=3),
        [("pv", 2, 1), ("Pv", 1, 2), ("cart", 1, 3)],
    )


@pytest.mark.parametrize("kind", [paths.RAW, paths.COMPRESSED])
def test_ranks_long_paths_without_truncation_or_collisions(spark, kind):
    prefix = ["a" * 3000, "b" * 3000] * 2
    session_paths = (
        [[*prefix, "x"]] * 3
        + [[*prefix, "y"], [*prefix, "z"]]
        + [["pv"]] * 2
        + [prefix * 5]
    )
    ranked = path_rankings.top_paths(
        make_session_events(spark, *session_paths), kind, k=2
    )
    assert_rows(ranked, [("→".join([*prefix, "x"]), 3, 1), ("pv", 2, 2)])


def test_frequent_paths_includes_long_paths(spark):
    long_path = ["a" * 3000] * 3
    events = make_session_events(spark, *[long_path] * 4, *[["pv"]] * 5, ["cart"])
    actual = path_rankings.frequent_paths(events, min_share=0.3)
    assert_rows(actual, [("→".join(long_path), 4, 10), ("pv", 5, 10)])


def test_event_transitions_match_path_transitions(spark):
    events = make_session_events(
        spark,
        ["pv", "pv"],
        ["pv", "cart"],
        ["pv", "fav"],
        ["pv", "cart", "cart", "cart", "fav"],
        ["cart", "buy"],
    )
    expected = Counter()
    for path in ["pv", "pv cart", "pv fav", "pv cart fav", "cart buy"]:
        expected.update(zip(["start", *path.split()], [*path.split(), "end"]))
    edges = [(*pair, count) for pair, count in expected.items()]
    assert_rows(transitions(events), edges)
    assert_rows(path_transitions(paths.compressed_paths(events)), edges)


def test_links_skip_unknown_nodes_and_can_hide_start_and_end(spark):
    edges = transitions(make_session_events(spark, ["pv", "share", "cart", "buy"]))
    assert_rows(
        journey_links(edges), [(0, 1, 1, True), (2, 4, 1, False), (4, 5, 1, True)]
    )
    assert_rows(journey_links(edges, show_pseudo=False), [(2, 4, 1, False)])
