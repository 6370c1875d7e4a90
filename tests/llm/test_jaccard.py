"""Check the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from journeykit.llm import tiles
from journeykit.llm.components import connected_components
from journeykit.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from journeykit.llm.queries import duplicate_groups
from journeykit.llm.queries_sql import DUPLICATE_GROUPS
from journeykit.llm.set_skipping import BlockIndex, find_similar_sets
from tests.compare import assert_rows
from tests.llm.corpus import assert_matches_sql, make_df, prose


def brute_force_neighbors(sets, threshold):
    return [
        [j for j, b in enumerate(sets) if a and len(a & b) >= threshold * len(a | b)]
        for a in sets
    ]


def brute_force_groups(texts, width, threshold):
    def make_shingles(words):
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    sets = [make_shingles(text.lower().split()) for text in texts]
    adjacency, components = brute_force_neighbors(sets, threshold), list(
        range(len(texts))
    )
    while (
        merged := [
            min(components[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    ) != components:
        components = merged
    return [
        (i, len(sets[i]), components[i], max(len(neighbors) - 1, 0))
        for i, neighbors in enumerate(adjacency)
    ]


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = rng.choices(
            ["red", "green", "blue"], k=rng.randrange(3)
        )
    return words


def flatten_sets(sets):
    return np.array([item for items in sets for item in items]), np.array(
        [len(items) for items in sets]
    )


def test_duplicate_groups_match_sql(spark, any_corpus):
    assert_matches_sql(
        duplicate_groups(spark, any_corpus), any_corpus, DUPLICATE_GROUPS
    )


@given(
    st.sets(st.integers(0, 40), min_size=6),
    st.lists(st.sets(st.integers(0, 40), max_size=5), min_size=1, max_size=25),
    st.sampled_from(["1/10", "1/2", "2/3", "4/5", "17/20", "1"]).map(Fraction),
)
@settings(deadline=None, max_examples=300)
def test_find_similar_sets_matches_brute_force(base, edits, threshold):
    sets = [base ^ edit for edit in edits]
    matches = sorted(
        (set_id, similar.tolist())
        for set_id, similar in find_similar_sets(*flatten_sets(sets), threshold)
    )
    assert matches == list(enumerate(brute_force_neighbors(sets, threshold)))

    is_query = np.arange(len(sets)) % 2 == 0
    query_matches = sorted(
        (set_id, similar.tolist())
        for set_id, similar in find_similar_sets(
            *flatten_sets(sets), threshold, is_query
        )
    )
    assert query_matches == [
        (set_id, [other for other in similar if other % 2])
        for set_id, similar in matches[::2]
    ]


def test_near_duplicates_reuse_one_index_probe(monkeypatch):
    probed, original_probe = [], BlockIndex.probe
    monkeypatch.setattr(
        BlockIndex,
        "probe",
        lambda index, pivot: probed.append(pivot) or original_probe(index, pivot),
    )
    sets = [set(range(100)) ^ {n, 1000 + n} for n in range(50)]
    assert all(
        len(similar) == 50
        for _, similar in find_similar_sets(*flatten_sets(sets), Fraction(4, 5))
    )
    assert probed == [0]


@pytest.mark.parametrize("width, threshold", [(5, "0.8"), (1, "0.6")])
def test_tiling_large_cluster_counts_each_edge_once(
    spark, tiny_tasks, width, threshold
):
    rng, base, footer = (
        random.Random(width),
        prose(1, 120).split(),
        prose(2, 60).split(),
    )
    texts = [apply_random_edits(base, rng, rng.randrange(5)) for _ in range(150)]
    texts += [prose(n, rng.randrange(1, 40)).split() + footer for n in range(10, 110)]
    for _ in range(20):
        texts.append(base := apply_random_edits(base, rng, 2))
    texts = [" ".join(words) for words in texts + [footer] * 700]
    rng.shuffle(texts)
    groups = near_duplicate_groups(
        make_df(spark, "documents", enumerate(texts)),
        SimilarityConfig(width, float(threshold), 40),
    )
    assert_rows(groups, brute_force_groups(texts, width, Fraction(threshold)))


def test_dense_cluster_is_compared_only_with_peripheral_sets(spark, monkeypatch):
    tile_counts, original_tiles = [], tiles._tiles
    monkeypatch.setattr(
        tiles,
        "_tiles",
        lambda *args: tile_counts.extend(original_tiles(*args).count().collect())
        or original_tiles(*args),
    )
    rng = random.Random(0)
    base = prose(1, 200).split()
    texts = [[*apply_random_edits(base, rng, 1), f"number{n}"] for n in range(600)] + [
        apply_random_edits(base, rng, 4) for _ in range(8)
    ]
    texts = [" ".join(words) for words in texts + texts[:5]]
    groups = near_duplicate_groups(
        make_df(spark, "documents", enumerate(texts)), SimilarityConfig(chunk_sets=20)
    )
    assert_rows(groups, brute_force_groups(texts, 5, Fraction(4, 5)))
    # Pairing all chunks would replicate each set 30 times in each of its neighborhoods.
    assert 0 < sum(tile["count"] for tile in tile_counts) < 5 * len(texts)


def test_large_cluster_gets_one_task_per_tile_and_small_neighborhoods_share_tasks(
    spark,
):
    large_cluster = spark.range(1).selectExpr(
        "20 AS outer_chunks", "5 AS inner_chunks", "25.0D AS chunks_filled"
    )
    small_neighborhoods = spark.range(4096).selectExpr(
        "1 AS outer_chunks", "id % 2 AS inner_chunks", "1 / 256 AS chunks_filled"
    )
    assert (
        tiles._estimate_task_count(large_cluster.union(small_neighborhoods))
        == 210 + 100 + 4
    )


def test_similarity_threshold_is_inclusive(spark):
    sizes = {"a": (20, 17), "b": (100, 84)}
    texts = [
        " ".join(f"{name}{n}" for n in range(size + 3))
        for name, pair in sizes.items()
        for size in pair
    ]
    groups = near_duplicate_groups(
        make_df(spark, "documents", enumerate(texts)), SimilarityConfig(4, 0.85)
    )
    assert_rows(groups, [(0, 20, 0, 1), (1, 17, 0, 1), (2, 100, 2, 0), (3, 84, 3, 0)])


def test_deduplication_keeps_one_unmodified_row_per_group(spark, odd_corpus):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema == docs.schema
    before = Counter(docs.collect())
    after = Counter(deduplicated_df.collect())
    assert after <= before
    assert Counter(row.doc_id for row in (before - after).elements()) == Counter(
        [3, 3, 5, None, 57, 60, 61]
    )


def test_connected_components_handles_long_shuffled_paths(spark):
    nodes = random.Random(0).sample(range(200), 200)
    paths = nodes[:150], nodes[150:]
    pairs = [pair for path in paths for pair in zip(path, path[1:])]
    edges = spark.createDataFrame(pa.table(list(zip(*pairs)), names=["a", "b"]))
    assert_rows(
        connected_components(edges),
        [(node, min(path)) for path in paths for node in path],
    )
