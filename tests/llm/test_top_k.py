"""Tests that pruned top-k search matches brute-force search."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from journeykit.errors import DataError
from journeykit.llm import top_k
from journeykit.llm.queries import nearest_vectors
from journeykit.llm.queries_sql import NEAREST_VECTORS
from journeykit.llm.vectors import HIGHEST, LOWEST, BlockConfig, _iter_bounded_batches
from tests.compare import assert_rows
from tests.llm.corpus import assert_matches_sql, write_corpus


def make_vector_df(spark, rows):
    ids, vectors = zip(*rows)
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "vector": pa.array(vectors, pa.list_(pa.int64()))})
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), id_)
            for id_, vector in candidates
            if id_ != query_id
        )
        yield from (
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(scored[:k], start=1)
        )


def search(queries, candidates, k):
    def make_vector_table(vectors, **columns):
        return pa.table(
            {
                "vector": vectors.tolist(),
                "norm": np.linalg.norm(vectors, axis=1),
                **columns,
            }
        )

    query_indices = np.arange(len(queries))
    initial_bounds = {
        "floor": np.full(len(queries), LOWEST),
        "last_id": np.full(len(queries), HIGHEST),
    }
    query_table = make_vector_table(
        queries, query=query_indices, query_id=-1 - query_indices, **initial_bounds
    )
    rotation = top_k.SvdRotation(
        np.linalg.svd(candidates, full_matrices=False)[2].T, 3, candidates.shape[1]
    )
    return top_k.search_partition(
        make_vector_table(candidates, vec_id=np.arange(len(candidates))).to_batches(),
        query_table,
        rotation,
        k,
    )


def test_nearest_vectors_match_sql(spark, any_corpus):
    assert_matches_sql(nearest_vectors(spark, any_corpus), any_corpus, NEAREST_VECTORS)


@pytest.mark.parametrize("k, blocks", [(5, BlockConfig(4, 64)), (9, BlockConfig(8, 7))])
def test_multi_round_batched_search_handles_skewed_norms_ties_and_duplicates(
    spark, k, blocks
):
    rng = np.random.default_rng(k)
    vectors = (
        rng.integers(-2, 3, (300, 6)) * rng.choice([1, 1, 3, 10**8], (300, 1))
    ).tolist()
    vectors[::3] = [[1, 0, 2, 0, -1, 1]] * 100
    rows = list(enumerate([*vectors, [], [5], [0] * 6]))
    queries = rows[::11] + rows[-3:]
    actual = top_k.top_inner_products(
        make_vector_df(spark, queries), make_vector_df(spark, rows), k, blocks
    )
    assert_rows(actual, brute_force_top_k(queries, rows, k))


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(1, [1, 0]), (2, [-3, 1])]
    vectors = make_vector_df(spark, rows)
    assert_rows(
        top_k.top_inner_products(vectors, vectors, 5), [(1, 1, 2, -3), (2, 1, 1, -3)]
    )


@pytest.mark.parametrize("n_copies", [0, 4000])
def test_bounds_prune_most_exact_inner_products(monkeypatch, n_copies):
    pair_counts = []
    original_products = top_k.paired_products
    monkeypatch.setattr(
        top_k,
        "paired_products",
        lambda left, right: pair_counts.append(len(left))
        or original_products(left, right),
    )
    rng = np.random.default_rng(0)
    vectors = (
        100 * rng.normal(size=(5000, 3)) @ rng.normal(size=(3, 16))
        + rng.normal(size=(5000, 16))
    ).astype(int)
    vectors[:n_copies] = 5 * vectors[-1]
    actual = search(vectors[:50], vectors, 5)
    assert (
        actual["score"].to_pylist()
        == np.sort(vectors[:50] @ vectors.T)[:, :-6:-1].ravel().tolist()
    )
    assert sum(pair_counts) < 0.02 * 50 * 5000


def test_score_overflowing_int64_raises():
    vectors = np.full((4, 4), 2**31)
    with pytest.raises(DataError, match="64 bits"):
        search(vectors, vectors, 1)


def test_finite_component_overflowing_int64_raises(spark, tmp_path):
    with pytest.raises(SparkRuntimeException, match="64 bits"):
        nearest_vectors(
            spark, write_corpus(tmp_path, embeddings=[(0, [1.0]), (1, [2.0**55])])
        )


def test_hits_per_round_are_bounded_and_low_norm_vectors_are_pruned(spark, monkeypatch):
    round_counts, original_visit = [], top_k.visit

    def spy_visit(queries, candidates, *args):
        hits = original_visit(queries, candidates, *args)
        round_counts.append((candidates.count(), queries.count(), hits.count()))
        return hits

    monkeypatch.setattr(top_k, "visit", spy_visit)
    directions = np.random.default_rng(0).normal(size=(3000, 8))
    scales = np.where(np.arange(3000) < 1024, 1000, 10) / np.linalg.norm(
        directions, axis=1
    )
    rows = list(enumerate((directions * scales[:, None]).astype(int).tolist()))
    actual = top_k.top_inner_products(
        make_vector_df(spark, rows[:20]),
        make_vector_df(spark, rows),
        1,
        BlockConfig(20, 64),
    )
    assert_rows(actual, brute_force_top_k(rows[:20], rows, 1))
    assert [counts[:2] for counts in round_counts] == [(64, 20), (960, 20), (1976, 0)]
    assert all(n_hits < 20 * 16 for _, _, n_hits in round_counts)


def test_unrotated_dimensions_contribute_to_scores(spark, monkeypatch):
    monkeypatch.setattr(top_k, "_MAX_ROTATED", 2)
    rows = list(enumerate(np.random.default_rng(1).integers(-9, 10, (200, 7)).tolist()))
    actual = top_k.top_inner_products(
        make_vector_df(spark, rows[:9]), make_vector_df(spark, rows), 3
    )
    assert_rows(actual, brute_force_top_k(rows[:9], rows, 3))


def test_broadcast_batches_respect_size_limit(spark):
    batches = [
        batch["id"].to_pylist()
        for batch in _iter_bounded_batches(spark.range(0, 100, 1, 7), 30)
    ]
    assert (
        sorted(sum(batches, [])) == list(range(100))
        and len(batches) == 4
        and max(map(len, batches)) <= 30
    )
