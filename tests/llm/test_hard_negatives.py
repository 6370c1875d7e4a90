"""Check sort-based hard-negative mining against brute-force ranking of all pairs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from journeykit.errors import DataError
from journeykit.llm.hard_negatives import (
    MiningConfig,
    _pack_sort_keys,
    mine_hard_negatives,
    walk,
)
from journeykit.llm.queries import training_triplets
from journeykit.llm.queries_sql import TRAINING_TRIPLETS
from journeykit.llm.vectors import HIGHEST, LOWEST, BlockConfig, pairwise_inner_products
from tests.compare import assert_rows
from tests.llm.corpus import assert_matches_sql


def run_mining(spark, rows, is_anchor, *configs):
    ids, labels, vectors = zip(*rows)
    table = pa.table(
        {
            "vec_id": ids,
            "label": labels,
            "vector": pa.array(vectors, pa.list_(pa.int64())),
            "row": ids,
        }
    )
    return mine_hard_negatives(spark.createDataFrame(table), is_anchor, *configs)


def brute_force_hard_negatives(rows, anchors, mining):
    for anchor_id, anchor_label, anchor in anchors:
        scored = sorted(
            (-sum(map(int.__mul__, anchor, vector)), id_, label)
            for id_, label, vector in rows
        )
        ranked = [
            (id_, -score, label == anchor_label)
            for score, id_, label in scored
            if id_ != anchor_id
        ]
        for positive_id, positive_score, _ in [pair for pair in ranked if pair[2]][
            : mining.positives
        ]:
            low, high = (
                mining.low_pct * positive_score,
                mining.high_pct * positive_score,
            )
            candidates = [
                (id_, score)
                for id_, score, same_label in ranked
                if not same_label and low <= 100 * score <= high
            ]
            for rank, (id_, score) in enumerate(
                candidates[: mining.negatives], start=1
            ):
                yield anchor_id, positive_id, rank, id_, positive_score, score


def make_pair_keys(pairs):
    """Build binary sort keys from ``(anchor, kind, score, id)`` tuples."""
    return [
        bytes(_pack_sort_keys(np.array([a]), kind, *np.array([[score], [id_], [0]]))[0])
        for a, kind, score, id_ in pairs
    ]


def test_training_triplets_match_sql(spark, any_corpus):
    assert_matches_sql(
        training_triplets(spark, any_corpus), any_corpus, TRAINING_TRIPLETS
    )


@pytest.mark.parametrize(
    "mining, blocks",
    [
        (MiningConfig(), BlockConfig(20, 16)),
        (MiningConfig(60, 2, 0, 100), BlockConfig()),
    ],
)
def test_batched_mining_matches_brute_force_with_ties_and_duplicates(
    spark, mining, blocks
):
    rng = np.random.default_rng(mining.positives)
    vectors = (
        rng.integers(-3, 4, (300, 6)) * rng.choice([1, 1, 1, 1, 2, 10**8], (300, 1))
    ).tolist()
    vectors[::3] = [[1, 0, 2, 0, -1, 1]] * 100
    rows = [
        (n - 100, "abc"[rng.integers(3)], vector)
        for n, vector in enumerate([[], [5], [0] * 6, *vectors])
    ]
    rows += rows[20:23]
    expected = list(
        brute_force_hard_negatives(
            rows, [row for row in rows if row[0] % 10 == 0], mining
        )
    )
    assert len(expected) > 200
    assert_rows(
        run_mining(spark, rows, F.col("vec_id") % 10 == 0, mining, blocks), expected
    )


def test_score_range_is_inclusive_and_negatives_are_reused_across_positives(spark):
    same_label_rows = [(n, 0, [score]) for n, score in enumerate([1, 100, 60, 0, -40])]
    negative_rows = [
        (-n, 1, [score]) for n, score in enumerate([96, 95, 50, 49, 0, -30], start=1)
    ]
    triplets = run_mining(
        spark, same_label_rows + negative_rows, F.col("vec_id") == 0
    ).select("positive_score", "rank", "negative_score")
    assert_rows(
        triplets, [(100, 1, 95), (100, 2, 50), (60, 1, 50), (60, 2, 49), (0, 1, 0)]
    )


def test_keys_sort_by_anchor_then_descending_score_then_id():
    extremes = [LOWEST, -256, -1, 0, 1, 255, HIGHEST]
    pairs = [
        (a, kind, score, id_)
        for a in (1, 256)
        for score in extremes[::-1]
        for kind in (0, 1)
        for id_ in extremes
    ]
    assert sorted(make_pair_keys(pairs)) == make_pair_keys(pairs)


def test_walk_yields_negatives_lazily():
    pairs = iter(
        (key, 7)
        for key in make_pair_keys(
            [(0, 0, 100, 1), (0, 1, 99, 2), (0, 1, 90, -3), (0, 1, 80, 4)]
        )
    )
    results = walk(pairs, MiningConfig())
    assert [next(results)[-3:], next(results)[-3:]] == [(0, 1, 100), (1, -3, 90)]
    assert len(list(pairs)) == 1


def test_scores_are_exact_beyond_float64_and_raise_on_int64_overflow():
    large = np.array([[2**30 + 1, 1]])
    assert pairwise_inner_products(large, large).tolist() == [[(2**30 + 1) ** 2 + 1]]
    with pytest.raises(DataError, match="64 bits"):
        pairwise_inner_products(4 * large, 4 * large)


@pytest.mark.parametrize(
    "settings", [{"positives": 0}, {"negatives": 0}, {"low_pct": 95}, {"high_pct": 101}]
)
def test_rejects_invalid_mining_config(settings):
    with pytest.raises(ValueError, match="at least 1"):
        MiningConfig(**settings)
