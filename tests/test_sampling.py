"""Tests that samples and splits have exact sizes and are independent of row order."""

from collections import Counter
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from journeykit.errors import DataError
from journeykit.models.splits import (
    holdout_class_sizes,
    split_summary,
    stratified_split,
)
from journeykit.operators.sampling import head_sample, sample_users
from journeykit.operators.shapes import create_literal_df
from tests.compare import assert_rows


def select_lowest_hash_users(users, count: int, seed: int) -> list[int]:
    return sorted(users, key=lambda user: md5(f"{seed}:{user}".encode()).hexdigest())[
        :count
    ]


@pytest.mark.parametrize(
    ("size", "drawn"), [(None, 5000), (0, 0), (1, 1), (12_000, 12_000)]
)
def test_samples_users_with_lowest_hashes(spark, size, drawn):
    df = spark.range(0, 24_000, numPartitions=3).select(
        (F.col("id") % 12_000 - 100).alias("user_id")
    )
    assert_rows(
        sample_users(df, size, seed=7),
        zip(select_lowest_hash_users(range(-100, 11_900), drawn, seed=7)),
    )


def test_rejects_sample_size_larger_than_user_count(spark):
    with pytest.raises(DataError, match="cannot draw 4 users from 3"):
        sample_users(spark.range(3).toDF("user_id"), size=4)


@pytest.mark.parametrize(
    ("others", "buyers", "share", "expected"),
    [
        (0, 0, 0.2, (0, 0)),
        (1, 1, 0.2, (0, 1)),
        (10, 5, 0.2, (2, 1)),
        (100, 0, 0.07, (7, 0)),
        (5, 11, 0.2, (1, 3)),
    ],
)
def test_holdout_class_sizes_are_exact(others, buyers, share, expected):
    sizes = holdout_class_sizes(Counter({0: others, 1: buyers}), share)
    assert (sizes[0], sizes[1]) == expected


def test_stratified_split_respects_test_share_and_seed(spark):
    users = spark.range(9000).selectExpr("id AS user_id", "int(id % 3 = 0) AS bought")
    split = stratified_split(users, test_share=0.3, seed=5)
    non_buyers = [user for user in range(9000) if user % 3]
    expected = select_lowest_hash_users(
        range(0, 9000, 3), 900, seed=5
    ) + select_lowest_hash_users(non_buyers, 1800, seed=5)
    assert_rows(split.filter("is_test").select("user_id"), zip(expected))
    assert_rows(split_summary(split), [(6300, 2700, 1 / 3)])


@pytest.mark.parametrize("size", [1, 2, 17, 100])
def test_head_sample_handles_large_log_with_sparse_ids(spark, tiny_tasks, size):
    ids = [2**63 - 1, *(n**5 for n in range(30, -10, -1)), -(2**63)]
    log = create_literal_df(spark, "event_id BIGINT", list(zip(ids)))
    assert_rows(head_sample(log, size), zip(sorted(ids)[:size]))
