"""Tests that the Bloom filter has no false negatives and filtering stays exact even when it is saturated."""

import pytest
from pyspark.sql import functions as F

from journeykit.llm.sieve import MAX_BYTES, BloomFilter, filter_and_deduplicate
from tests.compare import assert_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).toDF("key")
    bloom_filter = BloomFilter(df.filter("key % 5 = 0"))
    hit_counts = dict(
        bloom_filter.hits(df).groupBy(F.col("key") % 5 == 0).count().collect()
    )
    assert hit_counts[True] == 10_000 and hit_counts[False] < 0.01 * 40_000
    assert bloom_filter.misses(df).count() == 40_000 - hit_counts[False]


@pytest.mark.parametrize("max_bytes", [MAX_BYTES, 64])
def test_keeps_one_row_per_retained_key_and_limits_shuffle(
    spark, tiny_tasks, monkeypatch, max_bytes
):
    df = spark.range(3005).selectExpr("id % 3000 AS key", "string(id % 3000) AS text")
    verdicts = (
        df.groupBy("key")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("stays", F.col("key") % 3 > 0)
    )
    shuffled_counts = []
    original_drop_duplicates = type(df).dropDuplicates
    monkeypatch.setattr(
        type(df),
        "dropDuplicates",
        lambda self, subset: shuffled_counts.append(self.count())
        or original_drop_duplicates(self, subset),
    )
    assert_rows(
        filter_and_deduplicate(df, verdicts, max_bytes),
        [(key, str(key)) for key in range(3000) if key % 3],
    )
    assert (
        shuffled_counts[0] < 45 if max_bytes == MAX_BYTES else shuffled_counts[0] > 2000
    )
