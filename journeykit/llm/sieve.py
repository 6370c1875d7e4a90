"""Filter and deduplicate rows by key, using Bloom filters to minimize shuffling."""

from pyspark.sql import DataFrame

from journeykit.operators.sieve import MAX_BYTES, BloomFilter
from journeykit.sources.scratch import materialize


def filter_and_deduplicate(
    df: DataFrame, key_decisions: DataFrame, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Return one row for each ``key`` whose ``stays`` flag is true.

    ``key_decisions`` must have exactly one row per key, with ``n_rows`` and ``stays`` columns.

    The first Bloom filter passes through rows that are definitely kept, and the second discards rows that are
    definitely dropped. Only rows that match both filters are shuffled.
    """
    key_decisions = materialize(key_decisions)
    affected_filter = BloomFilter(
        key_decisions.filter("NOT stays OR n_rows > 1"), max_bytes
    )
    retained_keys = materialize(
        affected_filter.hits(key_decisions.filter("stays").select("key"))
    )
    candidates = BloomFilter(retained_keys, max_bytes).hits(affected_filter.hits(df))
    return affected_filter.misses(df).unionByName(
        candidates.dropDuplicates(["key"]).join(retained_keys.hint("merge"), "key")
    )
