"""Semi and anti joins that use a Bloom filter to avoid shuffling non-matching rows.

A Bloom filter (Bloom, 1970) of the join keys is sent to the tasks that scan the table. Its size is bounded, so it
can be broadcast regardless of the number of keys. It has no false negatives. False positives, under 1% for up to
60 million keys and more frequent beyond that, are removed by an exact join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeykit.sizing import fits_one_task
from journeykit.sources.scratch import materialize

MAX_BYTES = 128 << 20

# Each key sets a few bits of one 64-bit word. Words are grouped into pages to reduce per-row broadcast overhead.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5
_PAGE_WORDS = 256


class BloomFilter:
    """A Bloom filter on the ``key`` column of a materialized DataFrame, for filtering others by the same column."""

    def __init__(self, keys: DataFrame, max_bytes: int = MAX_BYTES, key: str = "key"):
        self._key = key
        self._n_words = max(
            1, min(math.ceil(keys.count() / _KEYS_PER_WORD), max_bytes // 8)
        )
        key_masks = _with_key_hash(keys.select(key), key).select(
            self._word().alias("word"), _bit_mask().alias("bits")
        )
        zero_words = keys.sparkSession.range(self._n_words).select("id", F.lit(0))
        words = (
            key_masks.union(zero_words)
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        page_words = F.sort_array(F.collect_list(F.struct("word", "bits"))).bits.alias(
            "sieve_words"
        )
        self._pages = materialize(
            words.groupBy(_page_index(F.col("word")).alias("sieve_page")).agg(
                page_words
            )
        )

    def hits(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self._sift(df, "left_semi")

    def misses(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent: the complement of ``hits``."""
        return self._sift(df, "left_anti")

    def _word(self) -> Column:
        return F.pmod("sieve_hash", F.lit(self._n_words))

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        bits = F.get("sieve_words", (self._word() % _PAGE_WORDS).cast("int"))
        might_match = (_page_index(self._word()) == F.col("sieve_page")) & (
            bits.bitwiseAND(_bit_mask()) == _bit_mask()
        )
        return (
            _with_key_hash(df, self._key)
            .join(F.broadcast(self._pages), might_match, how)
            .drop("sieve_hash")
        )


class BloomJoiner:
    """Exact semi and anti joins on the ``key`` column of a materialized DataFrame, shuffling only candidate matches."""

    def __init__(self, keys: DataFrame, key: str, max_bytes: int = MAX_BYTES):
        self._keys = keys.select(key)
        self._key = key
        self._sieve = None
        if fits_one_task(keys):
            self._keys = F.broadcast(self._keys)
        else:
            self._sieve = BloomFilter(keys, max_bytes, key)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows with a matching key (left semi join)."""
        return self._join(
            self._sieve.hits(df) if self._can_sift(df) else df, "left_semi"
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows without a matching key (left anti join)."""
        if not self._can_sift(df):
            return self._join(df, "left_anti")
        return self._sieve.misses(df).unionByName(
            self._join(self._sieve.hits(df), "left_anti")
        )

    def _can_sift(self, df: DataFrame) -> bool:
        return self._sieve is not None and has_compatible_key_type(
            df, self._keys, self._key
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self._keys, self._key, how).select(df.columns)


def has_compatible_key_type(df: DataFrame, keys: DataFrame, key: str) -> bool:
    """Return whether a Bloom filter of ``keys`` works on ``df``. Equal values of different types hash differently."""
    return df.schema[key].dataType == keys.schema[key].dataType


def _page_index(word_index: Column) -> Column:
    return F.call_function("div", word_index, F.lit(_PAGE_WORDS))


def _with_key_hash(df: DataFrame, key: str) -> DataFrame:
    """Add the key's hash. ``explode`` stops the optimizer from recomputing an expensive key at each use of the hash."""
    return df.withColumn("sieve_hash", F.explode(F.array(F.xxhash64(key))))


def _bit_mask() -> Column:
    """Return a key's bit mask within its word. Each bit position is taken from six of the hash's upper bits."""
    positions = (
        f"int(shiftright(sieve_hash, {58 - 6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
