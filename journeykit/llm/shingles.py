"""Hashed word shingle sets and the similarity settings used to compare them."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from journeykit.llm.batches import split_words

# The zone is a prefix of the hash range. The fraction it covers is this factor times (1 - threshold).
_ZONE_FACTOR = Fraction(3, 2)

# An odd constant with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria for linking two texts, and size limits for the two chunks that a task compares."""

    shingle_words: int = 5
    threshold: float = 0.8
    chunk_sets: int = 512
    chunk_shingles: int = 400_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.exact_threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def zone_end(self) -> int:
        """The inclusive upper bound of the zone. Every set emits a posting for each of its shingles in this range."""
        return (
            math.ceil(min(_ZONE_FACTOR * (1 - self.exact_threshold), 1) * (2**64 - 1))
            - 2**63
        )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]

    # Zero-pad each text so that shingles never span two texts and short texts still form a full shingle.
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], width), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        shingles += padded[shift : shift + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)

    starts = words.offsets[:-1] + width * np.arange(len(texts))
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    signed_hashes = shingles.view(np.int64)
    return [
        _distinct(signed_hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
