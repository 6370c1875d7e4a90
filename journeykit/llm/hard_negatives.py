"""Hard negative mining for contrastive training, using a secondary sort.

A negative is hard if it scores nearly as high as a positive, but not so high that it may be mislabelled.
Each scored pair is packed into one key that sorts by anchor, descending score and id. The shuffle partitions
the keys by anchor and sorts them, and an iterator scans each anchor's scores in descending order. A positive
opens a window of scores below its own, and a negative that falls in an open window is emitted immediately.
Only the current anchor's open windows are held in memory.

Pairs that can no longer be selected are pruned before the shuffle. Each scan task keeps only its top-k pairs per
window, and rows are processed in waves, each of which sets the score thresholds for the next. Positives are
selected first, because their scores determine the window bounds.
"""

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeykit.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_run_ids,
    prepare_executors,
    concat_ranges,
)
from journeykit.llm.vectors import (
    HIGHEST,
    LOWEST,
    BlockConfig,
    TopKTracker,
    pairwise_inner_products,
    get_shape,
    split_by_matrix_size,
    split_into_waves,
    to_padded_matrix,
    materialize_valid_vectors,
    visit,
)
from journeykit.operators.shapes import create_literal_df
from journeykit.sizing import rows_per_task
from journeykit.sources.scratch import materialize, materialize_and_clean_up

# A key packs the anchor's row, the score, the kind, the id and the candidate's row, so byte order matches pair order.
# Positives sort first on equal scores, so that a positive's window can include its own score.
_SORT_KEY_STRUCT = struct.Struct(">QQBQQ")
_SORT_KEY_DTYPE = np.dtype(
    [("anchor", ">u8"), ("score", ">u8"), ("kind", "u1"), ("id", ">u8"), ("row", ">u8")]
)
_ANCHOR_BYTES = 8
_POSITIVE, _NEGATIVE = 0, 1

_PAIRS_SCHEMA = "key BINARY, anchor_id BIGINT"
_SELECTED_SCHEMA = (
    f"{_PAIRS_SCHEMA}, anchor BIGINT, window INT, low BIGINT, high BIGINT, positive_id BIGINT, positive_score BIGINT, "
    "rank INT, vec_id BIGINT, score BIGINT"
)

# The number of pairs that a task scores at once, and the minimum number of keys that justifies a sort task.
_SCORES_AT_ONCE = 1 << 20
_MIN_KEYS_PER_TASK = 20_000


@dataclass(frozen=True)
class MiningConfig:
    """Positives per anchor, negatives per positive, and the negatives' score range as a percentage of the positive's score."""

    positives: int = 5
    negatives: int = 3
    low_pct: int = 50
    high_pct: int = 95

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.low_pct < self.high_pct <= 100
        ):
            raise ValueError(
                "both counts must be at least 1, and 0 <= low_pct < high_pct <= 100"
            )

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive integer score bounds for a positive's negatives."""
        return (
            -(-self.low_pct * positive_score // 100),
            self.high_pct * positive_score // 100,
        )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    blocks: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Mine triplets from ``(vec_id, label, vector)`` rows with integer vectors, scored by inner product with the anchor.

    An anchor's positives are the top-scoring rows with its label. A positive's negatives are the top-scoring rows
    with other labels within its score window, which is empty if its score is negative. Ties go to the smaller id.
    The result has ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. A positive with no negatives produces no rows, and empty input gives an empty result.

    Rows with a null id, label, vector or vector element are dropped, and a null ``is_anchor`` is treated as false.
    Candidates with the anchor's own id are skipped. Shorter vectors, including empty ones, are zero-padded.
    Duplicate rows count separately, both as anchors and as candidates. Other columns are ignored, regardless
    of their names. A score that overflows 64 bits raises an error.
    """
    labelled = vectors.filter(F.col("label").isNotNull())
    return materialize_and_clean_up(
        vectors.sparkSession,
        partial(_mine_triplets, labelled, is_anchor, mining, blocks),
    )


def _mine_triplets(
    vectors: DataFrame, is_anchor: Column, mining: MiningConfig, blocks: BlockConfig
) -> DataFrame:
    valid_rows = materialize_valid_vectors(
        vectors, F.col("label").cast("string"), is_anchor.alias("is_anchor")
    )
    anchors = valid_rows.filter("is_anchor").select(
        F.col("row").alias("anchor"), "vec_id", "label", "vector"
    )
    n_rows, width = get_shape(valid_rows)
    waves = split_into_waves(
        valid_rows.drop("is_anchor"),
        F.pmod(F.xxhash64("row"), F.lit(max(n_rows, 1))),
        n_rows,
        blocks,
    )

    selected = create_literal_df(vectors.sparkSession, _SELECTED_SCHEMA, [])
    cells_per_anchor = width + 3 * mining.positives * (mining.negatives + 1)
    phases = (
        (_POSITIVE, mining.positives, _add_positive_ranges),
        (_NEGATIVE, mining.negatives, _add_negative_ranges),
    )
    for kind, quota, add_ranges in phases:
        for wave in waves:
            scan = partial(_find_top_pairs, kind=kind, quota=quota, width=width)
            pairs = visit(
                add_ranges(anchors, selected, quota),
                wave,
                scan,
                _PAIRS_SCHEMA,
                blocks,
                cells_per_anchor,
            )
            selected = materialize(
                _sort_and_select_pairs(
                    pairs.union(selected.select("key", "anchor_id")), mining
                )
            )
    return selected.filter("rank > 0").selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _score_range(kth_pair: Column, low: Column, high: Column) -> Column:
    """Build the score range left to search: from the score of ``kth_pair`` (``low`` until the quota is full) to ``high``."""
    min_score = F.coalesce(kth_pair.score, low)
    cutoff_id = F.coalesce(kth_pair.vec_id, F.lit(HIGHEST))
    return F.struct(
        min_score.alias("floor"), cutoff_id.alias("last_id"), high.alias("ceiling")
    )


def _add_positive_ranges(anchors: DataFrame, taken: DataFrame, quota: int) -> DataFrame:
    kth_pairs = taken.filter(F.col("window") == quota).select(
        "anchor", F.struct("score", "vec_id").alias("last")
    )
    score_range = _score_range(F.col("last"), F.lit(LOWEST), F.lit(HIGHEST))
    return (
        anchors.join(kth_pairs, "anchor", "left")
        .withColumn("openings", F.array(score_range))
        .drop("last")
    )


def _add_negative_ranges(anchors: DataFrame, taken: DataFrame, quota: int) -> DataFrame:
    kth_pair = F.max(F.when(F.col("rank") == quota, F.struct("score", "vec_id"))).alias(
        "last"
    )
    windows = (
        taken.filter("low <= high")
        .repartition("anchor")
        .groupBy("anchor", "window", "low", "high")
        .agg(kth_pair)
    )
    score_ranges = F.collect_set(
        _score_range(F.col("last"), F.col("low"), F.col("high"))
    ).alias("openings")
    return anchors.join(windows.groupBy("anchor").agg(score_ranges), "anchor")


def _find_top_pairs(
    batches: Batches, anchors: pa.Table, kind: int, quota: int, width: int
) -> Batches:
    """Yield the sort keys of this task's top ``quota`` pairs of one kind for each score range in the anchors' ``openings``."""
    anchor_vectors = to_padded_matrix(anchors["vector"], width)
    anchor_ids = anchors["vec_id"].to_numpy()
    anchor_labels = anchors["label"].combine_chunks().dictionary_encode()
    min_scores, cutoff_ids, max_scores = _pad_score_ranges(
        anchors["openings"].combine_chunks()
    )
    top_k = TopKTracker(min_scores.ravel(), cutoff_ids.ravel(), quota, n_extra=1)
    min_scores, n_ranges = top_k.floors.reshape(min_scores.shape), min_scores.shape[1]

    # Start with small chunks, because nearly every pair passes the initial score thresholds.
    chunk_size = quota
    max_chunk_size = max(1, _SCORES_AT_ONCE // len(anchors))
    for batch in split_by_matrix_size(batches, width):
        candidates = to_padded_matrix(batch["vector"], width)
        ids = batch["vec_id"].to_numpy()
        row_ids = batch["row"].to_numpy()
        candidate_labels = (
            pc.index_in(batch["label"], anchor_labels.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        start = 0
        while start < len(batch):
            chunk_size = min(2 * chunk_size, max_chunk_size)
            chunk = slice(start, start + chunk_size)
            scores = pairwise_inner_products(anchor_vectors, candidates[chunk])
            same_label = (
                anchor_labels.indices.to_numpy()[:, None] == candidate_labels[chunk]
            )
            eligible = (same_label == (kind == _POSITIVE)) & (
                anchor_ids[:, None] != ids[chunk]
            )
            for range_idx in range(n_ranges):
                in_range = (
                    eligible
                    & (scores >= min_scores[:, range_idx, None])
                    & (scores <= max_scores[:, range_idx, None])
                )
                anchor_idx, candidate_idx = np.divmod(
                    np.flatnonzero(in_range), in_range.shape[1]
                )
                group_ids = anchor_idx * n_ranges + range_idx
                top_k.offer(
                    group_ids,
                    scores[anchor_idx, candidate_idx],
                    ids[chunk][candidate_idx],
                    row_ids[chunk][candidate_idx],
                )
            start += chunk_size

    group_ids, entries = top_k.standings()
    anchor_idx = group_ids // n_ranges
    keys, unique_idx = np.unique(
        _pack_sort_keys(anchors["anchor"].to_numpy()[anchor_idx], kind, *entries.T),
        return_index=True,
    )
    key_column = to_binary_array(
        keys.view(np.uint8), np.arange(len(keys) + 1) * _SORT_KEY_STRUCT.size
    )
    yield pa.record_batch(
        {"key": key_column, "anchor_id": anchor_ids[anchor_idx[unique_idx]]}
    )


def _pad_score_ranges(score_ranges: pa.ListArray) -> np.ndarray:
    """Return the minimum scores, cutoff ids and maximum scores, each with one row per anchor. Padding matches no score."""
    counts = score_ranges.value_lengths().to_numpy()
    padded = np.full((len(score_ranges), counts.max(), 3), [HIGHEST, HIGHEST, LOWEST])
    padded[lengths_to_run_ids(counts), concat_ranges(0, counts)] = np.column_stack(
        score_ranges.flatten().flatten()
    )
    return np.moveaxis(padded, 2, 0)


def _pack_sort_keys(
    anchors: np.ndarray,
    kind: int,
    scores: np.ndarray,
    ids: np.ndarray,
    row_ids: np.ndarray,
) -> np.ndarray:
    """Pack pairs into binary sort keys.

    Flipping the sign bit makes signed integers sort in ascending byte order; flipping all other bits sorts them descending.
    """
    keys = np.empty(len(anchors), _SORT_KEY_DTYPE)
    keys["anchor"], keys["kind"], keys["row"] = anchors, kind, row_ids
    keys["score"], keys["id"] = (scores ^ HIGHEST).view(np.uint64), (ids ^ LOWEST).view(
        np.uint64
    )
    return keys.view(f"V{_SORT_KEY_STRUCT.size}")


def _sort_and_select_pairs(pairs: DataFrame, mining: MiningConfig) -> DataFrame:
    """Sort the pairs and return those selected: positives with rank 0, and negatives with their rank in each window."""
    spark, n_keys = pairs.sparkSession, pairs.count()
    prepare_executors(spark)
    min_partitions = min(
        math.ceil(n_keys / _MIN_KEYS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    n_partitions = max(
        1,
        min_partitions,
        math.ceil(n_keys / max(rows_per_task(pairs), _MIN_KEYS_PER_TASK)),
    )
    keyed_rdd = pairs.rdd.map(lambda pair: (bytes(pair[0]), pair[1]))
    sorted_rdd = keyed_rdd.repartitionAndSortWithinPartitions(
        n_partitions, lambda key: zlib.crc32(key[:_ANCHOR_BYTES])
    )
    return spark.createDataFrame(
        sorted_rdd.mapPartitions(partial(walk, mining=mining)),
        _SELECTED_SCHEMA,
        verifySchema=False,
    )


@dataclass(slots=True)
class _ScoreWindow:
    number: int
    low: int
    high: int
    positive_id: int
    positive_score: int
    n_taken: int = 0

    def columns(self) -> tuple[int, ...]:
        return (
            self.number,
            self.low,
            self.high,
            self.positive_id,
            self.positive_score,
            self.n_taken,
        )


def walk(pairs: Iterable[tuple[bytes, int]], mining: MiningConfig) -> Iterator[tuple]:
    """Scan sorted ``(key, anchor_id)`` pairs in a single pass, yielding a row each time a pair is selected.

    Duplicate keys, which occur when a pair matches several windows, are treated as one pair.
    """
    for _, anchor_pairs in groupby(pairs, lambda pair: pair[0][:_ANCHOR_BYTES]):
        n_positives, windows = 0, []
        for (key, anchor_id), _ in groupby(anchor_pairs):
            anchor, score, kind, vec_id, _ = _SORT_KEY_STRUCT.unpack(key)
            score, vec_id = HIGHEST - score, vec_id + LOWEST
            if kind == _NEGATIVE:
                windows = [
                    window
                    for window in windows
                    if window.low <= score and window.n_taken < mining.negatives
                ]
                for window in windows:
                    if score <= window.high:
                        window.n_taken += 1
                        yield key, anchor_id, anchor, *window.columns(), vec_id, score
            elif n_positives < mining.positives:
                n_positives += 1
                windows.append(
                    _ScoreWindow(n_positives, *mining.window(score), vec_id, score)
                )
                yield key, anchor_id, anchor, *windows[-1].columns(), vec_id, score
