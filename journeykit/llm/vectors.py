"""Score integer query vectors against every row of a table without shuffling the table.

The table is written once, in partitions (waves) that grow by a factor of 16. Queries are broadcast to each
wave in bounded-size batches, along with the score threshold that a row must beat. Each wave therefore
returns about 16 times as many rows as are kept, regardless of its size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeykit.errors import DataError
from journeykit.llm.batches import (
    Batches,
    map_batches,
    lengths_to_run_ids,
    concat_ranges,
    find_run_starts,
)
from journeykit.llm.columns import int_div
from journeykit.sources.scratch import materialize, create_scratch_folder

LOWEST, HIGHEST = -(2**63), 2**63 - 1

_WAVE_GROWTH = 16

# Maximum number of elements in a broadcast batch, and in the matrix slice that a task holds in memory.
_BATCH_CELLS, _SLICE_CELLS = 2 << 20, 1 << 20


@dataclass(frozen=True)
class BlockConfig:
    """Search block sizes: maximum vectors per broadcast and rows in the first wave. These do not affect results."""

    batch_rows: int = 8192
    first_wave_rows: int = 8192

    def __post_init__(self) -> None:
        if min(self.batch_rows, self.first_wave_rows) < 1:
            raise ValueError("a batch and a wave need at least one row")


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``. Return null for a null vector or any null or non-finite component.

    A finite component that would overflow a long fails the query.
    """
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    fits_in_long = F.forall(vector, lambda x: F.abs(x.cast("double")) < 2.0**63 / scale)
    overflow_error = F.raise_error(
        F.lit("a component does not fit into 64 bits; quantize with a smaller scale")
    )
    return F.when(
        fits_in_long, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    ).when(is_finite, overflow_error)


def materialize_valid_vectors(vectors: DataFrame, *extra_cols: Column) -> DataFrame:
    """Drop rows with a null ``vec_id``, ``vector`` or component, add a unique ``row`` id, and materialize."""
    # Using a generator stops filter pushdown from evaluating every vector twice.
    vector = F.explode(F.array(F.col("vector").cast("array<bigint>"))).alias("vector")
    typed_df = vectors.select(F.col("vec_id").cast("long"), *extra_cols, vector)
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return materialize(valid_df.withColumn("row", F.monotonically_increasing_id()))


def get_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum vector dimension (at least 1)."""
    n_rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return n_rows, max(width or 0, 1)


def compute_wave_offsets(n_rows: int, blocks: BlockConfig) -> list[int]:
    """Return the starting row offset of each wave."""
    offsets, offset = [0], blocks.first_wave_rows
    while offset < n_rows:
        offsets.append(offset)
        offset *= _WAVE_GROWTH
    return offsets


def split_into_waves(
    df: DataFrame, position: Column, n_rows: int, blocks: BlockConfig
) -> list[DataFrame]:
    """Partition rows into waves by ``position`` in ``[0, n_rows)``, writing files small enough to scan in parallel."""
    offsets = compute_wave_offsets(n_rows, blocks)
    path = f"{create_scratch_folder(df.sparkSession, 'waves')}/rows"
    with_wave = df.withColumn(
        "wave",
        sum(((position >= offset).cast("int") for offset in offsets[1:]), F.lit(0)),
    )
    with_wave.write.option("maxRecordsPerFile", 4 * blocks.first_wave_rows).partitionBy(
        "wave"
    ).parquet(path)
    partitioned_df = df.sparkSession.read.schema(with_wave.schema).parquet(path)
    return [
        partitioned_df.filter(F.col("wave") == wave).drop("wave")
        for wave in range(len(offsets))
    ]


def visit(
    visitors: DataFrame,
    wave: DataFrame,
    scan: Callable[[Batches, pa.Table], Batches],
    schema: str,
    blocks: BlockConfig,
    cells_per_visitor: int,
) -> DataFrame:
    """Run ``scan`` on every partition of the wave for each batch of queries (``visitors``), and materialize the output.

    Batches are broadcast one at a time. ``cells_per_visitor`` is the maximum number of elements a task holds per query.
    """
    spark = wave.sparkSession
    output_dir = create_scratch_folder(spark, "found")
    for batch in _iter_bounded_batches(
        visitors, max(1, min(blocks.batch_rows, _BATCH_CELLS // cells_per_visitor))
    ):
        broadcast_batch = spark.sparkContext.broadcast(batch)
        map_batches(
            wave,
            partial(_scan_with_broadcast, scan=scan, shared=broadcast_batch),
            schema,
        ).write.mode("append").parquet(output_dir)
        broadcast_batch.destroy()
    return spark.read.schema(schema).parquet(output_dir)


def _scan_with_broadcast(
    batches: Batches, scan: Callable[[Batches, pa.Table], Batches], shared: Broadcast
) -> Batches:
    return scan(batches, shared.value)


def _iter_bounded_batches(df: DataFrame, max_rows: int) -> Iterator[pa.Table]:
    """Yield Arrow tables of at most ``max_rows`` rows by splitting each partition into runs and merging short runs."""
    runs_df = materialize(
        df.withColumn("run", int_div(F.monotonically_increasing_id(), max_rows))
    )
    run_ranges, capacity = [], 0
    for run, n_rows in sorted(runs_df.groupBy("run").count().collect()):
        if n_rows > capacity:
            run_ranges.append([run, run])
            capacity = max_rows
        run_ranges[-1][1], capacity = run, capacity - n_rows
    for first_run, last_run in run_ranges:
        yield runs_df.filter(F.col("run").between(first_run, last_run)).drop(
            "run"
        ).toArrow().combine_chunks()


def split_by_matrix_size(batches: Batches, width: int) -> Batches:
    """Split batches to bound the matrix size when all vectors are padded to ``width``."""
    n_rows = max(1, _SLICE_CELLS // width)
    for batch in batches:
        yield from (
            batch.slice(start, n_rows) for start in range(0, len(batch), n_rows)
        )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[lengths_to_run_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def paired_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact row-wise inner products of ``left`` and ``right``."""
    return _check_overflow(
        np.einsum("ij,ij->i", left, right),
        np.einsum("ij,ij->i", left, right, dtype=float),
    )


def pairwise_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products for all pairs of left and right rows, using doubles when no precision is lost."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    float_scores = left_float @ right_float.T
    if np.abs(left_float).max() * np.abs(right_float).sum(axis=1).max() < 2.0**52:
        return float_scores.astype(np.int64)
    return _check_overflow(left @ right.T, float_scores)


def _check_overflow(scores: np.ndarray, float_scores: np.ndarray) -> np.ndarray:
    if np.any(np.abs(float_scores - scores) > 2.0**62):
        raise DataError(
            "an inner product does not fit into 64 bits; quantize with a smaller scale"
        )
    return scores


class TopKTracker:
    """Track the running top k entries per group, ordered by descending score, then ascending id.

    Each entry holds a score, an id and ``n_extra`` additional values. ``floors`` and ``last_ids`` are the score and
    id cutoffs that a new entry must match or beat. They start at the given values and tighten once a group has k entries.
    """

    def __init__(
        self, min_scores: np.ndarray, last_ids: np.ndarray, k: int, n_extra: int = 0
    ):
        self.floors = min_scores.copy()
        self.last_ids = last_ids.copy()
        self._k = k
        self._entries = np.empty((len(min_scores), k, 2 + n_extra), np.int64)
        self._counts = np.zeros(len(min_scores), np.int64)

    def offer(
        self,
        groups: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        *extra: np.ndarray,
    ) -> None:
        """Merge new entries into the top k of their groups."""
        min_scores = self.floors[groups]
        qualifies = (scores > min_scores) | (
            (scores == min_scores) & (ids <= self.last_ids[groups])
        )
        existing_groups, existing_entries = self._held(np.unique(groups[qualifies]))
        groups = np.concatenate([existing_groups, groups[qualifies]])
        entries = np.concatenate(
            [
                existing_entries,
                np.column_stack(
                    [column[qualifies] for column in (scores, ids, *extra)]
                ),
            ]
        )

        order = np.lexsort((entries[:, 1], ~entries[:, 0], groups))
        groups, entries = groups[order], entries[order]
        group_starts = find_run_starts(groups)
        group_sizes = np.diff(group_starts, append=len(groups))
        ranks = concat_ranges(0, group_sizes)
        in_top_k = ranks < self._k
        is_kth = ranks == self._k - 1
        self._entries[groups[in_top_k], ranks[in_top_k]] = entries[in_top_k]
        self._counts[groups[group_starts]] = np.minimum(group_sizes, self._k)
        self.floors[groups[is_kth]], self.last_ids[groups[is_kth]] = entries[
            is_kth, :2
        ].T

    def standings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the current top k as (group indices, entries), ordered best first within each group."""
        return self._held(np.arange(len(self._counts)))

    def _held(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self._counts[groups]
        entry_groups = np.repeat(groups, counts)
        return entry_groups, self._entries[entry_groups, concat_ranges(0, counts)]
