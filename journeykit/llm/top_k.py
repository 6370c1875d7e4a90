"""Exact top-k maximum inner product search, with pruning by norm and by SVD-rotated partial products.

Based on Teflioudi, Gemulla and Mykytiuk (2015) and Li, Chan, Yiu and Mamoulis (2017). Candidates are
scanned by descending norm, and a query terminates early once the product of the norms falls below its
k-th best score. All vectors are rotated into the SVD basis, which concentrates most of an inner product
in the leading dimensions; the Cauchy-Schwarz inequality bounds the remainder. Only pairs whose upper
bound reaches the k-th best score are scored, using exact integer arithmetic.

Candidate vectors are never shuffled. They are stored in partitions (waves) by descending norm, and the
scores from each wave determine which queries need to scan the next.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeykit.llm.batches import Batches, map_batches
from journeykit.llm.vectors import (
    HIGHEST,
    LOWEST,
    BlockConfig,
    TopKTracker,
    get_shape,
    split_by_matrix_size,
    split_into_waves,
    to_padded_matrix,
    paired_products,
    materialize_valid_vectors,
    visit,
    compute_wave_offsets,
)
from journeykit.operators.shapes import create_literal_df
from journeykit.operators.skew import block_running_totals
from journeykit.sources.scratch import materialize, materialize_and_clean_up

# Minimum fraction of the candidates' total squared norm captured by the leading dimensions.
_HEAD_ENERGY = 0.85

# Cap on rotated dimensions, which bounds the Gram matrix size. Any further dimensions count towards the tail.
_MAX_ROTATED = 1024

# Bounds are padded by this fraction of the product of the norms to absorb floating-point error.
_MARGIN = 1e-9

# Per-task batch limits: pairs per upper bound computation, and vector components per exact scoring step.
_BOUNDS_AT_ONCE = _CELLS_AT_ONCE = 1 << 20

_HITS = "query BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT"


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    blocks: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Return the top k candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector`` of any dimension. Ties go to the smaller id, and
    candidates with the query's own id are excluded. Rows with a null id, vector or component are dropped.
    Shorter vectors, including empty ones, are zero-padded. Duplicate candidates are ranked separately, and duplicate
    queries each get their own results. If either input is empty, so is the result. Other columns are ignored,
    regardless of name. A score that overflows 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return materialize_and_clean_up(
        queries.sparkSession,
        partial(_search_all_candidates, queries, candidates, k, blocks),
    )


def _search_all_candidates(
    queries: DataFrame, candidates: DataFrame, k: int, blocks: BlockConfig
) -> DataFrame:
    spark = queries.sparkSession
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    valid_queries, valid_candidates = (
        materialize_valid_vectors(df).withColumn("norm", norm)
        for df in (queries, candidates)
    )
    valid_queries = valid_queries.withColumnsRenamed(
        {"row": "query", "vec_id": "query_id"}
    )
    n_candidates, width = get_shape(valid_candidates)
    rotation = spark.sparkContext.broadcast(
        _fit_rotation(valid_candidates, max(width, get_shape(valid_queries)[1]))
    )
    search = partial(_search_batches, rotation=rotation, k=k)
    cells_per_query = rotation.value.width + 2 * k

    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    top_hits = create_literal_df(spark, f"{_HITS}, rank INT", [])
    for wave in _split_by_descending_norm(valid_candidates, n_candidates, blocks):
        active_queries = _prune_queries(
            valid_queries, top_hits.filter(F.col("rank") == k), wave
        )
        hits = visit(active_queries, wave, search, _HITS, blocks, cells_per_query)
        top_hits = materialize(
            hits.union(top_hits.drop("rank"))
            .withColumn("rank", rank)
            .filter(F.col("rank") <= k)
        )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _split_by_descending_norm(
    candidates: DataFrame, n_rows: int, blocks: BlockConfig
) -> list[DataFrame]:
    """Split the candidates into waves by descending norm. Only norms and ids are sorted, to find the boundaries."""
    offsets = compute_wave_offsets(n_rows, blocks)[1:]
    wave_offset = F.lit(0)
    if offsets:
        sort_keys = [F.desc("norm"), "vec_id", "row"]
        ranked_df = block_running_totals(
            materialize(candidates.drop("vector")), [], sort_keys, {"place": F.lit(1)}
        )
        for boundary in sorted(
            ranked_df.filter((F.col("place") - 1).isin(offsets)).collect(),
            key=lambda row: row.place,
        ):
            tiebreak = (F.col("norm") == boundary.norm) & (
                F.col("vec_id") >= boundary.vec_id
            )
            wave_offset = F.when(
                (F.col("norm") < boundary.norm) | tiebreak, boundary.place - 1
            ).otherwise(wave_offset)
    return split_into_waves(candidates.drop("row"), wave_offset, n_rows, blocks)


def _prune_queries(
    queries: DataFrame, kth_hits: DataFrame, wave: DataFrame
) -> DataFrame:
    """Keep queries whose current k-th best score is reachable given the wave's maximum norm, with that score and id."""
    max_norm = wave.agg(F.max("norm")).first()[0] or 0.0
    thresholds = kth_hits.select(
        "query", F.col("score").alias("floor"), F.col("vec_id").alias("last_id")
    )
    defaults = {
        "floor": F.coalesce("floor", F.lit(LOWEST)),
        "last_id": F.coalesce("last_id", F.lit(HIGHEST)),
    }
    can_improve = F.col("norm") * max_norm * (1 + _MARGIN) >= F.col("floor")
    return (
        queries.join(thresholds, "query", "left")
        .withColumns(defaults)
        .filter(can_improve)
    )


@dataclass(frozen=True)
class SvdRotation:
    """A rotation into the candidates' SVD basis.

    ``basis`` holds the right singular vectors as columns, by descending singular value. ``head`` is the number of
    leading dimensions, and ``width`` is the full vector dimension.
    """

    basis: np.ndarray
    head: int
    width: int

    def bounding(self, vectors: np.ndarray) -> np.ndarray:
        """Return reduced vectors (head, tail norm, margin) whose inner products are upper bounds on the exact ones."""
        rotated = np.hstack(
            [vectors[:, : len(self.basis)] @ self.basis, vectors[:, len(self.basis) :]]
        )
        tail_norms = np.linalg.norm(rotated[:, self.head :], axis=1)
        norms = np.linalg.norm(rotated, axis=1)
        return np.column_stack(
            [rotated[:, : self.head], tail_norms, norms * _MARGIN**0.5]
        )


def _fit_rotation(candidates: DataFrame, width: int) -> SvdRotation:
    """Compute the SVD of all candidates from their Gram matrix, aggregated from per-task partial sums."""
    size = min(width, _MAX_ROTATED)
    truncated_df = candidates.select(F.slice("vector", 1, size).alias("vector"))
    partial_sums = map_batches(
        truncated_df,
        partial(_compute_gram_matrix, size=size),
        "cell BIGINT, value DOUBLE",
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.bincount(cells["cell"].to_numpy(), cells["value"].to_numpy(), size * size)
    _, energy, vt = np.linalg.svd(gram.reshape(size, size))
    return SvdRotation(
        vt.T,
        int(np.searchsorted(np.cumsum(energy), _HEAD_ENERGY * energy.sum())) + 1,
        width,
    )


def _compute_gram_matrix(batches: Batches, size: int) -> Batches:
    gram = np.zeros((size, size))
    for batch in split_by_matrix_size(batches, size):
        vectors = to_padded_matrix(batch["vector"], size).astype(float)
        gram += vectors.T @ vectors
    yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})


def _search_batches(
    batches: Batches, queries: pa.Table, rotation: Broadcast, k: int
) -> Batches:
    yield search_partition(batches, queries, rotation.value, k)


def search_partition(
    batches: Batches, queries: pa.Table, rotation: SvdRotation, k: int
) -> pa.RecordBatch:
    """Return each query's top k candidates in a partition, among those meeting its ``floor`` and ``last_id`` cutoff."""
    query_matrix = to_padded_matrix(queries["vector"], rotation.width)
    reduced_queries = rotation.bounding(query_matrix)
    query_ids = queries["query_id"].to_numpy()
    query_norms = queries["norm"].to_numpy()
    top_k = TopKTracker(queries["floor"].to_numpy(), queries["last_id"].to_numpy(), k)
    pairs_per_batch = max(1, _CELLS_AT_ONCE // rotation.width)
    stride = 2 * k

    for batch in split_by_matrix_size(batches, rotation.width):
        batch = batch.sort_by([("norm", "descending"), ("vec_id", "ascending")])
        candidate_matrix = to_padded_matrix(batch["vector"], rotation.width)
        ids = batch["vec_id"].to_numpy()
        norms = batch["norm"]
        reduced_candidates = rotation.bounding(candidate_matrix)
        start = 0
        while start < len(ids):
            active = np.flatnonzero(
                query_norms * norms[start].as_py() * (1 + _MARGIN) >= top_k.floors
            )
            if not len(active):
                break
            stride = max(1, min(2 * stride, _BOUNDS_AT_ONCE // len(active)))
            bounds = (
                reduced_queries[active] @ reduced_candidates[start : start + stride].T
            )
            rows, columns = np.divmod(
                np.flatnonzero(bounds >= top_k.floors[active, None]), bounds.shape[1]
            )
            query_idx = active[rows]
            candidate_idx = start + columns
            # Skip pairs that can at best tie and would lose the tiebreak. This prunes most duplicate vectors.
            can_qualify = (bounds[rows, columns] >= top_k.floors[query_idx] + 1.0) | (
                ids[candidate_idx] <= top_k.last_ids[query_idx]
            )
            pairs_to_score = np.flatnonzero(
                can_qualify & (ids[candidate_idx] != query_ids[query_idx])
            )
            for pair_batch in np.split(
                pairs_to_score,
                range(pairs_per_batch, len(pairs_to_score), pairs_per_batch),
            ):
                scores = paired_products(
                    query_matrix[query_idx[pair_batch]],
                    candidate_matrix[candidate_idx[pair_batch]],
                )
                top_k.offer(
                    query_idx[pair_batch], scores, ids[candidate_idx[pair_batch]]
                )
            start += stride

    query_idx, entries = top_k.standings()
    query_cols = {
        "query": queries["query"].to_numpy()[query_idx],
        "query_id": query_ids[query_idx],
    }
    return pa.record_batch(
        {**query_cols, "vec_id": entries[:, 1], "score": entries[:, 0]}
    )
