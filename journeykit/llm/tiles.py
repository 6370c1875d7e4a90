"""Tiled similarity join within arbitrarily large neighbourhoods of sets, using bounded-size tasks.

Each neighbourhood is split into chunks, and each pair of chunks forms a tile. Tiling alone would be
quadratic in the size of a near-duplicate cluster. However, by the triangle inequality, sets within half
the maximum distance of a common centre are all linked to each other. Links within such a core are
simply counted, so tiles are only needed for pairs with at least one set outside it.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from journeykit.llm.set_skipping import find_similar_sets
from journeykit.llm.shingles import SimilarityConfig
from journeykit.operators.skew import salted_join, skew_aware_join
from journeykit.sources.scratch import materialize

# Small neighbourhoods share a task, up to this many chunks. Large neighbourhoods are budgeted one task per tile.
_CHUNKS_PER_TASK, _MAX_TASKS = 4, 200_000


def load(similarity: SimilarityConfig) -> Column:
    """Return an aggregate expression for the number of chunks a group of sets fills. Requires a ``size`` column."""
    n_chunks = F.greatest(
        F.count("*") / similarity.chunk_sets, F.sum("size") / similarity.chunk_shingles
    )
    return F.least(n_chunks, F.count("*"))


def find_links(
    sets: DataFrame, memberships: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return rows of a linked ``set_id``, a connected set (``reaches``) and a partial document link count (``n_links``).

    ``sets`` has ``set_id``, ``copies`` and ``shingles``. ``memberships`` has one row per set and ``neighbourhood``,
    with the set's ``size`` and ``home`` and the neighbourhood's ``load``. Both inputs are scanned multiple times.
    """
    cores = materialize(_find_cores(sets, memberships, similarity.exact_threshold))
    core_totals = cores.groupBy("core").agg(
        F.min("set_id").alias("reaches"), F.sum("copies").alias("documents")
    )
    core_links = salted_join(cores, materialize(core_totals), ["core"]).filter(
        "documents > copies"
    )
    chunk_assignments, n_tasks = _assign_chunks(memberships, cores, similarity)
    tile_links = _tiles(sets.join(chunk_assignments, "set_id"), n_tasks).applyInArrow(
        lambda tile: _join_tile(tile, similarity.exact_threshold),
        "set_id BIGINT, reaches BIGINT, n_links BIGINT",
    )
    return tile_links.unionByName(
        core_links.selectExpr("set_id", "reaches", "documents - copies AS n_links")
    )


def _find_cores(
    sets: DataFrame, memberships: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find the sets close to the centre of their largest neighbourhood, if it spans multiple chunks.

    Results are exact for any centre. As a heuristic, use the shingles found in most sets of the first chunk.
    """
    largest = F.max(F.struct("load", F.col("neighbourhood").alias("core")))
    candidate_cores = (
        memberships.filter("load > 1")
        .groupBy("set_id")
        .agg(largest.alias("seat"))
        .select("set_id", "seat.*")
    )
    members = skew_aware_join(sets, materialize(candidate_cores), ["set_id"])

    sample = members.filter(F.pmod(F.xxhash64("set_id"), F.ceil("load")) == 0)
    shingle_counts = (
        sample.select("core", F.explode("shingles").alias("shingle"))
        .groupBy("core", "shingle")
        .count()
    )
    majority_shingles = shingle_counts.join(
        sample.groupBy("core").agg(F.count("*").alias("voters")), "core"
    ).filter("2 * count > voters")
    centres = materialize(
        majority_shingles.groupBy("core").agg(F.collect_list("shingle").alias("centre"))
    )

    core_threshold = (1 + threshold) / 2
    overlap = F.size(F.array_intersect("shingles", "centre")).cast("long")
    size_sum = F.size("shingles").cast("long") + F.size("centre")
    is_close = (
        overlap * (core_threshold.numerator + core_threshold.denominator)
        >= size_sum * core_threshold.numerator
    )
    return (
        skew_aware_join(members, centres, ["core"])
        .filter(is_close)
        .select("set_id", "copies", "core")
    )


def _assign_chunks(
    memberships: DataFrame, cores: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Return each set's ``core`` and chunk assignments, and the number of tasks needed for the tiles.

    For each neighbourhood, a set gets a ``chunk`` and the number of leading chunks to compare against (``meets``).
    A ``party`` groups sets that need no comparison here because they share a core or an earlier neighbourhood.
    The chunks of the largest such group (inner chunks) come last and are only compared with the outer chunks.
    """
    members = memberships.join(cores, "set_id", "left").withColumns(
        {
            "party": F.expr("coalesce(core, if(home < neighbourhood, home, NULL))"),
            # A set outside all cores gets a singleton core, with a negative id to avoid neighbourhood id collisions.
            "core": F.expr("coalesce(core, -1 - set_id)"),
        }
    )
    groups = members.groupBy("neighbourhood", "party")
    inner_group = F.max(F.when(F.col("party").isNotNull(), F.struct("load", "party")))
    inner_load = F.coalesce(inner_group.load, F.lit(0.0))
    layouts = (
        groups.agg(load(similarity).alias("load"))
        .groupBy("neighbourhood")
        .agg(
            inner_group.party.alias("inner_party"),
            F.ceil(inner_load).alias("inner_chunks"),
            F.ceil(F.sum("load") - inner_load).alias("outer_chunks"),
            F.sum("load").alias("chunks_filled"),
        )
    )
    assignment = F.expr(
        """struct(
            neighbourhood,
            if(party = inner_party, outer_chunks + pmod(xxhash64(set_id), inner_chunks),
               pmod(xxhash64(set_id), outer_chunks)) AS chunk,
            if(party = inner_party, outer_chunks, outer_chunks + inner_chunks) AS meets)"""
    )
    layouts = materialize(layouts.filter("outer_chunks > 0"))
    with_layouts = salted_join(
        members, layouts.drop("chunks_filled"), ["neighbourhood"]
    )
    return with_layouts.groupBy("set_id", "core").agg(
        F.collect_list(assignment).alias("places")
    ), _estimate_task_count(layouts)


def _estimate_task_count(layouts: DataFrame) -> int:
    """Estimate the task count. Tiles are small but compute-heavy, so AQE would coalesce them into too few tasks."""
    n_tiles = F.expr(
        "outer_chunks * (outer_chunks + 1) / 2 + outer_chunks * inner_chunks"
    )
    n_chunks = F.col("chunks_filled")
    estimate = layouts.agg(
        F.sum(F.when(n_chunks > 1, n_tiles).otherwise(n_chunks / _CHUNKS_PER_TASK))
    ).first()
    return min(
        max(
            math.ceil(estimate[0] or 0),
            layouts.sparkSession.sparkContext.defaultParallelism,
        ),
        _MAX_TASKS,
    )


def _tiles(sets: DataFrame, n_tasks: int) -> GroupedData:
    """Replicate each set to its chunks' tiles, along with its ``earlier`` neighbourhoods, and group by tile."""
    set_cols = ["set_id", "copies", "core", "shingles"]
    replicated_df = sets.select(
        *set_cols, F.col("places.neighbourhood").alias("all"), F.inline("places")
    ).select(
        *set_cols,
        "neighbourhood",
        "chunk",
        F.filter("all", lambda other: other < F.col("neighbourhood")).alias("earlier"),
        F.explode(F.sequence(F.lit(0), F.col("meets") - 1)).alias("partner"),
    )
    keyed_df = replicated_df.withColumns(
        {"low": F.least("chunk", "partner"), "high": F.greatest("chunk", "partner")}
    )
    tile_keys = "neighbourhood", "low", "high"
    return keyed_df.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked set with the minimum set id of its connected component and its link count in this tile.

    A pair from different cores is counted once: in the first neighbourhood containing both sets, by the tile for
    their chunks. In a tile of two distinct chunks, one chunk is the probe side and is only matched against the other.
    """
    tile = tile.sort_by("set_id")
    set_ids, copies, cores, chunks, partner_chunks = (
        tile[name].to_numpy()
        for name in ("set_id", "copies", "core", "chunk", "partner")
    )
    shingles = tile["shingles"].combine_chunks()
    earlier_neighbourhoods = tile["earlier"].to_pylist()
    members: dict[int, list[int]] = {}
    for set_idx, neighbourhoods in enumerate(earlier_neighbourhoods):
        for neighbourhood in neighbourhoods:
            members.setdefault(neighbourhood, []).append(set_idx)
    member_indices = {
        neighbourhood: np.array(indices) for neighbourhood, indices in members.items()
    }

    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    probe_mask = None if chunks[0] == partner_chunks[0] else chunks < partner_chunks
    for set_idx, matches in find_similar_sets(
        shingles.flatten().to_numpy(), sizes, threshold, probe_mask
    ):
        matched_roots = roots[np.append(matches, set_idx)]
        if matched_roots.min() < matched_roots.max():
            should_merge = np.zeros(len(tile), bool)
            should_merge[matched_roots] = True
            roots[should_merge[roots]] = matched_roots.min()
        should_count = cores != cores[set_idx]
        for neighbourhood in earlier_neighbourhoods[set_idx]:
            should_count[member_indices[neighbourhood]] = False
        new_matches = matches[should_count[matches]]
        n_links[set_idx] = copies[new_matches].sum()
        if probe_mask is not None:
            n_links[new_matches] += copies[set_idx]
    is_linked = np.bincount(roots)[roots] > 1
    return pa.table(
        {
            "set_id": set_ids[is_linked],
            "reaches": set_ids[roots[is_linked]],
            "n_links": n_links[is_linked],
        }
    )
