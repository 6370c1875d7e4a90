"""Partition documents into equal-sized shards, co-locating linked documents via balanced label propagation.

1. The few heavy texts (by total size, including duplicates) are assigned greedily. All other rows are assigned in
   seeded hash order, so the initial shards are balanced and duplicates are only split at shard boundaries.
2. Duplicates of a text within a shard are collapsed into one weighted node, which then moves as a unit.
3. ``label_propagation`` moves nodes towards their neighbours, subject to lower and upper shard quotas.
4. Documents with no links or duplicates are used as filler to even out the shard sizes.

Only built-in Spark functions run on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from journeykit.definitions import SEED
from journeykit.functions.columns import ColumnOrName, as_column, total
from journeykit.llm.columns import carried, text_or_empty
from journeykit.llm.label_propagation import (
    ShardQuota,
    propagate_labels,
    compute_shard_loads,
)
from journeykit.operators.shapes import create_literal_df, union_by_name
from journeykit.operators.skew import block_running_totals, salted_join
from journeykit.sources.scratch import materialize

# Per-document size overhead, added to the size of its text.
RECORD_OVERHEAD_BYTES = 8

# Label propagation collects rows to the driver for every pair of shards. For more shards, split each shard again.
MAX_SHARDS = 256

# A text is heavy if it and its duplicates exceed 1/N of the mean shard size. This bounds the number of heavy texts.
_HEAVY_PER_SHARD = 32

# Pool id for rows that can be assigned to any shard.
_UNASSIGNED = -1

# Ordered (shard, bytes) pairs describing how a pool of rows is split across shards.
_Portions = Sequence[tuple[int, float]]


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    links: DataFrame | None = None,
    slack: float = 0.01,
    link_by: ColumnOrName | None = None,
    keep: Sequence[ColumnOrName] | None = None,
    max_sweeps: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (a contiguous, 0-based index within the shard) to every row.

    Size is the text's UTF-8 byte length plus 8. Every shard is within the fraction ``slack`` of the mean size, plus
    or minus one document. Identical texts share a shard unless that would violate this constraint. Texts with the
    same ``link_by`` value are linked, as are the ``(src_id, dst_id)`` pairs in ``links``; a pair listed twice has
    twice the weight, and nulls and unknown ids are ignored. Duplicates with different ``link_by`` values are linked
    by the minimum value. Propagation runs until no requested move is feasible, unless ``max_sweeps`` is set.

    All input columns are preserved, except those replaced by the three new ones. If ``keep`` is given, only those
    columns are preserved, and the text is neither stored nor shuffled unless it is one of them.

    Null text is treated as empty, and long texts are never split. Rows with null or duplicate ids are all
    assigned; links resolve to one text per id. Empty input produces empty output. Ties are broken by seeded hashes,
    so the result does not depend on row order or partitioning.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must be between 1 and {MAX_SHARDS}")
    prepared_docs = materialize(
        docs.select(
            (
                F.struct(*keep).alias("carried")
                if keep
                else carried(docs, ["size", "shard", "slot"])
            ),
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.xxhash64(F.lit(seed), text_or_empty()).alias("text_hash"),
            (
                F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
            ).alias("size"),
            (F.lit(None).cast("long") if link_by is None else as_column(link_by)).alias(
                "link"
            ),
        )
    )
    total_size = prepared_docs.agg(total("size")).first()[0]
    quota = ShardQuota(
        n_shards,
        total_size / n_shards * (1 - slack),
        total_size / n_shards * (1 + slack),
    )
    initial_df = materialize(
        _assign_initial_shards(prepared_docs.drop("carried"), quota, total_size)
    )

    nodes = materialize(
        initial_df.groupBy("node").agg(
            F.sum("size").alias("size"),
            F.count("*").alias("copies"),
            *(
                F.min(name).alias(name)
                for name in ("shard", "text_hash", "link", "pool")
            ),
        )
    )
    explicit_edges = [] if links is None else [_links_to_edges(initial_df, links)]
    edges = materialize(
        union_by_name(
            [
                _build_star_edges(nodes, "text_hash", F.col("copies")),
                _build_star_edges(nodes, "link", F.lit(1)),
                *explicit_edges,
            ]
        )
    )
    endpoints = edges.select(
        F.explode(F.array("node", "neighbour")).alias("node"),
        F.lit(True).alias("linked"),
    ).distinct()
    graph_nodes = nodes.join(endpoints, "node", "left").filter(
        f"linked OR copies > 1 OR pool != {_UNASSIGNED}"
    )
    graph_nodes = materialize(graph_nodes.select("node", "size", "shard"))

    filler_size = total_size - sum(compute_shard_loads(graph_nodes, n_shards))
    assigned_nodes = propagate_labels(
        graph_nodes, edges, replace(quota, filler=filler_size), max_sweeps
    )
    assignments = _assign_shards_and_slots(
        initial_df.drop("pool", "shard"), assigned_nodes, n_shards, filler_size
    )
    return prepared_docs.join(assignments, "row").select(
        "carried.*", "size", "shard", "slot"
    )


def longest_sentence_hash(text: Column, min_chars: int = 40) -> Column:
    """Hash the longest sentence of at least ``min_chars``, a link key that near-duplicates and excerpts often share."""
    sentences = F.transform(
        F.split(text, r"[.\n]"), lambda s: F.struct(F.length(s), F.xxhash64(s))
    )
    long_sentences = F.filter(
        sentences.cast("array<struct<chars: int, hash: bigint>>"),
        lambda s: s.chars >= min_chars,
    )
    return F.array_max(long_sentences).hash


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``shard_documents`` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _assign_initial_shards(
    df: DataFrame, quota: ShardQuota, total_size: int
) -> DataFrame:
    """Assign each row an initial ``shard`` and a ``node`` id. Each heavy text gets its own ``pool``."""
    text_stats = df.groupBy("text_hash").agg(
        F.sum("size").alias("size"), F.count("*").alias("copies")
    )
    is_heavy = F.col("size") > total_size / (quota.n_shards * _HEAVY_PER_SHARD)
    heavy_texts = sorted(
        text_stats.filter(is_heavy).collect(),
        key=lambda text: (-text.size, text.text_hash),
    )
    heavy_portions, loads = _assign_heavy_texts(heavy_texts, quota, total_size)
    portions = {
        **dict(enumerate(heavy_portions)),
        _UNASSIGNED: _allocate_filler(loads, total_size - sum(loads)),
    }

    pool_rows = [(text.text_hash, pool) for pool, text in enumerate(heavy_texts)]
    pool_lookup = create_literal_df(
        df.sparkSession, "text_hash BIGINT, pool INT", pool_rows
    )
    pooled_df = df.join(F.broadcast(pool_lookup), "text_hash", "left").fillna(
        _UNASSIGNED, "pool"
    )
    return (
        _assign_shards_by_portion(pooled_df, portions)
        .drop("place")
        .withColumn("node", F.xxhash64("text_hash", "shard"))
    )


def _assign_heavy_texts(
    texts: Sequence[Row], quota: ShardQuota, total_size: int
) -> tuple[list[_Portions], list[float]]:
    """Assign each text's copies to the least-loaded shard, and return the per-text portions and the shard loads.

    The copies stay together if they fit within the upper quota and leave enough data to meet every lower quota.
    Otherwise the shard is filled to the level that all shards can still reach, and the rest overflow to the next.
    """
    portions_by_text = []
    loads = [0.0] * quota.n_shards
    for text in texts:
        portions = []
        n_remaining = text.copies
        copy_size = text.size / text.copies
        while n_remaining:
            shard = loads.index(min(loads))
            unreserved_size = total_size - sum(max(load, quota.lower) for load in loads)
            capacity = (
                min(quota.upper, max(loads[shard], quota.lower) + unreserved_size)
                - loads[shard]
            )
            _, fair_share = _allocate_filler(loads, total_size - sum(loads))[shard]
            n_assigned = (
                n_remaining
                if n_remaining * copy_size <= capacity
                else min(n_remaining, max(1, round(fair_share / copy_size)))
            )
            portions.append((shard, n_assigned * copy_size))
            loads[shard] += n_assigned * copy_size
            n_remaining -= n_assigned
        portions_by_text.append(portions)
    return portions_by_text, loads


def _allocate_filler(loads: Sequence[float], filler_size: float) -> _Portions:
    """Allocate filler bytes by water-filling, raising the least-loaded shards to a common load."""
    target_load = min(
        (filler_size + load_sum) / n_filled
        for n_filled, load_sum in enumerate(accumulate(sorted(loads)), start=1)
    )
    return [(shard, max(0.0, target_load - load)) for shard, load in enumerate(loads)]


def _assign_shards_by_portion(
    df: DataFrame, portions: Mapping[int, _Portions]
) -> DataFrame:
    """Add each row's rank within its ``pool`` (``place``) and the ``shard`` whose byte range contains its midpoint."""
    boundary_rows = [
        (
            pool,
            [shard for shard, _ in pool_portions],
            [0.0, *accumulate(size for _, size in pool_portions[:-1])],
        )
        for pool, pool_portions in portions.items()
    ]
    boundaries = create_literal_df(
        df.sparkSession,
        "pool INT, shards ARRAY<INT>, starts ARRAY<DOUBLE>",
        boundary_rows,
    )
    increments = {"place": F.lit(1), "end": F.col("size")}
    ranked_df = block_running_totals(
        df, ["pool"], ["text_hash", "doc_id", "row"], increments
    )
    portion_idx = F.size(
        F.filter("starts", lambda start: start <= F.col("end") - F.col("size") / 2)
    )
    shard = F.element_at("shards", portion_idx).alias("shard")
    return ranked_df.join(F.broadcast(boundaries), "pool").select(
        *df.columns, "place", shard
    )


def _build_star_edges(nodes: DataFrame, key: str, weight: Column) -> DataFrame:
    """Build an edge from each node to the lowest-id node with the same non-null key."""
    keyed_nodes = nodes.filter(F.col(key).isNotNull())
    hubs = (
        keyed_nodes.groupBy(key)
        .agg(F.min("node").alias("neighbour"), F.count("*").alias("n_nodes"))
        .filter("n_nodes > 1")
    )
    edges = salted_join(keyed_nodes, materialize(hubs), [key]).filter(
        "node != neighbour"
    )
    return edges.select("node", "neighbour", weight.cast("long").alias("weight"))


def _links_to_edges(df: DataFrame, links: DataFrame) -> DataFrame:
    node_lookup = materialize(df.groupBy("doc_id").agg(F.min("node").alias("node")))
    with_src_node = salted_join(
        links.select("src_id", "dst_id"), node_lookup.toDF("src_id", "node"), ["src_id"]
    )
    edges = salted_join(
        with_src_node, node_lookup.toDF("dst_id", "neighbour"), ["dst_id"]
    ).filter("node != neighbour")
    return edges.select("node", "neighbour", F.lit(1).cast("long").alias("weight"))


def _assign_shards_and_slots(
    df: DataFrame, assigned_nodes: DataFrame, n_shards: int, filler_size: int
) -> DataFrame:
    """Distribute unassigned rows over the remaining capacity, and return the ``shard`` and ``slot`` of each ``row``."""
    portions = {shard: [(shard, 0.0)] for shard in range(n_shards)}
    portions[_UNASSIGNED] = _allocate_filler(
        compute_shard_loads(assigned_nodes, n_shards), filler_size
    )
    pooled_df = salted_join(
        df, assigned_nodes.selectExpr("node", "shard AS pool"), ["node"], "left"
    ).fillna(_UNASSIGNED, "pool")
    assignments = materialize(
        _assign_shards_by_portion(pooled_df, portions).select(
            "row", "pool", "place", "shard"
        )
    )

    # At most two rows per shard: its assigned nodes take the first slots, and its filler takes the rest.
    pool_stats = assignments.groupBy("shard", "pool").agg(
        F.max("place").alias("last"), F.count("*").alias("rows")
    )
    running_count = F.sum("rows").over(
        Window.partitionBy("shard").orderBy(F.desc("pool"))
    )
    slot_offsets = pool_stats.select(
        "shard", "pool", (running_count - F.col("last") - 1).alias("shift")
    )
    with_offsets = assignments.join(F.broadcast(slot_offsets), ["shard", "pool"])
    return with_offsets.select(
        "row", "shard", (F.col("place") + F.col("shift")).alias("slot")
    )
