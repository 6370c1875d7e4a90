"""Balanced label propagation on a weighted graph, based on Ugander and Backstrom (2013).

Each iteration joins the edges to the current shard assignments, and every node requests the shard that
minimises its edge cut. Requests are aggregated into a bounded number of move groups, which are accepted
as far as shard quotas allow. If none is accepted, nodes fall back to their second choice, and so on.

Only built-in Spark functions run on the executors.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from journeykit.functions.columns import total
from journeykit.operators.shapes import create_literal_df
from journeykit.operators.skew import salted_join
from journeykit.sources.scratch import materialize

# Move requests are classified by gain (reduction in cut weight): 1, 2 to 3, 4 to 7, or more.
_GAIN_CLASSES = 4

# Gain classes are hash-bucketed into about this many move groups in total, so quotas can be filled closely.
_TARGET_MOVE_GROUPS = 50_000


@dataclass(frozen=True)
class ShardQuota:
    """Lower and upper load bounds per shard. ``filler`` is unassigned load that can later top up underfull shards."""

    n_shards: int
    lower: float
    upper: float
    filler: int = 0


def propagate_labels(
    nodes: DataFrame, edges: DataFrame, quota: ShardQuota, max_iter: int | None = None
) -> DataFrame:
    """Return all ``(node, size, shard)`` rows, reassigned along undirected ``(node, neighbour, weight)`` edges.

    No move takes a shard above its upper bound, or further below its lower bound than the filler can
    cover. An iteration is accepted only if it reduces the cut weight, so the algorithm always terminates,
    once no request of any rank can be accepted. ``max_iter`` can stop it earlier.
    """
    reversed_edges = edges.selectExpr(
        "neighbour AS node", "node AS neighbour", "weight"
    )
    directed_edges = materialize(
        edges.select(reversed_edges.columns)
        .union(reversed_edges)
        .filter("node != neighbour")
    )
    endpoints = directed_edges.select("node").distinct()
    isolated_nodes = materialize(nodes.join(endpoints, "node", "left_anti"))
    fixed_loads = compute_shard_loads(isolated_nodes, quota.n_shards)

    state = _Standing.of(nodes, directed_edges, fixed_loads)
    for iteration in islice(count(), max_iter):
        candidates = (
            _Standing.of(labels, directed_edges, fixed_loads)
            for labels in _propose_moves(state, quota, iteration)
        )
        if (
            next_state := next(
                (candidate for candidate in candidates if candidate.cut < state.cut),
                None,
            )
        ) is None:
            break
        state = next_state
    return isolated_nodes.unionByName(state.nodes.select(isolated_nodes.columns))


def compute_shard_loads(nodes: DataFrame, n_shards: int) -> list[int]:
    """Return the total ``size`` of each ``shard``."""
    sizes = dict(nodes.groupBy("shard").agg(F.sum("size")).collect())
    return [sizes.get(shard, 0) for shard in range(n_shards)]


@dataclass(frozen=True)
class _Standing:
    """Partitioning state: non-isolated nodes with their positive-gain ``choices``, best first, and summary metrics."""

    nodes: DataFrame
    loads: list[int]
    cut: int
    n_choices: int

    @classmethod
    def of(
        cls, labels: DataFrame, directed_edges: DataFrame, fixed_loads: Sequence[int]
    ) -> "_Standing":
        votes = (
            salted_join(
                directed_edges,
                labels.selectExpr("node AS neighbour", "shard AS target"),
                ["neighbour"],
            )
            .groupBy("node", "target")
            .agg(F.sum("weight").alias("votes"), F.min("neighbour").alias("leader"))
        )
        is_current_shard = F.col("target") == F.col("shard")
        node_votes = (
            labels.join(votes, "node")
            .groupBy("node", "size", "shard")
            .agg(
                F.sort_array(
                    F.collect_list(
                        F.struct((-F.col("votes")).alias("against"), "leader", "target")
                    )
                ).alias("all"),
                total(F.when(is_current_shard, F.col("votes"))).alias("at_home"),
                total(F.when(~is_current_shard, F.col("votes"))).alias("cut"),
            )
        )
        choices = F.filter("all", lambda choice: -choice.against > F.col("at_home"))
        nodes = materialize(node_votes.withColumn("choices", choices).drop("all"))
        shard_stats = (
            nodes.groupBy("shard")
            .agg(F.sum("size"), F.sum("cut"), F.max(F.size("choices")))
            .collect()
        )
        loads = list(fixed_loads)
        for shard, size, _, _ in shard_stats:
            loads[shard] += size
        return cls(
            nodes,
            loads,
            sum(row[2] for row in shard_stats),
            max((row[3] for row in shard_stats), default=0),
        )


def _propose_moves(
    state: _Standing, quota: ShardQuota, iteration: int
) -> Iterator[DataFrame]:
    """Yield candidate shard assignments, most promising first.

    Two neighbours would swap shards if both moved at once, so an exchange moves either the nodes following a
    smaller node id or the rest. This nearly always reduces the cut. The one-way fallback always does.
    """
    for rank in range(state.n_choices):
        requests = _build_move_requests(state.nodes, rank, quota.n_shards, iteration)
        by_group = requests.filter("lot IS NOT NULL").groupBy(
            "lot", "shard", "target", "follows_smaller"
        )
        groups = sorted(
            by_group.agg(
                F.sum("size").alias("size"), F.sum("gain").alias("gain")
            ).collect(),
            reverse=True,
        )
        by_direction = (
            [group for group in groups if group.follows_smaller is flag]
            for flag in (True, False)
        )
        exchanges = (
            ShardLoadTracker(state.loads, quota).trade(subset)
            for subset in by_direction
        )
        best_exchange = max(
            exchanges, key=lambda exchange: sum(group.gain for group in exchange)
        )
        for accepted in filter(
            None, (best_exchange, ShardLoadTracker(state.loads, quota).one_way(groups))
        ):
            accepted_ids = create_literal_df(
                requests.sparkSession,
                "lot BIGINT, goes BOOLEAN",
                [(g.lot, True) for g in accepted],
            )
            decisions = requests.join(F.broadcast(accepted_ids), "lot", "left")
            yield decisions.selectExpr(
                "node", "size", "if(goes, target, shard) AS shard"
            )


def _build_move_requests(
    nodes: DataFrame, rank: int, n_shards: int, iteration: int
) -> DataFrame:
    """Add the ``target`` shard and move group id (``lot``) for each node's choice at ``rank``, if it has one.

    Higher gain classes get higher group ids. Nodes with the same ``leader`` hash to the same bucket, so a
    full shard rejects whole clusters rather than part of each.
    """
    choice = F.get("choices", rank)
    gain = -choice.against - F.col("at_home")
    follows_smaller = choice.leader < F.col("node")
    n_buckets = max(1, _TARGET_MOVE_GROUPS // (n_shards**2 * _GAIN_CLASSES))
    gain_class = F.least(F.floor(F.log2(gain)), F.lit(_GAIN_CLASSES - 1))
    bucket = gain_class * n_buckets + F.pmod(
        F.xxhash64(F.lit(iteration), choice.leader), F.lit(n_buckets)
    )
    group_id = (
        (bucket * n_shards + F.col("shard")) * n_shards + choice.target
    ) * 2 + follows_smaller.cast("int")
    return nodes.withColumns(
        {
            "target": choice.target,
            "gain": gain,
            "follows_smaller": follows_smaller,
            "lot": group_id,
        }
    )


class ShardLoadTracker:
    """Tracks shard loads as move groups are accepted. Groups must be passed in descending order of priority."""

    def __init__(self, loads: Sequence[int], quota: ShardQuota):
        spare_filler = max(
            0.0, quota.filler - sum(max(0.0, quota.lower - load) for load in loads)
        )
        self._loads = list(loads)
        self._floors = [
            min(load, quota.lower) - spare_filler / len(loads) for load in loads
        ]
        self._limits = [max(load, quota.upper) for load in loads]

    def trade(self, groups: Sequence[Row]) -> list[Row]:
        """Return the move groups that can be applied together within the load bounds.

        Apply all groups first, so even full shards can exchange nodes. Then roll back the lowest-priority incoming
        groups of overfull shards and outgoing groups of underfull shards. Finally, accept rejected groups that now fit.
        """
        incoming = defaultdict(list)
        outgoing = defaultdict(list)
        for group in groups:
            incoming[group.target].append(group)
            outgoing[group.shard].append(group)
            self._move(group, 1)
        rejected = set()
        pending_shards = {*incoming, *outgoing}
        while pending_shards:
            shard = pending_shards.pop()
            while not self._floors[shard] <= self._loads[shard] <= self._limits[shard]:
                group = (
                    incoming if self._loads[shard] > self._limits[shard] else outgoing
                )[shard].pop()
                if group not in rejected:
                    rejected.add(group)
                    self._move(group, -1)
                    pending_shards.update((group.shard, group.target))
        return [
            group
            for group in groups
            if group not in rejected or self._moves_if_it_fits(group)
        ]

    def one_way(self, groups: Iterable[Row]) -> list[Row]:
        """Accept groups that fit, with no shard as both source and target, so neighbours in a target stay there."""
        accepted, sources, targets = [], set(), set()
        for group in groups:
            if (
                group.shard not in targets
                and group.target not in sources
                and self._moves_if_it_fits(group)
            ):
                accepted.append(group)
                sources.add(group.shard)
                targets.add(group.target)
        return accepted

    def _moves_if_it_fits(self, group: Row) -> bool:
        free_capacity = self._limits[group.target] - self._loads[group.target]
        fits = group.size <= min(
            free_capacity, self._loads[group.shard] - self._floors[group.shard]
        )
        if fits:
            self._move(group, 1)
        return fits

    def _move(self, group: Row, direction: int) -> None:
        self._loads[group.shard] -= direction * group.size
        self._loads[group.target] += direction * group.size
