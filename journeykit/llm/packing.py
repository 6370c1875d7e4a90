"""Best-two-fit bin packing of token pieces into as few fixed-length sequences as possible.

Based on Friesen and Langston (1991). A sequence is filled greedily with the longest pieces that fit.
Its shortest piece is then swapped for two unpacked pieces if that leaves less unused space.

Pieces of equal length are interchangeable, so packing runs on the corpus's length histogram, whose
size is bounded by the sequence length. Spark then ranks the pieces of each length and joins them to
the placement plan. The result matches a single global pass, regardless of corpus size.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeykit.errors import DataError
from journeykit.llm.columns import carried, int_div
from journeykit.operators.skew import block_running_totals
from journeykit.sources.scratch import materialize

_PLACEMENT_COLUMNS = (
    "lane",
    "length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack(pieces: DataFrame, capacity: int, epochs: int | None = None) -> DataFrame:
    """Assign each ``(doc_id, piece, length)`` row a zero-based ``sequence_id`` and a contiguous ``offset`` within it.

    Raises ``DataError`` if a length is null or outside 1 to ``capacity``. Pieces of equal length are placed in
    hash order of ``(doc_id, piece)``; duplicate rows and null ids each get their own slot. Empty input gives an
    empty result. All input columns are preserved, except those with the same names as the added ones.

    Set ``epochs`` if a mixture has sampled documents up to that many times. Rows with the same id and piece are then
    numbered from 0 as ``epoch``, and each epoch is packed separately, so that copies of a piece do not share a
    sequence. Any further copies are assigned to the epochs' sequences round-robin.
    """
    added_columns = ["sequence_id", "offset", *(["epoch"] if epochs else [])]
    indexed = materialize(
        pieces.select(
            carried(pieces, added_columns),
            F.monotonically_increasing_id().alias("row"),
            F.col("length").cast("long"),
            F.struct("doc_id", "piece").alias("name"),
        )
    )
    sizes = _assign_lanes(indexed.drop("carried"), epochs)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histograms = [Counter() for _ in range(epochs or 1)]
    for lane, length, n_pieces in sizes.groupBy("lane", valid_length).count().collect():
        histograms[lane][length] = n_pieces
    if n_invalid := sum(histogram[None] for histogram in histograms):
        raise DataError(f"{n_invalid} pieces do not have a length from 1 to {capacity}")

    keys = ["lane", "length"]
    plan = pieces.sparkSession.createDataFrame(_plan_placements(histograms, capacity))
    hashed = sizes.withColumn("draw", F.xxhash64("name")).drop("name")
    ranked = block_running_totals(hashed, keys, ["draw", "row"], {"rank": F.lit(1)})
    slot_index = F.col("rank") - F.col("first_rank")
    placements = (
        ranked.join(F.broadcast(plan), keys)
        .filter("rank BETWEEN first_rank AND last_rank")
        .withColumns(
            {
                "sequence_id": F.col("first_sequence")
                + int_div(slot_index, F.col("per_sequence")),
                "offset": F.col("first_offset")
                + slot_index % F.col("per_sequence") * F.col("length"),
            }
        )
    )
    return indexed.join(placements.select("row", *added_columns), "row").select(
        "carried.*", *added_columns
    )


def _assign_lanes(sizes: DataFrame, epochs: int | None) -> DataFrame:
    """Add each piece's ``lane`` (independent packing group) and, if ``epochs`` is set, its ``epoch``."""
    if not epochs:
        return sizes.withColumn("lane", F.lit(0))
    copies = block_running_totals(sizes, ["name"], ["row"], {"copy": F.lit(1)})
    return materialize(
        copies.selectExpr(
            *sizes.columns, "int(copy - 1) AS epoch", f"(copy - 1) % {epochs:d} AS lane"
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into sequences, with the ``doc_ids`` and ``lengths`` of their parts."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern, as piece counts by length, with the number of consecutive sequences that use it.

    Every iteration nearly exhausts some length, so the iteration count depends on ``capacity``, not on piece counts.
    """
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(histogram)] = list(histogram.values())
    lengths = np.flatnonzero(unpacked).tolist()
    while lengths:
        greedy = Counter()
        gap = capacity
        end = len(lengths)
        while end := bisect_right(lengths, gap, hi=end):
            end -= 1
            length = lengths[end]
            greedy[length] = min(int(unpacked[length]), gap // length)
            gap -= greedy[length] * length
        pattern = (
            _refine_greedy_fit(greedy, gap, unpacked)
            if gap and greedy.total() > 1
            else greedy
        )
        required = greedy | pattern
        repeats = (
            min(
                (int(unpacked[length]) - required[length]) // count
                for length, count in pattern.items()
            )
            + 1
        )
        for length, count in pattern.items():
            unpacked[length] -= repeats * count
            if not unpacked[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, repeats


def _refine_greedy_fit(greedy: Counter, gap: int, unpacked: np.ndarray) -> Counter:
    """Swap the shortest piece for the best-fitting pair. Ties go to the most balanced pair, to save small pieces."""
    shortest = min(greedy)
    free_space = gap + shortest
    retained = greedy - Counter([shortest])
    available = unpacked.copy()
    available[list(retained)] -= list(retained.values())
    lengths = np.flatnonzero(available[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    pair_lengths = np.where(
        (longer > shorter) | (available[shorter] > 1), shorter + longer, 0
    )
    if pair_lengths.max(initial=0) <= shortest:
        return greedy
    best = np.flatnonzero(pair_lengths == pair_lengths.max())[-1]
    return retained + Counter([int(shorter[best]), int(longer[best])])


def _plan_placements(
    histograms: Sequence[Mapping[int, int]], capacity: int
) -> pa.Table:
    """Map the rank ranges of each lane and length to runs of identically packed sequences and offsets within them."""
    rows, seq_id = [], 0
    for lane, histogram in enumerate(histograms):
        placed = Counter()
        for pattern, repeats in best_two_fit(histogram, capacity):
            offset = 0
            for length, count in sorted(pattern.items(), reverse=True):
                rows.append(
                    (
                        lane,
                        length,
                        placed[length] + 1,
                        placed[length] + count * repeats,
                        count,
                        seq_id,
                        offset,
                    )
                )
                placed[length] += count * repeats
                offset += count * length
            seq_id += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return pa.table(dict(zip(_PLACEMENT_COLUMNS, columns)))
