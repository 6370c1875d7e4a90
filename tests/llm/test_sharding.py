"""Tests that shards are balanced, contain every row exactly once, and co-locate linked documents."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from journeykit.llm.label_propagation import (
    ShardLoadTracker,
    ShardQuota,
    propagate_labels,
)
from journeykit.llm.queries import shard_manifest
from journeykit.llm.sharding import (
    _allocate_filler,
    _assign_heavy_texts,
    shard_documents,
    write_shards,
)
from journeykit.operators.shapes import create_literal_df
from tests.llm.corpus import CONFLICTING_COLUMNS, make_df, read_rows


def assert_balanced_and_contiguous(rows, n_shards, slack=0.01):
    slots, loads = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        loads[row.shard] += row.size
    assert set(slots) <= set(range(n_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    max_doc_size = max((row.size for row in rows), default=0)
    mean_load = loads.total() / n_shards
    assert all(
        abs(loads[shard] - mean_load) <= mean_load * slack + max_doc_size
        for shard in range(n_shards)
    )


def test_manifest_assigns_all_rows_to_balanced_shards(spark, any_corpus, plain_corpus):
    docs = read_rows(any_corpus, "documents")
    manifest = shard_manifest(spark, any_corpus)
    assert manifest.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int>"
    )
    scratch_schemas = [
        str(pq.read_schema(file.removeprefix("file://")))
        for file in manifest.inputFiles()
    ]
    assert not any("text: string" in schema for schema in scratch_schemas)
    rows = manifest.collect()
    contents = [(doc["doc_id"], (doc["text"] or "").encode()) for doc in docs]
    assert Counter(row[:3] for row in rows) == Counter(
        (id_, len(text) + 8, zlib.crc32(text)) for id_, text in contents
    )
    assert_balanced_and_contiguous(rows, 24)
    if any_corpus == plain_corpus:
        assert (
            len({(row.text_crc32, row.shard) for row in rows})
            == len({row.text_crc32 for row in rows})
            < len(rows)
        )


def test_oversized_duplicate_group_fills_one_shard_and_overflows(spark):
    docs = make_df(
        spark,
        "documents",
        [(n, "copy." if n % 3 == 0 else f"{n:05}") for n in range(600)],
    )
    rows = shard_documents(docs, 6).collect()
    assert_balanced_and_contiguous(rows, 6)
    assert max(Counter(row.shard for row in rows if row.text == "copy.").values()) >= 70
    assert sorted(shard_documents(docs.repartition(5), 6).collect()) == sorted(rows)


def test_label_propagation_finds_communities_with_all_shards_at_capacity(spark):
    rng = random.Random(3)
    edges = [
        (n, n // 20 * 20 + rng.randrange(20)) for n in range(400) for _ in range(5)
    ]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(40)]
    invalid_edges = [(None, 1), (1, 9999)]
    links = spark.createDataFrame(
        pa.table(list(zip(*edges, *invalid_edges)), names=["src_id", "dst_id"])
    )
    docs = make_df(spark, "documents", [(n, f"{n:05}") for n in range(400)])
    rows = shard_documents(docs, 4, links, slack=0.05).collect()
    assert_balanced_and_contiguous(rows, 4, slack=0.05)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    # Random shard assignment would cut 75% of the edges.
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.2 * len(edges)


def test_full_shards_accept_cyclic_moves_and_reject_lowest_gain_move():
    move_row = Row("shard", "target", "lot", "size")
    cycle = [move_row(0, 1, 9, 5), move_row(1, 2, 8, 5), move_row(2, 0, 7, 5)]
    assert (
        ShardLoadTracker([10, 10, 10], ShardQuota(3, 10, 10)).trade(
            [*cycle, move_row(2, 1, 1, 5)]
        )
        == cycle
    )


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(1, 3), st.integers(1, 9))),
    st.integers(0, 30),
)
@settings(deadline=None)
def test_accepted_moves_respect_min_and_max_quotas(requests, filler):
    move_row = Row("shard", "target", "lot", "size")
    moves = [
        move_row(shard, (shard + offset) % 4, -n, size)
        for n, (shard, offset, size) in enumerate(requests)
    ]
    for select_moves in (ShardLoadTracker.trade, ShardLoadTracker.one_way):
        loads = [100] * 4
        for move in select_moves(
            ShardLoadTracker(loads, ShardQuota(4, 95, 105, filler)), moves
        ):
            loads[move.shard] -= move.size
            loads[move.target] += move.size
        assert max(loads) <= 105 and sum(max(95 - load, 0) for load in loads) <= filler


@pytest.mark.parametrize(
    "n_texts, n_copies, most_split", [(240, 100, 0), (250, 100, 10), (1003, 24, 23)]
)
def test_duplicate_only_corpus_is_balanced_with_few_split_groups(
    spark, n_texts, n_copies, most_split
):
    docs = spark.range(n_texts * n_copies).selectExpr(
        "id AS doc_id", f"format_string('%06d', id % {n_texts}) AS text"
    )
    rows = shard_documents(docs, 24).collect()
    assert_balanced_and_contiguous(rows, 24)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert sum(n_shards > 1 for n_shards in shards_per_text.values()) <= most_split


@given(
    st.lists(st.tuples(st.integers(8, 60), st.integers(1, 300)), min_size=1),
    st.integers(0, 3000),
)
@settings(deadline=None, max_examples=300)
def test_heavy_text_assignment_keeps_shards_balanced(groups, filler):
    texts = sorted(
        (Row(size=size * copies, copies=copies) for size, copies in groups),
        reverse=True,
    )
    total_size = filler + sum(text.size for text in texts)
    mean_load = total_size / 24
    max_doc_size = max(size for size, _ in groups)
    _, loads = _assign_heavy_texts(
        texts, ShardQuota(24, 0.99 * mean_load, 1.01 * mean_load), total_size
    )
    assert all(
        abs(loads[shard] + added - mean_load) <= 0.01 * mean_load + max_doc_size
        for shard, added in _allocate_filler(loads, filler)
    )


def run_label_propagation(spark, nodes, edges, quota):
    nodes = create_literal_df(spark, "node BIGINT, size BIGINT, shard INT", nodes)
    edges = create_literal_df(
        spark, "node BIGINT, neighbour BIGINT, weight BIGINT", edges
    )
    return {
        row.node: row.shard for row in propagate_labels(nodes, edges, quota).collect()
    }


def test_label_propagation_converges_to_locally_minimal_cut(spark):
    rng = random.Random(5)
    edges = [
        (rng.randrange(60), rng.randrange(60), rng.randint(1, 4)) for _ in range(120)
    ]
    assignment = run_label_propagation(
        spark,
        [(node, 1, node % 5) for node in range(60)],
        edges,
        ShardQuota(5, 0, 60, filler=1000),
    )

    def cut_weight(shards):
        return sum(weight for src, dst, weight in edges if shards[src] != shards[dst])

    assert cut_weight(assignment) == min(
        cut_weight({**assignment, node: shard})
        for node, shard in product(range(60), range(5))
    )


def test_node_falls_back_to_second_best_shard_when_best_is_full(spark):
    nodes = [(1, 10, 0), (2, 9, 1), (3, 1, 2), (4, 9, 2)]
    edges = [(3, 1, 5), (3, 2, 1)]
    assert run_label_propagation(spark, nodes, edges, ShardQuota(3, 9, 10)) == {
        1: 0,
        2: 1,
        3: 1,
        4: 2,
    }


def test_write_shards_preserves_columns_and_sorts_rows_by_slot(
    spark, odd_corpus, tmp_path, tiny_tasks
):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    write_shards(shard_documents(docs, 3), str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert set(stored.columns) == {
        "doc_id",
        "text",
        "lang",
        "source",
        "shard",
        "slot",
        *CONFLICTING_COLUMNS,
    } - {"Shard"}
    assert Counter(stored.select("doc_id", "text", "row").collect()) == Counter(
        docs["doc_id", "text", "row"].collect()
    )
    assert_balanced_and_contiguous(stored.collect(), 3)
    for file in (tmp_path / "shards").glob("*/*.parquet"):
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))


@pytest.mark.parametrize("n_shards", [0, 257])
def test_out_of_range_shard_count_raises(spark, n_shards):
    with pytest.raises(ValueError, match="n_shards"):
        shard_documents(make_df(spark, "documents", []), n_shards)
