"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Shingle the texts and deduplicate identical sets, so exact duplicates add no further work.
2. Build an inverted index on each set's prefix in hash order. Most sets are pruned because they have
   too many unique shingles. Among the rest, candidate pairs share a posting list, and posting lists
   with the same minimum set id form a neighbourhood.
3. Split neighbourhoods into ``tiles`` of bounded size and join each with ``set_skipping``. A tile
   returns link counts and a spanning forest rather than the matching pairs.
4. Merge the forests into connected components.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes; nothing else is approximate.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from journeykit.llm.batches import (
    Batches,
    split_by_text_size,
    map_batches,
    lengths_to_offsets,
)
from journeykit.llm.columns import carried, text_or_empty
from journeykit.llm.components import connected_components
from journeykit.llm.set_skipping import ceil_fraction
from journeykit.llm.shingles import SimilarityConfig, compute_shingle_sets
from journeykit.llm.sieve import BloomFilter, filter_and_deduplicate
from journeykit.llm.tiles import find_links, load
from journeykit.operators.skew import salted_join
from journeykit.sources.scratch import materialize, materialize_and_clean_up

# Sample fraction and minimum hit count for detecting long posting lists, which are spread across tasks to avoid skew.
_PROBE_SHARE, _PROBE_HITS = 0.01, 5

# Row limit for the broadcast table of long posting lists. Any other list has under 1/100,000 of the postings.
_MAX_LONG_POSTING_LISTS = 100_000


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every input row.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` counts the
    other rows directly linked to it. A text shorter than the shingle width yields one shingle. Null
    texts and texts without words have no shingles or links. Repeated rows count as duplicates of each
    other. ``component_id`` is null only if every id in the component is null. Long texts are not
    truncated. Empty input gives empty output, and other columns are ignored.
    """
    return _assign_duplicate_groups(docs, similarity).select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` component, with all its columns.

    Ties on id are broken by text hash. Null texts and texts without words match nothing and are kept,
    but rows with the same id and text are still deduplicated. Other columns may have any name.
    Texts are shuffled only for repeated rows and the few that a ``BloomFilter`` cannot resolve.
    """
    keep_flags = (
        _assign_duplicate_groups(docs, similarity)
        .groupBy("key")
        .agg(
            F.bool_or(F.col("key") == F.col("first")).alias("stays"),
            F.count("*").alias("n_rows"),
        )
    )
    return filter_and_deduplicate(
        docs.select(carried(docs), _row_key()), keep_flags
    ).select("carried.*")


def _row_key() -> Column:
    """Build a composite key that sorts by id, nulls last, and distinguishes rows sharing an id by text hash."""
    doc_id = F.col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    return F.struct(*fields).alias("key")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``n_links``, with its component's smallest key as ``first``."""
    return materialize_and_clean_up(
        docs.sparkSession, partial(_join_and_group, docs, similarity)
    )


def _join_and_group(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(_row_key(), text_or_empty().alias("text"))
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, digest BINARY, size BIGINT, spare INT, spare_in_zone INT, head ARRAY<BIGINT>"
    profiles = map_batches(
        texts, partial(_compute_set_profiles, similarity=similarity), schema
    )
    rows = materialize(profiles.withColumn("set_id", F.monotonically_increasing_id()))
    sets = materialize(
        rows.filter("size > 0")
        .groupBy("digest", "size", "spare", "spare_in_zone")
        .agg(
            F.min("set_id").alias("set_id"),
            F.min("key").alias("first"),
            F.count("*").alias("copies"),
        )
    )

    memberships = materialize(
        _assign_neighbourhoods(_find_shared_postings(rows, sets), similarity)
    )
    candidates = materialize(_prune_memberships(memberships, similarity))
    candidate_sets = materialize(
        _load_shingle_sets(
            texts,
            sets.join(candidates, "set_id", "left_semi"),
            similarity.shingle_words,
        )
    )
    links = materialize(find_links(candidate_sets, candidates, similarity))

    roots = connected_components(
        links.select(F.col("set_id").alias("a"), F.col("reaches").alias("b"))
    )
    linked_sets = materialize(
        links.groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots.toDF("set_id", "root"), "set_id")
        .join(candidate_sets.select("set_id", "first"), "set_id")
    )
    min_keys = materialize(
        linked_sets.groupBy("root").agg(F.min("first").alias("linked_first"))
    )
    groups = sets.join(
        salted_join(linked_sets.drop("first"), min_keys, ["root"]), "set_id", "left"
    ).select(
        "digest",
        F.coalesce("linked_first", "first").alias("first"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return salted_join(
        rows.select("key", "digest", "size"),
        groups.filter("n_links > 0"),
        ["digest"],
        "left",
    ).select(
        "key",
        F.col("size").alias("n_shingles"),
        F.coalesce("first", "key").alias("first"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _compute_set_profiles(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Compute the digest, size and prefix (``head``) of each text's shingle set.

    The threshold bounds how many of a set's shingles a similar set can lack. The prefix holds one more
    than that, plus ``spare`` extra shingles: enough to cover the hash zone, and at least a small margin.
    """
    zone_end = similarity.zone_end
    for batch in split_by_text_size(batches):
        sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        min_lengths = sizes - ceil_fraction(sizes, similarity.exact_threshold) + 1
        zone_counts = np.array(
            [shingles.searchsorted(zone_end, "right") for shingles in sets]
        )
        prefix_lengths = np.maximum(
            zone_counts, np.minimum(sizes, min_lengths + min_lengths // 4 + 4)
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                "size": sizes,
                "spare": (prefix_lengths - min_lengths).astype(np.int32),
                "spare_in_zone": (zone_counts - min_lengths).astype(np.int32),
                "head": _to_list_array(
                    [
                        shingles[:length]
                        for shingles, length in zip(sets, prefix_lengths)
                    ]
                ),
            }
        )


def _find_shared_postings(profiles: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the postings that each distinct set shares with other sets, counted in ``others``.

    The count only guides the choice of posting lists, so an estimate is enough for long lists. Exact
    duplicates are removed after counting, when few postings are left to join.
    """
    sample_counts = (
        profiles.sample(_PROBE_SHARE, seed=0)
        .select(F.explode("head").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    longest = (
        sample_counts.filter(F.col("count") >= _PROBE_HITS)
        .orderBy(F.desc("count"), "shingle")
        .limit(_MAX_LONG_POSTING_LISTS)
    )
    long_lists = longest.select(
        "shingle", F.ceil(F.col("count") / _PROBE_SHARE).alias("estimate")
    )

    postings = profiles.select("set_id", F.explode("head").alias("shingle"))
    window = Window.partitionBy(
        "shingle", F.when(F.col("estimate").isNotNull(), F.col("set_id"))
    )
    counted = postings.join(F.broadcast(long_lists), "shingle", "left").withColumn(
        "length", F.count("*").over(window)
    )
    shared = counted.filter("coalesce(estimate, length) > 1").join(sets, "set_id")
    return shared.withColumn(
        "others", F.expr("coalesce(estimate, length - copies)")
    ).filter("others > 0")


def _assign_neighbourhoods(
    shared: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per set and ``neighbourhood``, with the lowest as ``home``. Similar sets share a neighbourhood.

    A shingle in the hash zone with no other postings is unique to its set. A set with more unique
    shingles than the threshold allows cannot match any other and is pruned.

    Given two similar sets, take the one whose prefix ends first in hash order. After skipping any ``spare``
    shingles of that prefix, at least one of the rest is in the other prefix. Each set therefore skips its
    longest posting lists, which come from boilerplate, and probes the rest for sets of a compatible size.
    """
    threshold = similarity.exact_threshold
    rank_window = Window.partitionBy("set_id").orderBy(F.desc("others"), "shingle")
    set_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    probe_size = F.when(
        F.row_number().over(rank_window) > F.col("spare"), F.col("size")
    )
    is_candidate = F.count_if(F.col("shingle") <= similarity.zone_end).over(
        set_window
    ) > F.col("spare_in_zone")
    flagged = shared.select(
        "set_id",
        "size",
        "shingle",
        probe_size.alias("asker"),
        is_candidate.alias("may_link"),
    )
    candidates = materialize(flagged.filter("may_link").drop("may_link"))
    posting_lists = candidates.groupBy("shingle").agg(
        F.min("set_id").alias("neighbourhood"),
        F.min("asker").alias("smallest"),
        F.max("asker").alias("largest"),
    )
    probed_lists = materialize(posting_lists.filter(F.col("smallest").isNotNull()))
    size_filter = (
        F.col("size") * threshold.denominator >= F.col("smallest") * threshold.numerator
    ) & (
        F.col("size") * threshold.numerator <= F.col("largest") * threshold.denominator
    )
    members = salted_join(candidates.drop("asker"), probed_lists, ["shingle"]).filter(
        size_filter
    )
    by_set = members.groupBy("set_id", "size").agg(
        F.collect_set("neighbourhood").alias("all")
    )
    return by_set.select(
        "set_id",
        "size",
        F.array_min("all").alias("home"),
        F.explode("all").alias("neighbourhood"),
    )


def _prune_memberships(
    memberships: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep memberships of neighbourhoods with new candidate pairs, and add each neighbourhood's ``load``.

    A neighbourhood is redundant if all its sets have the same other neighbourhood as their ``home``.
    """
    has_new_pairs = F.expr(
        "count(*) > 1 AND (min(home) < max(home) OR min(home) = neighbourhood)"
    )
    loads = memberships.groupBy("neighbourhood").agg(
        has_new_pairs.alias("needed"), load(similarity).alias("load")
    )
    return salted_join(
        memberships, materialize(loads.filter("needed")), ["neighbourhood"]
    ).drop("needed")


def _load_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Add the full ``shingles`` to each candidate set. Recomputing these few is cheaper than storing every set."""
    candidates = materialize(candidates.select("digest", "set_id", "first", "copies"))
    candidate_texts = (
        BloomFilter(candidates.select(F.col("first").alias("key")))
        .hits(texts)
        .select("text")
    )
    shingled = map_batches(
        candidate_texts,
        partial(_shingle_batches, width=width),
        "digest BINARY, shingles ARRAY<BIGINT>",
    )
    return shingled.dropDuplicates(["digest"]).join(candidates, "digest").drop("digest")


def _shingle_batches(batches: Batches, width: int) -> Batches:
    for batch in split_by_text_size(batches):
        sets = compute_shingle_sets(batch["text"].unique(), width)
        yield pa.record_batch(
            {
                "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                "shingles": _to_list_array(sets),
            }
        )


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, sets))).astype(np.int32), np.concatenate(sets)
    )
