"""Audit what each filter of a pipeline removes under every ordering, using one table of failing ids per filter.

The text is scanned once, and only ids are shuffled afterwards. Left-anti joins with the failing ids give the
rows that pass a prefix of filters and those that the next filter removes. Left-semi joins give the rows that
filter would have removed had it run earlier, and the removed documents that are labelled.

The rows that pass a prefix do not depend on its order, so the joins run on subsets of filters: 32 subsets for
the 120 orders of five filters. All subsets share one shuffle of the ids.
"""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from journeykit.errors import MissingInputError
from journeykit.functions.columns import ColumnOrName, as_column
from journeykit.operators.shapes import union_by_name
from journeykit.sizing import rows_per_task
from journeykit.sources.files import read_metadata, write_metadata
from journeykit.sources.scratch import materialize

# Limit the fan-out: each id is checked against every filter subset, and each part gets a row per step of every order.
MAX_FILTERS, MAX_ORDERS = 10, 5040

_STEPS_SCHEMA = "ARRAY<STRUCT<filter_order: STRING, step: INT, filter: STRING, prefix: INT, bit: INT>>"

# Metadata file listing the filters of the saved id tables. It is written last, so it also marks completion.
_FILTER_NAMES_FILE = "_filters.json"


@dataclass(frozen=True)
class DuplicateFilter:
    """A filter that fails a row if one with a smaller ``doc_id`` has the same ``value``, even if that one is filtered out."""

    value: Column


@dataclass(frozen=True)
class FailingIds:
    """Materialized ``(row, doc_id, part)`` tables: all rows, and the failing rows keyed by filter name."""

    rows: DataFrame
    failing: Mapping[str, DataFrame]

    def survivors(self, prefix: Iterable[str]) -> DataFrame:
        """Return the rows that pass every filter in ``prefix``."""
        passing_rows = self.rows
        for filter_name in prefix:
            passing_rows = passing_rows.join(
                self.failing[filter_name], "row", "left_anti"
            )
        return passing_rows

    def removals(self, prefix: Iterable[str], filter_name: str) -> DataFrame:
        """Return the rows that a filter removes when it runs after the filters in ``prefix``."""
        return self.survivors(prefix).join(
            self.failing[filter_name], "row", "left_semi"
        )


def materialize_failing_ids(
    docs: DataFrame,
    filters: Mapping[str, Column | DuplicateFilter],
    part: ColumnOrName = "source",
) -> FailingIds:
    """Evaluate all filters on all rows in one scan. A filter is a failure condition or a ``DuplicateFilter``.

    A row passes if the condition is null. A null part becomes the empty string. Identical rows are counted
    separately, each with its own ``row`` number; they share an id, so neither is flagged as a duplicate of the
    other. Rows with a null id or value are excluded from duplicate detection. Values are compared by SHA-256, so
    comparison cost does not depend on text length. Other columns are ignored, and empty input gives empty tables.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    filter_exprs = [
        (
            F.unhex(F.sha2(rule.value.cast("string"), 256))
            if isinstance(rule, DuplicateFilter)
            else rule
        )
        for rule in filters.values()
    ]
    evaluated = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.coalesce(as_column(part).cast("string"), F.lit("")).alias("part"),
            *(
                expr.alias(f"finding_{index}")
                for index, expr in enumerate(filter_exprs)
            ),
        )
    )
    failing = {}
    for index, (name, rule) in enumerate(filters.items()):
        results = evaluated.select(
            "row", "doc_id", "part", F.col(f"finding_{index}").alias("finding")
        )
        failed_rows = (
            _find_duplicates(results)
            if isinstance(rule, DuplicateFilter)
            else results.filter("finding")
        )
        failing[name] = materialize(failed_rows.select("row", "doc_id", "part"))
    return FailingIds(evaluated.select("row", "doc_id", "part"), failing)


def write_failing_ids(ids: FailingIds, folder: str) -> None:
    """Write the id tables to a new folder, so that later audits (e.g. with new labels) need not rescan the text.

    Row numbers are only valid within one scan, so existing tables raise an error and are never overwritten.
    """
    ids.rows.write.parquet(f"{folder}/rows")
    for index, table in enumerate(ids.failing.values()):
        table.write.parquet(f"{folder}/failing_{index}")
    write_metadata(
        ids.rows.sparkSession,
        f"{folder}/{_FILTER_NAMES_FILE}",
        {"filters": list(ids.failing)},
    )


def read_failing_ids(
    spark: SparkSession, folder: str, filters: Sequence[str] | None = None
) -> FailingIds:
    """Read the tables written by ``write_failing_ids``. Pass ``filters`` to audit a pipeline with only those filters."""
    saved_names = read_metadata(spark, f"{folder}/{_FILTER_NAMES_FILE}").get("filters")
    if not saved_names:
        raise MissingInputError(f"there are no finished id tables at {folder}")
    selected_names = saved_names if filters is None else filters
    if not selected_names or not set(selected_names) <= set(saved_names):
        raise ValueError(f"choose one or more of the filters {saved_names}")
    rows = spark.read.parquet(f"{folder}/rows")
    reader = spark.read.schema(rows.schema)
    return FailingIds(
        rows,
        {
            name: reader.parquet(f"{folder}/failing_{saved_names.index(name)}")
            for name in selected_names
        },
    )


def _find_duplicates(hashed_rows: DataFrame) -> DataFrame:
    """Return the rows whose hash also occurs with a smaller ``doc_id``.

    Including the id in the join key avoids skew by spreading large duplicate groups across all tasks.
    """
    non_null_rows = hashed_rows.dropna(subset=["doc_id", "finding"])
    originals = non_null_rows.groupBy("finding").agg(F.min("doc_id").alias("doc_id"))
    return non_null_rows.join(
        originals.hint("merge"), ["finding", "doc_id"], "left_anti"
    )


def audit_filter_orders(
    ids: FailingIds,
    labelled: Mapping[str, DataFrame] | None = None,
    orders: Iterable[Sequence[str]] | None = None,
    separator: str = ">",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, with the step's ``filter`` and these row counts.

    - ``kept``: rows remaining after the step, and ``removed``: rows that the step removes.
    - ``redundant``: rows that fail this filter but were removed earlier.
    - ``unique_fails``: rows that fail only this filter.
    - One column per table of ``doc_id`` values in ``labelled``, named by its key: removed rows with a matching id.
    - ``shapley``: rows that this filter removes, summed over all permutations of all filters. Dividing by the
      number of permutations gives the filter's Shapley value.

    By default all orders are reported. Zero counts are included, and empty input gives an empty result.
    Null and duplicate ids in ``labelled`` do not affect the counts.
    """
    labelled = labelled or {}
    filter_names = list(ids.failing)
    steps = _steps(
        filter_names,
        permutations(filter_names) if orders is None else orders,
        separator,
    )
    counts = materialize(_count_by_prefix(ids, labelled))

    prefix_size = F.bit_count("prefix")
    n_orders = F.factorial(prefix_size) * F.factorial(
        len(filter_names) - 1 - prefix_size
    )
    filter_window = Window.partitionBy("part", "bit")
    filter_stats = (
        counts.filter("bit > 0")
        .drop("kept")
        .withColumns(
            {
                "unique_fails": F.sum(
                    F.when(prefix_size == len(filter_names) - 1, F.col("removed"))
                ).over(filter_window),
                "shapley": F.sum(F.col("removed") * n_orders).over(filter_window),
            }
        )
    )
    kept_counts = counts.filter("bit = 0").select(
        "part", F.col("prefix").alias("applied"), "kept"
    )
    step_rows = (
        kept_counts.filter("applied = 0")
        .select("part", F.inline(steps))
        .withColumn("applied", F.expr("prefix | bit"))
    )
    metric_columns = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *_loss_columns(labelled),
        "shapley",
    ]
    aliases = dict(zip(_loss_columns(labelled), labelled))
    return (
        step_rows.join(filter_stats, ["part", "prefix", "bit"], "left")
        .join(kept_counts, ["part", "applied"], "left")
        .select(
            "part",
            "filter_order",
            "step",
            *(
                F.coalesce(name, F.lit(0)).alias(aliases.get(name, name))
                for name in metric_columns
            ),
            "filter",
        )
    )


def _loss_columns(labelled: Mapping[str, DataFrame]) -> list[str]:
    return [f"loss_{index}" for index in range(len(labelled))]


def _steps(
    filter_names: list[str], orders: Iterable[Sequence[str]], separator: str
) -> Column:
    """Build a literal array of the steps of all orders. ``prefix`` is a bitmask with one ``bit`` per filter."""
    steps = []
    for n_orders, order in enumerate(orders, start=1):
        if n_orders > MAX_ORDERS:
            raise ValueError(f"name at most {MAX_ORDERS} orders to report")
        if len(set(order) & set(filter_names)) < len(order):
            raise ValueError(
                f"the order {order} names a filter twice, or one that is not among {filter_names}"
            )
        bits = [1 << filter_names.index(name) for name in order]
        steps += [
            dict(
                filter_order=separator.join(order),
                step=i + 1,
                filter=name,
                prefix=sum(bits[:i]),
                bit=bits[i],
            )
            for i, name in enumerate(order)
        ]
    return F.from_json(F.lit(json.dumps(steps)), _STEPS_SCHEMA)


def _count_by_prefix(ids: FailingIds, labelled: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows by ``part``, ``prefix`` and ``bit``.

    ``bit`` 0 counts the rows that pass the prefix. A filter's bit holds its counts when it runs right after the prefix.
    """
    n_prefixes = 1 << len(ids.failing)
    # Size partitions for the exploded row count, which Spark cannot infer from the shuffle size in bytes.
    n_partitions = max(
        int(ids.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(ids.rows.count() * n_prefixes / (32 * rows_per_task(ids.rows))),
    )

    def repartition_by_row(df: DataFrame) -> DataFrame:
        return df.repartition(n_partitions, "row")

    def explode_prefixes(df: DataFrame) -> DataFrame:
        return repartition_by_row(df.drop("doc_id")).withColumn(
            "prefix", F.explode(F.sequence(F.lit(0), F.lit(n_prefixes - 1)))
        )

    failures = union_by_name(
        table.withColumn("bit", F.lit(1 << index))
        for index, table in enumerate(ids.failing.values())
    )
    failure_lookup = (
        repartition_by_row(failures.select("row", "bit"))
        .toDF("failed_row", "failed_bit")
        .hint("shuffle_hash")
    )
    failed_in_prefix = F.expr("row = failed_row AND prefix & failed_bit != 0")
    next_filter_failures = explode_prefixes(failures).filter("prefix & bit = 0")

    rows_by_metric = {
        "kept": explode_prefixes(ids.rows.withColumn("bit", F.lit(0))).join(
            failure_lookup, failed_in_prefix, "left_anti"
        ),
        "removed": next_filter_failures.join(
            failure_lookup, failed_in_prefix, "left_anti"
        ),
        "redundant": next_filter_failures.join(
            failure_lookup, failed_in_prefix, "left_semi"
        ),
    }
    for name, table in zip(_loss_columns(labelled), labelled.values()):
        labelled_rows = repartition_by_row(
            ids.rows.join(
                table.select("doc_id").hint("merge"), "doc_id", "left_semi"
            ).select("row")
        )
        rows_by_metric[name] = rows_by_metric["removed"].join(
            labelled_rows.hint("shuffle_hash"), "row", "left_semi"
        )

    group_keys = ["part", "prefix", "bit"]
    counts = union_by_name(
        df.groupBy(*group_keys).agg(F.count("*").alias(name))
        for name, df in rows_by_metric.items()
    )
    return counts.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in rows_by_metric)
    )
