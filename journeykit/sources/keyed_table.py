"""Merge-on-read upserts on plain Parquet that write only the changed rows."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from journeykit.errors import MissingInputError
from journeykit.operators.sieve import BloomJoiner
from journeykit.sizing import bounded_tasks, fits_one_task
from journeykit.sources.files import list_names, read_metadata, write_metadata

_METADATA_FILE = "_version.json"
_VERSION, _DELETED = "_version", "_deleted"


def _version_path(path: str, version: int) -> str:
    return f"{path}/{version:09d}"


def _read_active_versions(spark: SparkSession, path: str) -> list[dict]:
    """Return metadata for the latest committed base snapshot and the committed deltas after it, oldest first."""
    active_versions = []
    for version in sorted(
        (int(name) for name in list_names(spark, path) if name.isdecimal()),
        reverse=True,
    ):
        if metadata := read_metadata(
            spark, f"{_version_path(path, version)}/{_METADATA_FILE}"
        ):
            active_versions.insert(0, metadata)
            if "schema" in metadata:
                return active_versions
    return []


class KeyedTable:
    """A table of versioned Parquet directories: a base snapshot plus a delta of new rows and tombstones per upsert.

    Reads merge the deltas with the base, and ``compact`` writes the result as a new base. A version is committed
    once its metadata file is written, so an interrupted job leaves the table unchanged. Old versions are never
    deleted; those before the latest base can safely be expired. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._notes = _read_active_versions(spark, path)
        if not self._notes:
            raise MissingInputError(f"there is no keyed table at {path}")
        self.key = self._notes[0]["key"]

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table with a committed base snapshot exists at ``path``."""
        return bool(_read_active_versions(spark, path))

    @classmethod
    def create(
        cls,
        df: DataFrame,
        path: str,
        key: str,
        sort_by: str | None = None,
        batch_no: int | None = None,
    ) -> Self:
        """Write ``df`` as the table's new base snapshot. The key must be non-null but need not be unique.

        With ``sort_by``, rows are range-partitioned by key and sorted by ``sort_by`` within each file, so that
        a filter on either column can skip most of the data.
        """
        spark = df.sparkSession
        version = max(
            (
                metadata["version"] + 1
                for metadata in _read_active_versions(spark, path)
            ),
            default=0,
        )
        output_df = (
            df.repartitionByRange(key).sortWithinPartitions(sort_by) if sort_by else df
        )
        with bounded_tasks(spark):
            output_df.write.mode("overwrite").parquet(_version_path(path, version))
        metadata = {
            "version": version,
            "batch_no": batch_no,
            "key": key,
            "sort_by": sort_by,
        }
        write_metadata(
            spark,
            f"{_version_path(path, version)}/{_METADATA_FILE}",
            {**metadata, "schema": df.schema.jsonValue()},
        )
        return cls(spark, path)

    @property
    def n_changes(self) -> int:
        """The number of upserts since the base snapshot."""
        return len(self._notes) - 1

    @property
    def batch_no(self) -> int | None:
        """The batch number of the last write, which lets a stream detect batches it has already committed."""
        return self._notes[-1]["batch_no"]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the inclusive min/max key range of ``near``."""
        base_path, *delta_paths = (
            _version_path(self.path, metadata["version"]) for metadata in self._notes
        )
        schema = StructType.fromJson(self._notes[0]["schema"])
        df = self.spark.read.schema(schema).parquet(base_path)
        if delta_paths:
            deltas = self.spark.read.schema(
                schema.add(_VERSION, "long").add(_DELETED, "boolean")
            ).parquet(*delta_paths)
            latest_versions = deltas.groupBy(self.key).agg(
                F.max(_VERSION).alias(_VERSION)
            )
            latest_versions = (
                F.broadcast(latest_versions)
                if fits_one_task(deltas)
                else latest_versions
            )
            upserted_rows = deltas.filter(~F.col(_DELETED)).join(
                latest_versions, [self.key, _VERSION], "left_semi"
            )
            df = (
                BloomJoiner(deltas, self.key)
                .others(df)
                .union(upserted_rows.select(df.columns))
            )
        if near is not None:
            df = df.filter(
                F.col(self.key).between(
                    *near.agg(F.min(self.key), F.max(self.key)).first()
                )
            )
        return df

    def upsert(
        self, df: DataFrame, keys: DataFrame | None = None, batch_no: int | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows with matching keys, and delete any ``keys`` absent from ``df``."""
        delta = df.withColumn(_DELETED, F.lit(False))
        if keys is not None:
            delta = delta.unionByName(
                keys.select(self.key, F.lit(True).alias(_DELETED)),
                allowMissingColumns=True,
            )
        metadata = {"version": self._notes[-1]["version"] + 1, "batch_no": batch_no}
        delta_path = _version_path(self.path, metadata["version"])
        delta.withColumn(_VERSION, F.lit(metadata["version"]).cast("long")).write.mode(
            "overwrite"
        ).parquet(delta_path)
        write_metadata(self.spark, f"{delta_path}/{_METADATA_FILE}", metadata)
        self._notes.append(metadata)

    def compact(self) -> None:
        """Write the current rows as a new base snapshot so that readers have no deltas to merge."""
        if self.n_changes:
            self.create(
                self.read(),
                self.path,
                self.key,
                self._notes[0]["sort_by"] or self.key,
                self.batch_no,
            )
            self._notes = _read_active_versions(self.spark, self.path)
