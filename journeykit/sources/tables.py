"""Read and write tables as Parquet, CSV with a header, or JSON Lines.

Each table includes a metadata file with its format and schema. The file is written last, so it
also serves as a success marker that distinguishes a complete table from an interrupted write.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from journeykit.errors import MissingInputError
from journeykit.sources.files import read_metadata, write_metadata

logger = logging.getLogger(__name__)

_METADATA_FILE = "_table.json"

_CSV = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": _CSV,
    "json": {"encoding": "UTF-8", "ignoreNullFields": False},
}
_READ_OPTIONS = {
    "parquet": {},
    # An empty field is read as null for any nullValue. With the default, a quoted "" would be too.
    "csv": {**_CSV, "multiLine": True, "nullValue": "\0", "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}
FORMATS = tuple(_WRITE_OPTIONS)


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> int:
    """Write a DataFrame to ``path``, overwriting any existing data, and return the number of rows written."""
    if file_format not in FORMATS:
        raise ValueError(f"unknown format {file_format!r}; choose from {FORMATS}")
    output_df = df
    if file_format != "parquet":
        timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
        output_df = df.withColumns(
            {name: F.col(name).cast("string") for name in timestamp_cols}
        )
    observation = Observation()
    observed_df = output_df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).mode(
        "overwrite"
    ).save(path)
    metadata = {"format": file_format, "schema": df.schema.jsonValue()}
    write_metadata(df.sparkSession, f"{path}/{_METADATA_FILE}", metadata)
    n_rows = observation.get["rows"]
    logger.info("wrote %d rows to %s", n_rows, path)
    return n_rows


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_table``, using its stored schema."""
    metadata = read_metadata(spark, f"{path}/{_METADATA_FILE}")
    if not metadata:
        raise MissingInputError(f"there is no finished table at {path}")
    reader = spark.read.format(metadata["format"]).options(
        **_READ_OPTIONS[metadata["format"]]
    )
    return reader.schema(StructType.fromJson(metadata["schema"])).load(path)


@dataclass(frozen=True)
class Workspace:
    """An output folder of named tables and JSON documents, used to pass results between jobs."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root.rstrip('/')}/{name}"

    def write(self, name: str, df: DataFrame, file_format: str | None = None) -> int:
        """Overwrite the named table and return its row count."""
        return write_table(df, self.path(name), file_format or self.file_format)

    def read(self, name: str) -> DataFrame:
        """Read the named table, raising ``MissingInputError`` if it is missing or incomplete."""
        return read_table(self.spark, self.path(name))
