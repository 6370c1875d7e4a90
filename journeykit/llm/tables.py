"""Read corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from journeykit.errors import MissingInputError
from journeykit.sources.catalog import input_path
from journeykit.sources.files import exists

# Required columns for each table. Additional columns are allowed.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "labels": ("doc_id", "quality"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *extra_required: str
) -> DataFrame:
    """Read all columns of a table in ``data_dir``, validating that the required columns are present."""
    path = input_path(data_dir, name)
    if not exists(spark, path):
        raise MissingInputError(f"there is no {name} at {path}")
    df = spark.read.parquet(path)
    if missing := [
        column
        for column in (*REQUIRED_COLUMNS[name], *extra_required)
        if column not in df.columns
    ]:
        raise MissingInputError(f"{path} lacks the columns {missing}")
    return df
