"""Persist intermediate results to the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from journeykit.errors import JourneyError
from journeykit.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPED_SCRATCH_FOLDERS: ContextVar[list[str]] = ContextVar("passing_folders")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave it unset; it then gets a temporary folder for as long as it runs.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise JourneyError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = _create_run_folder(spark, tempfile.mkdtemp(prefix="journeykit-"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_app_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique folder under the checkpoint root. It is deleted when the application exits."""
    return _create_run_folder(
        spark, f"{get_checkpoint_root(spark)}/journeykit-{purpose}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Like ``create_app_folder``, but inside ``passing_scratch`` the folder is deleted when the block exits."""
    folder = create_app_folder(spark, purpose)
    _SCOPED_SCRATCH_FOLDERS.get([]).append(folder)
    return folder


def _create_run_folder(spark: SparkSession, new_folder: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, new_folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return new_folder


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders that this thread creates in a ``with`` block when the block exits."""
    created_folders: list[str] = []
    token = _SCOPED_SCRATCH_FOLDERS.set(created_folders)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_FOLDERS.reset(token)
        for folder in created_folders:
            file_system, hadoop_path = resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage and preserving its partitioning."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, giving downstream plans pruning and size statistics."""
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, "table"))


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate scratch tables that it created."""
    folder = create_scratch_folder(spark, "table")
    with passing_scratch(spark):
        return _write_and_reload(build(), folder)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
