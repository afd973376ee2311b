"""Scratch storage for intermediate results in a directory shared across the cluster."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillhouse.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Each row group is read by one task. Parquet's 128 MB default holds millions of sales, which leaves most cores idle.
ROW_GROUP_BYTES = 4 << 20

_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_tables", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/tillhouse/{purpose}-{uuid4().hex}"


def splittable_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with small Parquet row groups, so that even a few files can be read by many tasks."""
    return df.write.option("parquet.block.size", ROW_GROUP_BYTES)


def pin(df: DataFrame) -> DataFrame:
    """Materialise `df` as Parquet in scratch storage and read it back.

    The result survives executor loss and is stable across reads. Its lineage is truncated
    to a file scan, and its size is known exactly.
    """
    spark = df.sparkSession
    path = mark_temporary(new_scratch_path(spark, "pin"))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def mark_temporary(path: str) -> str:
    """Register a directory created by this run for cleanup by the enclosing `temporary_tables` block, if any."""
    if (temp_paths := _temporary_folders.get()) is not None:
        temp_paths.append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables written inside the block."""
    temp_paths: list[str] = []
    token = _temporary_folders.set(temp_paths)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in temp_paths:
            FileSystem(spark, path).remove(path)
