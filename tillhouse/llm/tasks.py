"""Helpers for running vectorised Python functions over a DataFrame in size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.scratch import new_scratch_path

# Small enough that a slice's per-word arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20

_BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[Sequence]


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by calling `func` with a list of values for each input column.

    The first input must be a non-null text column. Columns not used as inputs never leave the JVM.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(columns[0], slice_bytes)
        results = (
            func(*(column[chunk].to_pylist() for column in columns)) for chunk in chunks
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    _prepare_executors(df.sparkSession)
    # Mark the UDF nondeterministic so that a filter on its output does not evaluate it a second time.
    udf = arrow_udf(compute_batch, spark_schema).asNondeterministic()
    temp_col = temp_column_name()
    results = {field: col(temp_col)[field] for field in spark_schema.names}
    return df.withColumn(temp_col, udf(*inputs)).withColumns(results).drop(temp_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the record batches of each partition. It must yield its results in columnar form."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)

    _prepare_executors(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `keys` and apply `func` to each group. The caller must keep group sizes bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    _prepare_executors(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(map_group, schema)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with each row's values and stream the tuples it yields as output rows."""

    def flat_map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                for result in func(*values):
                    buffer.append(result)
                    buffer_bytes += sum(
                        len(value) if isinstance(value, bytes) else 64
                        for value in result
                    )
                    if buffer_bytes >= _BATCH_BYTES:
                        yield list(zip(*buffer))
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield list(zip(*buffer))

    return map_batches(df, flat_map_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with roughly `slice_bytes` of data in the `text` column."""
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], slice_bytes):
            yield batch[chunk]


def slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Return slices of whole texts, each exceeding `slice_bytes` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
        )
    ]


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _prepare_executors(spark: SparkSession) -> None:
    """Ship the package to the executors and set the Arrow batch size, unless it is already configured.

    Batches are kept small because several copies of each are held in memory.
    """
    _ship_package(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_BATCH_BYTES))


@lru_cache(maxsize=1)
def _ship_package(context: SparkContext) -> None:
    """Ship this package to the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{new_scratch_path(spark, 'code')}.zip"
    fs = FileSystem(spark, path)
    fs.write_bytes(path, buffer.getvalue())
    context.addPyFile(fs.qualify(path))
