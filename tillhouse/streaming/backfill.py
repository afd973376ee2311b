"""Backfill a streaming job's tables by replaying historical data through it."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.sizing import input_bytes
from tillhouse.sources.filesystem import FileSystem, escape_glob
from tillhouse.sources.scratch import mark_temporary, new_scratch_path, temporary_tables
from tillhouse.sources.tables import TableSource
from tillhouse.sources.warehouse import Warehouse, open_tables
from tillhouse.streaming.runner import get_max_batch_bytes, read_inbox

StreamingJob = Callable[[DataFrame, Warehouse], DataStreamWriter]

_FILE_BYTES = 32 << 20


def backfill(
    job: StreamingJob,
    warehouse: Warehouse,
    folder: str,
    table: str,
    order: Sequence[str] = (),
) -> None:
    """Replay `table` from `folder` through `job`, in micro-batches of up to roughly `get_max_batch_bytes`.

    Without an `order`, the table's files are streamed in place and nothing is copied. The backfill uses
    its own checkpoints and deletes them when it ends, so the live stream can start fresh afterwards.
    """
    tables = open_tables(warehouse.spark, folder)
    with temporary_tables(warehouse.spark):
        for stream, checkpoint in (
            _stream_in_order(tables, table, order)
            if order
            else _stream_in_place(tables, table)
        ):
            job(stream, warehouse).trigger(availableNow=True).start(
                checkpointLocation=checkpoint
            ).awaitTermination()


def _stream_in_place(
    tables: TableSource, table: str
) -> Iterator[tuple[DataFrame, str]]:
    for path in tables.paths(table):
        parent, _, name = escape_glob(path).rpartition("/")
        # The streaming file source rejects a single file path, but accepts a glob that matches one file.
        stream = read_inbox(tables.spark, f"{parent}/{{{name}}}", table)
        yield stream, mark_temporary(new_scratch_path(tables.spark, "backfill"))


def _stream_in_order(
    tables: TableSource, table: str, order: Sequence[str]
) -> Iterator[tuple[DataFrame, str]]:
    """Range-partition the table into at least two batches in one pass, then move them to an inbox one at a time.

    Each runs as one micro-batch, after which the query stops. It resumes from its checkpoint for the next.
    """
    spark = tables.spark
    history_df = tables.read(table)
    num_batches = max(input_bytes(history_df) // get_max_batch_bytes(spark) + 1, 2)
    files_per_batch = input_bytes(history_df) // num_batches // _FILE_BYTES + 1
    batch_col = floor(spark_partition_id() / files_per_batch)
    temp_dir = mark_temporary(new_scratch_path(spark, "backfill"))
    batched_df = history_df.repartitionByRange(
        num_batches * files_per_batch, *order
    ).withColumn("instalment", batch_col)
    batched_df.write.partitionBy("instalment").parquet(f"{temp_dir}/waiting")

    fs = FileSystem(spark, temp_dir)
    fs.make_folder(f"{temp_dir}/inbox")
    for batch_index in range(num_batches):
        if fs.exists(staged_path := f"{temp_dir}/waiting/instalment={batch_index}"):
            if not fs.rename(staged_path, f"{temp_dir}/inbox/{batch_index}"):
                raise OSError(f"Could not deliver {staged_path}.")
            yield read_inbox(
                spark, f"{escape_glob(temp_dir)}/inbox/*", table, is_bounded=False
            ), f"{temp_dir}/checkpoint"
