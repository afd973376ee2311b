"""Streaming file sources and exactly-once micro-batch processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.schemas import TABLE_SCHEMAS, to_ddl
from tillhouse.sources.warehouse import Warehouse

BATCH_LIMIT = "spark.tillhouse.batchLimitBytes"
_BATCH_BYTES_PER_CORE = 128 << 20


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch in bytes. A single larger file can exceed it."""
    return int(
        spark.conf.get(
            BATCH_LIMIT,
            str(spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE),
        )
    )


def read_inbox(
    spark: SparkSession, inbox: str, table: str, is_bounded: bool = True
) -> DataFrame:
    """Stream the Parquet files that arrive in `inbox`, oldest first, using the schema of `table`.

    Micro-batches are capped at `get_max_batch_bytes`. Pass `is_bounded=False` if the producer limits their size.
    """
    options = {"maxBytesPerTrigger": get_max_batch_bytes(spark)} if is_bounded else {}
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
        .options(**options)
        .parquet(inbox)
    )


def watch_folder(
    spark: SparkSession, inbox: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the `path` and `load_date` (UTC modification date) of each file that arrives in `inbox`, oldest first."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    df = spark.readStream.load(
        inbox, "binaryFile", schema, maxFilesPerTrigger=files_per_batch
    )
    return df.selectExpr(
        "path",
        "date_from_unix_date(int(unix_seconds(modificationTime) div 86400)) AS load_date",
    )


def build_exactly_once_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    load_fn: Callable[[Warehouse, DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that runs `load_fn` in one transaction per micro-batch. The caller sets a trigger and starts it.

    After a failure, Spark replays the in-flight micro-batch. The batch id is committed atomically with
    its rows, so a batch that was already committed is detected and skipped.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart if the checkpoint is lost, so include the query id, which also changes in that case.
        batch_key = [
            warehouse.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        with warehouse.transaction():
            warehouse.require_complete()
            if warehouse.marks.get(f"stream {name}") != batch_key:
                load_fn(warehouse, batch_df)
                warehouse.marks[f"stream {name}"] = batch_key

    return stream.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    )
