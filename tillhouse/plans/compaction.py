"""Compact the small files that incremental loads leave in growing tables."""

import re
from collections.abc import Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.operators.sizing import input_bytes
from tillhouse.plans.etl import run_incremental_load
from tillhouse.plans.mart import MART, sort_for_write
from tillhouse.plans.star import DEFAULT_LOAD_DATE
from tillhouse.session import run_concurrently
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.warehouse import Warehouse, read_table, create_working_copy

GROWING_TABLES = ("raw_sales", "valid_sales", "errors", "nds_sales", "fact_sales", MART)
TARGET_FILE_BYTES = 128 << 20


def compact_table(
    warehouse: Warehouse, table: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the table's folders of small files into files of about `file_bytes`, in a single commit.

    Folders whose files average over a quarter of that size are skipped, so cost scales with recent loads
    rather than the full history. A partially completed load can continue unaffected afterwards.
    Each task writes one file, so files may be as small as a third of `file_bytes` to avoid idle cores.
    """
    compact_tables(warehouse, [table], file_bytes)


def compact_tables(
    warehouse: Warehouse, tables: Iterable[str], file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact several tables in one commit, concurrently since each uses few cores. See `compact_table`."""
    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            *(
                partial(_merge_files, warehouse, table, file_bytes)
                for table in set(tables)
            )
        )


def warehouse_compaction(
    spark: SparkSession,
    folder: str,
    second_from: date = date(2022, 11, 1),
    third_from: date = date(2023, 3, 1),
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Load the folder's raw_sales in three batches, compacting between landing and processing the third.

    Returns each growing table's post-compaction and final row counts, and its file counts before and after compaction.
    """
    warehouse = create_working_copy(spark)
    raw_sales = read_table(spark, folder, "raw_sales")
    batch_date = col("load_date")
    for batch_filter in (
        batch_date < second_from,
        (batch_date >= second_from) & (batch_date < third_from),
    ):
        with warehouse.transaction():
            warehouse.append("raw_sales", raw_sales.filter(batch_filter))
            run_incremental_load(warehouse, load_date)
    with warehouse.transaction():
        warehouse.append("raw_sales", raw_sales.filter(batch_date >= third_from))

    before = Warehouse(spark, warehouse.root)
    compact_tables(warehouse, GROWING_TABLES)
    compacted = Warehouse(spark, warehouse.root)
    with warehouse.transaction():
        run_incremental_load(warehouse, load_date)

    def summarise_table(table: str) -> DataFrame:
        row_counts = (
            snapshot.read(table).agg(F.count("*")).scalar()
            for snapshot in (compacted, warehouse)
        )
        file_counts = (
            lit(len(snapshot.read(table).inputFiles())).cast("long")
            for snapshot in (before, compacted)
        )
        return spark.range(1, numPartitions=1).select(
            lit(table), *row_counts, *file_counts
        )

    summaries = reduce(DataFrame.union, map(summarise_table, GROWING_TABLES))
    return summaries.toDF(
        "table_name", "rows_compacted", "rows_final", "files_before", "files_after"
    )


def _merge_files(warehouse: Warehouse, table: str, file_bytes: int) -> None:
    folder_stats = {
        path: FileSystem(warehouse.spark, path).parquet_files(path)
        for path in warehouse.paths(table)
    }
    small_file_counts = {
        path: count
        for path, (count, size) in folder_stats.items()
        if 4 * size <= count * file_bytes
    }
    num_files = sum(small_file_counts.values())

    def resize_partitions(df: DataFrame) -> DataFrame:
        total_bytes = input_bytes(df)
        num_cores = warehouse.spark.sparkContext.defaultParallelism
        num_partitions = max(
            total_bytes // file_bytes + 1, min(num_cores, 3 * total_bytes // file_bytes)
        )
        if table != MART:
            return df.coalesce(num_partitions)
        # Each year boundary splits a range partition into two files, so cap the partitions to avoid increasing the file count.
        years = {
            year
            for path in df.inputFiles()
            for year in re.findall(r"/year_actual=([^/]*)", path)
        }
        return sort_for_write(
            df.repartitionByRange(
                min(num_partitions, num_files - len(years) + 1), "date", "id"
            )
        )

    if num_files > 1:
        warehouse.rewrite(table, small_file_counts, resize_partitions, same_rows=True)
