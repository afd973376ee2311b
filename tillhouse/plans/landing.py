"""Ingest CSV files into the landing table, keeping all fields as strings.

Loading a file is all-or-nothing: a wrong field count means that its columns can't be trusted.
Input is either rows of `file_id`, `load_date` and `content`, or files of any size on disk.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    expr,
    isnotnull,
    lit,
    min_by,
    octet_length,
    when,
)

from tillhouse.functions import csv_text
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.sizing import broadcast_if_small, repartition_for_parallelism
from tillhouse.schemas import SALE_FIELDS, TABLE_SCHEMAS
from tillhouse.session import built_once
from tillhouse.sources.csv_files import read_records
from tillhouse.sources.scratch import pin
from tillhouse.sources.warehouse import Warehouse, read_table, create_working_copy

# Reserve a range of row ids per file so that records can be numbered without counting them first.
# A string holds at most 2 GB and a record takes at least 17 bytes, so no file can exceed its range.
_ROW_IDS_PER_FILE = 1 << 27

# Records of files above this size in bytes are repartitioned to avoid straggler tasks. Other records are not shuffled.
OVERSIZED_FILE = 16 << 20

_FILE_ORDER = ("load_date", "file_id")


def inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's validation `status`, error location, `records` and loadable record count."""
    return _add_inspection_columns(repartition_for_parallelism(files, "file_id"))


def land_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Append records from valid files to raw_sales, and log malformed files in refused_files.

    Row ids increase with load_date, file_id and position in the file. Returns the new raw rows.
    """
    last_file_no = warehouse.last_id("raw_sales") // _ROW_IDS_PER_FILE
    file_numbers = add_row_numbers(
        pin(files.select(*_FILE_ORDER)), _FILE_ORDER, "file_no"
    )
    file_numbers = file_numbers.withColumn("file_no", col("file_no") + last_file_no)
    is_oversized = coalesce(octet_length("content") > OVERSIZED_FILE, lit(False))
    oversized_file_records = _explode_records_with_ids(
        files.filter(is_oversized), file_numbers
    ).repartition("file_id", "record_no")
    records = _explode_records_with_ids(
        repartition_for_parallelism(files.filter(~is_oversized), "file_id"),
        file_numbers,
    ).union(oversized_file_records)
    landed, skipped_files = warehouse.append_where(
        "raw_sales", _parse_sale_fields(records), isnotnull("record_no")
    )
    warehouse.append("refused_files", skipped_files.filter("status != 'empty'"))
    return landed.select(*TABLE_SCHEMAS["raw_sales"])


def land_folder(
    warehouse: Warehouse, path: str | list[str], load_date: date
) -> DataFrame:
    """Ingest the CSV files at `path` like `land_files`, reading them in parallel regardless of size.

    File ids are assigned in path order and recorded in delivered_files.
    """
    source_files, records = read_records(warehouse.spark, path)
    file_metadata = {
        "file_id": col("file_id") + warehouse.last_id("delivered_files"),
        "load_date": lit(load_date),
    }
    files = pin(
        add_row_numbers(source_files, ["path"], "file_id").withColumns(file_metadata)
    )
    warehouse.append("delivered_files", files)

    record = col("record")
    first_errors = (
        records.filter(
            (col("record_no") > 0) & ~csv_text.is_valid_record(record, len(SALE_FIELDS))
        )
        .groupBy("path")
        .agg(
            F.min("record_no").alias("bad_record_no"),
            min_by(csv_text.count_fields(record), "record_no").alias("bad_field_count"),
        )
    )
    status_expr = "CASE WHEN ends_inside_quotes THEN 'unclosed_quote' WHEN bad_record_no > 0 THEN 'field_count' END"
    file_statuses = pin(
        files.join(first_errors, "path", "left").withColumn("status", expr(status_expr))
    )
    warehouse.append("refused_files", file_statuses.filter("status IS NOT NULL"))

    valid_records = records.filter("record_no > 0").join(
        broadcast_if_small(file_statuses.filter("status IS NULL")), "path"
    )
    row_id = col("serial") + warehouse.last_id("raw_sales")
    return warehouse.append(
        "raw_sales", _parse_sale_fields(valid_records.withColumn("row_id", row_id))
    )


def read_landed_records(warehouse: Warehouse) -> DataFrame:
    """Read the landing table, identifying each record by its file and position."""
    return warehouse.read("raw_sales").select(
        "file_id", "load_date", "record_no", *SALE_FIELDS
    )


def load_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the folder's sales_files into an empty warehouse and return the landing table."""
    warehouse = create_working_copy(spark)
    with warehouse.transaction():
        land_files(warehouse, read_table(spark, folder, "sales_files"))
    return read_landed_records(warehouse)


def _add_inspection_columns(files: DataFrame) -> DataFrame:
    records, status_columns, detail_columns = _build_inspection_columns()
    return (
        files.withColumn("records", records)
        .withColumns(status_columns)
        .withColumns(detail_columns)
    )


def _explode_records_with_ids(files: DataFrame, file_numbers: DataFrame) -> DataFrame:
    """Explode files into loadable records with ids. A file with none yields a single row holding its status."""
    records = lookup_join(
        _add_inspection_columns(files),
        file_numbers,
        {"file_id": "file_id"},
        {"file_no": "file_no"},
    ).selectExpr(
        "file_id",
        "load_date",
        "file_no",
        "status",
        "bad_record_no",
        "bad_field_count",
        "posexplode_outer(slice(records, 2, int(loaded_records))) AS (position, record)",
    )
    return records.selectExpr(
        "*",
        "position + 1L AS record_no",
        f"file_no * {_ROW_IDS_PER_FILE} + record_no AS row_id",
    )


def _parse_sale_fields(records: DataFrame) -> DataFrame:
    """Replace the `record` column with its 17 string fields."""
    fields = (f"fields[{index}] AS `{name}`" for index, name in enumerate(SALE_FIELDS))
    return records.withColumn("fields", _split_record_fields()).selectExpr(
        "* EXCEPT (record, fields)", *fields
    )


@built_once
def _build_inspection_columns() -> tuple[Column, dict[str, Column], dict[str, Column]]:
    last_record = element_at("records", -1)
    record_count = expr("size(records) - 1L")
    status = col("status")
    status_expr = (
        when(csv_text.ends_inside_quotes(last_record), "unclosed_quote")
        .when(record_count == 0, "empty")
        .when(csv_text.is_valid_record(last_record, len(SALE_FIELDS)), "ok")
        .otherwise("field_count")
    )
    detail_columns = {
        "bad_record_no": when(status == "field_count", record_count),
        "bad_field_count": when(
            status == "field_count", csv_text.count_fields(last_record)
        ),
        "loaded_records": when(status == "ok", record_count).otherwise(0),
    }
    return (
        csv_text.split_records(col("content"), len(SALE_FIELDS)),
        {"status": status_expr},
        detail_columns,
    )


@built_once
def _split_record_fields() -> Column:
    return csv_text.split_fields(col("record"))
