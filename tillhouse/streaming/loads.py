"""The warehouse loads as streaming jobs.

Each micro-batch runs the same code as a batch load. Streaming state, such as the invoices seen so far,
is stored in the warehouse itself, so it never expires and is shared with batch loads. Raw rows and
feed rows must be delivered in arrival order; micro-batch boundaries do not affect the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.plans.dimensions import read_all_versions, merge_feed
from tillhouse.plans.etl import run_incremental_load
from tillhouse.plans.landing import land_files, land_folder, read_landed_records
from tillhouse.plans.mart import MART
from tillhouse.plans.staging import validate_batch
from tillhouse.plans.star import join_dimensions
from tillhouse.schemas import (
    DIMENSION_TABLES,
    FEED_ARRIVAL_ORDER,
    RAW_ARRIVAL_ORDER,
    SALE_TEXT_COLUMNS,
)
from tillhouse.sources.filesystem import escape_glob
from tillhouse.sources.warehouse import Warehouse, create_working_copy
from tillhouse.streaming.backfill import backfill
from tillhouse.streaming.runner import build_exactly_once_writer


def csv_stream(listing: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Load the CSV files found by `watch_folder` into the mart, using each micro-batch's latest load_date."""
    return build_exactly_once_writer(listing, warehouse, "csv", _load_listed_files)


def landing_stream(files: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Land incoming sales_files rows. Malformed files are recorded in refused_files without failing the stream."""
    return build_exactly_once_writer(files, warehouse, "landing", land_files)


def validation_stream(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Validate incoming raw rows and route them to valid_sales or errors."""
    return build_exactly_once_writer(raw, warehouse, "validation", validate_batch)


def warehouse_stream(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Load incoming raw rows into the mart. New dimension versions start on the micro-batch's latest load_date."""
    return build_exactly_once_writer(raw, warehouse, "warehouse", _load_all_layers)


def dimension_stream(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge incoming feed rows into the five dimensions. The merge is idempotent for redelivered rows."""
    return build_exactly_once_writer(feed, warehouse, "dimensions", merge_feed)


def stream_load_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's sales_files into an empty warehouse and return the landing table."""
    warehouse = create_working_copy(spark)
    backfill(landing_stream, warehouse, folder, "sales_files")
    return read_landed_records(warehouse)


def stream_validate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's raw_sales through validation and return the validation result for each row."""
    warehouse = create_working_copy(spark)
    backfill(validation_stream, warehouse, folder, "raw_sales", RAW_ARRIVAL_ORDER)
    valid_df = warehouse.read("valid_sales").selectExpr(
        "row_id", "true AS is_valid", "invoice_id"
    )
    errors_df = warehouse.read("errors").select(
        "row_id", "invoice_id", "sql_state", "column_name"
    )
    return valid_df.unionByName(
        errors_df.withColumn("is_valid", lit(False)), allowMissingColumns=True
    )


def stream_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's raw_sales into an empty warehouse and return its mart with two natural keys."""
    warehouse = create_working_copy(spark)
    backfill(warehouse_stream, warehouse, folder, "raw_sales", RAW_ARRIVAL_ORDER)
    measures = ("quantity", "total", "gross_income")
    natural_keys = ("nds_branch_id", "nds_product_line_id")
    facts_df = join_dimensions(warehouse.read("fact_sales"), warehouse).select(
        "id", *natural_keys
    )
    sales_df = warehouse.read(MART).join(facts_df.hint("merge"), "id")
    return sales_df.select(
        "invoice_id", "date", "datetime", *natural_keys, *SALE_TEXT_COLUMNS, *measures
    )


def stream_scd2_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's dim_feed into copies of its dimensions and return all their versions."""
    warehouse = create_working_copy(spark, folder, DIMENSION_TABLES)
    backfill(dimension_stream, warehouse, folder, "dim_feed", FEED_ARRIVAL_ORDER)
    return read_all_versions(warehouse)


def _load_listed_files(warehouse: Warehouse, listing: DataFrame) -> None:
    # Safe to collect: rows hold only file metadata, and `watch_folder` caps the files per micro-batch.
    if files := listing.collect():
        load_date = max(file.load_date for file in files)
        land_folder(warehouse, [escape_glob(file.path) for file in files], load_date)
        run_incremental_load(warehouse, load_date)


def _load_all_layers(warehouse: Warehouse, raw: DataFrame) -> None:
    if load_date := raw.agg(F.max("load_date")).first()[0]:
        run_incremental_load(warehouse, load_date, raw)
