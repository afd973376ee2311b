"""Streaming aggregations that incrementally update the chart tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import derive_amounts
from tillhouse.functions.times import start_of_hour
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.mart import round_to_mart_type, get_calendar
from tillhouse.plans.staging import sale_timestamp, valid_sales
from tillhouse.plans.star import join_dimensions
from tillhouse.reports.dashboard import measure
from tillhouse.schemas import (
    DIMENSION_TABLES,
    DIMENSIONS,
    RAW_ARRIVAL_ORDER,
    TABLE_SCHEMAS,
)
from tillhouse.sources.tables import TableSource
from tillhouse.sources.warehouse import Warehouse, create_working_copy
from tillhouse.streaming.backfill import backfill
from tillhouse.streaming.runner import build_exactly_once_writer

# Allowed lateness: a sale is counted only if it is loaded at most this many days after its sale date.
OPEN_WINDOW_DAYS = 7


def weekly_income_stream(facts: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Incrementally update weekly_income from a stream of facts.

    Each micro-batch is merged into the stored aggregate, which the calendar limits to 2,610 weeks per product line.
    Late facts are therefore never dropped, and every micro-batch joins the dimensions as of processing time.
    """
    return build_exactly_once_writer(
        facts, warehouse, "weekly_income", _update_weekly_income
    )


def aggregate_daily_sales(facts: DataFrame, tables: TableSource) -> DataFrame:
    """Aggregate `purchases` and `gross_income` by date and dimension versions for facts that qualify for the mart.

    Aggregating before the dimension joins keeps a high-volume store from skewing them.
    """
    income = round_to_mart_type(
        "gross_income",
        derive_amounts(col("unit_price"), col("quantity"))["gross_income"],
    )
    grouped = facts.withColumn("gross_income", income).groupBy(
        "date", *(f"{name}_id" for name in DIMENSIONS)
    )
    daily_df = join_dimensions(
        grouped.agg(measure("purchases"), measure("gross_income")), tables
    )
    return lookup_join(
        daily_df,
        get_calendar(tables),
        {"date": "id"},
        {"first_day_of_week": "first_day_of_week"},
    )


def hourly_activity_stream(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count valid purchases per city and clock hour, routing rows past the allowed lateness to late_sales.

    Lateness is based on load_date. With an event-time watermark, one till with its clock set in the
    future could close every window. Only the last week, open_hours, is ever rewritten.
    """
    return build_exactly_once_writer(
        raw, warehouse, "hourly_activity", _update_hourly_counts
    )


def read_hourly_activity(warehouse: Warehouse) -> DataFrame:
    """Return the hourly counts across both closed and open windows."""
    return _sum_hourly_counts(
        warehouse.read("closed_hours").union(warehouse.read("open_hours"))
    )


def stream_weekly_income(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's fact_sales and return the final income totals by week and product line."""
    warehouse = create_working_copy(spark, folder, DIMENSION_TABLES)
    backfill(weekly_income_stream, warehouse, folder, "fact_sales")
    return warehouse.read("weekly_income")


def stream_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's raw_sales and return the purchases per city and clock hour."""
    warehouse = create_working_copy(spark)
    backfill(hourly_activity_stream, warehouse, folder, "raw_sales", RAW_ARRIVAL_ORDER)
    return read_hourly_activity(warehouse)


def _update_weekly_income(warehouse: Warehouse, facts: DataFrame) -> None:
    existing_df = warehouse.read("weekly_income")
    combined_df = existing_df.union(
        aggregate_daily_sales(facts, warehouse).select(existing_df.columns)
    )
    agg_exprs = F.sum("purchases").alias("purchases"), measure("gross_income")
    warehouse.replace(
        "weekly_income",
        combined_df.groupBy("first_day_of_week", "product_line").agg(*agg_exprs),
    )


def _update_hourly_counts(warehouse: Warehouse, raw: DataFrame) -> None:
    # Deduplicate against this job's own invoice history, so the loads can process the same rows independently.
    counted_df, late_df = (
        warehouse.read(table).select("invoice_id")
        for table in ("counted_sales", "late_sales")
    )
    sales_df = valid_sales(raw, taken=counted_df.union(late_df))
    is_late = datediff("load_date", sale_timestamp().cast("date")) > OPEN_WINDOW_DAYS
    late_sale = when(is_late, struct(*sales_df.columns)).alias("late_sale")
    projected_df = sales_df.withColumn(
        "hour_start", start_of_hour(sale_timestamp())
    ).select(*TABLE_SCHEMAS["counted_sales"], late_sale)
    counted_df, late_df = warehouse.append_where(
        "counted_sales", projected_df, isnull("late_sale")
    )
    warehouse.append("late_sales", late_df.select("late_sale.*"))
    max_load_date = (
        counted_df.select("load_date")
        .union(late_df.select("load_date"))
        .agg(F.max("load_date"))
        .first()[0]
    )
    if max_load_date is None:
        return
    new_counts_df = counted_df.select("city", "hour_start", lit(1), "quantity")
    hourly_df = _sum_hourly_counts(warehouse.read("open_hours").union(new_counts_df))
    is_closed = col("hour_start").cast("date") < max_load_date - timedelta(
        OPEN_WINDOW_DAYS
    )
    _, open_hours_df = warehouse.append_where("closed_hours", hourly_df, is_closed)
    warehouse.replace("open_hours", open_hours_df)


def _sum_hourly_counts(counts_df: DataFrame) -> DataFrame:
    agg_exprs = (F.sum(name).alias(name) for name in ("purchases", "quantity"))
    return counts_df.groupBy("city", "hour_start").agg(*agg_exprs)
