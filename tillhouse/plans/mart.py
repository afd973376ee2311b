"""Denormalise the star schema into the wide view and the mart that dashboards read.

Both have the same 46 columns. The view computes amounts as doubles; the mart stores them as rounded
decimals, partitioned by year and sorted by date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hour, minute

from tillhouse.functions.calendar import build_calendar
from tillhouse.functions.money import derive_amounts, money_sum, to_decimal
from tillhouse.functions.times import epoch_seconds, from_epoch_seconds
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.star import DEFAULT_LOAD_DATE, update_star, join_dimensions
from tillhouse.schemas import (
    CALENDAR_ATTRIBUTES,
    NORMALISED_TABLES,
    STAR_TABLES,
    TABLE_SCHEMAS,
)
from tillhouse.session import built_once
from tillhouse.sources.database import Database
from tillhouse.sources.scratch import pin
from tillhouse.sources.tables import TableSource
from tillhouse.sources.warehouse import Warehouse, open_tables, create_working_copy

MART = "fact_sales_mart"
MART_COLUMNS = TABLE_SCHEMAS[MART]

_MART_IMPORTED_MARK = "mart was pulled"


class ImportedMartError(RuntimeError):
    """Raised when the warehouse's own facts would be written to a mart imported from an external database."""


def round_to_mart_type(name: str, amount: Column) -> Column:
    """Round a double to the decimal type of the mart column `name`."""
    return to_decimal(amount, MART_COLUMNS[name])


def get_calendar(tables: TableSource) -> DataFrame:
    """Read dim_calendar, or generate a calendar if the table does not exist."""
    return (
        tables.read("dim_calendar")
        if tables.has("dim_calendar")
        else build_calendar(tables.spark)
    )


def denormalise_facts(facts: DataFrame, tables: TableSource) -> DataFrame:
    """Return the wide view columns and natural keys for facts whose foreign keys all resolve."""
    calendar_columns = {name: name for name in ("date", *CALENDAR_ATTRIBUTES)}
    enriched = join_dimensions(facts.withColumnRenamed("date", "date_key"), tables)
    return lookup_join(
        enriched, get_calendar(tables), {"date_key": "id"}, calendar_columns
    ).withColumns(_derived_columns())


def flatten(facts: DataFrame, tables: TableSource) -> DataFrame:
    """Apply `denormalise_facts` and round the amounts to the mart's decimal types."""
    return denormalise_facts(facts, tables).withColumns(_rounded_columns())


def read_star_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mart rows from the folder's star schema, including each dimension's natural key."""
    tables = open_tables(spark, folder)
    return flatten(tables.read("fact_sales"), tables)


def read_mart_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's materialised mart or, if there is none, compute the same rows from its star schema."""
    return get_current_mart(open_tables(spark, folder))


def get_current_mart(tables: TableSource) -> DataFrame:
    return (
        tables.read(MART)
        if tables.has(MART)
        else flatten(tables.read("fact_sales"), tables)
    )


def sort_for_write(df: DataFrame) -> DataFrame:
    """Select the mart columns and sort within partitions so each task writes one date-ordered file per year."""
    return df.selectExpr(*(f"`{name}`" for name in MART_COLUMNS)).sortWithinPartitions(
        "year_actual", "date"
    )


def update_mart(warehouse: Warehouse) -> DataFrame:
    """Append pending facts to the mart and return the new rows. Only affected year partitions are written.

    The whole mart is overwritten on the first run and after the fact table has been replaced.
    """
    pending = warehouse.unread("fact_sales", MART)
    if pending is None:
        return warehouse.read(MART).filter("false")
    if warehouse.marks.get(_MART_IMPORTED_MARK):
        raise ImportedMartError(
            f"The mart of {warehouse.root} was pulled. Refresh the warehouse, or load another."
        )
    # Shuffle before denormalising, while rows are still narrow. Including id in the range key spreads
    # even a single skewed date across many tasks, and date filters can still skip whole files.
    mart_rows = flatten(pending.rows.repartitionByRange("date", "id"), warehouse)
    write = warehouse.replace if pending.is_whole_table else warehouse.append
    warehouse.mark_read("fact_sales", MART)
    return write(MART, sort_for_write(mart_rows))


def import_mart(
    warehouse: Warehouse, database: Database, view: str = "dwh.fact_sales_w"
) -> DataFrame:
    """Overwrite the mart with a wide view from an external database, matching columns by name.

    The sale timestamp is derived from the view's `epoch`, which is independent of the connection time zone.
    After an import, loads of the warehouse's own facts are rejected until the next full refresh.
    """
    types = {
        name: "double" if name in _rounded_columns() else data_type
        for name, data_type in MART_COLUMNS.items()
    }
    columns = (
        f"CAST(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in types.items()
        if name != "datetime"
    )
    # Materialise first; otherwise sampling for range partitioning would query the database a second time.
    wide_view = pin(
        database.read(warehouse.spark, view, "id").selectExpr(*columns)
    ).repartitionByRange("date", "id")
    mart_rows = wide_view.withColumns(
        {"datetime": from_epoch_seconds(col("epoch")), **_rounded_columns()}
    )
    warehouse.marks[_MART_IMPORTED_MARK] = True
    return warehouse.replace(MART, sort_for_write(mart_rows))


def read_period(mart: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return mart rows from `first_day` to `last_day` inclusive, pruning partitions for other years."""
    partition_filter = col("year_actual").between(first_day.year, last_day.year)
    return mart.filter(partition_filter & col("date").between(first_day, last_day))


def fact_sales_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wide view over the folder's star schema, with unrounded amounts."""
    tables = open_tables(spark, folder)
    return denormalise_facts(tables.read("fact_sales"), tables).select(*MART_COLUMNS)


def load_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Write the mart for a copy of the folder's star schema and return it."""
    warehouse = create_working_copy(spark, folder, STAR_TABLES)
    with warehouse.transaction():
        return update_mart(warehouse)


def mart_period_read(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2020, 12, 21),
    last_day: date = date(2021, 1, 10),
) -> DataFrame:
    """Write the mart, then return daily sales per city for a dashboard's date range."""
    return (
        read_period(load_mart(spark, folder), first_day, last_day)
        .groupBy("date", "city")
        .agg(
            count("*").alias("purchases"),
            F.sum("quantity").alias("quantity"),
            money_sum("total").alias("total"),
        )
    )


def mart_refresh_changed_years(
    spark: SparkSession, folder: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Build the mart, load the folder's pending sales, and summarise what the refresh adds per year.

    The refresh runs twice to demonstrate that it is idempotent.
    """
    warehouse = create_working_copy(spark, folder, [*NORMALISED_TABLES, *STAR_TABLES])
    with warehouse.transaction():
        before = update_mart(warehouse)
    for _ in range(2):
        with warehouse.transaction():
            update_star(warehouse, load_date)
            update_mart(warehouse)
    after = warehouse.read(MART).selectExpr(
        "year_actual", "true AS is_after", "gross_income"
    )
    yearly_totals = (
        after.union(before.selectExpr("year_actual", "false", "NULL"))
        .groupBy("year_actual")
        .agg(
            expr("count_if(NOT is_after) AS rows_before"),
            expr("count_if(is_after) AS rows_after"),
            money_sum("gross_income").alias("gross_income"),
        )
    )
    return yearly_totals.selectExpr(
        "year_actual",
        "rows_before",
        "rows_after - rows_before AS rows_added",
        "rows_after",
        "rows_after > rows_before AS is_changed",
        "gross_income",
    )


@built_once
def _derived_columns() -> dict[str, Column]:
    epoch = epoch_seconds(col("datetime"))
    return {
        "datetime": from_epoch_seconds(epoch),
        "epoch": epoch,
        "hour": hour("datetime"),
        "minute": minute("datetime"),
        **derive_amounts(col("unit_price"), col("quantity")),
    }


@built_once
def _rounded_columns() -> dict[str, Column]:
    return {
        name: round_to_mart_type(name, col(name))
        for name, data_type in MART_COLUMNS.items()
        if data_type.startswith("decimal")
    }
