"""Validate raw rows into the typed valid_sales table and the error table. Invalid rows never fail a load."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tillhouse.functions.conversions import DATE, DOUBLE, INTEGER, TIME, text_type
from tillhouse.functions.times import combine_date_time, format_time
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.validation import (
    ValidationRules,
    explain_faults,
    get_rejected_rows,
    validate_and_deduplicate,
    get_valid_rows,
)
from tillhouse.schemas import RAW_ARRIVAL_ORDER, SALE_FIELDS, TABLE_SCHEMAS
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import pin
from tillhouse.sources.warehouse import Warehouse, read_table, create_working_copy

# Target type per field. Strings are truncated to the given length; codes also have trailing spaces trimmed.
SALE_RULES = ValidationRules(
    fields={
        "invoice_id": text_type(11, trim=True),
        "branch": text_type(1, trim=True),
        "city": text_type(20),
        "customer_type": text_type(10),
        "gender": text_type(10),
        "product_line": text_type(255),
        "unit_price": DOUBLE,
        "quantity": INTEGER,
        "tax": DOUBLE,
        "total": DOUBLE,
        "date": DATE,
        "time": TIME,
        "payment": text_type(32),
        "cogs": DOUBLE,
        "gross_margin_percentage": DOUBLE,
        "gross_income": DOUBLE,
        "rating": DOUBLE,
    },
    key="invoice_id",
    arrival=RAW_ARRIVAL_ORDER,
)

SALE_NON_KEY_FIELDS = tuple(name for name in SALE_FIELDS if name != SALE_RULES.key)


def sale_timestamp() -> Column:
    """Combine the date and time of a valid sale into a timestamp."""
    return combine_date_time(col("date"), col("time"))


def valid_sales(
    raw: DataFrame,
    fields: Sequence[str] = SALE_NON_KEY_FIELDS,
    taken: DataFrame | None = None,
) -> DataFrame:
    """Return the first valid row of each invoice not in `taken`, with its arrival order columns and `fields`."""
    return get_valid_rows(raw, SALE_RULES, fields, taken)


def validate_batch(
    warehouse: Warehouse, raw: DataFrame, meanwhile: Callable[[], None] = lambda: None
) -> DataFrame:
    """Append each raw row to valid_sales or to errors, and return the new valid rows.

    Invoices already in the warehouse are rejected as duplicates, so reloading a batch adds only errors.
    The `meanwhile` callback runs after the valid rows are stored, concurrently with the error write.
    """
    validated = validate_and_deduplicate(
        raw, SALE_RULES, SALE_NON_KEY_FIELDS, _get_existing_invoices(warehouse)
    )
    is_valid = isnull("sql_state")
    # The values of rejected rows are never read, so null them out before writing.
    masked_columns = {name: when(is_valid, col(name)) for name in SALE_NON_KEY_FIELDS}
    valid, invalid = warehouse.append_where(
        "valid_sales", validated.withColumns(masked_columns), is_valid
    )
    run_concurrently(
        warehouse.spark,
        lambda: _append_errors(
            warehouse, get_rejected_rows(raw, valid, invalid, SALE_RULES)
        ),
        meanwhile,
    )
    return valid.select(*TABLE_SCHEMAS["valid_sales"])


def update_staging(warehouse: Warehouse) -> None:
    """Validate the rows that have landed in raw_sales since the last call."""
    if unread := warehouse.unread("raw_sales", "valid_sales"):
        validate_batch(warehouse, unread.rows)
        warehouse.mark_read("raw_sales", "valid_sales")


def validate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the folder's raw_sales into an empty warehouse and return the valid rows."""
    warehouse = create_working_copy(spark)
    with warehouse.transaction():
        valid = validate_batch(warehouse, read_table(spark, folder, "raw_sales"))
    return valid.drop("load_date").withColumn("time", format_time(col("time")))


def validation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the error table for the folder's raw_sales, without keeping the valid rows."""
    warehouse = create_working_copy(spark)
    raw = read_table(spark, folder, "raw_sales")
    with warehouse.transaction():
        validated = pin(validate_and_deduplicate(raw, SALE_RULES, fields=()))
        valid = validated.filter("sql_state IS NULL")
        invalid = validated.filter("sql_state IS NOT NULL")
        errors = _append_errors(
            warehouse, get_rejected_rows(raw, valid, invalid, SALE_RULES)
        )
    return errors.drop("load_date")


def _get_existing_invoices(warehouse: Warehouse) -> DataFrame:
    """Return the invoice ids in the normalised layer, plus those of valid sales not yet loaded into it."""
    normalised = warehouse.read("nds_sales").select("invoice_id")
    unread = warehouse.unread("valid_sales", "nds_sales")
    return normalised.union(unread.rows.select("invoice_id")) if unread else normalised


def _append_errors(warehouse: Warehouse, rejected: DataFrame) -> DataFrame:
    numbered = add_row_numbers(pin(rejected), RAW_ARRIVAL_ORDER).withColumn(
        "id", col("id") + warehouse.last_id("errors")
    )
    return warehouse.append(
        "errors",
        explain_faults(numbered, SALE_RULES).withColumnRenamed("raw_key", "invoice_id"),
    )
