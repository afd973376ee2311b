"""Roll back faulty loads across all layers.

Only folders containing a deleted row are rewritten; in the mart, only the affected year partitions.
Reference rows and dimension versions are preserved, as are the ids and keys of all other sales.
"""

import re
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, input_file_name, regexp_extract

from tillhouse.operators.keys import deduplicate_keep_first
from tillhouse.operators.sizing import broadcast_if_small
from tillhouse.operators.validation import UNIQUE_VIOLATION
from tillhouse.plans.etl import run_incremental_load
from tillhouse.plans.mart import MART, sort_for_write
from tillhouse.plans.staging import SALE_RULES
from tillhouse.plans.star import DEFAULT_LOAD_DATE, LAST_ADOPTED_FACT_MARK
from tillhouse.schemas import RAW_ARRIVAL_ORDER, SALE_TEXT_COLUMNS
from tillhouse.sources.scratch import pin
from tillhouse.sources.warehouse import Warehouse, read_table, create_working_copy

# Matches the part folder segment in both file and folder paths. Adopted folders have no such segment.
_PART_FOLDER_PATTERN = r"/part=[0-9a-f]{32}(/\w+=\w+)?"

# Splits a DataFrame into (rows to delete, rows to keep).
SplitFunction = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def roll_back_loads(
    warehouse: Warehouse, first_day: date, last_day: date, load_date: date
) -> None:
    """Delete the data loaded from `first_day` to `last_day` inclusive. Idempotent; requires a transaction.

    If an invoice's valid row is deleted, its first remaining row in raw_sales that was rejected only as a
    duplicate is promoted. Dimension versions created for promoted rows are effective from `load_date`.
    """
    run_incremental_load(warehouse, load_date)
    in_rollback_range = col("load_date").between(first_day, last_day)
    deleted_invoices = pin(
        warehouse.read("valid_sales").filter(in_rollback_range).select("invoice_id")
    )
    duplicates = warehouse.read("errors").filter(
        (col("sql_state") == UNIQUE_VIOLATION) & ~in_rollback_range
    )
    candidates = duplicates.select(
        *RAW_ARRIVAL_ORDER, SALE_RULES.converted("invoice_id").alias("invoice_id")
    )
    replacements, _ = _split_by_keys(
        deleted_invoices,
        deduplicate_keep_first(candidates, ["invoice_id"], RAW_ARRIVAL_ORDER),
    )
    promoted = pin(
        _split_by_keys(
            pin(replacements.select(*RAW_ARRIVAL_ORDER)), warehouse.read("raw_sales")
        )[0]
    )

    for table in ("delivered_files", "refused_files", "raw_sales", "valid_sales"):
        _delete_rows(warehouse, table, partial(_split_by_condition, in_rollback_range))
    resolved_errors = (
        warehouse.read("errors")
        .filter(in_rollback_range)
        .select(*RAW_ARRIVAL_ORDER)
        .union(promoted.select(*RAW_ARRIVAL_ORDER))
    )
    _delete_rows(warehouse, "errors", partial(_split_by_keys, pin(resolved_errors)))
    for table in ("nds_sales", "quarantined_sales"):
        _delete_rows(warehouse, table, partial(_split_by_keys, deleted_invoices))
    warehouse.split_by_partition(MART)
    for table in ("fact_sales", MART):
        _delete_rows(
            warehouse,
            table,
            partial(
                _split_loaded_facts,
                deleted_invoices,
                warehouse.marks.get(LAST_ADOPTED_FACT_MARK, 0),
            ),
        )
    if not promoted.isEmpty():
        run_incremental_load(warehouse, load_date, promoted)


def etl_withdraw_load(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2022, 7, 1),
    last_day: date = date(2022, 7, 31),
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Load the folder's raw_sales, roll back the loads in a date range, and return the resulting mart sales.

    Each sale has its raw `row_id` and an `is_promoted` flag, true if it was a duplicate of a rolled-back row.
    """
    warehouse = create_working_copy(spark)
    with warehouse.transaction():
        warehouse.append("raw_sales", read_table(spark, folder, "raw_sales"))
        run_incremental_load(warehouse, load_date)
    is_promoted = (col("id") > warehouse.last_id("fact_sales")).alias("is_promoted")
    with warehouse.transaction():
        roll_back_loads(warehouse, first_day, last_day, load_date)
    sales = warehouse.read(MART).join(
        warehouse.read("valid_sales").select("invoice_id", "row_id"), "invoice_id"
    )
    return sales.select(
        "invoice_id",
        "row_id",
        "date",
        *SALE_TEXT_COLUMNS,
        "quantity",
        "total",
        is_promoted,
    )


def _split_by_condition(goes: Column, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.filter(goes), rows.filter(~goes.eqNullSafe(True))


def _split_by_keys(keys: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    lookup = broadcast_if_small(keys)
    return rows.join(lookup, keys.columns, "left_semi"), rows.join(
        lookup, keys.columns, "left_anti"
    )


def _split_loaded_facts(
    invoices: DataFrame, last_adopted_id: int, rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split facts by `invoices`, always keeping adopted facts since they did not come from a rolled-back row."""
    lookup = broadcast_if_small(invoices.toDF("lost"))
    should_delete = expr(f"invoice_id = lost AND id > {last_adopted_id}")
    return rows.join(lookup, should_delete, "left_semi"), rows.join(
        lookup, should_delete, "left_anti"
    )


def _delete_rows(warehouse: Warehouse, table: str, split: SplitFunction) -> None:
    rows_to_delete, _ = split(
        warehouse.read(table).withColumn("file", input_file_name())
    )
    # Collects at most one folder name per table path to the driver.
    affected_folders = {
        name
        for (name,) in rows_to_delete.select(
            regexp_extract("file", _PART_FOLDER_PATTERN, 0)
        )
        .distinct()
        .collect()
    }

    def is_affected(path: str) -> bool:
        return (
            match[0] if (match := re.search(_PART_FOLDER_PATTERN, path)) else ""
        ) in affected_folders

    def get_remaining_rows(rows: DataFrame) -> DataFrame:
        _, rows_to_keep = split(rows)
        return (
            sort_for_write(rows_to_keep.repartitionByRange("date", "id"))
            if table == MART
            else rows_to_keep
        )

    warehouse.rewrite(
        table,
        set(filter(is_affected, warehouse.paths(table))),
        get_remaining_rows,
        same_rows=False,
    )
