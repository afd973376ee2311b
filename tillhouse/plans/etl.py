"""ETL orchestration: a resumable full refresh from CSV files, rerunnable batch loads and individual steps."""

import logging
from collections.abc import Callable
from contextlib import suppress
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.calendar import build_calendar
from tillhouse.plans.dimensions import build_unknown_member
from tillhouse.plans.landing import land_files
from tillhouse.plans.mart import MART, update_mart
from tillhouse.plans.normalised import update_normalised
from tillhouse.plans.staging import update_staging, validate_batch
from tillhouse.plans.star import DEFAULT_LOAD_DATE, update_star
from tillhouse.schemas import (
    DIMENSION_TABLES,
    LOOKUP_KINDS,
    NORMALISED_TABLES,
    SALE_TEXT_COLUMNS,
    STAR_TABLES,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import (
    FINISHED_STEPS,
    IncompleteRefreshError,
    Warehouse,
    read_table,
    create_working_copy,
)

log = logging.getLogger(__name__)

# Load steps in execution order, each mapped to (target table, reject table).
STEPS = {
    "load_csv": ("raw_sales", "refused_files"),
    "validate_sales": ("valid_sales", "errors"),
    "load_nds": ("nds_sales", None),
    "load_dwh": ("fact_sales", "quarantined_sales"),
    "load_mart": (MART, None),
}

LandingFunction = Callable[[Warehouse], DataFrame]


def initialise(warehouse: Warehouse) -> None:
    """Create the calendar and dimensions if missing, seeding each dimension with its unknown member."""
    spark = warehouse.spark

    def create_table(table: str) -> None:
        warehouse.replace(
            table,
            (
                build_calendar(spark)
                if table == "dim_calendar"
                else build_unknown_member(spark, table)
            ),
        )

    missing_tables = [
        table
        for table in ("dim_calendar", *DIMENSION_TABLES)
        if not warehouse.has(table)
    ]
    run_concurrently(spark, *(partial(create_table, table) for table in missing_tables))


def full_refresh(
    warehouse: Warehouse,
    landing_fn: LandingFunction,
    load_date: date,
    resume: bool = False,
    should_stop: Callable[[str], bool] = lambda step: False,
) -> None:
    """Drop all tables and rebuild every layer from the records that `landing_fn` writes to raw_sales.

    Each step commits atomically with its completion marker. With `resume`, an interrupted refresh
    restarts at the first unfinished step. `should_stop` is called before each step commits; if it
    returns True, the step is rolled back and IncompleteRefreshError is raised.
    """

    def recreate_tables() -> None:
        warehouse.drop_all()
        initialise(warehouse)

    steps = {
        "recreate": recreate_tables,
        "land": lambda: landing_fn(warehouse),
        "validate": lambda: update_staging(warehouse),
        "normalise": lambda: update_normalised(warehouse),
        "load_facts": lambda: update_star(warehouse, load_date),
        "load_mart": lambda: update_mart(warehouse),
    }
    warehouse.reload()
    finished_steps = warehouse.marks.get(FINISHED_STEPS, []) if resume else []
    for name, step in steps.items():
        if name in finished_steps:
            continue
        log.info("Full refresh of %s: %s", warehouse.root, name)
        with warehouse.transaction():
            step()
            if should_stop(name):
                raise IncompleteRefreshError(
                    f"The refresh of {warehouse.root} was stopped during {name}."
                )
            finished_steps = [*finished_steps, name]
            warehouse.marks[FINISHED_STEPS] = (
                finished_steps if len(finished_steps) < len(steps) else []
            )


def run_incremental_load(
    warehouse: Warehouse, load_date: date, raw_sales: DataFrame | None = None
) -> None:
    """Load pending rows from every layer, then `raw_sales`, through to the mart. Requires a transaction."""

    def load_valid_sales() -> None:
        run_concurrently(
            warehouse.spark,
            partial(initialise, warehouse),
            partial(update_normalised, warehouse),
        )
        update_star(warehouse, load_date)
        update_mart(warehouse)

    warehouse.require_complete()
    update_staging(warehouse)
    if raw_sales is None:
        load_valid_sales()
    else:
        validate_batch(warehouse, raw_sales, meanwhile=load_valid_sales)


def load_batch(warehouse: Warehouse, raw_sales: DataFrame, load_date: date) -> None:
    """Load raw rows into all layers in a single commit. Reloading the same rows only adds error records."""
    with warehouse.transaction():
        run_incremental_load(warehouse, load_date, raw_sales)


def run_step(
    warehouse: Warehouse,
    step: str,
    load_date: date,
    landing_fn: LandingFunction | None = None,
) -> None:
    """Run one of STEPS in its own transaction, as a scheduler would.

    The first step calls `landing_fn`. The others process only pending rows, so they are idempotent.
    """

    def load_star() -> None:
        initialise(warehouse)
        update_star(warehouse, load_date)

    step_functions = {
        "load_csv": lambda: landing_fn(warehouse),
        "validate_sales": lambda: update_staging(warehouse),
        "load_nds": lambda: update_normalised(warehouse),
        "load_dwh": load_star,
        "load_mart": lambda: update_mart(warehouse),
    }
    with warehouse.transaction():
        warehouse.require_complete()
        step_functions[step]()


def get_table_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the `row_count` of each table built by a full refresh, counting each lookup kind separately."""
    tables = (
        "raw_sales",
        "valid_sales",
        "errors",
        "nds_branch",
        "nds_sales",
        "dim_calendar",
        *STAR_TABLES,
        MART,
    )
    weighted_dfs = [
        warehouse.read(table).selectExpr(f"'{table}' AS table_name", "1 AS weight")
        for table in tables
    ]
    weighted_dfs.append(warehouse.read("nds_lookup").selectExpr("'nds_' || kind", "1"))
    table_names = lit([*tables, *(f"nds_{kind}" for kind in LOOKUP_KINDS)])
    weighted_dfs.append(
        warehouse.spark.tvf.explode(table_names).withColumn("weight", lit(0))
    )
    return (
        reduce(DataFrame.union, weighted_dfs)
        .groupBy("table_name")
        .agg(F.sum("weight").alias("row_count"))
    )


def etl_full_refresh(
    spark: SparkSession, folder: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Build a complete warehouse from the folder's sales_files and return its mart."""
    warehouse = create_working_copy(spark)
    full_refresh(
        warehouse,
        partial(land_files, files=read_table(spark, folder, "sales_files")),
        load_date,
    )
    return warehouse.read(MART)


def etl_restart_after_stop(
    spark: SparkSession, folder: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Exercise recovery: stop a full refresh during the fact load, resume it and return table row counts."""
    warehouse = create_working_copy(spark)
    landing_fn = partial(land_files, files=read_table(spark, folder, "sales_files"))
    with suppress(IncompleteRefreshError):
        full_refresh(
            warehouse,
            landing_fn,
            load_date,
            should_stop=lambda step: step == "load_facts",
        )
    reopened = Warehouse(spark, warehouse.root)
    full_refresh(reopened, landing_fn, load_date, resume=True)
    return get_table_row_counts(reopened)


def etl_incremental_load(
    spark: SparkSession, folder: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Load the folder's raw_sales twice into a copy of its warehouse; return the newly inserted sales."""
    warehouse = create_working_copy(spark, folder, [*NORMALISED_TABLES, *STAR_TABLES])
    last_existing_id = warehouse.last_id("fact_sales")
    for _ in range(2):
        load_batch(warehouse, read_table(spark, folder, "raw_sales"), load_date)
    measures = ("unit_price", "quantity", "total", "gross_income", "rating")
    new_sales = warehouse.read(MART).filter(col("id") > last_existing_id)
    return new_sales.select(
        "id", "invoice_id", "date", "datetime", *SALE_TEXT_COLUMNS, *measures
    )


def etl_single_steps(
    spark: SparkSession,
    folder: str,
    second_from: date = date(2022, 1, 1),
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Load the folder's sales_files in two batches, step by step, and return an audit log of the ten steps.

    Each entry counts the rows `written` and `refused` by the step, and those `stored` in its table afterwards.
    """
    root = create_working_copy(spark).root
    files = read_table(spark, folder, "sales_files")
    is_first_batch = col("load_date") < second_from
    entries = []
    for batch_no, batch_files in enumerate(
        [files.filter(is_first_batch), files.filter(~is_first_batch)], 1
    ):
        for step, (table, reject_table) in STEPS.items():
            before = Warehouse(spark, root)
            after = Warehouse(spark, root)
            run_step(after, step, load_date, partial(land_files, files=batch_files))
            # Each row's contribution to the written, refused and stored counts.
            weighted_dfs = [
                (spark.range(1), "0, 0, 0"),
                (after.read(table), "1, 0, 1"),
                (before.read(table), "-1, 0, 0"),
            ]
            if reject_table:
                weighted_dfs += [
                    (after.read(reject_table), "0, 1, 0"),
                    (before.read(reject_table), "0, -1, 0"),
                ]
            entries += [
                df.selectExpr(str(batch_no), f"'{step}'", *weights.split(","))
                for df, weights in weighted_dfs
            ]
    count_columns = ("written", "refused", "stored")
    log_rows = reduce(DataFrame.union, entries).toDF("delivery", "step", *count_columns)
    return log_rows.groupBy("delivery", "step").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
