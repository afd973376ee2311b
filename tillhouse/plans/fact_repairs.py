"""Repair and correct an existing fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillhouse.functions.calendar import in_calendar
from tillhouse.functions.times import date_key
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import (
    broadcast_if_small,
    single_partition_if_tiny,
    materialise_if_large,
)
from tillhouse.operators.timelines import (
    index_periods,
    build_effective_periods,
    lookup_version_as_of,
)
from tillhouse.plans.dimensions import (
    STACKED_SCD2_CONFIG,
    UNKNOWN_MEMBER_ID,
    read_stacked_dimensions,
)
from tillhouse.plans.normalised import MEASURES
from tillhouse.schemas import DIMENSIONS
from tillhouse.sources.scratch import pin
from tillhouse.sources.warehouse import Warehouse, open_tables, create_working_copy


def remove_reloaded_facts(warehouse: Warehouse) -> DataFrame:
    """Deduplicate facts by invoice_id, keeping the lowest id. All facts with a null invoice_id are kept.

    Returns the rows appended to fact_repairs: each retained fact that had duplicates, with the number
    removed. The next mart update detects that the fact table was replaced and rebuilds the mart.
    """
    facts = warehouse.read("fact_sales")
    by_invoice = facts.filter("invoice_id IS NOT NULL").groupBy("invoice_id")
    duplicate_invoices = by_invoice.agg(
        F.expr("min(id) AS id"), F.expr("count(*) - 1 AS removed_rows")
    ).filter("removed_rows > 0")
    repairs = warehouse.append("fact_repairs", duplicate_invoices)
    joined = lookup_join(
        facts, repairs, {"invoice_id": "invoice_id"}, {"kept_id": "id"}, "left"
    )
    warehouse.replace("fact_sales", joined.filter("kept_id IS NULL OR kept_id = id"))
    return repairs


def apply_edits(warehouse: Warehouse) -> DataFrame:
    """Update facts with the current timestamp, price, quantity and rating of their sale in nds_sales.

    Loads skip invoices already in the fact table, so later edits do not propagate automatically. Edits
    that would move a sale outside the calendar are ignored, and a fact keeps its date unless its
    timestamp changes, so no fact drops out of the mart. Returns the rows appended to fact_edits.
    """
    facts = warehouse.read("fact_sales")
    editable_columns = ("datetime", *MEASURES)
    sales = warehouse.read("nds_sales").filter(
        coalesce(in_calendar(col("datetime")), lit(True))
    )
    source_values = sales.select("invoice_id", struct(*editable_columns).alias("sale"))
    joined = lookup_join(
        facts, source_values, {"invoice_id": "invoice_id"}, {"sale": "sale"}
    )
    stale_facts = joined.filter(
        " OR ".join(f"{name} IS DISTINCT FROM sale.{name}" for name in editable_columns)
    )
    has_new_time = F.expr(
        "sale.datetime IS NOT NULL AND sale.datetime IS DISTINCT FROM datetime"
    )
    new_date_key = when(has_new_time, date_key(col("sale.datetime"))).otherwise(
        col("date")
    )
    changes = {
        "date": new_date_key,
        **{name: col(f"sale.{name}") for name in editable_columns},
    }
    corrected = warehouse.append("fact_edits", stale_facts.withColumns(changes))
    unchanged = facts.join(
        broadcast_if_small(corrected.select("id")), "id", "left_anti"
    )
    warehouse.replace("fact_sales", unchanged.unionByName(corrected))
    return corrected


def fact_apply_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate edits from the folder's nds_sales to a copy of its fact_sales; return the corrected facts."""
    warehouse = create_working_copy(spark, folder, ["nds_sales", "fact_sales"])
    with warehouse.transaction():
        return apply_edits(warehouse)


def fact_remove_reloaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate a copy of the folder's fact_sales after a repeated load; return it with `removed_rows`."""
    warehouse = create_working_copy(spark, folder, ["fact_sales"])
    with warehouse.transaction():
        repairs = remove_reloaded_facts(warehouse)
    facts = lookup_join(
        warehouse.read("fact_sales"),
        repairs,
        {"id": "id"},
        {"removed_rows": "removed_rows"},
        "left",
    )
    return facts.fillna({"removed_rows": 0})


def fact_point_in_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each fact's dimension keys as of its sale date rather than its load date.

    Late-arriving facts were keyed to the version current at load time. If no version was effective
    on the sale date, the unknown member's key is used. `changed_keys` counts the keys that differ.
    """
    tables = open_tables(spark, folder)
    versions = single_partition_if_tiny(read_stacked_dimensions(tables))
    period_index = pin(
        index_periods(
            build_effective_periods(versions, STACKED_SCD2_CONFIG.key),
            STACKED_SCD2_CONFIG.key,
        )
    )
    facts = tables.read("fact_sales").selectExpr(
        "id", "date(datetime) AS day", *(f"{name}_id" for name in DIMENSIONS)
    )
    for name in DIMENSIONS:
        natural_key_col = f"{name}_member"
        facts = lookup_join(
            facts,
            tables.read(f"dim_{name}"),
            {f"{name}_id": "id"},
            {natural_key_col: f"{name}_id"},
            "left",
        )
        periods = materialise_if_large(period_index.filter(f"dimension = '{name}'"))
        facts = lookup_version_as_of(
            facts, periods, {natural_key_col: "natural_id"}, "day", name
        )
    key_exprs = {
        f"{name}_id": f"coalesce({name}, {UNKNOWN_MEMBER_ID})" for name in DIMENSIONS
    }
    change_count_expr = " + ".join(
        f"int({expr} IS DISTINCT FROM {key_col})" for key_col, expr in key_exprs.items()
    )
    return facts.selectExpr(
        "id",
        *(f"{expr} AS {key_col}" for key_col, expr in key_exprs.items()),
        f"{change_count_expr} AS changed_keys",
    )
