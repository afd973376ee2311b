"""Warehouse integrity checks: key constraints, cross-layer reconciliation and SCD2 history audits."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, to_json

from tillhouse.operators.constraints import (
    find_foreign_key_violations,
    find_primary_key_violations,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import single_partition_if_tiny
from tillhouse.operators.timelines import audit_histories
from tillhouse.plans.dimensions import STACKED_SCD2_CONFIG, read_stacked_dimensions
from tillhouse.plans.mart import get_calendar, read_mart_sales
from tillhouse.schemas import (
    DIMENSIONS,
    LOOKUP_KINDS,
    NATURAL_IDS,
    OPEN_END_DATE,
    STAR_TABLES,
)
from tillhouse.sources.warehouse import open_tables

# Unique constraints, as (table, key columns, row filter).
UNIQUE_KEYS = [
    ("nds_lookup", ("kind", "id"), "true"),
    ("nds_lookup", ("kind", "value"), "true"),
    ("nds_branch", ("branch", "city_id"), "true"),
    ("nds_sales", ("invoice_id",), "true"),
    ("fact_sales", ("invoice_id",), "true"),
    *((table, ("id",), "true") for table in ("nds_branch", *STAR_TABLES)),
    *(
        (f"dim_{name}", (f"{name}_id",), f"end_ts = DATE '{OPEN_END_DATE}'")
        for name in DIMENSIONS
    ),
]

# Conditions that values must meet to fit the narrow column types of a downstream mart.
NARROW_TYPE_CHECKS = {
    "id": "id BETWEEN -32768 AND 32767",
    "quantity": "quantity BETWEEN -128 AND 127",
    "rating": "abs(rating) < 10",
    "unit_price": "abs(unit_price) < 100",
    **{
        name: f"abs({name}) < 10000"
        for name in ("tax", "total", "cogs", "gross_income")
    },
}


def unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the UNIQUE_KEYS values that are duplicated or contain nulls, as JSON, with their row counts."""
    tables = open_tables(spark, folder)

    def find_violations(
        table: str, key_columns: tuple[str, ...], row_filter: str
    ) -> DataFrame:
        return find_primary_key_violations(
            single_partition_if_tiny(tables.read(table)).filter(row_filter), key_columns
        ).select(
            lit(table).alias("table_name"),
            to_json(struct(*key_columns), {"ignoreNullFields": "false"}).alias(
                "key_value"
            ),
            "row_count",
        )

    return reduce(
        DataFrame.union, (find_violations(*constraint) for constraint in UNIQUE_KEYS)
    )


def nds_foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphaned foreign keys in the normalised layer, with the number of referencing rows."""
    tables = open_tables(spark, folder)
    branches = tables.read("nds_branch")
    stack_args = ", ".join(
        f"'nds_sales', '{column}', {column}" for column in NATURAL_IDS.values()
    )
    foreign_keys = tables.read("nds_sales").selectExpr(
        f"stack({len(NATURAL_IDS)}, {stack_args})"
    )
    foreign_keys = foreign_keys.union(
        branches.selectExpr("'nds_branch'", "'city_id'", "city_id")
    )
    parent_keys = (
        tables.read("nds_lookup")
        .filter(col("kind").isin(*LOOKUP_KINDS))
        .selectExpr(
            "if(kind = 'city', 'nds_branch', 'nds_sales')",
            "if(kind = 'city', 'city_id', kind)",
            "id",
        )
        .union(branches.selectExpr("'nds_sales'", "'branch_id'", "id"))
    )
    key_columns = ["table_name", "column_name", "missing_id"]
    return find_foreign_key_violations(
        foreign_keys.toDF(*key_columns), parent_keys.toDF(*key_columns), key_columns
    )


def fact_foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return null or orphaned foreign keys in the fact table. The mart excludes exactly these facts."""
    tables = open_tables(spark, folder)
    dimensions = {
        "date": get_calendar(tables),
        **{f"{name}_id": tables.read(f"dim_{name}") for name in DIMENSIONS},
    }
    facts = tables.read("fact_sales")
    for column, dimension in dimensions.items():
        facts = lookup_join(
            facts, dimension, {column: "id"}, {f"found_{column}": "id"}, "left"
        )
    stack_args = ", ".join(
        f"'{column}', bigint({column}), found_{column} IS NULL" for column in dimensions
    )
    return (
        facts.filter(" OR ".join(f"found_{column} IS NULL" for column in dimensions))
        .selectExpr(
            "id",
            "invoice_id",
            f"stack({len(dimensions)}, {stack_args}) AS (column_name, key_value, is_faulty)",
        )
        .filter("is_faulty")
        .withColumn("problem", expr("if(key_value IS NULL, 'null', 'orphan')"))
        .select("id", "column_name", "invoice_id", "problem", "key_value")
    )


def nds_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each invoice between the normalised layer and the fact table.

    The tables are unioned and aggregated once rather than joined: an invoice's rows match on a column
    if its min and max are equal and it is null in either all of the rows or none.
    """
    tables = open_tables(spark, folder)
    compare_columns = ("datetime", "unit_price", "quantity", "rating")
    facts = tables.read("fact_sales").select("id", "invoice_id", *compare_columns)
    combined = facts.unionByName(
        tables.read("nds_sales").select("invoice_id", *compare_columns),
        allowMissingColumns=True,
    )
    has_mismatch = " OR ".join(
        f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in compare_columns
    )
    status_sql = f"""CASE WHEN count(id) = 0 THEN 'not_loaded'
                      WHEN count(id) = count(*) THEN 'fact_only'
                      WHEN {has_mismatch} THEN 'differs'
                      WHEN count(id) > 1 THEN 'repeated'
                      ELSE 'equal' END AS status"""
    return (
        combined.filter("invoice_id IS NOT NULL")
        .groupBy("invoice_id")
        .agg(
            expr(status_sql),
            expr("count(id) AS fact_rows"),
            expr("min(id) AS first_fact_id"),
        )
    )


def scd2_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit SCD2 versions for overlaps, gaps, duplicates and incorrect flags, per dimension and natural id."""
    versions = single_partition_if_tiny(
        read_stacked_dimensions(open_tables(spark, folder))
    )
    return audit_histories(
        versions.filter("natural_id IS NOT NULL"), STACKED_SCD2_CONFIG
    )


def mart_narrow_type_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report the overflow count, null count and value range of each mart column in NARROW_TYPE_CHECKS."""
    aggregations = (
        expr(
            f"""struct(count_if(NOT ({in_range})) AS unfit_rows, count(*) - count({name}) AS null_rows,
                       double(min({name})) AS min_value, double(max({name})) AS max_value) AS {name}"""
        )
        for name, in_range in NARROW_TYPE_CHECKS.items()
    )
    column_stats = (
        read_mart_sales(spark, folder)
        .agg(*aggregations)
        .unpivot([], list(NARROW_TYPE_CHECKS), "column_name", "finding")
    )
    return column_stats.select("column_name", "finding.*")
