"""Recover rejected sales whose errors can be corrected unambiguously."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_replace, when

from tillhouse.functions.money import derive_amounts
from tillhouse.operators.sizing import broadcast_if_small
from tillhouse.operators.validation import convert_rows
from tillhouse.plans.staging import SALE_RULES, valid_sales
from tillhouse.schemas import SALE_FIELDS
from tillhouse.sources.scratch import pin
from tillhouse.sources.tables import TableSource
from tillhouse.sources.warehouse import open_tables

# Regex pattern and replacement per field. Each pattern matches only strings that fail type conversion.
REPAIR_RULES = {
    # Decimal comma. Skipped when three digits follow, since it could be a thousands separator.
    **dict.fromkeys(
        ("unit_price", "rating"), (r"\A\s*([+-]?\d+),(\d\d?)\s*\z", "$1.$2")
    ),
    # Integer with a zero fractional part.
    "quantity": (r"\A\s*([+-]?\d+)\.0+\s*\z", "$1"),
    # Day-first date, unambiguous because the first number is too large to be a month.
    "date": (r"\A\s*(1[3-9]|2\d|3[01])/(\d\d?)/(\d{4})\s*\z", "$2/$1/$3"),
}


def repair_rows(raw: DataFrame) -> DataFrame:
    """Apply REPAIR_RULES and recompute source amounts that are missing or unparseable.

    The warehouse recomputes those amounts anyway. All other values are left unchanged.
    """
    repaired = raw.withColumns(
        {name: regexp_replace(name, *rule) for name, rule in REPAIR_RULES.items()}
    )
    derived = derive_amounts(
        SALE_RULES.converted("unit_price"), SALE_RULES.converted("quantity")
    )
    derived["gross_margin_percentage"] = derived.pop("gross_margine_percentage")

    def recompute_if_invalid(name: str) -> Column:
        recomputed = derived[name].try_cast("decimal(18,4)").cast("string")
        return when(SALE_RULES.converted(name).isNull(), recomputed).otherwise(
            col(name)
        )

    return repaired.withColumns({name: recompute_if_invalid(name) for name in derived})


def get_repaired_rejects(tables: TableSource) -> DataFrame:
    """Return the first raw row that is valid after repair for each invoice that has no valid row.

    The result has the raw_sales schema and can be loaded as a batch.
    """
    raw = tables.read("raw_sales").select("row_id", "load_date", *SALE_FIELDS)
    validation_results = convert_rows(raw, SALE_RULES).select(
        "invoice_id", "is_complete"
    )
    invoices = validation_results.union(
        tables.read("nds_sales").selectExpr("invoice_id", "true")
    ).groupBy("invoice_id")
    missing = pin(
        invoices.agg(expr("any(is_complete) AS is_known"))
        .filter("NOT is_known")
        .select("invoice_id")
    )
    is_missing = SALE_RULES.converted("invoice_id") == col("missing_id")
    candidates = pin(
        repair_rows(
            raw.join(
                broadcast_if_small(missing.toDF("missing_id")), is_missing, "left_semi"
            )
        )
    )
    return candidates.join(valid_sales(candidates, fields=()), "row_id", "left_semi")


def recoverable_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return corrected raw rows for the repairable sales that are missing from the warehouse."""
    return get_repaired_rejects(open_tables(spark, folder))
