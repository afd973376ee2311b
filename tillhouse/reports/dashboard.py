"""Queries for the ten sales dashboard charts, individually or combined, and the heat map as a pivot table.

Each report takes a folder containing a mart or a star schema. Strings are grouped exactly as stored,
nulls form their own group, and returns are included with their negative amounts.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tillhouse.functions.money import MONEY_SUM_TYPE, money_sum
from tillhouse.plans.mart import read_mart_sales
from tillhouse.sources.warehouse import Warehouse, create_working_copy


class Chart(NamedTuple):
    """A chart definition: its dashboard tab, the mart columns to group by, and the measure to aggregate."""

    tab: str
    keys: tuple[str, ...]
    measure: str


CHARTS = {
    "total_gross_income": Chart("overview", (), "gross_income"),
    "gross_income_by_week": Chart("overview", ("first_day_of_week",), "gross_income"),
    "total_items_sold": Chart("overview", (), "quantity"),
    "quantity_by_product_line": Chart("overview", ("product_line",), "quantity"),
    "gross_income_by_week_product_line": Chart(
        "overview", ("first_day_of_week", "product_line"), "gross_income"
    ),
    "total_by_gender_customer_type": Chart(
        "stats", ("gender", "customer_type"), "total"
    ),
    "total_by_gender_payment": Chart("stats", ("gender", "payment"), "total"),
    "total_by_payment_product_line": Chart(
        "stats", ("payment", "product_line"), "total"
    ),
    "purchases_by_hour": Chart("stats", ("hour",), "purchases"),
    "purchases_by_day_of_week": Chart("stats", ("day_of_week",), "purchases"),
}

# Payment methods that get their own column in the matrix, keyed by column name.
MAIN_PAYMENTS = {
    "cash": "Cash",
    "debit_card": "Debit card",
    "credit_card": "Credit card",
}


def measure(name: str) -> Column:
    """Return the aggregate for a measure: the row count for `purchases`, otherwise the sum of column `name`."""
    if name == "purchases":
        return count("*").alias(name)
    return (F.sum(name) if name == "quantity" else money_sum(name)).alias(name)


def chart(sales: DataFrame, name: str) -> DataFrame:
    """Aggregate the given mart rows for the named chart in CHARTS."""
    return sales.groupBy(*CHARTS[name].keys).agg(measure(CHARTS[name].measure))


def weekly_income(sales: DataFrame) -> DataFrame:
    """Return the purchase count and gross income by week and product line."""
    return sales.groupBy("first_day_of_week", "product_line").agg(
        measure("purchases"), measure("gross_income")
    )


def compute_chart_data(sales: DataFrame) -> DataFrame:
    """Compute the data points of all CHARTS in one scan, as rows of tab, chart, label, series and amount.

    Each measure is pre-aggregated by the combined grouping keys of its charts. The charts are rolled up
    from that small result, so each sale is aggregated four times rather than ten.
    """
    keys_by_measure = defaultdict(set)
    for spec in CHARTS.values():
        keys_by_measure[spec.measure].update(spec.keys)
    all_keys = sorted(set().union(*keys_by_measure.values()))

    def build_grouping_flag(name: str) -> Column:
        conditions = (
            f"grouping({key}) = {0 if key in keys_by_measure[name] else 1}"
            for key in all_keys
        )
        return expr(" AND ".join(conditions)).alias(f"is_for_{name}")

    def build_stack_row(name: str, spec: Chart) -> str:
        label, series, *_ = (*spec.keys, "NULL", "NULL")
        amount = f"CAST({spec.measure} AS {MONEY_SUM_TYPE})"
        return f"is_for_{spec.measure}, '{spec.tab}', '{name}', string({label}), string({series}), {amount}"

    grouped = sales.groupingSets(
        [sorted(keys) for keys in keys_by_measure.values()], *all_keys
    )
    aggregated = grouped.agg(
        *map(build_grouping_flag, keys_by_measure), *map(measure, keys_by_measure)
    )
    stack_args = ", ".join(build_stack_row(name, spec) for name, spec in CHARTS.items())
    points = aggregated.selectExpr(
        f"stack({len(CHARTS)}, {stack_args}) AS (applies, tab, chart, label, series, amount)"
    )
    # Add placeholders so that single-value charts have a row even when there are no sales.
    placeholder_rows = ", ".join(
        f"('{spec.tab}', '{name}', NULL, NULL, NULL)"
        for name, spec in CHARTS.items()
        if not spec.keys
    )
    points = (
        points.filter("applies")
        .drop("applies")
        .union(sales.sparkSession.sql(f"VALUES {placeholder_rows}"))
    )
    return points.groupBy("tab", "chart", "label", "series").agg(measure("amount"))


def publish_dashboard(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Atomically replace the `dashboard` table with the chart data for `sales`."""
    with warehouse.transaction():
        return warehouse.replace("dashboard", compute_chart_data(sales))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return both dashboard tabs from a single snapshot of the folder's mart."""
    return publish_dashboard(create_working_copy(spark), read_mart_sales(spark, folder))


def total_gross_income(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross income for the whole period."""
    return chart(read_mart_sales(spark, folder), "total_gross_income")


def gross_income_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross income per week, keyed by its Monday so that weeks are not split at year boundaries."""
    return chart(read_mart_sales(spark, folder), "gross_income_by_week")


def total_items_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of items sold in the whole period."""
    return chart(read_mart_sales(spark, folder), "total_items_sold")


def quantity_by_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of items sold per product line. A renamed line appears under each of its names."""
    return chart(read_mart_sales(spark, folder), "quantity_by_product_line")


def gross_income_by_week_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross income per week and product line."""
    return chart(read_mart_sales(spark, folder), "gross_income_by_week_product_line")


def total_by_gender_customer_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return receipt totals by gender and customer type."""
    return chart(read_mart_sales(spark, folder), "total_by_gender_customer_type")


def total_by_gender_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Return receipt totals by gender and payment method."""
    return chart(read_mart_sales(spark, folder), "total_by_gender_payment")


def total_by_payment_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heat map data: receipt totals by payment method and product line."""
    return chart(read_mart_sales(spark, folder), "total_by_payment_product_line")


def purchases_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count purchases per hour of the day."""
    return chart(read_mart_sales(spark, folder), "purchases_by_hour")


def purchases_by_day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Count purchases per day of the week, from Monday (1) to Sunday (7), including the day name."""
    return (
        read_mart_sales(spark, folder)
        .groupBy("day_of_week", "day_name")
        .agg(measure("purchases"))
    )


def payment_product_line_matrix(
    spark: SparkSession, folder: str, payments: Mapping[str, str] = MAIN_PAYMENTS
) -> DataFrame:
    """Pivot receipt totals per product line into columns for each of `payments`, other methods and all methods."""
    payment, total = col("payment"), col("total")
    pivot_columns = {
        name: when(payment == method, total) for name, method in payments.items()
    }
    pivot_columns["other_payment"] = when(
        payment.isin(*payments.values()), None
    ).otherwise(total)
    pivot_columns["all_payments"] = total
    aggregations = (
        money_sum(amount).alias(name) for name, amount in pivot_columns.items()
    )
    return read_mart_sales(spark, folder).groupBy("product_line").agg(*aggregations)
