"""Approximate statistics that use fixed-size, mergeable sketches to avoid a full shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    percentile_approx,
    trunc,
)

from tillhouse.plans.mart import read_mart_sales
from tillhouse.reports.deliveries import unpivot_text_columns
from tillhouse.sources.warehouse import read_table

# HyperLogLog with 2^14 buckets has a standard error of 0.8%.
_LOG_BUCKETS = 14

# The entities to count, mapped to the raw columns that identify them.
_DISTINCT_COUNT_COLUMNS = {
    "invoices": ("invoice_id",),
    "stores": ("branch", "city"),
    "product_lines": ("product_line",),
}

_MONITORED_COLUMNS = ["invoice_id", "city", "product_line", "payment"]

PERCENTILES = (50, 90, 99)

# The relative rank error of an estimate is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct invoices, stores and product lines per load month; a null month is the grand total."""

    def build_sketch_sql(name: str, columns: tuple[str, ...]) -> str:
        # Hash first, since the sketch accepts only one column and would skip empty strings.
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return f"hll_sketch_agg(if({all_not_null}, xxhash64({', '.join(columns)}), NULL), {_LOG_BUCKETS}) AS {name}"

    monthly_sketches = (
        read_table(spark, folder, "raw_sales")
        .groupBy(trunc("load_date", "month").alias("load_month"))
        .agg(
            expr("count(*) AS raw_rows"),
            *(
                expr(build_sketch_sql(*item))
                for item in _DISTINCT_COUNT_COLUMNS.items()
            ),
        )
    )
    default_total_row = spark.sql("SELECT date(NULL) AS load_month, 0L AS raw_rows")
    estimates = (
        expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
        for name in _DISTINCT_COUNT_COLUMNS
    )
    return (
        monthly_sketches.withColumn(
            "load_month", expr("explode(array(load_month, NULL))")
        )
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("load_month")
        .agg(expr("sum(raw_rows) AS raw_rows"), *estimates)
    )


def approx_frequent_values(
    spark: SparkSession, folder: str, share: float = 0.005
) -> DataFrame:
    """Find raw values that occur in at least `share` of the rows, such as placeholder invoice ids.

    The first pass finds candidates using a fixed number of counters per column, with no false negatives.
    The second pass counts only these candidates, so `estimated_rows` is in fact exact.
    """
    raw_sales = read_table(spark, folder, "raw_sales")
    frequent_items = raw_sales.freqItems(_MONITORED_COLUMNS, share).toDF(
        *_MONITORED_COLUMNS
    )
    candidates = unpivot_text_columns(frequent_items, _MONITORED_COLUMNS).withColumn(
        "text", explode("text")
    )
    # Safe to broadcast: there are at most 1 / share candidates per column.
    return (
        unpivot_text_columns(raw_sales, _MONITORED_COLUMNS)
        .join(broadcast(candidates), ["column_name", "text"], "left_semi")
        .groupBy("column_name", col("text").alias("value"))
        .agg(expr("count(*) AS estimated_rows"))
        .filter(col("estimated_rows") / raw_sales.agg(count("*")).scalar() >= share)
    )


def approx_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of receipt totals per product line and year."""
    estimates = percentile_approx(
        "total", [percent / 100 for percent in PERCENTILES], _QUANTILE_ACCURACY
    )
    aggregated = (
        read_mart_sales(spark, folder)
        .groupBy("product_line", "year_actual")
        .agg(count("total").alias("purchases"), estimates.alias("estimates"))
    )
    percent = get(lit(list(PERCENTILES)), "position").alias("percent")
    exploded = aggregated.selectExpr(
        "*", "posexplode(estimates) AS (position, estimate)"
    )
    return exploded.select(
        "product_line", "year_actual", percent, "purchases", "estimate"
    )
