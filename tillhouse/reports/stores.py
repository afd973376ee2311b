"""Store comparison reports.

A store is identified either by its branch letter and city at the time of a sale, or by its natural
id, `branch_id`, which stays the same when it is renamed or relocated.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    lead,
    row_number,
    struct,
    try_divide,
)

from tillhouse.functions.money import money_sum
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import compute_exact_medians, rank_rows
from tillhouse.operators.sizing import broadcast_if_small, single_partition_if_tiny
from tillhouse.plans.mart import read_mart_sales, read_star_sales
from tillhouse.reports.dashboard import measure
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import pin
from tillhouse.sources.warehouse import read_table


def sales_by_current_store(spark: SparkSession, folder: str) -> DataFrame:
    """Restate yearly sales under each store's current branch and city, counting the restated purchases."""
    current_stores = (
        single_partition_if_tiny(read_table(spark, folder, "dim_branch"))
        .filter("is_current")
        .groupBy("branch_id")
        .agg(expr("max_by(branch, id) AS branch"), expr("max_by(city, id) AS city"))
    )
    sales = read_star_sales(spark, folder).selectExpr(
        "nds_branch_id AS branch_id",
        "year_actual",
        "branch AS own_branch",
        "city AS own_city",
        "total",
    )
    yearly_sales = sales.groupBy(
        "branch_id", "year_actual", "own_branch", "own_city"
    ).agg(measure("purchases"), measure("total"))
    return (
        lookup_join(
            yearly_sales,
            current_stores,
            {"branch_id": "branch_id"},
            {"branch": "branch", "city": "city"},
            "left",
        )
        .groupBy("branch_id", "year_actual", "branch", "city")
        .agg(
            expr("sum(purchases) AS purchases"),
            measure("total"),
            expr(
                "sum(if(own_branch <=> branch AND own_city <=> city, 0, purchases)) AS restated_purchases"
            ),
        )
    )


def top_product_lines_per_store(
    spark: SparkSession, folder: str, top: int = 3
) -> DataFrame:
    """Return the top product lines by gross income per store and quarter, breaking ties by name."""
    group_keys = ["branch", "city", "year_actual", "quarter_actual"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("gross_income"), asc_nulls_last("product_line")
    )
    return (
        read_mart_sales(spark, folder)
        .groupBy(*group_keys, "product_line")
        .agg(measure("gross_income"))
        .filter("gross_income IS NOT NULL")
        .select(
            *group_keys,
            row_number().over(rank_window).alias("position"),
            "product_line",
            "gross_income"
        )
        .filter(col("position") <= top)
    )


def store_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's revenue, exact median receipt, mean rating, and revenue rank and share."""
    sales = read_mart_sales(spark, folder)
    store_key = struct("branch", "city").alias("store")
    daily_sales = sales.groupBy("branch", "city", "date").agg(
        measure("purchases"),
        measure("total"),
        expr("count(total) AS receipts"),
        expr("count(rating) AS ratings"),
        expr("sum(rating) AS rating_sum"),
    )
    store_stats = daily_sales.groupBy(store_key).agg(
        expr("sum(purchases) AS purchases"),
        expr("count(*) AS selling_days"),
        measure("total"),
        expr("try_divide(double(sum(rating_sum)), sum(ratings)) AS mean_rating"),
        expr("sum(receipts) AS receipts"),
    )
    value_counts = (
        sales.groupBy("branch", "city", "total")
        .count()
        .select(store_key, "total", "count")
    )
    store_stats, value_counts = run_concurrently(
        spark,
        lambda: single_partition_if_tiny(pin(store_stats)),
        lambda: pin(value_counts),
    )

    group_sizes = store_stats.selectExpr("store", "receipts AS count")
    medians = compute_exact_medians(
        value_counts.filter("total IS NOT NULL"), group_sizes, ["store"], "total"
    )
    ranked = rank_rows(store_stats, "total", "total_rank").join(
        broadcast_if_small(medians), "store", "left"
    )
    grand_total = store_stats.agg(money_sum("total").cast("double")).scalar()
    return ranked.select(
        "store.*",
        "purchases",
        "selling_days",
        "total",
        col("median").alias("median_total"),
        "mean_rating",
        "total_rank",
        try_divide(col("total").cast("double"), grand_total).alias("total_share"),
    )


def store_sales_gaps(spark: SparkSession, folder: str, min_days: int = 3) -> DataFrame:
    """Find gaps of at least `min_days` days in a store's sales, which suggest missing deliveries or closures."""
    sale_dates = (
        read_star_sales(spark, folder)
        .selectExpr("nds_branch_id AS branch_id", "date")
        .dropna()
        .distinct()
    )
    return (
        sale_dates.withColumn(
            "next_day",
            lead("date").over(Window.partitionBy("branch_id").orderBy("date")),
        )
        .selectExpr(
            "branch_id",
            "date_add(date, 1) AS gap_start",
            "date_sub(next_day, 1) AS gap_end",
            "datediff(next_day, date) - 1 AS gap_days",
        )
        .filter(col("gap_days") >= min_days)
    )
