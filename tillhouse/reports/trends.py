"""Sales trends and hierarchical rollups.

Sales are always aggregated first. Window functions then run over days, weeks or months, so partition
size is bounded by the calendar, regardless of how many sales a city or product line has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    expr,
    lag,
    lead,
)

from tillhouse.functions.money import MONEY_SUM_TYPE, growth_rate
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.sizing import broadcast_if_small, single_partition_if_tiny
from tillhouse.plans.mart import get_calendar, read_mart_sales, read_star_sales
from tillhouse.reports.dashboard import chart, measure
from tillhouse.sources.scratch import pin
from tillhouse.sources.warehouse import open_tables

# The levels of each hierarchy, from coarsest to finest, mapped to the grouping column each one adds.
TIME_LEVELS = {
    "year": "year_actual",
    "quarter": "quarter_actual",
    "month": "month_actual",
}
LOCATION_LEVELS = {"city": "city", "branch": "branch"}

# The number of preceding weeks in a day's same-weekday baseline.
BASELINE_WEEKS = 8

_CELLS_PER_TASK = 1_000_000


def calendar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return every day of the calendar dimension with its purchase count and number of reporting stores.

    A day with few or no reporting stores suggests a missing load.
    """
    daily_store_sales = (
        read_star_sales(spark, folder)
        .groupBy("date", "nds_branch_id")
        .agg(measure("purchases"))
    )
    daily_sales = daily_store_sales.groupBy("date").agg(
        expr("sum(purchases) AS purchases"), expr("count(nds_branch_id) AS stores")
    )
    calendar = get_calendar(open_tables(spark, folder))
    return (
        calendar.join(daily_sales, "date", "left")
        .select(*calendar.columns, "purchases", "stores")
        .fillna(0)
    )


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales at every combination of time level and location level, for drill-down."""
    time_columns = list(TIME_LEVELS.values())
    location_columns = list(LOCATION_LEVELS.values())
    measures = ("quantity", "total", "gross_income")
    monthly_store_sales = (
        read_mart_sales(spark, folder)
        .groupBy(*time_columns, *location_columns)
        .agg(measure("purchases"), *map(measure, measures))
    )
    grouping_sets = [
        time_columns[:i] + location_columns[:j]
        for i in range(len(time_columns) + 1)
        for j in range(len(location_columns) + 1)
    ]

    def build_level_sql(levels: dict[str, str]) -> str:
        when_clauses = (
            f"WHEN grouping({column}) = 0 THEN '{name}'"
            for name, column in reversed(levels.items())
        )
        return f"CASE {' '.join(when_clauses)} ELSE 'all' END"

    rolled_up = monthly_store_sales.groupingSets(
        grouping_sets, *time_columns, *location_columns
    ).agg(
        expr(f"{build_level_sql(TIME_LEVELS)} AS time_level"),
        expr(f"{build_level_sql(LOCATION_LEVELS)} AS place_level"),
        expr("sum(purchases) AS purchases"),
        *map(measure, measures),
    )
    return rolled_up.select(
        "time_level",
        "place_level",
        *time_columns,
        *location_columns,
        "purchases",
        *measures,
    )


def weekly_income_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled weekly income per product line, with growth, 4-week moving average and running total."""
    week_window = Window.partitionBy("product_line").orderBy("first_day_of_week")
    week = col("first_day_of_week")
    income = col("gross_income")
    weekly_sales = chart(
        read_mart_sales(spark, folder), "gross_income_by_week_product_line"
    )
    # Fill gaps by exploding each week with sales into itself and the empty weeks that follow it.
    gap_filled = (
        weekly_sales.withColumn(
            "last_week", coalesce(date_sub(lead(week).over(week_window), 7), week)
        )
        .selectExpr(
            "*",
            "explode(sequence(0, datediff(last_week, first_day_of_week), 7)) AS days_on",
        )
        .selectExpr(
            "product_line",
            "date_add(first_day_of_week, days_on) AS first_day_of_week",
            f"CAST(if(days_on = 0, coalesce(gross_income, 0), 0) AS {MONEY_SUM_TYPE}) AS gross_income",
        )
    )
    rolling_window = week_window.rowsBetween(-3, 0)
    return gap_filled.withColumns(
        {
            "growth": growth_rate(income, lag(income).over(week_window)),
            "average_4_weeks": F.sum(income).over(rolling_window).cast("double")
            / count("*").over(rolling_window),
            "running_income": F.sum(income).over(week_window).cast(MONEY_SUM_TYPE),
        }
    )


def monthly_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly receipt totals per city, with year-to-date totals and a year-over-year comparison."""
    monthly_sales = (
        read_mart_sales(spark, folder)
        .groupBy("city", "year_actual", "month_actual")
        .agg(measure("total"))
    )
    ytd_window = Window.partitionBy("city", "year_actual").orderBy("month_actual")
    previous_year_window = (
        Window.partitionBy("city", "month_actual")
        .orderBy("year_actual")
        .rangeBetween(-1, -1)
    )
    # Repartition by city so that both windows share one shuffle.
    comparison = monthly_sales.repartition("city").withColumns(
        {
            "year_to_date": F.sum("total").over(ytd_window).cast(MONEY_SUM_TYPE),
            "previous_year_total": F.max("total").over(previous_year_window),
        }
    )
    return comparison.withColumn(
        "growth", growth_rate(col("total"), col("previous_year_total"))
    )


def daily_sales_anomalies(
    spark: SparkSession, folder: str, threshold: float = 4.0
) -> DataFrame:
    """Score each city's daily purchases against the median for the same weekday over the previous eight weeks.

    The score is the difference scaled by a Poisson standard deviation. Days without sales are
    scored too, so that a drop to zero is detected.
    """
    daily_sales = (
        read_mart_sales(spark, folder).groupBy("city", "date").agg(measure("purchases"))
    )
    city_window = Window.partitionBy("city")
    with_date_range = daily_sales.withColumns(
        {
            "first_day": F.min("date").over(city_window),
            "last_day": F.max("date").over(city_window),
        }
    )
    # Explode each daily count onto its own date and the later dates whose baseline includes it.
    exploded = with_date_range.selectExpr(
        "*", f"explode(sequence(0, {BASELINE_WEEKS})) AS weeks_back"
    ).withColumn("date", expr("date_add(date, 7 * weeks_back)"))
    with_history = (
        exploded.filter(
            f"date BETWEEN date_add(first_day, {7 * BASELINE_WEEKS}) AND last_day"
        )
        .groupBy("city", "date")
        .agg(
            expr("sum(if(weeks_back = 0, purchases, 0)) AS purchases"),
            expr(
                "sort_array(collect_list(if(weeks_back > 0, purchases, NULL)), false) AS largest_first"
            ),
        )
    )
    median_terms = (
        f"coalesce(get(largest_first, {index}), 0)"
        for index in ((BASELINE_WEEKS - 1) // 2, BASELINE_WEEKS // 2)
    )
    return (
        with_history.selectExpr(
            "city", "date", "purchases", f"({' + '.join(median_terms)}) / 2 AS baseline"
        )
        .filter("purchases > 0 OR baseline > 0")
        .selectExpr("*", "(purchases - baseline) / sqrt(baseline + 1) AS score")
        .withColumn("is_anomaly", F.abs("score") >= threshold)
    )


def payment_product_line_association(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the heat map's purchase counts with those expected if payment and product line were independent.

    Returns the full contingency table, including cells with no sales: each payment method is assigned
    a column number, and each product line is exploded into one cell per column.
    """
    sales = read_mart_sales(spark, folder).dropna(subset=["payment", "product_line"])
    observed = single_partition_if_tiny(
        pin(sales.groupBy("payment", "product_line").agg(measure("purchases")))
    )
    distinct_counts = count_distinct("payment"), count_distinct("product_line")
    num_payment_methods, num_product_lines, grand_total = observed.agg(
        *distinct_counts, expr("coalesce(sum(purchases), 0)")
    ).first()
    payment_totals = add_row_numbers(
        observed.groupBy("payment").agg(expr("sum(purchases) AS of_payment")),
        ["payment"],
        "column",
    )
    product_line_totals = observed.groupBy("product_line").agg(
        expr("sum(purchases) AS of_line")
    )
    # A small input can explode into a large table, so base the partition count on the number of output cells.
    product_line_totals = product_line_totals.repartition(
        num_payment_methods * num_product_lines // _CELLS_PER_TASK + 1, "product_line"
    )
    all_pairs = product_line_totals.selectExpr(
        "*",
        f"{grand_total}L AS of_all",
        f"explode(sequence(1, {num_payment_methods})) AS column",
    ).join(broadcast_if_small(payment_totals), "column")
    join_keys = {"payment": "payment", "product_line": "product_line"}
    return (
        lookup_join(all_pairs, observed, join_keys, {"purchases": "purchases"}, "left")
        .selectExpr(
            *join_keys,
            "coalesce(purchases, 0) AS purchases",
            "double(of_payment) * of_line / of_all AS expected",
        )
        .selectExpr(
            "*",
            "purchases / expected AS lift",
            "pow(purchases - expected, 2) / expected AS chi_square",
        )
    )
