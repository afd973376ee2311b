"""Forecast the weekly quantity sold for each product line.

A few bulk orders can dominate a week's quantity but barely affect its purchase count. Purchase counts are
therefore modelled as product line level * chain-wide trend * product line yearly seasonality, then scaled
to quantities using the line's median week. All product lines are fitted at once using aggregations.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    median,
)

from tillhouse.operators.sizing import single_partition_if_tiny
from tillhouse.plans.mart import read_star_sales
from tillhouse.sources.scratch import pin

WEEKS_PER_YEAR = 365.25 / 7

# Shrink each product line's seasonality as if it had this many extra purchases spread evenly over the year.
_PRIOR_PURCHASES = 50.0

# Cap weekly purchases at this multiple of the median to limit the effect of promotions and duplicate loads.
_SPIKE_THRESHOLD = 2.5


def forecast_weekly_quantity(
    spark: SparkSession,
    folder: str,
    first_week: date = date(2021, 7, 5),
    weeks: int = 25,
) -> DataFrame:
    """Return forecast and actual quantities per product line for `weeks` weeks starting at `first_week`.

    `first_week` must be a Monday. Only sales before that date are used to fit the forecast.
    """
    if first_week.isoweekday() != 1:
        raise ValueError(f"Weeks start on Mondays, which {first_week} is not.")
    line_window = Window.partitionBy("product_line_id")
    purchase_cap = _SPIKE_THRESHOLD * (
        median(expr("if(week < 0, purchases, NULL)")).over(line_window) + 1
    )
    series = _build_weekly_series(read_star_sales(spark, folder), first_week, weeks)
    series = series.withColumn("purchases", least("purchases", purchase_cap))
    trend = F.pow(_yearly_growth(series), col("week") / WEEKS_PER_YEAR)
    fitted = _add_seasonality(series.withColumn("trend", trend)).withColumn(
        "shape", col("trend") * col("season")
    )
    adjusted_quantity = expr("if(week < 0, quantity / shape, NULL)")
    forecast = greatest(
        col("shape") * median(adjusted_quantity).over(line_window), lit(0.0)
    )
    return (
        fitted.withColumn("forecast_quantity", forecast)
        .filter("week >= 0")
        .selectExpr(
            "product_line_id",
            f"date_add(DATE '{first_week}', 7 * week) AS first_day_of_week",
            "quantity AS actual_quantity",
            "forecast_quantity",
        )
    )


def _build_weekly_series(sales: DataFrame, first_week: date, weeks: int) -> DataFrame:
    """Build a zero-filled weekly series per product line, from its first sale to the horizon. History has `week` < 0."""
    week = expr(f"int(datediff(first_day_of_week, DATE '{first_week}') div 7) AS week")
    weekly_sales = (
        sales.groupBy(expr("nds_product_line_id AS product_line_id"), week)
        .agg(
            expr("count(*) AS purchases"),
            expr("coalesce(sum(quantity), 0) AS quantity"),
        )
        .filter(f"product_line_id IS NOT NULL AND week < {weeks}")
    )
    weekly_sales = single_partition_if_tiny(pin(weekly_sales))
    line_window = Window.partitionBy("product_line_id").orderBy("week")
    spans = weekly_sales.withColumns(
        {
            "since": F.min("week").over(line_window),
            "next": lead("week", 1, weeks).over(line_window),
        }
    )
    return (
        spans.filter("since < 0")
        .selectExpr("*", "explode(sequence(0, next - week - 1)) AS weeks_on")
        .selectExpr(
            "product_line_id",
            "week + weeks_on AS week",
            "if(weeks_on = 0, purchases, 0) AS purchases",
            "if(weeks_on = 0, quantity, 0) AS quantity",
        )
    )


def _yearly_growth(series: DataFrame) -> Column:
    """Return the chain-wide year-over-year purchase ratio on matching lines and weeks, or 1 if there are none."""
    prior_year_purchases = lag("purchases", 52).over(
        Window.partitionBy("product_line_id").orderBy("week")
    )
    yoy_pairs = series.withColumn("earlier", prior_year_purchases).filter(
        "week < 0 AND earlier IS NOT NULL"
    )
    smoothed_ratio = (
        f"(sum(purchases) + {_PRIOR_PURCHASES}D) / (sum(earlier) + {_PRIOR_PURCHASES}D)"
    )
    return yoy_pairs.agg(expr(f"coalesce({smoothed_ratio}, 1D)")).scalar()


def _add_seasonality(series: DataFrame) -> DataFrame:
    """Add `season` = 1 + a cos + b sin, fitted by ridge regression to each product line's detrended purchases.

    c, s and y are the centred cosine, sine and relative purchases, and cy is the mean of c * y.
    With two unknowns, Cramer's rule solves the normal equations in one expression.
    """
    line_window = Window.partitionBy("product_line_id")

    def historical_mean(expression: str) -> Column:
        return avg(expr(f"if(week < 0, {expression}, NULL)")).over(line_window)

    angle = f"2 * pi() * week / {WEEKS_PER_YEAR}D"
    fourier_terms = series.selectExpr(
        "*", f"cos({angle}) AS c", f"sin({angle}) AS s", "purchases / trend AS y"
    )
    centred = fourier_terms.withColumns(
        {
            "c": col("c") - historical_mean("c"),
            "s": col("s") - historical_mean("s"),
            "y": col("y") / historical_mean("y") - 1,
            "ridge": _PRIOR_PURCHASES
            / 2
            / F.sum(expr("if(week < 0, purchases, 0)")).over(line_window)
            + 0.01,
        }
    )
    moments = {
        name: historical_mean(" * ".join(name))
        for name in ("cc", "ss", "cs", "cy", "sy")
    }
    seasonal_term = """(c * (cy * (ss + ridge) - sy * cs) + s * (sy * (cc + ridge) - cy * cs))
              / ((cc + ridge) * (ss + ridge) - cs * cs)"""
    return centred.withColumns(moments).selectExpr(
        *series.columns, f"greatest(1 + {seasonal_term}, 0.1D) AS season"
    )
