"""The calendar dimension: one row per day, with the attributes that reports group by."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

# The range of sale dates that the warehouse supports.
FIRST_DAY = date(2019, 1, 1)
LAST_DAY = date(2068, 12, 31)

# Weeks run from Monday (1) to Sunday (7). week_of_year is the ISO week but year_actual is the
# calendar year, so the two don't identify a week together: group weeks by first_day_of_week.
_COLUMNS = {
    "id": "year(date) * 10000 + month(date) * 100 + day(date)",
    "date": "date",
    "epoch": "unix_date(date) * 86400L",
    "day_suffix": """day(date) || CASE WHEN day(date) IN (1, 21, 31) THEN 'st'
                                       WHEN day(date) IN (2, 22) THEN 'nd'
                                       WHEN day(date) IN (3, 23) THEN 'rd' ELSE 'th' END""",
    "day_name": "date_format(date, 'EEEE')",
    "day_of_week": "weekday(date) + 1",
    "day_of_month": "day(date)",
    "day_of_quarter": "datediff(date, trunc(date, 'quarter')) + 1",
    "day_of_year": "dayofyear(date)",
    "week_of_month": "int((day(date) + 6) div 7)",
    "week_of_year": "weekofyear(date)",
    "month_actual": "month(date)",
    "month_name": "date_format(date, 'MMMM')",
    "month_name_short": "monthname(date)",
    "quarter_actual": "quarter(date)",
    "quarter_name": "elt(quarter(date), 'First', 'Second', 'Third', 'Fourth')",
    "year_actual": "year(date)",
    "first_day_of_week": "trunc(date, 'week')",
    "last_day_of_week": "date_add(trunc(date, 'week'), 6)",
    "first_day_of_month": "trunc(date, 'month')",
    "last_day_of_month": "last_day(date)",
    "first_day_of_quarter": "trunc(date, 'quarter')",
    "last_day_of_quarter": "last_day(add_months(trunc(date, 'quarter'), 2))",
    "first_day_of_year": "trunc(date, 'year')",
    "last_day_of_year": "make_date(year(date), 12, 31)",
    "mmyyyy": "date_format(date, 'MMyyyy')",
    "mmddyyyy": "date_format(date, 'MMddyyyy')",
    "weekend": "weekday(date) >= 5",
}


def build_calendar(
    spark: SparkSession, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Return one row per day from `first_day` to `last_day` inclusive, with the yyyymmdd date key as `id`."""
    offsets_df = spark.range((last_day - first_day).days + 1, numPartitions=1)
    dates_df = offsets_df.selectExpr(f"date_add(DATE '{first_day}', int(id)) AS date")
    return dates_df.selectExpr(
        *(f"{expression} AS {name}" for name, expression in _COLUMNS.items())
    )


def in_calendar(column: Column) -> Column:
    """Check whether a date or timestamp falls within the calendar's range. Null input returns null."""
    return column.cast("date").between(lit(FIRST_DAY), lit(LAST_DAY))
