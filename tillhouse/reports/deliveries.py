"""Data quality reports for store deliveries: malformed files, invalid fields, duplicates and late arrivals."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    length,
    lit,
    sha2,
    stack,
    struct,
    trunc,
    when,
)

from tillhouse.functions.calendar import in_calendar
from tillhouse.functions.conversions import (
    DATETIME_OUT_OF_RANGE,
    MALFORMED_DATETIME,
    MALFORMED_NUMBER,
    NUMBER_OUT_OF_RANGE,
)
from tillhouse.functions.money import derive_amounts, is_finite
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import (
    broadcast_if_small,
    single_partition_if_tiny,
    materialise_if_large,
    repartition_for_parallelism,
)
from tillhouse.operators.validation import NOT_NULL_VIOLATION, convert_rows
from tillhouse.plans.landing import inspect_files
from tillhouse.plans.mart import round_to_mart_type
from tillhouse.plans.staging import (
    SALE_RULES,
    SALE_NON_KEY_FIELDS,
    sale_timestamp,
    valid_sales,
)
from tillhouse.reports.dashboard import weekly_income
from tillhouse.schemas import RAW_ARRIVAL_ORDER, SALE_FIELDS
from tillhouse.sources.scratch import pin
from tillhouse.sources.warehouse import open_tables, read_table

# SQLSTATE codes grouped by their category in the validation summary.
ERROR_CATEGORIES = {
    "bad_numbers": (MALFORMED_NUMBER, NUMBER_OUT_OF_RANGE),
    "bad_dates_times": (MALFORMED_DATETIME, DATETIME_OUT_OF_RANGE),
    "missing_fields": (NOT_NULL_VIOLATION,),
}

# Buckets for the delay, in days, between the sale date and the load date.
DELAY_BANDS = {
    "future_dated": "delay < 0",
    "on_time": "delay BETWEEN 0 AND 1",
    "within_week": "delay BETWEEN 2 AND 7",
    "within_month": "delay BETWEEN 8 AND 31",
    "later": "delay > 31",
}

_TEXT_FIELDS = {
    name: field_type
    for name, field_type in SALE_RULES.fields.items()
    if field_type.length
}


def unpivot_text_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Unpivot `columns` into one (`column_name`, `text`) row per input row and column."""
    return df.unpivot([], list(columns), "column_name", "text")


def csv_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report each delivered file's load status, error location and the earlier file it duplicates, if any.

    Files are compared by SHA-256 digest, so their contents are read only once.
    """
    result_columns = ("status", "bad_record_no", "bad_field_count", "loaded_records")
    inspected = inspect_files(read_table(spark, folder, "sales_files")).withColumn(
        "digest", sha2("content", 256)
    )
    files = single_partition_if_tiny(
        pin(inspected.select("file_id", "load_date", "digest", *result_columns))
    )
    originals = files.groupBy("digest").agg(
        expr("min(struct(load_date, file_id)).file_id AS original"),
        expr("count(*) AS deliveries"),
    )
    duplicate_digests = materialise_if_large(originals.filter("deliveries > 1"))
    joined = lookup_join(
        files, duplicate_digests, {"digest": "digest"}, {"original": "original"}, "left"
    )
    return joined.selectExpr(
        "file_id", *result_columns, "nullif(original, file_id) AS copy_of"
    )


def validation_summary_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise raw rows, valid rows, rejected rows by error category and the error rate per load_date.

    Each invoice has one valid row, on the first load date with a complete row for it. Aggregating
    by invoice and by day is therefore enough, with no need to flag individual rows as duplicates.
    """
    converted = convert_rows(
        read_table(spark, folder, "raw_sales"), SALE_RULES
    ).selectExpr(
        "invoice_id",
        "load_date",
        "sql_state",
        "if(is_complete, load_date, NULL) AS complete_on",
    )
    invoice_keys = ["invoice_id"]
    daily_keys = ["load_date", "sql_state"]
    group_counts = converted.groupingSets(
        [invoice_keys, daily_keys], *invoice_keys, *daily_keys
    ).agg(
        expr("grouping(load_date) = 1 AS is_invoice"),
        expr("min(complete_on) AS valid_on"),
        expr("count(*) AS size"),
    )
    error_conditions = {
        name: col("sql_state").isin(*states)
        for name, states in ERROR_CATEGORIES.items()
    }
    daily_counts = (
        group_counts.filter("NOT is_invoice OR valid_on IS NOT NULL")
        .groupBy(coalesce("load_date", "valid_on").alias("load_date"))
        .agg(
            expr("sum(if(is_invoice, 0, size)) AS raw_rows"),
            expr("count_if(is_invoice) AS valid_rows"),
            *(
                F.sum(when(condition, col("size")).otherwise(0)).alias(name)
                for name, condition in error_conditions.items()
            ),
        )
    )
    return daily_counts.selectExpr(
        "*",
        f"raw_rows - valid_rows - {' - '.join(ERROR_CATEGORIES)} AS repeated_invoices",
        "(raw_rows - valid_rows) / raw_rows AS error_rate",
    )


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile all errors in each raw column; the error table records only the first error per row.

    Values are aggregated first, so each distinct value is converted only once.
    """
    column, text = col("column_name"), col("text")
    conversion_failures = (
        when(column.isin(names), text.isNotNull() & field_type.convert(text).isNull())
        for field_type, names in SALE_RULES.fallible_types.items()
    )
    length_limit = coalesce(
        *(
            when(column == name, field_type.length)
            for name, field_type in _TEXT_FIELDS.items()
        )
    )
    error_conditions = {
        "null_rows": text.isNull(),
        "empty_rows": text == "",
        "unconvertible_rows": coalesce(*conversion_failures),
        "overlong_rows": length(text) > length_limit,
    }
    # Zero-count rows ensure every column is reported, even for an empty table.
    zero_counts = spark.tvf.explode(lit(list(SALE_FIELDS))).selectExpr(
        "col", "NULL", "0"
    )
    unpivoted = unpivot_text_columns(
        repartition_for_parallelism(read_table(spark, folder, "raw_sales"), "row_id"),
        SALE_FIELDS,
    )
    value_counts = (
        unpivoted.groupBy(column, text)
        .agg(expr("count(*) AS row_count"))
        .union(zero_counts)
    )
    return value_counts.groupBy(column).agg(
        *(
            F.sum(when(condition, col("row_count")).otherwise(0)).alias(name)
            for name, condition in error_conditions.items()
        ),
        count(text).alias("distinct_values"),
        F.max(length(text)).alias("max_length"),
    )


def truncation_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct raw values that collide after truncation, merging invoices or lookup rows.

    Every collision involves at least one truncated value. These are rare and are found first,
    which avoids shuffling the many unaffected invoice ids.
    """
    raw_sales = read_table(spark, folder, "raw_sales")
    key_columns = ["column_name", "cut_value"]
    stack_args = [
        arg
        for name in _TEXT_FIELDS
        for arg in (lit(name), SALE_RULES.converted(name), col(name))
    ]
    unpivoted = raw_sales.select(stack(lit(len(_TEXT_FIELDS)), *stack_args)).toDF(
        *key_columns, "text"
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(
        expr("count(*) AS row_count")
    )
    truncated = pin(value_counts.filter("text != cut_value"))
    # Spark pushes this join below the aggregation if it is broadcast. Otherwise hot keys are aggregated first.
    unchanged = value_counts.filter("text = cut_value").join(
        broadcast_if_small(truncated.select(*key_columns)), key_columns, "left_semi"
    )
    return (
        truncated.unionByName(unchanged)
        .groupBy(*key_columns)
        .agg(
            expr("count(*) AS raw_variants"),
            expr("sum(row_count) AS row_count"),
            expr("sum(if(text = cut_value, 0, row_count)) AS changed_rows"),
            expr("min(struct(-row_count, text)).text AS most_common_raw"),
        )
        .filter("raw_variants > 1")
    )


def repeated_invoice_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report invoices with multiple complete rows, whether those rows conflict, and which one was kept."""
    complete_rows = convert_rows(
        read_table(spark, folder, "raw_sales"), SALE_RULES
    ).filter("is_complete")
    invoice_versions = complete_rows.groupBy("invoice_id", *SALE_NON_KEY_FIELDS).agg(
        expr("count(*) AS row_count"),
        F.min(struct(*RAW_ARRIVAL_ORDER)).alias("first"),
        expr("max(load_date) AS last"),
    )
    return (
        invoice_versions.groupBy("invoice_id")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("count(*) AS versions"),
            expr("count(*) > 1 AS is_conflict"),
            expr("min(first).row_id AS kept_row_id"),
            expr("min(first).load_date AS first_load_date"),
            expr("max(last) AS last_load_date"),
        )
        .filter("row_count > 1")
    )


def unresolved_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected invoices that never had a valid row, with the error from the latest attempt."""
    tables = open_tables(spark, folder)
    attempts = convert_rows(tables.read("raw_sales"), SALE_RULES).selectExpr(
        "invoice_id",
        "if(is_complete, NULL, struct(load_date, row_id, sql_state, column_name)) AS failure",
    )
    loaded_invoices = tables.read("nds_sales").select("invoice_id")
    invoices = (
        attempts.unionByName(loaded_invoices, allowMissingColumns=True)
        .filter("invoice_id IS NOT NULL")
        .groupBy("invoice_id")
        .agg(
            expr("every(failure IS NOT NULL) AS is_unresolved"),
            expr("count(*) AS attempts"),
            expr("min(failure.load_date) AS first_load_date"),
            expr("max(failure) AS last"),
        )
    )
    return invoices.filter("is_unresolved").selectExpr(
        "invoice_id",
        "attempts",
        "first_load_date",
        "last.row_id AS last_row_id",
        "last.sql_state",
        "last.column_name",
    )


def supplied_amount_mismatches(
    spark: SparkSession, folder: str, tolerance: float = 0.01
) -> DataFrame:
    """Find supplied amounts in valid sales that differ from those recomputed from price and quantity."""
    amount_columns = ("cogs", "tax", "total", "gross_income")
    sales = valid_sales(
        read_table(spark, folder, "raw_sales"),
        ["unit_price", "quantity", *amount_columns],
    )
    expected = derive_amounts(col("unit_price"), col("quantity"))
    stack_args = [
        arg for name in amount_columns for arg in (lit(name), col(name), expected[name])
    ]
    unpivoted = sales.select("invoice_id", stack(lit(len(amount_columns)), *stack_args))
    supplied = col("supplied")
    recomputed = col("recomputed")
    # Spark orders NaN above all numbers, so a non-finite amount always exceeds the tolerance.
    abs_diff = F.abs(supplied - recomputed)
    return (
        unpivoted.toDF("invoice_id", "column_name", "supplied", "recomputed")
        .filter((abs_diff > tolerance) & (F.round(abs_diff, 4) > tolerance))
        .withColumns(
            {
                name: when(is_finite(col(name)), col(name))
                for name in ("supplied", "recomputed")
            }
        )
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise arrival delays of valid sales per store, to help determine when a period is complete."""
    sales = valid_sales(
        read_table(spark, folder, "raw_sales"), ["branch", "city", "date"]
    )
    return (
        sales.withColumn("delay", datediff("load_date", "date"))
        .groupBy("branch", "city")
        .agg(
            expr("count(*) AS purchases"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in DELAY_BANDS.items()
            ),
            expr("max(delay) AS max_delay"),
        )
    )


def raw_to_weekly_income(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the main chart, income by week and product line, directly from raw sales."""
    fields = ["product_line", "date", "time", "unit_price", "quantity"]
    sales = valid_sales(read_table(spark, folder, "raw_sales"), fields)
    sale_date = sale_timestamp().cast("date")
    income = derive_amounts(col("unit_price"), col("quantity"))["gross_income"]
    columns = {
        "first_day_of_week": trunc(sale_date, "week"),
        "gross_income": round_to_mart_type("gross_income", income),
    }
    return weekly_income(sales.filter(in_calendar(sale_date)).withColumns(columns))
