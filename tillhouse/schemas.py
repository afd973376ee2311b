"""Schemas of all warehouse tables, with columns in storage order.

Tables are always read with these schemas; nothing is inferred.
"""

from collections.abc import Mapping
from datetime import date

# The fields of a delivered sales record, in file order.
SALE_FIELDS = (
    "invoice_id",
    "branch",
    "city",
    "customer_type",
    "gender",
    "product_line",
    "unit_price",
    "quantity",
    "tax",
    "total",
    "date",
    "time",
    "payment",
    "cogs",
    "gross_margin_percentage",
    "gross_income",
    "rating",
)

# Sort keys that define the arrival order of raw rows and feed rows. The last column of each is unique.
RAW_ARRIVAL_ORDER = ("load_date", "row_id")
FEED_ARRIVAL_ORDER = ("load_date", "feed_id")

# The dimensions with a single string attribute, and all five dimensions of the star schema.
VALUE_DIMENSIONS = ("customer_type", "gender", "product_line", "payment")
DIMENSIONS = ("branch", *VALUE_DIMENSIONS)
LOOKUP_KINDS = ("city", *VALUE_DIMENSIONS)

# The descriptive string columns of a sale, grouped by dimension.
DIMENSION_TEXT_COLUMNS = {
    "branch": ("branch", "city"),
    **{name: (name,) for name in VALUE_DIMENSIONS},
}
SALE_TEXT_COLUMNS = ("branch", "city", *VALUE_DIMENSIONS)

# The column of nds_sales that holds each dimension's natural id.
NATURAL_IDS = {"branch": "branch_id", **{name: name for name in VALUE_DIMENSIONS}}

DIMENSION_TABLES = tuple(f"dim_{name}" for name in DIMENSIONS)
NORMALISED_TABLES = ("nds_lookup", "nds_branch", "nds_sales")
STAR_TABLES = (*DIMENSION_TABLES, "fact_sales")

# The sentinel end_ts of an open-ended dimension version.
OPEN_END_DATE = date(2999, 1, 1)

TIME_OF_DAY = "interval hour to second"

CALENDAR_ATTRIBUTES = {
    "day_suffix": "string",
    "day_name": "string",
    "day_of_week": "int",
    "day_of_month": "int",
    "day_of_quarter": "int",
    "day_of_year": "int",
    "week_of_month": "int",
    "week_of_year": "int",
    "month_actual": "int",
    "month_name": "string",
    "month_name_short": "string",
    "quarter_actual": "int",
    "quarter_name": "string",
    "year_actual": "int",
    "first_day_of_week": "date",
    "last_day_of_week": "date",
    "first_day_of_month": "date",
    "last_day_of_month": "date",
    "first_day_of_quarter": "date",
    "last_day_of_quarter": "date",
    "first_day_of_year": "date",
    "last_day_of_year": "date",
    "mmyyyy": "string",
    "mmddyyyy": "string",
    "weekend": "boolean",
}

_RAW_TEXT_SCHEMA = dict.fromkeys(SALE_FIELDS, "string")
_MEASURE_SCHEMA = {"unit_price": "double", "quantity": "int", "rating": "double"}
_VALIDITY_SCHEMA = {"start_ts": "date", "end_ts": "date", "is_current": "boolean"}
_NORMALISED_SALE_SCHEMA = {
    "invoice_id": "string",
    **dict.fromkeys(NATURAL_IDS.values(), "bigint"),
    "datetime": "timestamp_ntz",
    **_MEASURE_SCHEMA,
}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    # Source data
    "sales_files": {"file_id": "bigint", "load_date": "date", "content": "string"},
    "dim_feed": {
        "feed_id": "bigint",
        "load_date": "date",
        "dimension": "string",
        "natural_id": "bigint",
        "value": "string",
        "city": "string",
    },
    # Staging
    "raw_sales": {
        "row_id": "bigint",
        "load_date": "date",
        **_RAW_TEXT_SCHEMA,
        "file_id": "bigint",
        "record_no": "bigint",
    },
    "delivered_files": {"file_id": "bigint", "load_date": "date", "path": "string"},
    "refused_files": {
        "file_id": "bigint",
        "load_date": "date",
        "status": "string",
        "bad_record_no": "bigint",
        "bad_field_count": "int",
    },
    "valid_sales": {
        "row_id": "bigint",
        "load_date": "date",
        **_RAW_TEXT_SCHEMA,
        **_MEASURE_SCHEMA,
        **dict.fromkeys(
            ("tax", "total", "cogs", "gross_margin_percentage", "gross_income"),
            "double",
        ),
        "date": "date",
        "time": TIME_OF_DAY,
    },
    "errors": {
        "id": "bigint",
        "row_id": "bigint",
        "load_date": "date",
        **dict.fromkeys(
            (
                "invoice_id",
                "sql_state",
                "column_name",
                "message",
                "detail",
                "hint",
                "context",
            ),
            "string",
        ),
    },
    # Normalised layer
    "nds_lookup": {"id": "bigint", "kind": "string", "value": "string"},
    "nds_branch": {"id": "bigint", "branch": "string", "city_id": "bigint"},
    "nds_sales": _NORMALISED_SALE_SCHEMA,
    "merged_references": {"kind": "string", "id": "bigint", "merged_into": "bigint"},
    # Star schema
    "dim_calendar": {
        "id": "int",
        "date": "date",
        "epoch": "bigint",
        **CALENDAR_ATTRIBUTES,
    },
    **{
        f"dim_{name}": {
            "id": "bigint",
            f"{name}_id": "bigint",
            **dict.fromkeys(text_columns, "string"),
            **_VALIDITY_SCHEMA,
        }
        for name, text_columns in DIMENSION_TEXT_COLUMNS.items()
    },
    "fact_sales": {
        "id": "bigint",
        "date": "int",
        "datetime": "timestamp_ntz",
        "invoice_id": "string",
        **{f"{name}_id": "bigint" for name in DIMENSIONS},
        **_MEASURE_SCHEMA,
    },
    "quarantined_sales": {**_NORMALISED_SALE_SCHEMA, "reason": "string"},
    "fact_repairs": {"id": "bigint", "invoice_id": "string", "removed_rows": "bigint"},
    # Mart and downstream tables
    "fact_sales_mart": {
        "id": "bigint",
        "invoice_id": "string",
        "date": "date",
        "datetime": "timestamp_ntz",
        "epoch": "bigint",
        "hour": "int",
        "minute": "int",
        **CALENDAR_ATTRIBUTES,
        **dict.fromkeys(SALE_TEXT_COLUMNS, "string"),
        "unit_price": "decimal(12,2)",
        "quantity": "int",
        "tax": "decimal(18,4)",
        "total": "decimal(18,4)",
        "cogs": "decimal(18,2)",
        "gross_margine_percentage": "decimal(13,10)",
        "gross_income": "decimal(18,4)",
        "rating": "decimal(3,1)",
    },
    "dashboard": {
        "tab": "string",
        "chart": "string",
        "label": "string",
        "series": "string",
        "amount": "decimal(28,4)",
    },
    "weekly_income": {
        "first_day_of_week": "date",
        "product_line": "string",
        "purchases": "bigint",
        "gross_income": "decimal(28,4)",
    },
    "counted_sales": {
        "invoice_id": "string",
        "load_date": "date",
        "city": "string",
        "hour_start": "timestamp_ntz",
        "quantity": "int",
    },
    **dict.fromkeys(
        ("open_hours", "closed_hours"),
        {
            "city": "string",
            "hour_start": "timestamp_ntz",
            "purchases": "bigint",
            "quantity": "bigint",
        },
    ),
}
TABLE_SCHEMAS["fact_edits"] = TABLE_SCHEMAS["fact_sales"]
TABLE_SCHEMAS["late_sales"] = TABLE_SCHEMAS["valid_sales"]

# Generated id columns that increase monotonically across loads.
SERIAL_COLUMNS = {
    "raw_sales": "row_id",
    "delivered_files": "file_id",
    "errors": "id",
    "fact_sales": "id",
}

# The partition column of each partitioned table.
PARTITION_COLUMNS = {"nds_lookup": "kind", "fact_sales_mart": "year_actual"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
