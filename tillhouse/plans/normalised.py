"""Load valid sales into the normalised layer, replacing text attributes with foreign keys.

nds_lookup holds one lookup table per `kind`; nds_branch pairs a branch code with a city. Loads only
append to both, and new values are assigned ids in order of first occurrence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.joins import get_anti_join_keys, lookup_join
from tillhouse.operators.keys import get_first_occurrences, get_or_create_ids
from tillhouse.operators.sizing import single_partition_if_tiny, materialise_if_large
from tillhouse.plans.staging import sale_timestamp, valid_sales, validate_batch
from tillhouse.schemas import (
    NORMALISED_TABLES,
    RAW_ARRIVAL_ORDER,
    SALE_TEXT_COLUMNS,
    VALUE_DIMENSIONS,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import pin
from tillhouse.sources.tables import TableSource
from tillhouse.sources.warehouse import (
    Warehouse,
    open_tables,
    read_table,
    create_working_copy,
)

MEASURES = ("unit_price", "quantity", "rating")


def filter_lookup_by_kind(lookup: DataFrame, kind: str) -> DataFrame:
    """Return the lookup rows of the given `kind`."""
    return lookup.filter(f"kind = '{kind}'")


def with_city(branches: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Add the name of each branch's `city`."""
    return lookup_join(
        branches,
        filter_lookup_by_kind(lookup, "city"),
        {"city_id": "id"},
        {"city": "value"},
        how,
    )


def load_normalised_sales(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Append valid sales with new invoices to nds_sales, creating keys for new lookup values and branches.

    Returns the appended rows.
    """
    value_keys, branch_keys = _assign_keys(warehouse, _extract_lookup_candidates(sales))
    keyed_sales = lookup_join(
        sales, branch_keys, {"branch": "branch", "city": "city"}, {"branch_id": "id"}
    )
    for kind in VALUE_DIMENSIONS:
        keyed_sales = lookup_join(
            keyed_sales,
            materialise_if_large(filter_lookup_by_kind(value_keys, kind)),
            {kind: "value"},
            {f"{kind}_id": "id"},
        )
    normalised_sales = keyed_sales.withColumns(
        {
            "datetime": sale_timestamp(),
            **{kind: col(f"{kind}_id") for kind in VALUE_DIMENSIONS},
        }
    )
    appended, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.append("nds_sales", normalised_sales),
        lambda: _append_values(warehouse, value_keys),
        lambda: _append_branches(warehouse, branch_keys, value_keys),
    )
    return appended


def update_normalised(warehouse: Warehouse) -> DataFrame:
    """Normalise the valid sales not yet in nds_sales and return the appended rows."""
    existing = warehouse.read("nds_sales")
    unread = warehouse.unread("valid_sales", "nds_sales")
    if unread is None:
        return existing.filter("false")
    sales = unread.rows
    if unread.is_whole_table:
        sales = sales.join(
            get_anti_join_keys(sales, existing, "invoice_id"), "invoice_id", "left_anti"
        )
    warehouse.mark_read("valid_sales", "nds_sales")
    return load_normalised_sales(warehouse, sales)


def load_nds(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise the valid rows of the folder's raw_sales into an empty warehouse; return nds_sales."""
    warehouse = create_working_copy(spark)
    sales = valid_sales(
        read_table(spark, folder, "raw_sales"),
        [*SALE_TEXT_COLUMNS, "date", "time", *MEASURES],
    )
    with warehouse.transaction():
        return load_normalised_sales(warehouse, pin(sales))


def load_nds_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's raw_sales into a copy of its normalised layer; return the added sales."""
    warehouse = create_working_copy(spark, folder, NORMALISED_TABLES)
    with warehouse.transaction():
        validate_batch(warehouse, read_table(spark, folder, "raw_sales"))
        return update_normalised(warehouse)


def nds_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Add new values from raw_sales to a copy of the folder's lookup tables; return all rows with `is_new`."""
    warehouse = create_working_copy(spark, folder, ["nds_lookup"])
    existing = warehouse.read("nds_lookup")
    with warehouse.transaction():
        candidates = _extract_lookup_candidates(
            _get_new_valid_sales(open_tables(spark, folder))
        )
        added = _append_values(warehouse, _assign_value_keys(warehouse, candidates))
    return _union_with_new_flag(existing, added).select("kind", "id", "value", "is_new")


def nds_branch_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Add new cities and branches from raw_sales to a copy of the folder's tables; return all branches."""
    warehouse = create_working_copy(spark, folder, ["nds_lookup", "nds_branch"])
    existing = warehouse.read("nds_branch")
    with warehouse.transaction():
        sales = _get_new_valid_sales(open_tables(spark, folder), ("branch", "city"))
        value_keys, branch_keys = _assign_keys(
            warehouse, _extract_lookup_candidates(sales)
        )
        added, _ = run_concurrently(
            spark,
            lambda: _append_branches(warehouse, branch_keys, value_keys),
            lambda: _append_values(warehouse, value_keys),
        )
    branches = with_city(
        _union_with_new_flag(existing, added), warehouse.read("nds_lookup")
    )
    return branches.select("id", "branch", "city_id", "city", "is_new")


def nds_denormalized(spark: SparkSession, folder: str) -> DataFrame:
    """Return nds_sales with foreign keys resolved to text values, dropping rows with unresolved keys."""
    tables = open_tables(spark, folder)
    lookup = tables.read("nds_lookup")
    sales = tables.read("nds_sales").withColumnsRenamed(
        {kind: f"{kind}_id" for kind in VALUE_DIMENSIONS}
    )
    sales = lookup_join(
        sales,
        tables.read("nds_branch"),
        {"branch_id": "id"},
        {"branch": "branch", "city_id": "city_id"},
    )
    sales = with_city(sales, lookup, "inner")
    for kind in VALUE_DIMENSIONS:
        sales = lookup_join(
            sales,
            materialise_if_large(filter_lookup_by_kind(lookup, kind)),
            {f"{kind}_id": "id"},
            {kind: "value"},
        )
    return sales.select("invoice_id", "datetime", *SALE_TEXT_COLUMNS, *MEASURES)


def _get_new_valid_sales(
    tables: TableSource, text_columns: tuple[str, ...] = SALE_TEXT_COLUMNS
) -> DataFrame:
    return valid_sales(
        tables.read("raw_sales"), text_columns, taken=tables.read("nds_sales")
    )


def _extract_lookup_candidates(sales: DataFrame) -> DataFrame:
    """Return the first occurrence of each lookup value and branch, in a single pass over the sales."""
    kinds = [kind for kind in ("city", *VALUE_DIMENSIONS) if kind in sales.columns]
    stack_rows = [
        "'branch', branch, city",
        *(f"'{kind}', {kind}, NULL" for kind in kinds),
    ]
    stacked = sales.selectExpr(
        *RAW_ARRIVAL_ORDER,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (kind, value, city)",
    )
    return single_partition_if_tiny(
        pin(
            get_first_occurrences(stacked, ["kind", "value", "city"], RAW_ARRIVAL_ORDER)
        )
    )


def _assign_keys(warehouse: Warehouse, candidates: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        warehouse.spark,
        lambda: _assign_value_keys(warehouse, candidates),
        lambda: _assign_branch_keys(warehouse, candidates),
    )


def _assign_value_keys(warehouse: Warehouse, candidates: DataFrame) -> DataFrame:
    values = candidates.filter("kind != 'branch'")
    return pin(
        get_or_create_ids(
            values,
            warehouse.read("nds_lookup"),
            ["value"],
            RAW_ARRIVAL_ORDER,
            within=["kind"],
        )
    )


def _assign_branch_keys(warehouse: Warehouse, candidates: DataFrame) -> DataFrame:
    # Match branches on city name, because a city may be stored under multiple ids.
    existing = with_city(warehouse.read("nds_branch"), warehouse.read("nds_lookup"))
    branches = filter_lookup_by_kind(candidates, "branch").withColumnRenamed(
        "value", "branch"
    )
    return pin(
        get_or_create_ids(branches, existing, ["branch", "city"], RAW_ARRIVAL_ORDER)
    )


def _append_values(warehouse: Warehouse, value_keys: DataFrame) -> DataFrame:
    return warehouse.append("nds_lookup", value_keys.filter("is_new"))


def _append_branches(
    warehouse: Warehouse, branch_keys: DataFrame, value_keys: DataFrame
) -> DataFrame:
    new_branches = lookup_join(
        branch_keys.filter("is_new"),
        filter_lookup_by_kind(value_keys, "city"),
        {"city": "value"},
        {"city_id": "id"},
    )
    return warehouse.append("nds_branch", new_branches)


def _union_with_new_flag(existing: DataFrame, added: DataFrame) -> DataFrame:
    return existing.withColumn("is_new", lit(False)).unionByName(
        added.withColumn("is_new", lit(True))
    )
