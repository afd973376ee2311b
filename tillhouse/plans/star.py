"""Load normalised sales into the star schema: a fact table referencing the calendar and five dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillhouse.functions.calendar import in_calendar
from tillhouse.functions.times import date_key
from tillhouse.operators.joins import get_anti_join_keys, lookup_join
from tillhouse.operators.keys import get_or_create_ids
from tillhouse.operators.sizing import broadcast_if_small, materialise_if_large
from tillhouse.plans.dimensions import (
    EMPTY_CITY_SQL,
    STACKED_SCD2_CONFIG,
    read_all_versions,
    read_stacked_dimensions,
    write_versions,
)
from tillhouse.plans.normalised import MEASURES, with_city
from tillhouse.schemas import (
    DIMENSION_TEXT_COLUMNS,
    DIMENSIONS,
    NATURAL_IDS,
    NORMALISED_TABLES,
    OPEN_END_DATE,
    SALE_TEXT_COLUMNS,
    STAR_TABLES,
    TABLE_SCHEMAS,
    VALUE_DIMENSIONS,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import pin
from tillhouse.sources.tables import TableSource, create_empty_df
from tillhouse.sources.warehouse import Warehouse, open_tables, create_working_copy

# Default effective date for new dimension versions in the folder-based jobs. A fixed date is used
# instead of the current date so that runs are reproducible.
DEFAULT_LOAD_DATE = date(2023, 7, 1)

# Validation already deduplicates new sales against nds_sales, and so against all facts loaded from it.
# Only external facts, such as adopted ones, can have the same invoice. They stay unread for this consumer.
_INVOICE_PROBE_MARK = "invoice probe"

# High-water mark holding the largest fact id from before the first load.
LAST_ADOPTED_FACT_MARK = "last adopted fact"


def join_dimensions(facts: DataFrame, tables: TableSource) -> DataFrame:
    """Inner join facts to the five dimensions, adding each version's text attributes and `nds_<dimension>_id`."""
    for name, text_columns in DIMENSION_TEXT_COLUMNS.items():
        output_columns = {
            f"nds_{name}_id": f"{name}_id",
            **{column: column for column in text_columns},
        }
        facts = lookup_join(
            facts, tables.read(f"dim_{name}"), {f"{name}_id": "id"}, output_columns
        )
    return facts


def update_star(warehouse: Warehouse, load_date: date) -> DataFrame:
    """Append a fact for each new normalised sale that has none yet, and return the new facts.

    Dimension versions created for the new facts are effective from `load_date`. Sales with an unresolved
    key or a date outside the calendar go to quarantined_sales.
    """
    unread = warehouse.unread("nds_sales", "fact_sales")
    if unread is None:
        return warehouse.read("fact_sales").filter("false")
    warehouse.mark_read("nds_sales", "fact_sales")
    if unread.is_whole_table:
        warehouse.start_over("fact_sales", _INVOICE_PROBE_MARK)
    return _load_facts(
        warehouse, unread.rows, load_date, replace_quarantine=unread.is_whole_table
    )


def retry_quarantined(warehouse: Warehouse, load_date: date) -> DataFrame:
    """Load the quarantined sales whose keys now resolve, and return their facts."""
    sales = warehouse.read("quarantined_sales").drop("reason")
    return _load_facts(warehouse, sales, load_date, replace_quarantine=True)


def load_dwh(
    spark: SparkSession, folder: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Load the folder's nds_sales into a copy of its star schema; return the new facts with their text attributes."""
    warehouse, facts = _load_into_working_copy(spark, folder, load_date)
    return join_dimensions(facts, warehouse).select(
        *TABLE_SCHEMAS["fact_sales"], *SALE_TEXT_COLUMNS
    )


def load_dwh_dimensions(
    spark: SparkSession, folder: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return the five dimensions after `load_dwh`. `stored_id` is null for newly added versions."""
    warehouse, _ = _load_into_working_copy(spark, folder, load_date)
    before = read_stacked_dimensions(open_tables(spark, folder))
    after = read_all_versions(warehouse)
    versions = lookup_join(
        after,
        before,
        {"dimension": "dimension", "id": "id"},
        {"stored_id": "id"},
        "left",
    )
    return versions.select("dimension", "id", "stored_id", *after.columns[2:])


def star_load_quarantine(
    spark: SparkSession, folder: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return the normalised sales that `load_dwh` quarantines, each with its `reason`."""
    warehouse, _ = _load_into_working_copy(spark, folder, load_date)
    return warehouse.read("quarantined_sales")


def _load_into_working_copy(
    spark: SparkSession, folder: str, load_date: date
) -> tuple[Warehouse, DataFrame]:
    warehouse = create_working_copy(spark, folder, [*NORMALISED_TABLES, *STAR_TABLES])
    with warehouse.transaction():
        return warehouse, update_star(warehouse, load_date)


def _load_facts(
    warehouse: Warehouse, sales: DataFrame, load_date: date, replace_quarantine: bool
) -> DataFrame:
    last_id = warehouse.last_id("fact_sales")
    warehouse.marks.setdefault(LAST_ADOPTED_FACT_MARK, last_id)
    external_facts = warehouse.unread("fact_sales", _INVOICE_PROBE_MARK)
    facts_to_check = (
        external_facts.rows
        if external_facts
        else create_empty_df(warehouse.spark, "invoice_id string")
    )
    loaded_invoices, surrogate_keys = run_concurrently(
        warehouse.spark,
        lambda: get_anti_join_keys(sales, facts_to_check, "invoice_id"),
        lambda: _assign_surrogate_keys(warehouse),
    )
    candidate_facts = _build_facts(
        sales.join(loaded_invoices, "invoice_id", "left_anti"), surrogate_keys, last_id
    )
    facts, rejected = warehouse.append_where(
        "fact_sales", candidate_facts, isnull("reason")
    )
    warehouse.mark_read(
        "fact_sales",
        _INVOICE_PROBE_MARK,
        but=external_facts.parts if external_facts else (),
    )
    write_quarantine = warehouse.replace if replace_quarantine else warehouse.append
    run_concurrently(
        warehouse.spark,
        lambda: write_versions(
            warehouse,
            _get_referenced_versions(surrogate_keys.filter("is_new"), facts, load_date),
        ),
        lambda: write_quarantine(
            "quarantined_sales", rejected.select("refused_sale.*", "reason")
        ),
    )
    return facts.drop("reason", "refused_sale")


def _get_current_members(tables: TableSource) -> DataFrame:
    """Stack the current attributes of each natural id in the normalised layer, dropping rows with nulls."""
    lookup = tables.read("nds_lookup")
    branches = with_city(tables.read("nds_branch"), lookup).selectExpr(
        "'branch'", "id", "branch", "city"
    )
    values = lookup.filter(col("kind").isin(*VALUE_DIMENSIONS)).selectExpr(
        "kind", "id", "value", EMPTY_CITY_SQL
    )
    return branches.union(values).toDF(*STACKED_SCD2_CONFIG.content).dropna()


def _assign_surrogate_keys(tables: TableSource) -> DataFrame:
    """Return a surrogate key for every current dimension member, whether or not its version exists yet.

    Assigning keys up front means the sales are read only once. Keys that no fact references are never stored.
    """
    columns = [*STACKED_SCD2_CONFIG.natural_key, *STACKED_SCD2_CONFIG.values]
    members = _get_current_members(tables)
    existing = read_stacked_dimensions(tables)
    return pin(
        get_or_create_ids(
            members,
            existing,
            columns,
            STACKED_SCD2_CONFIG.natural_key,
            STACKED_SCD2_CONFIG.within,
        )
    )


def _build_facts(
    sales: DataFrame, surrogate_keys: DataFrame, last_id: int
) -> DataFrame:
    """Build a fact row per sale. Rejected rows also carry a `reason` and the source row as `refused_sale`."""
    keyed_sales = sales
    for name, natural_id in NATURAL_IDS.items():
        dimension_keys = materialise_if_large(
            surrogate_keys.filter(f"dimension = '{name}'").select("natural_id", "id")
        )
        keyed_sales = lookup_join(
            keyed_sales,
            dimension_keys,
            {natural_id: "natural_id"},
            {f"{name}_key": "id"},
            "left",
        )
    unresolved_cases = " ".join(
        f"WHEN {name}_key IS NULL THEN 'unresolved_{name}'" for name in DIMENSIONS
    )
    reason = coalesce(
        expr(f"CASE {unresolved_cases} END"),
        when(~in_calendar(col("datetime")), "outside_calendar"),
    )
    # Fact ids only need to be unique and increasing across loads. Allowing gaps avoids a global sort.
    return keyed_sales.withColumn("reason", reason).select(
        (last_id + 1 + monotonically_increasing_id()).alias("id"),
        date_key(col("datetime")).alias("date"),
        "datetime",
        "invoice_id",
        *(expr(f"{name}_key AS {name}_id") for name in DIMENSIONS),
        *MEASURES,
        "reason",
        when(isnotnull("reason"), struct(*sales.columns)).alias("refused_sale"),
    )


def _get_referenced_versions(
    candidates: DataFrame, facts: DataFrame, load_date: date
) -> DataFrame:
    stack_args = ", ".join(f"'{name}', {name}_id" for name in DIMENSIONS)
    referenced_keys = facts.selectExpr(
        f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, id)"
    ).distinct()
    validity_columns = {
        "start_ts": lit(load_date),
        "end_ts": lit(OPEN_END_DATE),
        "is_current": lit(True),
    }
    return referenced_keys.join(
        broadcast_if_small(candidates), ["dimension", "id"]
    ).withColumns(validity_columns)
