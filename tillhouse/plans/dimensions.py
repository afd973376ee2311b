"""Maintain the five SCD2 dimensions.

They are stacked into one table with the columns dimension, natural_id, value and city, so that
a single merge updates all of them.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from tillhouse.functions.calendar import FIRST_DAY
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import single_partition_if_tiny
from tillhouse.operators.versions import (
    Scd2Config,
    merge_versions,
    add_merge_actions,
    build_new_versions,
    rebuild_validity_ranges,
)
from tillhouse.schemas import (
    DIMENSION_TABLES,
    DIMENSIONS,
    FEED_ARRIVAL_ORDER,
    TABLE_SCHEMAS,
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

STACKED_SCD2_CONFIG = Scd2Config(
    natural_key=["natural_id"],
    values=["value", "city"],
    arrival=FEED_ARRIVAL_ORDER,
    within=["dimension"],
)

# Surrogate key of each dimension's unknown member. All other columns of that row are null.
UNKNOWN_MEMBER_ID = 0

# Only branches have a city. Other dimensions use an empty string when stacked, since null join keys never match.
EMPTY_CITY_SQL = "''"


def stack_dimension(versions: DataFrame, name: str) -> DataFrame:
    """Project a dimension table onto the stacked schema."""
    return versions.selectExpr(
        f"'{name}' AS dimension",
        "id",
        f"{name}_id AS natural_id",
        f"{name} AS value",
        "city" if name == "branch" else f"{EMPTY_CITY_SQL} AS city",
        "start_ts",
        "end_ts",
        "is_current",
    )


def read_stacked_dimensions(
    tables: TableSource, names: Sequence[str] = DIMENSIONS
) -> DataFrame:
    return reduce(
        DataFrame.union,
        (stack_dimension(tables.read(f"dim_{name}"), name) for name in names),
    )


def read_all_versions(tables: TableSource) -> DataFrame:
    """Read all five dimensions as one table, with city null except for branches."""
    return read_stacked_dimensions(tables).withColumn(
        "city", expr("if(dimension = 'branch', city, NULL)")
    )


def build_unknown_member(spark: SparkSession, table: str) -> DataFrame:
    """Build the unknown member row that seeds a new dimension table."""
    values = {
        name: UNKNOWN_MEMBER_ID if name == "id" else "NULL"
        for name in TABLE_SCHEMAS[table]
    }
    columns = (
        f"CAST({values[name]} AS {data_type}) AS {name}"
        for name, data_type in TABLE_SCHEMAS[table].items()
    )
    return spark.sql(f"SELECT {', '.join(columns)}")


def write_versions(warehouse: Warehouse, new_versions: DataFrame) -> None:
    """Insert stacked versions into their dimensions and close the versions they supersede.

    Dimensions without a new version are not rewritten.
    """
    new_versions = single_partition_if_tiny(pin(new_versions))

    def rewrite_dimension(name: str) -> None:
        existing = stack_dimension(warehouse.read(f"dim_{name}"), name)
        _overwrite_dimension(
            warehouse,
            name,
            merge_versions(
                existing,
                new_versions.filter(f"dimension = '{name}'"),
                STACKED_SCD2_CONFIG,
            ),
        )

    changed_dimensions = new_versions.select("dimension").distinct().collect()
    run_concurrently(
        warehouse.spark,
        *(partial(rewrite_dimension, row.dimension) for row in changed_dimensions),
    )


def merge_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    names: Sequence[str] = DIMENSIONS,
    reopen: bool = False,
) -> None:
    """Merge valid feed rows into the named dimensions; see `build_new_versions` for `reopen`."""
    updates = _get_valid_updates(feed, names)
    write_versions(
        warehouse,
        build_new_versions(
            read_stacked_dimensions(warehouse, names),
            updates,
            STACKED_SCD2_CONFIG,
            reopen,
        ),
    )


def repair_histories(warehouse: Warehouse) -> None:
    """Repair all validity dates and flags with `rebuild_validity_ranges`. Ids are preserved, so facts are unaffected."""

    def repair_dimension(name: str) -> None:
        _overwrite_dimension(
            warehouse,
            name,
            rebuild_validity_ranges(
                stack_dimension(warehouse.read(f"dim_{name}"), name),
                STACKED_SCD2_CONFIG,
                FIRST_DAY,
            ),
        )

    run_concurrently(
        warehouse.spark, *(partial(repair_dimension, name) for name in DIMENSIONS)
    )


def scd2_branch_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's dim_feed into a copy of dim_branch, ignoring previously seen values."""
    return _merge_into_working_copy(spark, folder, ["branch"]).read("dim_branch")


def scd2_merge_reopening(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's dim_feed into a copy of dim_branch; reverting to earlier values creates a new version."""
    return _merge_into_working_copy(spark, folder, ["branch"], reopen=True).read(
        "dim_branch"
    )


def scd2_value_dimensions_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's dim_feed into copies of the four single-attribute dimensions; return them stacked."""
    return read_stacked_dimensions(
        _merge_into_working_copy(spark, folder, VALUE_DIMENSIONS), VALUE_DIMENSIONS
    ).drop("city")


def scd2_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the surrogate key and merge action for each dim_feed record."""
    tables = open_tables(spark, folder)
    existing = read_stacked_dimensions(tables)
    feed = single_partition_if_tiny(tables.read("dim_feed"))
    new_versions = pin(
        build_new_versions(
            existing, _get_valid_updates(feed, DIMENSIONS), STACKED_SCD2_CONFIG
        )
    )
    actions = add_merge_actions(
        existing,
        new_versions,
        _get_valid_updates(feed, DIMENSIONS).distinct(),
        STACKED_SCD2_CONFIG,
    )
    ignored = (
        feed.filter(~_is_valid_update(DIMENSIONS))
        .selectExpr("feed_id", "dimension", "'ignored'", "NULL")
        .distinct()
    )
    return actions.select("feed_id", "dimension", "action", "version_id").union(ignored)


def scd2_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair overlaps, gaps and incorrect flags in copies of the folder's dimensions; return all versions.

    `is_changed` marks versions whose start, end or current flag was corrected.
    """
    warehouse = create_working_copy(spark, folder, DIMENSION_TABLES)
    with warehouse.transaction():
        repair_histories(warehouse)
    validity = struct("start_ts", "end_ts", "is_current")
    original = read_stacked_dimensions(open_tables(spark, folder)).withColumn(
        "validity", validity
    )
    joined = lookup_join(
        read_all_versions(warehouse),
        original,
        {"dimension": "dimension", "id": "id"},
        {"stored": "validity"},
    )
    return joined.withColumn("is_changed", validity != col("stored")).drop("stored")


def _overwrite_dimension(warehouse: Warehouse, name: str, stacked: DataFrame) -> None:
    warehouse.replace(
        f"dim_{name}",
        stacked.withColumnsRenamed({"natural_id": f"{name}_id", "value": name}),
    )


def _merge_into_working_copy(
    spark: SparkSession, folder: str, names: Sequence[str], reopen: bool = False
) -> Warehouse:
    warehouse = create_working_copy(spark, folder, [f"dim_{name}" for name in names])
    with warehouse.transaction():
        merge_feed(warehouse, read_table(spark, folder, "dim_feed"), names, reopen)
    return warehouse


def _is_valid_update(names: Sequence[str]) -> Column:
    has_required_fields = "natural_id IS NOT NULL AND value IS NOT NULL AND (city IS NOT NULL OR dimension != 'branch')"
    return col("dimension").isin(*names) & expr(has_required_fields)


def _get_valid_updates(feed: DataFrame, names: Sequence[str]) -> DataFrame:
    return feed.filter(_is_valid_update(names)).withColumn(
        "city", expr(f"if(dimension = 'branch', city, {EMPTY_CITY_SQL})")
    )
