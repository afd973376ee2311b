"""Deduplicate lookup values and branches stored under multiple ids, keeping the smallest id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import (
    broadcast_if_small,
    single_partition_if_tiny,
    materialise_if_large,
)
from tillhouse.plans.normalised import filter_lookup_by_kind
from tillhouse.schemas import NATURAL_IDS, NORMALISED_TABLES
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import pin
from tillhouse.sources.warehouse import Warehouse, create_working_copy


def merge_duplicate_references(warehouse: Warehouse) -> DataFrame:
    """Merge values that differ only in case or surrounding spaces, then branches with the same code and city.

    Foreign keys in sales are remapped to the surviving ids. Null values and branches with a null or unknown
    city are never treated as duplicates. Facts keep their dimension versions. Returns the rows appended to
    merged_references, where merged branches have the kind `branch`.
    """
    lookup = single_partition_if_tiny(warehouse.read("nds_lookup"))
    duplicate_values = pin(
        _find_duplicates(
            lookup.filter("value IS NOT NULL").selectExpr(
                "kind", "id", "lower(trim(value)) AS value"
            )
        )
    )
    branches = _remap_foreign_keys(
        single_partition_if_tiny(warehouse.read("nds_branch")),
        duplicate_values,
        {"city": "city_id"},
    )
    branches_with_city = lookup_join(
        branches,
        filter_lookup_by_kind(lookup, "city"),
        {"city_id": "id"},
        {},
        "left_semi",
    )
    duplicate_branches = _find_duplicates(
        branches_with_city.selectExpr("'branch' AS kind", "id", "branch", "city_id")
    )
    id_mapping = warehouse.append(
        "merged_references",
        duplicate_values.filter("kind != 'branch'").union(duplicate_branches),
    )
    if id_mapping.isEmpty():
        return id_mapping

    def remap_table(table: str) -> None:
        if warehouse.has(table):
            warehouse.replace(
                table,
                _remap_foreign_keys(warehouse.read(table), id_mapping, NATURAL_IDS),
            )

    duplicate_ids = broadcast_if_small(id_mapping)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            "nds_lookup", lookup.join(duplicate_ids, ["kind", "id"], "left_anti")
        ),
        lambda: warehouse.replace(
            "nds_branch",
            branches.join(
                filter_lookup_by_kind(duplicate_ids, "branch"), "id", "left_anti"
            ),
        ),
        lambda: remap_table("nds_sales"),
        lambda: remap_table("quarantined_sales"),
    )
    return id_mapping


def nds_merge_duplicate_references(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the duplicates in a copy of the folder's normalised layer; return its sales with their `changed_keys`."""
    warehouse = create_working_copy(spark, folder, NORMALISED_TABLES)
    sales = warehouse.read("nds_sales")
    with warehouse.transaction():
        id_mapping = merge_duplicate_references(warehouse)
    return _remap_foreign_keys(sales, id_mapping, NATURAL_IDS)


def _find_duplicates(df: DataFrame) -> DataFrame:
    """Return the `kind` and `id` of each duplicate row, with the smallest id in its group as `merged_into`."""
    match_columns = [name for name in df.columns if name != "id"]
    surviving_ids = df.groupBy(*match_columns).agg(F.min("id").alias("merged_into"))
    joined = df.join(
        broadcast_if_small(materialise_if_large(surviving_ids)), match_columns
    )
    return joined.filter("id != merged_into").select("kind", "id", "merged_into")


def _remap_foreign_keys(
    df: DataFrame, id_mapping: DataFrame, foreign_keys: dict[str, str]
) -> DataFrame:
    """Replace merged ids in `foreign_keys` (kind to column), counting each row's changes in `changed_keys`."""
    df = df.withColumn("changed_keys", lit(0))
    for kind, column in foreign_keys.items():
        df = lookup_join(
            df,
            materialise_if_large(filter_lookup_by_kind(id_mapping, kind)),
            {column: "id"},
            {"survivor": "merged_into"},
            "left",
        )
        change_count = expr("changed_keys + int(survivor IS NOT NULL)")
        df = df.withColumns(
            {column: coalesce("survivor", column), "changed_keys": change_count}
        ).drop("survivor")
    return df
