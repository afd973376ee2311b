"""Deduplication and sequential surrogate key assignment.

Both use aggregations, so map-side combining reduces a hot key to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.sizing import single_partition_if_tiny


def deduplicate_keep_first(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    **extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by `order_cols`, with `extra_aggs` computed over all of that key's rows."""
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    aggregates = {"_first": F.min(struct(*order_cols, *value_cols)), **extra_aggs}
    first_rows_df = df.groupBy(*key_cols).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return first_rows_df.select(*key_cols, "_first.*", *extra_aggs)


def get_first_occurrences(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each distinct combination of `key_cols` with its earliest `order_cols` values.

    The minimum of the last order column is computed first. That uses a hash aggregate and leaves
    few rows for the slower minimum over the full sort key.
    """
    *leading_cols, last_col = order_cols
    return deduplicate_keep_first(
        df.groupBy(*key_cols, *leading_cols).agg(F.min(last_col).alias(last_col)),
        key_cols,
        order_cols,
    )


def get_or_create_ids(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Assign a surrogate `id` and an `is_new` flag to each distinct key in `incoming_df`.

    Keys found in `existing_df` reuse their smallest existing id. New keys continue from the maximum
    existing id in `order_cols` order, as if inserted one at a time. To process several tables at
    once, union them and identify each by the `within` columns.
    """
    group_cols = [*within, *key_cols]
    candidates_df = incoming_df.select(*group_cols, struct(*order_cols).alias("_turn"))
    combined_df = single_partition_if_tiny(
        candidates_df.unionByName(
            existing_df.select(*group_cols, "id"), allowMissingColumns=True
        )
    )
    incoming_keys_df = (
        combined_df.groupBy(*group_cols)
        .agg(
            F.expr("min(_turn) AS _turn"),
            F.expr("min(id) IS NULL AS is_new"),
            F.expr("min(id) AS id"),
        )
        .filter("_turn IS NOT NULL")
    )
    new_keys_df = add_row_numbers(
        incoming_keys_df.filter("is_new").drop("id"),
        ["_turn"],
        "id",
        within,
        existing_df,
    )
    return incoming_keys_df.filter("NOT is_new").unionByName(new_keys_df).drop("_turn")
