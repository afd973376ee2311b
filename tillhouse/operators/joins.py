"""Size- and skew-aware joins between a batch and tables that may be much smaller or larger."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tillhouse.operators.sizing import (
    broadcast_if_small,
    fits_broadcast,
    materialise_if_large,
)
from tillhouse.sources.scratch import pin

_MAX_HOT_KEYS = 10_000


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Mapping[str, str],
    output_columns: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Enrich `df` with columns from the matching rows of `table`.

    `on` maps join keys in `df` to those in `table`. `output_columns` maps new column names to columns in `table`.
    """
    key_aliases = {f"_match_{name}": source for name, source in on.items()}
    lookup_df = table.selectExpr(
        *(
            f"`{source}` AS `{name}`"
            for name, source in {**key_aliases, **output_columns}.items()
        )
    )
    condition = expr(" AND ".join(f"`{name}` = `_match_{name}`" for name in on))
    return df.join(broadcast_if_small(lookup_df), condition, how).drop(*key_aliases)


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    count_column: str,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if `table` is small enough, otherwise fall back to `skew_aware_shuffle_join`."""
    if fits_broadcast(table):
        return df.join(broadcast(table), join_keys, how).drop(count_column)
    return skew_aware_shuffle_join(df, table, join_keys, count_column, how)


def skew_aware_shuffle_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    count_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a narrow, materialised table whose `count_column` holds the row count for each join key.

    Hot keys (over 1/10,000 of the total count, so there are fewer than 10,000 of them) are broadcast.
    Only rows with the remaining keys are shuffled, which avoids skewed partitions.
    """
    is_hot = (
        col(count_column)
        > (table.agg(F.sum(count_column)).first()[0] or 0) // _MAX_HOT_KEYS
    )
    hot_keys_df = broadcast(table.filter(is_hot))
    non_hot_joined_df = df.join(hot_keys_df, join_keys, "left_anti").join(
        table.filter(~is_hot), join_keys, how
    )
    return (
        df.join(hot_keys_df, join_keys)
        .unionByName(non_hot_joined_df)
        .drop(count_column)
    )


def get_anti_join_keys(
    batch_df: DataFrame, history_df: DataFrame, join_key: str
) -> DataFrame:
    """Return keys from `history_df` for an anti join, including at least those also present in `batch_df`.

    A large history is filtered with a semi join on the key column alone, which needs no shuffle if the batch's
    keys can be broadcast. Usually few keys remain, so the anti join avoids shuffling the batch's other columns.
    """
    existing_keys_df = history_df.select(join_key)
    if fits_broadcast(existing_keys_df):
        return broadcast(existing_keys_df)
    batch_keys_df = materialise_if_large(batch_df.select(join_key).distinct())
    if fits_broadcast(batch_keys_df):
        matched_keys_df = existing_keys_df.join(
            broadcast(batch_keys_df), join_key, "left_semi"
        ).distinct()
    else:
        matched_keys_df = existing_keys_df.distinct().join(
            batch_keys_df.hint("merge"), join_key, "left_semi"
        )
    return broadcast_if_small(pin(matched_keys_df))
