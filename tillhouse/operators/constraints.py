"""Primary and foreign key checks, since Parquet tables can't enforce constraints.

Rows are aggregated by key before any join, so hot keys don't cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillhouse.operators.sizing import broadcast_if_small


def find_primary_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, each with its `row_count`."""
    has_null = " OR ".join(f"`{name}` IS NULL" for name in key_cols)
    return _count_rows(df, key_cols).filter(f"row_count > 1 OR {has_null}")


def find_foreign_key_violations(
    df: DataFrame, referenced_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the keys missing from `referenced_df`, each with its `row_count`. Nulls are allowed, as in SQL."""
    key_counts_df = _count_rows(df.dropna(subset=list(key_cols)), key_cols)
    return key_counts_df.join(
        broadcast_if_small(referenced_df.select(*key_cols)), list(key_cols), "left_anti"
    )


def _count_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*key_cols).agg(count("*").alias("row_count"))
