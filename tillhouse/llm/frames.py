"""Key, join and intermediate table helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from tillhouse.llm.tasks import temp_column_name
from tillhouse.operators.sizing import broadcast_if_small
from tillhouse.sources.scratch import mark_temporary, new_scratch_path, temporary_tables

# The composite key that identifies a document in intermediate tables and defines the document sort order.
KEY = ("key_id", "key_hash")

_MAX_ID = (1 << 63) - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_utf8_bytes(column: str | Column = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def document_key() -> list[Column]:
    """Return the KEY column expressions. Rows share a key only if they have the same ID and text."""
    key_exprs = coalesce(col("doc_id").cast("long"), lit(_MAX_ID)), xxhash64(
        to_utf8_bytes()
    )
    return [expr.alias(name) for expr, name in zip(key_exprs, KEY)]


def join_on_document_key(
    documents: DataFrame,
    results_df: DataFrame,
    column_mapping: Mapping[str, str],
    how: str = "left",
    is_narrow: bool = True,
) -> DataFrame:
    """Join documents with `results_df`, which has one row per KEY.

    `column_mapping` maps output column names to columns of `results_df`. Results with large arrays take many
    times their on-disk size in memory, so a broadcast join is only considered when `is_narrow` is set.
    """
    join_keys = [temp_column_name() for _ in KEY]
    keyed_df = documents.withColumns(dict(zip(join_keys, document_key())))
    right_df = results_df.select(
        *(
            col(source).alias(name)
            for name, source in [*zip(join_keys, KEY), *column_mapping.items()]
        )
    )
    return (
        keyed_df.drop(*column_mapping)
        .join(broadcast_if_small(right_df) if is_narrow else right_df, join_keys, how)
        .drop(*join_keys)
    )


def written(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialise its result as Parquet in the shared scratch directory.

    The transformation's intermediate tables and shuffle files are cleaned up.
    """

    @wraps(build)
    def build_and_write(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = mark_temporary(new_scratch_path(spark, "pin"))
        with working_space(spark):
            result_df = build(df, *args, **kwargs)
            result_df.write.parquet(path)
        return spark.read.schema(result_df.schema).parquet(path)

    return build_and_write


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the context, and intermediate tables on exit.

    Otherwise Spark keeps shuffle files until garbage collection, so their disk usage accumulates.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with temporary_tables(spark):
            yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def num_parts_for_size(total_size: int | None, part_size: int) -> int:
    """Return the number of parts of `part_size` needed to hold `total_size`, with a minimum of one."""
    return max(1, -(-(total_size or 0) // part_size))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
