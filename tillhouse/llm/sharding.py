"""Split an ordered table into contiguous shards of roughly equal byte size, using only built-in functions.

Rows are range-partitioned and sorted, which is the only shuffle of the full rows. A row's global
prefix sum is the total of all preceding partitions plus a running sum within its own partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from tillhouse.llm.frames import get_shuffle_partitions
from tillhouse.sources.scratch import pin


def stored_size() -> Column:
    """Return the UTF-8 byte length of `text` (zero if null) plus one byte for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def shard_documents(documents: DataFrame, num_shards: int = 8) -> DataFrame:
    """Assign shards balanced by `stored_size`, ordering by `doc_id` and breaking ties by a hash of the text."""
    return assign_shards(
        documents, num_shards, stored_size(), [col("doc_id"), xxhash64("text")]
    )


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Add each row's `shard` and its consecutive `slot` within that shard. Both are zero-based and follow `order_by`.

    The total `size` is split into equal ranges, and each row is assigned to the range containing its midpoint.
    A shard therefore deviates from its target size by at most the largest row, and a row larger than the target
    may leave a shard empty. Nulls sort last, and a null or negative size counts as zero. Tied and duplicate rows
    get consecutive slots and may be split across a shard boundary.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1.")
    value_cols = [f"value_{index}" for index in range(len(df.columns))]
    key_cols = [f"key_{index}" for index in range(len(order_by) + 1)]
    # Use the partition id as the last sort key so that otherwise tied rows can span several range partitions.
    keyed = df.select(
        "*", *order_by, spark_partition_id(), greatest(size.cast("long"), lit(0))
    )
    sort_keys = [asc_nulls_last(key) for key in key_cols]
    sorted_rows = (
        keyed.toDF(*value_cols, *key_cols, "size")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # Range boundaries are sampled. Materialize once so that they and the row positions are stable across task retries.
    position_cols = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    indexed = pin(sorted_rows.withColumns(position_cols).drop(*key_cols))

    shard_ranges = broadcast(
        pin(_compute_shard_ranges(indexed.select("part", "place", "size"), num_shards))
    )
    joined = indexed.join(shard_ranges, "part").filter(
        "place BETWEEN first_place AND last_place"
    )
    original_names = {
        value_col: name
        for value_col, name in zip(value_cols, df.columns)
        if name.lower() not in ("shard", "slot")
    }
    restored_cols = (
        col(value_col).alias(name) for value_col, name in original_names.items()
    )
    return joined.select(
        *restored_cols,
        expr("int(shard) AS shard"),
        expr("first_slot + place - first_place AS slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet files to a new directory, partitioned by shard. Each file is sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_shard_ranges(row_sizes: DataFrame, num_shards: int) -> DataFrame:
    """Return the row position range of each (partition, shard) pair. The result has fewer rows than partitions + shards."""
    # This global window only processes one row per partition, regardless of table size.
    global_window = Window.partitionBy(isnull("part"))
    partition_sizes = row_sizes.groupBy("part").agg(F.sum("size").alias("size"))
    offsets = partition_sizes.select(
        "part",
        (F.sum("size").over(global_window.orderBy("part")) - col("size")).alias(
            "offset"
        ),
        greatest(F.sum("size").over(global_window), lit(1)).alias("total"),
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = row_sizes.repartitionById(
        get_shuffle_partitions(row_sizes), "part"
    ).join(broadcast(offsets), "part")
    prefix_sums = with_offsets.withColumn(
        "end", col("offset") + F.sum("size").over(running_window)
    )
    shard = expr(
        f"least(CAST(2 * `end` - size AS decimal(20)) * {num_shards} div (2 * total), {num_shards - 1}) AS shard"
    )
    shard_ranges = prefix_sums.groupBy("part", shard).agg(
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        count("*").alias("rows"),
    )
    first_slot = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - col(
        "rows"
    )
    return shard_ranges.withColumn("first_slot", first_slot)
