"""Row numbers, running aggregates and lag values that scale to groups of any size.

A window that is unpartitioned, or partitioned by a hot key, processes all of its rows in one task.
These operators range-partition the rows evenly instead. Each partition is windowed independently,
seeded with a single carry-over row that aggregates the preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillhouse.operators.sizing import (
    broadcast_if_small,
    fits_one_task,
    single_partition_if_tiny,
    materialise_if_large,
)
from tillhouse.sources.scratch import pin


class RunningAggregate(NamedTuple):
    """An aggregate of `value` whose function can also merge partial results: sum, min or max."""

    combine: Callable[[str], Column]
    value: Column


def add_running_aggregates(
    df: DataFrame,
    within: Sequence[str],
    order_cols: Sequence[str | Column],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add a column per aggregate, computed over the preceding rows in each `within` group.

    The columns are null in a group's first row. To emulate `lag`, take the maximum of a struct that
    starts with the order columns.
    """

    def aggregate_preceding(
        input_df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str | Column],
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumns(
            {name: agg.combine(name).over(window) for name, agg in aggregates.items()}
        )

    values_df = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    partition_id = spark_partition_id()
    if fits_one_task(df):
        return aggregate_preceding(
            values_df.coalesce(1).withColumn("_slice", partition_id),
            ["_slice", *within],
            order_cols,
        ).drop("_slice")

    # Range boundaries are randomly sampled. Materialise so a task retry can't move rows between partitions.
    partitioned_df = pin(
        values_df.repartitionByRange(*within, *order_cols).withColumn(
            "_slice", partition_id
        )
    )
    partial_aggs_df = partitioned_df.groupBy("_slice", *within).agg(
        *(agg.combine(name).alias(name) for name, agg in aggregates.items())
    )
    carry_over_df = aggregate_preceding(partial_aggs_df, within, ["_slice"]).dropna(
        "all", subset=list(aggregates)
    )
    seeded_df = partitioned_df.withColumn("_is_row", lit(True)).unionByName(
        carry_over_df, allowMissingColumns=True
    )
    # One task per range partition; hashing the ids would give some tasks several and others none.
    repartitioned_df = seeded_df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_slice"
    )
    return (
        aggregate_preceding(
            repartitioned_df, ["_slice", *within], ["_is_row", *order_cols]
        )
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def add_row_numbers(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    output_col: str = "id",
    within: Sequence[str] = (),
    stored: DataFrame | None = None,
) -> DataFrame:
    """Add `output_col` with consecutive 1-based row numbers per `within` group, ordered by `order_cols`.

    If `stored` is given, numbering continues from each group's maximum `output_col` in that table.
    """
    if within or fits_one_task(df):
        counted_df = add_running_aggregates(
            df, within, order_cols, {"_earlier": RunningAggregate(F.sum, lit(1))}
        )
    else:
        counted_df = _count_preceding_rows(df, order_cols)
    row_number = expr("coalesce(_earlier, 0) + 1")
    if stored is None:
        return counted_df.select(*df.columns, row_number.alias(output_col))
    max_ids_df = (
        single_partition_if_tiny(stored)
        .groupBy(*within)
        .agg(F.max(output_col).alias("_largest"))
    )
    if within:
        counted_df = counted_df.join(
            broadcast_if_small(materialise_if_large(max_ids_df)), list(within), "left"
        )
    offset = col("_largest") if within else max_ids_df.scalar()
    return counted_df.select(
        *df.columns, (coalesce(offset, lit(0)) + row_number).alias(output_col)
    )


def rank_rows(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add `output_col` with the SQL `RANK` by `value_col` descending, or null where the value is null."""
    counts_df = df.dropna(subset=[value_col]).groupBy(value_col).count()
    ranks_df = add_running_aggregates(
        counts_df,
        [],
        [desc(value_col)],
        {output_col: RunningAggregate(F.sum, col("count"))},
    )
    ranks_df = ranks_df.select(
        value_col, (coalesce(output_col, lit(0)) + 1).alias(output_col)
    )
    return df.join(broadcast_if_small(ranks_df), value_col, "left")


def compute_exact_medians(
    value_counts_df: DataFrame,
    group_sizes_df: DataFrame,
    within: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Compute each group's exact `median` from the `count` per distinct value and the `count` per group.

    Unlike Spark's `median`, this never collects all of a group's values in one task.
    """
    cumulative_df = add_running_aggregates(
        value_counts_df,
        within,
        [value_col],
        {"_below": RunningAggregate(F.sum, col("count"))},
    )
    with_sizes_df = cumulative_df.join(
        broadcast_if_small(group_sizes_df.withColumnRenamed("count", "_size")),
        list(within),
    )
    count_below = coalesce("_below", lit(0))
    middle_values_df = with_sizes_df.filter(
        col("_size").between(2 * count_below, 2 * (count_below + col("count")))
    )
    return middle_values_df.groupBy(*within).agg(
        ((F.min(value_col) + F.max(value_col)).cast("double") / 2).alias("median")
    )


def _count_preceding_rows(
    df: DataFrame, order_cols: Sequence[str | Column]
) -> DataFrame:
    """Add `_earlier`, the preceding row count, in one shuffle: the index within a partition plus its offset."""
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    partitioned_df = pin(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats_df = partitioned_df.groupBy("_slice").agg(
        count("*").alias("_size"), F.min("_place").alias("_start")
    )
    offsets_df = partition_stats_df.selectExpr(
        "_slice", "sum(_size) OVER (ORDER BY _slice) - _size - _start AS _shift"
    )
    return partitioned_df.join(broadcast(offsets_df), "_slice").withColumn(
        "_earlier", col("_place") + col("_shift")
    )
