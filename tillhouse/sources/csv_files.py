"""Parallel reader for CSV files of any size, with support for multiline quoted fields.

In multiline mode, Spark's CSV reader assigns a whole file to one task, because a task that starts
mid-file can't know whether it is inside quotes. Here each block of a file counts its records for
both cases, and the quote parity of the preceding blocks determines which count applies.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
)

from tillhouse.functions.csv_text import ends_inside_quotes
from tillhouse.operators.ordering import RunningAggregate, add_running_aggregates
from tillhouse.operators.sizing import broadcast_if_small
from tillhouse.sources.scratch import pin

# The maximum number of consecutive lines per block, even for non-splittable compressed files.
BLOCK_LINES = 100_000


class CsvRecords(NamedTuple):
    """`files` contains each non-empty file's `path` and `ends_inside_quotes` flag.

    `records` contains each `record` of the files with balanced quotes, including its line terminator,
    with its `path`, its `record_no` (0 for the header) and a `serial` number that increases across all files.
    """

    files: DataFrame
    records: DataFrame


def read_records(spark: SparkSession, path: str | list[str]) -> CsvRecords:
    """Read UTF-8 CSV records from `path`, which accepts files, directories or glob patterns."""
    lines = _read_lines_with_quote_parity(spark, path)
    blocks = _compute_block_offsets(lines)
    files = blocks.groupBy("path").agg(expr("sum(flips) % 2 = 1 AS ends_inside_quotes"))
    valid_blocks = pin(
        blocks.join(files.filter("NOT ends_inside_quotes"), "path", "left_semi")
    )

    record_starts_sql = (
        "if(starts_inside, line_no - begun_if_outside, begun_if_outside)"
    )
    numbered_lines = lines.join(
        broadcast_if_small(valid_blocks), ["path", "block"]
    ).selectExpr(
        "path",
        f"before_in_file + {record_starts_sql} - 1 AS record_no",
        f"before_in_all + {record_starts_sql} AS serial",
        "starts_inside = is_flipped AND NOT is_flip AS is_whole",
        "struct(block, line_no, line) AS piece",
    )
    record_keys = ["path", "record_no", "serial"]
    single_line_records = numbered_lines.filter("is_whole").select(
        *record_keys, col("piece.line").alias("record")
    )
    concatenated_lines = expr(
        "array_join(sort_array(collect_list(piece)).line, '') AS record"
    )
    return CsvRecords(
        files,
        single_line_records.union(
            numbered_lines.filter("NOT is_whole")
            .groupBy(*record_keys)
            .agg(concatenated_lines)
        ),
    )


def _read_lines_with_quote_parity(
    spark: SparkSession, path: str | list[str]
) -> DataFrame:
    """Read lines and annotate each with its quote parity within its block.

    `is_flip` marks lines with an odd number of quotes; `is_flipped` marks lines preceded by an odd number of those.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        concat("value", lit("\n")).alias("line"),
        ends_inside_quotes(col("value")).alias("is_flip"),
    )
    lines = lines.withColumn(
        "block", expr(f"struct(split, position div {BLOCK_LINES} AS part)")
    )
    block_window = Window.partitionBy("path", "block").orderBy("position")
    is_flipped = (count_if("is_flip").over(block_window) % 2 == 1) != col("is_flip")
    numbered_lines = lines.withColumns(
        {"line_no": row_number().over(block_window), "is_flipped": is_flipped}
    )
    record_starts_if_unquoted = count_if(~col("is_flipped")).over(block_window)
    return pin(
        numbered_lines.withColumn("begun_if_outside", record_starts_if_unquoted).drop(
            "split", "position"
        )
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute whether each block starts inside quotes (`starts_inside`) and how many records start before it."""
    blocks = lines.groupBy("path", "block").agg(
        expr("count_if(is_flip) AS flips"),
        expr("count_if(is_flipped) AS flipped"),
        expr("count(*) AS lines"),
    )
    with_quote_state = add_running_aggregates(
        pin(blocks),
        ["path"],
        ["block"],
        {"earlier_flips": RunningAggregate(F.sum, col("flips"))},
    )
    with_quote_state = with_quote_state.withColumn(
        "starts_inside", expr("coalesce(earlier_flips, 0) % 2 = 1")
    )
    record_offset = RunningAggregate(
        F.sum, expr("if(starts_inside, flipped, lines - flipped)")
    )
    with_file_offsets = add_running_aggregates(
        with_quote_state, ["path"], ["block"], {"before_in_file": record_offset}
    )
    return pin(
        add_running_aggregates(
            with_file_offsets, [], ["path", "block"], {"before_in_all": record_offset}
        ).fillna(0)
    )
