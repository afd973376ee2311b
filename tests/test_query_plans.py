"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id

from tests.support import (
    DISTRIBUTED_CONF,
    data_folder,
    raw_row,
    collect_sorted_rows,
    settings,
    create_table,
)
from tillhouse.cli import reports
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.sizing import BROADCAST_LIMIT, materialise_if_large
from tillhouse.operators.validation import get_rejected_rows, validate_and_deduplicate
from tillhouse.plans.mart import load_mart, read_mart_sales, read_period
from tillhouse.plans.staging import SALE_RULES, valid_sales
from tillhouse.reports.dashboard import compute_chart_data, quantity_by_product_line
from tillhouse.sources.scratch import pin
from tillhouse.sources.warehouse import open_tables, read_table
from tillhouse.streaming.charts import aggregate_daily_sales

# The JVM does not JIT-compile methods larger than this.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def folder():
    return data_folder("sf0.001")


@pytest.fixture
def plan(spark, capsys):
    def explain(df, mode="simple"):
        with settings(
            spark,
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.maxMetadataStringLength": "1000",
            },
        ):
            df.select("*").explain(mode)
        return capsys.readouterr().out

    return explain


def test_chart_prunes_columns_and_shuffles_only_aggregates(spark, folder, plan):
    plan_text = plan(quantity_by_product_line(spark, folder))
    assert (
        plan_text.count("BroadcastHashJoin") == 6
        and plan_text.count("Exchange hashpartitioning") == 1
    )
    assert "invoice_id" not in plan_text and "unit_price" not in plan_text


def test_large_dimensions_are_not_broadcast(spark, folder, plan):
    with settings(spark, DISTRIBUTED_CONF):
        assert "Broadcast" not in plan(quantity_by_product_line(spark, folder))


def test_dashboard_scans_fact_table_once(spark, folder, plan):
    assert (
        plan(compute_chart_data(read_mart_sales(spark, folder))).count(
            "fact_sales.parquet"
        )
        == 1
    )


def test_validation_converts_once_and_preaggregates_before_single_shuffle(
    spark, folder, plan
):
    plan_text = plan(valid_sales(read_table(spark, folder, "raw_sales")))
    _, before_shuffle = plan_text.split("Exchange")
    assert "partial_min" in before_shuffle
    assert plan_text.count("transform(") == 1 and plan_text.count("FileScan") == 1


def test_rejecting_few_duplicates_does_not_shuffle_raw_rows(spark, folder, plan):
    raw_df = read_table(spark, folder, "raw_sales")
    validated_df = pin(validate_and_deduplicate(raw_df, SALE_RULES, ()))
    split_dfs = validated_df.where("sql_state IS NULL"), validated_df.where(
        "sql_state IS NOT NULL"
    )
    assert not re.search(
        r"SortMergeJoin|hashpartitioning\(row_id",
        plan(get_rejected_rows(raw_df, *split_dfs, SALE_RULES)),
    )


def test_large_duplicate_batch_is_validated_in_one_shuffle_and_rejected_in_one_scan(
    spark, tmp_path, plan
):
    # Synthetic sales: 500 already loaded rows, followed by duplicates, invalid rows and a new invoice.
    extra_sales = [
        ("AC-00000001", "4"),
        ("AC-00000002", "many"),
        (None, "4"),
        ("new", "many"),
        ("new", "4"),
        ("new ", "4"),
    ]
    rows = [
        raw_row(row_id, invoice_id=key, quantity=qty)
        for row_id, (key, qty) in enumerate(extra_sales, 500)
    ]
    raw_df = create_table(tmp_path, "raw_sales", [*map(raw_row, range(500)), *rows])
    loaded_ids = [None, "other", "AC-00000001", *(f"AC-{i:08d}" for i in range(500))]
    existing_df = create_table(
        tmp_path, "nds_sales", [(invoice_id,) for invoice_id in loaded_ids]
    )
    with settings(spark, DISTRIBUTED_CONF):
        validated_df = validate_and_deduplicate(
            raw_df, SALE_RULES, ["quantity"], existing_df
        )
        assert plan(validated_df).count("Exchange hashpartitioning(invoice_id") == 1
        valid_df = pin(validated_df.where("sql_state IS NULL"))
        invalid_df = pin(validated_df.where("sql_state IS NOT NULL"))
        rejected_df = get_rejected_rows(raw_df, valid_df, invalid_df, SALE_RULES)
        assert plan(rejected_df).count("raw_sales.parquet") == 1
        assert collect_sorted_rows(
            valid_df, "row_id", "invoice_id", "quantity", "copies"
        ) == [(504, "new", 4, 2)]
        errors = [(501, "22P02"), (502, "23502"), (503, "22P02"), (505, "23505")]
        assert collect_sorted_rows(rejected_df, "row_id", "sql_state") == [
            *((row_id, "23505") for row_id in range(501)),
            *errors,
        ]


def test_sorted_rows_are_numbered_without_a_second_shuffle(spark, plan):
    with settings(spark, DISTRIBUTED_CONF):
        numbered_df = add_row_numbers(
            spark.range(1000).selectExpr("id * 7 % 1000 AS turn"), [desc("turn")]
        )
        assert not re.search(r"Sort \[.*turn", plan(numbered_df))
        assert collect_sorted_rows(numbered_df) == [
            (seq, 1000 - seq) for seq in range(1000)
        ]


def test_streaming_facts_are_preaggregated_before_shuffle_by_store(spark, folder, plan):
    tables = open_tables(spark, folder)
    with settings(spark, DISTRIBUTED_CONF):
        plan_text = plan(aggregate_daily_sales(tables.read("fact_sales"), tables))
    _, before_shuffle = re.split(
        r"Exchange hashpartitioning\(branch_id#\w+, \d+\)", plan_text
    )
    assert (
        "partial_sum"
        in before_shuffle.partition("fact_sales.parquet")[0]
        != before_shuffle
    )


def test_codegen_methods_stay_below_jit_size_limit(spark, folder, plan):
    for df in (
        valid_sales(read_table(spark, folder, "raw_sales")),
        read_mart_sales(spark, folder),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))
        assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_mart_is_sorted_and_period_filter_prunes_year_partitions(spark, folder, plan):
    mart_df = load_mart(spark, folder)
    for path in mart_df.inputFiles():
        dates = (
            pyarrow.parquet.ParquetFile(urlparse(path).path)
            .read(["date"])["date"]
            .to_pylist()
        )
        assert dates == sorted(dates) and all(
            f"/year_actual={day.year}/" in path for day in dates
        )
    plan_text = plan(read_period(mart_df, date(2020, 12, 21), date(2021, 1, 10)))
    assert re.search(
        r"PartitionFilters: \[[^]]*year_actual#\d+ >= 2020[^]]*year_actual#\d+ <= 2021",
        plan_text,
    )
    assert "GreaterThanOrEqual(date,2020-12-21)" in plan_text


def test_row_numbering_balances_skewed_group_across_partitions(spark):
    with settings(spark, DISTRIBUTED_CONF):
        skewed_df = spark.range(100_000).selectExpr(
            "'hot' AS key", "xxhash64(id) AS turn"
        )
        numbered_df = add_row_numbers(skewed_df, ["turn"], within=["key"]).withColumn(
            "task", spark_partition_id()
        )
        partition_stats = collect_sorted_rows(
            numbered_df.groupBy("task").agg(
                count("*").alias("size"), F.max("id").alias("last")
            )
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 33_000
    assert max(max_id for _, _, max_id in partition_stats) == 100_000


def test_skewed_partition_is_split_when_lookup_table_is_too_large_to_broadcast(
    spark, capsys
):
    skewed_df = pin(
        spark.range(90_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
        )
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, {**DISTRIBUTED_CONF, **small_partition_conf}):
        joined_df = lookup_join(
            skewed_df,
            materialise_if_large(skewed_df.groupBy("key").count()),
            {"key": "key"},
            {"copies": "count"},
        )
        assert joined_df.toArrow().num_rows == 90_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_row_numbers_continue_from_large_table_without_shuffle_by_group(spark, plan):
    existing_df = pin(spark.range(100_000).selectExpr("'hot' AS key", "id"))
    with settings(spark, {**DISTRIBUTED_CONF, BROADCAST_LIMIT: "50000"}):
        assert "SortMergeJoin" not in plan(
            add_row_numbers(
                existing_df.toDF("key", "turn"), ["turn"], "id", ["key"], existing_df
            )
        )


@pytest.mark.parametrize("name", sorted(reports()))
def test_reports_avoid_cartesian_joins_and_python_udfs(spark, folder, plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas",
        plan(reports()[name](spark, folder)),
    )
