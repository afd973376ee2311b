"""Tests for warehouse maintenance: compaction, load rollback, reference deduplication and fact corrections."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    DAY,
    raw_row,
    collect_sorted_rows,
    settings,
    create_table,
    write_tables,
)
from tillhouse.operators.sizing import input_bytes
from tillhouse.plans.compaction import GROWING_TABLES, compact_table, compact_tables
from tillhouse.plans.etl import run_incremental_load, run_step
from tillhouse.plans.fact_repairs import fact_apply_edits, remove_reloaded_facts
from tillhouse.plans.mart import MART
from tillhouse.plans.merging import merge_duplicate_references
from tillhouse.plans.withdrawal import roll_back_loads
from tillhouse.schemas import NORMALISED_TABLES, SALE_FIELDS, TABLE_SCHEMAS
from tillhouse.sources.warehouse import open_tables, create_working_copy

LATER = DAY + timedelta(1)


@pytest.fixture
def deliver(warehouse, tmp_path):
    def ingest_batch(*rows, only_land=False):
        with warehouse.transaction():
            warehouse.append("raw_sales", create_table(tmp_path, "raw_sales", rows))
            if not only_land:
                run_incremental_load(warehouse, DAY)

    return ingest_batch


def test_compaction_between_steps_does_not_skip_or_duplicate_rows(warehouse, deliver):
    deliver(raw_row(1), raw_row(2), raw_row(3, date="1/1/2020"), raw_row(4, city=None))
    deliver(raw_row(5), raw_row(6, city=None), only_land=True)
    pending_path = warehouse.paths("raw_sales")[-1]
    compact_table(warehouse, "raw_sales")
    assert pending_path not in [
        *warehouse.paths("raw_sales"),
        *warehouse.unused_parts(),
    ]
    for step in ("validate_sales", "load_nds", "load_dwh", "load_mart"):
        run_step(warehouse, step, DAY)
        for table in GROWING_TABLES:
            compact_table(warehouse, table)
    assert pending_path in warehouse.unused_parts()
    assert [warehouse.read(table).count() for table in GROWING_TABLES] == [
        6,
        4,
        2,
        4,
        4,
        4,
    ]
    assert [len(warehouse.read(table).inputFiles()) for table in GROWING_TABLES] == [
        1,
        1,
        1,
        1,
        1,
        2,
    ]


def test_compaction_skips_large_files(warehouse, deliver):
    for row_ids in (range(5000), [5001], [5002]):
        deliver(*map(raw_row, row_ids), only_land=True)
    large_batch_path = warehouse.paths("raw_sales")[0]
    compact_table(warehouse, "raw_sales", file_bytes=80_000)
    assert (
        warehouse.paths("raw_sales")[:-1] == [large_batch_path]
        and warehouse.read("raw_sales").count() == 5002
    )


def append_dummy_raw_sales(warehouse, num_rows, files):
    # Fill the fields with synthetic hashes so the data barely compresses.
    column_exprs = {
        "row_id": "id",
        **{name: f"md5(id || '{name}')" for name in SALE_FIELDS},
    }
    select_exprs = (
        f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in TABLE_SCHEMAS["raw_sales"].items()
    )
    with warehouse.transaction():
        return warehouse.append(
            "raw_sales",
            warehouse.spark.range(num_rows, numPartitions=files).selectExpr(
                *select_exprs
            ),
        )


def test_single_output_file_is_splittable_on_read(spark, warehouse):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        assert (
            append_dummy_raw_sales(warehouse, 40_000, files=1)
            .select(spark_partition_id())
            .distinct()
            .count()
            > 2
        )


def test_compaction_is_parallel_and_idempotent(spark, warehouse):
    landed_df = append_dummy_raw_sales(warehouse, 4000, files=8)
    file_bytes = input_bytes(landed_df) * 5 // 4
    compact_table(warehouse, "raw_sales", file_bytes)
    compacted_df = warehouse.read("raw_sales")
    paths = warehouse.paths("raw_sales")
    assert len(compacted_df.inputFiles()) == min(
        2, spark.sparkContext.defaultParallelism
    )
    assert collect_sorted_rows(compacted_df) == collect_sorted_rows(landed_df)
    compact_table(warehouse, "raw_sales", file_bytes)
    assert warehouse.paths("raw_sales") == paths


def test_compacts_tables_in_one_commit_and_preserves_pending_batch(warehouse, deliver):
    deliver(raw_row(1), raw_row(2, city=None))
    deliver(raw_row(3), raw_row(4, city=None))
    deliver(raw_row(5), raw_row(6, invoice_id="AC-00000001"), only_land=True)
    commits_before = warehouse.commits
    compact_tables(warehouse, GROWING_TABLES)
    assert warehouse.commits == commits_before + 1
    assert [len(warehouse.read(table).inputFiles()) for table in GROWING_TABLES] == [
        1
    ] * 6
    with warehouse.transaction():
        run_incremental_load(warehouse, DAY)
    assert [warehouse.read(table).count() for table in GROWING_TABLES] == [
        6,
        3,
        3,
        3,
        3,
        3,
    ]


def test_adopted_fact_blocks_duplicates_after_compaction_and_survives_rollback(
    spark, warehouse, deliver, tmp_path
):
    with warehouse.transaction():
        legacy_folder = write_tables(
            tmp_path / "old", fact_sales=[(7, 20210105, None, "AC-00000002")]
        )
        warehouse.adopt(open_tables(spark, legacy_folder), ["fact_sales"])
    deliver(raw_row(1))
    compact_table(warehouse, "fact_sales")
    deliver(raw_row(2), raw_row(3))
    assert collect_sorted_rows(warehouse.read("fact_sales"), "invoice_id") == [
        (f"AC-0000000{i}",) for i in (1, 2, 3)
    ]
    with warehouse.transaction():
        roll_back_loads(warehouse, DAY, DAY, DAY)
    assert collect_sorted_rows(warehouse.read("fact_sales"), "id", "invoice_id") == [
        (7, "AC-00000002")
    ]


@pytest.mark.parametrize("was_repaired", [False, True])
def test_rollback_promotes_first_valid_duplicate_and_preserves_other_data(
    warehouse, deliver, was_repaired
):
    deliver(
        raw_row(1, invoice_id="A"),
        raw_row(2, invoice_id="B"),
        raw_row(3, date="1/1/1970"),
        raw_row(4, city=None),
        raw_row(5, LATER, invoice_id="A", quantity="many"),
        raw_row(6, LATER, invoice_id="A ", quantity="6"),
        raw_row(7, LATER, invoice_id="A", quantity="7"),
        raw_row(8, LATER, invoice_id="C", date="1/1/2020"),
    )
    if was_repaired:
        with warehouse.transaction():
            remove_reloaded_facts(warehouse)
    deliver(raw_row(9, LATER, invoice_id="D"))
    unaffected_facts = collect_sorted_rows(
        warehouse.read("fact_sales").filter("invoice_id > 'B'")
    )
    unaffected_files = {
        path for path in warehouse.read(MART).inputFiles() if "=2020/" in path
    }
    last_batch_path = warehouse.paths("raw_sales")[-1]
    file_snapshots = []
    for _ in range(2):
        with warehouse.transaction():
            roll_back_loads(warehouse, DAY, DAY, LATER)
        file_snapshots.append(
            [set(warehouse.read(table).inputFiles()) for table in GROWING_TABLES]
        )

    assert file_snapshots[0] == file_snapshots[1]
    assert collect_sorted_rows(warehouse.read("raw_sales"), "row_id") == [
        (5,),
        (6,),
        (7,),
        (8,),
        (9,),
    ]
    assert collect_sorted_rows(warehouse.read("errors"), "row_id", "sql_state") == [
        (5, "22P02"),
        (7, "23505"),
    ]
    assert warehouse.read("quarantined_sales").isEmpty()
    for table in ("valid_sales", "nds_sales", "fact_sales", MART):
        assert collect_sorted_rows(warehouse.read(table), "invoice_id", "quantity") == [
            ("A", 6),
            ("C", 4),
            ("D", 4),
        ]
    assert (
        collect_sorted_rows(warehouse.read("fact_sales").filter("invoice_id > 'B'"))
        == unaffected_facts
    )
    assert unaffected_files and unaffected_files < set(
        warehouse.read(MART).inputFiles()
    )
    assert last_batch_path in warehouse.paths("raw_sales")
    assert not any(
        path.startswith(unused_path)
        for path in warehouse.paths(MART)
        for unused_path in warehouse.unused_parts()
    )


def test_merge_duplicate_references_is_idempotent(spark, tmp_path, either_route):
    lookup = [(1, "city", "Oslo"), (2, "city", " OSLO "), (3, "city", "Oslo\t")]
    lookup += [
        (1, "payment", ""),
        (2, "payment", " "),
        (3, "payment", None),
        (4, "payment", None),
    ]
    branches = [(1, "A", 2), (2, "A", 1), (3, "a", 2), (4, "A", 9), (5, "A", 9)]
    sales = [("x", 2, 2, None, 2, 2), ("y", 5, 1, 1, 1, 4)]
    folder = write_tables(
        tmp_path, nds_lookup=lookup, nds_branch=branches, nds_sales=sales
    )
    warehouse = create_working_copy(spark, folder, NORMALISED_TABLES)
    for _ in range(2):
        with warehouse.transaction():
            merge_duplicate_references(warehouse)
    assert collect_sorted_rows(warehouse.read("merged_references")) == [
        ("branch", 2, 1),
        ("city", 2, 1),
        ("payment", 2, 1),
    ]
    assert set(collect_sorted_rows(warehouse.read("nds_lookup"))) == {
        row for row in lookup if row[0] != 2
    }
    assert collect_sorted_rows(warehouse.read("nds_branch")) == [
        (1, "A", 1),
        (3, "a", 1),
        (4, "A", 9),
        (5, "A", 9),
    ]
    assert [row[:6] for row in collect_sorted_rows(warehouse.read("nds_sales"))] == [
        ("x", 1, 2, None, 2, 1),
        sales[1],
    ]


def test_edits_do_not_drop_facts_from_mart(spark, tmp_path):
    noon = datetime(2021, 1, 5, 12)
    next_day = datetime(2021, 1, 6, 9)
    out_of_range = datetime(1970, 1, 1)
    # Each case is (fact timestamp, edited timestamp, expected date key).
    cases = [
        (None, None, 20210105),
        (noon, None, 20210105),
        (None, next_day, 20210106),
        (noon, next_day, 20210106),
        (next_day, next_day, 20210105),
        (noon, out_of_range, None),
    ]
    facts = [
        (i, 20210105, fact_ts, str(i), 1, 1, 1, 1, 1, 2.0, 1, 5.0)
        for i, (fact_ts, _, _) in enumerate(cases)
    ]
    sales = [
        (str(i), 1, 1, 1, 1, 1, edited_ts, 2.0, 9, 5.0)
        for i, (_, edited_ts, _) in enumerate(cases)
    ]
    corrected_df = fact_apply_edits(
        spark, write_tables(tmp_path, fact_sales=facts, nds_sales=sales)
    )
    expected = [
        (i, date_key, edited_ts, 9)
        for i, (_, edited_ts, date_key) in enumerate(cases)
        if date_key
    ]
    assert (
        collect_sorted_rows(corrected_df, "id", "date", "datetime", "quantity")
        == expected
    )
