"""Test that streaming results are independent of micro-batch boundaries, failures and restarts."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    DAY,
    assert_matches_statement,
    raw_row,
    collect_sorted_rows,
    settings,
    create_table,
    write_tables,
)
from tillhouse.operators.sizing import input_bytes
from tillhouse.plans.dimensions import read_all_versions
from tillhouse.plans.landing import read_landed_records
from tillhouse.schemas import DIMENSION_TABLES, RAW_ARRIVAL_ORDER
from tillhouse.sources import scratch
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.warehouse import Warehouse, open_tables, read_table
from tillhouse.streaming.backfill import backfill
from tillhouse.streaming.charts import (
    read_hourly_activity,
    hourly_activity_stream,
    weekly_income_stream,
)
from tillhouse.streaming.loads import (
    dimension_stream,
    landing_stream,
    validation_stream,
    warehouse_stream,
)
from tillhouse.streaming.runner import BATCH_LIMIT, read_inbox

EDGE_CASE_TABLES = generate_edge_case_tables(seed=1)
SORTED_RAW_SALES = sorted(
    EDGE_CASE_TABLES["raw_sales"], key=lambda row: (row["load_date"], row["row_id"])
)


class CrashesBeforeCommit(Warehouse):
    def _commit(self):
        raise OSError("crash")


class CrashesAfterCommit(Warehouse):
    """Simulate a crash after the warehouse commits a batch but before Spark records it in the checkpoint."""

    def _commit(self):
        super()._commit()
        raise OSError("crash")


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Provide a helper that streams batches and returns the warehouse. The second and third crash and are retried."""

    def run_stream(job, table, warehouse_cls):
        stream_df = read_inbox(spark, str(tmp_path / "inbox"), table)
        job(stream_df, warehouse_cls(spark, warehouse.root)).trigger(
            availableNow=True
        ).start().awaitTermination()

    def stream_batches(job, table, *batches):
        for rows, failing_cls in zip(
            batches, (None, CrashesBeforeCommit, CrashesAfterCommit)
        ):
            create_table(tmp_path, table, rows).write.mode("append").parquet(
                str(tmp_path / "inbox")
            )
            if failing_cls:
                with pytest.raises(StreamingQueryException):
                    run_stream(job, table, failing_cls)
            run_stream(job, table, Warehouse)
        return Warehouse(spark, warehouse.root)

    return stream_batches


@pytest.fixture
def with_dimensions(spark, warehouse, odd_folder):
    with warehouse.transaction():
        warehouse.adopt(open_tables(spark, odd_folder), DIMENSION_TABLES)


def split_into_three_batches(rows):
    return rows[:7], rows[7 : len(rows) // 2], rows[len(rows) // 2 :]


def test_landing_stream_ingests_files_exactly_once(deliver, odd_folder):
    warehouse = deliver(
        landing_stream,
        "sales_files",
        *split_into_three_batches(EDGE_CASE_TABLES["sales_files"]),
    )
    assert_matches_statement(read_landed_records(warehouse), "load_csv", odd_folder)


def test_new_checkpoint_is_not_treated_as_replay(spark, warehouse, tmp_path):
    inbox = str(tmp_path / "inbox")
    for run_number in (1, 2):
        create_table(tmp_path, "raw_sales", [raw_row(run_number)]).write.mode(
            "append"
        ).parquet(inbox)
        writer = validation_stream(
            read_inbox(spark, inbox, "raw_sales"), warehouse
        ).trigger(availableNow=True)
        writer.start(
            checkpointLocation=str(tmp_path / f"checkpoint-{run_number}")
        ).awaitTermination()
    assert collect_sorted_rows(warehouse.read("valid_sales"), "row_id") == [(1,), (2,)]


def test_two_streams_process_same_rows_sequentially(spark, warehouse, tmp_path):
    inbox = write_tables(tmp_path / "inbox", raw_sales=[raw_row(1)])
    for job in (validation_stream, hourly_activity_stream):
        job(read_inbox(spark, inbox, "raw_sales"), warehouse).trigger(
            availableNow=True
        ).start().awaitTermination()
    assert collect_sorted_rows(read_hourly_activity(warehouse), "purchases") == [(1,)]
    assert warehouse.read("errors").isEmpty()


def test_streaming_keys_and_errors_match_batch_load(deliver, odd_folder):
    warehouse = deliver(
        warehouse_stream, "raw_sales", *split_into_three_batches(SORTED_RAW_SALES)
    )
    assert_matches_statement(warehouse.read("nds_sales"), "load_nds", odd_folder)
    excluded_columns = ["load_date", "message", "detail", "hint", "context"]
    assert_matches_statement(
        warehouse.read("errors"), "validation_errors", odd_folder, excluded_columns
    )
    num_loaded, num_quarantined = (
        warehouse.read(table).count()
        for table in ("fact_sales_mart", "quarantined_sales")
    )
    assert num_loaded + num_quarantined == warehouse.read("nds_sales").count()


def test_dimension_stream_handles_duplicate_feed_rows_across_batches(
    deliver, odd_folder, with_dimensions
):
    first, second, third = split_into_three_batches(
        sorted(EDGE_CASE_TABLES["dim_feed"], key=lambda row: (row[1], row[0]))
    )
    warehouse = deliver(
        dimension_stream, "dim_feed", first, second, second + third + first
    )
    assert_matches_statement(
        read_all_versions(warehouse), "stream_scd2_dimensions", odd_folder
    )


def test_weekly_income_counts_facts_exactly_once_including_late_arrivals(
    deliver, odd_folder, with_dimensions
):
    warehouse = deliver(
        weekly_income_stream,
        "fact_sales",
        *split_into_three_batches(EDGE_CASE_TABLES["fact_sales"]),
    )
    assert_matches_statement(
        warehouse.read("weekly_income"), "stream_weekly_income", odd_folder
    )


def test_hourly_counts_are_independent_of_batch_boundaries(deliver, odd_folder):
    warehouse = deliver(
        hourly_activity_stream, "raw_sales", *split_into_three_batches(SORTED_RAW_SALES)
    )
    assert_matches_statement(
        read_hourly_activity(warehouse), "stream_hourly_activity", odd_folder
    )


def test_hourly_windows_close_after_seven_days_regardless_of_future_event_times(
    deliver,
):
    batches = (
        [raw_row(1), raw_row(2, date="1/1/2069")],
        [raw_row(3, DAY + timedelta(6))],
        [raw_row(4, DAY + timedelta(7))],
    )
    warehouse = deliver(hourly_activity_stream, "raw_sales", *batches)
    assert collect_sorted_rows(warehouse.read("closed_hours")) == [
        ("Harwick", datetime(2022, 7, 1, 13), 2, 8)
    ]
    assert collect_sorted_rows(warehouse.read("open_hours")) == [
        ("Harwick", datetime(2069, 1, 1, 13), 1, 4)
    ]
    assert collect_sorted_rows(warehouse.read("late_sales"), "row_id") == [(4,)]


def test_same_warehouse_instance_skips_committed_batch_after_commit_error(
    spark, warehouse, tmp_path, monkeypatch
):
    inbox = write_tables(tmp_path / "inbox", raw_sales=[raw_row(1), raw_row(2)])
    original_rename = FileSystem.rename

    def rename_and_raise(fs, source, target):
        original_rename(fs, source, target)
        raise OSError("timed out")

    def run_stream():
        stream_df = read_inbox(spark, inbox, "raw_sales")
        validation_stream(stream_df, warehouse).trigger(
            availableNow=True
        ).start().awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FileSystem, "rename", rename_and_raise)
        run_stream()
    run_stream()
    assert (
        warehouse.read("valid_sales").count(),
        warehouse.read("errors").count(),
    ) == (2, 0)


def test_unordered_backfill_reads_files_in_place(
    spark, warehouse, odd_folder, tmp_path, with_dimensions
):
    folder, source_paths = tmp_path / "history", set()
    read_table(spark, odd_folder, "fact_sales").repartition(4).write.parquet(
        str(folder / "fact_sales.parquet")
    )

    def record_source_paths(facts_df, _):
        paths_df = facts_df.select("_metadata.file_path")
        return paths_df.writeStream.foreachBatch(
            lambda df, _: source_paths.update(collect_sorted_rows(df.distinct()))
        )

    backfill(record_source_paths, warehouse, str(folder), "fact_sales")
    assert len(source_paths) == 4 and all(
        str(folder) in path for (path,) in source_paths
    )
    with settings(spark, {BATCH_LIMIT: "1"}):
        backfill(weekly_income_stream, warehouse, str(folder), "fact_sales")
    assert warehouse.commits == 1 + 4
    assert_matches_statement(
        warehouse.read("weekly_income"), "stream_weekly_income", odd_folder
    )


def test_ordered_backfill_limits_batch_size_and_removes_scratch_files(
    spark, warehouse, odd_folder, monkeypatch
):
    # Use an isolated subfolder because other sessions may be using the shared scratch folder.
    scratch_path = scratch.new_scratch_path(spark, "test")
    monkeypatch.setattr(scratch, "shared_folder", lambda _: scratch_path)
    with settings(
        spark,
        {
            BATCH_LIMIT: str(
                input_bytes(read_table(spark, odd_folder, "raw_sales")) // 3
            )
        },
    ):
        backfill(
            hourly_activity_stream,
            warehouse,
            odd_folder,
            "raw_sales",
            RAW_ARRIVAL_ORDER,
        )
    assert warehouse.commits == 4
    fs = FileSystem(spark, scratch_path)
    assert (
        fs.exists(f"{scratch_path}/tillhouse")
        and fs.glob(f"{scratch_path}/tillhouse/*") == []
    )
    assert_matches_statement(
        read_hourly_activity(warehouse), "stream_hourly_activity", odd_folder
    )


def test_chart_stream_reads_dimension_versions_committed_after_creation(
    spark, warehouse, tmp_path
):
    inbox = write_tables(
        tmp_path / "inbox",
        fact_sales=[(1, 20210105, None, "A", 1, 1, 1, 1, 1, 20.0, 1, 5.0)],
    )
    writer = weekly_income_stream(read_inbox(spark, inbox, "fact_sales"), warehouse)
    other_warehouse = Warehouse(spark, warehouse.root)
    with other_warehouse.transaction():
        dimensions_folder = write_tables(
            tmp_path / "star", **dict.fromkeys(DIMENSION_TABLES, [(1, 1, "New")])
        )
        other_warehouse.adopt(open_tables(spark, dimensions_folder), DIMENSION_TABLES)
    writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_sorted_rows(
        warehouse.read("weekly_income"), "product_line", "purchases", "gross_income"
    ) == [("New", 1, 1)]
