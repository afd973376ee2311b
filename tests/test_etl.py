"""Tests for the state of the warehouse tables after ETL loads."""

from datetime import date, datetime
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import DAY, raw_row, collect_sorted_rows, create_table
from tillhouse.plans.compaction import compact_table
from tillhouse.plans.etl import (
    run_incremental_load,
    full_refresh,
    load_batch,
    get_table_row_counts,
)
from tillhouse.plans.fact_repairs import remove_reloaded_facts
from tillhouse.plans.landing import land_files
from tillhouse.plans.mart import MART, update_mart
from tillhouse.plans.star import retry_quarantined, update_star
from tillhouse.reports.dashboard import total_gross_income
from tillhouse.reports.integrity import (
    fact_foreign_key_check,
    nds_foreign_key_check,
    unique_key_check,
)
from tillhouse.schemas import (
    DIMENSION_TEXT_COLUMNS,
    NATURAL_IDS,
    NORMALISED_TABLES,
    OPEN_END_DATE,
    STAR_TABLES,
    TABLE_SCHEMAS,
)
from tillhouse.sources.warehouse import (
    IncompleteRefreshError,
    Warehouse,
    read_table,
    create_working_copy,
)


@pytest.fixture
def load(warehouse, tmp_path):
    return lambda *rows, on=DAY: load_batch(
        warehouse, create_table(tmp_path, "raw_sales", rows), on
    )


@pytest.fixture
def land(spark, odd_folder):
    return partial(land_files, files=read_table(spark, odd_folder, "sales_files"))


def test_records_first_error_for_each_rejected_row(warehouse, load):
    load(
        raw_row(1, invoice_id="A-1", quantity="7.0", city=None),
        raw_row(2, invoice_id="A-1"),
        raw_row(3, invoice_id="A-1  "),
        raw_row(4, branch=None, rating=None),
        raw_row(5, city=""),
    )
    load(
        raw_row(6, invoice_id="A-1"),
        raw_row(7, invoice_id="A-1", date="2019-13-01", rating="x"),
    )
    assert collect_sorted_rows(warehouse.read("valid_sales"), "row_id") == [(2,), (5,)]
    assert collect_sorted_rows(
        warehouse.read("errors"), "id", "row_id", "invoice_id", "sql_state", "message"
    ) == [
        (1, 1, "A-1", "22P02", "quantity is not a whole number"),
        (2, 3, "A-1  ", "23505", "invoice_id is already taken"),
        (3, 4, "AC-00000004", "23502", "branch is missing"),
        (4, 6, "A-1", "23505", "invoice_id is already taken"),
        (5, 7, "A-1", "22008", "date is out of range"),
    ]


def test_reloading_batch_appends_only_errors(spark, warehouse, odd_folder):
    raw_df = read_table(spark, odd_folder, "raw_sales")
    load_batch(warehouse, raw_df, DAY)
    paths_before = {table: warehouse.paths(table) for table in TABLE_SCHEMAS}
    error_count = warehouse.read("errors").count()
    load_batch(warehouse, raw_df, DAY)
    assert [
        table
        for table in TABLE_SCHEMAS
        if warehouse.paths(table) != paths_before[table]
    ] == ["errors"]
    assert warehouse.read("errors").count() == error_count + raw_df.count()


@pytest.mark.parametrize("step", ["staging.explain_faults", "etl.update_mart"])
def test_batch_commits_errors_and_sales_atomically(
    spark, warehouse, load, monkeypatch, step
):
    def fail(*_):
        raise OSError("made up for the test")

    rows = raw_row(1), raw_row(2, quantity="many")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(f"tillhouse.plans.{step}", fail)
        load(*rows)
    assert not any(
        handle.has(table)
        for handle in (warehouse, Warehouse(spark, warehouse.root))
        for table in TABLE_SCHEMAS
    )
    load(*rows)
    assert collect_sorted_rows(warehouse.read("errors"), "id", "row_id") == [(1, 2)]
    assert collect_sorted_rows(warehouse.read(MART), "invoice_id") == [("AC-00000001",)]


def test_full_refresh_accounts_for_all_records_and_overwrites_previous_loads(
    spark, warehouse, load, land
):
    load(raw_row(1, invoice_id="earlier"))
    full_refresh(warehouse, land, DAY)
    row_counts = {
        table: warehouse.read(table).count()
        for table in ("raw_sales", "errors", "quarantined_sales", MART)
    }
    assert all(row_counts.values())
    assert (
        row_counts["raw_sales"]
        == row_counts["errors"] + row_counts["quarantined_sales"] + row_counts[MART]
    )
    assert warehouse.read(MART).filter("invoice_id = 'earlier'").isEmpty()
    assert warehouse.read(MART).select("id").distinct().count() == row_counts[MART]
    for check in (nds_foreign_key_check, fact_foreign_key_check, unique_key_check):
        assert check(spark, warehouse.root).isEmpty()


def test_refresh_resumed_at_every_step_matches_uninterrupted_refresh(
    spark, warehouse, land
):
    steps = ["recreate", "land", "validate", "normalise", "load_facts", "load_mart"]
    attempts = []

    def stop_first_attempt(step):
        attempts.append(step)
        return attempts.count(step) == 1

    for _ in steps:
        with pytest.raises(IncompleteRefreshError):
            full_refresh(
                Warehouse(spark, warehouse.root),
                land,
                DAY,
                resume=True,
                should_stop=stop_first_attempt,
            )
    resumed = Warehouse(spark, warehouse.root)
    uninterrupted = create_working_copy(spark)
    full_refresh(resumed, land, DAY, resume=True, should_stop=stop_first_attempt)
    full_refresh(uninterrupted, land, DAY)

    assert attempts == [step for step in steps for _ in range(2)]
    assert collect_sorted_rows(get_table_row_counts(resumed)) == collect_sorted_rows(
        get_table_row_counts(uninterrupted)
    )
    assert collect_sorted_rows(resumed.read(MART).drop("id")) == collect_sorted_rows(
        uninterrupted.read(MART).drop("id")
    )


def test_reports_and_loads_raise_on_incomplete_refresh(spark, warehouse, load, land):
    load(raw_row(1))
    with pytest.raises(IncompleteRefreshError):
        full_refresh(warehouse, land, DAY, should_stop=lambda step: step == "land")
    with pytest.raises(IncompleteRefreshError):
        total_gross_income(spark, warehouse.root)
    with pytest.raises(IncompleteRefreshError):
        load(raw_row(2))


def test_incremental_load_does_not_read_existing_facts_errors_or_raw_rows(
    warehouse, land, tmp_path
):
    ids = []
    for batch_number in (1, 2):
        with warehouse.transaction():
            land(warehouse)
            run_incremental_load(
                warehouse,
                DAY,
                create_table(tmp_path, "raw_sales", [raw_row(-batch_number)]),
            )
            for table, column in (
                ("raw_sales", "row_id"),
                ("errors", "id"),
                ("fact_sales", "id"),
            ):
                new_df = warehouse.unread(table, "test").rows
                ids.append(collect_sorted_rows(new_df, column))
                warehouse.mark_read(table, "test")
                # Corrupt the files so that any attempt to read them again fails.
                for path in new_df.inputFiles():
                    Path(urlparse(path).path).write_bytes(b"unreadable")
    assert all(
        max(earlier_ids) < min(later_ids)
        for earlier_ids, later_ids in zip(ids, ids[3:])
    )


def test_new_facts_get_new_ids_and_lowest_matching_surrogate_key(
    spark, odd_folder, either_route
):
    warehouse = create_working_copy(
        spark, odd_folder, [*NORMALISED_TABLES, *STAR_TABLES]
    )
    last_id = collect_sorted_rows(warehouse.read("fact_sales"), "id")[-1][0]
    with warehouse.transaction():
        facts = update_star(warehouse, DAY).collect()
    assert facts and len({fact.id for fact in facts if fact.id > last_id}) == len(facts)
    sales_by_invoice = {
        sale.invoice_id: sale for sale in warehouse.read("nds_sales").collect()
    }
    for name, text_columns in DIMENSION_TEXT_COLUMNS.items():
        versions = collect_sorted_rows(
            warehouse.read(f"dim_{name}"), "id", f"{name}_id", *text_columns
        )
        attributes_by_key = {key: attributes for key, *attributes in versions}
        assert len(attributes_by_key) == len(versions)
        for fact in facts:
            attributes = attributes_by_key[fact[f"{name}_id"]]
            assert attributes[0] == sales_by_invoice[fact.invoice_id][NATURAL_IDS[name]]
            assert fact[f"{name}_id"] == min(
                key for key in attributes_by_key if attributes_by_key[key] == attributes
            )


def test_lookup_update_creates_scd2_version_without_changing_existing_facts(
    warehouse, load
):
    load(raw_row(1))
    with warehouse.transaction():
        warehouse.replace(
            "nds_lookup", warehouse.read("nds_lookup").replace("Cash", "Coins")
        )
    load(raw_row(2, payment="Coins"), on=date(2022, 8, 1))
    assert collect_sorted_rows(warehouse.read("dim_payment")) == [
        (0, None, None, None, None, None),
        (1, 1, "Cash", DAY, date(2022, 8, 1), False),
        (2, 1, "Coins", date(2022, 8, 1), OPEN_END_DATE, True),
    ]
    assert collect_sorted_rows(warehouse.read(MART), "payment") == [
        ("Cash",),
        ("Coins",),
    ]


def test_retry_loads_quarantined_sale_once_foreign_key_resolves(
    warehouse, load, tmp_path
):
    early_sale = ("early", 1, 1, 1, 1, 2, datetime(2022, 1, 1), 1.0, 1, 5.0)
    with warehouse.transaction():
        warehouse.append("nds_sales", create_table(tmp_path, "nds_sales", [early_sale]))
    load(raw_row(1), raw_row(2, date="12/31/2068", time="24:00"))
    expected_quarantined = [
        ("AC-00000002", "outside_calendar"),
        ("early", "unresolved_payment"),
    ]
    assert (
        collect_sorted_rows(warehouse.read("quarantined_sales"), "invoice_id", "reason")
        == expected_quarantined
    )
    load(raw_row(3, payment="Card"))
    assert (
        collect_sorted_rows(warehouse.read("quarantined_sales"), "invoice_id", "reason")
        == expected_quarantined
    )
    with warehouse.transaction():
        retry_quarantined(warehouse, DAY)
        update_mart(warehouse)
    assert (
        collect_sorted_rows(warehouse.read("quarantined_sales"), "invoice_id", "reason")
        == expected_quarantined[:1]
    )
    assert ("early", "Card") in collect_sorted_rows(
        warehouse.read(MART), "invoice_id", "payment"
    )


def test_late_arriving_sale_updates_only_its_mart_year_partition(warehouse, load):
    load(raw_row(1, date="1/1/2020"), raw_row(2, date="1/1/2022"))
    files_before = set(warehouse.read(MART).inputFiles())
    load(raw_row(3, date="5/5/2020"))
    files_after = set(warehouse.read(MART).inputFiles())
    assert files_before < files_after and all(
        "/year_actual=2020/" in path for path in files_after - files_before
    )


def test_mart_reflects_fact_table_deduplication(warehouse, load):
    load(raw_row(1))
    facts_df = warehouse.read("fact_sales")
    with warehouse.transaction():
        warehouse.append("fact_sales", facts_df.withColumn("id", facts_df.id + 1))
        update_mart(warehouse)
    assert warehouse.read(MART).count() == 2
    with warehouse.transaction():
        remove_reloaded_facts(warehouse)
        update_mart(warehouse)
    assert collect_sorted_rows(warehouse.read(MART), "id") == collect_sorted_rows(
        facts_df, "id"
    )


def test_load_after_compaction_does_not_duplicate_sales(warehouse, load):
    layers = ("valid_sales", "nds_sales", "fact_sales", MART)
    load(raw_row(1))
    load(raw_row(2))
    for table in (*layers, "nds_lookup"):
        compact_table(warehouse, table)
        assert len(warehouse.paths(table)) == 1
    load(raw_row(3), raw_row(4, invoice_id="AC-00000001"))
    for table in layers:
        assert collect_sorted_rows(warehouse.read(table), "invoice_id") == [
            (f"AC-0000000{number}",) for number in (1, 2, 3)
        ]
