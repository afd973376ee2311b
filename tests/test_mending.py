"""Mending rejected rows. The faulty texts are made up for the tests."""

from tests.support import data_folder, raw_row, collect_sorted_rows, write_tables
from tillhouse.plans.mending import recoverable_rejects
from tillhouse.plans.staging import valid_sales
from tillhouse.reports.deliveries import unresolved_rejects


def test_repairs_only_unambiguous_errors(spark, tmp_path, either_route):
    raw_rows = [
        raw_row(1, unit_price="12,5", total=None, cogs="fifty"),
        raw_row(2, quantity="4.00", date="13/7/2022"),
        raw_row(3, unit_price="1,250"),
        raw_row(4, quantity="4.5"),
        raw_row(5, date="31/2/2022"),
        raw_row(6, city=None, quantity="4.0"),
        raw_row(7, invoice_id=None, quantity="4.0"),
        *(
            raw_row(row_id, invoice_id="resent", quantity=qty)
            for row_id, qty in ((8, "4.0"), (9, "4"))
        ),
        *(
            raw_row(row_id, invoice_id="retried ", quantity=qty)
            for row_id, qty in enumerate(["", "4.0", "5.0"], 10)
        ),
        raw_row(13, invoice_id="stored", quantity="4.0"),
        raw_row(14, rating="9,2"),
        raw_row(
            15,
            rating=" 7,5\t",
            unit_price="  12,5 ",
            quantity=" 4.0 ",
            date=" 13/7/2022 ",
        ),
        raw_row(16, rating="9, 2"),
    ]
    folder = write_tables(tmp_path, raw_sales=raw_rows, nds_sales=[("stored",)])
    expected = [
        raw_row(1, total="52.5000", cogs="50.0000"),
        raw_row(2, date="7/13/2022"),
        raw_row(11, invoice_id="retried "),
        raw_row(14, rating="9.2"),
        raw_row(15, date="7/13/2022"),
    ]
    assert collect_sorted_rows(recoverable_rejects(spark, folder)) == [
        tuple(row.values()) for row in expected
    ]


def test_repaired_rows_are_valid_and_come_from_unresolved_rejects(spark, odd_folder):
    for folder in (odd_folder, data_folder("sf0.01")):
        repaired_df = recoverable_rejects(spark, folder)
        invoice_ids = collect_sorted_rows(valid_sales(repaired_df), "invoice_id")
        assert len(invoice_ids) == repaired_df.count() > 0
        assert set(invoice_ids) < set(
            collect_sorted_rows(unresolved_rejects(spark, folder), "invoice_id")
        )
