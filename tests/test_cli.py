"""End-to-end CLI tests, from ingesting synthetic CSV files to querying the mart."""

import pytest

from tests.support import (
    CLEAN_SALE,
    DAY,
    assert_matches_statement,
    data_folder,
    raw_row,
    collect_sorted_rows,
    write_tables,
)
from tillhouse.cli import main
from tillhouse.plans.etl import STEPS
from tillhouse.sources.warehouse import Warehouse


def write_csv(path, *invoice_ids):
    records = [
        CLEAN_SALE,
        *(
            {**CLEAN_SALE, "invoice_id": invoice_id}.values()
            for invoice_id in invoice_ids
        ),
    ]
    path.write_text("".join(",".join(record) + "\n" for record in records))
    return str(path)


def test_refresh_load_stream_and_query(spark, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    main(
        [
            "refresh",
            root,
            "--csv",
            write_csv(tmp_path / "first.csv", "1", "2"),
            "--load-date",
            "2022-07-02",
        ]
    )
    main(
        [
            "load",
            root,
            "--csv",
            write_csv(tmp_path / "second.csv", "2", "3"),
            "--load-date",
            "2022-07-03",
        ]
    )
    main(
        [
            "stream",
            root,
            "warehouse",
            write_tables(tmp_path / "inbox", raw_sales=[raw_row(99)]),
        ]
    )
    main(["dashboard", root])

    query = "SELECT city, count(*), sum(total) FROM fact_sales_w JOIN nds_city USING (city) GROUP BY city"
    main(["sql", root, query, "--output", str(tmp_path / "answer")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("Harwick", 4, 210.0)
    ]
    assert collect_sorted_rows(
        Warehouse(spark, root).read("errors"), "invoice_id", "sql_state"
    ) == [("2", "23505")]
    assert ("total_items_sold", 16) in collect_sorted_rows(
        Warehouse(spark, root).read("dashboard"), "chart", "amount"
    )

    main(["report", root, "total_gross_income"])
    assert "10.0000" in capsys.readouterr().out


def test_stream_loads_new_csv_files_incrementally(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, invoice_ids in (("first [1] 100%.csv", "12"), ("second.csv", "23")):
        write_csv(input_dir / name, *invoice_ids)
        main(["stream", root, "csv", str(input_dir)])
    assert collect_sorted_rows(
        Warehouse(spark, root).read("fact_sales_mart"), "invoice_id"
    ) == [("1",), ("2",), ("3",)]
    assert Warehouse(spark, root).read("errors").count() == 1


def test_load_processes_landed_files_and_repairs_rejected_rows(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    record = {
        **CLEAN_SALE,
        "unit_price": '"12,50"',
        "quantity": "4.0",
        "date": "27/8/2022",
        "tax": "",
    }
    input_dir = write_tables(
        tmp_path / "inbox",
        sales_files=[(1, DAY, "header\n" + ",".join(record.values()))],
    )
    main(["stream", root, "landing", input_dir])
    for _ in range(2):
        main(
            [
                "load",
                root,
                "--load-date",
                "2022-09-01",
                "--mend-rejects",
                "--retry-quarantined",
            ]
        )
    assert collect_sorted_rows(
        Warehouse(spark, root).read("fact_sales_mart"), "mmddyyyy", "total"
    ) == [("08272022", 52.5)]
    assert Warehouse(spark, root).read("errors").count() == 1


def test_adopts_and_maintains_existing_tables(spark, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    folder = data_folder("sf0.001")
    main(["adopt", root, folder])
    assert_matches_statement(
        Warehouse(spark, root).read("fact_sales_mart"), "load_mart", folder
    )
    with pytest.raises(SystemExit):
        main(["adopt", root, folder])

    main(["merge-feed", root, f"{folder}/dim_feed.parquet"])
    assert_matches_statement(
        Warehouse(spark, root).read("dim_branch"), "scd2_branch_merge", folder
    )

    original_mart_paths = Warehouse(spark, root).paths("fact_sales_mart")
    main(["repair", root, "reloaded-facts"])
    main(["unused", root])
    assert capsys.readouterr().out.split() == original_mart_paths


def test_each_step_populates_only_its_target_table_and_withdraw_reverts_load(
    spark, tmp_path
):
    root = str(tmp_path / "warehouse")
    date_args = ["--load-date", "2022-07-02"]

    def get_row_counts():
        return [
            Warehouse(spark, root).read(table).count() for table, _ in STEPS.values()
        ]

    with pytest.raises(SystemExit):
        main(["step", root, "load_csv", *date_args])
    main(
        [
            "step",
            root,
            "load_csv",
            "--csv",
            write_csv(tmp_path / "first.csv", "1", "2"),
            *date_args,
        ]
    )
    for step_number, step in enumerate(list(STEPS)[1:], 2):
        for _ in range(2):
            main(["step", root, step, *date_args])
        assert get_row_counts() == [2] * step_number + [0] * (len(STEPS) - step_number)
    main(["withdraw", root, "2022-07-02", "2022-07-02", *date_args])
    assert not any(get_row_counts())
