"""Tests for CSV ingestion against a character-by-character reference parser. All file contents are synthetic."""

from datetime import timedelta
from random import Random

import pytest

from tests.support import (
    DAY,
    assert_same_rows,
    collect_sorted_rows,
    settings,
    create_table,
)
from tillhouse.plans import landing
from tillhouse.plans.landing import land_files, land_folder, read_landed_records
from tillhouse.sources import csv_files

RECORD = ",".join("abcdefghijklmnopq")


def read_slowly(text):
    """Parse CSV text and return the records after the header, or None if a quote is left unclosed."""
    records = []
    fields = []
    field = None
    in_quotes = False
    pos = 0
    while pos < len(text):
        lookahead = text[pos : pos + 2]
        token = (
            lookahead if lookahead == ('""' if in_quotes else "\r\n") else lookahead[0]
        )
        pos += len(token)
        if token == '"':
            in_quotes, field = not in_quotes, field or ""
        elif in_quotes or token not in (",", "\n", "\r\n"):
            field = (field or "") + token[0]
        elif token == ",":
            fields, field = [*fields, field], None
        else:
            records.append([*fields, field])
            fields, field = [], None
    if fields or field is not None:
        records.append([*fields, field])
    return None if in_quotes else records[1:]


def random_csv_contents(count):
    rng = Random(5)
    quoted_fields = ['""', '""""', '"a,b"', '"x\r\n\ny"', 'a"b,c"d', '"a"b"c""d"']
    fields = ["", "a", "é😀", " b ", *quoted_fields, "\\", "NULL", "a\rb"]

    def generate_record():
        return ",".join(rng.choices(fields, k=rng.choice([17] * 40 + [1, 16, 18])))

    def generate_file():
        header = rng.choice(["\N{BYTE ORDER MARK}h", '"two\nlines",h', "", RECORD])
        lines = [header, *(generate_record() for _ in range(rng.randrange(9)))]
        line_endings = rng.choices(["\n", "\r\n"], k=len(lines) - 1)
        line_endings.append(rng.choice(["", "\n", "\r\n"] * 4 + ['"', "\n\n"]))
        return "".join(line + ending for line, ending in zip(lines, line_endings))

    return [text for text in (generate_file() for _ in range(count)) if text]


def assert_landed(warehouse, texts):
    expected_rows, expected_rejections = [], []
    for file_id, records in enumerate(map(read_slowly, texts), 1):
        errors = [
            (record_no, len(record))
            for record_no, record in enumerate(records or [], 1)
            if len(record) != 17
        ]
        if records is None or errors:
            expected_rejections.append(
                (
                    file_id,
                    DAY,
                    *(
                        ("field_count", *errors[0])
                        if errors
                        else ("unclosed_quote", None, None)
                    ),
                )
            )
        else:
            expected_rows += [
                (file_id, DAY, record_no, *record)
                for record_no, record in enumerate(records, 1)
            ]
    assert_same_rows(collect_sorted_rows(read_landed_records(warehouse)), expected_rows)
    assert collect_sorted_rows(warehouse.read("refused_files")) == expected_rejections
    row_keys = collect_sorted_rows(
        warehouse.read("raw_sales"), "row_id", "file_id", "record_no"
    )
    assert len({row[0] for row in row_keys}) == len(row_keys)
    assert row_keys == sorted(row_keys, key=lambda row: row[1:])


def test_ingests_files_from_table(warehouse, tmp_path, either_route):
    texts = [*random_csv_contents(300), "", '"', f"h\n{RECORD}\r"]
    with warehouse.transaction():
        land_files(
            warehouse,
            create_table(
                tmp_path,
                "sales_files",
                [(file_id, DAY, text) for file_id, text in enumerate(texts, 1)],
            ),
        )
    assert_landed(warehouse, texts)


def test_repartitions_only_oversized_files(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "OVERSIZED_FILE", 300)
    texts = random_csv_contents(100)
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), warehouse.transaction():
        land_files(
            warehouse,
            create_table(
                tmp_path,
                "sales_files",
                [(file_id, DAY, text) for file_id, text in enumerate(texts, 1)],
            ),
        )
    assert_landed(warehouse, texts)
    output_paths_df = (
        warehouse.read("raw_sales").select("file_id", "_metadata.file_path").distinct()
    )
    repartitioned_files = collect_sorted_rows(
        output_paths_df.groupBy("file_id").count().filter("count > 1"), "file_id"
    )
    assert repartitioned_files and all(
        len(texts[file_id - 1].encode()) > 300 for (file_id,) in repartitioned_files
    )


def test_ingests_folder_with_input_splits_inside_quotes(
    spark, warehouse, tmp_path, monkeypatch, either_route
):
    monkeypatch.setattr(csv_files, "BLOCK_LINES", 3)
    texts = random_csv_contents(40)
    for name, batch in (("first", texts[:30]), ("second", texts[30:])):
        (tmp_path / name).mkdir()
        for i, text in enumerate(batch):
            (tmp_path / name / f"{i:03d}.csv").write_bytes(text.encode())
        with settings(
            spark, {"spark.sql.files.maxPartitionBytes": "97"}
        ), warehouse.transaction():
            land_folder(warehouse, str(tmp_path / name), DAY)
    assert_landed(warehouse, texts)
    assert collect_sorted_rows(warehouse.read("delivered_files"))[-1][2].endswith(
        f"second/{len(texts) - 31:03d}.csv"
    )


@pytest.mark.parametrize("ending", ["", '"'], ids=["sound", "unclosed"])
def test_long_files_and_fields_do_not_overflow_stack(warehouse, tmp_path, ending):
    text = (
        "h\n" + f"{RECORD}\n" * 20_000 + '"' + 'a""' * 100_000 + '"' + RECORD + ending
    )
    with warehouse.transaction():
        land_files(warehouse, create_table(tmp_path, "sales_files", [(1, DAY, text)]))
    assert_landed(warehouse, [text])


def test_rows_are_ordered_by_batch_then_load_date_then_file(warehouse, tmp_path):
    next_day = DAY + timedelta(1)
    text = f"h\n{RECORD}"
    for batch in (
        [(1, next_day, text), (2**62, DAY, text), (-5, DAY, text)],
        [(0, next_day, text)],
    ):
        with warehouse.transaction():
            land_files(warehouse, create_table(tmp_path, "sales_files", batch))
    assert [
        file_id
        for _, file_id in collect_sorted_rows(
            warehouse.read("raw_sales"), "row_id", "file_id"
        )
    ] == [-5, 2**62, 1, 0]
