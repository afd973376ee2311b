"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.sizing import BROADCAST_LIMIT, SINGLE_TASK_LIMIT
from tillhouse.schemas import TABLE_SCHEMAS, to_ddl
from tillhouse.sources.warehouse import read_table
from tillhouse.statements import load_statement

DAY = date(2022, 7, 2)

# Spark configuration that forces small tables through the distributed code paths used for large ones.
DISTRIBUTED_CONF = {
    BROADCAST_LIMIT: "-1",
    SINGLE_TASK_LIMIT: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}

# A synthetic sale that passes all validation checks.
CLEAN_SALE = {
    "invoice_id": "AC-00000001",
    "branch": "A",
    "city": "Harwick",
    "customer_type": "Loyalty",
    "gender": "Female",
    "product_line": "Bakery",
    "unit_price": "12.5",
    "quantity": "4",
    "tax": "2.5",
    "total": "52.5",
    "date": "7/1/2022",
    "time": "13:08",
    "payment": "Cash",
    "cogs": "50",
    "gross_margin_percentage": "4.7619",
    "gross_income": "2.5",
    "rating": "7.5",
}


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def raw_row(row_id: int, load_date: date = DAY, **changes: str | None) -> dict:
    """Build a valid raw row with an invoice ID derived from `row_id`, then apply the overrides in `changes`."""
    return {
        "row_id": row_id,
        "load_date": load_date,
        **CLEAN_SALE,
        "invoice_id": f"AC-{row_id:08d}",
        **changes,
    }


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write each table to a Parquet file in `folder`. Rows are mappings or sequences in schema order."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        records = [
            row if isinstance(row, Mapping) else dict(zip(TABLE_SCHEMAS[name], row))
            for row in rows
        ]
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[name])))
        pyarrow.parquet.write_table(
            pyarrow.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def create_table(
    folder: Path, name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Write `rows` as table `name` in a unique subdirectory of `folder` and read it back as a DataFrame."""
    return read_table(
        SparkSession.active(), write_tables(folder / uuid4().hex, **{name: rows}), name
    )


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, nulls first."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for one, other in zip(actual, expected):
        assert len(one) == len(other) and all(
            map(_values_match, one, other)
        ), f"\n got {one}\nwant {other}"
    assert len(actual) == len(expected)


def assert_matches_statement(
    df: DataFrame, name: str, folder: str, ignored_columns: Sequence[str] = ()
) -> None:
    """Assert that `df` matches the DuckDB result of the named SQL statement, which omits only `ignored_columns`."""
    expected = connect(folder).sql(load_statement(name))
    assert set(df.columns) == {*expected.columns, *ignored_columns}
    columns = (
        column.to_pylist() for column in df.select(*expected.columns).toArrow().columns
    )
    assert_same_rows(zip(*columns), expected.fetchall())


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        exact_keys = [
            (
                value is not None,
                0 if isinstance(value, float) or value is None else value,
            )
            for value in row
        ]
        return exact_keys + [
            (value != value, 0 if value != value else value)
            for value in row
            if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
