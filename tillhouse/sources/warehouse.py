"""Parquet table storage with atomic multi-table commits.

A load writes several tables and can be interrupted at any point, so data files are immutable:
each write creates a new directory, a *part*, and a small commit file lists the parts of every table.
New parts are invisible to readers until that file exists, so a failed load is safe to retry.

    <root>/<table>/part=<id>/...
    <root>/_commits/<number>.json

Part paths are relative to the root, so a warehouse can be moved or copied.
"""

import json
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import reduce
from threading import Lock
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, lit

from tillhouse.schemas import PARTITION_COLUMNS, SERIAL_COLUMNS, TABLE_SCHEMAS, to_ddl
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.scratch import (
    mark_temporary,
    new_scratch_path,
    splittable_writer,
    temporary_tables,
)
from tillhouse.sources.tables import TableFolder, TableSource, create_empty_df

# Key in `marks` that lists the completed steps of a full refresh until the whole refresh finishes.
FINISHED_STEPS = "finished refresh steps"


class IncompleteRefreshError(RuntimeError):
    """A full refresh is still running, or was interrupted and can be resumed."""


class ConcurrentLoadError(RuntimeError):
    """Another job committed to the warehouse during the current transaction."""


class UnreadRows(NamedTuple):
    """The rows that a consumer has not processed yet, which may be the whole table."""

    rows: DataFrame
    is_whole_table: bool
    parts: list[str]


class Warehouse:
    """The latest committed state of the warehouse at `root`. Supports a single writer at a time.

    `marks` holds progress metadata, such as completed steps and stream offsets. It is committed
    atomically with the tables, so the two stay consistent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualify(root)
        self.commits = 0
        self._parts: dict[str, list[str]] = {}
        self.marks: dict[str, Any] = {}
        self._rearranging = Lock()
        self.reload()

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Run the block against the latest commit. Commit on success and roll back on failure."""
        self.reload()
        snapshot = deepcopy((self.commits, self._parts, self.marks))
        with temporary_tables(self.spark):
            try:
                yield
                self._commit()
            except BaseException:
                self.commits, self._parts, self.marks = snapshot
                raise

    def reload(self) -> None:
        """Load the latest commit. Commit numbers are contiguous, so exponential search avoids a directory listing."""
        latest, step = self.commits, 1
        while step:
            commit_exists = self._files.exists(self._commit_path(latest + step))
            latest, step = (
                (latest + step, step * 2) if commit_exists else (latest, step // 2)
            )
        if latest > self.commits:
            state = json.loads(self._files.read_text(self._commit_path(latest)))
            self.commits, self._parts, self.marks = (
                latest,
                state["parts"],
                state["marks"],
            )

    def require_complete(self) -> None:
        """Raise IncompleteRefreshError during a full refresh, when the warehouse would appear to have no sales."""
        if self.marks.get(FINISHED_STEPS):
            raise IncompleteRefreshError(
                f"The refresh of {self.root} has not finished. Wait for it, or resume it."
            )

    def has(self, table: str) -> bool:
        return table in self._parts

    def paths(self, table: str) -> list[str]:
        return [self._locate(part) for part in self._parts_of(table)]

    def read(self, table: str) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._read_parts(table, self._parts_of(table))

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table and return the appended rows, read back from storage."""
        part = self._write_part(table, df)
        self._add_part(table, part)
        return self._read_parts(table, [part])

    def append_where(
        self, table: str, df: DataFrame, condition: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Append the rows that match `condition` and return (matched, unmatched), computed in one pass.

        Both keep all columns of `df`. The unmatched rows are readable only until the transaction ends.
        """
        part = _new_part_path(table)
        schema = to_ddl(dict(df.dtypes))
        flagged_df = df.withColumn("kept", coalesce(condition, lit(False)))
        splittable_writer(flagged_df).partitionBy("kept").parquet(self._locate(part))
        # Spark writes no directory for an empty partition.
        matched_df = unmatched_df = create_empty_df(self.spark, schema)
        self._parts.setdefault(table, [])
        if self._files.exists(path := self._locate(f"{part}/kept=true")):
            self._add_part(table, f"{part}/kept=true")
            matched_df = self.spark.read.schema(schema).parquet(path)
        if self._files.exists(path := self._locate(f"{part}/kept=false")):
            unmatched_df = self.spark.read.schema(schema).parquet(mark_temporary(path))
        return matched_df, unmatched_df

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._parts[table] = [self._write_part(table, df)]
        return self.read(table)

    def rewrite(
        self,
        table: str,
        paths: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        same_rows: bool,
    ) -> None:
        """Rewrite the parts at `paths` by applying `transform` to their rows. Other parts are unchanged.

        Consumer offsets are preserved. A consumer that has not yet read a rewritten part reads the old files
        if `same_rows` is set, and is reset otherwise. Different tables can be rewritten concurrently.
        """
        selected_parts = [
            part for part in self._parts_of(table) if self._locate(part) in paths
        ]
        if selected_parts:
            new_part = self._write_part(
                table, transform(self._read_parts(table, selected_parts))
            )
            with self._rearranging, self._keeping_places(
                table, () if same_rows else selected_parts
            ):
                self._parts[table] = [
                    *(
                        part
                        for part in self._parts[table]
                        if part not in selected_parts
                    ),
                    new_part,
                ]

    def split_by_partition(self, table: str) -> None:
        """Register each partition directory as its own part so it can be rewritten alone. Changes metadata only."""

        def list_partition_dirs(part: str) -> list[str]:
            paths = (
                []
                if _is_adopted(part)
                else self._files.glob(
                    f"{self._locate(part)}/{PARTITION_COLUMNS[table]}=*"
                )
            )
            return [f"{part}/{path.rpartition('/')[2]}" for path in paths] or [part]

        with self._keeping_places(table):
            self._parts[table] = [
                path
                for part in self._parts_of(table)
                for path in list_partition_dirs(part)
            ]

    def last_id(self, table: str) -> int:
        """Return the highest id that a table in SERIAL_COLUMNS has ever held, or 0.

        This high-water mark is updated on every append, so only adopted or replaced tables need a full scan.
        """
        mark_key = f"last id of {table}"
        if unread := self.unread(table, "last id"):
            max_row = (
                unread.rows.select(SERIAL_COLUMNS[table])
                .dropna()
                .sort(desc(SERIAL_COLUMNS[table]))
                .first()
            )
            self.marks[mark_key] = max([self.marks.get(mark_key, 0), *(max_row or ())])
            self.mark_read(table, "last id")
        return self.marks.get(mark_key, 0)

    def adopt(self, source: TableSource, tables: Iterable[str]) -> None:
        """Shallow-clone `tables` from `source`. The source files are never copied or modified."""
        self._parts.update({table: source.paths(table) for table in tables})

    def drop_all(self) -> None:
        """Drop all tables and progress metadata. Data files are kept, so active readers are unaffected."""
        self._parts, self.marks = {}, {}

    def unread(self, table: str, consumer: str) -> UnreadRows | None:
        """Return the rows appended since `mark_read`, or None if there are no new parts.

        This makes the cost of a load scale with its batch rather than the table's history. If the
        table has been replaced, the consumer gets the whole table again.
        """
        pending_parts = self._unread_parts(table, consumer)
        parts = self._parts_of(table) if pending_parts is None else pending_parts
        return (
            UnreadRows(self._read_parts(table, parts), pending_parts is None, parts)
            if parts
            else None
        )

    def mark_read(self, table: str, consumer: str, but: Sequence[str] = ()) -> None:
        """Advance the consumer's offset to the last part. `but` lists the parts from `unread` that stay pending."""
        if parts := self._parts_of(table):
            self.marks[f"{consumer} read {table}"] = parts[-1]
            self.marks[f"{consumer} owes {table}"] = list(but)

    def start_over(self, table: str, consumer: str) -> None:
        """Reset the consumer's offset so that `unread` returns the whole table again."""
        for mark_type in ("read", "owes"):
            self.marks.pop(f"{consumer} {mark_type} {table}", None)

    def unused_parts(self) -> list[str]:
        """List orphaned parts (replaced or never committed), which can be deleted while no job is running."""
        part_lists = [
            *self._parts.values(),
            *(parts for key, parts in self.marks.items() if " owes " in key),
        ]
        used = {
            self._locate(re.sub(r"(/part=\w+)/.*", r"\1", part))
            for parts in part_lists
            for part in parts
        }
        return sorted(set(self._files.glob(f"{self.root}/*/part=*")) - used)

    def _add_part(self, table: str, part: str) -> None:
        self._parts[table] = [*self._parts_of(table), part]
        if table in SERIAL_COLUMNS:
            self.last_id(table)

    def _unread_parts(self, table: str, consumer: str) -> list[str] | None:
        """Return the consumer's pending parts, or None if it must read the whole table."""
        parts = self._parts_of(table)
        last_read = self.marks.get(f"{consumer} read {table}")
        if last_read not in parts:
            return None
        return [
            *self.marks.get(f"{consumer} owes {table}", []),
            *parts[parts.index(last_read) + 1 :],
        ]

    @contextmanager
    def _keeping_places(
        self, table: str, changed_parts: Collection[str] = ()
    ) -> Iterator[None]:
        """Preserve consumer offsets while the block reorganises parts; reset consumers whose pending parts changed."""
        consumers = [
            key.removesuffix(f" read {table}")
            for key in self.marks
            if key.endswith(f" read {table}")
        ]
        pending_by_consumer = {
            consumer: self._unread_parts(table, consumer) for consumer in consumers
        }
        unchanged_parts = set(self._parts_of(table)) - set(changed_parts)
        yield
        for consumer, parts in pending_by_consumer.items():
            if parts is None or (
                changed_parts and not unchanged_parts.issuperset(parts)
            ):
                self.start_over(table, consumer)
            else:
                self.mark_read(table, consumer, but=parts)

    def _parts_of(self, table: str) -> list[str]:
        return self._parts.get(table, [])

    def _locate(self, part: str) -> str:
        return part if _is_adopted(part) else f"{self.root}/{part}"

    def _write_part(self, table: str, df: DataFrame) -> str:
        part = _new_part_path(table)
        projected_df = df.selectExpr(*(f"`{name}`" for name in TABLE_SCHEMAS[table]))
        splittable_writer(projected_df).parquet(
            self._locate(part), partitionBy=PARTITION_COLUMNS.get(table)
        )
        return part

    def _read_parts(self, table: str, parts: list[str]) -> DataFrame:
        columns = TABLE_SCHEMAS[table]
        if not parts:
            return create_empty_df(self.spark, to_ddl(columns))
        if table not in PARTITION_COLUMNS:
            return self.spark.read.schema(to_ddl(columns)).parquet(
                *map(self._locate, parts)
            )
        # A single scan of partitioned directories needs a common base path, which adopted parts don't have.
        dfs = [
            self.spark.read.schema(to_ddl(columns)).parquet(part)
            for part in parts
            if _is_adopted(part)
        ]
        if managed_paths := [
            self._locate(part) for part in parts if not _is_adopted(part)
        ]:
            reader = self.spark.read.schema(
                to_ddl({**columns, "part": "string"})
            ).option("basePath", self._locate(table))
            dfs.append(reader.parquet(*managed_paths).drop("part"))
        return reduce(DataFrame.unionByName, dfs).selectExpr(
            *(f"`{name}`" for name in columns)
        )

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.root}/_commits/{commit_number:010d}.json"

    def _commit(self) -> None:
        temp_path = f"{self.root}/_commits/draft-{uuid4().hex}"
        self._files.write_text(
            temp_path, json.dumps({"parts": self._parts, "marks": self.marks}, indent=1)
        )
        if not self._files.rename(temp_path, self._commit_path(self.commits + 1)):
            raise ConcurrentLoadError(
                f"Another job has changed {self.root} meanwhile; run this one again."
            )
        self.commits += 1


def open_tables(spark: SparkSession, folder: str) -> TableSource:
    """Open `folder` as a Warehouse if it has commits, otherwise as a TableFolder."""
    warehouse = Warehouse(spark, folder)
    warehouse.require_complete()
    return warehouse if warehouse.commits else TableFolder(spark, folder)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return open_tables(spark, folder).read(table)


def create_working_copy(
    spark: SparkSession, folder: str | None = None, tables: Iterable[str] = ()
) -> Warehouse:
    """Create a warehouse in shared scratch storage with shallow clones of the given tables from `folder`.

    Loads can run against it without modifying the source tables.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    if folder is not None:
        warehouse.adopt(open_tables(spark, folder), tables)
    return warehouse


def _new_part_path(table: str) -> str:
    return f"{table}/part={uuid4().hex}"


def _is_adopted(part: str) -> bool:
    """Return whether `part` is external to the warehouse, in which case it is referenced by its full URI."""
    return ":" in part
