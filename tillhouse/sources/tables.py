"""Reading tables by name."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import TABLE_SCHEMAS, to_ddl
from tillhouse.sources.filesystem import FileSystem


class TableSource(Protocol):
    """Read interface for warehouse tables, implemented by TableFolder and Warehouse."""

    spark: SparkSession

    def has(self, table: str) -> bool: ...

    def paths(self, table: str) -> list[str]: ...

    def read(self, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class TableFolder:
    """A read-only folder with one Parquet file or directory, `<table>.parquet`, per table."""

    spark: SparkSession
    folder: str

    def has(self, table: str) -> bool:
        return FileSystem(self.spark, self.folder).exists(self._path(table))

    def paths(self, table: str) -> list[str]:
        return [FileSystem(self.spark, self.folder).qualify(self._path(table))]

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
            self._path(table)
        )

    def _path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from joins and unions."""
    return spark.sql(
        f"SELECT nothing.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS nothing) WHERE false"
    )
