"""A job's output directory and the layout of its tables, marts and sheets."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import new_scratch_path
from tickloom.sources.files import Folder
from tickloom.sources.sheets import overwrite_sheet
from tickloom.sources.store import (
    AppendTable,
    MergeTable,
    VersionedDataset,
    table_writer,
)

log = logging.getLogger(__name__)

MART_SCHEMA = "fact"


def format_load_id(timestamp: datetime) -> str:
    """Format a timestamp as a load ID in UTC."""
    return timestamp.astimezone(UTC).strftime("%Y%m%dT%H%M%S%fZ")


@dataclass(frozen=True)
class Warehouse:
    """Outputs under one root: marts in `fact/`, sheets in `sheets/`, other tables under their names."""

    spark: SparkSession
    root: str
    in_catalog: bool = True

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "Warehouse":
        """Return the warehouse at `output_dir`, or a new scratch warehouse in the shared directory if it is None.

        Scratch marts are not registered in the catalog, so a trial run never repoints the tables users query.
        """
        if output_dir is None:
            return cls(spark, new_scratch_path(spark, "warehouse"), in_catalog=False)
        return cls(spark, Folder(spark, output_dir).path)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def append_table(self, name: str, schema: str | None = None) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema)

    def merge_table(
        self, name: str, schema: str, date_column: str | None = None
    ) -> MergeTable:
        return MergeTable(self.spark, self.path(name), schema, date_column)

    def versions(self, name: str) -> VersionedDataset:
        return VersionedDataset(self.spark, self.path(name))

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or fully replace a derived table, and return the stored data."""
        path = self.versions(name).next_path()
        table_writer(rows, partition_by).parquet(path)
        log.info("replaced %s with %s", name, path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table written by `replace`."""
        path = self.versions(name).current_path()
        if path is None:
            raise FileNotFoundError(f"{name} has not been built in {self.root}")
        return self.spark.read.parquet(path)

    def replace_mart(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or fully replace a mart, and register it as `fact.<name>` if `in_catalog` is set."""
        stored_df = self.replace(f"{MART_SCHEMA}/{name}", rows)
        if self.in_catalog:
            self._register(name, stored_df)
        return stored_df

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace the persistent view `fact.<name>` if `in_catalog` is set."""
        if self.in_catalog:
            self._create_schema()
            self.spark.sql(f"CREATE OR REPLACE VIEW {MART_SCHEMA}.{name} AS {query}")

    def has_mart(self, name: str) -> bool:
        """Return whether the mart has been built in this warehouse."""
        return self._mart_path(name) is not None

    def read_mart(self, name: str) -> DataFrame:
        """Read the current version of a mart."""
        return self.read(f"{MART_SCHEMA}/{name}")

    def replace_sheet(self, sheet_name: str, rows: DataFrame) -> DataFrame:
        """Create or overwrite a sheet, and return the stored data."""
        return overwrite_sheet(rows, self.path("sheets"), sheet_name)

    def _mart_path(self, name: str) -> str | None:
        return self.versions(f"{MART_SCHEMA}/{name}").current_path()

    def _create_schema(self) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {MART_SCHEMA} LOCATION ?",
            [self.path(MART_SCHEMA)],
        )

    def _register(self, name: str, stored_df: DataFrame) -> None:
        table = f"{MART_SCHEMA}.{name}"
        path = self._mart_path(name)
        self._create_schema()
        if self.spark.catalog.tableExists(table):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION ?", [path])
            self.spark.catalog.refreshTable(table)
        else:
            self.spark.catalog.createTable(table, path, "parquet", stored_df.schema)
