"""A single interface to the six source tables, independent of storage format."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from provender.sources.exports import CsvExport, find_exports
from provender.sources.schemas import (
    PLANNING_SCHEMAS,
    REQUIRED_COLUMNS,
    SOURCE_SCHEMAS,
    empty_table,
)
from provender.toolkit.filesystem import FileSystem, join
from provender.toolkit.workspace import run_concurrently


class MissingSourceError(FileNotFoundError):
    """Raised when a job requires a source table that was not supplied."""


class Sources:
    """Lazily loaded source tables, so a job requires only the tables it reads.

    ``open_table`` takes a table name and returns a DataFrame, or None if the table does not exist.
    """

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame | None]
    ):
        self.spark = spark
        self._open_table = cache(open_table)

    @classmethod
    def in_folder(
        cls, spark: SparkSession, source_dir: str, date_formats: Sequence[str] = ()
    ) -> Sources:
        """Load tables from a directory, using ``<name>.parquet`` or falling back to a CSV export.

        Exports are read with ``CsvExport`` and must contain the columns required by the rebuild.
        """
        fs = FileSystem(spark)
        get_exports = cache(lambda: find_exports(spark, source_dir))

        def open_table(name: str) -> DataFrame | None:
            schema = (SOURCE_SCHEMAS | PLANNING_SCHEMAS)[name]
            if fs.exists(parquet_path := join(source_dir, f"{name}.parquet")):
                return spark.read.schema(schema).parquet(parquet_path)
            if name not in get_exports():
                return None
            export = CsvExport(spark, get_exports()[name], date_formats=date_formats)
            export.require(REQUIRED_COLUMNS.get(name, []))
            return export.read(schema)

        return cls(spark, open_table)

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> Sources:
        """Create sources from existing DataFrames, such as catalog tables."""
        return cls(spark, tables.get)

    def has(self, name: str) -> bool:
        """Return whether the table was supplied."""
        return self._open_table(name) is not None

    def table(self, name: str) -> DataFrame:
        """Return a required table, raising ``MissingSourceError`` if it was not supplied."""
        if not self.has(name):
            raise MissingSourceError(f"The source table '{name}' was not found")
        return self._open_table(name)

    def available(self, names: Iterable[str] = SOURCE_SCHEMAS) -> dict[str, DataFrame]:
        """Load the named tables concurrently and return those that exist, keyed by name."""
        names = list(names)
        dfs = run_concurrently(self.spark, self._open_table, names)
        return {name: df for name, df in zip(names, dfs) if df is not None}

    @property
    def purchases(self) -> DataFrame:
        """One row per received order line."""
        return self.table("purchases")

    @property
    def sales(self) -> DataFrame:
        """One row per sale line."""
        return self.table("store_sales")

    @property
    def prices(self) -> DataFrame:
        """The raw price list, which may contain duplicate brands."""
        return self.table("purchase_prices")

    @property
    def invoices(self) -> DataFrame:
        """One row per vendor invoice."""
        return self.table("vendor_invoice")

    @property
    def opening_stock(self) -> DataFrame:
        """The inventory snapshot at the start of the year."""
        return self.table("begin_inventory")

    @property
    def closing_stock(self) -> DataFrame:
        """The inventory snapshot at the end of the year."""
        return self.table("end_inventory")

    @property
    def terms(self) -> DataFrame:
        """All versions of each vendor's commercial terms; empty if none were supplied."""
        return self._optional("vendor_terms")

    @property
    def quotes(self) -> DataFrame:
        """Vendor quotes by brand; empty if none were supplied."""
        return self._optional("vendor_quotes")

    def _optional(self, name: str) -> DataFrame:
        df = self._open_table(name)
        return empty_table(self.spark, PLANNING_SCHEMAS[name]) if df is None else df
