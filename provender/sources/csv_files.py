"""Read and write CSV files with headers so that data round-trips losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from provender.functions.columns import ColumnOrName
from provender.sources.file_order import (
    FILE_COLUMN,
    number_in_file_order,
    lineage_columns,
)
from provender.toolkit.filesystem import FileSystem
from provender.toolkit.workspace import stage_to_parquet

# Multiline CSV files are not splittable and are read by a single task, so cap the file size.
DEFAULT_ROWS_PER_FILE = 1_000_000

# RFC 4180. By default Spark escapes quotes with a backslash and trims fields on write.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Spark reads "" as null unless nullValue is overridden. This noncharacter never occurs in text.
READ_OPTIONS = {**_DIALECT, "nullValue": "\uffff"}


def csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader that parses empty fields as null and quoted empty fields as empty strings."""
    return spark.read.schema(schema).options(**READ_OPTIONS, header=True)


def write_csv(
    rows: DataFrame,
    path: str,
    order_by: Sequence[ColumnOrName] = (),
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    gzipped: bool = False,
) -> None:
    """Overwrite the export at ``path``. Any sort order holds across files in file name order."""
    FileSystem(rows.sparkSession).require_replaceable(path)
    writer = (rows.orderBy(*order_by) if order_by else rows).write.mode("overwrite")
    options = _DIALECT | _GZIP_OPTIONS if gzipped else _DIALECT
    writer.options(**options, header=True, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, failing on a header mismatch or an unparseable value."""
    return csv_reader(spark, schema).csv(
        path, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def read_csv_in_order(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read like ``read_csv`` and add ``file_position``, a 1-based row number across all files."""
    staged_df = stage_to_parquet(
        read_csv(spark, path, schema).select("*", *lineage_columns()), "file-order"
    )
    return number_in_file_order(staged_df, "file_position").drop(FILE_COLUMN)
