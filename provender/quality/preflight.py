"""Preflight validation of a directory of CSV exports before a rebuild."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from provender.functions.amounts import total
from provender.sources.exports import CsvExport, find_exports, has_parse_error
from provender.sources.schemas import (
    DATE,
    REQUIRED_COLUMNS,
    SOURCE_SCHEMAS,
    STRING,
    TOTAL,
)
from provender.toolkit.combine import union_by_name
from provender.toolkit.workspace import run_concurrently


def validate_exports(
    spark: SparkSession, input_dir: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, parse error count and control total for each source column.

    Files are read exactly as in a rebuild, so the rebuild can reuse the parsed copy. Raises
    ``MissingColumnError`` before parsing any file if an export lacks a required column.
    """
    paths = find_exports(spark, input_dir)
    exports = {
        name: CsvExport(spark, paths[name], date_formats=date_formats)
        for name in SOURCE_SCHEMAS
        if name in paths
    }
    if not exports:
        raise FileNotFoundError(f"There are no CSV exports in {input_dir}")
    for name, export in exports.items():
        export.require(REQUIRED_COLUMNS[name])

    def profile_export(name: str) -> DataFrame:
        schema = SOURCE_SCHEMAS[name]
        column_stats = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(has_parse_error(schema, field.name)).alias(
                    "unreadable_count"
                ),
                total(_control_value(field)).cast("double").alias("control_total"),
            )
            for field in schema
        ]
        profile = (
            exports[name]
            .read_with_flags(schema)
            .agg(F.array(*column_stats).alias("columns"))
        )
        return profile.select(F.lit(name).alias("table_name"), F.inline("columns"))

    return union_by_name(*run_concurrently(spark, profile_export, exports))


def _control_value(field: StructField) -> Column:
    """Return the value to sum: a number as is, a date's epoch days, or a string's newline count."""
    if field.dataType == STRING:
        return F.octet_length(field.name) - F.octet_length(
            F.replace(field.name, F.lit("\n"))
        )
    return (
        F.unix_date(field.name)
        if field.dataType == DATE
        else F.col(field.name).cast(TOTAL)
    )
