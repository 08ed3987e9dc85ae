"""Assign row numbers that follow the order of rows in their source files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.toolkit.combine import broadcast_or_salted_join
from provender.toolkit.ordered import running_totals

FILE_COLUMN = "_file"

_SPLIT_KEY = [FILE_COLUMN, "_split_start"]
_MONOTONIC_ID_COLUMN = "_serial"


def lineage_columns() -> list[Column]:
    """Return each row's file, split offset and monotonic ID. Select directly on the file scan."""
    return [
        F.col("_metadata.file_path").alias(FILE_COLUMN),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.monotonically_increasing_id().alias(_MONOTONIC_ID_COLUMN),
    ]


def drop_position_columns(df: DataFrame) -> DataFrame:
    """Drop the ``lineage_columns`` except ``FILE_COLUMN``, when row numbers are not needed."""
    return df.drop("_split_start", _MONOTONIC_ID_COLUMN)


def number_in_file_order(
    staged_df: DataFrame, output_column: str, per_file: bool = False
) -> DataFrame:
    """Add a 1-based row number to staged rows with ``lineage_columns``, ordering files by name.

    A task reads a split sequentially, so monotonic IDs are consecutive within it. Computing each
    split's offset therefore only requires sorting the splits, not the rows. Keeps ``FILE_COLUMN``.
    """
    splits_df = staged_df.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("rows"), F.max(_MONOTONIC_ID_COLUMN).alias("last")
    )
    offsets_df = running_totals(
        splits_df,
        _SPLIT_KEY,
        {"rows_so_far": "rows"},
        within=[FILE_COLUMN] if per_file else [],
    ).select(*_SPLIT_KEY, (F.col("rows_so_far") - F.col("last")).alias("_shift"))
    return (
        broadcast_or_salted_join(
            staged_df, offsets_df, _SPLIT_KEY, spread_by=[_MONOTONIC_ID_COLUMN]
        )
        .withColumn(output_column, F.col(_MONOTONIC_ID_COLUMN) + F.col("_shift"))
        .drop("_split_start", _MONOTONIC_ID_COLUMN, "_shift")
    )
