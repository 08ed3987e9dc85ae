"""The landing table, which stores raw CSV lines for downstream jobs to validate and parse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provender.sources.file_order import (
    FILE_COLUMN,
    number_in_file_order,
    lineage_columns,
)
from provender.sources.schemas import LANDED_CSV_LINES_SCHEMA, get_export_name
from provender.toolkit.combine import broadcast_or_salted_join
from provender.toolkit.filesystem import FileSystem, join
from provender.toolkit.ordered import with_global_row_number
from provender.toolkit.workspace import stage_to_parquet

_LANDED_TABLE_PATH = "landed_csv_lines.parquet"


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table from a directory of source tables."""
    return spark.read.schema(LANDED_CSV_LINES_SCHEMA).parquet(
        join(data_dir, _LANDED_TABLE_PATH)
    )


def read_csv_as_landed_lines(
    spark: SparkSession, path: str, table: str, first_file_id: int = 1
) -> DataFrame:
    """Read CSV files as landed lines of a source table, assigning file IDs in file name order."""
    raw_df = spark.read.text(path).select(
        F.col("value").alias("line_text"), *lineage_columns()
    )
    lines_df = number_in_file_order(
        stage_to_parquet(raw_df, "delivered"), "line_no", per_file=True
    )
    file_ids_df = with_global_row_number(
        lines_df.select(FILE_COLUMN).distinct(), [FILE_COLUMN]
    ).select(FILE_COLUMN, (F.col("position") + first_file_id - 1).alias("file_id"))
    return (
        broadcast_or_salted_join(
            lines_df, file_ids_df, [FILE_COLUMN], spread_by=["line_no"]
        )
        .withColumn("source_name", F.lit(get_export_name(table)))
        .select(*LANDED_CSV_LINES_SCHEMA.names)
    )


def append_landed_files(
    spark: SparkSession, path: str, table: str, data_dir: str
) -> None:
    """Append CSV files to the landing table in ``data_dir``, continuing from its last file ID."""
    target_path = join(data_dir, _LANDED_TABLE_PATH)
    last_file_id = 0
    if FileSystem(spark).exists(target_path):
        last_file_id = (
            read_landed_lines(spark, data_dir).agg(F.max("file_id")).first()[0] or 0
        )
    read_csv_as_landed_lines(spark, path, table, last_file_id + 1).write.mode(
        "append"
    ).parquet(target_path)
