"""Catalog tables for analysts, published through staging so a failed load cannot corrupt them."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provender.sources.schemas import STRING
from provender.toolkit.combine import union_by_name
from provender.toolkit.filesystem import FileSystem, join
from provender.toolkit.workspace import COMPACT_CODEC


class Warehouse:
    """A database of external Parquet tables stored under ``folder``.

    Every load writes new files, so running queries keep reading the version they started with.
    """

    def __init__(self, spark: SparkSession, database: str, folder: str):
        self.spark = spark
        # The catalog would resolve a relative path against its default warehouse directory.
        self._folder = FileSystem(spark).absolute(folder)
        self.database = _sanitize_identifier(database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION :folder",
            args={"folder": self._folder},
        )

    def table(self, name: str) -> DataFrame:
        """Return the currently published version of a table."""
        return self.spark.table(self._qualified(name))

    def publish(self, df: DataFrame, name: str) -> str:
        """Write a staging table, swap it in as the target and return the sanitized table name.

        If the schema is unchanged, the swap is a single catalog operation. Otherwise the table is
        briefly unavailable between the drop and the rename.
        """
        catalog, sql = self.spark.catalog, self.spark.sql
        target_table = self._qualified(name)
        target_exists = catalog.tableExists(target_table)
        if target_exists and catalog.getTable(target_table).tableType != "EXTERNAL":
            raise ValueError(
                f"{target_table} is not an external table, so replacing it could delete data"
            )

        version = uuid.uuid4().hex
        staging_table = self._qualified(f"{name}_staging_{version}")
        location = join(self._folder, _sanitize_identifier(name), version)
        df.write.saveAsTable(
            staging_table, format="parquet", path=location, compression=COMPACT_CODEC
        )

        if target_exists and self.spark.table(target_table).dtypes == df.dtypes:
            sql(
                f"ALTER TABLE {target_table} SET LOCATION :location",
                args={"location": location},
            )
            sql(f"DROP TABLE {staging_table}")
        else:
            sql(f"DROP TABLE IF EXISTS {target_table}")
            sql(f"ALTER TABLE {staging_table} RENAME TO {target_table}")
        catalog.refreshTable(target_table)
        return _sanitize_identifier(name)

    def fill_counts(self, names: list[str]) -> DataFrame:
        """Count total rows and non-null, non-empty values for each column of each table."""
        return union_by_name(
            *(_count_populated_values(self.table(name), name) for name in names)
        )

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.`{_sanitize_identifier(name)}`"


def _sanitize_identifier(name: str) -> str:
    return re.sub(r"[^a-z0-9_]", "_", name.lower())


def _count_populated_values(df: DataFrame, table_name: str) -> DataFrame:
    column_stats = []
    for index, field in enumerate(df.schema):
        column = F.col(f"c{index}")
        populated_count = (
            F.count_if(column != "") if field.dataType == STRING else F.count(column)
        )
        column_stats.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count("*").alias("row_count"),
                populated_count.alias("filled_count"),
            )
        )
    return (
        df.toDF(*(f"c{index}" for index in range(len(column_stats))))
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.lit(table_name).alias("table_name"), F.inline("columns"))
    )
