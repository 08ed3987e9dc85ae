"""Publish and read the output files consumed by dashboards and auditors."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from provender.functions.amounts import total
from provender.operators.sampling import DEFAULT_SAMPLE_ROWS, head_sample
from provender.operators.summary import SUMMARY_SCHEMA
from provender.quality.metrics import write_metrics
from provender.quality.report import write_report
from provender.sources.csv_files import read_csv, read_csv_in_order, write_csv
from provender.sources.exports import SAMPLE_SUFFIX
from provender.sources.schemas import BIGINT, DOUBLE, INT, STRING, TOTAL, table_schema
from provender.toolkit.combine import union_by_name
from provender.toolkit.filesystem import FileSystem, join


@dataclass(frozen=True)
class OutputSpec:
    """An output's schema, sort order and control total column."""

    schema: StructType
    descending: tuple[str, ...]
    ascending: tuple[str, ...]
    control: str


OUTPUTS = {
    "vendor_summary": OutputSpec(
        SUMMARY_SCHEMA,
        descending=("total_purchase_dollars", "total_sales_dollars"),
        ascending=("vendor_number", "brand"),
        control="total_sales_dollars",
    ),
    "vendor_lead_time": OutputSpec(
        table_schema(
            vendor_number=BIGINT,
            vendor_name=STRING,
            total_pos=BIGINT,
            avg_lead_time_days=DOUBLE,
            min_lead_time_days=INT,
            max_lead_time_days=INT,
            lead_time_variance=DOUBLE,
            negative_lead_time_count=BIGINT,
        ),
        descending=(),
        ascending=("avg_lead_time_days", "vendor_number"),
        control="total_pos",
    ),
    "vendor_otif": OutputSpec(
        table_schema(
            vendor_number=BIGINT,
            vendor_name=STRING,
            total_pos=BIGINT,
            on_time_pos=BIGINT,
            otif_rate_pct=DOUBLE,
            vendor_reliability_tier=STRING,
        ),
        descending=("otif_rate_pct",),
        ascending=("vendor_number",),
        control="on_time_pos",
    ),
    "vendor_sales_monthly": OutputSpec(
        table_schema(
            vendor_number=BIGINT,
            brand=BIGINT,
            year_month=STRING,
            monthly_quantity=TOTAL,
            monthly_dollars=TOTAL,
            vendor_name=STRING,
        ),
        descending=(),
        ascending=("vendor_number", "brand", "year_month"),
        control="monthly_dollars",
    ),
}


class OutputFolder:
    """Publishes each output to a subdirectory of the same name, replacing the previous version.

    Each table in ``OUTPUTS`` is fully written to a staging path before being renamed into place,
    and the previous version is archived under ``superseded``. An interrupted run therefore leaves
    the last published version readable.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.samples_dir = join(folder, "samples")
        self._files = FileSystem(spark)

    def has(self, name: str) -> bool:
        """Return whether the named output has been published."""
        return any(self._files.children(self._current(name)))

    def read(self, name: str) -> DataFrame:
        """Read the named output from its published CSV files."""
        return read_csv(self.spark, self._current(name), OUTPUTS[name].schema)

    def read_in_order(self, name: str) -> DataFrame:
        """Read the named output with an additional ``file_position`` column."""
        return read_csv_in_order(self.spark, self._current(name), OUTPUTS[name].schema)

    def control_totals(self) -> DataFrame:
        """Compute each output's row count, vendor count and control total from its files."""
        totals_dfs = [
            self.read(name).agg(
                F.lit(name).alias("output_name"),
                F.count("*").alias("row_count"),
                F.count_distinct("vendor_number").alias("vendor_count"),
                total(spec.control).cast("double").alias("control_total"),
            )
            for name, spec in OUTPUTS.items()
        ]
        return union_by_name(*totals_dfs)

    def publish(self, name: str, df: DataFrame) -> None:
        """Write the named output as sorted CSV with a header."""
        spec = OUTPUTS[name]
        sort_cols = [*map(F.desc, spec.descending), *spec.ascending]
        target_path = join(self.folder, name)
        version = str(time.time_ns())
        self._files.require_replaceable(target_path)
        staging_path = join(self.folder, "_drafts", f"{name}-{version}")
        write_csv(df.select(*spec.schema.names), staging_path, sort_cols)
        if self._files.exists(target_path):
            self._files.rename(
                target_path, join(self.folder, "superseded", name, version)
            )
        self._files.rename(staging_path, target_path)

    def publish_sample(
        self, source: str, df: DataFrame, size: int = DEFAULT_SAMPLE_ROWS
    ) -> str:
        """Write a source's first rows and return the path. ``samples_dir`` is valid rebuild input."""
        path = join(self.samples_dir, source + SAMPLE_SUFFIX)
        write_csv(head_sample(df, size), path)
        return path

    def publish_metrics(self, metrics_df: DataFrame) -> DataFrame:
        """Write the validation metrics as JSON and read them back."""
        return write_metrics(metrics_df, join(self.folder, "validation_metrics"))

    def publish_report(self, metrics_df: DataFrame) -> None:
        """Write the validation report as text."""
        write_report(metrics_df, join(self.folder, "validation_report"))

    def _current(self, name: str) -> str:
        """Return an output's path, or its latest archived version if a run stopped mid-swap."""
        target_path = join(self.folder, name)
        if self._files.exists(target_path):
            return target_path
        return max(
            self._files.children(join(self.folder, "superseded", name)),
            default=target_path,
        )
