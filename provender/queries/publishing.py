"""Jobs that publish a single output or sample type without running a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provender.operators.delivery import DEFAULT_SLA_DAYS
from provender.operators.sampling import DEFAULT_SAMPLE_ROWS
from provender.plans.mart import Mart
from provender.plans.outputs import OutputFolder
from provender.plans.vendor_sample import (
    compute_vendor_control_totals,
    write_vendor_sample,
)
from provender.queries.job import job, resolve_output_dir
from provender.sources.csv_files import read_csv
from provender.sources.schemas import AMOUNT_COLUMNS, SOURCE_SCHEMAS
from provender.sources.tables import Sources
from provender.toolkit.combine import union_by_name
from provender.toolkit.filesystem import join
from provender.toolkit.workspace import run_concurrently

_SUMMARY_INPUTS = ("purchases_by_sku", "sales_by_sku", "vendor_name_map")


@job
def vendor_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish purchase, sales, profit and stock metrics per SKU as a Parquet table.

    The table is written under ``tables``, separate from the CSV files that the dashboard reads.
    """
    mart = Mart.in_folder(spark, data_dir).share(*_SUMMARY_INPUTS)
    mart.save(["vendor_summary"], join(resolve_output_dir(spark, output_dir), "tables"))
    return mart.vendor_summary


@job
def summary_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the summary as sorted CSV for the dashboard, and read it back in file order."""
    publisher = OutputFolder(spark, resolve_output_dir(spark, output_dir))
    mart = Mart.in_folder(spark, data_dir).share(*_SUMMARY_INPUTS)
    publisher.publish("vendor_summary", mart.vendor_summary)
    return publisher.read_in_order("vendor_summary").select(
        "file_position",
        "vendor_number",
        "brand",
        "vendor_name",
        "description",
        "total_purchase_dollars",
        "total_sales_dollars",
        "profit_margin",
        "row_type",
    )


@job
def vendor_lead_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each vendor's lead time statistics as CSV, fastest vendor first."""
    return _publish_and_read(
        Mart.in_folder(spark, data_dir), "vendor_lead_time", output_dir
    )


@job
def vendor_otif(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sla_days: int = DEFAULT_SLA_DAYS,
) -> DataFrame:
    """Publish each vendor's on-time rate and reliability tier as CSV, best vendor first."""
    return _publish_and_read(
        Mart.in_folder(spark, data_dir, sla_days), "vendor_otif", output_dir
    )


@job
def vendor_sales_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish sales per SKU and month as CSV, for trend charts."""
    return _publish_and_read(
        Mart.in_folder(spark, data_dir), "vendor_sales_monthly", output_dir
    )


@job
def quickstart_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = DEFAULT_SAMPLE_ROWS,
) -> DataFrame:
    """Write the first rows of each source as CSV samples and list the sampled rows."""
    sources = Sources.in_folder(spark, data_dir)
    publisher = OutputFolder(spark, resolve_output_dir(spark, output_dir))

    def publish_and_read_sample(name: str) -> DataFrame:
        path = publisher.publish_sample(name, sources.table(name), size)
        return read_csv(spark, path, SOURCE_SCHEMAS[name]).select(
            F.lit(name).alias("source_name"),
            "row_no",
            F.col(AMOUNT_COLUMNS[name]).alias("amount"),
        )

    # Each window partition holds one sample, so it has at most ``size`` rows.
    position = F.row_number().over(Window.partitionBy("source_name").orderBy("row_no"))
    samples = union_by_name(
        *run_concurrently(spark, publish_and_read_sample, SOURCE_SCHEMAS)
    )
    return samples.select(
        "source_name", "row_no", position.alias("sample_position"), "amount"
    )


@job
def consistent_vendor_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write all rows for a deterministic 10% sample of vendors and return control totals."""
    sources = Sources.in_folder(spark, data_dir)
    sample = write_vendor_sample(
        sources, resolve_output_dir(spark, output_dir), seed=seed
    )
    return compute_vendor_control_totals(sample)


def _publish_and_read(mart: Mart, name: str, output_dir: str | None) -> DataFrame:
    spark = mart.sources.spark
    publisher = OutputFolder(spark, resolve_output_dir(spark, output_dir))
    publisher.publish(name, getattr(mart, name))
    return publisher.read(name)
