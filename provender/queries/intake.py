"""Jobs that validate and parse CSV input.

Jobs that process landed lines write rejected records to ``quarantine``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from provender.plans.rebuild import rebuild_from_landed
from provender.quality.preflight import validate_exports
from provender.queries.job import job, resolve_output_dir, typed_job
from provender.sources.csv_files import read_csv, write_csv
from provender.sources.landed import LandedLineParser, clean_purchases, clean_sales
from provender.sources.landing import read_landed_lines
from provender.toolkit.filesystem import join
from provender.toolkit.workspace import save_table


@job
def export_preflight(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Validate the CSV exports before a rebuild and write their counts to ``preflight_report``."""
    counts = validate_exports(spark, data_dir, date_formats)
    path = join(resolve_output_dir(spark, output_dir), "preflight_report")
    write_csv(counts, path)
    return read_csv(spark, path, counts.schema)


@job
def csv_intake_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each landed line against its header and return a per-file audit."""
    parser = LandedLineParser.of_all(read_landed_lines(spark, data_dir))
    save_table(
        parser.rejected(), join(resolve_output_dir(spark, output_dir), "quarantine")
    )
    return parser.audit()


@typed_job
def ingest_purchases_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the landed purchase lines as a typed table."""
    return _ingest(spark, data_dir, output_dir, "purchases", clean_purchases)


@typed_job
def ingest_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the landed sales lines as a typed table."""
    return _ingest(spark, data_dir, output_dir, "store_sales", clean_sales)


@job
def rebuild_from_landed_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all outputs for the landed period only and return the vendor summary."""
    result = rebuild_from_landed(
        read_landed_lines(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return result.outputs.read("vendor_summary")


def _ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table_name: str,
    clean_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    table_dir = join(resolve_output_dir(spark, output_dir), f"landed_{table_name}")
    parser = LandedLineParser.of_table(read_landed_lines(spark, data_dir), table_name)
    save_table(parser.rejected(), join(table_dir, "quarantine"))
    return save_table(clean_fn(parser.accepted()), join(table_dir, "typed"))
