"""Jobs that incrementally update saved tables from landed files.

The first run for an ``output_dir`` initializes the table from the full source. Later runs parse
only new landed lines. Use ``csv_intake_audit`` to report the lines rejected during parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provender.operators.delivery import DEFAULT_SLA_DAYS
from provender.plans.incremental import MonthlySales, PriceList, PurchaseTotals
from provender.plans.refresh import IncrementalRefresh
from provender.queries.job import job, resolve_output_dir
from provender.sources.landing import read_landed_lines
from provender.sources.tables import Sources
from provender.toolkit.filesystem import join


@job
def update_purchase_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the landed purchase files into the running totals per SKU."""
    totals = PurchaseTotals(
        spark, join(resolve_output_dir(spark, output_dir), "running_purchases")
    )
    if not totals.is_started():
        totals.start(Sources.in_folder(spark, data_dir).purchases)
    totals.merge(read_landed_lines(spark, data_dir))
    return totals.read()


@job
def upsert_price_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the landed price files into the saved list, keeping the latest record per brand."""
    prices = PriceList(
        spark, join(resolve_output_dir(spark, output_dir), "running_price_list")
    )
    if not prices.is_started():
        prices.start(Sources.in_folder(spark, data_dir).prices)
    prices.apply(read_landed_lines(spark, data_dir))
    return prices.read()


@job
def update_monthly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the landed sales into the monthly table, recomputing only the affected months."""
    monthly_sales = MonthlySales(
        spark, join(resolve_output_dir(spark, output_dir), "running_monthly_sales")
    )
    if not monthly_sales.is_started():
        monthly_sales.start(Sources.in_folder(spark, data_dir).sales)
    monthly_sales.restate(read_landed_lines(spark, data_dir))
    return monthly_sales.read()


@job
def refresh_published_outputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sla_days: int = DEFAULT_SLA_DAYS,
) -> DataFrame:
    """Incrementally refresh the four published outputs from the landed files of all sources."""
    refresh = IncrementalRefresh(spark, resolve_output_dir(spark, output_dir), sla_days)
    if not refresh.is_started():
        refresh.start(Sources.in_folder(spark, data_dir))
    refresh.take(read_landed_lines(spark, data_dir))
    refresh.publish()
    return refresh.overview()
