"""Jobs that analyze purchases and sales by period, store and price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provender.analyses import dashboard, sketches, trends
from provender.plans.mart import Mart
from provender.queries.job import job, resolve_output_dir, forwards_settings_to
from provender.sources.tables import Sources
from provender.toolkit.filesystem import join
from provender.toolkit.workspace import save_table


@job
def monthly_purchase_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend, vendors and orders by month, with the month-over-month change."""
    return trends.monthly_purchase_trend(Sources.in_folder(spark, data_dir).purchases)


@job
def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly sales index relative to the first month of each year."""
    return trends.seasonal_index(Sources.in_folder(spark, data_dir).sales)


@job
def quarterly_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quarter's sales with the first quarter of its year."""
    return trends.quarterly_uplift(Sources.in_folder(spark, data_dir).sales)


@job
@forwards_settings_to(trends.purchase_sales_lead_lag)
def purchase_sales_lead_lag(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Measure whether each vendor's orders lead or lag its sales."""
    sources = Sources.in_folder(spark, data_dir)
    return trends.purchase_sales_lead_lag(sources.purchases, sources.sales, **settings)


@job
def dashboard_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute sales for every combination of vendor, store and month filters."""
    return dashboard.sales_cube(Sources.in_folder(spark, data_dir).sales)


@job
def approx_vendor_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save monthly sketches and use them to estimate distinct stores and brands per vendor."""
    monthly_sketches = sketches.reach_sketches(Sources.in_folder(spark, data_dir).sales)
    path = join(resolve_output_dir(spark, output_dir), "reach_sketches")
    return sketches.vendor_reach(save_table(monthly_sketches, path))


@job
def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper selling price quantiles for each brand."""
    mart = Mart.in_folder(spark, data_dir)
    return sketches.price_quantiles(mart.sources.sales, mart.price_list)


@job
@forwards_settings_to(sketches.heavy_brands)
def approx_heavy_brands(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Estimate the most frequently sold brands (heavy hitters) for each store."""
    return sketches.heavy_brands(Sources.in_folder(spark, data_dir).sales, **settings)
