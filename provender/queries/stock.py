"""Inventory jobs covering unsold stock, shrinkage, aging, stockouts, reordering and clearance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provender.analyses import clearance, replenishment, stock, unsold
from provender.models.elasticity import price_elasticity
from provender.operators.delivery import compute_lead_time_statistics
from provender.plans.mart import Mart
from provender.queries.job import job, forwards_settings_to
from provender.sources.schemas import SKU_KEY
from provender.sources.tables import Sources


@job
@forwards_settings_to(unsold.unsold_by_vendor)
def unsold_by_vendor(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """List the top ten vendor names by unsold stock value."""
    return unsold.unsold_by_vendor(
        Mart.in_folder(spark, data_dir).named_sku_profit, **settings
    )


@job
@forwards_settings_to(unsold.unsold_skus)
def unsold_skus(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """List the top 15 SKUs by unsold value and classify their sell-through."""
    mart = Mart.in_folder(spark, data_dir)
    top_skus = unsold.unsold_skus(mart.unnamed_sku_profit, **settings)
    return mart.with_text(top_skus).orderBy("unsold_rank", *SKU_KEY)


@job
@forwards_settings_to(unsold.low_sell_through_vendors)
def low_sell_through_vendors(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Find the vendor names with more than 20% of their material purchases unsold."""
    skus = Mart.in_folder(spark, data_dir).named_sku_profit
    return unsold.low_sell_through_vendors(skus, **settings)


@job
@forwards_settings_to(unsold.stalled_vendors)
def stalled_vendors(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Find the vendor names with more than 80% of their total purchases unsold."""
    return unsold.stalled_vendors(
        Mart.in_folder(spark, data_dir).named_sku_profit, **settings
    )


@job
@forwards_settings_to(clearance.clearance_plan, clearance.ClearancePolicy)
def markdown_or_return_plan(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Recommend a markdown, a return or no action for each unsold SKU."""
    mart = Mart.in_folder(spark, data_dir)
    sources = mart.sources
    year = settings.pop("year", None)
    return clearance.clearance_plan(
        mart.purchases_by_sku,
        sources.sales,
        mart.price_list,
        sources.closing_stock,
        clearance.ClearancePolicy(**settings),
        year,
        price_elasticity(sources.sales),
        sources.terms,
    )


@job
@forwards_settings_to(stock.inventory_roll_forward)
def inventory_roll_forward(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Roll the opening stock forward and compare it with the closing count to find shrinkage."""
    sources = Sources.in_folder(spark, data_dir)
    return stock.inventory_roll_forward(
        sources.opening_stock,
        sources.closing_stock,
        sources.purchases,
        sources.sales,
        **settings,
    )


@job
@forwards_settings_to(stock.stockout_spells)
def stockout_spells(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Find periods of consecutive days with no book inventory for each store and brand."""
    sources = Sources.in_folder(spark, data_dir)
    return stock.stockout_spells(
        sources.opening_stock, sources.purchases, sources.sales, **settings
    )


@job
@forwards_settings_to(stock.closing_stock_age)
def closing_stock_age(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute the age of each brand's closing stock from its receipt dates."""
    sources = Sources.in_folder(spark, data_dir)
    return stock.closing_stock_age(sources.closing_stock, sources.purchases, **settings)


@job
@forwards_settings_to(replenishment.buffer_stock)
def buffer_stock(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute each SKU's buffer stock and reorder point."""
    mart = Mart.in_folder(spark, data_dir)
    return replenishment.buffer_stock(
        mart.sources.sales, compute_lead_time_statistics(mart.orders), **settings
    )


@job
@forwards_settings_to(replenishment.peak_order_calendar)
def peak_order_calendar(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Plan next year's order dates for the 20 best-selling SKUs."""
    mart = Mart.in_folder(spark, data_dir)
    return replenishment.peak_order_calendar(
        mart.sources.sales, compute_lead_time_statistics(mart.orders), **settings
    )


@job
@forwards_settings_to(replenishment.store_transfer_plan)
def store_transfer_plan(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Plan transfers of each brand's surplus units to stores with low stock."""
    sources = Sources.in_folder(spark, data_dir)
    return replenishment.store_transfer_plan(
        sources.sales, sources.closing_stock, **settings
    )
