"""Jobs for margin, cost and price analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provender.analyses import costing, dashboard, pricing, profitability
from provender.operators.delivery import (
    compute_lead_time_statistics,
    compute_on_time_rates,
)
from provender.operators.freight import with_freight
from provender.operators.inventory import with_stock_turnover
from provender.plans.mart import Mart
from provender.queries.job import job, forwards_settings_to
from provender.sources.schemas import SKU_KEY
from provender.sources.tables import Sources


@job
@forwards_settings_to(profitability.vendor_profit_ranking)
def vendor_profit_ranking(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """List the top 15 vendor names by gross profit, with margin and margin tier."""
    skus = Mart.in_folder(spark, data_dir).named_sku_profit
    return profitability.vendor_profit_ranking(skus, **settings)


@job
@forwards_settings_to(profitability.loss_making_skus)
def loss_making_skus(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """List the ten SKUs with material sales and the worst negative margins."""
    mart = Mart.in_folder(spark, data_dir)
    worst_skus = profitability.loss_making_skus(mart.unnamed_sku_profit, **settings)
    return mart.with_text(worst_skus).orderBy("worst_margin_rank", *SKU_KEY)


@job
@forwards_settings_to(profitability.top_profit_skus)
def top_profit_skus(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """List the top five SKUs by gross profit."""
    mart = Mart.in_folder(spark, data_dir)
    top_skus = profitability.top_profit_skus(mart.unnamed_sku_profit, **settings)
    return mart.with_text(top_skus).orderBy("profit_position", *SKU_KEY)


@job
@forwards_settings_to(profitability.loss_recovery_plan)
def loss_recovery_plan(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Recommend repricing, renegotiating or buying less for each material loss."""
    mart = Mart.in_folder(spark, data_dir)
    return profitability.loss_recovery_plan(
        mart.sku_profit, mart.sources.quotes, **settings
    )


@job
def sales_only_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """List SKUs that have sales but no priced purchase, and therefore no margin."""
    return profitability.sales_only_skus(
        Mart.in_folder(spark, data_dir).described_sku_profit
    )


@job
@forwards_settings_to(profitability.margin_quartiles)
def margin_quartiles(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Bucket SKUs into margin quartiles and summarize each quartile."""
    return profitability.margin_quartiles(
        Mart.in_folder(spark, data_dir).sku_profit, **settings
    )


@job
def portfolio_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall gross margin of SKUs with both purchases and sales."""
    return profitability.portfolio_margin(Mart.in_folder(spark, data_dir).sku_profit)


@job
def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's vendor view of spend, profit, freight, unsold stock and deliveries."""
    mart = Mart.in_folder(spark, data_dir)
    return dashboard.vendor_scorecard(
        with_freight(mart.named_sku_profit, mart.freight_pools),
        compute_lead_time_statistics(mart.orders),
        compute_on_time_rates(mart.orders),
    )


@job
@forwards_settings_to(dashboard.capped_kpi_averages)
def capped_kpi_averages(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Average each vendor's margin, sell-through and turnover after capping outliers."""
    mart = Mart.in_folder(spark, data_dir)
    skus = with_stock_turnover(mart.sku_profit, mart.average_inventory)
    return dashboard.capped_kpi_averages(skus, **settings)


@job
def fifo_matched_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FIFO cost of each brand's monthly sales."""
    sources = Sources.in_folder(spark, data_dir)
    return costing.fifo_matched_margin(
        sources.sales, sources.purchases, sources.opening_stock
    )


@job
def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average unit cost over the year for each store and brand."""
    sources = Sources.in_folder(spark, data_dir)
    return costing.moving_average_cost(
        sources.sales, sources.purchases, sources.opening_stock
    )


@job
def purchase_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an effective-dated unit cost history per SKU from purchase lines."""
    return pricing.cost_periods(Sources.in_folder(spark, data_dir).purchases)


@job
def purchase_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU's actual purchase price with its vendor's list cost."""
    mart = Mart.in_folder(spark, data_dir)
    return pricing.purchase_price_variance(mart.purchase_totals, mart.sources.prices)


@job
def sales_below_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's price with the unit cost as of the sale date."""
    sources = Sources.in_folder(spark, data_dir)
    return pricing.sales_below_cost(sources.sales, sources.purchases)
