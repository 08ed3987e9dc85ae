"""Vendor jobs: spend concentration, delivery performance and payables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provender.analyses import (
    concentration,
    diversification,
    payables,
    reliability,
    sourcing,
)
from provender.operators.delivery import compute_lead_time_statistics
from provender.plans.mart import Mart
from provender.queries.job import job, forwards_settings_to
from provender.sources.tables import Sources


@job
@forwards_settings_to(concentration.spend_concentration)
def spend_concentration(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Rank the top ten vendors by spend, with each vendor's share of total spend."""
    purchases = Sources.in_folder(spark, data_dir).purchases
    return concentration.spend_concentration(purchases, **settings)


@job
@forwards_settings_to(concentration.abc_tiers)
def abc_tiers(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Classify vendors into A, B and C tiers by cumulative spend, and aggregate each tier."""
    return concentration.abc_tiers(
        Sources.in_folder(spark, data_dir).purchases, **settings
    )


@job
def vendor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vendor numbers that share a name and report the spend per resolved supplier."""
    mart = Mart.in_folder(spark, data_dir)
    return concentration.vendor_identity_groups(
        mart.vendor_mentions, mart.sources.purchases
    )


@job
@forwards_settings_to(sourcing.alternative_sources)
def alternative_sources(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Find alternative suppliers for the top five vendors' products and identify the cheapest."""
    return sourcing.alternative_sources(
        Mart.in_folder(spark, data_dir).purchase_totals, **settings
    )


@job
def diversification_plan(
    spark: SparkSession, data_dir: str, target_pct: float = 55, top: int = 10
) -> DataFrame:
    """Propose volume reallocations that bring the top ten vendors' share below the target."""
    sources = Sources.in_folder(spark, data_dir)
    return diversification.diversification_plan(
        sources.purchases, top, target_pct, sources.quotes
    )


@job
@forwards_settings_to(reliability.lead_time_variance_ranking)
def lead_time_variance_ranking(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """List the 15 vendors with the highest variance in lead time to first delivery."""
    purchases = Sources.in_folder(spark, data_dir).purchases
    return reliability.lead_time_variance_ranking(purchases, **settings)


@job
@forwards_settings_to(reliability.negative_lead_lines)
def negative_lead_lines(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """List the 20 purchase lines with the most negative lead times (received before ordered)."""
    return reliability.negative_lead_lines(
        Sources.in_folder(spark, data_dir).purchases, **settings
    )


@job
def lead_time_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, mean, median and range of the vendors' average lead times."""
    orders = Mart.in_folder(spark, data_dir).orders
    return reliability.lead_time_overview(compute_lead_time_statistics(orders))


@job
@forwards_settings_to(reliability.otif_sla_sweep)
def otif_sla_sweep(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Show the reliability tier distribution for each delivery SLA from 7 to 14 days."""
    return reliability.otif_sla_sweep(
        Mart.in_folder(spark, data_dir).orders, **settings
    )


@job
@forwards_settings_to(reliability.otif_by_quarter)
def otif_by_quarter(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Track each vendor's on-time rate and tier by quarter."""
    return reliability.otif_by_quarter(
        Mart.in_folder(spark, data_dir).orders, **settings
    )


@job
@forwards_settings_to(reliability.on_time_in_full)
def on_time_in_full(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute each vendor's on-time in-full (OTIF) rate over invoiced orders."""
    sources = Sources.in_folder(spark, data_dir)
    return reliability.on_time_in_full(sources.purchases, sources.invoices, **settings)


@job
def invoice_po_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invoices with purchase lines per order, flagging missing and mismatched records."""
    sources = Sources.in_folder(spark, data_dir)
    return payables.invoice_po_match(sources.purchases, sources.invoices)


@job
@forwards_settings_to(payables.open_payables)
def open_payables(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Show the outstanding payables per vendor at each month end."""
    return payables.open_payables(
        Sources.in_folder(spark, data_dir).purchases, **settings
    )


@job
def vendor_cash_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare days inventory outstanding with days payable outstanding for each vendor."""
    mart = Mart.in_folder(spark, data_dir)
    sources = mart.sources
    return payables.vendor_cash_cycle(
        sources.purchases,
        mart.purchase_totals,
        sources.opening_stock,
        sources.closing_stock,
    )
