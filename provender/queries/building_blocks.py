"""Standalone jobs for the intermediate aggregates that feed the vendor summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provender.operators import freight, inventory
from provender.plans.mart import Mart
from provender.quality.report import warn_of_unallocated_stock
from provender.queries.job import job, resolve_output_dir


@job
def vendor_name_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save one canonical name per vendor and the count of vendors with multiple names."""
    return _saved(
        spark, data_dir, output_dir, ["vendor_name_map"], ["name_audit"]
    ).vendor_name_map


@job
def price_list_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the price list deduplicated by brand and an audit of duplicates and invalid volumes."""
    return _saved(spark, data_dir, output_dir, ["price_list", "price_audit"]).price_list


@job
def purchases_by_sku(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save purchase totals and weighted prices per SKU, and the count of unpriced lines."""
    mart = _saved(spark, data_dir, output_dir, ["purchases_by_sku", "purchase_audit"])
    return mart.purchases_by_sku


@job
def po_lead_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save one row per order with its dates and lead times."""
    return _saved(spark, data_dir, output_dir, ["orders"]).orders


@job
def sales_by_sku(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save sales totals per SKU."""
    return _saved(spark, data_dir, output_dir, ["sales_by_sku"]).sales_by_sku


@job
def freight_by_vendor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the freight billed by each vendor."""
    return _saved(spark, data_dir, output_dir, ["freight_by_vendor"]).freight_by_vendor


@job
def freight_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each vendor's freight to its SKUs in proportion to purchase dollars."""
    mart = Mart.in_folder(spark, data_dir)
    return freight.allocate_freight(mart.purchase_totals, mart.freight_pools)


@job
def average_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each brand's opening and closing stock, and flag brands without a priced purchase."""
    mart = Mart.in_folder(spark, data_dir)
    return inventory.with_cost_basis_flag(mart.average_inventory, mart.purchase_totals)


@job
def inventory_allocation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each vendor's share of a brand's average stock value, and count unmatched brands."""
    mart = _saved(
        spark, data_dir, output_dir, ["inventory_allocation", "inventory_audit"]
    )
    warn_of_unallocated_stock(mart.inventory_audit.first())
    return mart.inventory_allocation


def _saved(
    spark: SparkSession, data_dir: str, output_dir: str | None, *batches: list[str]
) -> Mart:
    mart = Mart.in_folder(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir)
    for table_names in batches:
        mart.save(table_names, target_dir)
    return mart
