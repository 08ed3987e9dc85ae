"""Allocation of vendor-level freight to SKUs, so that reports can sum it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import zero_if_null, ratio, total
from provender.sources.schemas import SKU_KEY
from provender.toolkit.combine import salted_join, union_by_name


def freight_by_vendor(invoices: DataFrame) -> DataFrame:
    """Sum invoiced freight per vendor, including vendors with no purchases."""
    return (
        invoices.filter(F.col("vendor_number").isNotNull())
        .groupBy("vendor_number")
        .agg(total("freight").alias("freight_cost"), F.count("*").alias("invoice_rows"))
    )


def freight_pools(sku_purchases: DataFrame, vendor_freight: DataFrame) -> DataFrame:
    """Return each vendor's total freight and the purchase dollars used as its allocation base."""
    return (
        union_by_name(
            sku_purchases.select("vendor_number", "total_purchase_dollars"),
            vendor_freight.select("vendor_number", "freight_cost"),
        )
        .groupBy("vendor_number")
        .agg(
            total("total_purchase_dollars").alias("vendor_purchase_dollars"),
            total("freight_cost").alias("vendor_freight"),
        )
    )


def with_freight(skus: DataFrame, pools: DataFrame) -> DataFrame:
    """Join the vendor's freight pool and add ``freight_cost``, prorated by purchase dollars.

    Freight stays unallocated if a vendor's purchase total is not positive. Reconciliation reports
    the difference.
    """
    share = ratio("total_purchase_dollars", "vendor_purchase_dollars")
    return salted_join(skus, pools, ["vendor_number"], spread_by=["brand"]).withColumn(
        "freight_cost", zero_if_null(F.col("vendor_freight") * share)
    )


def allocate_freight(sku_purchases: DataFrame, pools: DataFrame) -> DataFrame:
    """Return the freight allocated to each purchased SKU, with the inputs to the allocation."""
    return with_freight(sku_purchases.select(*SKU_KEY, "total_purchase_dollars"), pools)
