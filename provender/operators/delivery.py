"""Order lead times and vendor reliability metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import percent
from provender.functions.columns import (
    ColumnOrName,
    all_not_null,
    as_column,
    first_match,
    max_by_weight,
)
from provender.sources.schemas import ORDER_KEY

# The exports have no promised delivery date, so an order is on time within this many days.
DEFAULT_SLA_DAYS = 14

# Minimum on-time percentage for each reliability tier, ordered from best to worst.
RELIABILITY_TIERS = {
    "TIER_1_RELIABLE": 95,
    "TIER_2_ACCEPTABLE": 80,
    "TIER_3_AT_RISK": 0,
}


def reliability_tier(on_time_pct: ColumnOrName) -> Column:
    """Map an unrounded on-time percentage to its reliability tier."""
    *upper_tiers, (lowest_tier, _) = RELIABILITY_TIERS.items()
    return first_match(
        [(as_column(on_time_pct) >= min_pct, tier) for tier, min_pct in upper_tiers],
        lowest_tier,
    )


def compute_order_lead_times(purchases: DataFrame) -> DataFrame:
    """Compute lead times per order from its dated lines, regardless of price. Supports streaming.

    ``lead_days`` is measured to the last receipt and ``first_lead_days`` to the first. Orders with
    negative ``lead_days`` are kept, with ``is_valid`` set to false.
    """
    lead_days = F.datediff("last_receipt", "po_date")
    return (
        purchases.filter(all_not_null(*ORDER_KEY, "po_date", "receiving_date"))
        .groupBy(*ORDER_KEY)
        .agg(
            F.min("po_date").alias("po_date"),
            F.min("receiving_date").alias("first_receipt"),
            F.max("receiving_date").alias("last_receipt"),
            F.count("*").alias("line_count"),
        )
        .select(
            *ORDER_KEY,
            "po_date",
            "first_receipt",
            "last_receipt",
            lead_days.alias("lead_days"),
            F.datediff("first_receipt", "po_date").alias("first_lead_days"),
            (lead_days >= 0).alias("is_valid"),
            "line_count",
        )
    )


def audit_order_lead_times(orders: DataFrame) -> DataFrame:
    """Return a single row with the number of orders that have a negative lead time."""
    return orders.agg(
        F.count_if(~F.col("is_valid")).alias("negative_lead_time_rows_detected")
    )


def compute_lead_time_statistics(orders: DataFrame) -> DataFrame:
    """Compute lead time statistics over each vendor's valid orders, omitting vendors with none."""
    valid_lead_days = F.when(F.col("is_valid"), F.col("lead_days"))
    return (
        orders.groupBy("vendor_number")
        .agg(
            F.count(valid_lead_days).alias("total_pos"),
            F.avg(valid_lead_days).alias("avg_lead_time_days"),
            F.min(valid_lead_days).alias("min_lead_time_days"),
            F.max(valid_lead_days).alias("max_lead_time_days"),
            F.var_pop(valid_lead_days).alias("lead_time_variance"),
            F.count_if(~F.col("is_valid")).alias("negative_lead_time_count"),
        )
        .filter(F.col("total_pos") > 0)
    )


def with_on_time_rate(order_counts: DataFrame) -> DataFrame:
    """Add the on-time percentage and reliability tier from ``total_pos`` and ``on_time_pos``."""
    return order_counts.withColumn(
        "otif_rate_pct", percent("on_time_pos", "total_pos")
    ).withColumn("vendor_reliability_tier", reliability_tier("otif_rate_pct"))


def compute_on_time_rates(
    orders: DataFrame, sla_days: int = DEFAULT_SLA_DAYS
) -> DataFrame:
    """Compute each vendor's on-time rate over its valid orders. Quantities are not checked."""
    return with_on_time_rate(
        orders.filter("is_valid")
        .groupBy("vendor_number")
        .agg(
            F.count("*").alias("total_pos"),
            F.count_if(F.col("lead_days") <= sla_days).alias("on_time_pos"),
        )
    )


def get_first_deliveries(purchases: DataFrame) -> DataFrame:
    """Return each order's lead time to its first receipt, excluding negative lead times.

    Used by the analyses of raw purchase lines. A null vendor or order number is treated as a
    regular grouping key, and vendor names are not normalized.
    """
    return (
        purchases.filter(all_not_null("po_date", "receiving_date"))
        .groupBy(*ORDER_KEY, "vendor_name")
        .agg(
            F.min("po_date").alias("po_date"),
            F.min("receiving_date").alias("first_receipt"),
        )
        .groupBy(*ORDER_KEY)
        .agg(
            F.min("vendor_name").alias("vendor_name"),
            F.datediff(F.min("first_receipt"), F.min("po_date")).alias("lead_days"),
        )
        .filter(F.col("lead_days") >= 0)
    )


def get_vendor_names_by_order_count(deliveries: DataFrame) -> DataFrame:
    """Return each vendor's most frequent name in the output of ``get_first_deliveries``."""
    return (
        deliveries.groupBy("vendor_number", "vendor_name")
        .count()
        .groupBy("vendor_number")
        .agg(max_by_weight("vendor_name", "count").alias("vendor_name"))
    )
