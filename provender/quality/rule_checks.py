"""Compare the rebuild with the line-level analyses where their business rules differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import total, within_a_cent
from provender.functions.text import strip
from provender.operators.delivery import (
    DEFAULT_SLA_DAYS,
    get_first_deliveries,
    get_vendor_names_by_order_count,
    compute_order_lead_times,
)
from provender.operators.purchases import (
    is_cost_line,
    is_spend_line,
    compute_vendor_spend,
)
from provender.toolkit.combine import union_by_name


def compare_name_rules(purchases: DataFrame, vendor_name_map: DataFrame) -> DataFrame:
    """Compare the names selected by row count, spend and order count per vendor with purchases."""
    names_by_rule = {
        "name_by_rows": vendor_name_map,
        "name_by_spend": compute_vendor_spend(purchases),
        "name_by_orders": get_vendor_names_by_order_count(
            get_first_deliveries(purchases)
        ),
    }
    vendors = (
        purchases.select("vendor_number")
        .filter(F.col("vendor_number").isNotNull())
        .distinct()
    )
    for rule, names in names_by_rule.items():
        name_lookup = names.select("vendor_number", F.col("vendor_name").alias(rule))
        vendors = vendors.join(name_lookup, "vendor_number", "left")
    by_rows, by_spend, by_orders = map(strip, names_by_rule)
    names_agree = (by_rows == by_spend) & (by_rows == by_orders)
    return vendors.withColumn("names_agree", names_agree.eqNullSafe(True))


def compare_spend_and_lead_rules(
    purchases: DataFrame, sla_days: int = DEFAULT_SLA_DAYS
) -> DataFrame:
    """Compute each vendor's spend and lead times under both rule sets.

    The ``rebuild_`` columns include credits, require a non-null brand and measure lead time to
    an order's last receipt. The ``sql_`` columns include positive prices regardless of brand and
    measure lead time to the first receipt.
    """
    in_cost_basis = is_cost_line() & F.col("brand").isNotNull()
    spend = purchases.filter(F.col("vendor_number").isNotNull()).select(
        "vendor_number",
        F.when(in_cost_basis, F.col("dollars")).alias("cost"),
        F.when(is_spend_line(), F.col("dollars")).alias("spend"),
    )
    lead_times = compute_order_lead_times(purchases).select(
        "vendor_number", "lead_days", "first_lead_days"
    )

    def build_delivery_aggs(prefix: str, lead_days: Column) -> list[Column]:
        return [
            F.count_if(lead_days >= 0).alias(f"{prefix}_pos"),
            F.avg(F.when(lead_days >= 0, lead_days)).alias(f"{prefix}_avg_lead"),
            F.count_if(lead_days.between(0, sla_days)).alias(f"{prefix}_on_time_pos"),
        ]

    return (
        union_by_name(spend, lead_times)
        .groupBy("vendor_number")
        .agg(
            total("cost").alias("rebuild_spend"),
            total("spend").alias("sql_spend"),
            within_a_cent(total("cost"), total("spend")).alias("spend_matches"),
            *build_delivery_aggs("rebuild", F.col("lead_days")),
            *build_delivery_aggs("sql", F.col("first_lead_days")),
        )
    )
