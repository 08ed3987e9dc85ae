"""Analyses of working capital tied up in unsold inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.amounts import (
    cents,
    round_half_up,
    signed_percent,
    deterministic_sum,
    total,
)
from provender.functions.columns import first_match
from provender.operators.summary import has_cost_basis
from provender.sources.schemas import SKU_KEY
from provender.toolkit.combine import global_aggregate
from provender.toolkit.ordered import top_n_with_rank, so_far

# Sell-through labels and their exclusive upper bounds. Anything else counts as healthy.
SELL_THROUGH_THRESHOLDS = {
    "Critical — <80% sold": 0.80,
    "At risk — 80–90% sold": 0.90,
    "Monitor — 90–95% sold": 0.95,
}
HEALTHY_SELL_THROUGH = "Healthy — >95% sold"


def unsold_by_vendor(summary: DataFrame, top: int = 10) -> DataFrame:
    """Return the top vendor names by unsold value, with their individual and cumulative shares."""
    vendor_totals_df = (
        summary.filter(has_cost_basis())
        .groupBy("vendor_name")
        .agg(
            cents(deterministic_sum("unsold_inventory_value")).alias("unsold_value"),
            F.count("*").alias("sku_count"),
        )
    )
    by_value = F.desc("unsold_value")
    by_name = F.asc_nulls_last("vendor_name")
    running_total = F.sum("unsold_value").over(
        so_far(Window.orderBy(by_value, by_name))
    )
    return (
        top_n_with_rank(vendor_totals_df, top, by_value, [by_name], "unsold_rank")
        .withColumns(
            {
                "running": running_total,
                "all_unsold": global_aggregate(vendor_totals_df, total("unsold_value")),
            }
        )
        .select(
            *vendor_totals_df.columns,
            round_half_up(signed_percent("unsold_value", "all_unsold"), 2).alias(
                "share_of_total_pct"
            ),
            round_half_up(signed_percent("running", "all_unsold"), 2).alias(
                "cumulative_share_pct"
            ),
            "unsold_rank",
        )
    )


def unsold_skus(summary: DataFrame, top: int = 15) -> DataFrame:
    """Return the top SKUs by unsold value, labelled with their sell-through status."""
    unsold_value = F.col("unsold_inventory_value")
    sell_through_rate = F.col("sell_through_rate")
    status_cases = [
        (sell_through_rate < threshold, label)
        for label, threshold in SELL_THROUGH_THRESHOLDS.items()
    ]
    unsold_df = summary.filter(has_cost_basis() & (unsold_value > 0))
    # Round before sorting so that floating-point error does not break ties.
    by_value = F.round(unsold_value, 8).desc()
    return top_n_with_rank(unsold_df, top, by_value, SKU_KEY, "unsold_rank").select(
        *SKU_KEY,
        "vendor_name",
        "description",
        cents("total_purchase_dollars").alias("total_purchased"),
        cents("total_sales_dollars").alias("total_sold"),
        cents(unsold_value).alias("unsold_value"),
        round_half_up(sell_through_rate * 100, 1).alias("sell_through_pct"),
        first_match(status_cases, HEALTHY_SELL_THROUGH).alias("sell_through_status"),
        "unsold_rank",
    )


def low_sell_through_vendors(
    summary: DataFrame, min_sku_spend: float = 1_000, above_pct: float = 20
) -> DataFrame:
    """Return vendor names with a high unsold ratio, counting only SKUs above ``min_sku_spend``."""
    high_spend_df = summary.filter(F.col("total_purchase_dollars") > min_sku_spend)
    return stalled_vendors(high_spend_df, above_pct)


def stalled_vendors(summary: DataFrame, above_pct: float = 80) -> DataFrame:
    """Return vendor names whose unsold value exceeds ``above_pct`` percent of total purchases."""
    total_procured = total("total_purchase_dollars")
    total_unsold = deterministic_sum("unsold_inventory_value")
    return (
        summary.filter(has_cost_basis())
        .groupBy("vendor_name")
        .agg(
            F.count("*").alias("sku_count"),
            cents(total_procured).alias("total_procured"),
            cents(total_unsold).alias("total_unsold"),
            round_half_up(signed_percent(total_unsold, total_procured), 1).alias(
                "unsold_ratio_pct"
            ),
        )
        .filter(F.col("unsold_ratio_pct") > above_pct)
        .orderBy(F.desc("unsold_ratio_pct"), F.asc_nulls_last("vendor_name"))
    )
