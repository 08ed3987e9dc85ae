"""Vendor delivery reliability: on-time rates and lead time variability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.amounts import percent, round_half_up, total
from provender.functions.columns import first_match
from provender.operators.delivery import (
    DEFAULT_SLA_DAYS,
    RELIABILITY_TIERS,
    get_first_deliveries,
    get_vendor_names_by_order_count,
    compute_order_lead_times,
    reliability_tier,
)
from provender.operators.invoices import aggregate_received_and_invoiced
from provender.sources.schemas import ORDER_KEY
from provender.toolkit.ordered import exact_median, top_n_with_rank
from provender.toolkit.workspace import checkpoint


def lead_time_variance_ranking(
    purchases: DataFrame,
    min_orders: int = 5,
    sla_days: int = DEFAULT_SLA_DAYS,
    top: int = 15,
) -> DataFrame:
    """Rank vendors with at least ``min_orders`` orders by first-receipt lead time variance."""
    deliveries = get_first_deliveries(purchases)
    on_time_pct = _on_time_pct(sla_days)
    vendor_stats = (
        deliveries.groupBy("vendor_number")
        .agg(
            F.count("po_number").alias("total_pos"),
            round_half_up(F.avg("lead_days"), 1).alias("avg_lead_days"),
            F.min("lead_days").alias("min_lead_days"),
            F.max("lead_days").alias("max_lead_days"),
            round_half_up(F.var_pop("lead_days"), 2).alias("lead_time_variance"),
            round_half_up(on_time_pct, 1).alias("otif_rate_pct"),
            reliability_tier(on_time_pct).alias("reliability_tier"),
        )
        .filter(F.col("total_pos") >= min_orders)
    )
    stats_with_names = get_vendor_names_by_order_count(deliveries).join(
        vendor_stats, "vendor_number", "right"
    )
    tiebreaker = F.asc_nulls_last("vendor_number")
    return top_n_with_rank(
        stats_with_names,
        top,
        F.desc("lead_time_variance"),
        [tiebreaker],
        "variance_rank",
    )


def negative_lead_lines(purchases: DataFrame, top: int = 20) -> DataFrame:
    """Return purchase lines whose receiving date precedes the order date, largest gap first."""
    return (
        purchases.filter(F.col("receiving_date") < F.col("po_date"))
        .select(
            "row_no",
            "vendor_number",
            "vendor_name",
            "po_number",
            "po_date",
            "receiving_date",
            F.datediff("receiving_date", "po_date").alias("lead_time_days"),
        )
        .orderBy("lead_time_days", "row_no")
        .limit(top)
    )


def lead_time_overview(lead_times: DataFrame) -> DataFrame:
    """Summarize vendors' average lead times in a single row, weighting each vendor equally."""
    avg_lead_times = checkpoint(
        lead_times.select(F.col("avg_lead_time_days").alias("days"))
    )
    return avg_lead_times.agg(
        F.count("days").alias("vendor_count"),
        F.avg("days").alias("mean_lead_days"),
        exact_median(avg_lead_times, "days").alias("median_lead_days"),
        F.min("days").alias("min_lead_days"),
        F.max("days").alias("max_lead_days"),
    )


def otif_sla_sweep(
    orders: DataFrame, limits: Sequence[int] = range(7, 15)
) -> DataFrame:
    """Count the vendors in each reliability tier for each SLA threshold in ``limits``."""
    vendor_stats = (
        orders.filter("is_valid")
        .groupBy("vendor_number")
        .agg(
            F.count("*").alias("orders"),
            *(
                F.count_if(F.col("lead_days") <= days).alias(f"within_{days}")
                for days in limits
            ),
        )
        .withColumns(
            {f"rate_{days}": percent(f"within_{days}", "orders") for days in limits}
        )
        .withColumns(
            {f"tier_{days}": reliability_tier(f"rate_{days}") for days in limits}
        )
    )

    def summarize_sla(days: int) -> Column:
        tier_counts = [
            F.count_if(F.col(f"tier_{days}") == tier) for tier in RELIABILITY_TIERS
        ]
        return F.struct(
            F.lit(days).alias("sla_days"),
            total("orders").alias("total_pos"),
            total(f"within_{days}").alias("on_time_pos"),
            *(
                count.alias(f"tier_{tier_number}_vendors")
                for tier_number, count in enumerate(tier_counts, start=1)
            ),
            sum((count > 0).cast("int") for count in tier_counts).alias("tiers_used"),
        )

    return vendor_stats.agg(F.array(*map(summarize_sla, limits)).alias("sweep")).select(
        F.inline("sweep")
    )


def otif_by_quarter(orders: DataFrame, sla_days: int = DEFAULT_SLA_DAYS) -> DataFrame:
    """Compute each vendor's on-time rate and reliability tier change by order quarter."""
    quarterly_stats = (
        orders.filter("is_valid")
        .groupBy("vendor_number", F.trunc("po_date", "quarter").alias("quarter_start"))
        .agg(
            F.count("*").alias("total_pos"),
            F.avg("lead_days").alias("avg_lead_days"),
            _on_time_pct(sla_days).alias("otif_rate_pct"),
        )
        .withColumn("reliability_tier", reliability_tier("otif_rate_pct"))
    )
    vendor_window = Window.partitionBy("vendor_number").orderBy("quarter_start")
    # Tier names sort from best to worst.
    tier = F.col("reliability_tier")
    previous_tier = F.col("previous_tier")
    change_rules = [
        (previous_tier.isNull(), "first"),
        (tier < previous_tier, "better"),
        (tier > previous_tier, "worse"),
    ]
    return quarterly_stats.withColumn(
        "previous_tier", F.lag(tier).over(vendor_window)
    ).withColumn("tier_move", first_match(change_rules, "same"))


def on_time_in_full(
    purchases: DataFrame, invoices: DataFrame, sla_days: int = DEFAULT_SLA_DAYS
) -> DataFrame:
    """Compute each vendor's share of invoiced orders delivered on time and in full (OTIF).

    The exports have no ordered quantity, so an order is in full if the received quantity is at
    least the invoiced quantity. Both inputs are deduplicated before quantities are compared.
    """
    orders = compute_order_lead_times(purchases)
    order_totals = aggregate_received_and_invoiced(
        *(df.drop("row_no").distinct() for df in (purchases, invoices))
    )
    is_on_time = F.col("lead_days") <= sla_days
    short_units = F.col("invoice_quantity") - F.col("line_quantity")
    is_in_full = short_units <= 0
    return (
        orders.filter("is_valid")
        .join(order_totals.filter(F.col("invoice_rows") > 0), ORDER_KEY)
        .groupBy("vendor_number")
        .agg(
            F.count("*").alias("invoiced_pos"),
            F.count_if(is_on_time).alias("on_time_pos"),
            F.count_if(is_in_full).alias("in_full_pos"),
            total(short_units, where=~is_in_full).alias("short_units"),
            percent(F.count_if(is_on_time & is_in_full), F.count("*")).alias(
                "on_time_in_full_pct"
            ),
        )
        .withColumn("reliability_tier", reliability_tier("on_time_in_full_pct"))
    )


def _on_time_pct(sla_days: int) -> Column:
    return percent(F.count_if(F.col("lead_days") <= sla_days), F.count("*"))
