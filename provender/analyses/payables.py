"""Accounts payable analyses: invoice matching, open balances and vendor cash cycle."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.amounts import ratio, total, within_a_cent
from provender.functions.columns import all_not_null, first_match
from provender.functions.dates import DEFAULT_YEAR
from provender.operators.invoices import aggregate_received_and_invoiced
from provender.sources.schemas import ORDER_KEY
from provender.toolkit.combine import union_by_name

_OVERDUE_DAYS = 30
_DAYS_PER_YEAR = 365


def invoice_po_match(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reconcile each order's invoices with its purchase lines and report the first mismatch."""
    mismatch_rules = [
        (F.col("invoice_rows") == 0, "not_invoiced"),
        (F.col("line_rows") == 0, "no_lines"),
        (F.col("line_quantity") != F.col("invoice_quantity"), "quantity_differs"),
        (~within_a_cent("line_dollars", "invoice_dollars"), "amount_differs"),
    ]
    status = first_match(mismatch_rules, "matched")
    return aggregate_received_and_invoiced(purchases, invoices).withColumn(
        "match_status", status
    )


def open_payables(purchases: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return each vendor's invoiced but unpaid balance at each month end of ``year``."""
    month_ends = [
        date(year, month, calendar.monthrange(year, month)[1]) for month in range(1, 13)
    ]
    invoice_totals = (
        purchases.filter(all_not_null("vendor_number", "invoice_date"))
        .groupBy(*ORDER_KEY, "invoice_date", "pay_date")
        .agg(total("dollars").alias("dollars"))
    )
    age_days = F.datediff("month_end", "invoice_date")
    is_unpaid = F.col("pay_date").isNull() | (F.col("pay_date") > F.col("month_end"))
    return (
        invoice_totals.withColumn("month_end", F.explode(F.lit(month_ends)))
        .filter((age_days >= 0) & is_unpaid)
        .groupBy("vendor_number", "month_end")
        .agg(
            total("dollars").alias("open_dollars"),
            F.count_distinct("po_number").alias("open_pos"),
            total("dollars", where=age_days > _OVERDUE_DAYS).alias(
                "dollars_over_30_days"
            ),
            F.max(age_days).alias("oldest_days"),
        )
    )


def vendor_cash_cycle(
    purchases: DataFrame,
    purchase_totals: DataFrame,
    opening: DataFrame,
    closing: DataFrame,
) -> DataFrame:
    """Compute each vendor's cash gap as days in stock minus days to pay.

    Days in stock compare average inventory with annual purchases, both at cost. Days to pay are
    dollar-weighted. A negative gap means that the vendor is financing the inventory.
    """
    payments = purchases.filter(
        all_not_null("invoice_date", "pay_date") & (F.col("dollars") > 0)
    ).select(
        "vendor_number",
        F.col("dollars").alias("paid"),
        (F.col("dollars") * F.datediff("pay_date", "invoice_date")).alias(
            "dollar_days"
        ),
    )
    sku_spend = purchase_totals.select("vendor_number", "total_purchase_dollars")
    spend = F.sum("total_purchase_dollars")
    stock_value = total("stock_cost")
    return (
        union_by_name(
            sku_spend,
            _compute_average_inventory_cost(purchase_totals, opening, closing),
            payments,
        )
        .groupBy("vendor_number")
        .agg(
            spend.alias("purchase_dollars"),
            stock_value.alias("average_stock_value"),
            (_DAYS_PER_YEAR * ratio(stock_value, spend)).alias("days_in_stock"),
            ratio(total("dollar_days"), total("paid")).alias("days_to_pay"),
        )
        .filter(F.col("purchase_dollars") > 0)
        .withColumn("cash_gap_days", F.col("days_in_stock") - F.col("days_to_pay"))
    )


def _compute_average_inventory_cost(
    purchase_totals: DataFrame, opening: DataFrame, closing: DataFrame
) -> DataFrame:
    """Allocate average brand inventory to SKUs by units bought, at each SKU's weighted price."""
    snapshots = union_by_name(
        opening.select("brand", "on_hand"), closing.select("brand", "on_hand")
    )
    avg_inventory = snapshots.groupBy("brand").agg(
        (total("on_hand").cast("double") / 2).alias("held_units")
    )
    units = F.col("total_purchase_quantity")
    share = ratio(units, F.sum(units).over(Window.partitionBy("brand")))
    cost = (F.col("held_units") * share * F.col("purchase_price")).alias("stock_cost")
    return (
        purchase_totals.filter(units > 0)
        .join(avg_inventory, "brand")
        .select("vendor_number", cost)
    )
