"""Pricing analyses: unit cost history, below-cost sales and purchase price variance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.amounts import (
    cents,
    percent,
    round_half_up,
    deterministic_sum,
    total,
)
from provender.functions.columns import all_not_null
from provender.operators.purchases import is_spend_line
from provender.operators.sales import filter_demand_lines, select_sku_sales
from provender.sources.schemas import SKU_KEY
from provender.toolkit.combine import LARGE_LOOKUP_SALTS, salted_join


def cost_periods(purchases: DataFrame, dated_by: str = "po_date") -> DataFrame:
    """Build an SCD Type 2 history of unit cost per SKU, using each day's last positive price.

    Periods are contiguous and non-overlapping. The current period has a null ``valid_to``.
    """
    sku_window = Window.partitionBy(*SKU_KEY).orderBy("valid_from")
    unbounded_window = sku_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price_changes = (
        purchases.filter(all_not_null(*SKU_KEY, dated_by) & is_spend_line())
        .groupBy(*SKU_KEY, F.col(dated_by).alias("valid_from"))
        .agg(F.max_by("purchase_price", "row_no").alias("purchase_price"))
        .withColumns(
            {
                "previous_price": F.lag("purchase_price").over(sku_window),
                "days_left": F.count("*").over(unbounded_window)
                - F.row_number().over(sku_window)
                + 1,
            }
        )
        .filter(~F.col("purchase_price").eqNullSafe(F.col("previous_price")))
    )
    return price_changes.select(
        *SKU_KEY,
        "valid_from",
        F.date_sub(F.lead("valid_from").over(sku_window), 1).alias("valid_to"),
        "purchase_price",
        "previous_price",
        (F.col("days_left") - F.lead("days_left", default=0).over(sku_window)).alias(
            "order_days"
        ),
    )


def sales_below_cost(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count each SKU's sales priced below its latest receipt cost, and sum the resulting loss.

    Before the range join, sales are aggregated by day and price, and receipts are collapsed into
    cost periods. Each aggregated row then matches at most one period, and a SKU has at most one
    period per calendar day.
    """
    daily_sales = (
        filter_demand_lines(select_sku_sales(sales))
        .filter(F.col("sales_price").isNotNull())
        .groupBy(*SKU_KEY, "sales_date", "sales_price")
        .agg(F.count("*").alias("lines"), total("sales_quantity").alias("units"))
    )
    periods = cost_periods(purchases, dated_by="receiving_date")
    sales_date = F.col("sales_date")
    unit_loss = F.col("purchase_price") - F.col("sales_price")
    is_in_period = sales_date.between(
        F.col("valid_from"), F.coalesce("valid_to", sales_date)
    )
    loss = F.when(unit_loss > 0, unit_loss.cast("double") * F.col("units"))
    salt_columns = ["sales_date", "sales_price"]
    return (
        salted_join(
            daily_sales,
            periods,
            SKU_KEY,
            salt_columns,
            salts=LARGE_LOOKUP_SALTS,
            where=is_in_period,
        )
        .groupBy(*SKU_KEY)
        .agg(
            total("lines").alias("sale_rows"),
            total("lines", where=unit_loss.isNotNull()).alias("costed_rows"),
            total("lines", where=unit_loss > 0).alias("below_cost_rows"),
            deterministic_sum(loss).alias("loss_dollars"),
            F.max(F.when(unit_loss > 0, sales_date)).alias("last_loss_date"),
        )
    )


def purchase_price_variance(purchase_totals: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each SKU's spend variance against its vendor's latest positive list cost."""
    list_costs = (
        prices.filter(all_not_null(*SKU_KEY) & (F.col("purchase_price") > 0))
        .groupBy(*SKU_KEY)
        .agg(F.max_by("purchase_price", "row_no").alias("list_cost"))
    )
    spend_at_list_cost = F.col("total_purchase_quantity").cast("double") * F.col(
        "list_cost"
    )
    variance = F.col("total_purchase_dollars") - spend_at_list_cost
    return (
        purchase_totals.filter(F.col("total_purchase_quantity") > 0)
        .join(list_costs, SKU_KEY)
        .select(
            *SKU_KEY,
            "total_purchase_quantity",
            "purchase_price",
            "list_cost",
            cents(variance).alias("variance_dollars"),
            round_half_up(percent(variance, spend_at_list_cost), 2).alias(
                "variance_pct"
            ),
        )
    )
