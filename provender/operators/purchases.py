"""Purchase totals per SKU and per vendor.

Two different line filters apply. The cost basis excludes only lines with a null or zero price, so
credits reduce it. Spend includes only positive prices. Reconciliation shows where the two differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import cents, zero_if_null, ratio, total
from provender.functions.columns import all_not_null, max_by_weight
from provender.operators.skus import aggregate_by_sku_with_description, aggregate_by_sku
from provender.sources.schemas import SKU_KEY

# Additive measures from which all SKU-level purchase metrics are derived.
PURCHASE_MEASURES = [
    "total_purchase_quantity",
    "total_purchase_dollars",
    "zero_price_rows_excluded",
    "price_sum",
    "cost_lines",
]


def is_cost_line() -> Column:
    """Return whether a purchase line is in the cost basis: its price is neither null nor 0."""
    return zero_if_null("purchase_price") != 0


def is_spend_line() -> Column:
    """Return whether a purchase line counts as spend: its price is positive."""
    return F.col("purchase_price") > 0


def select_purchase_measures(purchases: DataFrame) -> DataFrame:
    """Select the line-level ``PURCHASE_MEASURES`` for lines with a non-null vendor and brand."""
    is_priced = is_cost_line()
    return purchases.filter(all_not_null(*SKU_KEY)).select(
        *SKU_KEY,
        "row_no",
        F.when(is_priced, F.col("description")).alias("description"),
        F.when(is_priced, F.col("quantity")).alias("total_purchase_quantity"),
        F.when(is_priced, F.col("dollars")).alias("total_purchase_dollars"),
        (~is_priced).cast("long").alias("zero_price_rows_excluded"),
        F.col("purchase_price").alias("price_sum"),
        is_priced.cast("long").alias("cost_lines"),
    )


def weighted_avg_price() -> Column:
    """Return a SKU's dollars per unit, or its mean line price if net quantity is not positive."""
    return F.coalesce(
        ratio("total_purchase_dollars", "total_purchase_quantity"),
        ratio("price_sum", "cost_lines"),
    )


def compute_cost_basis(sku_totals: DataFrame) -> DataFrame:
    """Filter summed ``PURCHASE_MEASURES`` to SKUs with a cost line and add their unit price."""
    return (
        sku_totals.filter(F.col("cost_lines") > 0)
        .withColumn("purchase_price", weighted_avg_price())
        .drop("price_sum", "cost_lines", "row_no")
    )


def purchase_totals(purchases: DataFrame) -> DataFrame:
    """Compute ``purchases_by_sku`` without descriptions, to avoid reading string columns."""
    return compute_cost_basis(
        aggregate_by_sku(select_purchase_measures(purchases), PURCHASE_MEASURES)
    )


def purchases_by_sku(purchases: DataFrame) -> DataFrame:
    """Aggregate quantity, dollars, weighted unit price and excluded unpriced lines per SKU."""
    return compute_cost_basis(
        aggregate_by_sku_with_description(
            select_purchase_measures(purchases), PURCHASE_MEASURES
        )
    ).select(
        *SKU_KEY,
        "description",
        "purchase_price",
        "total_purchase_quantity",
        "total_purchase_dollars",
        "zero_price_rows_excluded",
    )


def unpriced_line_count() -> Column:
    """Return an aggregate expression counting unpriced lines, including those with null keys."""
    return F.count_if(~is_cost_line()).alias("zero_purchaseprice_rows_excluded")


def compute_vendor_spend(purchases: DataFrame) -> DataFrame:
    """Compute each vendor's ``spend`` and select its raw name with the highest spend.

    Spend is rounded to cents per name variant, unlike ``unrounded_spend``. Lines with a null vendor
    number are grouped into one additional row.
    """
    return (
        purchases.filter(is_spend_line())
        .groupBy("vendor_number", "vendor_name")
        .agg(total("dollars").alias("dollars"))
        .groupBy("vendor_number")
        .agg(
            max_by_weight("vendor_name", cents("dollars")).alias("vendor_name"),
            total(cents("dollars")).alias("spend"),
            total("dollars").alias("unrounded_spend"),
        )
    )
