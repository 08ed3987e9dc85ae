"""The vendor summary table: purchase, sales, profit and inventory metrics per SKU."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import zero_if_null, percent, ratio
from provender.functions.columns import first_match
from provender.operators.freight import with_freight
from provender.operators.inventory import with_stock_turnover
from provender.operators.prices import with_list_prices
from provender.operators.sales import SALES_MEASURES
from provender.sources.schemas import (
    AMOUNT,
    BIGINT,
    DOUBLE,
    INT,
    SKU_KEY,
    STRING,
    TOTAL,
    table_schema,
)

# Values of ``row_type``. Dashboards filter on these.
MATCHED = "matched_purchase_and_sales"
PURCHASE_ONLY = "purchase_only_no_sales"
SALES_ONLY = "sales_only_no_2024_purchase"

SUMMARY_SCHEMA = table_schema(
    vendor_number=BIGINT,
    vendor_name=STRING,
    brand=BIGINT,
    description=STRING,
    purchase_price=DOUBLE,
    actual_price=AMOUNT,
    volume=DOUBLE,
    total_purchase_quantity=TOTAL,
    total_purchase_dollars=TOTAL,
    total_sales_quantity=TOTAL,
    total_sales_dollars=TOTAL,
    total_sales_price=TOTAL,
    total_excise_tax=TOTAL,
    freight_cost=DOUBLE,
    gross_profit=TOTAL,
    profit_margin=DOUBLE,
    stock_turnover=DOUBLE,
    sell_through_rate=DOUBLE,
    sales_to_purchase_ratio=DOUBLE,
    unsold_inventory_value=DOUBLE,
    zero_price_rows_excluded=BIGINT,
    cost_basis_available=INT,
    row_type=STRING,
)

_ZERO_FILL_COLUMNS = [
    "total_purchase_quantity",
    "total_purchase_dollars",
    "zero_price_rows_excluded",
    *SALES_MEASURES,
]


def has_cost_basis() -> Column:
    """Return whether a summary row has priced purchases, which its profit metrics require."""
    return F.col("cost_basis_available") == 1


def with_profit_metrics(skus: DataFrame) -> DataFrame:
    """Add profit, ratios, unsold value and row type to a SKU's purchase and sales totals.

    A null ``purchase_price`` means the SKU was sold but never purchased. Its sales are kept so that
    totals reconcile, but its profit is null. Freight and excise tax are not deducted.
    """
    is_purchased = F.col("purchase_price").isNotNull()
    revenue = F.col("total_sales_dollars")
    cost = F.col("total_purchase_dollars")
    units_sold = F.col("total_sales_quantity")
    units_purchased = F.col("total_purchase_quantity")
    profit = F.when(is_purchased, revenue - cost)
    unsold_value = F.when(
        units_purchased > units_sold,
        (units_purchased - units_sold) * F.col("purchase_price"),
    )
    return skus.withColumns(
        {
            "gross_profit": profit,
            "profit_margin": percent(profit, revenue),
            "sell_through_rate": ratio(units_sold, units_purchased),
            "sales_to_purchase_ratio": ratio(revenue, cost),
            "unsold_inventory_value": zero_if_null(unsold_value),
            "cost_basis_available": is_purchased.cast("int"),
            "row_type": first_match(
                [(~is_purchased, SALES_ONLY), (revenue > 0, MATCHED)], PURCHASE_ONLY
            ),
        }
    )


def sku_profit(sku_purchases: DataFrame, sku_sales: DataFrame) -> DataFrame:
    """Compute profit metrics for every purchased or sold SKU, from totals without descriptions."""
    skus = sku_purchases.join(sku_sales, SKU_KEY, "full")
    return with_profit_metrics(
        skus.withColumns({name: zero_if_null(name) for name in _ZERO_FILL_COLUMNS})
    )


def compute_sku_profit_with_list_prices(
    sku_purchases: DataFrame, sku_sales: DataFrame, price_list: DataFrame
) -> DataFrame:
    """Compute ``sku_profit`` with list prices and descriptions.

    The sales description is used only for SKUs with no cost basis.
    """
    skus = sku_profit(
        sku_purchases, sku_sales.withColumnRenamed("description", "sold_as")
    )
    description = F.when(has_cost_basis(), F.col("description")).otherwise(
        F.col("sold_as")
    )
    return with_list_prices(
        skus.withColumn("description", description).drop("sold_as"), price_list
    )


def vendor_summary(
    sku_purchases: DataFrame,
    sku_sales: DataFrame,
    canonical_names: DataFrame,
    price_list: DataFrame,
    freight_pools: DataFrame,
    inventory: DataFrame,
) -> DataFrame:
    """Build one row per SKU with the ``SUMMARY_SCHEMA`` columns, using only aggregated inputs.

    The SKUs are shuffled once by brand, for list prices and inventory, and at most once by vendor,
    for names and freight.
    """
    skus = with_stock_turnover(
        compute_sku_profit_with_list_prices(sku_purchases, sku_sales, price_list),
        inventory,
    )
    name_lookup = canonical_names.select("vendor_number", "vendor_name")
    vendors = freight_pools.join(name_lookup, "vendor_number", "full")
    return with_freight(skus, vendors).select(*SUMMARY_SCHEMA.names)
