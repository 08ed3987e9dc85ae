"""Average inventory value per brand and its allocation to the brand's vendors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.amounts import zero_if_null, safe_divide, ratio, total
from provender.sources.schemas import SKU_KEY
from provender.toolkit.combine import union_by_name


def average_inventory(opening: DataFrame, closing: DataFrame) -> DataFrame:
    """Compute opening, closing and average inventory value per brand; missing values count as 0."""
    value = (F.col("on_hand") * F.col("price")).alias("value")
    snapshots = union_by_name(
        opening.select("brand", value, F.lit(True).alias("opening")),
        closing.select("brand", value, F.lit(False).alias("opening")),
    )
    return (
        snapshots.filter(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(
            total("value", where=F.col("opening")).alias("begin_value"),
            total("value", where=~F.col("opening")).alias("end_value"),
            (total("value").cast("double") / 2).alias("avg_inventory_value"),
        )
    )


def with_cost_basis_flag(inventory: DataFrame, sku_purchases: DataFrame) -> DataFrame:
    """Add ``has_cost_basis``, which is true if the brand has a priced purchase from any vendor."""
    purchased_brands = (
        sku_purchases.select("brand")
        .distinct()
        .withColumn("has_cost_basis", F.lit(True))
    )
    return inventory.join(purchased_brands, "brand", "left").fillna(
        {"has_cost_basis": False}
    )


def find_unmatched_inventory(
    inventory: DataFrame, sku_purchases: DataFrame
) -> DataFrame:
    """Return inventory brands with no matching purchase, which cannot be allocated to a vendor."""
    return inventory.join(sku_purchases, "brand", "left_anti")


def inventory_audit(inventory: DataFrame, sku_purchases: DataFrame) -> DataFrame:
    """Return a single row with the number of inventory brands that have no matching purchase."""
    return find_unmatched_inventory(inventory, sku_purchases).agg(
        F.count("*").alias("unmatched_inventory_brand_rows")
    )


def allocate_inventory(sku_purchases: DataFrame, inventory: DataFrame) -> DataFrame:
    """Allocate each brand's average inventory value to its vendors by purchase dollars."""
    return _with_inventory_allocation(sku_purchases, inventory, "inner").select(
        *SKU_KEY, "inventory_share", "allocated_value"
    )


def with_stock_turnover(skus: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add ``stock_turnover``: purchase dollars divided by the SKU's allocated inventory value."""
    turnover = ratio("total_purchase_dollars", "allocated_value")
    return _with_inventory_allocation(skus, inventory, "left").select(
        *skus.columns,
        F.when(F.col("cost_basis_available") == 1, turnover).alias("stock_turnover"),
    )


def _with_inventory_allocation(
    skus: DataFrame, inventory: DataFrame, how: str
) -> DataFrame:
    # Each window partition has one row per vendor of the brand, regardless of its line count.
    brand_dollars = F.sum("total_purchase_dollars").over(Window.partitionBy("brand"))
    return (
        skus.join(inventory.select("brand", "avg_inventory_value"), "brand", how)
        .withColumn(
            "inventory_share",
            zero_if_null(safe_divide("total_purchase_dollars", brand_dollars)),
        )
        .withColumn(
            "allocated_value", F.col("avg_inventory_value") * F.col("inventory_share")
        )
    )
