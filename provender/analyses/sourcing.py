"""Alternative suppliers for the largest vendors' products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.amounts import total
from provender.sources.schemas import SKU_KEY


def alternative_sources(purchased: DataFrame, top: int = 5) -> DataFrame:
    """For each SKU of the ``top`` vendors, count the brand's other vendors and find the cheapest.

    Only the two cheapest offers per brand are needed, since at most one of them is the SKU's own.
    """
    top_vendors = (
        purchased.groupBy("vendor_number")
        .agg(total("total_purchase_dollars").alias("spend"))
        .orderBy(F.desc("spend"), "vendor_number")
        .limit(top)
    )
    is_offer = (F.col("purchase_price") > 0) & (F.col("total_purchase_quantity") > 0)
    offer = F.struct(
        F.col("purchase_price").alias("best_price"),
        F.col("vendor_number").alias("best_vendor"),
    )
    brand_offers = (
        purchased.filter(is_offer)
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("brand").orderBy(offer))
        )
        .groupBy("brand")
        .agg(
            F.count("*").alias("offers"),
            F.min(offer).alias("cheapest"),
            F.min(F.when(F.col("place") > 1, offer)).alias("runner_up"),
        )
    )
    is_cheapest = F.col("cheapest.best_vendor") == F.col("vendor_number")
    best_cost = F.col("best.best_price") * F.col("total_purchase_quantity")
    return (
        purchased.join(F.broadcast(top_vendors), "vendor_number", "left_semi")
        .join(brand_offers, "brand", "left")
        .withColumn(
            "best", F.when(is_cheapest, F.col("runner_up")).otherwise(F.col("cheapest"))
        )
        .select(
            *SKU_KEY,
            "purchase_price",
            "total_purchase_quantity",
            (F.coalesce("offers", F.lit(0)) - is_offer.cast("long")).alias(
                "alternative_count"
            ),
            "best.best_vendor",
            "best.best_price",
            best_cost.alias("cost_at_best_price"),
        )
    )
