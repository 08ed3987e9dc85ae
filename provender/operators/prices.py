"""Deduplication of the price list to one row per brand, to prevent join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import total
from provender.functions.columns import nulls_last
from provender.functions.parsing import parse_double
from provender.functions.text import strip_to_null, strip


def dedup_price_list(prices: DataFrame) -> DataFrame:
    """Keep each brand's first row, ordered by description, descending price, then ``row_no``."""
    return (
        _aggregate_price_list(prices)
        .filter(F.col("brand").isNotNull())
        .select(
            "brand",
            strip_to_null("kept.description").alias("description"),
            F.col("kept.price").alias("actual_price"),
            "kept.volume",
            "listed_rows",
            "unknown_volume_rows",
        )
    )


def audit_price_list(prices: DataFrame) -> DataFrame:
    """Return one row with the raw list's unparseable volume count and a duplicate-brand flag."""
    return _aggregate_price_list(prices).agg(
        total("unknown_volume_rows").alias("unknown_volume_rows_in_purchase_prices"),
        (F.count_if(F.col("listed_rows") > 1) > 0).alias(
            "audit_claim_brand_fanout_confirmed_in_delivered_data"
        ),
    )


def with_list_prices(skus: DataFrame, price_list: DataFrame) -> DataFrame:
    """Add list price and volume, and fill null descriptions from the deduplicated price list."""
    price_lookup = price_list.select(
        "brand",
        "actual_price",
        "volume",
        F.col("description").alias("listed_description"),
    )
    return (
        skus.join(price_lookup, "brand", "left")
        .withColumn("description", F.coalesce("description", "listed_description"))
        .drop("listed_description")
    )


def _aggregate_price_list(prices: DataFrame) -> DataFrame:
    cleaned = prices.withColumns(
        {"description": strip("description"), "volume": parse_double(strip("volume"))}
    )
    sort_key = F.struct(
        nulls_last("description"), nulls_last(-F.col("price")), "row_no"
    )
    return cleaned.groupBy("brand").agg(
        F.min_by(F.struct("description", "price", "volume"), sort_key).alias("kept"),
        F.count("*").alias("listed_rows"),
        F.count_if(F.col("volume").isNull()).alias("unknown_volume_rows"),
    )
