"""Approximate aggregations using sketches, whose size per group is bounded for any row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.columns import all_not_null
from provender.functions.dates import month_label, month_start
from provender.operators.sales import select_sku_sales
from provender.sources.schemas import STORE_BRAND_KEY

ALL_MONTHS = "all"

# 2^13 HyperLogLog registers: at most 8 KB per sketch, for a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 200
_PRICE_QUANTILES = {"price_p05": 0.05, "price_p50": 0.5, "price_p95": 0.95}
# A frequent-items sketch of m items over n rows overcounts by less than this factor times n / m.
_OVERCOUNT_FACTOR = 3.5
# Frequent-items sketches are large, so pre-merge them into this many groups per store.
_MERGE_GROUPS = 256


def reach_sketches(sales: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of the store-brand pairs with sales, per vendor and month."""
    store_brand_hash = F.xxhash64(*STORE_BRAND_KEY)
    return (
        select_sku_sales(sales)
        .filter(all_not_null("store", "sales_date"))
        .groupBy("vendor_number", month_start("sales_date").alias("period_name"))
        .agg(
            F.count("*").alias("sale_rows"),
            F.hll_sketch_agg(store_brand_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .withColumn("period_name", month_label("period_name"))
    )


def vendor_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each vendor's monthly and all-time store-brand pairs from ``reach_sketches``."""
    all_time_sketches = sketches.groupBy(
        "vendor_number", F.lit(ALL_MONTHS).alias("period_name")
    ).agg(
        F.sum("sale_rows").alias("sale_rows"), F.hll_union_agg("sketch").alias("sketch")
    )
    return (
        sketches.unionByName(all_time_sketches)
        .withColumn("placements", F.hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def price_quantiles(sales: DataFrame, price_list: DataFrame) -> DataFrame:
    """Estimate each brand's p5, median and p95 selling price, and join its list price."""
    # The sketch stores doubles anyway, so a decimal result would show floating-point noise.
    price = F.col("sales_price").cast("double")
    quantiles = F.percentile_approx(
        price, list(_PRICE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        sales.filter(F.col("brand").isNotNull() & (F.col("sales_price") > 0))
        .groupBy("brand")
        .agg(F.count("*").alias("price_rows"), quantiles.alias("estimates"))
        .join(price_list, "brand", "left")
        .select(
            "brand",
            "price_rows",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(_PRICE_QUANTILES)
            ),
            "actual_price",
        )
    )


def heavy_brands(
    sales: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find heavy hitters: brands that account for at least ``min_share`` of a store's sale lines.

    There are no false negatives. The count error is at most ``tolerance`` times the store's line
    count, and brands with a share below ``min_share - tolerance`` are never returned.
    """
    error_bound = tolerance / 2
    top_k = math.ceil(1 / (min_share - tolerance))
    max_items_tracked = max(math.ceil(_OVERCOUNT_FACTOR / error_bound), top_k)
    sketch = F.expr(f"approx_top_k_accumulate(brand, {max_items_tracked})")
    merge_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    frequent_items = F.expr(f"approx_top_k_estimate({merge_sql}, {top_k})")
    return (
        sales.filter(all_not_null(*STORE_BRAND_KEY))
        .select(
            *STORE_BRAND_KEY,
            (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("store", "merge_group")
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("store")
        .agg(F.sum("rows").alias("store_rows"), frequent_items.alias("frequent"))
        .select(
            "store", "store_rows", F.inline("frequent").alias("brand", "estimated_rows")
        )
        .filter(
            F.col("estimated_rows") >= (min_share - error_bound) * F.col("store_rows")
        )
        .select(*STORE_BRAND_KEY, "store_rows", "estimated_rows")
    )
