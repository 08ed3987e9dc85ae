"""Pre-aggregated tables that the dashboard only needs to filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import clamp, percent, deterministic_sum, total
from provender.functions.dates import month_label, month_start
from provender.operators.summary import has_cost_basis
from provender.toolkit.combine import (
    global_aggregate,
    union_by_name,
    estimate_num_partitions,
)
from provender.toolkit.ordered import exact_percentile
from provender.toolkit.workspace import checkpoint


def vendor_scorecard(
    summary: DataFrame, lead_times: DataFrame, otif_rates: DataFrame
) -> DataFrame:
    """Compute vendor spend share, profit before and after freight, unsold stock and delivery KPIs.

    Excise tax is reported but not deducted, because it is passed on to the customer.
    """
    vendor_totals = checkpoint(
        summary.groupBy("vendor_number", "vendor_name").agg(
            F.count("*").alias("sku_count"),
            total("total_purchase_dollars").alias("purchase_dollars"),
            total("total_sales_dollars").alias("sales_dollars"),
            total("gross_profit").alias("gross_profit"),
            deterministic_sum("freight_cost").cast("double").alias("freight_cost"),
            total("total_excise_tax").alias("excise_tax"),
            deterministic_sum("unsold_inventory_value")
            .cast("double")
            .alias("unsold_value"),
        )
    )
    total_purchases = global_aggregate(vendor_totals, total("purchase_dollars"))
    return (
        vendor_totals.withColumn("all_purchases", total_purchases)
        .select(
            *vendor_totals.columns,
            (F.col("gross_profit") - F.col("freight_cost")).alias(
                "profit_after_freight"
            ),
            percent("purchase_dollars", "all_purchases").alias("spend_share_pct"),
        )
        .join(
            lead_times.select("vendor_number", "avg_lead_time_days"),
            "vendor_number",
            "left",
        )
        .join(
            otif_rates.select(
                "vendor_number", "otif_rate_pct", "vendor_reliability_tier"
            ),
            "vendor_number",
            "left",
        )
    )


def sales_cube(sales: DataFrame) -> DataFrame:
    """Aggregate sales into a cube over vendor, store and month.

    ``total_level`` is the grouping ID bitmask (4 = all vendors, 2 = all stores, 1 = all months),
    which distinguishes subtotals from nulls in the data. The cube expands its input eightfold, so
    measures are pre-aggregated and only the brand count is computed from brand-level rows.
    """
    dimensions = ["vendor_number", "store", "month"]
    measures = {
        "sale_rows": F.lit(1),
        "units": "sales_quantity",
        "revenue": "sales_dollars",
    }
    lines = sales.withColumns(
        {"vendor_number": F.col("vendor_no"), "month": month_start("sales_date")}
    )
    grouping_id = F.grouping_id().cast("int").alias("total_level")
    totals = (
        lines.groupBy(*dimensions)
        .agg(*(total(measure).alias(name) for name, measure in measures.items()))
        .cube(*dimensions)
        .agg(grouping_id, *(total(name).alias(name) for name in measures))
    )
    return (
        union_by_name(totals, _count_distinct_brands(lines, dimensions))
        .groupBy(
            "total_level",
            "vendor_number",
            "store",
            month_label("month").alias("year_month"),
        )
        .agg(*(total(name).alias(name) for name in [*measures, "brand_count"]))
    )


def capped_kpi_averages(
    summary: DataFrame,
    margin_limit: float = 100,
    sell_through_limit: float = 2,
    turnover_percentile: float = 99,
) -> DataFrame:
    """Compute each vendor's mean margin, sell-through and turnover after capping outliers.

    With stock carried over from an earlier year, a SKU can sell hundreds of times the quantity
    purchased, and one such row would dominate an uncapped mean.
    """
    margin, sell_through, turnover = map(
        F.col, ("profit_margin", "sell_through_rate", "stock_turnover")
    )
    costed_skus = summary.filter(has_cost_basis())
    sku_kpis = checkpoint(
        costed_skus.select("vendor_number", margin, sell_through, turnover)
    )
    no_lower_bound = float("-inf")
    return (
        sku_kpis.withColumn(
            "limit", exact_percentile(sku_kpis, "stock_turnover", turnover_percentile)
        )
        .groupBy("vendor_number")
        .agg(
            F.count("*").alias("sku_count"),
            F.avg(clamp(margin, -margin_limit, margin_limit)).alias("avg_margin"),
            F.avg(clamp(sell_through, no_lower_bound, sell_through_limit)).alias(
                "avg_sell_through"
            ),
            F.avg(clamp(turnover, no_lower_bound, F.col("limit"))).alias(
                "avg_turnover"
            ),
            F.count_if(F.abs(margin) > margin_limit).alias("margins_capped"),
            F.count_if(sell_through > sell_through_limit).alias("sell_throughs_capped"),
        )
    )


def _count_distinct_brands(lines: DataFrame, dimensions: list[str]) -> DataFrame:
    """Compute the exact ``brand_count`` for every cube cell in which a brand was sold.

    Deduplicated rows are partitioned by brand, so per-partition counts are additive and the
    eightfold expansion is never shuffled. The partition count scales with the input size.
    """
    brand_lines = lines.filter(F.col("brand").isNotNull()).select(*dimensions, "brand")
    num_partitions = estimate_num_partitions(brand_lines)
    grouping_ids = F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1))
    masked_dimensions = {
        name: F.when(F.bit_get("total_level", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    # Unlike cube, explode lets the planner see that the rows are still partitioned by brand.
    return (
        brand_lines.repartition(num_partitions, *brand_lines.columns)
        .distinct()
        .repartition(num_partitions, "brand")
        .withColumn("total_level", F.explode(grouping_ids))
        .withColumns(masked_dimensions)
        .distinct()
        .groupBy("total_level", *dimensions)
        .agg(F.count("*").alias("brand_count"))
    )
