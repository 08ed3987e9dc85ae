"""Replenishment planning: order dates, safety stock and inter-store transfers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.amounts import percent, safe_divide, total
from provender.functions.columns import all_not_null
from provender.functions.statistics import zero_filled_covariance
from provender.operators.sales import (
    filter_demand_lines,
    monthly_sales,
    aggregate_sales_totals,
    select_sku_sales,
    is_recent_sale,
    resolve_year_end,
)
from provender.sources.schemas import STORE_BRAND_KEY, SKU_KEY
from provender.toolkit.combine import global_aggregate, salted_join, union_by_name
from provender.toolkit.ordered import so_far

# Z-score for a service level of about 95% (the probability of no stockout before a delivery).
DEFAULT_SAFETY_FACTOR = 1.65

_BUFFER_ORDER_DAY = 15
_RECENT_WEEKS = 13


def peak_order_calendar(
    sales: DataFrame, lead_times: DataFrame, top: int = 20
) -> DataFrame:
    """Plan next year's order dates for the best-selling SKUs, assuming monthly demand repeats.

    Buffer stock is ordered in the middle of the preceding month. The latest order date allows
    for the vendor's maximum observed lead time.
    """
    best_sellers = (
        aggregate_sales_totals(sales)
        .orderBy(F.desc("total_sales_quantity"), *SKU_KEY)
        .limit(top)
    )
    sku_keys = best_sellers.select(F.col("vendor_number").alias("vendor_no"), "brand")
    monthly_demand = monthly_sales(
        sales.join(F.broadcast(sku_keys), sku_keys.columns, "left_semi")
    )

    plan_month = F.col("plan_month")
    sku_year_window = Window.partitionBy(*SKU_KEY, F.year(plan_month)).orderBy(
        plan_month
    )
    first_quantity = F.first("monthly_quantity").over(sku_year_window)
    buffer_date = F.date_add(F.add_months(plan_month, -1), _BUFFER_ORDER_DAY - 1)
    return (
        monthly_demand.withColumn(
            "plan_month", F.add_months(F.col("year_month").cast("date"), 12)
        )
        .join(lead_times, "vendor_number", "left")
        .select(
            *SKU_KEY,
            plan_month,
            F.col("monthly_quantity").alias("expected_quantity"),
            percent("monthly_quantity", first_quantity).alias("demand_index"),
            buffer_date.alias("buffer_order_date"),
            F.date_sub(plan_month, "max_lead_time_days").alias("latest_order_date"),
        )
    )


def buffer_stock(
    sales: DataFrame,
    lead_times: DataFrame,
    safety_factor: float = DEFAULT_SAFETY_FACTOR,
) -> DataFrame:
    """Compute the safety stock and reorder point for each SKU whose vendor has a lead time.

    Demand is measured over every calendar day of the sales period, including days with no sales.
    """
    demand_lines = filter_demand_lines(select_sku_sales(sales))
    period_days = global_aggregate(
        demand_lines, F.datediff(F.max("sales_date"), F.min("sales_date")) + 1
    )
    num_days = F.col("period_days")
    demand_stats = (
        demand_lines.groupBy(*SKU_KEY, "sales_date")
        .agg(total("sales_quantity").alias("units"))
        .withColumn("period_days", period_days)
        .groupBy(*SKU_KEY, "period_days")
        .agg(
            safe_divide(total("units"), num_days).alias("avg_daily_demand"),
            zero_filled_covariance("units", "units", num_days).alias("demand_variance"),
        )
    )
    daily_demand = F.col("avg_daily_demand")
    lead_time = F.col("avg_lead_time_days")
    safety_stock = safety_factor * F.sqrt(
        lead_time * F.col("demand_variance")
        + F.col("lead_time_variance") * daily_demand * daily_demand
    )
    lead_time_stats = lead_times.select(
        "vendor_number", "avg_lead_time_days", "lead_time_variance"
    )
    return salted_join(
        demand_stats, lead_time_stats, ["vendor_number"], ["brand"], "inner"
    ).select(
        *SKU_KEY,
        daily_demand,
        "demand_variance",
        safety_stock.alias("buffer_units"),
        (lead_time * daily_demand + safety_stock).alias("reorder_point"),
    )


def store_transfer_plan(
    sales: DataFrame,
    closing: DataFrame,
    fill_weeks: int = 2,
    keep_weeks: int = 8,
    year: int | None = None,
) -> DataFrame:
    """Plan year-end transfers of whole units between stores, before any new stock is ordered.

    At its recent sales velocity, a store needs ``fill_weeks`` of supply, and stock beyond
    ``keep_weeks`` is surplus. Each brand's deficits and surpluses are sorted largest first and
    matched by cumulative sum. A transfer ends wherever either side moves to its next store, so a
    brand has fewer transfers than stores. ``year`` defaults to the year with the most sales.
    """
    if keep_weeks < fill_weeks:
        raise ValueError(
            "A store must keep at least as much as it would be filled up to"
        )
    deficit = F.ceil(F.col("recent_units") * fill_weeks / _RECENT_WEEKS) - F.col(
        "stock"
    )
    surplus = F.col("stock") - F.ceil(
        F.col("recent_units") * keep_weeks / _RECENT_WEEKS
    )
    allocation_window = Window.partitionBy("brand", "gives").orderBy(
        F.desc("units"), "store"
    )
    cumulative_units = (
        _compute_stock_and_velocity(
            sales, closing, resolve_year_end(sales, _RECENT_WEEKS, year)
        )
        .withColumns(
            {"gives": surplus > 0, "units": F.greatest(deficit, surplus).cast("long")}
        )
        .filter(F.col("units") > 0)
        .withColumn("end", F.sum("units").over(so_far(allocation_window)))
    )

    descending_window = Window.partitionBy("brand").orderBy(F.desc("end"))

    def backfill_store(condition: Column) -> Column:
        return F.last(F.when(condition, F.col("store")), ignorenulls=True).over(
            descending_window
        )

    return cumulative_units.select(
        "brand",
        backfill_store(F.col("gives")).alias("from_store"),
        backfill_store(~F.col("gives")).alias("to_store"),
        (F.col("end") - F.lead("end", default=0).over(descending_window)).alias(
            "units"
        ),
    ).filter(all_not_null("from_store", "to_store") & (F.col("units") > 0))


def _compute_stock_and_velocity(
    sales: DataFrame, closing: DataFrame, end_date: date | None
) -> DataFrame:
    recent_sales = filter_demand_lines(sales).filter(
        is_recent_sale(end_date, _RECENT_WEEKS)
    )
    return (
        union_by_name(
            recent_sales.select(*STORE_BRAND_KEY, "sales_quantity"),
            closing.select(*STORE_BRAND_KEY, "on_hand"),
        )
        .filter(all_not_null(*STORE_BRAND_KEY))
        .groupBy(*STORE_BRAND_KEY)
        .agg(
            F.greatest(F.floor(total("on_hand")), F.lit(0)).alias("stock"),
            total("sales_quantity").alias("recent_units"),
        )
    )
