"""Purchase and sales trends. Window functions here run only on per-period aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.amounts import (
    cents,
    clamp,
    zero_if_null,
    percent,
    round_half_up,
    signed_percent,
    total,
)
from provender.functions.dates import month_label, month_start, week_start
from provender.functions.statistics import (
    zero_filled_covariance,
    zero_filled_has_variance,
)
from provender.operators.purchases import is_spend_line
from provender.operators.sales import select_sku_sales
from provender.toolkit.combine import global_aggregate, union_by_name
from provender.toolkit.workspace import checkpoint


def monthly_purchase_trend(purchases: DataFrame) -> DataFrame:
    """Aggregate spend, vendors and POs by order month, comparing spend to the prior active month."""
    # Pre-aggregate lines to orders, because two distinct counts make Spark expand its input rows.
    orders = (
        purchases.filter(is_spend_line() & F.col("po_date").isNotNull())
        .groupBy(month_start("po_date").alias("month"), "vendor_number", "po_number")
        .agg(total("dollars").alias("dollars"))
    )
    monthly_totals = orders.groupBy("month").agg(
        cents(total("dollars")).alias("monthly_purchase_dollars"),
        F.count_distinct("vendor_number").alias("active_vendors"),
        F.count_distinct("po_number").alias("total_pos"),
    )
    spend = F.col("monthly_purchase_dollars")
    previous_spend = F.col("prev_month_dollars")
    return monthly_totals.select(
        month_label("month").alias("year_month"),
        spend,
        "active_vendors",
        "total_pos",
        F.lag(spend).over(Window.orderBy("month")).alias("prev_month_dollars"),
    ).withColumn(
        "mom_change_pct",
        round_half_up(signed_percent(spend - previous_spend, previous_spend), 1),
    )


def seasonal_index(sales: DataFrame) -> DataFrame:
    """Index each month's sales against the first month with sales in the same year."""
    monthly_totals = _compare_to_first_period(sales, "month")
    return monthly_totals.select(
        month_label("period").alias("year_month"),
        F.col("dollars").alias("monthly_sales"),
        percent("dollars", "base").alias("sales_index"),
        "change_pct",
    ).orderBy("year_month")


def quarterly_uplift(sales: DataFrame) -> DataFrame:
    """Compare each quarter's sales with the first quarter with sales in the same year."""
    quarterly_totals = _compare_to_first_period(sales, "quarter")
    return quarterly_totals.select(
        F.year("period").alias("sales_year"),
        F.quarter("period").alias("sales_quarter"),
        F.col("dollars").alias("quarterly_sales"),
        F.col("change_pct").alias("uplift_pct"),
    ).orderBy("sales_year", "sales_quarter")


def purchase_sales_lead_lag(
    purchases: DataFrame, sales: DataFrame, max_lag: int = 4
) -> DataFrame:
    """Cross-correlate each vendor's weekly orders and sales at lags of up to +/- ``max_lag`` weeks.

    A positive lag means that orders lead sales. The period runs from the first to the last week
    with sales for any vendor, and weeks without activity are zero-filled.
    """
    weekly_totals = _compute_weekly_orders_and_sales(purchases, sales)
    first_week = F.col("period.first")
    last_week = F.col("period.last")
    period_bounds = F.struct(F.min("week").alias("first"), F.max("week").alias("last"))
    lag = F.col("lag_weeks")
    is_sale = F.col("sold").isNotNull()
    shifted_week = F.date_add("week", 7 * F.when(is_sale, -lag).otherwise(lag))
    num_weeks = (F.datediff(last_week, first_week) / 7 + 1).cast("long")
    # Keep rows shifted outside the period as unpaired, so that each vendor has a row for every lag.
    lagged_pairs = (
        weekly_totals.withColumn(
            "period", global_aggregate(weekly_totals.filter(is_sale), period_bounds)
        )
        .filter(F.col("week").between(first_week, last_week))
        .withColumn("lag_weeks", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))))
        .groupBy(
            "vendor_number",
            "lag_weeks",
            F.greatest(num_weeks - F.abs(lag), F.lit(0)).alias("week_pairs"),
            F.when(is_sale, shifted_week).otherwise(F.col("week")).alias("order_week"),
            shifted_week.between(first_week, last_week).alias("paired"),
        )
        .agg(F.sum("ordered").alias("ordered"), F.sum("sold").alias("sold"))
        .filter(F.col("vendor_number").isNotNull())
    )
    x, y = (F.when(F.col("paired"), zero_if_null(name)) for name in ("ordered", "sold"))
    num_pairs = F.col("week_pairs")
    stddev_product = F.sqrt(
        zero_filled_covariance(x, x, num_pairs)
        * zero_filled_covariance(y, y, num_pairs)
    )
    correlation = F.when(
        zero_filled_has_variance(x, num_pairs) & zero_filled_has_variance(y, num_pairs),
        F.try_divide(zero_filled_covariance(x, y, num_pairs), stddev_product),
    )
    return (
        lagged_pairs.groupBy("vendor_number", "lag_weeks", "week_pairs")
        .agg(
            correlation.alias("correlation"),
            ((F.count("ordered") > 0) & (F.count("sold") > 0)).alias("on_both_sides"),
        )
        .filter("on_both_sides")
        .drop("on_both_sides")
        .withColumn("correlation", clamp("correlation", -1, 1))
    )


def _compare_to_first_period(sales: DataFrame, granularity: str) -> DataFrame:
    year_window = Window.partitionBy(F.year("period")).orderBy("period")
    return (
        select_sku_sales(sales)
        .filter(F.col("sales_date").isNotNull())
        .groupBy(F.trunc("sales_date", granularity).alias("period"))
        .agg(total("sales_dollars").alias("dollars"))
        .withColumn("base", F.first("dollars").over(year_window))
        .withColumn("change_pct", percent(F.col("dollars") - F.col("base"), "base"))
    )


def _compute_weekly_orders_and_sales(
    purchases: DataFrame, sales: DataFrame
) -> DataFrame:
    """Sum dollars per vendor and week. Each row populates either ``ordered`` or ``sold``."""
    weekly_orders = (
        purchases.filter(is_spend_line())
        .groupBy("vendor_number", week_start("po_date").alias("week"))
        .agg(total("dollars").alias("ordered"))
    )
    weekly_sales = sales.groupBy(
        F.col("vendor_no").alias("vendor_number"),
        week_start("sales_date").alias("week"),
    ).agg(total("sales_dollars").alias("sold"))
    return checkpoint(union_by_name(weekly_orders, weekly_sales))
