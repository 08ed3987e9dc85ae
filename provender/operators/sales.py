"""Sales totals per SKU and per month. Totals are net of returns and rows are not deduplicated."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import total
from provender.functions.columns import all_not_null
from provender.functions.dates import month_label, month_start
from provender.operators.skus import aggregate_by_sku_with_description, aggregate_by_sku
from provender.sources.schemas import SKU_KEY

SALES_MEASURES = [
    "total_sales_quantity",
    "total_sales_dollars",
    "total_sales_price",
    "total_excise_tax",
]


def select_sku_sales(sales: DataFrame) -> DataFrame:
    """Rename the vendor key to match the other tables and drop lines with a null SKU key."""
    return sales.withColumnRenamed("vendor_no", "vendor_number").filter(
        all_not_null(*SKU_KEY)
    )


def filter_demand_lines(sales: DataFrame) -> DataFrame:
    """Keep sale lines with a brand, a date and a positive quantity, which excludes returns."""
    return sales.filter(
        all_not_null("brand", "sales_date") & (F.col("sales_quantity") > 0)
    )


def resolve_year_end(
    sales: DataFrame, recent_weeks: int, year: int | None = None
) -> date | None:
    """Return the last day of ``year``, which defaults to the year with the most demand lines.

    That default is robust to mistyped dates. Raises ``ValueError`` if nothing sold in the year's
    last ``recent_weeks``, since all inventory would then look like dead stock. Returns None if no
    year is given and there are no demand lines.
    """
    days_to_year_end = F.datediff(
        F.make_date(F.year("sales_date"), F.lit(12), F.lit(31)), "sales_date"
    )
    yearly_stats = (
        filter_demand_lines(sales)
        .groupBy(F.year("sales_date").alias("year"))
        .agg(F.count("*").alias("lines"), F.min(days_to_year_end).alias("days_left"))
        .collect()
    )
    if year is None and not yearly_stats:
        return None
    year = year or max((row.lines, row.year) for row in yearly_stats)[1]
    if not any(
        row.year == year and row.days_left < 7 * recent_weeks for row in yearly_stats
    ):
        raise ValueError(f"Nothing was sold in the last {recent_weeks} weeks of {year}")
    return date(year, 12, 31)


def is_recent_sale(end_date: date | None, weeks: int) -> Column:
    """Return whether a sale falls in the ``weeks`` ending on ``end_date``; null if that is None."""
    end_date_col = F.lit(end_date).cast("date")
    return F.col("sales_date").between(
        F.date_sub(end_date_col, 7 * weeks - 1), end_date_col
    )


def select_sales_measures(sales: DataFrame) -> DataFrame:
    """Select the line-level ``SALES_MEASURES`` for aggregation by SKU."""
    measures = [
        F.col(name.removeprefix("total_")).alias(name) for name in SALES_MEASURES
    ]
    return select_sku_sales(sales).select(*SKU_KEY, "row_no", "description", *measures)


def aggregate_sales_totals(sales: DataFrame) -> DataFrame:
    """Compute ``sales_by_sku`` without descriptions, to avoid reading string columns."""
    return aggregate_by_sku(select_sales_measures(sales), SALES_MEASURES)


def sales_by_sku(sales: DataFrame) -> DataFrame:
    """Sum quantity, dollars, unit prices and excise tax per SKU, including undated lines."""
    return aggregate_by_sku_with_description(
        select_sales_measures(sales), SALES_MEASURES
    ).drop("row_no")


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Aggregate quantity, dollars and lines per SKU and month with sales. Supports streaming."""
    return (
        select_sku_sales(sales)
        .filter(F.col("sales_date").isNotNull())
        .groupBy(*SKU_KEY, month_start("sales_date").alias("year_month"))
        .agg(
            total("sales_quantity").alias("monthly_quantity"),
            total("sales_dollars").alias("monthly_dollars"),
            F.count("*").alias("sale_rows"),
        )
        .withColumn("year_month", month_label("year_month"))
    )
