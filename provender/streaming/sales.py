"""Streaming sales aggregations: monthly totals, sliding-window demand and SKU profit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from provender.functions.amounts import total
from provender.functions.columns import all_not_null
from provender.functions.dates import week_start
from provender.operators.purchases import (
    PURCHASE_MEASURES,
    is_cost_line,
    select_purchase_measures,
    weighted_avg_price,
)
from provender.operators.sales import (
    SALES_MEASURES,
    monthly_sales,
    select_sales_measures,
)
from provender.operators.skus import aggregate_by_sku
from provender.operators.summary import SUMMARY_SCHEMA, with_profit_metrics
from provender.sources.schemas import BIGINT, DATE, SKU_KEY, STRING, TOTAL, table_schema
from provender.streaming.job import UpsertJob
from provender.toolkit.combine import union_by_name


class MonthlySalesStream(UpsertJob):
    """Aggregate a stream of sale lines by SKU and month."""

    keys = (*SKU_KEY, "year_month")
    schema = table_schema(
        vendor_number=BIGINT,
        brand=BIGINT,
        year_month=STRING,
        monthly_quantity=TOTAL,
        monthly_dollars=TOTAL,
        sale_rows=BIGINT,
    )

    def _transform(self, sales_df: DataFrame) -> DataFrame:
        return monthly_sales(sales_df)


class RollingDemandStream(UpsertJob):
    """Aggregate sales by brand over sliding windows to detect rising demand early.

    Each window is ``weeks`` weeks long, and a new one starts every Monday.
    """

    keys = ("brand", "window_start")
    schema = table_schema(
        brand=BIGINT, window_start=DATE, sale_rows=BIGINT, units=TOTAL, revenue=TOTAL
    )

    def __init__(self, spark: SparkSession, folder: str, weeks: int = 4):
        super().__init__(spark, folder)
        self._weeks = weeks

    def _transform(self, sales_df: DataFrame) -> DataFrame:
        # Spark's sliding windows use timestamps, so date boundaries would depend on the time zone.
        window_starts = [
            F.date_sub(week_start("sales_date"), 7 * offset)
            for offset in range(self._weeks)
        ]
        return (
            sales_df.filter(all_not_null("brand", "sales_date"))
            .withColumn("window_start", F.explode(F.array(*window_starts)))
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("sale_rows"),
                total("sales_quantity").alias("units"),
                total("sales_dollars").alias("revenue"),
            )
        )


class SkuProfitStream(UpsertJob):
    """Maintain cost, profit and unsold inventory value per SKU from purchase and sales streams.

    The streams are unioned into one aggregation, avoiding a stream-stream join and per-line state.
    A SKU with sales but no purchases yet is reported as sales-only until its first purchase arrives.
    """

    keys = tuple(SKU_KEY)
    schema = StructType(
        [
            SUMMARY_SCHEMA[name]
            for name in (
                *SKU_KEY,
                "total_purchase_quantity",
                "total_purchase_dollars",
                "total_sales_quantity",
                "total_sales_dollars",
                "purchase_price",
                "gross_profit",
                "profit_margin",
                "unsold_inventory_value",
                "row_type",
            )
        ]
    )

    def _transform(self, purchases_df: DataFrame, sales_df: DataFrame) -> DataFrame:
        lines_df = union_by_name(
            select_purchase_measures(purchases_df.filter(is_cost_line())),
            select_sales_measures(sales_df),
        )
        sku_totals_df = aggregate_by_sku(
            lines_df, [*PURCHASE_MEASURES, *SALES_MEASURES]
        )
        metrics_df = with_profit_metrics(
            sku_totals_df.withColumn("purchase_price", weighted_avg_price())
        )
        return metrics_df.select(*self.schema.names)
