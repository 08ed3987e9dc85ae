"""Build metrics and detail tables for the five business findings, using only published outputs.

The findings cover spend concentration, margins and losses, capital tied up in unsold inventory,
year-end seasonality, and vendor delivery reliability.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.analyses import profitability, reliability, trends, unsold
from provender.functions.amounts import percent, deterministic_sum, total
from provender.operators.delivery import RELIABILITY_TIERS
from provender.plans.outputs import OutputFolder
from provender.sources.csv_files import read_csv, write_csv
from provender.toolkit.combine import global_aggregate, union_by_name
from provender.toolkit.filesystem import join
from provender.toolkit.workspace import run_concurrently, stage_to_parquet

# Headline metrics always use the top ten vendors, regardless of the configured row limits.
_TOP_N = 10


@dataclass(frozen=True)
class ReportSettings:
    """Report thresholds and row limits. ``top_losses=None`` lists all losses.

    The year-end peak is reported for ``year``, which defaults to the year with the highest sales.
    """

    min_sales: float = profitability.MATERIAL_SALES_THRESHOLD
    stalled_above_pct: float = 80
    min_orders: int = 5
    year: int | None = None
    top_vendors: int = 10
    top_products: int = 5
    top_losses: int | None = 10
    top_unsold_vendors: int = 10
    top_unsold_products: int = 15
    top_unpredictable: int = 15


def publish_report(
    outputs: OutputFolder, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Write the detail tables and metrics as CSV under ``report``, and return the metrics.

    Each metric row has a ``finding`` number, a ``metric`` name and a ``value``. The metrics file also
    records the settings. Sums and counts over empty input are 0; other undefined metrics are null.
    """
    spark = outputs.spark
    report_dir = join(outputs.folder, "report")
    summary = stage_to_parquet(outputs.read("vendor_summary"), "summary")
    lead_times = outputs.read("vendor_lead_time")
    sales = outputs.read("vendor_sales_monthly").selectExpr(
        "vendor_number AS vendor_no",
        "brand",
        "date(year_month) AS sales_date",
        "monthly_dollars AS sales_dollars",
    )
    vendor_spend = summary.groupBy("vendor_number", "vendor_name").agg(
        total("total_purchase_dollars").alias("purchase_dollars")
    )
    vendors_by_spend = vendor_spend.orderBy(F.desc("purchase_dollars"), "vendor_number")
    vendors_by_variance = lead_times.filter(
        F.col("total_pos") >= settings.min_orders
    ).orderBy(F.desc("lead_time_variance"), "vendor_number")
    tables = {
        "largest_vendors": vendors_by_spend.limit(settings.top_vendors),
        "top_products": profitability.top_profit_skus(summary, settings.top_products),
        "losses": profitability.loss_making_skus(
            summary, settings.min_sales, settings.top_losses
        ),
        "unsold_vendors": unsold.unsold_by_vendor(summary, settings.top_unsold_vendors),
        "unsold_products": unsold.unsold_skus(summary, settings.top_unsold_products),
        "stalled_vendors": unsold.stalled_vendors(summary, settings.stalled_above_pct),
        "monthly_index": trends.seasonal_index(sales),
        "quarterly_uplift": trends.quarterly_uplift(sales),
        "unpredictable_vendors": vendors_by_variance.limit(settings.top_unpredictable),
    }

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        write_csv(df, join(report_dir, name))
        return read_csv(spark, join(report_dir, name), df.schema)

    tables = dict(
        zip(
            tables,
            run_concurrently(
                spark, lambda item: write_and_reload(*item), tables.items()
            ),
        )
    )
    quarterly_sales = tables["quarterly_uplift"]
    yearly_sales = quarterly_sales.groupBy("sales_year").agg(
        total("quarterly_sales").alias("sales")
    )
    top_sales_year = F.max_by("sales_year", F.struct("sales", "sales_year"))
    year = settings.year or yearly_sales.agg(top_sales_year).first()[0]
    fourth_quarter = quarterly_sales.filter(
        (F.col("sales_year") == year) & (F.col("sales_quarter") == 4)
    )
    december = tables["monthly_index"].filter(
        F.col("year_month") == f"{year or 0:04d}-12"
    )
    total_spend = global_aggregate(vendor_spend, total("purchase_dollars"))
    lead_time_stats = reliability.lead_time_overview(lead_times)
    is_reliable = F.col("vendor_reliability_tier") == next(iter(RELIABILITY_TIERS))
    spend_share_pct = percent(total("purchase_dollars"), total_spend)
    top_unsold_vendors = unsold.unsold_by_vendor(summary, _TOP_N)
    metrics = union_by_name(
        _build_metric_row(1, "total_spend", vendor_spend, total("purchase_dollars")),
        _build_metric_row(
            1, "top10_spend_pct", vendors_by_spend.limit(_TOP_N), spend_share_pct
        ),
        _build_metric_row(
            2,
            "margin_pct",
            profitability.portfolio_margin(summary),
            F.max("margin_pct"),
        ),
        _build_metric_row(2, "loss_skus", tables["losses"], F.count("*")),
        _build_metric_row(2, "loss_sales", tables["losses"], total("annual_sales")),
        _build_metric_row(
            3, "unsold_value", summary, deterministic_sum("unsold_inventory_value")
        ),
        _build_metric_row(
            3, "top10_unsold_value", top_unsold_vendors, total("unsold_value")
        ),
        _build_metric_row(
            3, "stalled_vendors", tables["stalled_vendors"], F.count("*")
        ),
        _build_metric_row(4, "q4_uplift_pct", fourth_quarter, F.max("uplift_pct")),
        _build_metric_row(4, "december_change_pct", december, F.max("change_pct")),
        _build_metric_row(
            5, "mean_lead_days", lead_time_stats, F.max("mean_lead_days")
        ),
        _build_metric_row(
            5, "median_lead_days", lead_time_stats, F.max("median_lead_days")
        ),
        _build_metric_row(
            5, "reliable_vendors", outputs.read("vendor_otif"), F.count_if(is_reliable)
        ),
    )
    settings_json = F.lit(json.dumps(asdict(settings) | {"year": year}))
    sorted_metrics = metrics.repartition(1).sortWithinPartitions("finding", "metric")
    return write_and_reload(
        "figures", sorted_metrics.withColumn("settings", settings_json)
    ).drop("settings")


def _build_metric_row(
    finding: int, metric: str, df: DataFrame, value: Column
) -> DataFrame:
    labels = F.lit(finding).alias("finding"), F.lit(metric).alias("metric")
    return df.agg(*labels, value.cast("double").alias("value"))
