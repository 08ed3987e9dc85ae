"""Validation metrics for a rebuild: reconciliation, output profiling and source data quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import (
    cents,
    zero_if_null,
    round_half_up,
    deterministic_sum,
)
from provender.operators.summary import MATCHED, PURCHASE_ONLY, SALES_ONLY
from provender.quality.reconciliation import (
    raw_total,
    reconstructed_total,
    summary_totals,
    totals_match,
)
from provender.sources.schemas import SKU_KEY
from provender.toolkit.combine import cross_join_single_rows
from provender.toolkit.filesystem import FileSystem

# Keys of the metrics file, in the order that downstream consumers expect.
METRIC_NAMES = [
    "raw_purchase_total_filtered_purchaseprice_gt_0",
    "reconstructed_purchase_total_cost_basis_rows",
    "raw_sales_total",
    "reconstructed_sales_total_all_rows",
    "purchase_total_matches",
    "sales_total_matches",
    "raw_freight_total",
    "reconstructed_freight_total",
    "freight_total_matches",
    "final_row_count",
    "vendor_brand_duplicate_rows_in_final",
    "matched_rows",
    "purchase_only_rows",
    "sales_only_rows",
    "canonical_vendor_count",
    "vendor_name_variants_detected",
    "unknown_volume_rows_in_purchase_prices",
    "zero_purchaseprice_rows_excluded",
    "negative_lead_time_rows_detected",
    "lead_time_vendor_count",
    "otif_vendor_count",
    "audit_claim_brand_fanout_confirmed_in_delivered_data",
    "unmatched_inventory_brand_rows",
    "positive_profitmargin_rows_dashboard_scope",
    "null_profitmargin_rows",
    "negative_or_zero_profitmargin_rows",
    "otif_unique_tier_count",
    "sellthrough_gt_2_rows",
    "max_sellthrough_rate",
    "profitmargin_abs_gt_100_rows",
    "min_profit_margin",
]


def duplicate_sku_count() -> Column:
    """Return an aggregate expression for the row count minus the distinct SKU count."""
    return F.count("*") - F.count_distinct(F.struct(*SKU_KEY))


def profile_summary(summary: DataFrame) -> DataFrame:
    """Return a one-row profile of the summary: row types, duplicate keys, margin signs and outliers."""
    return summary.agg(*_profile_aggregates())


def validation_figures(
    summary: DataFrame,
    lead_times: DataFrame,
    otif: DataFrame,
    audits: Sequence[DataFrame],
) -> DataFrame:
    """Return one row with all ``METRIC_NAMES`` plus the total unsold value, used only in the report.

    ``audits`` are single-row DataFrames of counts and raw totals computed from the sources.
    """
    unsold_value = cents(deterministic_sum("unsold_inventory_value")).cast("double")
    metrics = cross_join_single_rows(
        summary.agg(
            *_profile_aggregates(),
            *summary_totals(),
            unsold_value.alias("total_unsold_inventory_value"),
        ),
        lead_times.agg(F.count("*").alias("lead_time_vendor_count")),
        otif.agg(
            F.count("*").alias("otif_vendor_count"),
            F.count_distinct("vendor_reliability_tier").alias("otif_unique_tier_count"),
        ),
        *audits,
    )
    reconciliation_cols = {
        "raw_purchase_total_filtered_purchaseprice_gt_0": raw_total("purchases"),
        "reconstructed_purchase_total_cost_basis_rows": reconstructed_total(
            "purchases"
        ),
        "purchase_total_matches": totals_match("purchases"),
        "raw_sales_total": raw_total("sales"),
        "reconstructed_sales_total_all_rows": reconstructed_total("sales"),
        "sales_total_matches": totals_match("sales"),
        "raw_freight_total": raw_total("freight"),
        "reconstructed_freight_total": reconstructed_total("freight"),
        "freight_total_matches": totals_match("freight"),
    }
    return metrics.withColumns(reconciliation_cols).select(
        *METRIC_NAMES, "total_unsold_inventory_value"
    )


def write_metrics(df: DataFrame, path: str) -> DataFrame:
    """Write the metrics as one JSON object, including null values, and read them back."""
    metrics = df.select(*METRIC_NAMES)
    FileSystem(df.sparkSession).require_replaceable(path)
    metrics.write.json(path, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.schema(metrics.schema).json(path, mode="FAILFAST")


def _profile_aggregates() -> list[Column]:
    row_type = F.col("row_type")
    margin = F.col("profit_margin")
    sell_through = F.col("sell_through_rate")
    max_sell_through = F.when(F.count("*") == 0, 0.0).otherwise(
        round_half_up(F.max(sell_through), 4)
    )
    return [
        F.count("*").alias("final_row_count"),
        duplicate_sku_count().alias("vendor_brand_duplicate_rows_in_final"),
        F.count_if(row_type == MATCHED).alias("matched_rows"),
        F.count_if(row_type == PURCHASE_ONLY).alias("purchase_only_rows"),
        F.count_if(row_type == SALES_ONLY).alias("sales_only_rows"),
        F.count_if(margin > 0).alias("positive_profitmargin_rows_dashboard_scope"),
        F.count_if(margin.isNull()).alias("null_profitmargin_rows"),
        F.count_if(margin <= 0).alias("negative_or_zero_profitmargin_rows"),
        F.count_if(sell_through > 2).alias("sellthrough_gt_2_rows"),
        max_sell_through.alias("max_sellthrough_rate"),
        F.count_if(F.abs(margin) > 100).alias("profitmargin_abs_gt_100_rows"),
        round_half_up(zero_if_null(F.min(margin)), 2).alias("min_profit_margin"),
    ]
