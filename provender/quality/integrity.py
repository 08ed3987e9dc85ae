"""Acceptance checks on the published outputs of a rebuild."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.functions.text import strip
from provender.operators.summary import MATCHED, SALES_ONLY
from provender.quality.metrics import duplicate_sku_count
from provender.quality.reconciliation import (
    MEASURES,
    raw_freight_total,
    raw_purchase_total,
    raw_sales_total,
    summary_totals,
    totals_match,
)
from provender.sources.tables import Sources
from provender.toolkit.combine import cross_join_single_rows

_MONTHS_IN_A_YEAR = 12


def integrity_checks(
    sources: Sources, summary: DataFrame, monthly_sales: DataFrame
) -> DataFrame:
    """Return one row per check with its ``observed`` value; ``passed`` is null if not applicable.

    Fewer than twelve months of sales indicates a trial rebuild on sample data, where invoices are
    not expected to reconcile with purchases.
    """
    is_padded = F.col("vendor_name") != strip("vendor_name")
    observations = cross_join_single_rows(
        summary.agg(*_summary_check_aggregates(), *summary_totals()),
        monthly_sales.agg(F.count_distinct("year_month").alias("months")),
        sources.purchases.agg(
            F.count_if(is_padded).alias("names_unpadded"), raw_purchase_total()
        ),
        sources.sales.agg(raw_sales_total()),
        sources.invoices.agg(raw_freight_total()),
    )
    month_count = F.col("months")
    diff_count = F.col("turnover_differs")
    has_full_year = month_count >= _MONTHS_IN_A_YEAR
    purchases_match, sales_match, freight_matches = map(totals_match, MEASURES)
    must_be_zero = [
        "unique_keys",
        "finite_margins",
        "unsold_not_negative",
        "names_unpadded",
    ]
    checks = [
        *(
            _build_check_result(name, F.col(name), F.col(name) == 0)
            for name in must_be_zero
        ),
        _build_check_result(
            "sales_only_present", F.col("sales_only"), F.col("sales_only") > 0
        ),
        _build_check_result(
            "turnover_differs",
            diff_count,
            F.when(F.col("comparable") > 0, diff_count > 0),
        ),
        _build_check_result(
            "twelve_months",
            month_count,
            F.when(has_full_year, month_count == _MONTHS_IN_A_YEAR),
        ),
        _build_check_result("purchase_total", purchases_match, purchases_match),
        _build_check_result("sales_total", sales_match, sales_match),
        _build_check_result(
            "freight_total", freight_matches, F.when(has_full_year, freight_matches)
        ),
    ]
    return observations.select(F.inline(F.array(*checks)))


def _summary_check_aggregates() -> list[Column]:
    turnover_differs = F.when(
        F.col("row_type") == MATCHED,
        F.round("stock_turnover", 10) != F.round("sell_through_rate", 10),
    )
    return [
        duplicate_sku_count().alias("unique_keys"),
        F.count_if(F.abs("profit_margin") == float("inf")).alias("finite_margins"),
        F.count_if(F.col("unsold_inventory_value") < 0).alias("unsold_not_negative"),
        F.count_if(F.col("row_type") == SALES_ONLY).alias("sales_only"),
        F.count(turnover_differs).alias("comparable"),
        F.count_if(turnover_differs).alias("turnover_differs"),
    ]


def _build_check_result(name: str, observed: Column, passed: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        observed.cast("long").alias("observed"),
        passed.alias("passed"),
    )
