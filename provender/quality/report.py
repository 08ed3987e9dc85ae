"""Format the validation metrics as a human-readable table or text report."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from provender.sources.schemas import DOUBLE, BOOLEAN, STRING
from provender.toolkit.filesystem import FileSystem

log = logging.getLogger(__name__)

SINGLE_TIER_WARNING = "OTIF KPI provides no differentiation"

# Maps each section title to its metric names and their display labels.
_SECTIONS = {
    "Do the totals reconcile?": {
        "raw_purchase_total_filtered_purchaseprice_gt_0": "Purchases at a positive price, source",
        "reconstructed_purchase_total_cost_basis_rows": "Purchases, summary",
        "purchase_total_matches": "Purchases agree",
        "raw_sales_total": "Sales, source",
        "reconstructed_sales_total_all_rows": "Sales, summary",
        "sales_total_matches": "Sales agree",
        "raw_freight_total": "Freight, invoiced",
        "reconstructed_freight_total": "Freight, allocated",
        "freight_total_matches": "Freight agrees",
    },
    "What does the summary hold?": {
        "final_row_count": "SKUs",
        "matched_rows": "SKUs bought and sold",
        "purchase_only_rows": "SKUs bought but not sold",
        "sales_only_rows": "SKUs sold but not bought",
        "vendor_brand_duplicate_rows_in_final": "Rows that repeat a SKU",
        "canonical_vendor_count": "Named vendors",
    },
    "How are deliveries and stock doing?": {
        "lead_time_vendor_count": "Vendors with a lead time",
        "otif_vendor_count": "Vendors with an on-time rate",
        "negative_lead_time_rows_detected": "Orders received before they were placed",
        "otif_unique_tier_count": "Reliability tiers in use",
        "total_unsold_inventory_value": "Unsold stock at cost",
    },
    "What would a positive-margin filter show?": {
        "positive_profitmargin_rows_dashboard_scope": "SKUs shown",
        "null_profitmargin_rows": "SKUs hidden for having no margin",
        "negative_or_zero_profitmargin_rows": "SKUs hidden for a margin of zero or less",
    },
    "What is wrong in the sources?": {
        "vendor_name_variants_detected": "Vendors with several names",
        "unknown_volume_rows_in_purchase_prices": "Price list rows without a readable volume",
        "zero_purchaseprice_rows_excluded": "Purchase lines without a price",
        "audit_claim_brand_fanout_confirmed_in_delivered_data": "Brands repeat in the price list",
        "unmatched_inventory_brand_rows": "Stocked brands without a vendor",
    },
}


def build_report_rows(figures: DataFrame) -> DataFrame:
    """Return one row per reported metric with its section, numeric value, warning and formatted line."""
    rows = [
        F.struct(
            F.lit(section_no).alias("section_no"),
            F.lit(name).alias("check_name"),
            F.col(name).cast(DOUBLE).alias("check_value"),
            _metric_warning(name).alias("warning"),
            _format_metric_line(figures, name, label).alias("report_line"),
        )
        for section_no, labels in enumerate(_SECTIONS.values(), start=1)
        for name, label in labels.items()
    ]
    return figures.select(F.inline(F.array(*rows)))


def write_report(figures: DataFrame, path: str) -> None:
    """Write the report as a single text file."""
    lines = [F.lit("Validation report")]
    for section_no, (title, labels) in enumerate(_SECTIONS.items(), start=1):
        entries = [
            _format_metric_line(figures, name, label) for name, label in labels.items()
        ]
        warnings = [
            F.concat(F.lit("WARNING: "), _metric_warning(name)) for name in labels
        ]
        lines.append(
            F.concat_ws("\n   ", F.lit(f"{section_no}. {title}"), *entries, *warnings)
        )
    FileSystem(figures.sparkSession).require_replaceable(path)
    figures.select(F.concat_ws("\n\n", *lines)).write.mode("overwrite").text(path)


def warn_of_problems(figures: DataFrame) -> None:
    """Log reconciliation failures and unallocated stock so they surface without opening the report."""
    row = figures.first()
    for measure in ("purchase", "sales", "freight"):
        if not row[f"{measure}_total_matches"]:
            log.warning(
                "The summary's %s total does not reconcile with the source", measure
            )
    warn_of_unallocated_stock(row)


def warn_of_unallocated_stock(audit: Row) -> None:
    """Log the number of stocked brands with no matching vendor, if any."""
    if unmatched_count := audit.unmatched_inventory_brand_rows:
        log.warning(
            "%d stocked brands have no priced purchase and are left unallocated",
            unmatched_count,
        )


def _format_metric_line(figures: DataFrame, name: str, label: str) -> Column:
    data_type = figures.schema[name].dataType
    if data_type == BOOLEAN:
        value = F.when(F.col(name), "yes").otherwise("no")
    else:
        value = F.format_number(name, 2 if data_type == DOUBLE else 0)
    return F.concat(F.lit(f"{label}: "), value)


def _metric_warning(name: str) -> Column:
    if name == "otif_unique_tier_count":
        return F.when(F.col(name) == 1, SINGLE_TIER_WARNING)
    return F.lit(None).cast(STRING)
