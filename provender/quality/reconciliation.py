"""Reconcile the summary's dollar totals against the source tables.

Mismatches are reported but never corrected. Causes include lines with null keys, negative prices
and freight from vendors with no purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import cents, deterministic_sum, total, within_a_cent
from provender.operators.purchases import is_spend_line

MEASURES = ("purchases", "sales", "freight")


def raw_purchase_total() -> Column:
    """Return an aggregate expression summing dollars over purchase lines with a positive price."""
    return total("dollars", where=is_spend_line()).alias("raw_purchases")


def raw_sales_total() -> Column:
    """Return an aggregate expression summing dollars over all sale lines."""
    return total("sales_dollars").alias("raw_sales")


def raw_freight_total() -> Column:
    """Return an aggregate expression summing freight over all invoices."""
    return total("freight").alias("raw_freight")


def summary_totals() -> list[Column]:
    """Return aggregate expressions for the summary's purchase, sales and freight totals."""
    return [
        total("total_purchase_dollars").alias("summary_purchases"),
        total("total_sales_dollars").alias("summary_sales"),
        deterministic_sum("freight_cost").alias("summary_freight"),
    ]


def raw_total(measure: str) -> Column:
    """Return a measure's source total, rounded to the cent."""
    return cents(f"raw_{measure}").cast("double")


def reconstructed_total(measure: str) -> Column:
    """Return a measure's summary total, rounded to the cent."""
    return cents(f"summary_{measure}").cast("double")


def totals_match(measure: str) -> Column:
    """Return whether a measure's unrounded source and summary totals differ by less than a cent."""
    return within_a_cent(f"raw_{measure}", f"summary_{measure}")


def reconcile(totals: DataFrame) -> DataFrame:
    """Unpivot a single row of raw and summary totals into one comparison row per measure."""
    comparisons = [
        F.struct(
            F.lit(measure).alias("measure"),
            raw_total(measure).alias("raw_total"),
            reconstructed_total(measure).alias("reconstructed_total"),
            totals_match(measure).alias("totals_match"),
        )
        for measure in MEASURES
    ]
    return totals.select(F.inline(F.array(*comparisons)))
