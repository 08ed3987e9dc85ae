"""Invoiced and received totals per order, for invoice matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import total
from provender.functions.columns import all_not_null
from provender.sources.schemas import ORDER_KEY
from provender.toolkit.combine import union_by_name


def aggregate_received_and_invoiced(
    purchases: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Aggregate received and invoiced rows, quantity and dollars per order. Supports streaming."""

    def select_measures(df: DataFrame, prefix: str) -> DataFrame:
        return df.filter(all_not_null(*ORDER_KEY)).select(
            *ORDER_KEY,
            F.lit(1).alias(f"{prefix}_rows"),
            F.col("quantity").alias(f"{prefix}_quantity"),
            F.col("dollars").alias(f"{prefix}_dollars"),
        )

    combined = union_by_name(
        select_measures(purchases, "line"), select_measures(invoices, "invoice")
    )
    measures = combined.drop(*ORDER_KEY).columns
    return combined.groupBy(*ORDER_KEY).agg(
        *(total(name).alias(name) for name in measures)
    )
