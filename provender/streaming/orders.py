"""Streaming jobs that track purchase orders as receipts and invoices arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provender.functions.amounts import total
from provender.operators.delivery import (
    DEFAULT_SLA_DAYS,
    compute_order_lead_times,
    with_on_time_rate,
)
from provender.operators.invoices import aggregate_received_and_invoiced
from provender.sources.saved import KeyedTable
from provender.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    ORDER_KEY,
    STRING,
    TOTAL,
    table_schema,
)
from provender.streaming.job import UpsertJob
from provender.toolkit.combine import union_by_name
from provender.toolkit.filesystem import join
from provender.toolkit.workspace import checkpoint


class VendorOtifStream(UpsertJob):
    """Maintain each vendor's on-time rate from a stream of purchase lines.

    A new line can make an order late or turn a negative lead time into a valid one. Each updated
    order's previous contribution is retracted from the vendor's counts and its new one is added, so
    other orders are not recounted. Spark's aggregation state does not expose previous values, so
    order state is stored in a separate table.
    """

    stateful = False
    keys = ("vendor_number",)
    schema = table_schema(
        vendor_number=BIGINT,
        total_pos=BIGINT,
        on_time_pos=BIGINT,
        negative_pos=BIGINT,
        otif_rate_pct=DOUBLE,
        vendor_reliability_tier=STRING,
    )

    _ORDERS = table_schema(
        vendor_number=BIGINT, po_number=BIGINT, po_date=DATE, last_receipt=DATE
    )

    def __init__(
        self, spark: SparkSession, folder: str, sla_days: int = DEFAULT_SLA_DAYS
    ):
        super().__init__(spark, folder)
        self._orders = KeyedTable(
            spark, join(folder, "orders"), self._ORDERS, ORDER_KEY, self.compact_after
        )
        self._sla_days = sla_days

    def result(self) -> DataFrame:
        return self._table.read().filter(F.col("total_pos") > 0)

    def _transform(self, purchases_df: DataFrame) -> DataFrame:
        return purchases_df

    def _save(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(
            compute_order_lead_times(batch_df).select(*self._ORDERS.names)
        )
        existing_df = checkpoint(
            self._orders.read(before=batch_id, keys_of=incoming_df)
        )
        merged_df = (
            union_by_name(existing_df, incoming_df)
            .groupBy(*ORDER_KEY)
            .agg(
                F.min("po_date").alias("po_date"),
                F.max("last_receipt").alias("last_receipt"),
            )
        )
        counts_df = union_by_name(
            self._table.read(before=batch_id, keys_of=incoming_df),
            self._counted(existing_df, times=-1),
            self._counted(merged_df, times=1),
        )
        vendor_totals_df = counts_df.groupBy("vendor_number").agg(
            *(
                total(name).alias(name)
                for name in ("total_pos", "on_time_pos", "negative_pos")
            )
        )
        self._orders.upsert(merged_df, batch_id)
        self._table.upsert(with_on_time_rate(vendor_totals_df), batch_id)

    def _counted(self, orders_df: DataFrame, times: int) -> DataFrame:
        lead_days = F.datediff("last_receipt", "po_date")
        return orders_df.select(
            "vendor_number",
            F.when(lead_days >= 0, times).alias("total_pos"),
            F.when(lead_days.between(0, self._sla_days), times).alias("on_time_pos"),
            F.when(lead_days < 0, times).alias("negative_pos"),
        )


class UnmatchedOrdersStream(UpsertJob):
    """Track orders that appear in only one of the purchase and invoice streams.

    Every order's counts stay in the streaming state, so a matched order is never reopened.
    """

    keys = tuple(ORDER_KEY)
    schema = table_schema(
        vendor_number=BIGINT,
        po_number=BIGINT,
        waiting_for=STRING,
        open_rows=BIGINT,
        open_dollars=TOTAL,
    )

    def _transform(self, purchases_df: DataFrame, invoices_df: DataFrame) -> DataFrame:
        line_count = F.col("line_rows")
        invoice_count = F.col("invoice_rows")
        return aggregate_received_and_invoiced(purchases_df, invoices_df).select(
            *ORDER_KEY,
            F.when(invoice_count == 0, "invoice")
            .when(line_count == 0, "receipt")
            .alias("waiting_for"),
            (line_count + invoice_count).alias("open_rows"),
            (F.col("line_dollars") + F.col("invoice_dollars")).alias("open_dollars"),
        )

    def _save(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df, batch_id, remove=F.col("waiting_for").isNull())
