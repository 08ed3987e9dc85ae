"""Daily sales close per store, with late-arriving rows recorded as adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provender.functions.amounts import total
from provender.functions.columns import all_not_null
from provender.sources.saved import AppendTable, KeyedTable
from provender.sources.schemas import (
    BIGINT,
    DATE,
    STORE_SALES_SCHEMA,
    TOTAL,
    table_schema,
)
from provender.streaming.job import UpsertJob
from provender.toolkit.combine import broadcast_or_salted_join, union_by_name
from provender.toolkit.filesystem import join

_MEASURES = ("on_time_rows", "on_time_dollars", "late_rows", "late_dollars")
_STORE_WATERMARK_SCHEMA = table_schema(store=BIGINT, reached=DATE)


class DailyCloseStream(UpsertJob):
    """Aggregate a sales stream into daily totals per store. Files must arrive in ``row_no`` order.

    A day closes once its store reports a sale more than ``grace_days`` later. This needs a per-store
    watermark: Spark's built-in one is global, advances only between batches and drops late rows.
    """

    stateful = False
    keys = ("store", "sales_date")
    schema = table_schema(
        store=BIGINT,
        sales_date=DATE,
        on_time_rows=BIGINT,
        on_time_dollars=TOTAL,
        late_rows=BIGINT,
        late_dollars=TOTAL,
    )

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 7):
        super().__init__(spark, folder)
        self._adjustments = AppendTable(
            spark,
            join(folder, "adjustments"),
            STORE_SALES_SCHEMA,
            self.compact_after,
            "sales_date",
        )
        self._reached = KeyedTable(
            spark,
            join(folder, "reached"),
            _STORE_WATERMARK_SCHEMA,
            ["store"],
            self.compact_after,
        )
        self._grace_days = grace_days

    def adjustments(self) -> DataFrame:
        """Return all late-arriving sale lines, each exactly once."""
        return self._adjustments.read()

    def _transform(self, sales_df: DataFrame) -> DataFrame:
        return sales_df.filter(all_not_null(*self.keys))

    def _save(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = F.col("closed_before") | (F.col("row_no") > F.col("closed_by_row"))
        watermarks_df = self._reached.read(before=batch_id)
        flagged_df = broadcast_or_salted_join(
            batch_df,
            self._closings(batch_df, watermarks_df),
            self.keys,
            spread_by=["row_no"],
        )
        flagged_df = flagged_df.withColumn("late", is_late.eqNullSafe(True))
        batch_totals_df = flagged_df.groupBy(*self.keys).agg(
            F.count_if(~F.col("late")).alias("on_time_rows"),
            total("sales_dollars", where=~F.col("late")).alias("on_time_dollars"),
            F.count_if("late").alias("late_rows"),
            total("sales_dollars", where=F.col("late")).alias("late_dollars"),
        )
        totals_df = (
            union_by_name(
                self._table.read(before=batch_id, keys_of=batch_df), batch_totals_df
            )
            .groupBy(*self.keys)
            .agg(*(total(name).alias(name) for name in _MEASURES))
        )
        self._adjustments.append(flagged_df.filter("late"), batch_id)
        self._table.upsert(totals_df, batch_id)
        store_dates_df = watermarks_df.union(batch_df.select(*self.keys))
        self._reached.upsert(
            store_dates_df.groupBy("store").agg(F.max("reached").alias("reached")),
            batch_id,
        )

    def _closings(self, batch_df: DataFrame, watermarks_df: DataFrame) -> DataFrame:
        """Return, per store and day, whether an earlier batch closed it and which row closes it."""
        after_grace_window = (
            Window.partitionBy("store")
            .orderBy(F.unix_date("sales_date").desc())
            .rangeBetween(Window.unboundedPreceding, -self._grace_days - 1)
        )
        return (
            batch_df.groupBy(*self.keys)
            .agg(F.min("row_no").alias("first_row"))
            .join(watermarks_df, "store", "left")
            .select(
                *self.keys,
                (F.datediff("reached", "sales_date") > self._grace_days).alias(
                    "closed_before"
                ),
                F.min("first_row").over(after_grace_window).alias("closed_by_row"),
            )
        )
