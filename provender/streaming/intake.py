"""Exactly-once ingestion of raw sales lines into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from provender.functions.amounts import total
from provender.sources.landed import (
    LINE_KEY,
    MISSING_HEADER,
    REJECTED_LINES_SCHEMA,
    TYPED_SALES_SCHEMA,
    LandedLineParser,
    is_from_source,
    clean_sales,
    is_header,
    get_landed_schema,
)
from provender.sources.saved import AppendTable, KeyedTable
from provender.sources.schemas import LANDED_CSV_LINES_SCHEMA
from provender.streaming.job import StreamJob
from provender.toolkit.combine import union_by_name
from provender.toolkit.filesystem import join
from provender.toolkit.workspace import checkpoint


class SalesIngestionStream(StreamJob):
    """Parse landed lines into a typed sales table, handling out-of-order and duplicate delivery.

    Lines are buffered until their file's header arrives or the input ends. Redelivered lines are
    deduplicated against the output tables, which avoids unbounded streaming state. The tables are
    sorted by ``file_id``, so each batch looks up only its own files.
    """

    stateful = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)

        def create_append_table(name: str, schema: StructType) -> AppendTable:
            return AppendTable(
                spark, join(folder, name), schema, self.compact_after, "file_id"
            )

        self._headers = create_append_table("headers", LANDED_CSV_LINES_SCHEMA)
        self._quarantine = create_append_table("quarantine", REJECTED_LINES_SCHEMA)
        self._sales = create_append_table("sales", TYPED_SALES_SCHEMA)
        keys = ["line_no", "file_id"]
        self._held = KeyedTable(
            spark,
            join(folder, "held"),
            LANDED_CSV_LINES_SCHEMA,
            keys,
            self.compact_after,
        )

    def finish(self) -> None:
        """Signal the end of input and quarantine buffered lines whose header never arrived."""
        buffered_df = self.held()
        rejected_df = buffered_df.withColumn("reason", F.lit(MISSING_HEADER))
        self._append_unseen(self._quarantine, rejected_df, buffered_df)
        self._held.upsert(buffered_df, remove=F.lit(True))

    def sales(self) -> DataFrame:
        """Return the typed rows parsed from all accepted lines."""
        return self._sales.read()

    def held(self) -> DataFrame:
        """Return the buffered lines whose header has not arrived yet."""
        return self._held.read()

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their rejection reasons."""
        return self._quarantine.read()

    def result(self) -> DataFrame:
        """Return control totals per file for reconciliation with the source system."""
        return (
            self.sales()
            .groupBy("file_id")
            .agg(
                F.count("*").alias("sale_rows"),
                total("sales_quantity").alias("units"),
                total("sales_dollars").alias("revenue"),
                F.count_if(F.col("sales_date").isNull()).alias("undated_rows"),
                F.min("sales_date").alias("first_date"),
                F.max("sales_date").alias("last_date"),
            )
        )

    def _transform(self, landed_df: DataFrame) -> DataFrame:
        return landed_df.filter(is_from_source("store_sales") | is_header())

    def _save(self, batch_df: DataFrame, batch_id: int) -> None:
        self._headers.append(batch_df.filter(is_header()).distinct(), batch_id)
        headers_df = batch_df.filter(is_header())
        released_df = checkpoint(
            self._held.read(before=batch_id, keys_of=headers_df, on=["file_id"])
        )
        lines_df = union_by_name(released_df, batch_df.filter(~is_header()))
        parser = LandedLineParser(
            lines_df,
            self._headers.read(near=batch_df),
            get_landed_schema("store_sales"),
        )
        rejected_df = checkpoint(parser.rejected())
        is_missing_header = F.col("reason") == MISSING_HEADER
        self._append_unseen(
            self._sales, clean_sales(parser.accepted()), batch_df, batch_id
        )
        self._append_unseen(
            self._quarantine, rejected_df.filter(~is_missing_header), batch_df, batch_id
        )
        self._held.upsert(
            union_by_name(rejected_df.filter(is_missing_header), released_df),
            batch_id,
            F.isnull("reason"),
        )

    @staticmethod
    def _append_unseen(
        table: AppendTable,
        lines_df: DataFrame,
        file_ids_df: DataFrame,
        batch_id: int | None = None,
    ) -> None:
        table.append(
            lines_df.join(table.read(near=file_ids_df), LINE_KEY, "left_anti"), batch_id
        )
