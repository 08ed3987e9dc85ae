"""Incrementally update persisted tables from newly landed files without rescanning history.

Each table is initialized once from the full source. After that, landed lines can arrive in any
batches and any order, including partial files. Updates are idempotent: replaying a line is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from provender.functions.amounts import total
from provender.functions.columns import all_not_null, first_match
from provender.operators.prices import dedup_price_list
from provender.operators.purchases import (
    PURCHASE_MEASURES,
    compute_cost_basis,
    select_purchase_measures,
)
from provender.operators.sales import monthly_sales
from provender.operators.skus import aggregate_by_sku_with_description
from provender.sources.landed import (
    MIN_ARRIVAL_ORDER,
    LINE_KEY,
    LandedLineParser,
    arrival_order,
    is_from_source,
    clean_purchases,
    clean_sales,
    is_header,
    get_landed_schema,
)
from provender.sources.line_sets import exclude_processed_lines
from provender.sources.saved import (
    AppendTable,
    KeyedTable,
    PartitionedTable,
    VersionedTable,
)
from provender.sources.schemas import (
    AMOUNT,
    BIGINT,
    DOUBLE,
    BOOLEAN,
    LANDED_CSV_LINES_SCHEMA,
    SKU_KEY,
    STRING,
    TOTAL,
    table_schema,
)
from provender.toolkit.combine import union_by_name
from provender.toolkit.filesystem import join
from provender.toolkit.workspace import checkpoint, stage_to_parquet


class IncrementalTable:
    """Base class for a persisted table that is initialized once, then updated from landed files."""

    def __init__(self, spark: SparkSession, folder: str, table: VersionedTable):
        self._table = table
        self._headers = AppendTable(
            spark, join(folder, "headers"), LANDED_CSV_LINES_SCHEMA, sorted_by="file_id"
        )

    def is_started(self) -> bool:
        """Return whether the initial load has been written."""
        return self._table.exists()

    def _unseen(
        self, landed_df: DataFrame, table: str, schema: StructType | None = None
    ) -> LandedLineParser:
        """Return a parser for a source's unprocessed lines, saving headers for later file parts."""
        new_lines_df = exclude_processed_lines(
            landed_df.filter(is_from_source(table)), self._table.taken_lines()
        )
        if not (headers_df := new_lines_df.filter(is_header())).isEmpty():
            self._headers.append(headers_df)
        return LandedLineParser(
            new_lines_df,
            self._headers.read(near=new_lines_df),
            schema or get_landed_schema(table),
        )

    def _require_new(self) -> None:
        if self.is_started():
            raise FileExistsError(
                "The table has been started already; start a new one elsewhere"
            )


class PurchaseTotals(IncrementalTable):
    """Running purchase totals per SKU.

    The table stores sums rather than prices and retains SKUs that have no cost line yet, so an
    incremental merge gives the same result as a full rebuild.
    """

    _MEASURES = [*PURCHASE_MEASURES, "landed_cost_lines"]
    _SCHEMA = table_schema(
        vendor_number=BIGINT,
        brand=BIGINT,
        description=STRING,
        row_no=DecimalType(38, 0),
        total_purchase_quantity=TOTAL,
        total_purchase_dollars=TOTAL,
        zero_price_rows_excluded=BIGINT,
        price_sum=TOTAL,
        cost_lines=BIGINT,
        landed_cost_lines=BIGINT,
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, KeyedTable(spark, folder, self._SCHEMA, SKU_KEY)
        )

    def start(self, purchases_df: DataFrame) -> None:
        """Initialize the table with totals from the purchase history."""
        self._require_new()
        totals_df = aggregate_by_sku_with_description(
            select_purchase_measures(purchases_df), PURCHASE_MEASURES
        )
        self._table.upsert(
            totals_df.withColumns(
                {"row_no": F.lit(MIN_ARRIVAL_ORDER), "landed_cost_lines": F.lit(0)}
            )
        )

    def merge(self, landed_df: DataFrame) -> None:
        """Merge landed purchase lines into the totals, upserting only the affected SKUs."""
        parser = self._unseen(landed_df, "purchases")
        if (processed_df := checkpoint(parser.settled())).isEmpty():
            return
        purchases_df = clean_purchases(parser.accepted()).withColumn(
            "row_no", arrival_order()
        )
        delta_df = checkpoint(
            aggregate_by_sku_with_description(
                select_purchase_measures(purchases_df), PURCHASE_MEASURES
            )
        )
        delta_df = delta_df.withColumn("landed_cost_lines", F.col("cost_lines"))
        combined_df = union_by_name(self._table.read(keys_of=delta_df), delta_df)
        self._table.upsert(
            aggregate_by_sku_with_description(combined_df, self._MEASURES),
            lines=processed_df,
        )

    def read(self) -> DataFrame:
        """Return totals for SKUs with cost lines; ``is_new`` means all came from landed files."""
        is_new = F.col("landed_cost_lines") == F.col("cost_lines")
        return compute_cost_basis(
            self._table.read().withColumn("is_new", is_new)
        ).select(
            *SKU_KEY,
            "description",
            "purchase_price",
            "total_purchase_quantity",
            "total_purchase_dollars",
            "zero_price_rows_excluded",
            "landed_cost_lines",
            "is_new",
        )


class PriceList(IncrementalTable):
    """List price per brand, upserted from the latest landed line. Brands are never deleted."""

    _UPDATE = table_schema(
        brand=BIGINT, description=STRING, price=AMOUNT, volume=AMOUNT
    )
    _SKIPPED = StructType([*table_schema(file_id=BIGINT, line_no=BIGINT), *_UPDATE])
    _SCHEMA = table_schema(
        brand=BIGINT,
        description=STRING,
        actual_price=AMOUNT,
        volume=DOUBLE,
        previous_price=AMOUNT,
        was_listed=BOOLEAN,
        file_id=BIGINT,
        line_no=BIGINT,
    )

    def __init__(self, spark: SparkSession, folder: str):
        prices_table = KeyedTable(
            spark, join(folder, "prices"), self._SCHEMA, ["brand"]
        )
        super().__init__(spark, folder, prices_table)
        self._skipped = KeyedTable(
            spark, join(folder, "skipped"), self._SKIPPED, LINE_KEY
        )

    def start(self, prices_df: DataFrame) -> None:
        """Initialize the table with the exported price list, deduplicated by brand."""
        self._require_new()
        baseline_cols = {
            "previous_price": F.col("actual_price"),
            "was_listed": F.lit(True),
        }
        null_line_key_cols = dict.fromkeys(LINE_KEY, F.lit(None))
        self._table.upsert(
            dedup_price_list(prices_df).withColumns(
                {**baseline_cols, **null_line_key_cols}
            )
        )

    def apply(self, landed_df: DataFrame) -> None:
        """Upsert landed price updates, recording those with a null brand or price as skipped."""
        parser = self._unseen(landed_df, "purchase_prices", self._UPDATE)
        if (processed_df := checkpoint(parser.settled())).isEmpty():
            return
        accepted_df = stage_to_parquet(parser.accepted(), "prices")
        is_valid = all_not_null("brand", "price")
        self._skipped.upsert(accepted_df.filter(~is_valid))

        update_struct = F.struct(
            *LINE_KEY, "description", F.col("price").alias("actual_price"), "volume"
        )
        updates_df = (
            accepted_df.filter(is_valid)
            .groupBy("brand")
            .agg(F.max(update_struct).alias("update"))
        )
        current_df = self._table.read(keys_of=updates_df)
        is_newer = F.struct("update.file_id", "update.line_no") > F.struct(*LINE_KEY)
        self._table.upsert(
            updates_df.join(current_df, "brand", "left")
            .filter(F.col("file_id").isNull() | is_newer)
            .select("brand", "update.*", "previous_price", "was_listed"),
            lines=processed_df,
        )

    def read(self) -> DataFrame:
        """Return current prices with each brand's initial price and the file that last changed it."""
        change_type = first_match(
            [(F.col("file_id").isNull(), "kept"), (F.col("was_listed"), "updated")],
            "inserted",
        )
        return self._table.read().select(
            "brand",
            "description",
            "actual_price",
            "volume",
            "previous_price",
            F.col("file_id").alias("source_file_id"),
            change_type.alias("change_type"),
        )

    def skipped(self) -> DataFrame:
        """Return the updates that were skipped because of a null brand or price."""
        return self._skipped.read()


class MonthlySales(IncrementalTable):
    """Monthly sales per SKU, partitioned by month so late rows rewrite only their own partition."""

    _MEASURES = ["monthly_quantity", "monthly_dollars", "landed_rows"]
    _SCHEMA = table_schema(
        vendor_number=BIGINT,
        brand=BIGINT,
        year_month=STRING,
        monthly_quantity=TOTAL,
        monthly_dollars=TOTAL,
        landed_rows=BIGINT,
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, PartitionedTable(spark, folder, self._SCHEMA, "year_month")
        )

    def start(self, sales_df: DataFrame) -> None:
        """Initialize the table with monthly totals from the sales history."""
        self._require_new()
        self._table.replace_partitions(
            monthly_sales(sales_df).withColumn("landed_rows", F.lit(0))
        )

    def restate(self, landed_df: DataFrame) -> list[str]:
        """Merge landed sales lines and return the months whose partitions were rewritten."""
        parser = self._unseen(landed_df, "store_sales")
        if (processed_df := checkpoint(parser.settled())).isEmpty():
            return []
        delta_df = checkpoint(monthly_sales(clean_sales(parser.accepted())))
        months = sorted(
            row.year_month for row in delta_df.select("year_month").distinct().collect()
        )
        restated_df = (
            union_by_name(
                self._table.read(months),
                delta_df.withColumnRenamed("sale_rows", "landed_rows"),
            )
            .groupBy(*SKU_KEY, "year_month")
            .agg(*(total(name).alias(name) for name in self._MEASURES))
        )
        self._table.replace_partitions(restated_df, lines=processed_df)
        return months

    def read(self) -> DataFrame:
        """Return all months, with the number of landed lines aggregated into each row."""
        return self._table.read()

    def month_folders(self) -> dict[str, str]:
        """Return the current partition path for each month."""
        return self._table.partitions()
