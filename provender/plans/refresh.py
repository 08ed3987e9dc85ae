"""Incrementally refresh the four published outputs as new source files land.

Everything the outputs need from purchases, sales and invoices can be aggregated incrementally: name
counts, sums per SKU and month, and each order's dates. A refresh merges new lines into these
aggregates, commits them atomically with the set of processed lines, and publishes from that state.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provender.functions.amounts import total
from provender.functions.columns import all_not_null
from provender.functions.parsing import parse_as
from provender.operators.delivery import DEFAULT_SLA_DAYS, compute_order_lead_times
from provender.operators.freight import freight_by_vendor
from provender.operators.purchases import (
    PURCHASE_MEASURES,
    compute_cost_basis,
    select_purchase_measures,
)
from provender.operators.sales import SALES_MEASURES, select_sales_measures
from provender.operators.skus import aggregate_by_sku_with_description
from provender.plans.mart import Mart
from provender.plans.outputs import OUTPUTS, OutputFolder
from provender.quality.report import warn_of_problems
from provender.sources.landed import (
    MIN_ARRIVAL_ORDER,
    MISSING_HEADER,
    REJECTED_LINES_SCHEMA,
    LandedLineParser,
    is_header,
    parse_landed_sources,
)
from provender.sources.line_sets import build_line_bitmap, exclude_processed_lines
from provender.sources.saved import CommitLog
from provender.sources.schemas import (
    AMOUNT,
    LANDED_CSV_LINES_SCHEMA,
    LINE_BITMAP_SCHEMA,
    STORE_BRAND_KEY,
    SKU_KEY,
    SOURCE_SCHEMAS,
    empty_table,
)
from provender.sources.tables import Sources
from provender.toolkit.combine import salted_join, union_by_name
from provender.toolkit.filesystem import FileSystem, base_name, join
from provender.toolkit.workspace import run_concurrently, save_table, stage_to_parquet

Tables = dict[str, DataFrame]

_SAVED, _PUBLISHED = "totals", "published"


class IncrementalRefresh:
    """Maintain the outputs in a directory, storing incremental state under ``running_totals``.

    Ingestion is idempotent: each landed line counts once, regardless of batching or redelivery.
    Purchases, sales and invoices are appended. Each brand's latest valid price line is upserted into
    the price list. All landed counts for a store and brand together replace its initial closing
    count; opening stock never changes. Rerunning after an interruption completes the remaining work.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, sla_days: int = DEFAULT_SLA_DAYS
    ):
        self.outputs = OutputFolder(spark, output_dir)
        self._spark, self._sla_days = spark, sla_days
        self._log = CommitLog(spark, join(output_dir, "running_totals"))

    def is_started(self) -> bool:
        """Return whether the initial state has been committed."""
        return bool(self._log.commits())

    def start(self, sources: Sources) -> None:
        """Build the initial state from the six source tables, which later runs do not reread."""
        if self.is_started():
            raise FileExistsError(
                "The outputs have been started already; start new ones elsewhere"
            )
        mart = Mart(sources)
        totals = _aggregate_lines(sources)
        initial_row_no = {"row_no": F.lit(MIN_ARRIVAL_ORDER)}
        price_list = mart.price_list.select(
            "brand", "description", "actual_price", "volume"
        )
        self._save(
            totals
            | {
                name: totals[name].withColumns(initial_row_no)
                for name in ("purchase_sums", "sales_sums")
            }
            | {
                "price_list": price_list.withColumns(initial_row_no),
                "price_audit": mart.price_audit,
                "opening": sources.opening_stock.select("brand", "on_hand", "price"),
                "closing": _select_stock_counts(sources.closing_stock, landed=False),
                "taken": empty_table(self._spark, LINE_BITMAP_SCHEMA),
                "headers": empty_table(self._spark, LANDED_CSV_LINES_SCHEMA),
                "quarantine": empty_table(self._spark, REJECTED_LINES_SCHEMA),
            }
        )

    def take(self, landed: DataFrame) -> None:
        """Ingest unprocessed landed lines and retry those quarantined for a missing header."""
        state = self._saved()
        new_lines = stage_to_parquet(
            exclude_processed_lines(landed, state["taken"]), "fresh-lines"
        )
        if new_lines.isEmpty():
            return
        is_retryable = F.col("reason") == MISSING_HEADER
        lines = union_by_name(
            new_lines,
            state["headers"],
            state["quarantine"].filter(is_retryable).drop("reason"),
        )
        batch = parse_landed_sources(lines)
        batch.available(name for name in SOURCE_SCHEMAS if name != "begin_inventory")
        self._save(
            state
            | _merge_totals(state, _aggregate_lines(batch))
            | {
                "price_list": _upsert_price_list(state["price_list"], batch.prices),
                "closing": _apply_stock_recounts(state["closing"], batch.closing_stock),
                "taken": union_by_name(state["taken"], build_line_bitmap(new_lines)),
                "headers": lines.filter(is_header()).distinct(),
                "quarantine": union_by_name(
                    state["quarantine"].filter(~is_retryable),
                    LandedLineParser.of_all(lines).rejected(),
                ),
            }
        )

    def publish(self) -> None:
        """Publish the outputs, validation results and quarantine table, unless already up to date."""
        commits = self._log.commits()
        if any(
            c.kind == _PUBLISHED and c.number == commits[-1].number for c in commits
        ):
            return
        mart = self._mart().share("vendor_summary", "vendor_lead_time", "vendor_otif")
        metrics = mart.share("validation_figures").validation_figures
        tasks = [
            *(
                partial(self.outputs.publish, name, getattr(mart, name))
                for name in OUTPUTS
            ),
            partial(self.outputs.publish_metrics, metrics),
            partial(self.outputs.publish_report, metrics),
            partial(warn_of_problems, metrics),
            partial(
                save_table, self.quarantine(), join(self.outputs.folder, "quarantine")
            ),
        ]
        run_concurrently(self._spark, lambda task: task(), tasks)
        self._log.note(commits[-1].number, _PUBLISHED)

    def quarantine(self) -> DataFrame:
        """Return the rejected landed lines with their rejection reasons."""
        return self._saved()["quarantine"]

    def overview(self) -> DataFrame:
        """Return the published summary's main columns joined with vendor delivery metrics."""
        summary = self.outputs.read("vendor_summary").select(
            *SKU_KEY,
            *("vendor_name", "description", "purchase_price", "actual_price"),
            *(
                "total_purchase_dollars",
                "total_sales_dollars",
                "freight_cost",
                "gross_profit",
            ),
            *(
                "stock_turnover",
                "unsold_inventory_value",
                "zero_price_rows_excluded",
                "row_type",
            ),
        )
        delivery_metrics = (
            self.outputs.read("vendor_lead_time")
            .join(self.outputs.read("vendor_otif"), "vendor_number")
            .select("vendor_number", "avg_lead_time_days", "otif_rate_pct")
        )
        return salted_join(
            summary, delivery_metrics, ["vendor_number"], spread_by=["brand"]
        )

    def _mart(self) -> Mart:
        state = self._saved()
        inventory_tables = dict(
            begin_inventory=state["opening"], end_inventory=state["closing"]
        )
        mart = Mart(
            Sources.from_frames(self._spark, **inventory_tables), self._sla_days
        )
        for name in (
            "source_tallies",
            "orders",
            "monthly_sales",
            "price_list",
            "price_audit",
        ):
            mart.use(name, state[name])
        mart.use("purchases_by_sku", compute_cost_basis(state["purchase_sums"]))
        mart.use("sales_by_sku", state["sales_sums"].drop("row_no"))
        invoiced_freight = state["source_tallies"].withColumnRenamed(
            "raw_freight", "freight"
        )
        mart.use("freight_by_vendor", freight_by_vendor(invoiced_freight))
        return mart

    def _saved(self) -> Tables:
        commits = [commit for commit in self._log.commits() if commit.kind == _SAVED]
        if not commits:
            raise FileNotFoundError(
                "There are no running totals yet; start them from the sources"
            )
        paths = list(FileSystem(self._spark).children(commits[-1].path))
        tables = run_concurrently(
            self._spark, lambda path: self._spark.read.parquet(path), paths
        )
        return dict(zip(map(base_name, paths), tables))

    def _save(self, tables: Tables) -> None:
        commit_number = 1 + max(
            (commit.number for commit in self._log.commits()), default=0
        )
        with self._log.commit(commit_number, _SAVED) as commit_dir:

            def write_table(name: str) -> None:
                tables[name].write.parquet(join(commit_dir, name))

            run_concurrently(self._spark, write_table, tables)


def _aggregate_lines(sources: Sources) -> Tables:
    """Compute the aggregates that the outputs need from purchase, sale and invoice lines."""
    mart = Mart(sources)
    purchases = select_purchase_measures(sources.purchases)
    sales = select_sales_measures(sources.sales)
    return {
        "source_tallies": mart.source_tallies,
        "purchase_sums": aggregate_by_sku_with_description(
            purchases, PURCHASE_MEASURES
        ),
        "sales_sums": aggregate_by_sku_with_description(sales, SALES_MEASURES),
        "monthly_sales": mart.monthly_sales,
        "orders": mart.orders,
    }


def _merge_totals(state: Tables, batch_totals: Tables) -> Tables:
    """Merge a batch's ``_aggregate_lines`` result into the existing aggregates."""
    combined = {
        name: union_by_name(state[name], df) for name, df in batch_totals.items()
    }

    def sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(total(c).alias(c) for c in df.drop(*keys).columns)
        )

    receipts = combined["orders"].withColumnRenamed("last_receipt", "receiving_date")
    return {
        "source_tallies": sum_by_keys(
            combined["source_tallies"], "vendor_number", "vendor_name"
        ),
        "purchase_sums": aggregate_by_sku_with_description(
            combined["purchase_sums"], PURCHASE_MEASURES
        ),
        "sales_sums": aggregate_by_sku_with_description(
            combined["sales_sums"], SALES_MEASURES
        ),
        "monthly_sales": sum_by_keys(combined["monthly_sales"], *SKU_KEY, "year_month"),
        "orders": compute_order_lead_times(receipts).drop(
            "first_receipt", "first_lead_days", "line_count"
        ),
    }


def _upsert_price_list(price_list: DataFrame, new_prices: DataFrame) -> DataFrame:
    updates = new_prices.filter(all_not_null("brand", "price")).withColumns(
        {
            "actual_price": F.col("price"),
            "volume": parse_as(F.col("volume"), AMOUNT).cast("double"),
        }
    )
    price_record = F.struct("row_no", "description", "actual_price", "volume")
    return (
        price_list.unionByName(updates.select(*price_list.columns))
        .groupBy("brand")
        .agg(F.max(price_record).alias("latest"))
        .select("brand", "latest.*")
    )


def _select_stock_counts(stock: DataFrame, landed: bool) -> DataFrame:
    return stock.select(
        *STORE_BRAND_KEY, "on_hand", "price", F.lit(landed).alias("landed")
    )


def _apply_stock_recounts(closing_stock: DataFrame, new_counts: DataFrame) -> DataFrame:
    recounts = _select_stock_counts(
        new_counts.filter(all_not_null(*STORE_BRAND_KEY)), landed=True
    )
    unchanged = closing_stock.filter("NOT landed").join(
        recounts, STORE_BRAND_KEY, "left_anti"
    )
    return union_by_name(unchanged, closing_stock.filter("landed"), recounts)
