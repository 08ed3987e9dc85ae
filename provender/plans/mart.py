"""Define the data mart's derived tables and their lineage from the sources."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provender.functions.amounts import total
from provender.operators import (
    delivery,
    freight,
    inventory,
    names,
    prices,
    purchases,
    sales,
    summary,
)
from provender.quality import metrics, reconciliation
from provender.sources.schemas import (
    INVENTORY_SCHEMA,
    SKU_KEY,
    SOURCE_SCHEMAS,
    empty_table,
)
from provender.sources.tables import Sources
from provender.toolkit.combine import broadcast_or_salted_join, union_by_name
from provender.toolkit.filesystem import join
from provender.toolkit.workspace import (
    checkpoint,
    run_concurrently,
    new_staging_path,
    save_table,
)

log = logging.getLogger(__name__)


class Mart:
    """Derived tables for one set of sources, each exposed as a lazy DataFrame.

    Once a table is saved or restored, downstream tables that are first accessed afterwards read
    the materialized copy instead of recomputing it from the sources.
    """

    def __init__(self, sources: Sources, sla_days: int = delivery.DEFAULT_SLA_DAYS):
        self.sources = sources
        self.sla_days = sla_days
        self._saved: set[str] = set()

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        source_dir: str,
        sla_days: int = delivery.DEFAULT_SLA_DAYS,
    ) -> Mart:
        """Create a mart from a directory of source tables."""
        return cls(Sources.in_folder(spark, source_dir), sla_days)

    def save(self, table_names: Sequence[str], base_dir: str) -> None:
        """Compute the named tables concurrently and write each to ``<base_dir>/<name>``."""
        dfs_by_name = {name: getattr(self, name) for name in table_names}

        def materialize_table(name: str) -> None:
            self.use(name, save_table(dfs_by_name[name], join(base_dir, name)))

        run_concurrently(self.sources.spark, materialize_table, dfs_by_name)

    def restore(self, table_names: Sequence[str], base_dir: str) -> None:
        """Load the named tables from Parquet files written by an earlier run."""
        for name in table_names:
            self.use(name, self.sources.spark.read.parquet(join(base_dir, name)))

    def use(self, name: str, df: DataFrame) -> None:
        """Register a precomputed DataFrame as the named table."""
        setattr(self, name, df)
        self._saved.add(name)

    def share(self, *table_names: str) -> Mart:
        """Materialize tables in the staging directory so a job does not recompute them."""
        self.save(table_names, new_staging_path(self.sources.spark, "mart"))
        return self

    def with_text(self, skus_df: DataFrame) -> DataFrame:
        """Populate the summary's vendor name and description for SKUs that have a cost basis.

        Only lines for the given SKUs are aggregated, and sales descriptions are not read.
        """
        skus_df = checkpoint(skus_df)

        def semi_join_skus(df: DataFrame, *join_keys: str) -> DataFrame:
            return broadcast_or_salted_join(
                df,
                skus_df.select(*join_keys).distinct(),
                join_keys,
                ["row_no"],
                "left_semi",
            )

        sources = self.sources
        sku_purchases_df = purchases.purchases_by_sku(
            semi_join_skus(sources.purchases, *SKU_KEY)
        )
        described_df = skus_df.drop("vendor_name", "description").join(
            sku_purchases_df.select(*SKU_KEY, "description"), SKU_KEY, "left"
        )
        price_list_df = prices.dedup_price_list(semi_join_skus(sources.prices, "brand"))
        priced_df = prices.with_list_prices(described_df, price_list_df)
        return names.join_names_to_skus(priced_df, self.vendor_name_map).select(
            *skus_df.columns
        )

    @cached_property
    def source_tallies(self) -> DataFrame:
        """Row counts and raw totals per raw vendor name; feeds the name map and audits once saved."""
        aggregate_dfs = (
            self.sources.table(source)
            .withColumnRenamed("vendor_no", "vendor_number")
            .groupBy("vendor_number", "vendor_name")
            .agg(F.count("*").alias("count"), *_raw_total_aggregates(source))
            for source in ("purchases", "store_sales", "vendor_invoice")
        )
        return union_by_name(*aggregate_dfs)

    def _audit(self, source: str) -> DataFrame:
        """Compute a source's raw totals from ``source_tallies`` if saved, else from the source."""
        agg_exprs = _raw_total_aggregates(source)
        if "source_tallies" not in self._saved:
            return self.sources.table(source).agg(*agg_exprs)
        columns = (
            empty_table(self.sources.spark, SOURCE_SCHEMAS[source])
            .agg(*agg_exprs)
            .columns
        )
        return self.source_tallies.agg(*(total(name).alias(name) for name in columns))

    @cached_property
    def vendor_mentions(self) -> DataFrame:
        """Vendor number and name pairs from purchases, sales and invoices."""
        sources = self.sources
        return names.vendor_mentions(sources.purchases, sources.sales, sources.invoices)

    @cached_property
    def vendor_name_map(self) -> DataFrame:
        """One canonical name per vendor."""
        if "source_tallies" in self._saved:
            return names.select_canonical_names(
                names.normalize_name_counts(self.source_tallies)
            )
        return names.select_canonical_names(
            names.count_name_variants(self.vendor_mentions)
        )

    @cached_property
    def name_audit(self) -> DataFrame:
        """Counts of all vendors and of vendors with multiple name variants."""
        return names.name_audit(self.vendor_name_map)

    @cached_property
    def price_list(self) -> DataFrame:
        """One list price per brand."""
        return prices.dedup_price_list(self.sources.prices)

    @cached_property
    def price_audit(self) -> DataFrame:
        """Counts of unparseable volumes and duplicate brands in the exported price list."""
        return prices.audit_price_list(self.sources.prices)

    @cached_property
    def purchases_by_sku(self) -> DataFrame:
        """Purchase totals and description per SKU."""
        return purchases.purchases_by_sku(self.sources.purchases)

    @property
    def purchase_totals(self) -> DataFrame:
        """Purchase totals per SKU without text columns, reusing ``purchases_by_sku`` if saved."""
        if "purchases_by_sku" in self._saved:
            return self.purchases_by_sku.drop("description")
        return purchases.purchase_totals(self.sources.purchases)

    @cached_property
    def purchase_audit(self) -> DataFrame:
        """The count of unpriced purchase lines and the raw purchase total."""
        return self._audit("purchases")

    @cached_property
    def orders(self) -> DataFrame:
        """Dates and lead times per order."""
        return delivery.compute_order_lead_times(self.sources.purchases)

    @cached_property
    def sales_by_sku(self) -> DataFrame:
        """Sales totals and description per SKU."""
        return sales.sales_by_sku(self.sources.sales)

    @cached_property
    def monthly_sales(self) -> DataFrame:
        """Sales per SKU and month."""
        return sales.monthly_sales(self.sources.sales)

    @cached_property
    def sales_audit(self) -> DataFrame:
        """The raw sales total."""
        return self._audit("store_sales")

    @cached_property
    def freight_by_vendor(self) -> DataFrame:
        """Freight billed per vendor."""
        return freight.freight_by_vendor(self.sources.invoices)

    @cached_property
    def freight_pools(self) -> DataFrame:
        """Freight cost per vendor and the purchase dollars it is allocated across."""
        return freight.freight_pools(self.purchase_totals, self.freight_by_vendor)

    @cached_property
    def freight_audit(self) -> DataFrame:
        """The raw freight total."""
        return self._audit("vendor_invoice")

    @cached_property
    def average_inventory(self) -> DataFrame:
        """Average inventory value per brand; empty if either inventory snapshot is missing."""
        sources = self.sources
        if sources.has("begin_inventory") and sources.has("end_inventory"):
            return inventory.average_inventory(
                sources.opening_stock, sources.closing_stock
            )
        log.warning(
            "The opening or closing stock count is missing: stock_turnover will be null"
        )
        empty_inventory_df = empty_table(sources.spark, INVENTORY_SCHEMA)
        return inventory.average_inventory(empty_inventory_df, empty_inventory_df)

    @cached_property
    def inventory_allocation(self) -> DataFrame:
        """Average inventory value allocated to each SKU."""
        return inventory.allocate_inventory(
            self.purchase_totals, self.average_inventory
        )

    @cached_property
    def inventory_audit(self) -> DataFrame:
        """The count of brands in inventory with no matching vendor."""
        return inventory.inventory_audit(self.average_inventory, self.purchase_totals)

    @cached_property
    def sku_profit(self) -> DataFrame:
        """The non-text summary columns that depend only on purchases and sales."""
        return summary.sku_profit(
            self.purchase_totals, sales.aggregate_sales_totals(self.sources.sales)
        )

    @cached_property
    def unnamed_sku_profit(self) -> DataFrame:
        """``sku_profit`` with null text columns, for filtering SKUs before calling ``with_text``."""
        null_string = F.lit(None).cast("string")
        return self.sku_profit.withColumns(
            {"vendor_name": null_string, "description": null_string}
        )

    @cached_property
    def named_sku_profit(self) -> DataFrame:
        """``sku_profit`` with vendor names, for vendor-level analyses."""
        return names.join_names_to_skus(self.sku_profit, self.vendor_name_map)

    @cached_property
    def described_sku_profit(self) -> DataFrame:
        """The summary without freight and stock turnover, for product-level analyses."""
        skus_df = summary.compute_sku_profit_with_list_prices(
            self.purchases_by_sku, self.sales_by_sku, self.price_list
        )
        return names.join_names_to_skus(skus_df, self.vendor_name_map)

    @cached_property
    def vendor_summary(self) -> DataFrame:
        """The main output table, with all metrics for every SKU."""
        return summary.vendor_summary(
            self.purchases_by_sku,
            self.sales_by_sku,
            self.vendor_name_map,
            self.price_list,
            self.freight_pools,
            self.average_inventory,
        )

    @cached_property
    def vendor_lead_time(self) -> DataFrame:
        """Lead time statistics per vendor, with vendor names."""
        return names.join_names_to_vendors(
            delivery.compute_lead_time_statistics(self.orders), self.vendor_name_map
        )

    @cached_property
    def vendor_otif(self) -> DataFrame:
        """On-time rate and reliability tier per vendor, with vendor names."""
        rates_df = delivery.compute_on_time_rates(self.orders, self.sla_days)
        return names.join_names_to_vendors(rates_df, self.vendor_name_map)

    @cached_property
    def vendor_sales_monthly(self) -> DataFrame:
        """Sales per SKU and month, with vendor names."""
        return names.join_names_to_skus(
            self.monthly_sales.drop("sale_rows"), self.vendor_name_map
        )

    @cached_property
    def validation_figures(self) -> DataFrame:
        """A single row of metrics used to write the metrics file and the validation report."""
        return metrics.validation_figures(
            self.vendor_summary,
            self.vendor_lead_time,
            self.vendor_otif,
            audits=[
                self.name_audit,
                self.price_audit,
                self.purchase_audit,
                self.sales_audit,
                self.freight_audit,
                self.inventory_audit,
                delivery.audit_order_lead_times(self.orders),
            ],
        )


def _raw_total_aggregates(source: str) -> list[Column]:
    return {
        "purchases": [
            purchases.unpriced_line_count(),
            reconciliation.raw_purchase_total(),
        ],
        "store_sales": [reconciliation.raw_sales_total()],
        "vendor_invoice": [reconciliation.raw_freight_total()],
    }[source]
