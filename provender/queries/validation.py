"""Jobs that validate outputs against the sources and audit source data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provender.operators import inventory
from provender.operators.freight import with_freight
from provender.operators.names import count_name_variants, find_noncanonical_names
from provender.plans.mart import Mart
from provender.plans.outputs import OutputFolder
from provender.quality import audits, integrity, metrics, reconciliation, rule_checks
from provender.quality.report import build_report_rows
from provender.queries.job import job, resolve_output_dir
from provender.sources.schemas import AMOUNT_COLUMNS
from provender.sources.tables import Sources
from provender.toolkit.combine import cross_join_single_rows, union_by_name
from provender.toolkit.workspace import checkpoint, run_concurrently


@job
def validation_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the reconciliation, profiling and data quality metrics as one JSON object."""
    publisher = OutputFolder(spark, resolve_output_dir(spark, output_dir))
    return publisher.publish_metrics(_compute_validation_metrics(spark, data_dir))


@job
def validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the validation report as text and return its metrics by section."""
    metrics_df = checkpoint(_compute_validation_metrics(spark, data_dir))
    OutputFolder(spark, resolve_output_dir(spark, output_dir)).publish_report(
        metrics_df
    )
    return build_report_rows(metrics_df)


@job
def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the summary's purchase, sales and freight dollars with the source totals."""
    mart = Mart.in_folder(spark, data_dir)
    skus = with_freight(mart.sku_profit, mart.freight_pools)
    totals = cross_join_single_rows(
        skus.agg(*reconciliation.summary_totals()),
        mart.purchase_audit,
        mart.sales_audit,
        mart.freight_audit,
    )
    return reconciliation.reconcile(totals)


@job
def summary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the summary's row types, duplicate keys, margin signs and outliers."""
    return metrics.profile_summary(Mart.in_folder(spark, data_dir).sku_profit)


@job
def integrity_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the summary and monthly sales, then run integrity checks on the written files."""
    mart = Mart.in_folder(spark, data_dir).share("vendor_name_map", "purchases_by_sku")
    publisher = OutputFolder(spark, resolve_output_dir(spark, output_dir))
    tables = {
        name: getattr(mart, name) for name in ("vendor_summary", "vendor_sales_monthly")
    }
    run_concurrently(spark, lambda name: publisher.publish(name, tables[name]), tables)
    return integrity.integrity_checks(mart.sources, *map(publisher.read, tables))


@job
def vendor_name_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's name under the three naming rules and whether they agree."""
    mart = Mart.in_folder(spark, data_dir)
    return rule_checks.compare_name_rules(mart.sources.purchases, mart.vendor_name_map)


@job
def sql_layer_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vendor's spend and lead time under the rebuild and SQL analysis rules."""
    return rule_checks.compare_spend_and_lead_rules(
        Sources.in_folder(spark, data_dir).purchases
    )


@job
def vendor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-canonical variants of each vendor's name."""
    return find_noncanonical_names(
        count_name_variants(Mart.in_folder(spark, data_dir).vendor_mentions)
    )


@job
def price_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable volumes in the price list and check for duplicate brands."""
    return Mart.in_folder(spark, data_dir).price_audit


@job
def unmatched_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stocked brands with no priced purchase, whose value is not allocated to any vendor."""
    mart = Mart.in_folder(spark, data_dir)
    return inventory.find_unmatched_inventory(
        mart.average_inventory, mart.purchase_totals
    )


@job
def zero_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the purchase lines that are excluded because they have no price."""
    return audits.summarize_unpriced_lines(Sources.in_folder(spark, data_dir).purchases)


@job
def inventory_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed and inconsistent inventory IDs per source and store."""
    sources = Sources.in_folder(spark, data_dir)
    names = ("purchases", "store_sales", "begin_inventory", "end_inventory")
    return union_by_name(
        *(
            _with_source_name(name, audits.classify_inventory_ids(sources.table(name)))
            for name in names
        )
    )


@job
def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions in purchases and sales that do not match the price list."""
    mart = Mart.in_folder(spark, data_dir)
    return audits.find_description_conflicts(
        mart.sources.purchases, mart.sources.sales, mart.price_list
    )


@job
def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate sales, purchase and invoice rows with their dollar amounts."""
    sources = Sources.in_folder(spark, data_dir)

    def find_duplicates(name: str) -> DataFrame:
        return _with_source_name(
            name, audits.find_duplicate_rows(sources.table(name), AMOUNT_COLUMNS[name])
        )

    return union_by_name(
        *run_concurrently(
            spark, find_duplicates, ("store_sales", "purchases", "vendor_invoice")
        )
    )


def _compute_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_tables = (
        "source_tallies",
        "purchases_by_sku",
        "sales_by_sku",
        "orders",
        "average_inventory",
    )
    return Mart.in_folder(spark, data_dir).share(*shared_tables).validation_figures


def _with_source_name(source_name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(source_name).alias("source_name"), "*")
