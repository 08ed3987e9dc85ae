"""Sample by vendor so that purchases, sales and freight stay consistent across tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import total
from provender.operators.names import vendor_mentions
from provender.operators.sampling import sample_vendors
from provender.sources.tables import Sources
from provender.toolkit.combine import broadcast_or_salted_join, union_by_name
from provender.toolkit.filesystem import join
from provender.toolkit.workspace import checkpoint, run_concurrently

_VENDOR_KEYS = {
    "purchases": "vendor_number",
    "store_sales": "vendor_no",
    "vendor_invoice": "vendor_number",
}


def write_vendor_sample(
    sources: Sources, output_dir: str, one_in: int = 10, seed: int = 0
) -> Sources:
    """Write all rows for one in every ``one_in`` vendors and return them as source tables.

    The sampled tables use the same names as the full ones, so ``output_dir`` must not already
    contain them.
    """
    mentions = vendor_mentions(sources.purchases, sources.sales, sources.invoices)
    sampled_vendors = checkpoint(sample_vendors(mentions, one_in, seed))

    def write_table(table: str) -> None:
        df = sources.table(table)
        join_key = _VENDOR_KEYS[table]
        sample = broadcast_or_salted_join(
            df,
            sampled_vendors.toDF(join_key),
            [join_key],
            spread_by=["row_no"],
            how="left_semi",
        )
        sample.select(*df.columns).write.parquet(join(output_dir, f"{table}.parquet"))

    run_concurrently(sources.spark, write_table, _VENDOR_KEYS)
    return Sources.in_folder(sources.spark, output_dir)


def compute_vendor_control_totals(sources: Sources) -> DataFrame:
    """Compute per-vendor row counts, sales and freight, which must match in sample and full data."""
    row_marker = F.lit(1)
    combined = union_by_name(
        sources.purchases.select("vendor_number", row_marker.alias("purchase_rows")),
        sources.sales.select(
            F.col("vendor_no").alias("vendor_number"),
            row_marker.alias("sale_rows"),
            "sales_dollars",
        ),
        sources.invoices.select(
            "vendor_number", row_marker.alias("invoice_rows"), "freight"
        ),
    )
    return combined.groupBy("vendor_number").agg(
        *(
            F.count(name).alias(name)
            for name in ("purchase_rows", "sale_rows", "invoice_rows")
        ),
        total("sales_dollars").alias("sales_dollars"),
        total("freight").alias("freight_cost"),
    )
