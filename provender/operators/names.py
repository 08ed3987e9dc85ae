"""Selection of a canonical name per vendor from the name variants in the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import percent
from provender.functions.columns import all_not_null, max_by_weight
from provender.functions.text import strip_to_null, strip
from provender.toolkit.combine import salted_join, union_by_name


def vendor_mentions(
    purchases: DataFrame, sales: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Union the vendor number and raw name of every row with a non-null vendor number."""
    return union_by_name(
        purchases.select("vendor_number", "vendor_name"),
        sales.select(F.col("vendor_no").alias("vendor_number"), "vendor_name"),
        invoices.select("vendor_number", "vendor_name"),
    ).filter(F.col("vendor_number").isNotNull())


def count_name_variants(mentions: DataFrame) -> DataFrame:
    """Count rows per vendor and stripped name variant, including blank names.

    Rows are aggregated first, so that each raw name is stripped once rather than once per row.
    """
    return normalize_name_counts(
        mentions.groupBy("vendor_number", "vendor_name").count()
    )


def normalize_name_counts(raw_name_counts: DataFrame) -> DataFrame:
    """Build the ``count_name_variants`` result from a row ``count`` per vendor and raw name."""
    return (
        raw_name_counts.filter(all_not_null("vendor_number", "vendor_name"))
        .groupBy("vendor_number", strip("vendor_name").alias("spelling"))
        .agg(F.sum("count").alias("spelling_rows"))
    )


def select_canonical_names(name_variants: DataFrame) -> DataFrame:
    """Select each vendor's most frequent name variant, or null if that variant is blank.

    Ties go to the variant that sorts first.
    """
    return (
        name_variants.groupBy("vendor_number")
        .agg(
            max_by_weight("spelling", "spelling_rows").alias("vendor_name"),
            F.max("spelling_rows").alias("name_rows"),
            F.count("*").alias("name_count"),
        )
        .withColumn("vendor_name", strip_to_null("vendor_name"))
    )


def name_audit(canonical_names: DataFrame) -> DataFrame:
    """Return a single row counting the named vendors and those with multiple name variants."""
    return canonical_names.agg(
        F.count("*").alias("canonical_vendor_count"),
        F.count_if(F.col("name_count") > 1).alias("vendor_name_variants_detected"),
    )


def find_noncanonical_names(name_variants: DataFrame) -> DataFrame:
    """Return the variants that differ from the canonical vendor name, for correction at source."""
    canonical_names = name_variants.groupBy("vendor_number").agg(
        max_by_weight("spelling", "spelling_rows").alias("canonical_name"),
        F.sum("spelling_rows").alias("named_rows"),
    )
    return (
        salted_join(
            name_variants, canonical_names, ["vendor_number"], ["spelling"], "inner"
        )
        .filter(F.col("spelling") != F.col("canonical_name"))
        .select(
            "vendor_number",
            "canonical_name",
            "spelling",
            "spelling_rows",
            percent("spelling_rows", "named_rows").alias("share_of_rows_pct"),
        )
    )


def join_names_to_vendors(vendors: DataFrame, canonical_names: DataFrame) -> DataFrame:
    """Join the canonical name to a vendor-level table, placing it after ``vendor_number``."""
    joined = vendors.join(
        canonical_names.select("vendor_number", "vendor_name"), "vendor_number", "left"
    )
    return joined.select(
        "vendor_number", "vendor_name", *vendors.drop("vendor_number").columns
    )


def join_names_to_skus(skus: DataFrame, canonical_names: DataFrame) -> DataFrame:
    """Join the canonical vendor name to SKU-level rows, salting the join to handle vendor skew."""
    lookup = canonical_names.select("vendor_number", "vendor_name")
    return salted_join(skus, lookup, ["vendor_number"], spread_by=["brand"])
