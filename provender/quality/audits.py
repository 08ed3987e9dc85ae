"""Read-only data quality audits of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import total
from provender.functions.columns import all_not_null, first_match
from provender.functions.text import strip_to_null
from provender.operators.purchases import is_cost_line
from provender.sources.schemas import SKU_KEY
from provender.toolkit.combine import (
    LARGE_LOOKUP_SALTS,
    salted_join,
    broadcast_or_salted_join,
    union_by_name,
)
from provender.toolkit.ordered import running_totals
from provender.toolkit.workspace import checkpoint

# Expected format: <store>_<CITY>_<brand>
_INVENTORY_ID_PATTERN = r"\A[0-9]++_[^_]++_[0-9]++\z"


def summarize_unpriced_lines(purchases: DataFrame) -> DataFrame:
    """Summarize the unpriced lines excluded from the cost basis per SKU, including null keys."""
    is_excluded = ~is_cost_line()
    return (
        purchases.groupBy(*SKU_KEY)
        .agg(
            F.count_if(is_excluded).alias("excluded_rows"),
            F.count_if(F.col("purchase_price").isNull()).alias("null_price_rows"),
            total("quantity", where=is_excluded).alias("excluded_quantity"),
            total("dollars", where=is_excluded).alias("excluded_dollars"),
            F.bool_or(~is_excluded & all_not_null(*SKU_KEY)).alias("has_cost_basis"),
        )
        .filter(F.col("excluded_rows") > 0)
    )


def classify_inventory_ids(df: DataFrame) -> DataFrame:
    """Count inventory IDs per store as valid, missing, malformed or mismatched on store or brand."""
    inventory_id = F.col("inventory_id")
    is_consistent = (
        F.substring_index(inventory_id, "_", 1) == F.col("store").cast("string")
    ) & (F.substring_index(inventory_id, "_", -1) == F.col("brand").cast("string"))
    status = first_match(
        [
            (inventory_id.isNull(), "missing"),
            (~inventory_id.rlike(_INVENTORY_ID_PATTERN), "malformed"),
            (is_consistent, "valid"),
        ],
        "mismatched",
    )
    counts = [
        F.count_if(F.col("verdict") == name).alias(f"{name}_rows")
        for name in ("valid", "missing", "malformed", "mismatched")
    ]
    return df.select("store", status.alias("verdict")).groupBy("store").agg(*counts)


def find_description_conflicts(
    purchases: DataFrame, sales: DataFrame, price_list: DataFrame
) -> DataFrame:
    """Return brand descriptions that differ from the price list, with their Levenshtein distance."""
    counts = [total(name).alias(name) for name in ("purchase_rows", "sale_rows")]
    description_counts = (
        union_by_name(
            purchases.select("brand", "description", F.lit(1).alias("purchase_rows")),
            sales.select("brand", "description", F.lit(1).alias("sale_rows")),
        )
        .groupBy("brand", "description")
        .agg(*counts)
        .groupBy("brand", strip_to_null("description").alias("description"))
        .agg(*counts)
        .filter(all_not_null("brand", "description"))
    )
    listed_descriptions = price_list.select(
        "brand", F.col("description").alias("listed_description")
    )
    return (
        salted_join(
            description_counts,
            listed_descriptions,
            ["brand"],
            ["description"],
            salts=LARGE_LOOKUP_SALTS,
        )
        .filter(~F.col("description").eqNullSafe(F.col("listed_description")))
        .select(
            "brand",
            "description",
            "listed_description",
            "purchase_rows",
            "sale_rows",
            F.levenshtein("description", "listed_description").alias("edit_distance"),
        )
    )


def find_duplicate_rows(df: DataFrame, amount_col: str) -> DataFrame:
    """Return rows that duplicate an earlier row, ignoring ``row_no``, with their occurrence number.

    Candidates are selected by a 64-bit row hash. Only those are then compared on full row content,
    so hash collisions cannot produce false positives.
    """
    content = F.struct(*df.drop("row_no").columns)
    hashed = df.select(
        "row_no", content.alias("content"), F.xxhash64(content).alias("hash")
    )
    duplicate_hashes = (
        hashed.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    candidates = broadcast_or_salted_join(
        hashed, duplicate_hashes, ["hash"], spread_by=["row_no"], how="left_semi"
    )
    numbered = running_totals(
        checkpoint(candidates),
        order_by=["row_no"],
        amounts={"copy_number": F.lit(1)},
        within=["hash", "content"],
        lows={"first_row_no": "row_no"},
    )
    return numbered.filter(F.col("copy_number") > 1).select(
        "row_no",
        "first_row_no",
        "copy_number",
        F.col("content")[amount_col].alias("amount"),
    )
