"""Vendor and SKU profitability, computed from the summary rows that have a cost basis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.amounts import (
    cents,
    exact_product,
    percent,
    safe_divide,
    round_half_up,
    deterministic_sum,
    total,
)
from provender.functions.columns import first_match
from provender.operators.summary import MATCHED, SALES_ONLY, has_cost_basis
from provender.operators.terms import get_latest_quotes
from provender.sources.schemas import SKU_KEY
from provender.toolkit.ordered import top_n_with_rank, with_rank, with_ntile

# Minimum margin percentage for each tier. Anything lower is a negative margin.
MARGIN_TIERS = {
    "High margin (≥30%)": 30,
    "Healthy margin (20–30%)": 20,
    "Low margin (0–20%)": 0,
}
NEGATIVE_MARGIN = "Negative margin"
# Annual sales above which a loss is worth acting on.
MATERIAL_SALES_THRESHOLD = 50_000


def vendor_profit_ranking(summary: DataFrame, top: int = 15) -> DataFrame:
    """Rank the top vendors by gross profit on sold SKUs. Vendors that share a name are merged."""
    vendor_totals = (
        _filter_matched_skus(summary)
        .groupBy("vendor_name")
        .agg(
            cents(total("total_sales_dollars")).alias("total_sales"),
            cents(total("total_purchase_dollars")).alias("total_purchase"),
            cents(total("gross_profit")).alias("gross_profit"),
        )
    )
    top_vendors = top_n_with_rank(
        vendor_totals,
        top,
        F.desc("gross_profit"),
        [F.asc_nulls_last("vendor_name")],
        "gp_rank",
    )
    margin = percent("gross_profit", "total_sales")
    tier_rules = [
        (margin >= min_margin, name) for name, min_margin in MARGIN_TIERS.items()
    ]
    tier = first_match(tier_rules, NEGATIVE_MARGIN)
    return top_vendors.select(
        *vendor_totals.columns,
        round_half_up(margin, 2).alias("margin_pct"),
        "gp_rank",
        tier.alias("margin_tier"),
    )


def loss_making_skus(
    summary: DataFrame,
    min_sales: float = MATERIAL_SALES_THRESHOLD,
    top: int | None = 10,
) -> DataFrame:
    """Rank loss-making SKUs with material sales by worst margin. Return all if ``top`` is None.

    Margins of -100% or less are excluded because they reflect forward buying, not pricing.
    """
    margin = F.col("profit_margin")
    loss_skus = _filter_loss_making_skus(summary, min_sales)
    if top is None:
        ranked = with_rank(
            loss_skus, "profit_margin", SKU_KEY, "worst_margin_rank"
        ).orderBy(margin, *SKU_KEY)
    else:
        ranked = top_n_with_rank(
            loss_skus, top, margin.asc(), SKU_KEY, "worst_margin_rank"
        )
    return ranked.select(
        "vendor_number",
        "vendor_name",
        "brand",
        "description",
        cents("total_sales_dollars").alias("annual_sales"),
        cents("total_purchase_dollars").alias("annual_cost"),
        cents("gross_profit").alias("gross_profit"),
        round_half_up(margin, 2).alias("margin_pct"),
        "worst_margin_rank",
    )


def loss_recovery_plan(
    summary: DataFrame, quotes: DataFrame, min_sales: float = MATERIAL_SALES_THRESHOLD
) -> DataFrame:
    """Break down the loss of each material loss-making SKU and recommend an action.

    ``price_effect`` is the profit on units sold and ``stock_effect`` is the cost of excess units
    purchased; they sum to gross profit. The action is ``buy_less`` if the SKU sells at or above
    cost, ``renegotiate`` if any vendor quotes a unit cost at which it would break even, and
    ``reprice`` otherwise.
    """
    revenue = F.col("total_sales_dollars")
    units_sold = F.col("total_sales_quantity")
    cost = F.col("total_purchase_dollars")
    units_bought = F.col("total_purchase_quantity")
    best_quotes = (
        get_latest_quotes(quotes)
        .groupBy("brand")
        .agg(F.min("unit_cost").alias("best_quote"))
    )
    action_rules = [
        (
            exact_product(revenue, units_bought) >= exact_product(cost, units_sold),
            "buy_less",
        ),
        (
            exact_product("best_quote", units_bought)
            <= exact_product(revenue, F.lit(1)),
            "renegotiate",
        ),
    ]
    avg_price = safe_divide(revenue, units_sold)
    unit_cost = F.col("purchase_price")
    return (
        _filter_loss_making_skus(summary, min_sales)
        .filter((units_sold > 0) & (units_bought > 0))
        .join(best_quotes, "brand", "left")
        .select(
            *SKU_KEY,
            avg_price.alias("average_price"),
            unit_cost,
            ((avg_price - unit_cost) * units_sold).alias("price_effect"),
            ((units_sold - units_bought) * unit_cost).alias("stock_effect"),
            safe_divide(cost, units_sold).alias("break_even_price"),
            safe_divide(revenue, units_bought).alias("break_even_cost"),
            "best_quote",
            first_match(action_rules, "reprice").alias("action"),
        )
    )


def margin_quartiles(summary: DataFrame, tiles: int = 4) -> DataFrame:
    """Summarize SKUs with margins from -100% to 100% in equal-sized buckets, lowest first."""
    margin = F.col("profit_margin")
    in_range_skus = (
        _filter_matched_skus(summary)
        .filter(margin.between(-100, 100))
        .select(margin, *SKU_KEY)
    )
    return (
        with_ntile(in_range_skus, [margin, *SKU_KEY], tiles, "quartile")
        .groupBy("quartile")
        .agg(
            F.count("*").alias("sku_count"),
            round_half_up(F.min(margin), 1).alias("min_margin_pct"),
            round_half_up(
                deterministic_sum(margin).cast("double") / F.count("*"), 1
            ).alias("avg_margin_pct"),
            round_half_up(F.max(margin), 1).alias("max_margin_pct"),
        )
        .orderBy("quartile")
    )


def portfolio_margin(summary: DataFrame) -> DataFrame:
    """Return a single row with the overall margin of all SKUs that were both bought and sold."""
    return _filter_matched_skus(summary).agg(
        F.count("*").alias("sku_count"),
        total("total_sales_dollars").alias("total_sales"),
        total("total_purchase_dollars").alias("total_purchase"),
        total("gross_profit").alias("gross_profit"),
        percent(total("gross_profit"), total("total_sales_dollars")).alias(
            "margin_pct"
        ),
    )


def top_profit_skus(summary: DataFrame, top: int = 5) -> DataFrame:
    """Return the SKUs with the highest gross profit, numbered from 1."""
    sort_keys = [F.desc("gross_profit"), *SKU_KEY]
    top_skus = summary.filter(has_cost_basis()).orderBy(*sort_keys).limit(top)
    return top_skus.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("profit_position"),
        "vendor_number",
        "vendor_name",
        "brand",
        "description",
        "total_sales_dollars",
        "total_purchase_dollars",
        "gross_profit",
        "profit_margin",
    )


def sales_only_skus(summary: DataFrame) -> DataFrame:
    """Return SKUs with sales but no priced purchase. Their revenue is excluded from margins."""
    return summary.filter(F.col("row_type") == SALES_ONLY).select(
        "vendor_number",
        "vendor_name",
        "brand",
        "description",
        "actual_price",
        "total_sales_quantity",
        "total_sales_dollars",
    )


def _filter_loss_making_skus(summary: DataFrame, min_sales: float) -> DataFrame:
    is_material = has_cost_basis() & (F.col("total_sales_dollars") > min_sales)
    return summary.filter(
        is_material & (F.col("profit_margin") > -100) & (F.col("profit_margin") < 0)
    )


def _filter_matched_skus(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("row_type") == MATCHED)
