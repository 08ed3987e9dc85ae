"""Clearance recommendations for unsold stock: markdown, return to vendor or no action."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.amounts import (
    cents,
    clamp,
    zero_if_null,
    ratio,
    round_half_up,
    total,
)
from provender.functions.columns import first_match
from provender.operators.prices import with_list_prices
from provender.operators.sales import select_sku_sales, is_recent_sale, resolve_year_end
from provender.operators.terms import get_latest_terms
from provender.sources.schemas import SKU_KEY
from provender.toolkit.combine import salted_join

MARKDOWN = "markdown"
RETURN_TO_VENDOR = "return_to_vendor"
NO_ACTION = "no_action"
STOP_ORDERING = "stop_ordering"


@dataclass(frozen=True)
class ClearancePolicy:
    """Commercial assumptions for a clearance plan that are not available in the source exports."""

    # Stock that sells within this many weeks at the recent sales velocity is not excess.
    horizon_weeks: int = 8
    recent_weeks: int = 13
    # Default price elasticity of demand, for brands without a negative fitted elasticity.
    elasticity: float = -2.5
    deepest_markdown_pct: int = 40
    markdown_step_pct: int = 5
    # Defaults for vendors without terms: fee as a % of cost, and returnable % of a SKU's purchases.
    restocking_fee_pct: float = 15
    return_limit_pct: float = 100
    # Minimum excess stock value, at cost, that is worth acting on.
    smallest_excess_dollars: float = 50
    # Minimum return value that vendors accept.
    smallest_return_dollars: float = 250


def clearance_plan(
    purchased: DataFrame,
    sales: DataFrame,
    price_list: DataFrame,
    closing_stock: DataFrame,
    policy: ClearancePolicy = ClearancePolicy(),
    year: int | None = None,
    elasticities: DataFrame | None = None,
    terms: DataFrame | None = None,
) -> DataFrame:
    """Return one recommendation per SKU with more units purchased than sold, as of year end.

    A markdown is just deep enough to clear the stock within the horizon, and a return covers as
    much of the excess as the vendor accepts. The feasible option that yields more cash is chosen.
    Any remaining excess gets a ``follow_up``: return it if possible, otherwise stop ordering the
    SKU. ``capital_freed`` is the cost of all units cleared early. ``year`` defaults to the year
    with the most sales. Fitted ``elasticities`` by brand and vendor ``terms`` override the policy
    defaults.
    """
    sales_velocity = _compute_sales_velocity(
        sales, resolve_year_end(sales, policy.recent_weeks, year), policy.recent_weeks
    )
    positions = _build_unsold_positions(
        purchased, sales_velocity, price_list, closing_stock
    )
    options = _with_clearance_options(
        _with_elasticity_and_return_terms(positions, policy, elasticities, terms),
        policy,
    )
    excess_value = F.col("excess_units") * F.col("unit_cost")
    can_mark_down = zero_if_null("markdown_cash") > 0
    can_return = F.col("return_cash") > 0
    markdown_pays_more = F.col("markdown_cash") >= F.col("return_cash")
    rules = [
        (F.col("unit_cost") <= 0, NO_ACTION, "has no positive cost"),
        (F.col("stock_units") == 0, NO_ACTION, "is not in the closing count"),
        (F.col("excess_units") == 0, NO_ACTION, "sells through at the recent pace"),
        (
            excess_value < policy.smallest_excess_dollars,
            NO_ACTION,
            "has too little excess",
        ),
        (can_mark_down & ~can_return, MARKDOWN, "cannot be returned"),
        (
            can_return & ~can_mark_down,
            RETURN_TO_VENDOR,
            "has no demand that a markdown would pay for",
        ),
        (can_return & markdown_pays_more, MARKDOWN, "brings more than a return"),
        (can_return, RETURN_TO_VENDOR, "brings more than a markdown"),
    ]
    recommendations = options.withColumns(
        {
            "action": first_match(
                [(condition, action) for condition, action, _ in rules], NO_ACTION
            ),
            "reason": first_match(
                [(condition, reason) for condition, _, reason in rules],
                "cannot be returned, and a markdown would not pay",
            ),
        }
    )
    is_markdown = F.col("action") == MARKDOWN
    is_return = F.col("action") == RETURN_TO_VENDOR

    def select_by_action(markdown_col: str, return_col: str) -> Column:
        return zero_if_null(
            F.when(is_markdown, F.col(markdown_col)).when(is_return, F.col(return_col))
        )

    remaining_units = F.col("excess_units") - select_by_action(
        "markdown_units", "return_units"
    )
    follow_up_units = F.col("then_returned")
    recommendations = recommendations.withColumn(
        "left_units", remaining_units
    ).withColumn(
        "then_returned",
        zero_if_null(
            F.when(is_markdown, _returnable_units(F.col("left_units"), policy))
        ),
    )
    units_cleared = select_by_action("markdown_units", "return_units") + follow_up_units
    extra_cash = select_by_action(
        "markdown_cash", "return_cash"
    ) + follow_up_units * F.col("refund")
    follow_up = F.when(follow_up_units > 0, RETURN_TO_VENDOR).when(
        F.col("left_units") > 0, STOP_ORDERING
    )
    return recommendations.select(
        *SKU_KEY,
        "description",
        "unsold_units",
        "stock_units",
        "unit_cost",
        "selling_price",
        round_half_up(ratio("stock_units", "weekly_units"), 1).alias("weeks_of_cover"),
        "excess_units",
        "action",
        "reason",
        F.when(is_markdown, F.col("markdown_pct")).alias("markdown_pct"),
        follow_up.alias("follow_up"),
        F.least(units_cleared, "excess_units").alias("units_cleared"),
        cents(units_cleared * F.col("unit_cost")).alias("capital_freed"),
        cents(extra_cash).alias("extra_cash"),
    )


def _compute_sales_velocity(
    sales: DataFrame, end_date: date | None, recent_weeks: int
) -> DataFrame:
    """Compute total units sold, average selling price and recent units per week for each SKU."""
    is_recent = is_recent_sale(end_date, recent_weeks)
    recent_units = F.greatest(total("sales_quantity", where=is_recent), F.lit(0.0))
    return (
        select_sku_sales(sales)
        .groupBy(*SKU_KEY)
        .agg(
            total("sales_quantity").alias("sold_units"),
            ratio(total("sales_dollars"), total("sales_quantity")).alias(
                "realised_price"
            ),
            (recent_units / recent_weeks).alias("weekly_units"),
        )
    )


def _build_unsold_positions(
    purchased: DataFrame,
    sales_velocity: DataFrame,
    price_list: DataFrame,
    closing_stock: DataFrame,
) -> DataFrame:
    """Return unsold SKUs with their sales velocity and the units confirmed by the closing count."""
    stock_by_brand = closing_stock.groupBy("brand").agg(
        total("on_hand").alias("counted_units")
    )
    unsold_units = (F.col("total_purchase_quantity") - zero_if_null("sold_units")).cast(
        "double"
    )
    # Stock counts have no vendor, so allocate a brand's stock to vendors pro rata by unsold units.
    brand_unsold_units = F.sum("unsold_units").over(Window.partitionBy("brand"))
    confirmed_ratio = ratio(zero_if_null("counted_units"), brand_unsold_units)
    unsold_skus = purchased.join(sales_velocity, SKU_KEY, "left").withColumn(
        "unsold_units", unsold_units
    )
    return (
        with_list_prices(unsold_skus.filter(F.col("unsold_units") > 0), price_list)
        .join(stock_by_brand, "brand", "left")
        .select(
            *SKU_KEY,
            "description",
            "unsold_units",
            F.col("total_purchase_quantity").alias("purchased_units"),
            F.round(F.col("unsold_units") * clamp(confirmed_ratio, 0, 1), 4).alias(
                "stock_units"
            ),
            F.col("purchase_price").alias("unit_cost"),
            F.coalesce(F.nullifzero("actual_price"), "realised_price").alias(
                "selling_price"
            ),
            zero_if_null("weekly_units").alias("weekly_units"),
        )
    )


def _with_elasticity_and_return_terms(
    positions: DataFrame,
    policy: ClearancePolicy,
    elasticities: DataFrame | None,
    terms: DataFrame | None,
) -> DataFrame:
    """Add brand elasticity and vendor return terms, falling back to the policy defaults."""
    if elasticities is not None:
        negative_elasticities = elasticities.filter("elasticity < 0").select(
            "brand", "elasticity"
        )
        positions = positions.join(negative_elasticities, "brand", "left")
    if terms is not None:
        positions = salted_join(
            positions, get_latest_terms(terms), ["vendor_number"], ["brand"]
        )

    def coalesce_with_default(name: str) -> Column:
        existing_cols = [F.col(name)] if name in positions.columns else []
        return F.coalesce(*existing_cols, F.lit(getattr(policy, name))).cast("double")

    policy_cols = ("elasticity", "return_limit_pct", "restocking_fee_pct")
    return positions.withColumns(
        {name: coalesce_with_default(name) for name in policy_cols}
    ).withColumn("refund", F.col("unit_cost") * (1 - F.col("restocking_fee_pct") / 100))


def _returnable_units(units: Column, policy: ClearancePolicy) -> Column:
    """Return how many of ``units`` the vendor would accept for a refund."""
    capped_units = F.least(
        units, F.floor(F.col("purchased_units") * F.col("return_limit_pct") / 100)
    )
    meets_minimum = capped_units * F.col("unit_cost") >= policy.smallest_return_dollars
    return zero_if_null(F.when(meets_minimum & (F.col("refund") > 0), capped_units))


def _with_clearance_options(positions: DataFrame, policy: ClearancePolicy) -> DataFrame:
    """Add the units each action would clear and its incremental cash over taking no action."""
    stock = F.col("stock_units")
    baseline_units = F.round(F.col("weekly_units") * policy.horizon_weeks)
    excess = F.greatest(stock - baseline_units, F.lit(0.0))
    required_markdown_pct = 100 * (
        1 - F.pow(ratio(stock, baseline_units), 1 / F.col("elasticity"))
    )
    steps = F.ceil(
        clamp(required_markdown_pct, 0, policy.deepest_markdown_pct)
        / policy.markdown_step_pct
    )
    price_factor = 1 - F.col("markdown_pct") / 100
    projected_units = clamp(
        F.round(baseline_units * F.pow(price_factor, "elasticity")), 0, stock
    )
    return positions.withColumn(
        "markdown_pct", (steps * policy.markdown_step_pct).cast("double")
    ).withColumns(
        {
            "excess_units": excess,
            "return_units": _returnable_units(excess, policy),
            "return_cash": _returnable_units(excess, policy) * F.col("refund"),
            "markdown_units": projected_units - baseline_units,
            "markdown_cash": (projected_units * price_factor - baseline_units)
            * F.col("selling_price"),
        }
    )
