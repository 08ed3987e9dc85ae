"""Vendor diversification planning: shift purchase volume away from the largest vendors."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.amounts import cents, zero_if_null, ratio, total
from provender.functions.columns import ColumnOrName, all_not_null
from provender.operators.purchases import is_spend_line
from provender.operators.terms import get_latest_quotes
from provender.sources.schemas import SKU_KEY
from provender.toolkit.combine import salted_join, cross_join_single_rows, union_by_name
from provender.toolkit.ordered import running_totals, so_far
from provender.toolkit.workspace import stage_to_parquet

log = logging.getLogger(__name__)

SHIFT_TO_EXISTING_VENDOR = "shift_to_existing_vendor"
QUALIFY_NEW_SOURCE = "qualify_new_source"
NO_SHIFT = "no_shift"

# Safety margin below the target for each action, in percentage points. New sources use a smaller
# margin, so none is qualified just to offset the slight change in total spend from other prices.
_SAFETY_POINTS = {SHIFT_TO_EXISTING_VENDOR: 0.5, QUALIFY_NEW_SOURCE: 0.25}


@dataclass(frozen=True)
class SpendLimits:
    """Spend above ``ceiling`` is shifted away, and vendors below ``floor`` may grow up to it."""

    ceiling: float
    floor: float


@dataclass(frozen=True)
class TopVendorSpend:
    """Spend of the top vendors in descending order, and total spend across all vendors."""

    largest: list[float]
    all_spend: float

    @classmethod
    def of(
        cls, spend_entries: DataFrame, top: int, new_sources: DataFrame | None = None
    ) -> TopVendorSpend:
        """Build from dollars by vendor number, plus the ``spend`` of new sources without a number."""
        vendor_spend = _sum_spend_by_vendor(spend_entries).select("spend")
        if new_sources is not None:
            vendor_spend = vendor_spend.union(new_sources)
        top_vendors = vendor_spend.orderBy(F.desc("spend")).limit(top)
        top_spend, total_spend = cross_join_single_rows(
            top_vendors.agg(F.collect_list("spend").alias("largest")),
            spend_entries.agg(total("dollars").alias("all_spend")),
        ).first()
        return cls(
            sorted(top_spend + [0.0] * (top - len(top_spend)), reverse=True),
            total_spend,
        )

    @property
    def share_pct(self) -> float | None:
        """The top vendors' share of total spend, or None if total spend is not positive."""
        return 100 * sum(self.largest) / self.all_spend if self.all_spend > 0 else None

    def limits(self, target_pct: float, action: str) -> SpendLimits:
        """Return limits with the highest ceiling that brings the top share safely below the target.

        A vendor that grows to the floor at most ties with the smallest top vendor, so the target
        is met regardless of which vendors rank highest afterwards.
        """
        if (self.share_pct or 0) < target_pct:
            return SpendLimits(math.inf, math.inf)
        top = len(self.largest)
        allowed_spend = self.all_spend * (target_pct - _SAFETY_POINTS[action]) / 100
        # Apply a minimum so new sources have capacity even if the smallest top vendor is tiny.
        top_spend = [max(spend, allowed_spend / top / 4) for spend in self.largest]
        for num_capped in range(1, top):
            ceiling = (allowed_spend - sum(top_spend[num_capped:])) / num_capped
            if ceiling >= top_spend[num_capped]:
                return SpendLimits(ceiling, top_spend[-1])
        return SpendLimits(allowed_spend / top, allowed_spend / top)


def diversification_plan(
    purchases: DataFrame,
    top: int = 10,
    target_pct: float = 55,
    quotes: DataFrame | None = None,
) -> DataFrame:
    """Plan volume shifts that bring the ``top`` vendors' share of spend below the target.

    The largest vendors are capped at a common ceiling. Their volume goes first to smaller vendors
    that already supply the brand or have an entry in ``quotes`` for it, cheapest first, while any
    has capacity. The remaining excess is taken from the capped vendors' largest products, each of
    which requires qualifying ``new_sources`` vendors at the current price. Every row includes the
    share before and after the full plan. If no shift is needed or possible, the result is a single
    ``no_shift`` row.
    """
    skus = stage_to_parquet(
        purchases.filter(is_spend_line())
        .groupBy(*SKU_KEY)
        .agg(
            total("dollars").cast("double").alias("dollars"),
            total("quantity").cast("double").alias("units"),
            ratio(total("dollars"), total("quantity")).alias("current_price"),
        ),
        "sku-spend",
    )
    spend_before = TopVendorSpend.of(skus, top)
    plan = _shift_to_existing_vendors(
        skus,
        _build_supply_offers(skus, quotes),
        spend_before.limits(target_pct, SHIFT_TO_EXISTING_VENDOR),
    )
    # Shifting at different prices changes total spend, so recompute the limits.
    limits = TopVendorSpend.of(_compute_spend_after_shifts(skus, plan), top).limits(
        target_pct, QUALIFY_NEW_SOURCE
    )
    plan = stage_to_parquet(
        union_by_name(plan, _shift_to_new_sources(skus, plan, limits)), "shifts"
    )

    spend_per_source = F.array_repeat(
        F.col("new_dollars") / F.col("new_sources"), F.col("new_sources")
    )
    spend_after = TopVendorSpend.of(
        _compute_spend_after_shifts(skus, plan),
        top,
        plan.select(F.explode(spend_per_source)),
    )
    if (spend_after.share_pct or 0) >= target_pct:
        log.warning(
            "The plan misses its target: spend without a brand or quantity cannot be moved"
        )
    if plan.isEmpty():
        plan = union_by_name(
            plan,
            purchases.sparkSession.range(1).select(F.lit(NO_SHIFT).alias("action")),
        )
    return plan.select(
        "action",
        F.col("vendor_number").alias("from_vendor"),
        "brand",
        "to_vendor",
        "new_sources",
        F.col("units").alias("shifted_quantity"),
        cents("shifted_dollars").alias("shifted_dollars"),
        "current_price",
        "new_price",
        cents(F.col("new_dollars") - F.col("shifted_dollars")).alias("extra_cost"),
        F.lit(spend_before.share_pct).cast("double").alias("top_share_before_pct"),
        F.lit(spend_after.share_pct).cast("double").alias("top_share_after_pct"),
    )


def _build_supply_offers(skus: DataFrame, quotes: DataFrame | None) -> DataFrame:
    """Return one offer per SKU: the latest quote, or else unlimited units at the current price."""
    unlimited_units = F.lit(math.inf).alias("units")
    existing_offers = _filter_shiftable_skus(skus).select(
        *SKU_KEY, F.col("current_price").alias("new_price"), unlimited_units
    )
    if quotes is None:
        return existing_offers
    quoted_offers = get_latest_quotes(quotes).selectExpr(
        *SKU_KEY, "double(unit_cost) AS new_price", "double(max_units) AS units"
    )
    return existing_offers.join(quoted_offers, SKU_KEY, "left_anti").unionByName(
        quoted_offers
    )


def _shift_to_existing_vendors(
    skus: DataFrame, offers: DataFrame, limits: SpendLimits
) -> DataFrame:
    """Repeat matching until no shifts remain, reusing capacity that was reserved but not used."""
    matches = stage_to_parquet(
        _match(_filter_shiftable_skus(skus), offers, skus, limits), "matches"
    )
    plan = _build_shift_rows(matches, SHIFT_TO_EXISTING_VENDOR, "to_vendor")
    while not matches.isEmpty():
        remaining_skus = _subtract_used_units(_filter_shiftable_skus(skus), plan)
        remaining_offers = _subtract_used_units(
            offers, plan.selectExpr("to_vendor AS vendor_number", "brand", "units")
        )
        matches = stage_to_parquet(
            _match(
                remaining_skus,
                remaining_offers,
                _compute_spend_after_shifts(skus, plan),
                limits,
            ),
            "matches",
        )
        grouped_shifts = union_by_name(plan, matches).groupBy(
            *SKU_KEY, "to_vendor", "current_price", "new_price"
        )
        merged_shifts = stage_to_parquet(
            grouped_shifts.agg(F.sum("units").alias("units")), "shifts"
        )
        plan = _build_shift_rows(merged_shifts, SHIFT_TO_EXISTING_VENDOR, "to_vendor")
    return plan


def _match(
    shiftable_skus: DataFrame,
    offers: DataFrame,
    spend_entries: DataFrame,
    limits: SpendLimits,
) -> DataFrame:
    """Run one pass of matching excess volume to supply offers.

    Each smaller vendor's capacity is reserved for its most competitive offers. Per brand, the
    units to shift and those offers are each sorted by price and mapped to cumulative unit ranges;
    overlapping ranges are candidate shifts. Each vendor above the ceiling then takes its cheapest
    candidates until its excess is covered.
    """
    sku_demand = _with_excess_spend(shiftable_skus, spend_entries, limits).withColumn(
        "units", F.least("units", F.ceil(F.col("excess") / F.col("current_price")))
    )
    brand_demand = sku_demand.groupBy("brand").agg(
        F.sum("units").alias("wanted"), F.max("current_price").alias("paid")
    )
    vendor_spend = _sum_spend_by_vendor(spend_entries)
    eligible_offers = (
        salted_join(
            offers.join(brand_demand, "brand"),
            vendor_spend,
            ["vendor_number"],
            ["brand"],
        )
        .withColumns(
            {
                "room": limits.floor - zero_if_null("spend"),
                "units": F.least("units", "wanted"),
            }
        )
        .filter(F.col("room") >= F.col("new_price"))
    )
    offer_priority = [F.col("new_price") / F.col("paid"), F.desc("units"), "brand"]
    reserved_offers = _allocate_within_budget(
        eligible_offers, "vendor_number", offer_priority, "room", "new_price", F.floor
    )

    offer_struct = F.struct(
        "new_price", F.col("vendor_number").alias("to_vendor")
    ).alias("offer")
    demand_struct = F.struct("current_price", "vendor_number", "excess").alias("need")
    # These window partitions are bounded: one row per vendor of a brand.
    price_window = Window.partitionBy("brand", F.isnull("offer")).orderBy(
        "offer", F.desc("need")
    )
    end_desc_window = Window.partitionBy("brand").orderBy(F.desc("end"))
    overlaps = (
        union_by_name(
            reserved_offers.select("brand", "units", offer_struct),
            sku_demand.select("brand", "units", demand_struct),
        )
        .withColumn("end", F.round(F.sum("units").over(so_far(price_window)), 4))
        .select(
            "brand",
            *(
                F.last(side, True).over(end_desc_window).alias(side)
                for side in ("offer", "need")
            ),
            F.round(
                F.col("end") - F.lead("end", default=0).over(end_desc_window), 4
            ).alias("units"),
        )
        .filter(all_not_null("offer", "need") & (F.col("units") > 0))
        .select("brand", "offer.*", "need.*", "units")
    )
    cheapest_first = [
        F.col("new_price") / F.col("current_price"),
        F.desc("units"),
        "brand",
        "to_vendor",
    ]
    return _allocate_excess_spend(overlaps, cheapest_first)


def _subtract_used_units(df: DataFrame, used_units: DataFrame) -> DataFrame:
    """Subtract the used units per SKU and keep the rows with ``units`` remaining."""
    used_by_sku = used_units.groupBy(*SKU_KEY).agg(F.sum("units").alias("used"))
    remaining_units = F.round(F.col("units") - zero_if_null("used"), 4)
    return (
        df.join(used_by_sku, SKU_KEY, "left")
        .withColumn("units", remaining_units)
        .filter("units > 0")
        .drop("used")
    )


def _shift_to_new_sources(
    skus: DataFrame, plan: DataFrame, limits: SpendLimits
) -> DataFrame:
    remaining_skus = _subtract_used_units(
        _filter_shiftable_skus(skus), plan
    ).withColumn("new_price", F.col("current_price"))
    candidates = _with_excess_spend(
        remaining_skus, _compute_spend_after_shifts(skus, plan), limits
    )
    sources_needed = F.ceil(F.col("units") * F.col("new_price") / limits.floor).cast(
        "int"
    )
    largest_first = [F.desc("dollars"), "brand"]
    return _build_shift_rows(
        _allocate_excess_spend(candidates, largest_first),
        QUALIFY_NEW_SOURCE,
        sources_needed.alias("new_sources"),
    )


def _allocate_excess_spend(
    candidates: DataFrame, order_by: list[ColumnOrName]
) -> DataFrame:
    return _allocate_within_budget(
        candidates, "vendor_number", order_by, "excess", "current_price", F.ceil
    )


def _allocate_within_budget(
    df: DataFrame,
    group_col: str,
    order_by: list[ColumnOrName],
    budget_col: str,
    price_col: str,
    round_fn: Callable[[Column], Column],
) -> DataFrame:
    """Greedily allocate each group's budget in order, capping ``units`` at what it still covers."""
    row_cost = F.col("units") * F.col(price_col)
    remaining_budget = F.col(budget_col) - (F.col("so_far") - row_cost)
    return (
        running_totals(df, order_by, {"so_far": row_cost}, within=[group_col])
        .withColumn(
            "units", F.least("units", round_fn(remaining_budget / F.col(price_col)))
        )
        .filter(F.col("units") > 0)
        .drop("so_far")
    )


def _build_shift_rows(
    df: DataFrame, action: str, destination: ColumnOrName
) -> DataFrame:
    return df.select(
        F.lit(action).alias("action"),
        *SKU_KEY,
        destination,
        "units",
        "current_price",
        "new_price",
        (F.col("units") * F.col("current_price")).alias("shifted_dollars"),
        (F.col("units") * F.col("new_price")).alias("new_dollars"),
    )


def _with_excess_spend(
    df: DataFrame, spend_entries: DataFrame, limits: SpendLimits
) -> DataFrame:
    """Keep the rows of vendors above the ceiling and add each vendor's ``excess`` spend."""
    excess = (F.col("spend") - limits.ceiling).alias("excess")
    vendors_above_ceiling = (
        _sum_spend_by_vendor(spend_entries)
        .select("vendor_number", excess)
        .filter("excess > 0")
    )
    return salted_join(df, vendors_above_ceiling, ["vendor_number"], ["brand"], "inner")


def _filter_shiftable_skus(skus: DataFrame) -> DataFrame:
    return skus.filter(all_not_null(*SKU_KEY) & (F.col("current_price") > 0))


def _sum_spend_by_vendor(spend_entries: DataFrame) -> DataFrame:
    vendor_entries = spend_entries.filter(F.col("vendor_number").isNotNull())
    return vendor_entries.groupBy("vendor_number").agg(F.sum("dollars").alias("spend"))


def _compute_spend_after_shifts(skus: DataFrame, plan: DataFrame) -> DataFrame:
    """Return spend entries with the shifts applied. New sources have a null vendor number."""
    return union_by_name(
        skus.select("vendor_number", "dollars"),
        plan.selectExpr("vendor_number", "-shifted_dollars AS dollars"),
        plan.selectExpr("to_vendor AS vendor_number", "new_dollars AS dollars"),
    )
