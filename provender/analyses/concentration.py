"""Vendor spend concentration analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import round_half_up, signed_percent, total
from provender.functions.columns import first_match
from provender.functions.text import comparable_name
from provender.operators.purchases import is_spend_line, compute_vendor_spend
from provender.toolkit.combine import LARGE_LOOKUP_SALTS, salted_join
from provender.toolkit.components import connected_components
from provender.toolkit.ordered import running_totals
from provender.toolkit.workspace import checkpoint

# Labels for the ABC spend tiers.
TIER_A = "A — Critical"
TIER_B = "B — Important"
TIER_C = "C — Tail"


def spend_concentration(purchases: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` vendors by spend, including ties, with their shares of total spend."""
    ranked_vendors = _rank_vendors_by_spend(purchases)
    ranks = (
        ranked_vendors.filter(F.col("position") <= top)
        .groupBy("spend")
        .agg(F.min("position").cast("int").alias("spend_rank"))
    )
    # Safe to broadcast: there are at most ``top`` ranks, however many vendors tie for the last one.
    return (
        ranked_vendors.filter(F.col("vendor_number").isNotNull())
        .join(F.broadcast(ranks), "spend")
        .select(
            "spend_rank",
            "vendor_number",
            "vendor_name",
            F.col("spend").alias("total_purchase_dollars"),
            round_half_up(signed_percent("spend", "all_spend"), 2).alias("share_pct"),
            "cumulative_share_pct",
        )
        .orderBy("spend_rank", "vendor_number")
    )


def abc_tiers(
    purchases: DataFrame, a_up_to: float = 80, b_up_to: float = 95
) -> DataFrame:
    """Classify vendors into ABC tiers by cumulative share of spend and aggregate each tier.

    The cumulative share includes the vendor's own spend, so a dominant vendor leaves tier A empty.
    """
    share = F.col("cumulative_share_pct")
    tier = first_match([(share <= a_up_to, TIER_A), (share <= b_up_to, TIER_B)], TIER_C)
    tier_share = signed_percent(total("spend"), F.max("all_dollars"))
    return (
        _rank_vendors_by_spend(purchases)
        .groupBy(tier.alias("abc_tier"))
        .agg(
            F.count("*").alias("vendor_count"),
            total("spend").alias("tier_spend"),
            round_half_up(tier_share, 1).alias("tier_share_pct"),
        )
        .orderBy(F.desc("tier_spend"), "abc_tier")
    )


def vendor_identity_groups(vendor_names: DataFrame, purchases: DataFrame) -> DataFrame:
    """Group vendor numbers transitively connected by shared names, and sum each group's spend.

    Each vendor gets an edge only to the smallest vendor number with the same name. This yields the
    same connected components as adding an edge for every pair.
    """
    aliases = checkpoint(
        vendor_names.distinct()
        .select("vendor_number", comparable_name("vendor_name").alias("name"))
        .distinct()
    )
    non_null_aliases = aliases.filter(F.col("name").isNotNull())
    min_vendor_by_name = non_null_aliases.groupBy("name").agg(
        F.min("vendor_number").alias("anchor")
    )
    edges = salted_join(
        non_null_aliases,
        min_vendor_by_name,
        ["name"],
        ["vendor_number"],
        "inner",
        LARGE_LOOKUP_SALTS,
    )
    components = connected_components(edges, "vendor_number", "anchor").toDF(
        "vendor_number", "root"
    )

    vendor_spend = (
        purchases.filter(is_spend_line())
        .groupBy("vendor_number")
        .agg(total("dollars").alias("spend"))
    )
    members = checkpoint(
        aliases.select("vendor_number")
        .distinct()
        .join(components, "vendor_number", "left")
        .join(vendor_spend, "vendor_number", "left")
        .select(
            "vendor_number",
            F.coalesce("root", "vendor_number").alias("group_id"),
            "spend",
        )
    )
    group_totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), total("spend").alias("group_spend")
    )
    return salted_join(
        members,
        group_totals,
        ["group_id"],
        ["vendor_number"],
        "inner",
        LARGE_LOOKUP_SALTS,
    ).select("vendor_number", "group_id", "group_size", "group_spend")


def _rank_vendors_by_spend(purchases: DataFrame) -> DataFrame:
    """Rank vendors by descending spend, adding their position and cumulative share of spend."""
    ranked_vendors = running_totals(
        compute_vendor_spend(purchases),
        order_by=[F.desc("spend"), F.asc_nulls_last("vendor_number")],
        amounts={"position": F.lit(1), "running_spend": "spend"},
        grand_totals={"all_spend": "spend", "all_dollars": "unrounded_spend"},
    )
    cumulative_share = round_half_up(signed_percent("running_spend", "all_spend"), 2)
    return ranked_vendors.withColumn("cumulative_share_pct", cumulative_share)
