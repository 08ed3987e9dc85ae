"""FIFO and moving average costing, which match cost to the units sold rather than to the period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.amounts import clamp, zero_if_null, safe_divide, total
from provender.functions.columns import all_not_null
from provender.functions.dates import month_label, month_start
from provender.operators.purchases import is_spend_line
from provender.operators.sales import filter_demand_lines
from provender.sources.schemas import STORE_BRAND_KEY, TOTAL
from provender.toolkit.combine import (
    broadcast_or_salted_join,
    union_by_name,
    estimate_num_partitions,
)
from provender.toolkit.ordered import running_totals, so_far
from provender.toolkit.workspace import checkpoint

RECEIPTS_PER_BLOCK = 1_000

_MONTH = [*STORE_BRAND_KEY, "month"]
_FIFO_UNITS = ["units_sold", "opening_units", "costed_units", "uncovered_units"]


def fifo_matched_margin(
    sales: DataFrame, purchases: DataFrame, opening: DataFrame
) -> DataFrame:
    """Compute units, cost and revenue per brand and month, applying FIFO within each store.

    For each store and brand, receipts and sales are mapped to ranges of cumulative units.
    Purchases start at 0, and the opening stock, whose cost is unknown, takes the negative range.
    Each month's sales are costed from the receipts that overlap their range.
    """
    lines = _get_store_demand(sales).withColumn("month", month_start("sales_date"))
    receipts = _get_priced_receipts(purchases)
    monthly_ranges = checkpoint(
        _build_monthly_unit_ranges(lines, receipts, _get_opening_units(opening))
    )
    combined = union_by_name(
        monthly_ranges.select("brand", "month", *_FIFO_UNITS),
        _compute_monthly_cost(monthly_ranges, receipts),
        _compute_monthly_revenue(monthly_ranges, lines),
    )
    measures = [*_FIFO_UNITS, "cost_of_sales", "costed_revenue"]
    return (
        combined.groupBy("brand", "month")
        .agg(*(total(name).alias(name) for name in measures))
        .select("brand", month_label("month").alias("year_month"), *measures)
    )


def moving_average_cost(
    sales: DataFrame, purchases: DataFrame, opening: DataFrame
) -> DataFrame:
    """Compute closing units, unit cost and cost of sales per store and brand with a priced receipt.

    Each day's receipts are averaged into the unit cost before that day's sales are costed. The
    recurrence folds over an array of daily totals, whose length is bounded by the number of days.

    Few lines share a day, so map-side aggregation would only waste memory. The rows are
    repartitioned before each aggregation, with a partition count based on the input size: first by
    store, brand and day, which spreads skewed keys, and then as daily totals by store and brand.
    """
    movements = union_by_name(
        _get_priced_receipts(purchases).select(
            *STORE_BRAND_KEY,
            F.col("receiving_date").alias("day"),
            F.col("quantity").alias("received"),
            (F.col("quantity") * F.col("purchase_price")).alias("worth"),
        ),
        _get_store_demand(sales).select(
            *STORE_BRAND_KEY,
            F.col("sales_date").alias("day"),
            F.col("sales_quantity").alias("sold"),
        ),
        _get_opening_units(opening),
    )
    daily_totals = F.when(
        F.col("day").isNotNull(), F.struct("day", "received", "worth", "sold")
    )
    receipt_day = F.when(F.col("received") > 0, F.col("day"))
    num_partitions = estimate_num_partitions(movements)
    histories = (
        movements.repartition(num_partitions, *STORE_BRAND_KEY, "day")
        .groupBy(*STORE_BRAND_KEY, "day")
        .agg(
            *(
                total(name).alias(name)
                for name in ("received", "worth", "sold", "opening")
            )
        )
        .repartition(num_partitions, *STORE_BRAND_KEY)
        .groupBy(*STORE_BRAND_KEY)
        .agg(
            F.sort_array(F.collect_list(daily_totals)).alias("days"),
            total("opening").alias("opening"),
            F.min_by(safe_divide("worth", "received"), receipt_day).alias("first_cost"),
        )
        .filter(F.col("first_cost").isNotNull())
    )
    initial_state = _cost_state(F.col("opening"), F.col("first_cost"), F.lit(0.0))
    final_state = F.aggregate("days", initial_state, _update_cost_state)
    return histories.select(*STORE_BRAND_KEY, final_state.alias("end")).select(
        *STORE_BRAND_KEY, "end.*"
    )


def _get_store_demand(sales: DataFrame) -> DataFrame:
    return filter_demand_lines(sales).filter(F.col("store").isNotNull())


def _get_priced_receipts(purchases: DataFrame) -> DataFrame:
    return purchases.filter(
        all_not_null(*STORE_BRAND_KEY, "receiving_date")
        & is_spend_line()
        & (F.col("quantity") > 0)
    ).select(*STORE_BRAND_KEY, "receiving_date", "row_no", "quantity", "purchase_price")


def _get_opening_units(opening: DataFrame) -> DataFrame:
    in_stock = opening.filter(all_not_null(*STORE_BRAND_KEY) & (F.col("on_hand") > 0))
    return in_stock.select(*STORE_BRAND_KEY, F.col("on_hand").alias("opening"))


def _interval_overlap(
    start: Column, end: Column, low: Column | int, high: Column
) -> Column:
    """Return the length of the overlap between ``[start, end]`` and ``[low, high]``."""
    return clamp(end, low, high) - clamp(start, low, high)


def _build_monthly_unit_ranges(
    lines: DataFrame, receipts: DataFrame, opening: DataFrame
) -> DataFrame:
    """Compute each month's cumulative unit range and its opening, costed and uncovered units."""
    supply = (
        union_by_name(receipts, opening)
        .groupBy(*STORE_BRAND_KEY)
        .agg(
            total("opening").alias("opening"),
            total("quantity").alias("purchased"),
            F.count("quantity").alias("receipts"),
        )
    )
    cumulative_sold = F.sum("units_sold").over(
        so_far(Window.partitionBy(*STORE_BRAND_KEY).orderBy("month"))
    )
    start = F.col("start")
    end = F.col("end")
    units = F.col("units_sold")
    return (
        lines.groupBy(*_MONTH)
        .agg(
            total("sales_quantity").alias("units_sold"),
            total("sales_dollars").cast("double").alias("revenue"),
        )
        .join(supply, STORE_BRAND_KEY, "left")
        .withColumns(
            {
                "end": cumulative_sold - zero_if_null("opening"),
                "purchased": zero_if_null("purchased"),
            }
        )
        .withColumn("start", end - units)
        .withColumns(
            {
                "opening_units": clamp(-start, 0, units),
                "costed_units": _interval_overlap(start, end, 0, F.col("purchased")),
                "uncovered_units": clamp(end - F.col("purchased"), 0, units),
            }
        )
    )


def _compute_monthly_cost(monthly_ranges: DataFrame, receipts: DataFrame) -> DataFrame:
    """Allocate the cost of each receipt's units to the months in which they were sold.

    To limit skew, the receipts of each store and brand are split into blocks and the monthly
    ranges are replicated per block. Each join key then has one block of receipts and at most one
    range per calendar month, regardless of the store's volume.
    """
    cost_layers = running_totals(
        receipts,
        order_by=["receiving_date", "row_no"],
        amounts={"layer_end": "quantity", "layer_no": F.lit(1)},
        within=STORE_BRAND_KEY,
    ).withColumn("block", F.ceil(F.col("layer_no") / RECEIPTS_PER_BLOCK))
    block_ids = F.sequence(F.lit(1), F.ceil(F.col("receipts") / RECEIPTS_PER_BLOCK))
    ranges_by_block = monthly_ranges.filter(F.col("costed_units") > 0).withColumn(
        "block", F.explode(block_ids)
    )

    layer_end = F.col("layer_end")
    layer_start = layer_end - F.col("quantity")
    units = _interval_overlap(layer_start, layer_end, F.col("start"), F.col("end"))
    cost = units.cast("double") * F.col("purchase_price")
    return (
        cost_layers.join(ranges_by_block, [*STORE_BRAND_KEY, "block"])
        .filter((layer_start < F.col("end")) & (layer_end > F.col("start")))
        .select("brand", "month", cost.alias("cost_of_sales"))
    )


def _compute_monthly_revenue(monthly_ranges: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the revenue of the costed units.

    Individual sales lines are needed only for months in which the opening stock or the purchases
    run out, at most two per store and brand. All other months are fully costed or not at all.
    """
    costed_units = F.col("costed_units")
    units = F.col("units_sold")
    fully_costed = monthly_ranges.filter(costed_units == units).withColumnRenamed(
        "revenue", "costed_revenue"
    )
    boundary_months = monthly_ranges.filter(
        (costed_units > 0) & (costed_units < units)
    ).select(*_MONTH, "start", "purchased")
    sales = lines.select(
        *_MONTH, "sales_date", "row_no", "sales_quantity", "sales_dollars"
    )
    cumulative_sales = running_totals(
        broadcast_or_salted_join(
            sales, boundary_months, _MONTH, spread_by=["row_no"], how="inner"
        ),
        order_by=["sales_date", "row_no"],
        amounts={"sold_in_month": "sales_quantity"},
        within=_MONTH,
    )
    end = F.col("start") + F.col("sold_in_month")
    quantity = F.col("sales_quantity")
    costed_share = safe_divide(
        _interval_overlap(end - quantity, end, 0, F.col("purchased")), quantity
    )
    partially_costed = cumulative_sales.withColumn(
        "costed_revenue", F.col("sales_dollars") * costed_share
    )
    return union_by_name(
        *(
            df.select("brand", "month", "costed_revenue")
            for df in (fully_costed, partially_costed)
        )
    )


def _cost_state(units: Column, unit_cost: Column, cost_of_sales: Column) -> Column:
    return F.struct(
        units.cast(TOTAL).alias("closing_units"),
        unit_cost.alias("unit_cost"),
        cost_of_sales.alias("cost_of_sales"),
    )


def _update_cost_state(state: Column, day: Column) -> Column:
    available_units = state.closing_units + day.received
    weighted_avg_cost = (
        state.closing_units * state.unit_cost + day.worth
    ) / available_units
    unit_cost = F.when(day.received > 0, weighted_avg_cost).otherwise(state.unit_cost)
    closing_units = F.greatest(available_units - day.sold, F.lit(0))
    return _cost_state(
        closing_units, unit_cost, state.cost_of_sales + day.sold * unit_cost
    )
