"""Inventory analyses: reconciliation of book stock with physical counts, stockouts and aging."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.amounts import total
from provender.functions.columns import all_not_null
from provender.functions.dates import DEFAULT_YEAR
from provender.sources.schemas import STORE_BRAND_KEY
from provender.toolkit.combine import union_by_name
from provender.toolkit.ordered import so_far

# Maximum age in days for each age band, in ascending order.
AGE_BANDS = {
    "units_0_30": 30,
    "units_31_90": 90,
    "units_91_180": 180,
    "units_over_180": None,
}


def inventory_roll_forward(
    opening: DataFrame,
    closing: DataFrame,
    purchases: DataFrame,
    sales: DataFrame,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Reconcile opening stock plus receipts minus sales with the closing count.

    ``missing_units`` is positive for shrinkage. Undated movements are assumed to fall in ``year``.
    """
    closing_counts = closing.select(
        *STORE_BRAND_KEY, F.col("on_hand").alias("closing_units")
    )
    ledger_columns = ["opening_units", "received_units", "sold_units"]
    expected_units = (
        F.col("opening_units") + F.col("received_units") - F.col("sold_units")
    )
    return (
        union_by_name(_build_stock_ledger(opening, purchases, sales), closing_counts)
        .filter(
            all_not_null(*STORE_BRAND_KEY) & (F.col("day").isNull() | _is_in_year(year))
        )
        .groupBy(*STORE_BRAND_KEY)
        .agg(*(total(name).alias(name) for name in [*ledger_columns, "closing_units"]))
        .select(
            *STORE_BRAND_KEY,
            *ledger_columns,
            expected_units.alias("expected_units"),
            "closing_units",
            (expected_units - F.col("closing_units")).alias("missing_units"),
        )
    )


def stockout_spells(
    opening: DataFrame, purchases: DataFrame, sales: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Find runs of consecutive days with end-of-day book stock of 0 or less, per store and brand.

    Tracking starts at each store-brand pair's first movement. Stock changes only on days with
    movements, so each balance carries forward until the next one.
    """
    net_change = total("opening_units") + total("received_units") - total("sold_units")
    # Opening stock has a null day, so it sorts first.
    ledger_window = Window.partitionBy(*STORE_BRAND_KEY).orderBy(
        F.asc_nulls_first("day")
    )
    valid_to = F.coalesce(
        F.date_sub(F.lead("day").over(ledger_window), 1), F.lit(date(year, 12, 31))
    )
    return (
        _build_stock_ledger(opening, purchases, sales)
        .filter(
            all_not_null(*STORE_BRAND_KEY)
            & (F.col("opening_units").isNotNull() | _is_in_year(year))
        )
        .groupBy(*STORE_BRAND_KEY, "day")
        .agg(net_change.alias("change"))
        .withColumns(
            {"stock": F.sum("change").over(so_far(ledger_window)), "until": valid_to}
        )
        .withColumn(
            "stocked_days", F.count_if(F.col("stock") > 0).over(so_far(ledger_window))
        )
        .filter(F.col("day").isNotNull() & (F.col("stock") <= 0))
        .groupBy(*STORE_BRAND_KEY, "stocked_days")
        .agg(
            F.min("day").alias("first_day"),
            F.max("until").alias("last_day"),
            (F.datediff(F.max("until"), F.min("day")) + 1).alias("spell_days"),
            F.min("stock").alias("lowest_stock"),
        )
        .drop("stocked_days")
    )


def closing_stock_age(
    closing: DataFrame, purchases: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Split each brand's closing stock into age bands, assuming FIFO within each store."""
    year_end = F.lit(date(year, 12, 31))
    receipts = purchases.filter(
        (F.col("quantity") > 0) & (F.col("receiving_date") <= year_end)
    )
    age_days = F.datediff(year_end, "receiving_date")
    receipts_and_stock = union_by_name(
        receipts.select(*STORE_BRAND_KEY, "quantity", age_days.alias("age")),
        closing.select(*STORE_BRAND_KEY, "on_hand"),
    )

    def sum_units_within_age(max_age: int | None) -> Column:
        is_within_age = None if max_age is None else F.col("age") <= max_age
        return F.least(total("on_hand"), total("quantity", where=is_within_age))

    # Totals are cumulative: each band includes the units of all newer bands.
    cumulative_units = {
        band: sum_units_within_age(max_age) for band, max_age in AGE_BANDS.items()
    }
    cumulative_units["units_without_receipt"] = total("on_hand")
    previous_totals = [F.lit(0), *map(F.col, AGE_BANDS)]
    return (
        receipts_and_stock.filter(all_not_null(*STORE_BRAND_KEY))
        .groupBy(*STORE_BRAND_KEY)
        .agg(
            total("on_hand").alias("stock"),
            *(units.alias(band) for band, units in cumulative_units.items()),
        )
        .filter(F.col("stock") > 0)
        .groupBy("brand")
        .agg(
            total("stock").alias("closing_units"),
            *(
                total(F.col(band) - previous).alias(band)
                for band, previous in zip(cumulative_units, previous_totals)
            ),
        )
    )


def _build_stock_ledger(
    opening: DataFrame, purchases: DataFrame, sales: DataFrame
) -> DataFrame:
    return union_by_name(
        opening.select(*STORE_BRAND_KEY, F.col("on_hand").alias("opening_units")),
        purchases.selectExpr(
            *STORE_BRAND_KEY, "receiving_date AS day", "quantity AS received_units"
        ),
        sales.selectExpr(
            *STORE_BRAND_KEY, "sales_date AS day", "sales_quantity AS sold_units"
        ),
    )


def _is_in_year(year: int) -> Column:
    return F.col("day").between(date(year, 1, 1), date(year, 12, 31))
