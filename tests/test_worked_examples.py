"""Tests against hand-calculated results, covering thresholds, ties and nulls."""

import math
from datetime import date

import pytest

from provender.analyses import (
    payables,
    pricing,
    profitability,
    reliability,
    replenishment,
    trends,
    unsold,
)
from provender.models.seasonality import cluster_profiles, seasonal_profiles
from provender.operators.purchases import purchase_totals
from provender.plans.mart import Mart
from provender.sources.tables import Sources
from tests.support import assert_rows


@pytest.fixture
def summary(spark, table):
    """Return a factory that builds a SKU profit summary from one tuple per SKU.

    Each tuple is (vendor name, units purchased, cost, units sold, revenue). Its 1-based position
    is used as both vendor number and brand. A SKU with a null cost gets no purchase row.
    """

    def build_summary(*skus):
        indexed_skus = list(enumerate(skus, start=1))
        purchases = table(
            "purchases",
            "vendor_number brand purchase_price vendor_name quantity dollars",
            *((n, n, 1, *sku[:3]) for n, sku in indexed_skus if sku[2] is not None),
        )
        sales = table(
            "store_sales",
            "vendor_no brand vendor_name sales_quantity sales_dollars",
            *((n, n, sku[0], *sku[3:]) for n, sku in indexed_skus),
        )
        empty_tables = {
            name: table(name, "row_no")
            for name in ("purchase_prices", "vendor_invoice")
        }
        sources = Sources.from_frames(
            spark, purchases=purchases, store_sales=sales, **empty_tables
        )
        return Mart(sources).described_sku_profit

    return build_summary


@pytest.mark.parametrize(("top", "rows"), [(2, 2), (None, 3)])
def test_loss_making_skus(summary, top, rows):
    skus = summary(
        ("On the floor", 1, 60_000, 1, 50_000),
        ("Bought ahead", 1, 120_000, 1, 60_000),
        ("Even", 1, 60_000, 1, 60_000),
        ("Never bought", None, None, 1, 60_000),
        ("Slight", 1, 66_000, 1, 60_000),
        (None, 1, 90_000, 1, 60_000),
        ("Tied", 1, 150_000, 1, 100_000),
    )
    result_df = profitability.loss_making_skus(skus, top=top)
    actual_rows = result_df.select(
        "vendor_name", "margin_pct", "worst_margin_rank"
    ).collect()
    assert (
        actual_rows
        == [(None, -50.0, 1), ("Tied", -50.0, 1), ("Slight", -10.0, 3)][:rows]
    )


def test_loss_recovery_plan(summary, table):
    at_cost = ("A", 30, 300, 20, 200)
    below_cost = ("B", 30, 300, 30, 240)
    skus = summary(
        at_cost, below_cost, below_cost, below_cost, ("Nothing sold", 30, 300, 0, 200)
    )
    quotes = table(
        "vendor_quotes",
        "vendor_number brand unit_cost max_units",
        *[
            (9, 2, 8, 1),
            (9, 3, "8.0001", 99),
            (8, 3, 0, 99),
            (9, 4, 1, 99),
            (9, 4, 1, 0),
        ],
    )
    assert_rows(
        profitability.loss_recovery_plan(skus, quotes, min_sales=100).drop(
            "vendor_number"
        ),
        [
            (1, 10.0, 10.0, 0.0, -100.0, 15.0, 200 / 30, None, "buy_less"),
            (2, 8.0, 10.0, -60.0, 0.0, 10.0, 8.0, 8.0, "renegotiate"),
            (3, 8.0, 10.0, -60.0, 0.0, 10.0, 8.0, 8.0001, "reprice"),
            (4, 8.0, 10.0, -60.0, 0.0, 10.0, 8.0, None, "reprice"),
        ],
    )


def test_vendor_profit_ranking(summary):
    skus = summary(
        ("Twin", 1, 30, 1, 50),
        ("Twin", 1, 40, 1, 50),
        ("Twin", 1, 999, 0, 0),
        (None, 1, 120, 1, 150),
        ("Even", 1, 10, 1, 10),
        ("Loser", 1, 11, 1, 10),
        ("Never bought", None, None, 1, 999),
    )
    assert_rows(
        profitability.vendor_profit_ranking(skus),
        [
            ("Twin", 100.0, 70.0, 30.0, 30.0, 1, "High margin (≥30%)"),
            (None, 150.0, 120.0, 30.0, 20.0, 1, "Healthy margin (20–30%)"),
            ("Even", 10.0, 10.0, 0.0, 0.0, 3, "Low margin (0–20%)"),
            ("Loser", 10.0, 11.0, -1.0, -10.0, 4, "Negative margin"),
        ],
    )


def test_unsold_by_vendor(summary):
    skus = summary(
        ("B", 10, 100, 6, 1),
        ("B", 1, 5, 9, 1),
        (None, 4, 40, 0, 0),
        ("A", 2, 20, None, None),
    )
    assert_rows(
        unsold.unsold_by_vendor(skus, top=2),
        [("B", 40.0, 2, 40.0, 40.0, 1), (None, 40.0, 1, 40.0, 80.0, 1)],
    )


def test_low_sell_through_and_stalled_vendors(summary):
    skus = summary(
        ("Rounds to 20", 10_000, 10_000, 7_996, 1),
        (None, 10_000, 10_000, 7_995, 1),
        ("Small", 1_000, 1_000, 0, 0),
        ("Exactly 80", 2_000, 2_000, 400, 1),
    )
    assert_rows(
        unsold.low_sell_through_vendors(skus),
        [(None, 1, 10_000.0, 2_005.0, 20.1), ("Exactly 80", 1, 2_000.0, 1_600.0, 80.0)],
    )
    assert_rows(unsold.stalled_vendors(skus), [("Small", 1, 1_000.0, 1_000.0, 100.0)])


def test_lead_time_variance_ranking(table):
    def build_orders(vendor, name, lead_times):
        return [
            (vendor, name, n, "2024-01-10", f"2024-01-{10 + days:02d}")
            for n, days in lead_times
        ]

    purchases = table(
        "purchases",
        "vendor_number vendor_name po_number po_date receiving_date",
        *build_orders(1, "A", [*enumerate([14, 14, 14, 14, 19]), (0, 21), (9, -1)]),
        *build_orders(None, "B", enumerate([0, 0, 0, 0, 5])),
        *build_orders(
            3, "Four numbered orders", [*enumerate([0, 9, 0, 9]), (None, 20)]
        ),
    )
    assert_rows(
        reliability.lead_time_variance_ranking(purchases),
        [
            (1, "A", 5, 15.0, 14, 19, 4.0, 80.0, "TIER_2_ACCEPTABLE", 1),
            (None, None, 5, 1.0, 0, 5, 4.0, 100.0, "TIER_1_RELIABLE", 1),
        ],
    )


@pytest.mark.parametrize(("line_copies", "invoice_copies"), [(1, 1), (1, 2), (2, 1)])
def test_on_time_in_full_ignores_duplicate_rows(table, line_copies, invoice_copies):
    receipts = [
        (1, 15, 10),
        (2, 16, 10),
        (3, 10, 7),
        (4, 10, None),
        (5, 10, 1),
    ] * line_copies
    purchases = table(
        "purchases",
        "vendor_number po_date po_number receiving_date quantity",
        *(
            (1, "2024-01-01", po_number, f"2024-01-{day}", units)
            for po_number, day, units in receipts
        ),
    )
    invoice_rows = [
        (1, 1, 6),
        (1, 1, 4),
        (1, 2, 10),
        (1, 3, 10),
        (1, 4, 2),
        (1, None, 5),
    ]
    invoices = table(
        "vendor_invoice",
        "vendor_number po_number quantity",
        *invoice_rows * invoice_copies,
    )
    assert_rows(
        reliability.on_time_in_full(purchases, invoices),
        [(1, 4, 3, 2, 5.0, 25.0, "TIER_3_AT_RISK")],
    )


@pytest.mark.parametrize("selling_price", [15, 30, None])
def test_vendor_cash_cycle_values_inventory_at_cost(table, selling_price):
    purchases = table(
        "purchases",
        "vendor_number brand purchase_price quantity dollars invoice_date pay_date",
        (1, 7, 10, 50, 500, "2024-03-01", "2024-03-11"),
        (1, 7, 10, 25, 250, "2024-03-01", "2024-04-10"),
        (2, 7, 12, 25, 300, "2024-03-01", None),
    )
    begin_inventory = table(
        "begin_inventory", "brand on_hand price", (7, 10, selling_price)
    )
    end_inventory = table(
        "end_inventory", "brand on_hand price", (7, 30, selling_price), (8, 9, 9)
    )
    assert_rows(
        payables.vendor_cash_cycle(
            purchases, purchase_totals(purchases), begin_inventory, end_inventory
        ),
        [(1, 750.0, 150.0, 73.0, 20.0, 53.0), (2, 300.0, 60.0, 73.0, None, None)],
    )


def test_open_payables(table):
    purchases = table(
        "purchases",
        "vendor_number po_number invoice_date pay_date dollars",
        (1, 1, "2024-10-31", "2024-12-31", 100),
        (1, None, "2024-11-30", None, 20),
        (1, 3, "2024-12-01", None, None),
        (1, 4, None, None, 999),
        (None, 5, "2024-01-01", None, 999),
    )
    assert_rows(
        payables.open_payables(purchases),
        [
            (1, date(2024, 10, 31), 100.0, 1, 0.0, 0),
            (1, date(2024, 11, 30), 120.0, 1, 0.0, 30),
            (1, date(2024, 12, 31), 20.0, 1, 20.0, 31),
        ],
    )


def test_buffer_stock(spark, table):
    sales = table(
        "store_sales",
        "vendor_no brand sales_date sales_quantity",
        *[(1, 1, "2024-05-01", 3), (1, 1, "2024-05-01", 1), (1, 1, "2024-05-02", 4)],
        *[(1, 1, "2024-05-03", -9), (1, 1, None, 9), (2, 2, "2024-05-04", 1)],
    )
    lead_times = spark.sql(
        "SELECT 1L vendor_number, 6D avg_lead_time_days, 3D lead_time_variance"
    )
    # Daily demand is 4, 4, 0 and 0: a mean of 2 and a variance of 4.
    expected_buffer = 1.65 * math.sqrt(6 * 4 + 3 * 2**2)
    result_df = replenishment.buffer_stock(sales, lead_times)
    assert_rows(result_df, [(1, 1, 2.0, 4.0, expected_buffer, 12 + expected_buffer)])


def test_store_transfer_plan(table):
    # Stores 1, 2 and 3 sell 5, 3 and 1 units per week. The 13-week window starts on 2 October.
    sales = table(
        "store_sales",
        "store brand sales_date sales_quantity",
        *[(1, 7, "2024-10-02", 65), (2, 7, "2024-12-31", 39), (3, 7, "2024-11-01", 13)],
        *[
            (4, 7, "2024-10-01", 999),
            (None, 7, "2024-12-01", 999),
            (5, 7, "2042-12-31", 999),
        ],
    )
    end_inventory = table(
        "end_inventory",
        "store brand on_hand",
        *[(1, 7, -3), (2, 7, 2), (3, 7, 14), (4, 7, 6), (4, 8, 9)],
    )
    assert_rows(
        replenishment.store_transfer_plan(sales, end_inventory),
        [(7, 3, 1, 6), (7, 4, 1, 4), (7, 4, 2, 2)],
    )


def test_purchase_sales_lead_lag(table):
    mondays = ["2024-01-01", "2024-01-08", "2024-01-15", "2024-01-22"]
    purchases = table(
        "purchases",
        "vendor_number brand purchase_price po_date dollars",
        *[
            (1, 1, 1, mondays[0], 10),
            (1, 1, 1, mondays[2], 10),
            (1, 1, 0, mondays[1], 99),
        ],
    )
    sales = table(
        "store_sales",
        "vendor_no brand sales_date sales_dollars",
        *[(1, 1, mondays[0], None), (1, 1, mondays[1], 30), (1, 1, mondays[3], 30)],
    )
    assert_rows(
        trends.purchase_sales_lead_lag(purchases, sales).filter("lag_weeks >= 0"),
        [
            (1, 0, 4, -1.0),
            (1, 1, 3, 1.0),
            (1, 2, 2, -1.0),
            (1, 3, 1, None),
            (1, 4, 0, None),
        ],
    )


def test_cluster_profiles_raises_when_not_converged(spark, typical_dir):
    profiles = seasonal_profiles(Sources.in_folder(spark, typical_dir).sales)
    with pytest.raises(RuntimeError, match="not settled after 1 passes"):
        cluster_profiles(profiles, max_passes=1)


def test_purchase_price_variance(table):
    purchases = table(
        "purchases",
        "vendor_number brand purchase_price quantity dollars",
        *[(1, 1, 10, 10, 100), (1, 1, 12, 10, 120), (1, 1, None, 99, 0)],
        *[(2, 1, 5, 1, 5), (1, 2, 5, 0, 5)],
    )
    prices = table(
        "purchase_prices",
        "vendor_number brand purchase_price",
        *[(1, 1, 99), (1, 1, 10), (1, 1, 0), (1, 1, None), (None, 1, 1), (1, 2, 5)],
    )
    result_df = pricing.purchase_price_variance(purchase_totals(purchases), prices)
    assert_rows(result_df, [(1, 1, 20.0, 11.0, 10.0, 20.0, 10.0)])
