"""Tests that applying the recommendation plans produces their projected results."""

import math
from collections import Counter
from datetime import timedelta
from operator import itemgetter

import pytest

from provender.analyses import clearance, diversification
from provender.operators.prices import dedup_price_list
from provender.operators.purchases import purchases_by_sku
from provender.queries.stock import markdown_or_return_plan, store_transfer_plan
from provender.queries.vendors import diversification_plan
from tests.support import assert_rows, expected_rows, read_rows, write_tables


def top_ten_share_after(plan, purchases, quotes=()):
    vendor_spend, sku_spend = Counter(), Counter()
    for line in purchases:
        if (line["purchase_price"] or 0) > 0:
            vendor_spend[line["vendor_number"]] += float(line["dollars"] or 0)
            sku_spend[line["vendor_number"], line["brand"]] += float(
                line["dollars"] or 0
            )
    latest_quotes = {
        (q["vendor_number"], q["brand"]): q
        for q in sorted(quotes, key=itemgetter("row_no"))
    }
    capacity = dict.fromkeys(sku_spend, math.inf) | {
        sku: float(quote["max_units"])
        for sku, quote in latest_quotes.items()
        if (quote["unit_cost"] or 0) > 0 and (quote["max_units"] or 0) > 0
    }
    for shift_idx, shift in enumerate(plan):
        shifted_spend = shift.shifted_quantity * shift.current_price
        sku_spend[shift.from_vendor, shift.brand] -= shifted_spend
        assert round(abs(shift.shifted_dollars - shifted_spend), 9) <= 0.005
        assert shifted_spend > 0 and sku_spend[shift.from_vendor, shift.brand] > -1e-6
        if not shift.new_sources:
            capacity[shift.to_vendor, shift.brand] -= shift.shifted_quantity
            assert capacity[shift.to_vendor, shift.brand] > -1e-6
        vendor_spend[shift.from_vendor] -= shifted_spend
        to_vendors = [("new", shift_idx, n) for n in range(shift.new_sources or 0)] or [
            shift.to_vendor
        ]
        for to_vendor in to_vendors:
            vendor_spend[to_vendor] += (
                shift.shifted_quantity * shift.new_price / len(to_vendors)
            )
    ranked_spend = sorted(
        (dollars for vendor, dollars in vendor_spend.items() if vendor is not None),
        reverse=True,
    )
    return 100 * sum(ranked_spend[:10]) / vendor_spend.total()


@pytest.mark.parametrize(
    ("folder", "target"), [("typical_dir", 55), ("typical_dir", 35), ("untidy_dir", 55)]
)
def test_diversification_reduces_top_share_to_just_below_target(
    spark, request, folder, target
):
    folder = request.getfixturevalue(folder)
    plan = diversification_plan(spark, folder, target).collect()
    share_after = top_ten_share_after(
        plan, read_rows(folder, "purchases"), read_rows(folder, "vendor_quotes")
    )
    assert target - 5 < share_after < target <= plan[0].top_share_before_pct
    assert plan[0].top_share_after_pct == pytest.approx(share_after)


def test_single_vendor_requires_multiple_new_sources(table):
    purchases = table(
        "purchases",
        "vendor_number brand purchase_price quantity dollars",
        (1, 1, 2, 500, 1000),
    )
    plan = diversification.diversification_plan(purchases).collect()
    assert [shift.action for shift in plan] == [diversification.QUALIFY_NEW_SOURCE]
    assert top_ten_share_after(plan, [row.asDict() for row in purchases.collect()]) < 55


def test_allocates_to_existing_vendors_before_new_sources(table):
    small_vendor_rows = [(vendor, 1, 10, 5, 50) for vendor in range(2, 202)]
    purchases = table(
        "purchases",
        "vendor_number brand purchase_price quantity dollars",
        (1, 1, 10, 2200, 22_000),
        *small_vendor_rows,
    )
    plan = diversification.diversification_plan(purchases).collect()
    assert {shift.action for shift in plan} == {
        diversification.SHIFT_TO_EXISTING_VENDOR
    } and len(plan) > 10
    assert top_ten_share_after(plan, [row.asDict() for row in purchases.collect()]) < 55


def test_allocates_cheapest_quotes_first_up_to_max_units(table):
    purchases = table(
        "purchases",
        "vendor_number brand purchase_price quantity dollars",
        (1, 1, 10, 70, 700),
        (2, 2, 10, 30, 300),
    )
    quotes = table(
        "vendor_quotes",
        "vendor_number brand unit_cost max_units",
        *[
            (7, 1, 1, 99),
            (7, 1, 1, 0),
            (8, 1, 9, 4),
            (9, 1, 11, 99),
            (2, 1, 10, 5),
            (6, 1, 12, 99),
        ],
    )
    plan = diversification.diversification_plan(purchases, top=1, quotes=quotes)
    assert_rows(
        plan.select("to_vendor", "shifted_quantity"), [(8, 4.0), (2, 5.0), (9, 7.0)]
    )


def test_warns_when_diversification_target_is_unreachable(table, caplog):
    purchases = table(
        "purchases", "vendor_number brand purchase_price dollars", (1, None, 2, 50)
    )
    (row,) = diversification.diversification_plan(purchases).collect()
    assert (row.action, row.top_share_after_pct) == (diversification.NO_SHIFT, 100)
    assert "misses its target" in caplog.text


def test_no_shift_when_top_share_is_already_below_target(spark, typical_dir):
    (row,) = diversification_plan(spark, typical_dir, 99).collect()
    assert row.action == diversification.NO_SHIFT
    assert row.top_share_after_pct == pytest.approx(row.top_share_before_pct)


def test_clearance_selects_expected_action_per_sku(table):
    units_by_brand = {1: 230, 2: 230, 3: 100, 4: 100, 5: 200, 6: 10, 7: 130}
    purchases = table(
        "purchases",
        "vendor_number brand purchase_price quantity dollars",
        *((1, brand, 10, units, 10 * units) for brand, units in units_by_brand.items()),
    )
    sales = table(
        "store_sales",
        "vendor_no brand sales_date sales_quantity",
        *((1, brand, "2024-12-31", 130) for brand in (1, 5, 7)),
        (1, 2, "2024-12-31", 13),
        (9, 9, "2042-01-01", 1),
    )
    prices = table(
        "purchase_prices", "brand price", *((brand, 25) for brand in units_by_brand)
    )
    end_inventory = table(
        "end_inventory",
        "brand on_hand",
        *((brand, 999) for brand in units_by_brand if brand != 4),
    )
    plan = clearance.clearance_plan(
        purchases_by_sku(purchases), sales, dedup_price_list(prices), end_inventory
    )
    assert_rows(
        plan.select("brand", "action", "markdown_pct", "capital_freed"),
        [
            (1, clearance.MARKDOWN, 10.0, 200.0),
            (2, clearance.RETURN_TO_VENDOR, None, 2090.0),
            (3, clearance.RETURN_TO_VENDOR, None, 1000.0),
            (4, clearance.NO_ACTION, None, 0.0),
            (5, clearance.NO_ACTION, None, 0.0),
            (6, clearance.NO_ACTION, None, 0.0),
        ],
    )


def test_clearance_applies_elasticities_and_terms_and_follows_up_on_excess(
    spark, table
):
    # Each SKU has 500 units on hand at a unit cost of 10, of which 80 would sell at full price.
    skus = [(sku_id, sku_id) for sku_id in (1, 2, 3, 4)]
    purchases = table(
        "purchases",
        "vendor_number brand purchase_price quantity dollars",
        *((*sku, 10, 630, 6300) for sku in skus),
    )
    sales = table(
        "store_sales",
        "vendor_no brand sales_date sales_quantity",
        *((*sku, "2031-12-31", 130) for sku in skus),
    )
    prices = table(
        "purchase_prices", "brand price", *((brand, 100) for _, brand in skus)
    )
    end_inventory = table(
        "end_inventory", "brand on_hand", *((brand, 500) for _, brand in skus)
    )
    elasticities = spark.range(1, 5).selectExpr(
        "id AS brand", "if(id < 3, -2D, -0.5D) AS elasticity"
    )
    terms = table(
        "vendor_terms",
        "vendor_number return_limit_pct restocking_fee_pct",
        *[(2, 100, 0), (2, 0, 0), (3, 10, 20), (4, 50, 140)],
    )
    plan = clearance.clearance_plan(
        purchases_by_sku(purchases),
        sales,
        dedup_price_list(prices),
        end_inventory,
        elasticities=elasticities,
        terms=terms,
    )
    # At 40% off, 80 / 0.6^2 = 222 units sell: 142 extra, adding (222 * 0.6 - 80) * 100 dollars.
    assert_rows(
        plan.select("brand", "action", "follow_up", "units_cleared", "extra_cash"),
        [
            (
                1,
                clearance.MARKDOWN,
                clearance.RETURN_TO_VENDOR,
                420.0,
                5320 + 278 * 8.5,
            ),
            (2, clearance.MARKDOWN, clearance.STOP_ORDERING, 142.0, 5320.0),
            (3, clearance.RETURN_TO_VENDOR, clearance.STOP_ORDERING, 63.0, 63 * 8.0),
            (4, clearance.NO_ACTION, clearance.STOP_ORDERING, 0.0, 0.0),
        ],
    )


@pytest.mark.parametrize("job", [markdown_or_return_plan, store_transfer_plan])
def test_stock_plans_infer_year_from_sales(spark, typical_dir, tmp_path, job):
    table_names = (
        "purchases",
        "store_sales",
        "purchase_prices",
        "end_inventory",
        "vendor_terms",
    )
    tables = {name: read_rows(typical_dir, name) for name in table_names}
    for sale in tables["store_sales"]:
        sale["sales_date"] = sale["sales_date"] and sale["sales_date"] + timedelta(
            days=365
        )
    next_year_dir = write_tables(tmp_path, tables)
    assert_rows(job(spark, next_year_dir), job(spark, typical_dir, year=2024).collect())
    with pytest.raises(ValueError, match="last 13 weeks of 2030"):
        job(spark, next_year_dir, year=2030)


def test_clearance_covers_all_unsold_skus_and_never_exceeds_stock(spark, any_dir):
    plan = markdown_or_return_plan(spark, any_dir).collect()
    skus = expected_rows(
        any_dir, "sku_profit", "bought, vendor_number, brand, units_in - units_out"
    )
    assert_rows(
        [(row.vendor_number, row.brand, row.unsold_units) for row in plan],
        [sku[1:] for sku in skus if sku[0] and sku[-1] > 0],
    )
    for row in plan:
        assert (
            0
            <= row.units_cleared
            <= row.excess_units
            <= row.stock_units
            <= row.unsold_units
        )
        has_action = row.action != clearance.NO_ACTION
        assert (row.capital_freed > 0, row.extra_cash > 0) == (has_action, has_action)
