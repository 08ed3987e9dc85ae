"""Edge-case tests for the analyses, plus brute-force checks for those with no SQL equivalent."""

from collections import Counter, defaultdict
from itertools import groupby
from operator import itemgetter

import pytest

from provender.analyses import concentration, costing
from provender.functions.text import UNICODE_WHITESPACE
from provender.quality.audits import find_duplicate_rows
from provender.queries.profit import fifo_matched_margin, moving_average_cost
from provender.queries.validation import description_conflicts
from provender.toolkit import combine
from tests.support import assert_rows, expected_rows, read_rows


@pytest.fixture
def spend(table):
    def build(*vendor_dollars):
        rows = ((vendor, 1, dollars) for vendor, dollars in vendor_dollars)
        return table("purchases", "vendor_number purchase_price dollars", *rows)

    return build


@pytest.mark.usefixtures("many_partitions")
def test_top_vendors_include_ties_and_null_vendor_is_ranked_but_omitted(spend):
    purchases = spend((1, 40), (None, 25), (2, 10), (3, 10), (4, 10), (5, 5))
    assert_rows(
        concentration.spend_concentration(purchases, top=3).drop(
            "vendor_name", "share_pct"
        ),
        [
            (1, 1, 40.0, 40.0),
            (3, 2, 10.0, 75.0),
            (3, 3, 10.0, 85.0),
            (3, 4, 10.0, 95.0),
        ],
    )


@pytest.mark.parametrize(
    ("largest", "tiers"), [(80, ["A", "B", "C"]), (81, ["B", "C"])]
)
def test_abc_tier_uses_cumulative_spend_including_current_vendor(spend, largest, tiers):
    tiers_df = concentration.abc_tiers(spend((1, largest), (2, 95 - largest), (3, 5)))
    assert [row.abc_tier[0] for row in tiers_df.collect()] == tiers


def test_fifo_sale_spans_opening_stock_two_receipts_and_shortfall(table):
    sales = table(
        "store_sales",
        "store brand sales_date sales_quantity sales_dollars",
        (1, 1, "2024-02-01", 10, 200),
        (1, 1, "2024-01-31", 1.5, 15),
    )
    purchases = table(
        "purchases",
        "store brand receiving_date quantity purchase_price",
        (1, 1, "2024-06-01", 4, 7),
        (1, 1, "2024-01-02", 3, 5),
        (2, 1, "2024-01-02", 99, 1),
    )
    opening_stock = table(
        "begin_inventory", "store brand on_hand", (1, 1, 2), (1, 1, -9)
    )
    assert_rows(
        costing.fifo_matched_margin(sales, purchases, opening_stock),
        [
            (1, "2024-01", 1.5, 1.5, 0.0, 0.0, 0.0, 0.0),
            (1, "2024-02", 10.0, 0.5, 7.0, 2.5, 43.0, 140.0),
        ],
    )


@pytest.mark.usefixtures("many_partitions")
def test_fifo_matches_sql_with_small_blocks_and_no_broadcast(
    spark, untidy_dir, monkeypatch
):
    monkeypatch.setattr(costing, "RECEIPTS_PER_BLOCK", 3)
    monkeypatch.setattr(combine, "BROADCAST_ROWS", 0)
    expected = expected_rows(untidy_dir, "fifo_matched_margin")
    assert_rows(fifo_matched_margin(spark, untidy_dir), expected)


@pytest.mark.usefixtures("many_partitions")
def test_numbers_duplicates_across_partitions_and_ignores_hash_collisions(table):
    # Spark's hash skips nulls, so the last two rows collide even though they are not duplicates.
    invoices = table(
        "vendor_invoice", "quantity dollars", *[(1, 2)] * 300, (None, 7), (7, None)
    )
    assert_rows(
        find_duplicate_rows(invoices, "dollars"),
        [(n, 1, n, 2.0) for n in range(2, 301)],
    )


def test_moving_average_cost_matches_reference_implementation(spark, any_dir):
    def is_valid(row, *columns):
        return None not in get_key(row) and all(
            (row[column] or 0) > 0 for column in columns
        )

    get_key = itemgetter("store", "brand")
    opening_stock = Counter()
    movements = defaultdict(list)
    for row in read_rows(any_dir, "begin_inventory"):
        opening_stock[get_key(row)] += row["on_hand"] if is_valid(row, "on_hand") else 0
    for row in read_rows(any_dir, "purchases"):
        if row["receiving_date"] and is_valid(row, "quantity", "purchase_price"):
            amount = row["quantity"] * row["purchase_price"]
            movements[get_key(row)].append(
                (row["receiving_date"], row["quantity"], amount, 0)
            )
    keys_with_receipts = list(movements)
    for row in read_rows(any_dir, "store_sales"):
        if row["sales_date"] and is_valid(row, "sales_quantity"):
            movements[get_key(row)].append(
                (row["sales_date"], 0, 0, row["sales_quantity"])
            )

    expected = []
    for key in keys_with_receipts:
        by_day = groupby(sorted(movements[key]), itemgetter(0))
        daily_totals = [
            [sum(column) for column in zip(*(m[1:] for m in day))] for _, day in by_day
        ]
        stock, cogs = opening_stock[key], 0
        avg_cost = next(
            amount / received for received, amount, _ in daily_totals if received
        )
        for received, amount, sold in daily_totals:
            avg_cost = (
                (stock * avg_cost + amount) / (stock + received)
                if received
                else avg_cost
            )
            stock = max(stock + received - sold, 0)
            cogs = cogs + sold * avg_cost
        expected.append((*key, float(stock), avg_cost, float(cogs)))
    assert_rows(moving_average_cost(spark, any_dir), expected)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for diagonal, above, right_char in zip(previous_row, previous_row[1:], right):
            row.append(
                min(above + 1, row[-1] + 1, diagonal + (left_char != right_char))
            )
    return row[-1]


def test_description_conflicts_use_code_point_edit_distance_on_full_text(
    spark, any_dir
):
    list_descriptions = dict(
        expected_rows(any_dir, "price_list_dedup", "brand, description")
    )
    purchase_counts, sales_counts = (
        Counter(
            (row["brand"], (row["description"] or "").strip(UNICODE_WHITESPACE))
            for row in read_rows(any_dir, table_name)
        )
        for table_name in ("purchases", "store_sales")
    )
    expected = [
        (
            brand,
            text,
            list_text,
            purchase_counts[brand, text],
            sales_counts[brand, text],
            list_text and edit_distance(text, list_text),
        )
        for brand, text in purchase_counts | sales_counts
        if brand is not None
        and text
        and text != (list_text := list_descriptions.get(brand))
    ]
    assert_rows(description_conflicts(spark, any_dir), expected)
