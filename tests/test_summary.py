"""Tests for the vendor summary and its validation, on synthetic data checkable by hand."""

import logging
from collections import Counter

import pytest

from provender.operators.delivery import reliability_tier
from provender.operators.purchases import purchases_by_sku
from provender.operators.summary import MATCHED, PURCHASE_ONLY, SALES_ONLY
from provender.plans.mart import Mart
from provender.quality.integrity import integrity_checks
from provender.quality.report import (
    SINGLE_TIER_WARNING,
    build_report_rows,
    write_report,
)
from provender.quality.rule_checks import compare_name_rules
from provender.queries.validation import validation_report
from provender.sources.tables import Sources
from tests.support import STATEMENTS, assert_rows, expected_rows, part_files, run_sql


@pytest.fixture
def tables(table):
    return {
        "purchases": table(
            "purchases",
            "vendor_number vendor_name brand description po_number po_date receiving_date "
            "purchase_price quantity dollars",
            (1, "ACME INC ", 10, "Gin", 100, "2024-01-01", "2024-01-05", 5, 100, 500),
            (1, "ACME LLC", 10, "Gin", 100, "2024-01-01", "2024-01-17", 6, 200, 1200),
            (1, "ACME INC", 11, None, 101, "2024-03-01", "2024-03-15", 10, 30, 300),
            (1, "ACME LLC", 10, "Gin", 102, "2024-03-10", "2024-03-08", 0, 5, 0),
            (2, "BOLT", 20, "Rum", 200, "2024-02-10", "2024-02-09", 0, 4, 0),
        ),
        "store_sales": table(
            "store_sales",
            "vendor_no vendor_name brand description sales_date sales_quantity sales_dollars",
            (1, "ACME LLC", 10, "Gin", "2024-01-20", 240, 2400),
            (2, "BOLT", 20, "Rum", None, 4, 100),
        ),
        "purchase_prices": table(
            "purchase_prices",
            "brand description price volume",
            (10, "Gin", 9, "750"),
            (10, "Gin", 11, "750"),
            (11, "Vodka", 15, "Unknown"),
        ),
        "vendor_invoice": table(
            "vendor_invoice",
            "vendor_number vendor_name freight",
            (1, "ACME INC", 100),
            (
                2,
                "BOLT",
                7,
            ),
        ),
        "begin_inventory": table(
            "begin_inventory", "brand on_hand price", (10, 20, 10), (99, 1, 1)
        ),
        "end_inventory": table(
            "end_inventory", "brand on_hand price", (10, 60, 10), (11, 30, 15)
        ),
    }


@pytest.fixture
def mart(spark, tables):
    return Mart(Sources.from_frames(spark, **tables))


def test_summary_values_for_each_row_type(mart):
    rows_by_brand = {row.brand: row for row in mart.vendor_summary.collect()}
    expected = {
        "vendor_name": ["ACME INC", "ACME INC", "BOLT"],
        "row_type": [MATCHED, PURCHASE_ONLY, SALES_ONLY],
        "description": ["Gin", "Vodka", "Rum"],
        "purchase_price": [1700 / 300, 10, None],
        "actual_price": [11, 15, None],
        "freight_cost": [85, 15, 0],
        "gross_profit": [700, -300, None],
        "profit_margin": [700 / 24, None, None],
        "stock_turnover": [4.25, 300 / 225, None],
        "sell_through_rate": [0.8, 0, None],
        "unsold_inventory_value": [340, 300, 0],
        "zero_price_rows_excluded": [1, 0, 0],
    }
    for column, values in expected.items():
        assert [
            rows_by_brand[brand][column] for brand in (10, 11, 20)
        ] == pytest.approx(values), column


def test_unit_price_is_weighted_by_quantity(table):
    purchases = table(
        "purchases",
        "vendor_number brand purchase_price quantity dollars",
        (1, 10, 2, 90, 180),
        (1, 10, 12, 10, 120),
        (2, 20, 4, 5, 20),
        (2, 20, 7, -5, -35),
    )
    assert_rows(
        purchases_by_sku(purchases).select("brand", "purchase_price"),
        [(10, 3.0), (20, 5.5)],
    )


def test_summary_without_inventory_warns_and_has_null_turnover(spark, tables, caplog):
    del tables["end_inventory"]
    with caplog.at_level(logging.WARNING):
        summary_df = Mart(Sources.from_frames(spark, **tables)).vendor_summary
    assert [row.stock_turnover for row in summary_df.collect()] == [None] * 3
    assert "stock_turnover will be null" in caplog.text


def test_lead_time_and_otif_use_last_receipt_date(spark, mart, tables):
    assert_rows(mart.vendor_lead_time, [(1, "ACME INC", 2, 15.0, 14, 16, 1.0, 1)])
    assert_rows(mart.vendor_otif, [(1, "ACME INC", 2, 1, 50.0, "TIER_3_AT_RISK")])
    relaxed_sla_mart = Mart(Sources.from_frames(spark, **tables), sla_days=16)
    assert_rows(
        relaxed_sla_mart.vendor_otif, [(1, "ACME INC", 2, 2, 100.0, "TIER_1_RELIABLE")]
    )


def test_reliability_tier_thresholds_are_inclusive(spark):
    rates_df = spark.createDataFrame(
        [(95.0,), (94.99,), (80.0,), (79.99,)], "rate double"
    )
    tiers = [row[0][:6] for row in rates_df.select(reliability_tier("rate")).collect()]
    assert tiers == ["TIER_1", "TIER_2", "TIER_2", "TIER_3"]


def test_vendor_name_rules_can_disagree(mart):
    comparison_df = compare_name_rules(mart.sources.purchases, mart.vendor_name_map)
    assert_rows(
        comparison_df,
        [
            (1, "ACME INC", "ACME LLC", "ACME INC", False),
            (2, "BOLT", None, None, False),
        ],
    )


def test_report_flags_freight_mismatch_and_warns_on_single_tier(mart, tmp_path):
    mart.save(["validation_figures"], str(tmp_path))
    checks = {
        row.check_name: row
        for row in build_report_rows(mart.validation_figures).collect()
    }
    assert checks["purchase_total_matches"].check_value == 1
    assert checks["freight_total_matches"].check_value == 0
    assert checks["negative_lead_time_rows_detected"].check_value == 2
    assert {name for name, row in checks.items() if row.warning} == {
        "otif_unique_tier_count"
    }

    write_report(mart.validation_figures, str(tmp_path / "report"))
    (report,) = (file.read_text() for file in part_files(tmp_path / "report"))
    for line in (
        "Sales, source: 2,500.00",
        "Freight agrees: no",
        f"WARNING: {SINGLE_TIER_WARNING}",
    ):
        assert f"   {line}\n" in report


def test_report_rows_match_validation_metrics(spark, any_dir):
    metrics = run_sql(any_dir, STATEMENTS.select("validation_metrics"))
    expected = dict(zip(metrics.columns, metrics.fetchall()[0]))
    unsold_total = expected_rows(
        any_dir, "sku_profit", "round(coalesce(sum(unsold), 0), 2)"
    )
    expected["total_unsold_inventory_value"] = unsold_total[0][0]

    rows = validation_report(spark, any_dir).collect()
    assert Counter(row.section_no for row in rows) == {1: 9, 2: 6, 3: 5, 4: 3, 5: 5}
    assert all(
        row.check_value == expected[row.check_name] and row.report_line for row in rows
    )


def test_all_integrity_checks_run_on_corrupt_summary(mart):
    summary_df = mart.vendor_summary
    corrupt_df = (
        summary_df.filter("brand = 10")
        .replace(340.0, -1.0)
        .replace(700 / 24, float("inf"))
    )
    checks_df = integrity_checks(
        mart.sources, summary_df.union(corrupt_df), mart.vendor_sales_monthly
    )
    assert {row.check_name: row.passed for row in checks_df.collect()} == {
        "unique_keys": False,
        "finite_margins": False,
        "unsold_not_negative": False,
        "names_unpadded": False,
        "sales_only_present": True,
        "turnover_differs": True,
        "twelve_months": None,
        "purchase_total": False,
        "sales_total": False,
        "freight_total": None,
    }
