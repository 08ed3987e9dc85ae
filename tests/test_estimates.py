"""Tests that sketch estimates stay within their error bounds and that sampling is consistent."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from provender.analyses import sketches
from provender.operators.prices import dedup_price_list
from provender.operators.sampling import sample_vendors
from provender.plans.vendor_sample import compute_vendor_control_totals
from provender.queries.publishing import consistent_vendor_sample
from provender.queries.trends import (
    approx_heavy_brands,
    approx_price_quantiles,
    approx_vendor_reach,
)
from provender.sources.tables import Sources
from tests.support import assert_rows, expected_rows, read_rows, run_sql


def test_vendor_reach(spark, any_dir):
    exact = run_sql(
        any_dir,
        """SELECT vendor_no, coalesce(month, 'all'), count(*), count(DISTINCT (store, brand))
           FROM (SELECT *, strftime(sales_date, '%Y-%m') AS month FROM store_sales)
           WHERE vendor_no + store + brand IS NOT NULL AND month IS NOT NULL
           GROUP BY vendor_no, ROLLUP (month)""",
    ).fetchall()
    estimates = {
        row[:3]: row.placements for row in approx_vendor_reach(spark, any_dir).collect()
    }
    assert set(estimates) == {row[:3] for row in exact}
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact
    )


def test_merged_sketches_count_distinct_pairs_across_months(spark):
    sales = spark.range(600_000).selectExpr(
        "1L AS vendor_no",
        "id % 500 AS store",
        "id % 200000 div 500 AS brand",
        "make_date(2024, int(1 + id div 100000), 1) AS sales_date",
    )
    reach = sketches.vendor_reach(sketches.reach_sketches(sales)).collect()
    for row in reach:
        assert row.placements == pytest.approx(
            200_000 if row.period_name == "all" else 100_000, rel=0.05
        )


def test_price_quantiles(spark, any_dir):
    prices = defaultdict(list)
    for sale in read_rows(any_dir, "store_sales"):
        if sale["brand"] is not None and (sale["sales_price"] or 0) > 0:
            prices[sale["brand"]].append(float(sale["sales_price"]))
    list_prices = dict(
        expected_rows(any_dir, "price_list_dedup", "brand, actual_price")
    )

    rows = approx_price_quantiles(spark, any_dir).collect()
    assert sorted(row.brand for row in rows) == sorted(prices)
    for row in rows:
        ordered = sorted(prices[row.brand])
        count = len(ordered)
        tolerance = 0.01 * len(ordered) + 1
        assert (row.price_rows, row.actual_price) == (count, list_prices.get(row.brand))
        for q, estimate in [
            (0.05, row.price_p05),
            (0.5, row.price_p50),
            (0.95, row.price_p95),
        ]:
            min_rank = bisect_left(ordered, estimate) + 1
            max_rank = bisect_right(ordered, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * count <= max_rank + tolerance
            )


def test_price_quantile_rank_error_is_bounded_when_merging_many_sketches(spark, table):
    sales = spark.range(300_000, numPartitions=60).selectExpr(
        "1L AS brand", "CAST(id + 1 AS DECIMAL(18, 4)) AS sales_price"
    )
    row = sketches.price_quantiles(
        sales, dedup_price_list(table("purchase_prices", ""))
    ).first()
    assert row[2:5] == pytest.approx((15_000, 150_000, 285_000), abs=3_000)


def assert_heavy_hitter_brands(actual, sales):
    counts = sales.dropna(subset=["store", "brand"]).groupBy("store", "brand").count()
    store_totals = counts.groupBy("store").agg(F.sum("count").alias("lines"))
    joined = counts.join(store_totals, "store").join(actual, ["store", "brand"], "full")
    is_invalid = """count IS NULL OR CASE WHEN estimated_rows IS NULL THEN count >= 0.005 * lines
        ELSE count < 0.004 * lines OR abs(estimated_rows - count) > 0.001 * lines
            OR store_rows != lines END"""
    assert joined.filter(is_invalid).isEmpty()


def test_heavy_brands(spark, any_dir):
    assert_heavy_hitter_brands(
        approx_heavy_brands(spark, any_dir), Sources.in_folder(spark, any_dir).sales
    )


@pytest.mark.usefixtures("many_partitions")
def test_heavy_brands_when_cardinality_exceeds_sketch_capacity(spark):
    brand_expr = (
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 251 = 1 THEN -2 ELSE id END AS brand"
    )
    sales = spark.range(400_000, numPartitions=5).selectExpr("1L AS store", brand_expr)
    actual = sketches.heavy_brands(sales)
    assert [row.brand for row in actual.collect()] == [-1]
    assert_heavy_hitter_brands(actual, sales)


def test_vendor_sample_includes_all_rows_of_sampled_vendors(spark, any_dir, tmp_path):
    sources = Sources.in_folder(spark, any_dir)
    totals = (
        compute_vendor_control_totals(sources)
        .filter("vendor_number IS NOT NULL")
        .collect()
    )
    sampled = consistent_vendor_sample(spark, any_dir, str(tmp_path)).collect()
    sampled_vendors = {row.vendor_number for row in sampled}
    assert len(sampled_vendors) == math.ceil(len(totals) / 10)
    assert_rows(
        sampled, [row for row in totals if row.vendor_number in sampled_vendors]
    )
    assert (
        spark.read.parquet(str(tmp_path / "store_sales.parquet")).dtypes
        == sources.sales.dtypes
    )


def test_vendor_sampling_is_deterministic_for_a_given_seed(spark):
    vendors = spark.range(301).toDF("vendor_number")
    sample = set(sample_vendors(vendors).collect())
    assert len(sample) == 31
    assert sample == set(
        sample_vendors(vendors.union(vendors.limit(40)).repartition(5)).collect()
    )
    assert sample != set(sample_vendors(vendors, seed=1).collect())
