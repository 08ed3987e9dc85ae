"""Tests that the models outperform their baselines on held-out data, without data leakage."""

from collections import Counter
from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from provender.models import seasonality
from provender.models.demand_forecast import backtest_forecast
from provender.models.freight_overcharge import backtest_freight
from provender.models.late_delivery import DEFAULT_CUTOFF, backtest_deliveries
from provender.models.least_squares import fit_non_negative
from provender.operators.delivery import compute_order_lead_times
from provender.queries import modelling
from provender.sources.tables import Sources
from tests.support import assert_rows, expected_rows, part_files, read_rows


@pytest.fixture
def typical(spark, typical_dir):
    return Sources.in_folder(spark, typical_dir)


def test_least_squares_drops_feature_with_negative_coefficient(spark):
    x = F.col("id").cast("double")
    one = F.lit(1.0)
    increasing_fit, decreasing_fit = (
        fit_non_negative(
            spark.range(3), {"constant": one, "slope": x}, label, weight=one
        )
        for label in (2 + 3 * x, 9 - 3 * x)
    )
    assert increasing_fit == {"constant": 2, "slope": 3}
    assert decreasing_fit == {"constant": 6, "slope": 0}


@pytest.mark.parametrize(
    "job",
    [
        modelling.seasonal_brand_clusters,
        modelling.weekly_demand_forecast,
        modelling.late_delivery_model,
        modelling.freight_overcharge_model,
    ],
)
def test_models_handle_dirty_and_empty_tables(spark, untidy_dir, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
    predictions = [row[-2:] for row in job(spark, untidy_dir).collect()]
    assert predictions and all(
        0 <= value < float("inf") for row in predictions for value in row
    )


def test_clustering_converges_is_deterministic_and_beats_peak_quarter_baseline(
    spark, typical, typical_dir, tmp_path
):
    clusters = modelling.seasonal_brand_clusters(spark, typical_dir, str(tmp_path))
    profiles = seasonality.seasonal_profiles(typical.sales)
    pdf = profiles.join(clusters, ["brand", "peak_month"]).toPandas()
    shares = pdf[seasonality.SHARE_COLUMNS].to_numpy()

    def compute_distances(labels):
        centroids = np.array(
            [shares[labels == label].mean(axis=0) for label in range(4)]
        )
        squared_dists = ((shares[:, None] - centroids) ** 2).sum(axis=2)
        return squared_dists[np.arange(len(shares)), labels], squared_dists.min(axis=1)

    assigned_dists, nearest_dists = compute_distances(pdf.cluster_id.to_numpy())
    assert len(pdf) == clusters.count() > 200
    assert np.allclose(shares.sum(axis=1), 1)
    assert (shares.argmax(axis=1) + 1 == pdf.peak_month).all()
    assert (assigned_dists <= nearest_dists).mean() >= 0.98
    assert (
        assigned_dists.sum()
        <= compute_distances(pdf.peak_quarter.to_numpy() - 1)[0].sum()
    )
    assert spark.read.parquet(str(tmp_path / "seasonal_centres")).count() == 4

    shuffled = seasonality.cluster_profiles(profiles.repartition(5))
    assert_rows(shuffled.select(*clusters.columns), clusters.collect())


@pytest.mark.parametrize(("shapes", "clusters"), [(9, 4), (2, 2)])
def test_all_clusters_are_used_when_all_brands_peak_in_same_quarter(
    table, shapes, clusters
):
    sales = [(brand, "2024-01-05", 1 + brand % shapes) for brand in range(20)]
    sales += [(brand, "2024-02-05", 3) for brand in range(20)]
    profiles = seasonality.seasonal_profiles(
        table("store_sales", "brand sales_date sales_quantity", *sales), 1
    )
    clustered = seasonality.cluster_profiles(profiles)
    assert clustered.select("cluster_id").distinct().count() == clusters


def test_forecast_beats_baseline(spark, typical_dir, tmp_path):
    weekly_units = Counter()
    training_units = Counter()
    for sale in read_rows(typical_dir, "store_sales"):
        brand, day, units = (
            sale["brand"],
            sale["sales_date"],
            sale["sales_quantity"] or 0,
        )
        if brand is not None and day and units > 0:
            weekly_units[brand, day - timedelta(days=day.weekday())] += units
            training_units[brand] += units if day < date(2024, 10, 7) else 0
    week_starts = [date(2024, 10, 7) + timedelta(weeks=week) for week in range(12)]

    rows = modelling.weekly_demand_forecast(spark, typical_dir, str(tmp_path)).collect()
    assert_rows(
        [row[:4] for row in rows],
        [
            (brand, day, float(weekly_units[brand, day]), training_units[brand] / 40)
            for brand in +training_units
            for day in week_starts
        ],
    )
    errors = spark.read.parquet(str(tmp_path / "demand_forecast" / "errors")).first()
    assert errors.forecast_error == pytest.approx(
        sum(abs(r.forecast_units - r.actual_units) for r in rows)
    )
    assert errors.forecast_error <= 0.85 * errors.baseline_error


def test_forecast_has_no_leakage_from_current_or_future_weeks(typical, tmp_path):
    cutoff = date(2024, 11, 4)
    inflated = F.col("sales_quantity") * F.when(
        F.col("sales_date") >= cutoff, 50
    ).otherwise(1)
    original, perturbed = (
        backtest_forecast(sales, str(tmp_path))
        .where(F.col("week_start") <= cutoff)
        .drop("actual_units")
        .collect()
        for sales in (
            typical.sales,
            typical.sales.withColumn("sales_quantity", inflated),
        )
    )
    assert sorted(original) == sorted(perturbed)


def test_delivery_model_beats_global_mean_baseline(spark, typical_dir, tmp_path):
    orders = expected_rows(
        typical_dir, "po_lead_times", "po_date, last_receipt, lead_days"
    )
    training = [
        days for _, received, days in orders if days >= 0 and received < DEFAULT_CUTOFF
    ]
    mean_lead_days = mean(training)
    late_rate = mean(days > 14 for days in training)

    rows = modelling.late_delivery_model(spark, typical_dir, str(tmp_path)).collect()
    assert len(rows) == sum(
        days >= 0 and po_date >= DEFAULT_CUTOFF for po_date, _, days in orders
    )
    mae = mean(abs(row.predicted_lead_days - row.lead_days) for row in rows)
    assert mae <= 0.85 * mean(abs(mean_lead_days - row.lead_days) for row in rows)
    brier_score = mean(
        (row.late_probability - (row.lead_days > 14)) ** 2 for row in rows
    )
    assert brier_score <= mean((late_rate - (row.lead_days > 14)) ** 2 for row in rows)
    assert part_files(tmp_path / "delivery_model" / "model")


def test_unseen_vendor_falls_back_to_global_prediction_if_available(table, tmp_path):
    orders = compute_order_lead_times(
        table(
            "purchases",
            "vendor_number po_number po_date receiving_date",
            (1, 1, "2024-01-01", "2024-01-05"),
            (2, 1, "2024-01-01", "2024-01-21"),
            (3, 1, "2024-10-01", "2024-10-02"),
        )
    )
    assert_rows(backtest_deliveries(orders, str(tmp_path)), [(3, 1, 1, 12.0, 0.5)])
    assert_rows(
        backtest_deliveries(orders.where("vendor_number = 3"), str(tmp_path)),
        [(3, 1, 1, None, None)],
    )


def test_freight_model_beats_flat_rate_baseline(spark, typical_dir, tmp_path):
    invoices = {
        row["row_no"]: (float(row["dollars"]), float(row["freight"]))
        for row in read_rows(typical_dir, "vendor_invoice")
        if (row["dollars"] or 0) > 0
        and row["freight"] is not None
        and row["freight"] >= 0
    }
    dollars, freight = map(
        sum, zip(*(amounts for row_no, amounts in invoices.items() if row_no % 5))
    )

    rows = modelling.freight_overcharge_model(
        spark, typical_dir, str(tmp_path)
    ).collect()
    held_out = [row for row in rows if row.held_out]
    assert sorted(row.row_no for row in rows) == sorted(invoices)
    assert all(
        row.overcharged == (row.freight > 2 * row.expected_freight) for row in rows
    )
    flat_error = median(
        abs(row.freight - invoices[row.row_no][0] * freight / dollars)
        for row in held_out
    )
    assert (
        median(abs(row.freight - row.expected_freight) for row in held_out)
        <= 0.8 * flat_error
    )
    errors = spark.read.parquet(str(tmp_path / "freight_model" / "errors")).first()
    assert (
        errors.held_out_rows == len(held_out) and errors.model_median_error < flat_error
    )


def test_freight_model_has_no_leakage_from_held_out_rows(typical, tmp_path):
    inflated = F.col("freight") * F.when(F.col("row_no") % 5 == 0, 50).otherwise(1)
    original, perturbed = (
        backtest_freight(invoices, str(tmp_path))
        .select("row_no", "expected_freight")
        .collect()
        for invoices in (
            typical.invoices,
            typical.invoices.withColumn("freight", inflated),
        )
    )
    assert sorted(original) == sorted(perturbed)


def test_freight_model_flags_only_the_outlier_for_high_rate_vendor(table, tmp_path):
    rates = {1: 0.01, 2: 0.01, 3: 0.08, 4: 0}
    invoices = [
        (vendor, quantity, 20 * quantity, round(20 * quantity * rate, 2))
        for quantity in range(10, 50)
        for vendor, rate in rates.items()
    ]
    invoices_df = table(
        "vendor_invoice",
        "vendor_number quantity dollars freight",
        *invoices,
        (3, 10, 200, 160)
    )
    flagged = backtest_freight(invoices_df, str(tmp_path)).where("overcharged")
    assert_rows(flagged.select("row_no"), [(161,)])


def test_expected_freight_is_null_only_without_training_rows(table, tmp_path):
    invoices = table(
        "vendor_invoice", "row_no dollars freight", (5, 100, 3), (6, 100, 0)
    )
    predicted = backtest_freight(invoices, str(tmp_path)).select(
        "expected_freight", "overcharged"
    )
    assert_rows(predicted, [(0.0, True), (0.0, False)])
    untrained = backtest_freight(invoices.where("row_no = 5"), str(tmp_path))
    assert untrained.first().expected_freight is None
