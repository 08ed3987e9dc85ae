"""Jobs that fit, save and apply models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provender.models import elasticity
from provender.models.demand_forecast import backtest_forecast
from provender.models.freight_overcharge import backtest_freight
from provender.models.late_delivery import backtest_deliveries
from provender.models.seasonality import (
    compute_cluster_centroids,
    cluster_profiles,
    seasonal_profiles,
)
from provender.plans.mart import Mart
from provender.queries.job import job, resolve_output_dir, forwards_settings_to
from provender.sources.tables import Sources
from provender.toolkit.filesystem import join
from provender.toolkit.workspace import save_table


@job
def seasonal_brand_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each brand to one of four seasonal demand clusters and save the centroids."""
    clustered = cluster_profiles(
        seasonal_profiles(Sources.in_folder(spark, data_dir).sales)
    )
    path = join(resolve_output_dir(spark, output_dir), "seasonal_centres")
    save_table(compute_cluster_centroids(clustered), path)
    return clustered.select("brand", "peak_month", "cluster_id")


@job
def weekly_demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each brand's demand one week ahead, backtested on the year-end peak."""
    model_dir = join(resolve_output_dir(spark, output_dir), "demand_forecast")
    return backtest_forecast(Sources.in_folder(spark, data_dir).sales, model_dir)


@job
def late_delivery_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict lead time and late delivery risk for the last quarter's orders."""
    model_dir = join(resolve_output_dir(spark, output_dir), "delivery_model")
    return backtest_deliveries(Mart.in_folder(spark, data_dir).orders, model_dir)


@job
def freight_overcharge_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the expected freight for each invoice and flag likely overcharges."""
    model_dir = join(resolve_output_dir(spark, output_dir), "freight_model")
    return backtest_freight(Sources.in_folder(spark, data_dir).invoices, model_dir)


@job
@forwards_settings_to(elasticity.price_elasticity)
def price_elasticity(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Estimate the price elasticity of quantity per sale for each brand."""
    return elasticity.price_elasticity(
        Sources.in_folder(spark, data_dir).sales, **settings
    )
