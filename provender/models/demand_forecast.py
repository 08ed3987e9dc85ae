"""Forecast each brand's demand one week ahead.

The forecast is a weighted sum of the brand's moving averages over several lookback windows. The
weights are pooled across all brands, so brands with sparse sales benefit from the others' data.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import zero_if_null, deterministic_sum, total
from provender.models.least_squares import fit_non_negative, predict_linear
from provender.operators.sales import filter_demand_lines
from provender.toolkit.filesystem import join
from provender.toolkit.workspace import checkpoint, save_table

# Each feature is the mean over at most this many weeks before the forecast week.
_LOOKBACK_WINDOWS = {f"last_{weeks}_weeks": weeks for weeks in (1, 2, 4, 8, 52)}
_FALLBACK_WINDOW = "last_4_weeks"
_WARM_UP_WEEKS = 4


@dataclass(frozen=True)
class BacktestConfig:
    """Train/test split in weeks. The default test period covers the year-end peak."""

    first_monday: date = date(2024, 1, 1)
    training_weeks: int = 40
    test_weeks: int = 12


def backtest_forecast(
    sales: DataFrame, folder: str, config: BacktestConfig = BacktestConfig()
) -> DataFrame:
    """Fit on the training weeks, then forecast each test week from the weeks before it.

    ``baseline_units`` is the brand's mean over the training weeks. Saves the ``model``, the
    ``forecasts`` and the forecast and baseline ``errors`` to the folder.
    """
    weekly_features = _with_features(checkpoint(_build_weekly_series(sales, config)))
    is_training_week = F.col("week") < config.training_weeks
    model = save_table(
        _fit_weights(weekly_features.filter(is_training_week)), join(folder, "model")
    )
    forecast = predict_linear(
        {name: F.col(name) for name in _LOOKBACK_WINDOWS}, model.first().asDict()
    )
    forecasts = weekly_features.filter(~is_training_week).select(
        "brand",
        F.date_add(F.lit(config.first_monday), F.col("week") * 7).alias("week_start"),
        F.col("units").alias("actual_units"),
        "baseline_units",
        forecast.alias("forecast_units"),
    )
    forecasts = save_table(forecasts, join(folder, "forecasts"))
    save_table(compute_forecast_errors(forecasts), join(folder, "errors"))
    return forecasts


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return a single row with the total absolute errors of the forecast and the baseline."""
    return forecasts.agg(
        *(
            deterministic_sum(F.abs(F.col(f"{method}_units") - F.col("actual_units")))
            .cast("double")
            .alias(f"{method}_error")
            for method in ("forecast", "baseline")
        )
    )


def _build_weekly_series(sales: DataFrame, config: BacktestConfig) -> DataFrame:
    """Build a dense array of weekly units for each brand with sales before the test period."""
    num_weeks = config.training_weeks + config.test_weeks
    # Sales before the first week are bucketed into week -1, only to show that the brand existed.
    week = F.greatest(
        F.floor(F.datediff("sales_date", F.lit(config.first_monday)) / 7), F.lit(-1)
    )
    is_training_week = F.col("week").between(0, config.training_weeks - 1)
    baseline = (
        total("units", where=is_training_week).cast("double") / config.training_weeks
    )
    dense_series = F.transform(
        F.sequence(F.lit(0), F.lit(num_weeks - 1)),
        lambda index: zero_if_null(F.col("by_week")[index]).cast("double"),
    )
    return (
        filter_demand_lines(sales)
        .filter(F.col("sales_date") < config.first_monday + timedelta(weeks=num_weeks))
        .groupBy("brand", week.alias("week"))
        .agg(total("sales_quantity").alias("units"))
        .groupBy("brand")
        .agg(
            F.min("week").alias("first_week"),
            F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias(
                "by_week"
            ),
            baseline.alias("baseline_units"),
        )
        .filter(F.col("first_week") < config.training_weeks)
        .select("brand", "baseline_units", dense_series.alias("series"))
    )


def _with_features(weekly_series: DataFrame) -> DataFrame:
    """Add trailing means per brand and week. ``sold_before[w]`` sums only weeks before ``w``."""
    sold_before = F.aggregate(
        "series",
        F.array(F.lit(0.0)),
        lambda acc, units: F.array_append(acc, F.element_at(acc, -1) + units),
    )
    week = F.col("week")
    prefix_sums = F.col("sold_before")

    def trailing_mean(weeks: int) -> Column:
        window_size = F.least(week, F.lit(weeks))
        return F.try_divide(
            prefix_sums[week] - prefix_sums[week - window_size], window_size
        )

    return (
        weekly_series.withColumn("sold_before", sold_before)
        .select("*", F.posexplode("series").alias("week", "units"))
        .withColumns(
            {name: trailing_mean(weeks) for name, weeks in _LOOKBACK_WINDOWS.items()}
        )
    )


def _fit_weights(train_df: DataFrame) -> DataFrame:
    """Fit the weights as a single row. Large brands have more influence but don't dominate."""
    weights = fit_non_negative(
        train_df.filter(F.col("week") >= _WARM_UP_WEEKS),
        features={name: F.col(name) for name in _LOOKBACK_WINDOWS},
        label=F.col("units"),
        weight=1 / (1 + F.col("last_8_weeks")),
    )
    if not any(weights.values()):
        weights[_FALLBACK_WINDOW] = 1.0
    columns = [F.lit(weight).alias(name) for name, weight in weights.items()]
    return train_df.sparkSession.range(1, numPartitions=1).select(*columns)
