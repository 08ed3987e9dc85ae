"""Estimate the price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_elasticity(sales: DataFrame, min_observations: int = 30) -> DataFrame:
    """Regress log quantity on log price per brand. The least squares slope is the elasticity.

    Brands with a constant price or quantity have no meaningful fit and are excluded.
    """
    quantity = F.col("sales_quantity")
    price = F.col("sales_price")
    has_variance = (F.min(price) < F.max(price)) & (F.min(quantity) < F.max(quantity))
    return (
        sales.filter(F.col("brand").isNotNull() & (quantity > 0) & (price > 0))
        .withColumns({"y": F.log(quantity), "x": F.log(price)})
        .groupBy("brand")
        .agg(
            F.count("*").alias("observations"),
            F.regr_slope("y", "x").alias("elasticity"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.regr_r2("y", "x").alias("r_squared"),
            has_variance.alias("varies"),
        )
        .filter(F.col("varies") & (F.col("observations") >= min_observations))
        .drop("varies")
    )
