"""Predict an order's lead time and probability of late delivery at the time it is placed.

Each vendor's statistics are shrunk towards a global prior computed over all vendors. The fewer
orders a vendor has, the stronger the shrinkage, and unseen vendors fall back to the prior.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.operators.delivery import DEFAULT_SLA_DAYS
from provender.sources.schemas import ORDER_KEY
from provender.toolkit.combine import global_aggregate, salted_join
from provender.toolkit.filesystem import join
from provender.toolkit.workspace import checkpoint, save_table

DEFAULT_CUTOFF = date(2024, 10, 1)

# Weight of the global prior for each prediction, as a pseudo-count of orders.
_PRIOR_ORDERS = {"predicted_lead_days": 1, "late_probability": 3}


def fit_delivery_model(
    orders: DataFrame, sla_days: int = DEFAULT_SLA_DAYS
) -> DataFrame:
    """Return one row of predictions per vendor, plus a null-vendor fallback row for unseen vendors.

    Lead times are long-tailed, so the median is used. The exact median is cheap here because Spark
    keeps only a count per distinct number of days.
    """
    vendor_stats = checkpoint(
        orders.rollup("vendor_number").agg(
            F.count("*").alias("orders"),
            F.median("lead_days").alias("predicted_lead_days"),
            F.avg((F.col("lead_days") > sla_days).cast("int")).alias(
                "late_probability"
            ),
        )
    )

    def shrink_to_prior(name: str, prior_orders: int) -> Column:
        vendor_weight = F.col("orders") / (F.col("orders") + prior_orders)
        prior = _fallback_prediction(vendor_stats, name)
        return (prior + vendor_weight * (F.col(name) - prior)).alias(name)

    return vendor_stats.select(
        "vendor_number", *(shrink_to_prior(*item) for item in _PRIOR_ORDERS.items())
    )


def predict_deliveries(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_lead_days`` and ``late_probability``, based only on each order's vendor."""
    scored_df = salted_join(orders, model, ["vendor_number"], spread_by=["po_number"])
    return scored_df.withColumns(
        {
            name: F.coalesce(name, _fallback_prediction(model, name))
            for name in _PRIOR_ORDERS
        }
    )


def backtest_deliveries(
    orders: DataFrame,
    folder: str,
    cutoff: date = DEFAULT_CUTOFF,
    sla_days: int = DEFAULT_SLA_DAYS,
) -> DataFrame:
    """Fit and save a model on orders completed before the cutoff, and score those placed since."""
    valid_orders = checkpoint(orders.filter("is_valid"))
    model = fit_delivery_model(
        valid_orders.filter(F.col("last_receipt") < cutoff), sla_days
    )
    test_df = valid_orders.filter(F.col("po_date") >= cutoff).select(
        *ORDER_KEY, "lead_days"
    )
    return predict_deliveries(test_df, save_table(model, join(folder, "model")))


def _fallback_prediction(model: DataFrame, name: str) -> Column:
    return global_aggregate(model.filter(F.col("vendor_number").isNull()), F.max(name))
