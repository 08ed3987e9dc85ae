"""Estimate the expected freight for each invoice in order to detect overcharges.

Expected freight is a shared tariff (a fixed charge plus per-unit and per-dollar rates) multiplied
by a vendor factor. The two are fitted alternately, each time excluding outliers relative to the
previous estimate, so that overcharges do not inflate the expected freight.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provender.functions.amounts import ratio, total
from provender.models.least_squares import fit_non_negative, predict_linear
from provender.sources.schemas import BIGINT, DOUBLE, empty_table, table_schema
from provender.toolkit.combine import global_aggregate, salted_join
from provender.toolkit.filesystem import join
from provender.toolkit.workspace import checkpoint, save_table

OVERCHARGE_FACTOR = 2
HOLD_OUT_EVERY = 5

_FIT_ITERATIONS = 2
# An invoice is an inlier, and used for fitting, if its freight is within this factor of the estimate.
_OUTLIER_FACTOR = 3
# Vendor factors are shrunk towards 1, as if each vendor had this many extra invoices at the tariff.
_PRIOR_INVOICES = 1

_TARIFF_SCHEMA = table_schema(
    fixed=DOUBLE, per_unit=DOUBLE, per_dollar=DOUBLE, unit_value=DOUBLE
)
_VENDOR_FACTORS_SCHEMA = table_schema(vendor_number=BIGINT, vendor_factor=DOUBLE)


@dataclass(frozen=True)
class FreightModel:
    """A tariff and a table of vendor factors. Without training data, the per-dollar rate is None.

    The tariff's ``unit_value`` is used to impute units from dollars when an invoice has no quantity.
    """

    tariff: dict[str, float | None]
    vendor_factors: DataFrame

    @classmethod
    def fit(cls, invoices: DataFrame) -> FreightModel:
        """Fit to invoices with positive dollars, starting from a flat rate per dollar."""
        initial_rate, unit_value, invoice_count = invoices.agg(
            _geometric_mean(ratio("freight", "dollars")),
            _geometric_mean(ratio("dollars", "quantity")),
            F.count("*"),
        ).first()
        tariff = {"fixed": 0.0, "per_unit": 0.0, "unit_value": unit_value or 1.0}
        tariff["per_dollar"] = initial_rate or (0.0 if invoice_count else None)
        model = cls(tariff, empty_table(invoices.sparkSession, _VENDOR_FACTORS_SCHEMA))
        for _ in range(_FIT_ITERATIONS if initial_rate else 0):
            model = model._refit_tariff(invoices)._refit_factors(invoices)
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FreightModel:
        """Read a saved model."""
        tariff = (
            spark.read.schema(_TARIFF_SCHEMA)
            .parquet(join(folder, "tariff"))
            .first()
            .asDict()
        )
        return cls(
            tariff,
            spark.read.schema(_VENDOR_FACTORS_SCHEMA).parquet(
                join(folder, "vendor_factors")
            ),
        )

    def save(self, folder: str) -> None:
        """Write the model as two tables."""
        rates = [
            F.lit(self.tariff[name]).cast(DOUBLE).alias(name)
            for name in _TARIFF_SCHEMA.names
        ]
        single_row_df = self.vendor_factors.sparkSession.range(1, numPartitions=1)
        save_table(single_row_df.select(*rates), join(folder, "tariff"))
        save_table(self.vendor_factors, join(folder, "vendor_factors"))

    def predict(self, invoices: DataFrame) -> DataFrame:
        """Add the ``vendor_factor``, ``expected_freight`` and ``overcharged`` columns."""
        is_overcharged = F.col("freight") > OVERCHARGE_FACTOR * F.col(
            "expected_freight"
        )
        return (
            salted_join(
                invoices, self.vendor_factors, ["vendor_number"], spread_by=["row_no"]
            )
            .fillna({"vendor_factor": 1.0})
            .withColumn(
                "expected_freight", predict_linear(self._features(), self.tariff)
            )
            .withColumn("overcharged", is_overcharged.eqNullSafe(True))
        )

    def _features(self) -> dict[str, Column]:
        factor, quantity, dollars = map(F.col, ("vendor_factor", "quantity", "dollars"))
        units = F.when(quantity > 0, quantity).otherwise(
            dollars / self.tariff["unit_value"]
        )
        return {
            "fixed": factor,
            "per_unit": factor * units,
            "per_dollar": factor * dollars,
        }

    def _refit_tariff(self, invoices: DataFrame) -> FreightModel:
        """Refit the tariff on inliers, minimising relative error as errors grow with invoice size."""
        inliers = self.predict(invoices).filter(
            _is_inlier(ratio("freight", "expected_freight"))
        )
        weight = F.pow("expected_freight", -2)
        rates = fit_non_negative(inliers, self._features(), F.col("freight"), weight)
        return (
            replace(self, tariff={**self.tariff, **rates})
            if any(rates.values())
            else self
        )

    def _refit_factors(self, invoices: DataFrame) -> FreightModel:
        """Refit the vendor factors. Mostly-outlier vendors count as genuinely expensive or cheap."""
        freight_ratio = ratio("freight", "expected_freight")
        log_factor = F.log(freight_ratio * F.col("vendor_factor"))
        inlier_log_factor = F.when(_is_inlier(freight_ratio), log_factor)

        def smoothed_mean(values: Column) -> Column:
            return total(values) / (F.count(values) + _PRIOR_INVOICES)

        mostly_inliers = F.count(inlier_log_factor) * 2 > F.count(log_factor)
        mean_log_factor = F.when(
            mostly_inliers, smoothed_mean(inlier_log_factor)
        ).otherwise(smoothed_mean(log_factor))
        factor = F.round(F.exp(mean_log_factor), 6)
        has_free_shipping = (
            F.count_if(F.col("freight") == 0) * 2 > F.count("*") + _PRIOR_INVOICES
        )
        factors = (
            self.predict(invoices)
            .filter(F.col("vendor_number").isNotNull())
            .groupBy("vendor_number")
            .agg(
                F.when(has_free_shipping, 0.0).otherwise(factor).alias("vendor_factor")
            )
        )
        return replace(self, vendor_factors=checkpoint(factors))


def backtest_freight(invoices: DataFrame, folder: str) -> DataFrame:
    """Fit on 80% of the valid invoices, then score all of them with the saved model.

    Also saves the ``errors`` of the model and of a flat-rate baseline on the 20% holdout set.
    """
    valid_invoices = invoices.filter(
        (F.col("dollars") > 0) & (F.col("freight") >= 0)
    ).withColumn("held_out", F.col("row_no") % HOLD_OUT_EVERY == 0)
    train_df = valid_invoices.filter(~F.col("held_out"))
    FreightModel.fit(train_df).save(folder)
    scored_df = FreightModel.load(invoices.sparkSession, folder).predict(valid_invoices)

    flat_rate = global_aggregate(train_df, ratio(total("freight"), total("dollars")))
    estimates = {
        "model": F.col("expected_freight"),
        "flat_rate": F.col("dollars") * F.col("rate"),
    }
    errors = [
        F.percentile_approx(F.abs(F.col("freight") - estimate), 0.5).alias(
            f"{name}_median_error"
        )
        for name, estimate in estimates.items()
    ]
    holdout_df = scored_df.filter("held_out").withColumn("rate", flat_rate)
    save_table(
        holdout_df.agg(F.count("*").alias("held_out_rows"), *errors),
        join(folder, "errors"),
    )
    return scored_df.select(
        "row_no",
        "vendor_number",
        "freight",
        "held_out",
        "expected_freight",
        "overcharged",
    )


def _geometric_mean(value: Column) -> Column:
    return F.exp(F.round(F.avg(F.log(value)), 6))


def _is_inlier(freight_ratio: Column) -> Column:
    return freight_ratio.between(1 / _OUTLIER_FACTOR, _OUTLIER_FACTOR)
