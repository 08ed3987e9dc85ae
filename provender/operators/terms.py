"""The latest version of each vendor's commercial terms and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import clamp
from provender.functions.columns import all_not_null
from provender.sources.schemas import SKU_KEY


def get_latest_terms(terms: DataFrame) -> DataFrame:
    """Return each vendor's latest terms, with percentages clamped to [0, 100]."""
    clamped_columns = {
        name: clamp(name, 0, 100) for name in ("return_limit_pct", "restocking_fee_pct")
    }
    return _latest(terms, ["vendor_number"]).withColumns(clamped_columns)


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each SKU's latest quote, if its ``unit_cost`` and ``max_units`` are positive."""
    return _latest(quotes, SKU_KEY).filter(
        (F.col("unit_cost") > 0) & (F.col("max_units") > 0)
    )


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    value_struct = F.struct(*df.drop("row_no", *keys).columns)
    return (
        df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.max_by(value_struct, "row_no").alias("latest"))
        .select(*keys, "latest.*")
    )
