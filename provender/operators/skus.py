"""SKU-level aggregation of purchase or sale lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import total
from provender.functions.text import strip_to_null
from provender.sources.schemas import SKU_KEY


def aggregate_by_sku(lines: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures per SKU. Supports streaming."""
    return lines.groupBy(*SKU_KEY).agg(*(total(name).alias(name) for name in measures))


def aggregate_by_sku_with_description(
    lines: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum the measures per SKU and add the first non-blank description and its ``row_no``.

    A string in the aggregation buffer forces a sort aggregate. Grouping by description first keeps
    the pass over the lines a hash aggregate, so only its small result is sorted. The output has the
    same columns as the input, so it can be re-aggregated incrementally with newer lines.
    """
    sum_exprs = [total(name).alias(name) for name in measures]
    description_totals = (
        lines.groupBy(*SKU_KEY, "description")
        .agg(F.min("row_no").alias("row_no"), *sum_exprs)
        .withColumn("description", strip_to_null("description"))
    )
    first_description = F.min(
        F.when(F.col("description").isNotNull(), F.struct("row_no", "description"))
    )
    sku_totals = description_totals.groupBy(*SKU_KEY).agg(
        first_description.alias("first"), *sum_exprs
    )
    return sku_totals.select(*SKU_KEY, "first.*", *measures)
