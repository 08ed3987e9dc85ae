"""Sampling of the source tables for trial rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.toolkit.combine import global_aggregate
from provender.toolkit.ordered import with_global_row_number

DEFAULT_SAMPLE_ROWS = 5_000

# Each top-k task sends its k rows to a single final task, so use fewer, larger partitions.
_TOP_K_TASKS = 2_000


def head_sample(df: DataFrame, size: int = DEFAULT_SAMPLE_ROWS) -> DataFrame:
    """Return the first ``size`` rows, ordered by ``row_no``.

    The ``row_no`` cutoff is computed from that column alone, so the scan for full rows can skip
    nearly every row group.
    """
    first_row_numbers = (
        df.select("row_no").coalesce(_TOP_K_TASKS).orderBy("row_no").limit(size)
    )
    rows_within_cutoff = df.filter(
        F.col("row_no") <= global_aggregate(first_row_numbers, F.max("row_no"))
    )
    return rows_within_cutoff.orderBy("row_no").limit(size)


def sample_vendors(mentions: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Sample ``1 / one_in`` of vendors, rounded up. Deterministic for a seed and set of vendors."""
    vendors = mentions.select("vendor_number").distinct()
    hashed_vendors = vendors.withColumn("lot", F.xxhash64(F.lit(seed), "vendor_number"))
    return (
        with_global_row_number(hashed_vendors, ["lot", "vendor_number"])
        .filter((F.col("position") - 1) * one_in < F.col("row_count"))
        .select("vendor_number")
    )
