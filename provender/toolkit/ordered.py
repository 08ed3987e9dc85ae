"""Rankings, running totals and exact quantiles without a single-partition global sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from provender.functions.amounts import zero_if_null
from provender.functions.columns import ColumnOrName
from provender.toolkit.combine import LARGE_LOOKUP_SALTS, global_aggregate, salted_join
from provender.toolkit.workspace import checkpoint

_SLICE_COLUMN = "_slice"
_GROUP_COLUMN = "_group"


def so_far(window: WindowSpec) -> WindowSpec:
    """Set the window frame to span from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def top_n_with_rank(
    df: DataFrame,
    n: int,
    rank_by: Column,
    tiebreakers: Sequence[ColumnOrName],
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows in order, ranked by ``rank_by`` only so that ties share a rank.

    The top rows have the same ranks among themselves as in the full DataFrame, so the window
    only has to process ``n`` rows.
    """
    top_df = df.orderBy(rank_by, *tiebreakers).limit(n)
    return top_df.withColumn(rank_col, F.rank().over(Window.orderBy(rank_by))).orderBy(
        rank_by, *tiebreakers
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, ColumnOrName],
    within: Sequence[str] = (),
    lows: Mapping[str, ColumnOrName] | None = None,
    grand_totals: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add running totals, including the current row, globally or within groups of any size.

    A plain window would send each group to a single task. Instead, the rows are evenly
    range-partitioned, each partition is summed independently, and the group's total from preceding
    partitions is added as an offset. ``order_by`` must be unique within a group, so that a
    partition boundary can fall between any two rows. ``lows`` defines running minimums, and
    ``grand_totals`` defines sums over the whole DataFrame.
    """
    lows, grand_totals = lows or {}, grand_totals or {}
    # Range boundaries are sampled, so checkpoint to give all consumers below the same partitions.
    partitioned_df = checkpoint(
        df.repartitionByRange(*within, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    group_key = F.struct(_SLICE_COLUMN, *within)
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*within, _SLICE_COLUMN)
        .agg(
            *(F.sum(amount).alias(name) for name, amount in amounts.items()),
            *(F.min(value).alias(name) for name, value in lows.items()),
        )
        .select(
            group_key.alias(_GROUP_COLUMN),
            (F.count("*").over(preceding_window) > 0).alias("continues"),
            *(F.sum(name).over(preceding_window).alias(name) for name in amounts),
            *(F.min(name).over(preceding_window).alias(name) for name in lows),
        )
        .filter("continues")
        .drop("continues")
    )
    local_window = so_far(Window.partitionBy(_SLICE_COLUMN, *within).orderBy(*order_by))
    running_sums = {
        name: zero_if_null(name) + zero_if_null(F.sum(x).over(local_window))
        for name, x in amounts.items()
    }
    running_mins = {
        name: F.least(name, F.min(x).over(local_window)) for name, x in lows.items()
    }
    # Only a partition's first group can continue from an earlier partition, so the broadcast
    # holds at most one offset row per partition.
    return (
        partitioned_df.withColumn(_GROUP_COLUMN, group_key)
        .join(F.broadcast(offsets_df), _GROUP_COLUMN, "left")
        .withColumns(running_sums | running_mins)
        .withColumns(
            {
                name: global_aggregate(partitioned_df, F.sum(x))
                for name, x in grand_totals.items()
            }
        )
        .drop(_SLICE_COLUMN, _GROUP_COLUMN)
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based global row number as ``position`` and the total count as ``row_count``."""
    one = F.lit(1)
    return running_totals(
        df, order_by, {"position": one}, grand_totals={"row_count": one}
    )


def with_rank(
    df: DataFrame, column: str, spread_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global rank (1 plus the number of rows with a smaller value) at any scale."""
    counts_df = running_totals(
        df.groupBy(column).count(), [column], {"so_far": "count"}
    )
    ranks_df = counts_df.select(
        column, (F.col("so_far") - F.col("count") + 1).cast("int").alias(output_col)
    )
    return salted_join(df, ranks_df, [column], spread_by, salts=LARGE_LOOKUP_SALTS)


def with_ntile(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_tiles: int, output_col: str
) -> DataFrame:
    """Add the equivalent of ``ntile``: consecutive, evenly sized buckets, larger ones first."""
    row_index = F.col("position") - 1
    tile_size = F.expr(f"row_count div {num_tiles}")
    num_large_tiles = F.col("row_count") % num_tiles
    tile_index = F.when(
        row_index < num_large_tiles * (tile_size + 1),
        F.call_function("div", row_index, tile_size + 1),
    ).otherwise(F.call_function("div", row_index - num_large_tiles, tile_size))
    return (
        with_global_row_number(df, order_by)
        .withColumn(output_col, (tile_index + 1).cast("int"))
        .drop("position", "row_count")
    )


def exact_percentile(df: DataFrame, column: str, percentile: float) -> Column:
    """Return the smallest value with at least ``percentile`` percent of values at or below it."""
    meets_percentile = F.col("up_to_here") * 100 >= F.col("value_count") * F.lit(
        Decimal(str(percentile))
    )
    return global_aggregate(
        _cumulative_counts(df, column), F.min(F.when(meets_percentile, F.col(column)))
    )


def exact_median(df: DataFrame, column: str) -> Column:
    """Return the exact median, averaging the two middle values when the count is even."""
    midpoint_offset = F.col("up_to_here") * 2 - F.col("value_count")
    lower = F.min(F.when(midpoint_offset >= 0, F.col(column)))
    upper = F.min(F.when(midpoint_offset > 0, F.col(column)))
    return global_aggregate(_cumulative_counts(df, column), (lower + upper) / 2)


def _cumulative_counts(df: DataFrame, column: str) -> DataFrame:
    counts_df = df.filter(F.col(column).isNotNull()).groupBy(column).count()
    return running_totals(
        counts_df,
        [column],
        {"up_to_here": "count"},
        grand_totals={"value_count": "count"},
    )
