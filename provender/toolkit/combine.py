"""Union, aggregation and join helpers that mitigate data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.toolkit.workspace import checkpoint

DEFAULT_SALTS = 16
# Limit replication of lookups that grow with the data; AQE handles the remaining skew.
LARGE_LOOKUP_SALTS = 4
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 * 2**20
ROWS_PER_TASK = 500_000

_SALT = "_salt"


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by replaces a chain of full outer joins with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned_df = union_by_name(*single_row_dfs)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over the whole DataFrame as a scalar subquery."""
    return df.agg(agg_expr).scalar()


def estimate_num_partitions(df: DataFrame) -> int:
    """Count the rows and return one partition per ``ROWS_PER_TASK``, with at least one per core.

    Spark sizes a shuffle by its compressed bytes and never adds partitions to an aggregation,
    which overloads tasks when the grouping key is nearly unique.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(df.count() / ROWS_PER_TASK))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    salts: int = DEFAULT_SALTS,
    where: Column | None = None,
) -> DataFrame:
    """Join to a much smaller lookup table, salting the join key to handle skew.

    Each key's rows are hashed into ``salts`` buckets by the ``spread_by`` columns, and the lookup
    is replicated once per salt. Salting also forces a separate shuffle on both sides, which AQE
    needs in order to measure an aggregated lookup and to split partitions that are still skewed.
    ``where`` is an additional join condition.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join cannot keep unmatched lookup rows, as '{how}' would"
        )
    salted_df = df.withColumn(
        _SALT, F.pmod(F.xxhash64(*spread_by), F.lit(salts)).cast("int")
    )
    lookup_keys = {key: f"_lookup_{key}" for key in [*on, _SALT]}
    # Unlike explode, unpivot lets the planner see the replicated size before choosing a broadcast.
    replicated_df = (
        lookup_df.selectExpr(
            "*", *(f"{salt} AS {_SALT}{salt}" for salt in range(salts))
        )
        .unpivot(lookup_df.columns, None, "_copy", _SALT)
        .withColumnsRenamed(lookup_keys)
    )
    conditions = [
        F.col(key) == F.col(lookup_key) for key, lookup_key in lookup_keys.items()
    ]
    joined_df = salted_df.join(
        replicated_df, conditions if where is None else [*conditions, where], how
    )
    return joined_df.drop(_SALT, "_copy", *lookup_keys.values())


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join raw records to a narrow lookup table, avoiding a shuffle of ``df`` where possible.

    The lookup is materialized and measured first. It is broadcast if it fits within
    ``BROADCAST_ROWS`` rows and ``BROADCAST_BYTES`` as JSON; otherwise a salted join is used.
    In both cases, the columns of ``df`` come first.
    """
    lookup_df = checkpoint(lookup_df)
    num_rows, num_bytes = lookup_df.agg(
        F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    if num_rows > BROADCAST_ROWS or (num_bytes or 0) > BROADCAST_BYTES:
        return salted_join(df, lookup_df, on, spread_by, how, salts=LARGE_LOOKUP_SALTS)
    lookup_keys = {key: f"_lookup_{key}" for key in on}
    conditions = [
        F.col(key) == F.col(lookup_key) for key, lookup_key in lookup_keys.items()
    ]
    joined_df = df.join(
        F.broadcast(lookup_df.withColumnsRenamed(lookup_keys)), conditions, how
    )
    return joined_df.drop(*lookup_keys.values())
