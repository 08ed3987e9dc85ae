"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.toolkit.combine import salted_join, union_by_name
from provender.toolkit.workspace import stage_to_parquet


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The edge count never increases, and each iteration roughly
    halves the length of a path.
    """
    parents_df = stage_to_parquet(
        edges_df.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
        .distinct(),
        "links",
    )
    while not _has_converged(parents_df):
        # A checkpoint would propagate the planner's size estimate, which every self-join squares.
        parents_df = stage_to_parquet(_small_star(_large_star(parents_df)), "links")
    return parents_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest parent of its smaller endpoint, if there is one."""
    min_parent_df = edges_df.groupBy("node").agg(F.min("root")).toDF("root", "onward")
    return (
        salted_join(edges_df, min_parent_df, ["root"], spread_by=["node"])
        .select("node", F.coalesce("onward", "root").alias("root"))
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parent_df = edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        salted_join(edges_df, min_parent_df, ["node"], spread_by=["root"], how="inner")
        .select(new_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has a parent."""
    endpoints_df = union_by_name(
        edges_df.select("node", F.lit(True).alias("points")),
        edges_df.select(F.col("root").alias("node"), F.lit(False).alias("points")),
    )
    is_unresolved = F.bool_or("points") & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_unresolved.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
