"""K-means clustering of brands by their monthly demand profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.functions.amounts import (
    zero_if_null,
    safe_divide,
    deterministic_sum,
    total,
)
from provender.operators.sales import filter_demand_lines
from provender.toolkit.workspace import checkpoint

# One cluster is initialized from each calendar quarter.
NUM_CLUSTERS = 4
SHARE_COLUMNS = [f"share_{month}" for month in range(1, 13)]

# K-means has converged once at most this fraction of brands would be reassigned.
_CONVERGENCE_THRESHOLD = 0.005
_DISTANCE_EPSILON = 1e-18

Centroids = dict[int, list[float]]


def seasonal_profiles(sales: DataFrame, min_rows: int = 30) -> DataFrame:
    """Compute each brand's share of units by calendar month, peak month and peak quarter.

    Brands with fewer than ``min_rows`` demand lines are excluded.
    """
    monthly_totals = [
        total("units", where=F.col("month") == month) for month in range(1, 13)
    ]
    monthly_units = [F.col("units")[index] for index in range(12)]
    # Non-nullable columns avoid a null check on every term of the distance expression.
    shares = [zero_if_null(safe_divide(units, "all_units")) for units in monthly_units]
    quarterly_units = F.array(
        *(sum(monthly_units[start : start + 3]) for start in range(0, 12, 3))
    )
    return (
        filter_demand_lines(sales)
        .groupBy("brand", F.month("sales_date").alias("month"))
        .agg(F.count("*").alias("rows"), total("sales_quantity").alias("units"))
        .groupBy("brand")
        .agg(
            total("rows").alias("rows"),
            total("units").alias("all_units"),
            F.array(*monthly_totals).alias("units"),
        )
        .filter(F.col("rows") >= min_rows)
        .select(
            "brand",
            _argmax(F.col("units")).alias("peak_month"),
            _argmax(quarterly_units).alias("peak_quarter"),
            *(share.alias(name) for share, name in zip(shares, SHARE_COLUMNS)),
        )
    )


def cluster_profiles(profiles: DataFrame, max_passes: int = 200) -> DataFrame:
    """Run k-means on the output of ``seasonal_profiles`` and add a ``cluster_id``.

    MLlib's k-means uses a random initialization that depends on the partitioning. Initializing
    from the peak quarters instead makes the result deterministic, and no worse than grouping by
    peak quarter. Raises ``RuntimeError`` if it has not converged after ``max_passes`` iterations.
    """
    profiles = checkpoint(profiles)
    assignment = F.col("peak_quarter") - 1
    centroids, _ = _update_centroids(profiles, assignment, assignment)
    if not centroids:
        return profiles.withColumn("cluster_id", assignment)
    for _ in range(max_passes):
        seeded_centroids = _seed_empty_cluster(profiles, centroids)
        new_assignment = _nearest_centroid(seeded_centroids)["cluster"]
        new_centroids, reassigned_fraction = _update_centroids(
            profiles, new_assignment, assignment
        )
        if (
            reassigned_fraction <= _CONVERGENCE_THRESHOLD
            and seeded_centroids == centroids
        ):
            return profiles.withColumn("cluster_id", assignment)
        assignment = new_assignment
        centroids = new_centroids
    raise RuntimeError(
        f"The seasonal clusters have not settled after {max_passes} passes"
    )


def compute_cluster_centroids(clustered_profiles: DataFrame) -> DataFrame:
    """Return the brand count and mean profile of each cluster."""
    return clustered_profiles.groupBy("cluster_id").agg(*_centroid_aggregates())


def _centroid_aggregates() -> list[Column]:
    means = [
        deterministic_sum(share).cast("double") / F.count("*")
        for share in SHARE_COLUMNS
    ]
    return [F.count("*").alias("brands"), F.array(*means).alias("profile")]


def _update_centroids(
    profiles: DataFrame, assignment: Column, previous_assignment: Column
) -> tuple[Centroids, float]:
    """Return the centroids for a cluster assignment and the fraction of brands reassigned."""
    cluster_stats = (
        profiles.withColumns(
            {"cluster_id": assignment, "previous": previous_assignment}
        )
        .groupBy("cluster_id")
        .agg(
            *_centroid_aggregates(),
            F.count_if(F.col("cluster_id") != F.col("previous")).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in cluster_stats) / max(
        1, sum(row.brands for row in cluster_stats)
    )
    return {row.cluster_id: row.profile for row in cluster_stats}, reassigned_fraction


def _seed_empty_cluster(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Seed one empty cluster, if any, with the profile farthest from its nearest centroid."""
    empty_clusters = [
        cluster_id for cluster_id in range(NUM_CLUSTERS) if cluster_id not in centroids
    ]
    if not empty_clusters:
        return centroids
    distance_and_profile = F.struct(
        _nearest_centroid(centroids)["distance"], F.array(*SHARE_COLUMNS)
    )
    distance, profile = profiles.agg(F.max(distance_and_profile)).first()[0]
    return (
        {**centroids, empty_clusters[0]: profile}
        if distance > _DISTANCE_EPSILON
        else centroids
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster``."""

    def build_distance_struct(cluster_id: int, centroid: list[float]) -> Column:
        terms = (
            f"pow({share} - {mean!r}D, 2)"
            for share, mean in zip(SHARE_COLUMNS, centroid)
        )
        distance = F.expr(" + ".join(terms))
        return F.struct(distance.alias("distance"), F.lit(cluster_id).alias("cluster"))

    return F.array_min(
        F.array(*(build_distance_struct(*item) for item in sorted(centroids.items())))
    )


def _argmax(values: Column) -> Column:
    return F.array_position(values, F.array_max(values)).cast("int")
