"""Build launch curves from each game's first two weeks and cluster them by shape."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.operators.lifecycle import compute_peaks_by_age
from playtide.scale.joins import join_lookup

LAUNCH_DAYS = 14
NUM_LAUNCH_CLUSTERS = 5


def build_launch_curves(snapshots: DataFrame) -> DataFrame:
    """Build a ``curve`` of ln(daily peak / first peak) for each game sampled on every launch day."""
    peaks = F.sort_array(F.collect_list(F.struct("age_days", "players")))["players"]
    return (
        compute_peaks_by_age(snapshots)
        .filter(F.col("age_days") < LAUNCH_DAYS)
        .groupBy("place_id", "first_day")
        .agg(peaks.alias("peaks"))
        .filter(F.size("peaks") == LAUNCH_DAYS)
        .selectExpr(
            "place_id", "first_day", "transform(peaks, p -> ln(p / peaks[0])) AS curve"
        )
    )


def curve_distance(left: str, right: str) -> Column:
    """Return the Euclidean distance between two curve columns."""
    sum_of_squares = " + ".join(
        f"pow({left}[{day}] - {right}[{day}], 2)" for day in range(LAUNCH_DAYS)
    )
    return F.expr(f"sqrt({sum_of_squares})")


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Compute the size and centroid (mean curve) of each cluster."""
    daily_means_sql = ", ".join(f"avg(curve[{day}])" for day in range(LAUNCH_DAYS))
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("games"), F.expr(f"array({daily_means_sql}) AS mean_curve")
    )


def with_centroid_distance(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each curve's ``distance`` from its cluster centroid."""
    return join_lookup(clustered, centroids, ["cluster"]).select(
        *clustered.columns, curve_distance("curve", "mean_curve").alias("distance")
    )


def cluster_launches(
    curves: DataFrame, num_clusters: int = NUM_LAUNCH_CLUSTERS, num_runs: int = 2
) -> DataFrame:
    """Assign each curve a ``cluster`` using the lowest-cost model from ``num_runs`` k-means runs.

    ``curves`` is scanned repeatedly, so pass a materialized or checkpointed DataFrame.
    """
    if curves.isEmpty():
        return curves.withColumn("cluster", F.lit(0))
    points = curves.withColumn("features", array_to_vector("curve"))
    # The block solver fails on a partition with fewer curves than clusters.
    models = (
        KMeans(
            k=num_clusters, seed=seed, tol=0.01, solver="row", predictionCol="cluster"
        ).fit(points)
        for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return _fill_empty_clusters(
        best_model.transform(points).drop("features"), num_clusters
    )


def _fill_empty_clusters(clustered: DataFrame, num_clusters: int) -> DataFrame:
    """Fill each empty k-means cluster with the farthest outlier from clusters whose curves differ."""
    nonempty_ids = {
        row.cluster for row in clustered.select("cluster").distinct().collect()
    }
    for empty_id in sorted(set(range(num_clusters)) - nonempty_ids):
        has_distinct_curves = (F.min("curve") != F.max("curve")).alias("is_mixed")
        splittable_clusters = (
            clustered.groupBy("cluster").agg(has_distinct_curves).filter("is_mixed")
        )
        candidates = with_centroid_distance(
            clustered, compute_centroids(clustered).join(splittable_clusters, "cluster")
        )
        farthest = candidates.orderBy(F.desc("distance"), "place_id").first()
        if farthest is None:
            break
        new_cluster = F.when(F.col("curve") == F.lit(farthest.curve), empty_id)
        clustered = clustered.withColumn("cluster", F.coalesce(new_cluster, "cluster"))
    return clustered
