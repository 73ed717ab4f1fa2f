"""Cluster stations by their daily fill-level profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analytics.readings import fill, filter_valid_readings
from tallyard.operators.ranking import top_k
from tallyard.workspace import materialize

HOURS = range(24)


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return the hourly mean fill ``profile`` of stations with valid readings in all 24 hours."""
    by_hour = filter_valid_readings(readings).groupBy(
        "station", F.hour("ts").alias("hour")
    )
    sorted_fills = F.sort_array(F.collect_list(F.struct("hour", "fill")))
    by_station = by_hour.agg(F.avg(fill()).alias("fill")).groupBy("station")
    return by_station.agg(sorted_fills["fill"].alias("profile")).filter(
        F.size("profile") == len(HOURS)
    )


def cluster_stations(readings: DataFrame, k: int = 4, n_init: int = 3) -> DataFrame:
    """Return each station's k-means ``cluster`` and its profile's ``distance`` to the centroid.

    A single run can reach a local optimum that merges two station types, so the lowest-cost model
    of ``n_init`` runs is kept. Clusters are numbered from 0, ordered by their minimum station.
    There are fewer than ``k`` clusters only if there are fewer than ``k`` distinct profiles.
    """
    profiles = materialize(build_daily_profiles(readings))
    n_clusters = len(profiles.select("profile").distinct().take(k))
    if n_clusters > 1:
        points = profiles.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(k=n_clusters, maxIter=100, tol=1e-6)
        models = [kmeans.setSeed(seed).fit(points) for seed in range(n_init)]
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(points)
    else:
        assignments = profiles.withColumn("prediction", F.lit(0))

    clusters = assignments.groupBy("prediction").agg(
        F.min("station").alias("least"),
        F.array(*(F.avg(F.col("profile")[hour]) for hour in HOURS)).alias("mean"),
    )
    ranked_clusters = top_k(clusters, ["least"], k)
    squared_diffs = F.zip_with(
        "profile", "mean", lambda value, mean: (value - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(ranked_clusters), "prediction").select(
        "station", (F.col("rank") - 1).alias("cluster"), distance.alias("distance")
    )
