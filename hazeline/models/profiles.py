"""Clustering of sensors by their normalised daily PM2.5 profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from hazeline.analytics.hourly import filter_valid_readings
from hazeline.operators.joins import lookup_join
from hazeline.operators.selection import sensor_rows
from hazeline.session import materialize, run_concurrently

_HOURS_PER_DAY = 24


def sensor_profile_clusters(
    silver: DataFrame, k: int = 4, num_starts: int = 3
) -> DataFrame:
    """Cluster daily profiles with k-means and compute each one's `distance` to its centroid.

    A profile is a sensor's 24 hour-of-day means divided by their average, so it is scale-invariant.
    Sensors missing any hour of the day are excluded. The lowest-cost of `num_starts` fits is used.
    """
    profiles = materialize(_build_daily_profiles(silver)).withColumn(
        "features", array_to_vector("profile")
    )
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster_id", lit(0))
    else:
        # The block solver fails when there are fewer distinct profiles than clusters.
        kmeans = KMeans(predictionCol="cluster_id", k=k, maxIter=100, solver="row")
        fit_tasks = (
            partial(kmeans.fit, profiles, {kmeans.seed: seed})
            for seed in range(num_starts)
        )
        models = run_concurrently(silver.sparkSession, *fit_tasks)
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            profiles
        )
    centroid = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(_HOURS_PER_DAY))})"
    )
    centroids = clustered.groupBy("cluster_id").agg(centroid.alias("centre"))
    squared_distance = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in range(_HOURS_PER_DAY)
    )
    return lookup_join(clustered, centroids, ["cluster_id"]).selectExpr(
        "sensor_id",
        "reading_count",
        "cluster_id",
        f"sqrt({squared_distance}) AS distance",
    )


def _build_daily_profiles(silver: DataFrame) -> DataFrame:
    return (
        filter_valid_readings(sensor_rows(silver))
        .filter("pm25 > 0")
        .groupBy("sensor_id", F.hour("recorded_at").alias("hour"))
        .agg(avg("pm25").alias("pm25"), count("*").alias("rows"))
        .groupBy("sensor_id")
        .agg(
            F.sum("rows").alias("reading_count"),
            avg("pm25").alias("level"),
            sort_array(collect_list(struct("hour", "pm25"))).alias("hours"),
        )
        .filter(size("hours") == _HOURS_PER_DAY)
        .withColumn("profile", expr("transform(hours.pm25, mean -> mean / level)"))
        .drop("hours", "level")
    )
