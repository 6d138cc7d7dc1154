"""Cluster pickup zones by their hourly demand profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.zones import ZONE
from tripflow.schemas import PICKUP
from tripflow.scratch import checkpoint

HOURS_PER_DAY = 24

# k-means runs until the centroids converge; this limit only guards against non-convergence.
MAX_ITERATIONS = 1000


def build_zone_profiles(trips_df: DataFrame, min_rows: int = 50) -> DataFrame:
    """Compute pickup count, peak hour and hourly shares for zones with at least ``min_rows`` trips."""
    counts_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "count")))
    counts = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), F.lit(0)),
    )
    return (
        trips_df.filter(F.col(ZONE).isNotNull() & F.col(PICKUP).isNotNull())
        .groupBy(ZONE, F.hour(PICKUP).alias("hour"))
        .count()
        .groupBy(ZONE)
        .agg(F.sum("count").alias("row_count"), counts_by_hour.alias("by_hour"))
        .filter(F.col("row_count") >= min_rows)
        .select(
            ZONE,
            "row_count",
            (F.array_position(counts, F.array_max(counts)) - 1).alias("peak_hour"),
            F.transform(counts, lambda count: count / F.col("row_count")).alias(
                "profile"
            ),
        )
    )


def cluster_zones(
    profiles_df: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Run k-means on :func:`build_zone_profiles` output, adding squared distances to centroids."""
    features_df = checkpoint(profiles_df.sortWithinPartitions(ZONE))
    features_df = features_df.withColumn("features", array_to_vector("profile"))
    centroids = [
        profile for (profile,) in features_df.select("profile").distinct().take(2)
    ]
    if len(centroids) < 2:
        clustered_df = features_df.withColumn("cluster_no", F.lit(0))
    else:
        model = KMeans(
            k=num_clusters,
            predictionCol="cluster_no",
            maxIter=MAX_ITERATIONS,
            tol=0.0,
            seed=seed,
        ).fit(features_df)
        clustered_df = model.transform(features_df)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroid = F.get(F.lit(centroids).cast("array<array<double>>"), "cluster_no")
    squared_diffs = F.zip_with(
        "profile", centroid, lambda share, mean: (share - mean) ** 2
    )
    return clustered_df.select(
        ZONE,
        "row_count",
        "peak_hour",
        F.col("cluster_no").cast("bigint"),
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x).alias(
            "squared_distance"
        ),
    )
