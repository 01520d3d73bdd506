"""Cluster sectors by their response to oil shocks."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oilwake.functions import ColumnOrName
from oilwake.operators.oil_alignment import SECTOR_KEY
from oilwake.workspace import materialise

_MIN_TASKS = 8
_PROFILES_PER_TASK = 200_000
_SEEDS = range(10)
_MAX_STEPS = 5000


def cluster_sectors(
    sensitivity: DataFrame, events: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Cluster sectors with k-means on their profiles (per-event correlations with oil).

    Returns fewer clusters only if there are too few distinct profiles. ``cluster`` is numbered by
    ascending mean oil correlation, and ``distance`` is the Euclidean distance to the centroid.
    """
    profiles = materialise(sector_profiles(sensitivity, events))
    num_sectors, num_distinct = profiles.agg(
        F.count("*"), F.count_distinct("profile")
    ).first()
    # Seeded initialisation samples by position, so partitioning and order must be deterministic.
    partitioned = profiles.repartition(
        max(_MIN_TASKS, num_sectors // _PROFILES_PER_TASK), *SECTOR_KEY
    )
    clustered = _assign_clusters(
        partitioned.sortWithinPartitions(*SECTOR_KEY), min(num_clusters, num_distinct)
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda value, centre: (value - centre) ** 2
    )
    return clustered.join(_compute_centroids(clustered), "group").select(
        *SECTOR_KEY,
        (_array_sum("profile") / F.size("profile")).alias("mean_correlation"),
        "cluster",
        F.sqrt(_array_sum(squared_diffs)).alias("distance"),
    )


def sector_profiles(sensitivity: DataFrame, events: DataFrame) -> DataFrame:
    """Build a per-event correlation vector for each sector with any correlation, filling gaps with 0."""
    by_event = F.map_from_entries(F.collect_list(F.struct("event", "correlation")))

    def get_correlation(event: Column) -> Column:
        # Round so that floating-point noise does not make equal profiles distinct.
        return F.round(F.coalesce(F.try_element_at("by_event", event), F.lit(0.0)), 12)

    return (
        sensitivity.filter(F.col("correlation").isNotNull())
        .groupBy(*SECTOR_KEY)
        .agg(by_event.alias("by_event"))
        .withColumn(
            "events", events.select(F.sort_array(F.collect_list("event"))).scalar()
        )
        .select(*SECTOR_KEY, F.transform("events", get_correlation).alias("profile"))
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each profile a ``group``, retrying with a new seed if any cluster is empty."""
    if num_clusters < 2:
        return profiles.withColumn("group", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    kmeans = KMeans(
        predictionCol="group", k=num_clusters, initSteps=3, tol=1e-5, maxIter=_MAX_STEPS
    )
    for seed in _SEEDS:
        summary = kmeans.setSeed(seed).fit(vectors).summary
        if summary.numIter >= _MAX_STEPS:
            raise ArithmeticError(f"k-means did not settle in {_MAX_STEPS} steps")
        if all(summary.clusterSizes):
            return summary.predictions
    raise RuntimeError(f"k-means found no split into {num_clusters} non-empty clusters")


def _compute_centroids(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's centroid and number the clusters by ascending coordinate sum."""
    axis_means = F.sort_array(F.collect_list(F.struct("axis", "mean")))
    sorted_centroids = F.sort_array(
        F.collect_list(F.struct(_array_sum("centre"), "centre", "group"))
    )
    return (
        clustered.select("group", F.posexplode("profile").alias("axis", "value"))
        .groupBy("group", "axis")
        .agg(F.avg("value").alias("mean"))
        .groupBy("group")
        .agg(axis_means["mean"].alias("centre"))
        .agg(sorted_centroids.alias("centres"))
        .select(F.posexplode("centres").alias("index", "each"))
        .select("each.group", "each.centre", (F.col("index") + 1).alias("cluster"))
    )


def _array_sum(values: ColumnOrName) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
