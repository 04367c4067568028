"""K-means clustering of customs offices by the chapter distribution of their exports."""

from itertools import islice

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmill.analytics.amounts import sum_nonzero_by
from tariffmill.workspace import stage

MAX_ITERATIONS = 100

# K-means converges to a local optimum, so the lowest-cost of several runs is used. Runs that
# produce an empty cluster are discarded and do not count towards the minimum.
MIN_KMEANS_RUNS = 3
MAX_KMEANS_RUNS = 12


def build_office_profiles(amounts: DataFrame) -> DataFrame:
    """Compute each office's total and ``profile``, the square roots of its chapter shares.

    The Euclidean distance between two profiles is then proportional to the Hellinger distance
    between their chapter distributions.
    """
    chapter_totals = stage(
        sum_nonzero_by(amounts.dropna(subset="customs"), "customs", "chapter")
    )

    def sqrt_share(chapter: Column) -> Column:
        return F.sqrt(
            F.zeroifnull(F.try_element_at("by_chapter", chapter)) / F.col("amount")
        )

    return (
        chapter_totals.groupBy("customs")
        .agg(
            F.sum("amount").alias("amount"),
            F.map_from_entries(F.collect_list(F.struct("chapter", "amount"))).alias(
                "by_chapter"
            ),
        )
        .withColumn(
            "chapters",
            chapter_totals.agg(F.sort_array(F.collect_set("chapter"))).scalar(),
        )
        .select(
            "customs", "amount", F.transform("chapters", sqrt_share).alias("profile")
        )
    )


def segment_offices(amounts: DataFrame, n_segments: int, seed: int) -> DataFrame:
    """Assign each office to a k-means ``segment``, with its squared ``distance`` to the centroid.

    No segment is empty. There are fewer than ``n_segments`` segments only if there are fewer
    distinct profiles than that.
    """
    assigned = _assign_clusters(stage(build_office_profiles(amounts)), n_segments, seed)
    centroids = (
        assigned.select("segment", F.posexplode("profile").alias("axis", "value"))
        .groupBy("segment", "axis")
        .agg(F.avg("value").alias("mean"))
        .groupBy("segment")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias(
                "centre"
            )
        )
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda value, mean: F.pow(value - mean, 2)
    )
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return assigned.join(stage(centroids), "segment").select(
        "customs", "amount", "segment", distance.alias("distance")
    )


def _assign_clusters(offices: DataFrame, n_segments: int, seed: int) -> DataFrame:
    profiles = offices.select("profile").distinct()
    if profiles.count() <= n_segments:
        sorted_profiles = profiles.agg(F.sort_array(F.collect_list("profile"))).scalar()
        position = F.array_position(sorted_profiles, F.col("profile")).cast("int")
        return offices.withColumn("segment", position - 1)

    features = offices.withColumn("features", array_to_vector(F.col("profile")))
    kmeans = KMeans(
        k=n_segments, maxIter=MAX_ITERATIONS, tol=1e-6, predictionCol="segment"
    )
    candidates = (
        kmeans.setSeed(seed + n).setInitSteps(2 + n).fit(features)
        for n in range(MAX_KMEANS_RUNS)
    )
    models = list(
        islice(
            (model for model in candidates if all(model.summary.clusterSizes)),
            MIN_KMEANS_RUNS,
        )
    )
    if not models:
        raise RuntimeError(
            f"K-means left a segment empty in each of {MAX_KMEANS_RUNS} starts"
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return stage(best_model.transform(features).drop("features"))
