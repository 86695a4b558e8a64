"""K-means clustering of vectors in whole numbers.

Components are scaled to integers, so distances and centroids are exact and
do not depend on how rows are spread over tasks.  Distances, assignments and
sums are built-in expressions; a round returns one row of sums per cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.llm.shared import read_table, stored

Centroids = Sequence[Sequence[int]]


def whole_vectors(vectors: DataFrame, dimensions: int = 64, scale: int = 1024) -> DataFrame:
    """vec_id and ``point``, the components times ``scale`` rounded down, of all usable ``vectors``.

    Vectors that are null, of another length, or with a null, infinite or
    undefined component are left out.
    """
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.filter(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("point"))


def nearest(point: Column, centroids: Centroids) -> Column:
    """Squared distance and number of the nearest centroid; of equally near ones the first."""
    def distance(centroid: Sequence[int]) -> Column:
        there = F.expr(f"array({', '.join(f'{x}L' for x in centroid)})")
        return F.aggregate(F.zip_with(point, there, lambda a, b: (a - b) * (a - b)),
                           F.lit(0).cast("long"), lambda total, part: total + part)
    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster"))
                                 for i, c in enumerate(centroids)]))


def fit(points: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3,
        dimensions: int = 64) -> list[list[int]]:
    """Centroids after ``rounds`` rounds over ``points`` (vec_id, point).

    They start as the vectors whose ids have the smallest hashes, and there
    are fewer if there are fewer vectors.  A centroid without vectors stays.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = [r["point"] for r in points.orderBy(digest, "point").limit(clusters).select("point").collect()]
    for _ in range(rounds if centroids else 0):
        sums = (points.select("point", nearest(F.col("point"), centroids)["cluster"].alias("cluster"))
                .groupBy("cluster").agg(F.count(F.lit(1)), *[F.sum(F.col("point")[i]) for i in range(dimensions)]))
        for cluster, n, *total in sums.collect():
            centroids[cluster] = [x // n for x in total]
    return centroids


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3,
                    dimensions: int = 64, scale: int = 1024) -> tuple[DataFrame, list[list[int]]]:
    """Every usable row of ``vectors`` (vec_id, embedding) with its cluster and squared distance; the centroids.

    Repeated rows count as often as they occur, and columns other than these
    two are not looked at.  Without usable vectors there are no rows and no
    centroids.  Distances are 64-bit numbers: components beyond about 100,000
    overflow them.
    """
    points = stored(whole_vectors(vectors, dimensions, scale), "whole-vectors")
    centroids = fit(points, clusters, rounds, seed, dimensions)
    if not centroids:
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    found = points.select("vec_id", nearest(F.col("point"), centroids).alias("found"))
    return stored(found.select("vec_id", "found.cluster", "found.distance"), "vector-clusters"), centroids


def run_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every landed embedding, and how tight the clusters are."""
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    # One row per cluster.
    sums = {r["cluster"]: r["total"] for r in
            found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = [(i, total, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest())
                for i, total in sums.items()]
    described = spark.createDataFrame(
        clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
