"""Centroid clustering of embeddings by lookup tables of squared differences.

Components are whole numbers, of which few occur in a dimension.  For each
dimension, a table holds the squared difference of every occurring number to
every centroid; a distance is then a sum of entries looked up, exact and
without a multiplication per vector.  Vectors never leave their partition:
tasks send the sums and counts of each cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.groups import read_table, stored
from lumen.llm.vectors import in_whole_numbers, is_finite, matrix


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector (row) to each centroid (column)."""
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for values, centres in zip(vectors.T, centroids.T):
        occurring, at = np.unique(values, return_inverse=True)
        table = (occurring[:, None].astype(np.int64) - centres) ** 2
        total += table[at]
    return total


def next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of the mean of its nearest vectors; one without any stays."""
    dims = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(centroids), dims + 1), np.int64)  # the last column counts the vectors
        for batch in batches:
            rows = matrix(batch["vector"])
            nearest = squared_distances(rows, centroids).argmin(1)
            for cluster in np.unique(nearest):
                own = rows[nearest == cluster]
                found[cluster] += np.append(own.sum(0, dtype=np.int64), len(own))
        cluster, place = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(found[cluster, place])],
                                         ["cluster", "place", "total"])

    moved = np.zeros((len(centroids), dims + 1), np.int64)
    for row in (vectors.mapInArrow(sums, "cluster long, place long, total long")
                .groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect()):
        moved[row["cluster"], row["place"]] = row["total"]
    count = moved[:, -1:]
    return np.where(count > 0, moved[:, :-1] // np.maximum(count, 1), centroids)


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, nearest ``cluster`` (the smaller number on a tie) and squared ``distance`` of each vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = squared_distances(matrix(batch["vector"]), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(away.argmin(1).astype(np.int32)), pa.array(away.min(1))],
                ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long")


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """One row per vector of ``dims`` finite components: its cluster and how far it lies from the centroid.

    Components x count as ``floor(scale * x)``.  The first centroids are the
    vectors whose id has the smallest SHA-256 together with ``seed`` (fewer if
    there are fewer vectors); each round assigns all vectors and moves the
    centroids.  Returns vec_id, cluster, distance (squared), cluster_inertia
    and inertia (sum of the distances in the cluster and in all), and
    centroid_sha256 (of the final centroid's components, joined by commas).
    Other vectors, also null ones, take no part; repeated rows are vectors of
    their own; other columns are ignored, and an empty table gives no rows.
    """
    fit = is_finite("embedding") & (F.size("embedding") == dims)
    vectors = stored(embeddings.where(fit).select("vec_id", in_whole_numbers("embedding", scale).alias("vector")), "vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(draw, "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if len(first) else 0):
        centroids = next_centroids(vectors, centroids)
    found = stored(assigned(vectors, centroids), "clusters")
    inertia = {row["cluster"]: int(row["sum"]) for row in
               found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    facts = [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, row)).encode()).hexdigest())
             for i, row in enumerate(centroids.tolist())]
    named = embeddings.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all embeddings."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
