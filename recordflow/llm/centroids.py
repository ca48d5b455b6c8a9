"""Clusters of vectors around centroids, with exact distances from packed bit planes.

Each vector of 64 whole numbers is stored as planes: plane ``j`` is one 64-bit number that holds bit
``j`` of every component. The last plane is the sign's and counts negative. A dot product is then a
sum over pairs of planes: the number of common bits, times the weights of both planes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.frames import read_table, saved
from recordflow.llm.vectors import scaled_vectors

DIMENSIONS = 64
#: Below this size of the components, every squared distance fits into a long.
LIMIT = 1 << 27


def packed(vectors: np.ndarray) -> np.ndarray:
    """The bit planes of whole-number vectors, lowest first, as few as the largest number needs."""
    largest = int(np.maximum(vectors, ~vectors).max(initial=0))
    bits = (vectors[:, None, :] >> np.arange(largest.bit_length() + 1)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def weights(n_planes: int) -> np.ndarray:
    powers = np.int64(1) << np.arange(n_planes, dtype=np.int64)
    powers[-1] *= -1
    return powers


def planes_of(column: pa.Array) -> np.ndarray:
    """Stored planes as one table. Rows with fewer planes than others repeat their sign plane."""
    lengths = column.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    place = np.minimum(np.arange(lengths.max(initial=1)), lengths[:, None] - 1)
    return column.flatten().to_numpy().view(np.uint64)[starts[:, None] + place]


def dot_products(planes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact dot products of all vectors with all centroids, both given as planes."""
    weight = weights(centroids.shape[1])
    return sum(w * (np.bitwise_count(planes[:, j, None, None] & centroids) @ weight)
               for j, w in enumerate(weights(planes.shape[1])))


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the first of equally near ones), and the squared distance to
    it without the vector's own square."""
    own = np.array([dot_products(c[None], c[None])[0, 0] for c in centroids])
    distance = own - 2 * dot_products(planes, centroids)
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(planes)), cluster]


def component_sums(planes: np.ndarray) -> np.ndarray:
    """The sum of the vectors, component by component."""
    bits = np.unpackbits(planes.view(np.uint8), axis=1, bitorder="little")
    return weights(planes.shape[1]) @ bits.reshape(len(planes), -1, DIMENSIONS).sum(axis=0, dtype=np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the rounded-down means of the vectors nearest to each.

    Every task adds up its own vectors, so Spark sums and the driver gets 64 numbers a centroid.
    """
    planes = packed(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(planes), DIMENSIONS + 1), np.int64)
        for batch in batches:
            own = planes_of(batch.column(0))
            cluster = nearest(own, planes)[0]
            for c in np.unique(cluster):
                members = np.ascontiguousarray(own[cluster == c])
                sums[c] += np.append(component_sums(members), len(members))
        places = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*places, sums.ravel())], ["cluster", "place", "total"])

    totals = vectors.select("planes").mapInArrow(add_up, "cluster long, place long, total long")
    table = np.zeros((len(planes), DIMENSIONS + 1), object)
    for row in totals.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        table[row.cluster, row.place] = int(row.total)
    return np.array([[s // row[-1] for s in row[:-1]] if row[-1] else old for row, old in zip(table, centroids)], np.int64)


def centroid_clusters(vectors: DataFrame, n_clusters: int = 8, rounds: int = 10, seed: int = 3,
                      id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id_column``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid_sha256``.

    Components are multiplied by 1024 and rounded down; all that follows is exact. The first
    centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``. Each round moves every
    centroid to the rounded-down mean of the vectors nearest to it; one without vectors stays.
    ``distance`` is squared, the inertias are its sums, and the hash is of the centroid's components.

    Vectors that are null, have not exactly 64 components, or hold a null or non-finite one are left
    out. With fewer vectors than clusters, each vector starts one; without any, the result is empty.
    Repeated rows count as often as they occur. A null id counts as empty text in the hash. Other
    columns are ignored. A component of 131,072 or more in size raises an error.
    """
    id_type = vectors.schema[id_column].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, whole = scaled_vectors(batch.column(1), DIMENSIONS, LIMIT)
            planes = packed(whole)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(usable), pa.ListArray.from_arrays(
                np.arange(len(planes) + 1, dtype=np.int32) * planes.shape[1], planes.view(np.int64).ravel())], ["id", "planes"])

    kept = saved(vectors.select(id_column, vector_column).mapInArrow(pack, f"id {id_type}, planes array<long>"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "planes").limit(n_clusters).select("planes").collect()
    centroids = np.array([component_sums(np.array([row.planes], np.int64).view(np.uint64)) for row in first],
                         np.int64).reshape(-1, DIMENSIONS)
    for _ in range(rounds if first else 0):
        before, centroids = centroids, moved(kept, centroids)
        if (before == centroids).all():
            break
    planes = packed(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = planes_of(batch.column(1))
            cluster, distance = nearest(own, planes)
            weight = weights(own.shape[1])
            square = sum(w * (np.bitwise_count(own[:, j, None] & own) @ weight) for j, w in enumerate(weight))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance + square)],
                                             ["id", "cluster", "distance"])

    assigned = saved(kept.mapInArrow(assign, f"id {id_type}, cluster int, distance long"))
    inertia = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = F.array(*(F.struct(F.lit(inertia.get(c, 0)).cast("long").alias("inertia"), F.lit(h).alias("sha256"))
                           for c, h in enumerate(hashes or [""])))[F.col("cluster")]
    return assigned.select(
        F.col("id").alias(id_column), "cluster", "distance", of_cluster["inertia"].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster["sha256"].alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings after ten rounds."""
    return centroid_clusters(read_table(spark, folder, "embeddings"))
