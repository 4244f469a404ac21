"""Clusters of vectors by k-means on whole numbers.

Components are scaled to integers, so every sum, centroid and distance is exact and the
result does not depend on how the rows are dealt over tasks. Each vector keeps its dot
products with all centroids. After centroids move, only the components that changed are
multiplied and added to them; the distances follow from the dot products and the lengths.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerules.llm.common import Latest, lowest

COMPONENTS, CLUSTERS, ROUNDS, SEED = 64, 40, 5, 2
SCALE = 256
LARGEST = 1 << 27        # of a scaled component: squared distances stay below 2^63

STATE = "vec_id long, vector binary, dots binary, cluster int, distance long"


def _rows(column: pa.Array, width: int, kind: type) -> np.ndarray:
    """A column of packed numbers as a matrix with one row per value."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def _packed(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def scaled(vectors: np.ndarray) -> np.ndarray:
    """floor(256 * x) of every component."""
    whole = np.floor(SCALE * vectors)
    if np.abs(whole).max(initial=0) > LARGEST:
        raise ValueError(f"a component is beyond {LARGEST / SCALE:.0f}, too large for exact distances")
    return whole.astype(np.int64)


def product(vectors: np.ndarray, by: np.ndarray) -> np.ndarray:
    """The exact dot products of integer vectors with ``by``; by way of doubles, which are
    faster, where these hold every possible sum."""
    most = int(np.abs(vectors).max(initial=0)) * int(np.abs(by).max(initial=0)) * len(by)
    if most < 1 << 53:
        return (vectors.astype(np.float64) @ by.astype(np.float64)).astype(np.int64)
    return vectors @ by


def _start(clusters: int):
    """Vectors as packed integers, with dot products for centroids at the origin."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
                whole = scaled(flat.reshape(batch.num_rows, COMPONENTS))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), _packed(whole.astype(np.int32)),
                     pa.array([bytes(8 * clusters)] * batch.num_rows, pa.binary())],
                    ["vec_id", "vector", "dots"])
    return run


def _assign(old: np.ndarray, new: np.ndarray):
    """The dot products after the centroids moved from ``old`` to ``new``, and the nearest
    centroid of each vector, of equally near ones the first."""
    change, length = new - old, (new * new).sum(axis=1)
    moved = [(c, np.flatnonzero(row), row[row != 0]) for c, row in enumerate(change) if row.any()]

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _rows(batch.column("vector"), COMPONENTS, np.int32).astype(np.int64)
            dots = _rows(batch.column("dots"), len(new), np.int64).copy()
            for c, places, by in moved:
                dots[:, c] += product(vectors[:, places], by)
            distance = (vectors * vectors).sum(axis=1)[:, None] - 2 * dots + length
            nearest = distance.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), _packed(dots),
                 pa.array(nearest, pa.int32()),
                 pa.array(distance[np.arange(len(nearest)), nearest])],
                ["vec_id", "vector", "dots", "cluster", "distance"])
    return run


def _sums(clusters: int):
    """A task's own sums: a row for each cluster and component."""
    def run(batches):
        total, count = np.zeros((clusters, COMPONENTS), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            vectors = _rows(batch.column("vector"), COMPONENTS, np.int32)
            cluster = batch.column("cluster").to_numpy()
            count += np.bincount(cluster, minlength=clusters)
            for c in np.unique(cluster):
                total[c] += vectors[cluster == c].sum(axis=0, dtype=np.int64)
        c, place = np.nonzero(np.repeat(count[:, None] > 0, COMPONENTS, axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (c, place, total[c, place], count[c])],
            ["cluster", "place", "total", "n"])
    return run


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each cluster; an empty one keeps its centroid."""
    out = centroids.copy()
    sums = (state.select("vector", "cluster")
            .mapInArrow(_sums(len(centroids)), "cluster long, place long, total long, n long")
            .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    for row in sums.collect():  # one row per centroid and component
        out[row.cluster, row.place] = row.total // row.n
    return out


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
            seed: int = SEED) -> DataFrame:
    """The cluster of every vector of ``vectors`` (``vec_id``, ``embedding``).

    Vectors that are null, do not have 64 components, or hold a null or non-finite one are
    left out. The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``; with fewer vectors there are fewer clusters. Rows without an id are
    assigned and count in the means but are no first centroid. Repeated rows are vectors of
    their own. Components beyond half a million are an error. An empty table gives no rows.

    Columns: vec_id, cluster, distance (squared), cluster_inertia and inertia (distances
    summed over the cluster and over all), centroid_sha256 (of the final centroid's
    components, joined by commas).
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("vector")).where(
        f"size(vector) = {COMPONENTS} and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = lowest(kept.where("vec_id is not null").withColumn("name", name), "name", clusters)
    centroids = scaled(np.array([r.vector for r in first], np.float64).reshape(-1, COMPONENTS))
    if not first:  # only rows without an id, which then lie around the origin
        centroids = np.zeros((1, COMPONENTS), np.int64)

    latest = Latest(spark, "clusters")
    state = kept.mapInArrow(_start(len(centroids)), "vec_id long, vector binary, dots binary")
    old = np.zeros_like(centroids)
    for _ in range(rounds):
        state = latest.write(state.mapInArrow(_assign(old, centroids), STATE))
        old, centroids = centroids, _means(state, centroids)
    state = latest.write(state.mapInArrow(_assign(old, centroids), STATE))

    inertia = {r.cluster: int(r.sum) for r in state.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    digest = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    about = spark.createDataFrame(
        [(c, s, sum(inertia.values()), digest[c]) for c, s in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters."""
    return cluster(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
