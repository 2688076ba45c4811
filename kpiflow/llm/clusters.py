"""Group vectors around centroids with exact whole-number arithmetic.

Every vector keeps its inner product with every centroid. When a round moves a centroid, only the components that
changed are multiplied and added to the stored products; the nearest centroid is then read off them anew. Vectors,
sums and centroids are whole numbers, so neither the number of tasks nor their order changes a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.llm.topk import whole_numbers
from kpiflow.session import fresh_folder

#: Components from here on would let a squared distance exceed 64 bits.
COMPONENT_LIMIT = 2**26
#: Vectors measured at a time within a task.
CHUNK = 4096
_STORED = "vec_id long, vector binary, products binary, cluster int, distance long"


def _matrix(packed: pd.Series, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype).reshape(len(packed), width).astype(np.int64)


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact matrix product of whole numbers, in double precision where every sum stays below 2**53."""
    if int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1] < 2**53:
        return (left.astype(float) @ right.astype(float)).astype(np.int64)
    return left @ right


def add_changes(products: np.ndarray, vectors: np.ndarray, old: np.ndarray, new: np.ndarray) -> None:
    """Turn products with the old centroids into products with the new ones, by the components that differ."""
    for number, change in enumerate(new - old):
        moved = np.flatnonzero(change)
        if len(moved):
            products[:, number] += _product(vectors[:, moved], change[moved, None])[:, 0]


def _measured(rows: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """Bring the stored products from the old centroids to the new ones and assign every vector again."""
    k, width = new.shape
    lengths = (new**2).sum(axis=1)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.iloc[at:at + CHUNK]
                vectors = _matrix(part["vector"], np.int32, width)
                products = (_matrix(part["products"], np.int64, k) if part["products"].notna().all()
                            else np.zeros((len(part), k), np.int64))
                add_changes(products, vectors, old, new)
                apart = lengths - 2 * products
                nearest = apart.argmin(axis=1)
                distance = apart[np.arange(len(part)), nearest] + (vectors**2).sum(axis=1)
                yield part.assign(products=[p.tobytes() for p in products], cluster=nearest.astype(np.int32), distance=distance)

    return rows.select("vec_id", "vector", "products", "cluster", "distance").mapInPandas(measure, _STORED)


def _centroids(rows: DataFrame, old: np.ndarray) -> np.ndarray:
    """The whole-number mean of each cluster's vectors; a cluster without vectors keeps its centroid."""
    k, width = old.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            vectors, cluster = _matrix(batch["vector"], np.int32, width), batch["cluster"].to_numpy()
            order = np.argsort(cluster, kind="stable")
            present, starts = np.unique(cluster[order], return_index=True)
            if len(present):
                sums[present] += np.add.reduceat(vectors[order], starts, axis=0)
                counts += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(counts)
        if len(used):
            yield pd.DataFrame({"cluster": used.astype(np.int32), "n": counts[used], "sums": list(sums[used])})

    parts = rows.select("vector", "cluster").mapInPandas(add_up, "cluster int, n long, sums array<long>")
    # At most one row per centroid and component reaches the driver.
    totals = (parts.select("cluster", "n", F.posexplode("sums").alias("at", "s")).groupBy("cluster", "at")
              .agg(F.sum("n").alias("n"), F.sum("s").alias("s")).toPandas())
    new = old.copy()
    new[totals["cluster"], totals["at"]] = totals["s"].to_numpy() // totals["n"].to_numpy()
    return new


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose ids have the smallest hashes, in that order; a missing id comes last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return np.array([r["vector"] for r in rows], np.int64)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a table of this run's own folder once the next one has replaced it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Assign ``vectors`` (vec_id, vector of whole numbers, all of one length) to k centroids.

    Each round assigns every vector to its nearest centroid (ties: the smaller number) and then moves every
    centroid that has vectors to their mean, rounded down. Vectors are assigned once more at the end. Returns
    vec_id, cluster and distance (squared) per vector, and the centroids. With fewer than k vectors each starts
    a cluster. Null vectors, and those with a component of 2**26 or more, take no part. Repeated rows stay.
    """
    spark = vectors.sparkSession
    fits = F.forall("vector", lambda x: (x < COMPONENT_LIMIT) & (x > -COMPONENT_LIMIT))
    vectors = vectors.where(F.col("vector").isNotNull() & fits).select("vec_id", "vector")
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids

    @F.pandas_udf("binary")
    def packed(arrays: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(a, np.int32).tobytes() for a in arrays], dtype=object)

    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("products", "binary"), ("cluster", "int"), ("distance", "long"))]
    rows = vectors.select("vec_id", packed("vector").alias("vector"), *nothing)
    folder, before = fresh_folder(spark, "clusters"), np.zeros_like(centroids)
    for turn in range(rounds + 1):
        _measured(rows, before, centroids).write.parquet(f"{folder}/{turn}")
        rows = spark.read.parquet(f"{folder}/{turn}")
        if turn:
            _remove(spark, f"{folder}/{turn - 1}")
        if turn < rounds:
            before, centroids = centroids, _centroids(rows, centroids)
    return rows.select("vec_id", "cluster", "distance"), centroids


def cluster_embeddings(spark: SparkSession, folder: str, length: int = 64) -> DataFrame:
    """Clusters of all embeddings with ``length`` components: one row per vector, with its distance and cluster.

    A component x counts as floor(256 * x). Vectors of another length, and those holding a null or non-finite
    component, take no part. Also returned: the summed distances of the cluster and of all vectors, and the
    SHA-256 of the centroid's components joined by commas.
    """
    def whole(vector: Column) -> Column:
        return F.when(F.size(vector) == length, whole_numbers(vector, 256))

    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", whole(F.col("embedding")).alias("vector"))
    rows, centroids = cluster_vectors(vectors)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    sums = {r["cluster"]: r["s"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    about = spark.createDataFrame([(i, sums.get(i, 0), sum(sums.values()), n) for i, n in enumerate(names)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid.
    return rows.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
