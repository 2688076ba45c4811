"""Exact nearest vectors by inner product, through histograms of all scores.

Vectors become integers, so scores are exact. For a block of queries, every round scores all vectors and
counts the scores per query in 64 ranges; the range that holds the k-th largest score is cut into 64 again, until
few enough rows lie above its lower end. Those rows are then ranked. Only counts and the final rows move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiflow.plans.common import reuse

BINS = 64
#: Queries scored at a time; with their vectors they are sent to every task.
QUERY_BLOCK = 2048
#: Vectors scored at a time within a task.
CHUNK = 1024


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component; null if the vector is empty or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size(vector) > 0) & finite, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def _scores(batches: Iterator[pd.DataFrame], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, scores against every query, and which of them count, for chunks of vectors.

    Products are taken in double precision where sums stay below 2**53, else in 64-bit integers.
    """
    largest = int(np.abs(queries).max(initial=0))
    as_double = queries.astype(float)
    for batch in batches:
        for at in range(0, len(batch), CHUNK):
            part = batch.iloc[at:at + CHUNK]
            vectors, own = np.array(part["vector"].tolist(), np.int64), part["vec_id"].to_numpy()
            if largest * int(np.abs(vectors).max(initial=0)) * queries.shape[1] < 2**53:
                scores = (as_double @ vectors.T.astype(float)).astype(np.int64)
            else:
                scores = queries @ vectors.T
            yield own, scores, ids[:, None] != own[None, :]


def least_scores(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """For each query a score that at least k rows reach (all rows, if fewer), but not many more."""
    def extent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, scores, _ in _scores(batches, ids, queries):
            yield pd.DataFrame({"low": [scores.min()], "high": [scores.max()]})

    first = vectors.mapInPandas(extent, "low long, high long").agg(F.min("low"), F.max("high")).first()
    low = np.full(len(ids), first[0] or 0, np.int64)
    width = np.full(len(ids), max(1, -(-((first[1] or 0) + 1 - low[0]) // BINS)) if len(ids) else 1, np.int64)
    above = np.zeros(len(ids), np.int64)
    while True:
        def count(batches: Iterator[pd.DataFrame], low=low, width=width) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(ids) * (BINS + 1), np.int64)
            for _, scores, counts in _scores(batches, ids, queries):
                place = (scores - low[:, None]) // width[:, None]
                counts &= (place >= 0) & (place < BINS)
                rows = np.broadcast_to(np.arange(len(ids))[:, None], scores.shape)
                total += np.bincount((rows * (BINS + 1) + place)[counts], minlength=len(total))
            at = np.flatnonzero(total)
            yield pd.DataFrame({"place": at, "n": total[at]})

        rows = vectors.mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(len(ids) * (BINS + 1), np.int64)
        counts[rows["place"]] = rows["n"]
        from_top = np.cumsum(counts.reshape(len(ids), -1)[:, BINS - 1::-1], axis=1) + above[:, None]
        enough = from_top >= k
        found = enough.any(axis=1)
        at = np.where(found, enough.argmax(axis=1), BINS - 1)
        reached = from_top[np.arange(len(ids)), at]
        above = np.where(at > 0, from_top[np.arange(len(ids)), at - 1], above)
        low = low + (BINS - 1 - at) * width
        if not (found & (width > 1) & (reached > 4 * k)).any():
            return np.where(found, low, np.iinfo(np.int64).min)
        width = np.maximum(1, -(-width // BINS))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The k rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have vec_id and vector (array of whole numbers). Rows with the query's own id are left out; ties go
    to the smaller id. Vectors are compared only with others of equal length; a null vector or id takes no part.
    Returns query_id, rank (from 1), vec_id, score.
    """
    known = "vec_id IS NOT NULL AND vector IS NOT NULL"
    vectors, queries = (reuse(df.where(known).withColumn("length", F.size("vector"))) for df in (vectors, queries.distinct()))
    lengths = queries.groupBy("length").count().collect()
    results = []
    for length, n in lengths:
        same, blocks = vectors.where(F.col("length") == length), -(-n // query_block)
        asked = queries.where(F.col("length") == length)
        for block in range(blocks):
            part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toPandas()
            if len(part):
                results.append(_ranked(same, part["vec_id"].to_numpy(), np.array(part["vector"].tolist(), np.int64), k))
    schema = "query_id long, rank int, vec_id long, score long"
    out = results[0] if results else vectors.sparkSession.createDataFrame([], schema)
    for more in results[1:]:
        out = out.union(more)
    return out


def _ranked(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    least = least_scores(vectors, ids, queries, k)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        for own, scores, counts in _scores(batches, ids, queries):
            q, v = np.nonzero(counts & (scores >= least[:, None]))
            kept = pd.concat([kept, pd.DataFrame({"query_id": ids[q], "vec_id": own[v], "score": scores[q, v]})])
            # Many rows may tie: those that k others of this task precede can go at once.
            kept = kept.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)
        yield kept

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (vectors.mapInPandas(best, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest of all embeddings for every one whose id is divisible by 100."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return nearest(rows, rows.where("vec_id % 100 = 0"))
