"""Keep the documents that read like chosen examples, by importance resampling.

Two bag-of-n-grams models are counted: one over example texts of the wanted kind (the target), one over all
documents (the raw text). A document's log importance weight is the log of the ratio of its likelihoods
under the two (Xie et al., 2023). Adding Gumbel noise to the weights and taking the k largest draws k
documents without replacement, each with a chance in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.llm.text import mix, token_hashes
from kpiflow.plans.common import reuse

#: Hash buckets of the n-gram models, as a power of two.
BUCKET_BITS = 14
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
_SAME = np.uint64(0x5A5A5A5A5A5A5A5A)


def buckets(text: str | None) -> np.ndarray:
    """Hash buckets of the words, punctuation runs and pairs of neighbours; all pairs of equal words share one."""
    tokens = token_hashes(text, symbols=True)[0]
    pairs = np.where(tokens[:-1] == tokens[1:], _SAME, mix(tokens[:-1] * _PAIR + tokens[1:]))
    return (np.concatenate([tokens, pairs]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences of every bucket in the column text, counted over all rows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(buckets(text), minlength=len(total))
        yield pd.DataFrame({"bucket": np.arange(len(total)), "n": total})
    rows = (docs.select("text").mapInPandas(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(1 << BUCKET_BITS)
    total[rows["bucket"]] = rows["n"]
    return total


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log probability ratio of each bucket between two models with one added occurrence per bucket."""
    return np.log((target + 1) / (target + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Column of the log importance weight of ``text``; 0 for empty and missing texts."""
    @F.pandas_udf("double")
    def weights(texts: pd.Series) -> pd.Series:
        return pd.Series([ratios[buckets(t)].sum() for t in texts], dtype=float)
    return weights(text)


def gumbel(*keys: Column) -> Column:
    """Standard Gumbel noise fixed by the keys, so that a repeated run draws the same documents."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("gumbel"), *keys), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a column without nulls, found by histograms of ever narrower ranges.

    With fewer than k rows, minus infinity.
    """
    low, high, n = df.agg(F.min(column), F.max(column), F.count(column)).first()
    if k < 1:
        return float("inf")
    if n < k:
        return float("-inf")
    above = 0
    while True:
        width = (high - low) / bins
        if width <= 0 or low + width == low or high - width == high:
            return low
        place = F.least(F.floor((F.col(column) - F.lit(low)) / F.lit(width)), F.lit(bins - 1)).alias("bin")
        rows = (df.where(F.col(column).between(low, high)).groupBy(place)
                .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                .orderBy(F.desc("bin")).collect())
        for row in rows:
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
        if above + row["n"] == k:
            return low


def acceptance_cut(good: np.ndarray, poor: np.ndarray) -> float:
    """The log weight that best parts labelled good from poor documents, in the middle of the gap between them."""
    if not len(good) or not len(poor):
        return float("-inf")
    values = np.concatenate([good, poor])
    order = np.argsort(values, kind="stable")
    is_good = np.append(np.ones(len(good)), np.zeros(len(poor)))[order]
    errors = np.append(0, np.cumsum(is_good)) / len(good) + (len(poor) - np.append(0, np.cumsum(1 - is_good))) / len(poor)
    edges = np.concatenate([[values.min() - 1], values[order], [values.max() + 1]])
    errors[1:-1][edges[1:-2] == edges[2:-1]] = np.inf
    best = np.flatnonzero(errors == errors.min())
    best = best[np.argmax(edges[best + 1] - edges[best])]
    return float((edges[best] + edges[best + 1]) / 2)


def quality_model(docs: DataFrame, labels: DataFrame, max_examples: int = 10_000) -> tuple[np.ndarray, float]:
    """Log ratios of the n-gram buckets, and the log weight from which a document counts as acceptable.

    ``labels`` (doc_id, quality 0/1) marks documents of the wanted kind. The target model is counted over
    half of at most ``max_examples`` labelled documents, drawn by a hash of the id; the other half finds the
    cut. The raw model is counted over all of ``docs`` (doc_id, text).
    """
    order = F.xxhash64(F.lit("quality"), "doc_id")
    chosen = reuse(labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
                   .agg(F.min("quality").alias("quality")).orderBy(order).limit(max_examples)
                   .withColumn("fold", F.pmod(order, F.lit(2))))
    examples = docs.join(F.broadcast(chosen), "doc_id")
    target = bucket_counts(examples.where("quality = 1 AND fold = 0"))
    if not target.any():
        return np.zeros(1 << BUCKET_BITS), float("-inf")
    ratios = log_ratios(target, bucket_counts(docs))
    judged = examples.where("fold = 1").select("quality", log_weight(F.col("text"), ratios).alias("w")).toPandas()
    return ratios, acceptance_cut(*(judged["w"][judged["quality"] == q].to_numpy() for q in (1, 0)))


def resampled(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Column, float]:
    """Score ``docs`` (doc_id, text): the scored ids, the sampling key over ``docs``, and its least kept value.

    As many documents are drawn as have a log weight above the acceptance cut.
    """
    ratios, cut = quality_model(docs.select("doc_id", "text"), labels)
    weight = log_weight(F.col("text"), ratios)
    scored = reuse(docs.select("doc_id", weight.alias("log_weight"))
                   .withColumn("sampling_key", F.col("log_weight") + gumbel(F.col("doc_id"))))
    k = scored.where(F.col("log_weight") >= cut).count()
    return scored, weight + gumbel(F.col("doc_id")), kth_largest(scored, "sampling_key", k)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that importance resampling draws, with all their columns."""
    _, key, least = resampled(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(key >= least)


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Log importance weight of every document and whether it is drawn.

    Empty and missing texts have weight 0, like a text that both models find equally likely; repeated rows
    share their fate. Columns: doc_id, log_weight, sampling_key (weight plus noise), selected.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored, _, least = resampled(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.withColumn("selected", F.col("sampling_key") >= least)
