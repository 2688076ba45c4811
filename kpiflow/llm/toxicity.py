"""Toxicity scores from a classifier trained on confirmed toxic examples and unlabelled text.

The learner sees two sets: texts confirmed as toxic, and all texts, about which nothing else is known (most
are harmless, some are toxic). It minimises the non-negative positive-unlabelled risk of Kiryo et al. (2017),

    cost * prior * E_toxic[loss(+)] + max(0, E_all[loss(-)] - prior * E_toxic[loss(-)]),

so a toxic text hidden among the others does not count as proof of the opposite. ``cost`` says how much worse
a missed toxic text is than a false alarm. Every text takes part: one aggregate counts features over the whole
corpus, and each step of the descent adds up the gradient over a narrow table of the features that matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.llm.text import token_hashes
from kpiflow.plans.common import reuse


@dataclass(frozen=True)
class Model:
    """A linear model over the presence of features: sorted feature hashes, their weights, an intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def features(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the words of a text and of their first four and five bytes (stems)."""
    return np.unique(np.concatenate(token_hashes(text, stems=(4, 5))))


def presence(count):
    """How much one present feature counts in a text with ``count`` distinct ones, so that length alone tells nothing."""
    return np.sqrt(100 / np.maximum(count, 1))


def _sigmoid(x):
    return 0.5 * (1 + np.tanh(0.5 * x))


def _places(found: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places in ``known`` of those of the ``found`` features that it holds (both sorted)."""
    if not len(known):
        return np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
    return at[known[at] == found]


def score(text: str | None, model: Model) -> float:
    """Toxicity of the whole text, from 0 to 1; an empty or missing text is judged by the intercept."""
    found = features(text)
    return float(_sigmoid(model.intercept + model.weights[_places(found, model.features)].sum() * presence(len(found))))


def toxicity(text: Column, model: Model) -> Column:
    """Column of the toxicity of ``text``."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([score(t, model) for t in texts], dtype=float)
    return scores(text)


def telling_features(docs: DataFrame, confirmed: int, texts: int, least_sigmas: float) -> np.ndarray:
    """Sorted features found in more or fewer toxic examples than their share of all texts explains.

    ``docs`` has the columns text and confirmed. Square roots of counts have nearly the same spread for rare and
    frequent features. At 4 standard deviations a feature needs 7 toxic examples, or as many expected ones, which
    bounds the result by the number of words in the examples, whatever the size of the corpus.
    """
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t) for t in batch["text"]]
            distinct, place = np.unique(np.concatenate(found), return_inverse=True)
            toxic = np.repeat(batch["confirmed"].to_numpy(float), [len(f) for f in found])
            yield pd.DataFrame({"feature": distinct.view(np.int64), "n": np.bincount(place, minlength=len(distinct)),
                                "toxic": np.bincount(place, toxic, len(distinct)).astype(np.int64)})

    total = (docs.select("text", "confirmed").mapInPandas(counts, "feature long, n long, toxic long")
             .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")))
    expected = F.col("n") * F.lit(confirmed / texts)
    sigmas = 2 * F.abs(F.sqrt(F.col("toxic") + 0.375) - F.sqrt(expected + 0.375))
    found = total.where(sigmas >= least_sigmas).select("feature").toPandas()["feature"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def narrowed(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Every text reduced to the places of its known features and what each counts: confirmed, found, presence."""
    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t) for t in batch["text"]]
            yield pd.DataFrame({"confirmed": batch["confirmed"], "found": [_places(f, known) for f in found],
                                "presence": presence(np.array([len(f) for f in found]))})
    return docs.select("text", "confirmed").mapInPandas(reduced, "confirmed boolean, found array<int>, presence double")


def risk(rows: DataFrame, weights: np.ndarray, confirmed: int, texts: int, prior: float,
         cost: float) -> tuple[float, float, np.ndarray]:
    """Loss on toxic texts, estimated loss on harmless ones, and the gradient of their sum.

    ``rows`` comes from ``narrowed``; the last weight is the intercept. Tasks return one sum per feature. These
    are added as decimals, so that their order of arrival does not matter.
    """
    size = len(weights)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2)
        for batch in batches:
            toxic, found, each = (batch.column(c) for c in ("confirmed", "found", "presence"))
            n, each = len(toxic), each.to_numpy()
            toxic = toxic.to_numpy(zero_copy_only=False) * (prior / confirmed)
            row, at = np.repeat(np.arange(n), found.value_lengths().to_numpy()), found.flatten().to_numpy()
            logit = np.bincount(row, weights[at], n) * each + weights[-1]
            slope = _sigmoid(logit) * (1 / texts - toxic) - cost * toxic * _sigmoid(-logit)
            total[:size - 1] += np.bincount(at, (slope * each)[row], size - 1)
            total[size - 1:] += (slope.sum(), cost * toxic @ np.logaddexp(0, -logit), (1 / texts - toxic) @ np.logaddexp(0, logit))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(total)], ["place", "part"])

    added = (rows.mapInArrow(sums, "place long, part double").groupBy("place")
             .agg(F.sum(F.col("part").cast("decimal(28,18)")).cast("double").alias("part")).toPandas())
    total = np.zeros(size + 2)
    total[added["place"]] = added["part"]
    return total[size], total[size + 1], total[:size]


def minimise(losses: Callable[[np.ndarray], tuple[float, float, np.ndarray]], start: np.ndarray, decay: float,
             passes: int) -> np.ndarray:
    """Limited-memory quasi-Newton descent on the sum of both losses, with at most ``passes`` calls of ``losses``.

    A step after which the estimated loss on harmless texts would be negative is halved: beyond that point the
    model learns the toxic examples by heart.
    """
    shrink = np.append(np.full(len(start) - 1, decay), 0.0)

    def at(x):
        missed, harmless, slope = losses(x)
        return missed + harmless + shrink @ x ** 2 / 2 if harmless >= 0 else np.inf, slope + shrink * x

    x, history = start, []
    value, slope = at(x)
    step = 1.0
    for _ in range(passes - 1):
        move, scales = slope.copy(), []
        for dx, dg in reversed(history):
            scales.append(dx @ move / (dx @ dg))
            move -= scales[-1] * dg
        move *= history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1]) if history else 1 / (np.linalg.norm(slope) + 1e-12)
        for (dx, dg), scale in zip(history, reversed(scales)):
            move += dx * (scale - dg @ move / (dx @ dg))
        new_value, new_slope = at(x - step * move)
        if new_value > value - 1e-4 * step * (slope @ move):
            step /= 2
            if step < 1e-3:
                break
            continue
        gain, change = value - new_value, (-step * move, new_slope - slope)
        history = [*history, change][-8:] if change[0] @ change[1] > 1e-12 else history
        x, value, slope, step = x + change[0], new_value, new_slope, 1.0
        if gain < 1e-4 * value:
            break
    return x


def train(docs: DataFrame, labels: DataFrame, max_toxic: int = 20_000, cost: float = 4.0, least_sigmas: float = 4.0,
          decay: float = 1e-3, passes: int = 40) -> Model:
    """Train on all ``docs`` (doc_id, text), of which ``labels`` (doc_id, toxic 0/1) confirms some as toxic.

    At most ``max_toxic`` confirmed examples are used, drawn by a hash of the id; the others count as unlabelled.
    The prior is the share of toxic texts among all labels. Rows without an id are left out. Without a confirmed
    example every text scores the prior.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    prior = min(max(labels.agg(F.avg(F.col("toxic").cast("double")).alias("share")).first()["share"] or 0.0, 1e-6), 1 - 1e-6)
    bias = float(np.log(prior / (1 - prior)))
    examples = (labels.where("toxic = 1").select("doc_id").distinct()
                .orderBy(F.xxhash64(F.lit("example"), "doc_id"), "doc_id").limit(max_toxic))
    examples = reuse(examples.withColumn("confirmed", F.lit(True)))
    marked = (docs.where("doc_id IS NOT NULL").select("doc_id", "text").join(F.broadcast(examples), "doc_id", "left")
              .select("text", F.coalesce("confirmed", F.lit(False)).alias("confirmed")))
    size = marked.agg(F.count(F.lit(1)).alias("texts"), F.count_if("confirmed").alias("confirmed")).first()
    if not size["confirmed"]:
        return Model(np.zeros(0, np.uint64), np.zeros(0), bias)
    known = telling_features(marked, size["confirmed"], size["texts"], least_sigmas)
    # One task per core, each adding up its own rows, so that the sums to combine do not grow with the corpus.
    rows = reuse(narrowed(marked, known)).coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    found = minimise(lambda x: risk(rows, x, size["confirmed"], size["texts"], prior, cost),
                     np.append(np.zeros(len(known)), bias), decay, passes)
    return Model(known, found[:-1], float(found[-1]))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones.

    Documents whose id has a CRC-32 (of its decimal text) of remainder 2 modulo 4 are held out: neither
    their labels nor their texts are learned from. A missing id is not held out and not learned from.
    Repeated rows get equal scores. Columns: doc_id, held_out, score (0 to 1), predicted (0 or 1).
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = train(docs.where(remainder != 2), labels.where(remainder != 2))
    scored = docs.select("doc_id", F.coalesce(remainder == 2, F.lit(False)).alias("held_out"),
                         toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
