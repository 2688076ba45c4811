"""Tell the language of a text by a string kernel.

Two texts are as similar as the share of short character sequences (one to four characters) that both contain:
K(x, y) = |S(x) and S(y)| / sqrt(|S(x)| * |S(y)|). Kernel ridge regression learns one function per language from
labelled texts, each a weighted sum of similarities to a few landmark texts (the Nystroem method). The sum over
landmarks is taken once, per character sequence; scoring then multiplies the batch's presence matrix with the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiflow.llm.text import mix

LONGEST = 4
UNKNOWN = "und"
#: Characters of a text whose sequences are collected at a time.
PIECE = 1 << 20
#: Character sequences compared at a time when similarities are computed.
COLUMNS = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Model:
    """Languages, and what each known character sequence (sorted hashes) adds to each language's score."""

    languages: list[str]
    sequences: np.ndarray
    gains: np.ndarray


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letters(text: str | None) -> np.ndarray:
    """Code points of a text's words in lower case, a blank before, between and after; none without a letter."""
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[points]
    if not letter.any():
        return points[:0]
    # Of a run of other characters only the first stays, as a blank.
    return np.where(letter, points, 32)[letter | np.append(True, letter[:-1])]


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def sequences(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all sequences of one to four characters."""
    points, found = letters(text).astype(np.uint64), []
    for at in range(0, len(points), PIECE):
        piece, parts = points[at:at + PIECE + LONGEST - 1], []
        code = np.zeros(len(piece), np.uint64)
        for size in range(min(LONGEST, len(piece))):
            code = code[:len(piece) - size] * _STEP + piece[size:] + np.uint64(1)
            parts.append(code)
        found.append(_distinct(mix(np.concatenate(parts))))
    return found[0] if len(found) == 1 else _distinct(np.concatenate([np.zeros(0, np.uint64), *found]))


def _places(known: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Where the known ones among sorted hashes stand in the sorted array ``known``."""
    place = np.minimum(np.searchsorted(known, found), len(known) - 1)
    return place[known[place] == found]


def similarities(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The kernel between all texts of two lists, given their sequences."""
    known = np.unique(np.concatenate(right))
    out = np.zeros((len(left), len(right)))
    places = [[_places(known, s) for s in side] for side in (left, right)]

    def presence(side: list[np.ndarray], at: int) -> np.ndarray:
        block = np.zeros((len(side), COLUMNS), np.float32)
        for row, place in zip(block, side):
            row[place[slice(*np.searchsorted(place, (at, at + COLUMNS)))] - at] = 1
        return block

    for at in range(0, len(known), COLUMNS):
        out += presence(places[0], at) @ presence(places[1], at).T
    return out / np.sqrt(np.outer([max(len(s), 1) for s in left], [max(len(s), 1) for s in right]))


def fit(texts: list[np.ndarray], languages: list[str], landmarks: int = 256, ridge: float = 1e-4) -> Model:
    """Learn from the sequences of labelled texts; every ``len(texts) / landmarks``-th text is a landmark.

    One function per language is fitted to 1 for its own texts and 0 for all others.
    """
    names = sorted(set(languages))
    if not names:
        return Model([], np.zeros(0, np.uint64), np.zeros((0, 0)))
    chosen = [texts[i] for i in np.unique(np.linspace(0, len(texts) - 1, min(landmarks, len(texts))).astype(int))]
    among, towards = similarities(chosen, chosen), similarities(texts, chosen)
    wanted = np.array([[float(own == name) for name in names] for own in languages])
    system = towards.T @ towards + ridge * len(texts) * among + 1e-9 * len(texts) * np.eye(len(chosen))
    weights = np.linalg.solve(system, towards.T @ wanted)
    known = np.unique(np.concatenate(chosen))
    gains = np.zeros((len(known), len(names)))
    for landmark, weight in zip(chosen, weights):
        gains[np.searchsorted(known, landmark)] += weight / np.sqrt(max(len(landmark), 1))
    return Model(names, known, gains)


def predict(texts: list[str | None], model: Model) -> tuple[list[str], np.ndarray]:
    """The best language of each text (ties: the first by name) and its score, cut to 0 to 1."""
    best, scores = [], np.zeros(len(texts))
    for i, text in enumerate(texts):
        found = sequences(text)
        if not len(found) or not model.languages:
            best.append(UNKNOWN)
            continue
        # A row of the presence matrix holds ones at these places only, so its product is a sum of rows.
        values = model.gains[_places(model.sequences, found)].sum(axis=0) / np.sqrt(len(found))
        best.append(model.languages[int(values.argmax())])
        scores[i] = min(max(values.max(), 0.0), 1.0)
    return best, scores


def _examples(docs: DataFrame, per_language: int) -> DataFrame:
    """Up to ``per_language`` labelled texts of each language, drawn by a hash of their ids and texts."""
    drawn = F.xxhash64(F.lit("language"), "doc_id", "text")
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    # About twice as many as needed pass first, so that no language is ranked as a whole.
    share = F.lit(2.0 * per_language + 50) / F.col("n")
    likely = (labelled.withColumn("drawn", drawn).join(F.broadcast(counts), "lang")
              .where(F.pmod("drawn", F.lit(1_000_000)) < share * 1_000_000))
    order = Window.partitionBy("lang").orderBy("drawn", "text")
    return likely.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).select("lang", "text", "place")


def train(docs: DataFrame, per_language: int = 250, landmarks: int = 256) -> Model:
    """Learn the languages of ``docs`` (doc_id, text, lang) from at most ``per_language`` texts of each."""
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([sequences(t).tobytes() for t in texts], dtype=object)

    rows = _examples(docs, per_language).select("lang", "place", packed("text").alias("s")).toPandas()
    rows = rows[rows["s"].str.len() > 0].sort_values(["place", "lang"])
    return fit([np.frombuffer(s, np.uint64) for s in rows["s"]], rows["lang"].tolist(), landmarks)


def language(text: Column, model: Model) -> Column:
    """Struct of the predicted language of ``text`` (lang) and its score."""
    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            best, scores = predict(texts.tolist(), model)
            yield pd.DataFrame({"lang": best, "score": scores})
    return predicted(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    Documents whose id has a CRC-32 (of its decimal text) divisible by 5 are held out: nothing is learned from them.
    A missing id is neither held out nor learned from. Columns: doc_id, held_out, lang_pred (``und`` for a text
    without letters), score (0 to 1, 0 for ``und``).
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs.where(~held))
    found = docs.select("doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
