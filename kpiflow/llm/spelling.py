"""Group spelling variants: frequent words that differ by one inserted, deleted or replaced character.

Two such words of up to L characters share (L - 1) / 2 of them, rounded up, at the start or at the end. Words that
share those meet in a group. A group is cut into blocks, and each pair of blocks is laid out as padded matrices of
code points: where the common start and the common end of two words together reach the longer length less one, a
single edit parts them. Blocks return counts and the most frequent neighbour of each word, never the pairs.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.llm.rows import map_runs
from kpiflow.plans.common import reuse

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Most words of a group that a task compares with as many others.
BLOCK = 256
#: Most code points compared at a time.
CELLS = 8_000_000
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower_ascii(text: str) -> str:
    """The text with A to Z in lower case and all other characters as they are."""
    return text.lower() if text.isascii() else text.translate(_LOWER)


def document_words(doc_id: int | None, text: str | None, thin_out: int = 0) -> Counter[str]:
    """How often each run of letters occurs in a text.

    With ``thin_out``, a run loses one character wherever that number divides the CRC-32 of ``<doc_id>:<run>``;
    the character's place is the same hash modulo the run's length. A missing id counts as an empty one.
    """
    words = Counter(re.findall(LETTERS, lower_ascii(text or "")))
    if thin_out:
        start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
        shortened = []
        for word in words:
            code = zlib.crc32(word.encode(), start)
            if code % thin_out == 0:
                shortened.append((word, code % len(word)))
        # Taken out before any is put back: what is left of one run may be another run of the text.
        for word, at, n in [(word, at, words.pop(word)) for word, at in shortened]:
            words[word[:at] + word[at + 1:]] += n
    return words


def frequent_words(docs: DataFrame, least_length: int = 6, least_count: int = 5, thin_out: int = 0) -> DataFrame:
    """Words of at least ``least_length`` characters that occur ``least_count`` times in all texts: word, n."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total: Counter[str] = Counter()
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                total.update(document_words(int(doc_id) if doc_id else None, text, thin_out))
            kept = {w: n for w, n in total.items() if len(w) >= least_length}
            if kept:
                yield pd.DataFrame({"word": list(kept), "n": list(kept.values())})

    # As text, ids keep all their digits next to missing ones.
    counted = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def code_points(words: list[str], width: int, padding: int) -> np.ndarray:
    """One row of ``width`` code points per word, filled up with ``padding``."""
    out = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width).copy()
    out[out == 0] = padding
    return out


def single_edits(longer: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all pairs that one edit parts, and the length of their common start.

    All words of ``longer`` have equal length, those of ``others`` the same or one character less.
    """
    width = len(longer[0])
    sides = [(code_points(longer, width, 1), code_points(others, width, 2)),
             (code_points([w[::-1] for w in longer], width, 1), code_points([w[::-1] for w in others], width, 2))]
    found = []
    step = max(1, CELLS // (len(others) * width))
    for at in range(0, len(longer), step):
        start, end = ((a[at:at + step, None] == b[None]) for a, b in sides)
        # A word shares all characters with itself: no place differs, and both lengths come out as 0.
        start, end = (~start).argmax(axis=2), (~end).argmax(axis=2)
        a, b = np.nonzero(start + end >= width - 1)
        found.append((a + at, b, start[a, b]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _groups(words: DataFrame) -> DataFrame:
    """Each word with the groups in which it can meet its neighbours: width (the longer length), side, part, long."""
    def keys(width: Column) -> list[Column]:
        shared = F.ceil((width - 1) / 2).cast("int")
        return [F.struct(width.alias("width"), F.lit(side).alias("side"), part.alias("part"), (width == F.col("size")).alias("long"))
                for side, part in (("start", F.left("word", shared)), ("end", F.right("word", shared)))]

    size = F.col("size")
    return (words.withColumn("size", F.length("word"))
            .select("word", "n", F.explode(F.array(*keys(size), *keys(size + 1))).alias("key")).select("word", "n", "key.*"))


def neighbours(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n; distinct) with a neighbour: n_near and the best one, as best.n and best.word.

    A neighbour differs by one inserted, deleted or replaced character. The best is the most frequent one (ties:
    the first by code point).
    """
    group = ["width", "side", "part"]
    rows = _groups(words)
    sizes = (rows.groupBy(*group).agg(F.count_if("long").alias("long_ones"), F.count("*").alias("all"))
             .where("long_ones > 0 AND all > 1")
             .select(*group, *[F.ceil(F.col(c) / BLOCK).cast("int").alias(c) for c in ("long_ones", "all")]))
    # Words of the full length wait in rows of blocks, all words of the group pass by in columns.
    own = F.xxhash64(F.lit("block"), "word")
    row, column = F.pmod(own, F.col("long_ones")).cast("int"), F.pmod(own, F.col("all")).cast("int")
    across = F.transform(F.sequence(F.lit(0), F.col("all") - 1), lambda c: F.struct(row.alias("row"), c.alias("column"), F.lit(True).alias("waits")))
    down = F.transform(F.sequence(F.lit(0), F.col("long_ones") - 1), lambda r: F.struct(r.alias("row"), column.alias("column"), F.lit(False).alias("waits")))
    cells = (rows.join(sizes, group)
             .select("word", "n", *group, F.explode(F.concat(F.when(F.col("long"), across).otherwise(F.array().cast(
                 "array<struct<row:int,column:int,waits:boolean>>")), down)).alias("cell"))
             .select("word", "n", *group, "cell.*"))

    def compare(cell: dict[str, np.ndarray]) -> list[tuple]:
        waits = cell["waits"].astype(bool)
        (longer, long_n), (others, other_n) = ((cell["word"][at].tolist(), cell["n"][at]) for at in (waits, ~waits))
        if not longer or not others:
            return []
        width, side = len(longer[0]), cell["side"][0]
        a, b, start = single_edits(longer, others)
        if side == "end":  # these also meet by their start
            new = start < width // 2
            a, b = a[new], b[new]
        best: dict[str, list] = {}
        for i, j in zip(a.tolist(), b.tolist()):
            pairs = [(longer[i], others[j], int(other_n[j]))]
            if len(others[j]) < width:  # words of equal length meet again with their roles swapped
                pairs.append((others[j], longer[i], int(long_n[i])))
            for word, near, n in pairs:
                known = best.setdefault(word, [0, 0, ""])
                known[0] += 1
                if (-n, near) < (-known[1], known[2]):
                    known[1:] = n, near
        return [(word, *known) for word, known in best.items()]

    found = map_runs(cells, [*group, "row", "column"], compare, "word string, near long, near_n long, near_word string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near_word").alias("word")))
    return (found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.struct((-F.col("best.n")).alias("n"), "best.word").alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form (null: none) to the last one: columns word and root.

    Passes double the distance covered. Forms may not lead in a circle.
    """
    roots = reuse(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        ahead = roots.where("root <> word").select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = reuse(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")))
        roots = stepped.select("word", "root")
        if not stepped.where("moved").limit(1).count():
            return roots


def spelling_variants(words: DataFrame, least_ratio: int = 5) -> DataFrame:
    """Lead each of ``words`` (word, n) to the common spelling it is likely a slip of.

    A word's form is its most frequent neighbour if that occurs at least ``least_ratio`` times (over 1) as often.
    Returns word, form, root (the last form reached; the word itself without one), n, n_near and form_n.
    """
    words = reuse(words)
    known = words.join(neighbours(words), "word", "left")
    has_form = F.col("best.n") >= least_ratio * F.col("n")
    forms = reuse(known.select("word", F.when(has_form, F.col("best.word")).alias("form"), "n",
                               F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.n")).alias("form_n")))
    return forms.join(last_forms(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents.

    Words have at least 6 characters and 5 occurrences. One run of letters in 199 loses a character first (see
    ``document_words``), which gives every table misspellings whose right form is known.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return spelling_variants(frequent_words(docs, thin_out=199))
