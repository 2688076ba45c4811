"""Mix sources to target shares of words with an evenly spread schedule.

Every source's documents are shuffled into one long run of words and cut into blocks of equal length. A
low-discrepancy sequence (multiples of the golden ratio, modulo 1) is mapped through the cumulative shares:
slot after slot names the source to read next, and any stretch of the schedule already has nearly the target
shares. The r-th slot of a source takes its r-th block, starting over after the last one. So the sequence alone
decides how much of a source is read, and in which order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.llm.rows import ROW_KEY, running_total, with_row_key
from kpiflow.plans.common import reuse

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Words in a block, and the slots that even a small source gets (by smaller blocks), so that a slot more or less is little.
BLOCK_WORDS, LEAST_SLOTS = 4096, 1000
#: Documents or slots ordered by one task at a time.
PIECE_ROWS = 10_000
WORD = "[^\\x20\\x09-\\x0D]+"
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio's fraction in units of 2**-64


@dataclass(frozen=True)
class Source:
    """A source's number, name, words, target (exact and in whole words), and how it is cut into blocks."""

    number: int
    name: str | None
    size: int
    target: float
    block_words: int

    @property
    def blocks(self) -> int:
        """Number of blocks; the last one also holds the remainder."""
        return max(1, self.size // self.block_words)

    @property
    def slots(self) -> float:
        """Blocks to read until the target is reached, counted over all repeats."""
        return self.target / self.size * self.blocks if self.size else 0.0


def targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, most_repeats: float = MOST_REPEATS) -> list[float]:
    """Share the total of ``sizes`` by weight; what exceeds ``most_repeats`` times a size goes to the others."""
    weight = [weights[i % len(weights)] if s else 0 for i, s in enumerate(sizes)]
    out, open_ones, left = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s}, float(sum(sizes))
    while open_ones:
        unit = left / sum(weight[i] for i in open_ones)
        full = {i for i in open_ones if weight[i] * unit > most_repeats * sizes[i]}
        for i in full or open_ones:
            out[i] = float(most_repeats * sizes[i]) if full else weight[i] * unit
        left -= sum(out[i] for i in full)
        open_ones = open_ones - full if full else set()
    return out


def plan_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS) -> list[Source]:
    """Sources of ``docs`` (source, size) by code point, null last, with their targets."""
    rows = (docs.groupBy("source").agg(F.sum("size").alias("size"))
            .orderBy(F.col("source").asc_nulls_last()).collect())
    aims = targets([r["size"] for r in rows], weights)
    return [Source(i, r["source"], r["size"], t, max(1, min(block_words, int(t / LEAST_SLOTS)))) for i, (r, t) in enumerate(zip(rows, aims))]


def schedule(spark: SparkSession, sources: list[Source]) -> DataFrame:
    """The order in which blocks are read: position, number (of the source), block.

    A slot stays empty if its source has been read ``MOST_REPEATS`` times already.
    """
    slots = np.array([s.slots for s in sources])
    limits = np.cumsum(slots) / max(slots.sum(), 1e-9)
    last = int(np.flatnonzero(slots)[-1]) if slots.any() else 0

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch["id"].to_numpy()
            point = (at.astype(np.uint64) * _GOLDEN).astype(np.float64) / 2.0**64
            yield pd.DataFrame({"position": at, "number": np.minimum(np.searchsorted(limits, point, side="right"), last)})

    named = spark.range(round(slots.sum())).mapInPandas(name, "position long, number int")
    ranked = running_total(named, "number", F.floor(F.col("position") / PIECE_ROWS), [F.col("position")], F.lit(1), "rank")
    blocks = _per_source(sources, lambda s: s.blocks)
    return ranked.where(F.col("rank") < MOST_REPEATS * blocks).select("position", "number", (F.col("rank") % blocks).alias("block"))


def _per_source(sources: list[Source], value, column: Column | str = "number") -> Column:
    """A value of each row's source, looked up by the source's number."""
    return F.get(F.array(*[F.lit(value(s)) for s in sources]), column)


def placed(docs: DataFrame, sources: list[Source]) -> DataFrame:
    """Add each document's source number and the word at which it starts in its source's shuffled run."""
    names = [s.name for s in sources if s.name is not None]
    numbered = docs.withColumn("number", F.when(F.col("source").isNull(), len(names)).otherwise(
        F.array_position(F.array(*[F.lit(n) for n in names]).cast("array<string>"), F.col("source")).cast("int") - 1))
    pieces = max(1, docs.count() // PIECE_ROWS)
    order = F.xxhash64(F.lit("mix"), "doc_id")
    keys = [F.col(c) for c in ["doc_id", "size", *ROW_KEY] if c in docs.columns]
    return running_total(numbered, "number", F.pmod(order, F.lit(pieces)), [order, *keys], F.col("size"), "start")


def taken_words(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add to ``docs`` (doc_id, source, size in words) what the mix takes of each document.

    Adds source_size, target (words the mix should take from the source), taken (words it takes from the document,
    repeats counted) and first_slot (the slot that first reads its first word; null if none does). A null source is a
    source of its own; documents without words give none.
    """
    docs = reuse(docs)
    sources = plan_sources(docs)
    if not sources:
        return docs.withColumns({"source_size": F.lit(0).cast("long"), "target": F.lit(0.0), "taken": F.lit(0).cast("long"),
                                 "first_slot": F.lit(None).cast("long")})
    rows = reuse(placed(docs, sources))
    step, last = _per_source(sources, lambda s: s.block_words), _per_source(sources, lambda s: s.blocks - 1)
    first_block = F.least(F.floor(F.col("start") / step), last)
    last_block = F.least(F.floor((F.col("start") + F.col("size") - 1) / step), last)
    begin = F.greatest("start", F.col("block") * step)
    end = F.when(F.col("block") == last, F.col("start") + F.col("size")).otherwise(
        F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * step))
    parts = (rows.where("size > 0").withColumn("block", F.explode(F.sequence(first_block, last_block)))
             .withColumns({"words": end - begin, "begins": F.col("block") == first_block}))
    reads = schedule(spark, sources).groupBy("number", "block").agg(F.count("*").alias("reads"), F.min("position").alias("position"))
    taken = (parts.join(reads, ["number", "block"], "left").groupBy("number", "start", *docs.columns)
             .agg(F.sum(F.col("words") * F.coalesce("reads", F.lit(0))).alias("taken"), F.max(F.when(F.col("begins"), F.col("position"))).alias("first_slot")))
    empty = rows.where("size = 0").withColumns({"taken": F.lit(0).cast("long"), "first_slot": F.lit(None).cast("long")})
    return taken.unionByName(empty).select(
        *docs.columns, _per_source(sources, lambda s: s.size).cast("long").alias("source_size"),
        _per_source(sources, lambda s: s.target).alias("target"), F.col("taken").cast("long").alias("taken"), "first_slot")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` in the order of the mix, once for each time it reads their first word."""
    keyed = reuse(with_row_key(docs).select("doc_id", "source", word_count(F.col("text")).alias("size"), *ROW_KEY))
    sources = plan_sources(keyed)
    if not sources:
        return docs
    step, last = _per_source(sources, lambda s: s.block_words), _per_source(sources, lambda s: s.blocks - 1)
    rows = placed(keyed, sources).withColumn("block", F.least(F.floor(F.col("start") / step), last))
    reads = rows.join(schedule(spark, sources), ["number", "block"]).select(*ROW_KEY, "position", "start")
    one = with_row_key(docs).groupBy(*ROW_KEY).agg(F.first(F.struct(*[F.col(f"`{c}`") for c in docs.columns])).alias("_row"))
    order = ["position", "start", *ROW_KEY]
    return one.join(reads, ROW_KEY).repartitionByRange(*order).sortWithinPartitions(*order).select("_row.*")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document: doc_id, size, source_size, target, taken, source, first_slot."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select("doc_id", word_count(F.col("text")).alias("size"), "source")
    return taken_words(spark, docs).select("doc_id", "size", "source_size", "target", "taken", "source", "first_slot")
