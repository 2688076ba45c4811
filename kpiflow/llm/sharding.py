"""Write documents into shards of nearly equal bytes by a histogram sort.

Documents are ordered by a hash of their text, so equal texts lie next to each other and share a shard, unless
there are so many that they would upset the balance; those spread over neighbouring shards. The keys that part the
shards are found by counting: every round measures, over all partitions, the exact number of bytes below a set
of candidate keys, and the next round's candidates narrow the range around each boundary. Once every
boundary is close enough, rows go to their shards in one exchange (Kale and Solomonik, 2010).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.llm.rows import running_total
from kpiflow.plans.common import reuse

SHARDS = 16
#: Most rows that one task numbers within a shard.
PIECE_ROWS = 10_000
PROBES = 64
#: The low bits of a key, which tell apart documents with equal texts.
ID_BITS = 23


def size_in_bytes(text: Column) -> Column:
    """Bytes of the text in UTF-8 (none if missing) and of the line break that ends it."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def sort_key(text: Column, doc_id: Column) -> Column:
    """40 bits of the text's hash, then 23 of the id's: equal texts are neighbours, yet a boundary may part them."""
    high = F.shiftrightunsigned(F.xxhash64(text), ID_BITS + 1)
    return F.shiftleft(high, ID_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.lit("shard"), doc_id), 64 - ID_BITS))


def bytes_below(df: DataFrame, probes: list[int]) -> dict[int, int]:
    """For each candidate key, the total ``size`` of the rows whose ``key`` is smaller."""
    edges = np.array(sorted(set(probes)), np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(edges) + 1, np.int64)
        for batch in batches:
            np.add.at(total, np.searchsorted(edges, batch["key"].to_numpy(), side="right"), batch["size"].to_numpy())
        yield pd.DataFrame({"place": np.arange(len(total)), "size": total})

    rows = df.select("key", "size").mapInPandas(count, "place int, size long").groupBy("place").agg(F.sum("size").alias("size"))
    sizes = np.zeros(len(edges) + 1, np.int64)
    for place, size in rows.collect():
        sizes[place] = size
    return dict(zip(edges.tolist(), np.cumsum(sizes)[:-1].tolist()))


def boundaries(df: DataFrame, shards: int = SHARDS, tolerance: float = 0.001, text_tolerance: float = 0.01) -> list[int]:
    """The first key of every shard but the first, from the columns key (from 0 below 2**63) and size.

    Each boundary lies between two texts, within ``tolerance`` of a shard's share of bytes. Where a large group
    of equal texts leaves no such place, the nearer end of the group will do within ``text_tolerance``; beyond
    that the group is parted, as close to the share as its rows allow.
    """
    text = 1 << ID_BITS

    total = df.agg(F.sum("size")).first()[0] or 0
    goals = [total * i / shards for i in range(1, shards)]
    ranges = [((0, 0), (2**63 - 1, total))] * len(goals)
    while True:
        def settled(i: int) -> bool:
            (low, below), (high, above) = ranges[i]
            allowed = text_tolerance if low % text == 0 and text - 1 <= high - low <= text else tolerance
            return high - low <= 1 or min(goals[i] - below, above - goals[i]) <= allowed * total / shards
        open_ones = [i for i in range(len(goals)) if not settled(i)]
        if not open_ones:
            return [low if goal - below <= above - goal else high
                    for goal, ((low, below), (high, above)) in zip(goals, ranges)]
        probes = set()
        for (low, _), (high, _) in (ranges[i] for i in open_ones):
            step = text if high - low > text else 1
            probes |= {(low + (high - low) * j // PROBES) // step * step for j in range(1, PROBES)}
        for key, below in bytes_below(df, list(probes)).items():
            for i in open_ones:
                if below <= goals[i]:
                    ranges[i] = (max(ranges[i][0], (key, below)), ranges[i][1])
                else:
                    ranges[i] = (ranges[i][0], min(ranges[i][1], (key, below)))


def in_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add shard (from 0) and slot (place in the shard, gapless from 0) to rows with doc_id, key and size.

    Rows equal in id and text have one key and stay together.
    """
    measured = reuse(rows.select("key", "size"))
    starts = boundaries(measured, shards)
    shard = sum((F.col("key") >= s).cast("int") for s in starts) if starts else F.lit(0)
    pieces = max(1, measured.count() // (shards * PIECE_ROWS))
    order = F.xxhash64(F.lit("slot"), "doc_id")
    return running_total(rows.withColumn("shard", shard), "shard", F.pmod(order, F.lit(pieces)),
                         [F.col("key"), F.col("doc_id")], F.lit(1), "slot")


def shard_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All rows of ``docs``, each in full, with their size in bytes, shard and slot; these replace columns of that name."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("row"), "doc_id", size_in_bytes(F.col("text")).alias("size"),
                       sort_key(F.col("text"), F.col("doc_id")).alias("key"))
    return in_shards(rows).select("row.*", "size", "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document: doc_id, size, text_crc32, law (always bytes), shard, slot, grown_shard (null)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    # What the shards are measured by is enough to place a document; the text itself stays where it is.
    narrow = docs.select("doc_id", size_in_bytes(F.col("text")).alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
                         sort_key(F.col("text"), F.col("doc_id")).alias("key"))
    placed = in_shards(narrow)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
