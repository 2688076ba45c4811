"""Find benchmark items inside documents, however long the documents are.

Similarity of whole sets says nothing here: a short item is a tiny part of a long document. So only the items
are sketched. They are partitioned by size, and each keeps its smallest shingle hashes (a bottom-k MinHash
sketch, longer for larger items). The share of the sketch that occurs anywhere in a document estimates how much
of the item the document contains (Koslicki and Zabeti, 2019). Candidates are then verified by counting all of
the item's shingles in the document. Everything runs in built-in DataFrame functions.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiflow.llm.rows import ROW_KEY, broadcast_if_small, with_row_key
from kpiflow.llm.text import UNSPACED
from kpiflow.plans.common import reuse

SHINGLE_WORDS = 5
#: Most shingles of an item in each size partition, and the length of its sketches.
SKETCHES = ((32, 12), (256, 16), (None, 24))


def words_of(text: Column) -> Column:
    """The words of a text in lower case, without punctuation.

    In scripts written without blanks every character is a word, apart from punctuation.
    """
    spaced = F.regexp_replace(F.lower(text), f"[\u0e00-\U0003ffff&&[{UNSPACED}]]", " $0 ")
    return F.array_remove(F.split(spaced, "[^\\p{L}\\p{M}\\p{N}]+"), "")


def word_shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of every run of ``size`` words, ignoring case and punctuation; none for shorter texts."""
    words = words_of(text)

    def runs(found: Column) -> Column:
        hashes = F.transform(found, lambda w, i: F.when(
            i <= F.size(found) - size, F.xxhash64(w, *[F.get(found, i + k) for k in range(1, size)])))
        return F.slice(hashes, 1, F.greatest(F.size(found) - size + 1, F.lit(0)))
    # Wrapped in an array so that the words are split once, not for every run.
    return F.flatten(F.transform(F.array(words), runs))


def least_hits(sketch: int, threshold: float, tolerance: float = 1e-5) -> int:
    """Fewest sketch hits that a document holding ``threshold`` of an item has, but for a ``tolerance`` of cases."""
    total, hits = 0.0, -1
    while total < tolerance:
        hits += 1
        total += comb(sketch, hits) * threshold ** hits * (1 - threshold) ** (sketch - hits)
    return max(1, hits)


def contained_short_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and an item (``_item``, text) of fewer than five words that it holds word for word."""
    whole = F.coalesce(*[F.get(word_shingles(F.col("text"), n), F.lit(0)) for n in range(SHINGLE_WORDS - 1, 0, -1)])
    short = reuse(items.withColumn("words", F.size(words_of(F.col("text")))).where(F.col("words").between(1, SHINGLE_WORDS - 1))
                  .select("_item", "words", whole.alias("shingle")))
    sizes = [r["words"] for r in short.select("words").distinct().collect()]
    if not sizes:  # spares a pass over the documents
        return docs.select(*ROW_KEY, F.lit(0).cast("long").alias("_item")).where("false")
    runs = F.array_distinct(F.concat(*[word_shingles(F.col("text"), n) for n in sizes]))
    return (docs.select(*ROW_KEY, F.explode(runs).alias("shingle")).join(broadcast_if_small(short), "shingle")
            .select(*ROW_KEY, "_item").distinct())


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and an item of which it contains at least ``threshold`` of the distinct shingles.

    ``docs`` has text and the row key of ``with_row_key``, ``items`` item_id and text. Returns the row key,
    item_id, shared (shingles found) and containment. An item of fewer than five words is one shingle, found
    where the same words follow each other. Null and empty texts match nothing; equal items are all reported, and so are different texts under one id or without an id.
    """
    # Neither filled nor unique ids are promised, so the text counts too.
    items = reuse(items.select("item_id", "text", F.xxhash64("item_id", "text").alias("_item")).distinct())
    parts = (items.select("_item", F.explode(F.array_distinct(word_shingles(F.col("text")))).alias("shingle")).distinct())
    sized = Window.partitionBy("_item")
    length = F.lit(SKETCHES[-1][1])
    hits = F.lit(least_hits(SKETCHES[-1][1], threshold))
    for most, sketch in SKETCHES[-2::-1]:
        length = F.when(F.col("size") <= most, sketch).otherwise(length)
        hits = F.when(F.col("size") <= most, least_hits(sketch, threshold)).otherwise(hits)
    parts = reuse(parts.withColumn("size", F.count("*").over(sized))
                  .withColumn("place", F.row_number().over(sized.orderBy("shingle")))
                  .select("_item", "shingle", "size", (F.col("place") <= length).alias("sketched"),
                          F.least(hits, F.greatest(F.lit(1), F.floor(F.col("size") * threshold))).cast("int").alias("least")))

    found = docs.select(*ROW_KEY, F.explode(word_shingles(F.col("text"))).alias("shingle"))
    sketches = broadcast_if_small(parts.where("sketched").select("_item", "shingle", "least"))
    candidates = reuse(found.join(sketches, "shingle").groupBy(*ROW_KEY, "_item")
                       .agg(F.count_distinct("shingle").alias("hits"), F.first("least").alias("least"))
                       .where("hits >= least").select(*ROW_KEY, "_item"))

    suspects = broadcast_if_small(reuse(candidates.select(*ROW_KEY).distinct()))
    whole = docs.join(suspects, ROW_KEY).select(*ROW_KEY, F.explode(F.array_distinct(word_shingles(F.col("text")))).alias("shingle"))
    shared = (whole.join(broadcast_if_small(parts.select("_item", "shingle", "size")), "shingle")
              .groupBy(*ROW_KEY, "_item").agg(F.count_distinct("shingle").alias("shared"), F.first("size").alias("size"))
              .withColumn("containment", F.col("shared") / F.col("size")).where(F.col("containment") >= threshold))
    shared = shared.join(candidates, [*ROW_KEY, "_item"], "left_semi").select(*ROW_KEY, "_item", "shared", "containment")
    short = contained_short_items(docs, items).select("*", F.lit(1).cast("long").alias("shared"), F.lit(1.0).alias("containment"))
    names = broadcast_if_small(items.select("_item", "item_id"))
    return shared.union(short).join(names, "_item").select(*ROW_KEY, "item_id", "shared", "containment")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    keyed = with_row_key(docs)
    hits = reuse(contained_items(keyed.select("text", *ROW_KEY), spark.read.parquet(f"{folder}/benchmark.parquet"))
                 .select(*ROW_KEY).distinct())
    return keyed.join(broadcast_if_small(hits), ROW_KEY, "left_anti").drop(*ROW_KEY)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, shared, containment; repeated rows are reported once."""
    docs = with_row_key(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    found = reuse(contained_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))
    ids = docs.select("doc_id", *ROW_KEY).join(broadcast_if_small(reuse(found.select(*ROW_KEY).distinct())), ROW_KEY).distinct()
    return found.join(ids, ROW_KEY).select("doc_id", "item_id", "shared", "containment")
