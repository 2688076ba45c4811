"""Near-duplicate documents: a join on the Jaccard similarity of five-word shingles.

1. Documents with equal shingle sets form a class; from here on one row stands for each class.
2. Classes that agree on a band of MinHash values meet in a bucket. Pairs in a bucket compare their MinHash
   values a few at a time and are dropped once the posterior probability that their similarity reaches the
   threshold falls below a tolerance (BayesLSH, Satuluri and Parthasarathy, 2012).
3. What remains joins classes into clusters. Pairs within a cluster are pruned the same way and then verified on
   their exact shingle sets.
4. Within each group, all pairs are then compared exactly to count the links of every document. Tiles of the group
   multiply tables of the shingles that several texts share, and return one number per class.

Buckets and clusters of any size are dealt to blocks, each compared within itself. That connects nearly all members
of a large group, since each has many near copies. The group is dealt anew while it helps; then the members still
apart from its largest part meet all others. Pairs known to be connected are never compared, and blocks return
connecting links instead of pairs, so rows grow with a group and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.llm.rows import ROW_KEY, broadcast_if_small, connected, map_runs, take_rows, with_row_key
from kpiflow.llm.text import mix, shingles
from kpiflow.plans.common import reuse

BANDS, BAND_ROWS = 25, 5
HASHES = BANDS * BAND_ROWS
#: MinHash values compared before each decision to drop a pair.
STEP = 25
#: Most classes of one bucket or cluster that a task compares with as many others.
BLOCK = 256
#: Most times a large group is dealt to blocks before the rest is compared with all.
DEALS = 3
#: Most classes of a group, and bytes of their shingles, on one side of a tile when links are counted.
TILE, TILE_BYTES = 4096, 64_000_000
#: Shingles, and classes of the first side, that one step of a tile takes.
TILE_STEP = 1024
_SEEDS = np.random.default_rng(7).integers(1, 2**63, (2, HASHES), dtype=np.uint64) | np.uint64(1)


def minhash(items: np.ndarray) -> np.ndarray:
    """The smallest value of the items under each hash function."""
    low = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for part in range(0, len(items), 2048):
        low = np.minimum(low, (items[part:part + 2048, None] * _SEEDS[0] + _SEEDS[1]).min(axis=0))
    return mix(low)


def least_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """For each number n of compared values, the fewest matches with which a pair stays.

    With a uniform prior, m matches among n leave P(similarity >= threshold) = P(Binomial(n + 1, threshold) <= m).
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append((n, m))
    return out


def likely_pairs(left: np.ndarray, right: np.ndarray, apart: np.ndarray, bounds: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs that keep a chance, from one signature row per class; only pairs set in ``apart``."""
    a, b = np.nonzero(apart)
    matches, done = np.zeros(len(a), np.int32), 0
    for n, least in bounds:
        matches += (left[a, done:n] == right[b, done:n]).sum(axis=1, dtype=np.int32)
        stay, done = matches >= least, n
        a, b, matches = a[stay], b[stay], matches[stay]
    return a, b


def _spanning(a: np.ndarray, b: np.ndarray, similarity: np.ndarray) -> list[tuple[int, int, float]]:
    """Links that connect the same classes as all given ones, fewer than there are classes; the most similar first."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.get(x, x) != x:
            root[x] = root.get(root[x], root[x])
            x = root[x]
        return x

    links = []
    for i in np.lexsort((b, a, -similarity)).tolist():
        x, y = find(int(a[i])), find(int(b[i]))
        if x != y:
            root[y] = x
            links.append((int(a[i]), int(b[i]), float(similarity[i])))
    return links


def _signatures(values: np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint8).reshape(len(values), -1)


def shingle_classes(docs: DataFrame) -> DataFrame:
    """Replace the column text by ``class`` (a hash of the shingle set), ``signature`` and ``bands``.

    The signature holds one byte of each MinHash value: two different values agree by chance in 1 of 256
    cases, which can only keep a pair longer. A text without words has a null class.
    """
    columns = [c for c in docs.columns if c != "text"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, classes, signatures, bands = batch[columns], [], [], []
            for text in batch["text"]:
                items = shingles(text)
                if not len(items):
                    classes.append(None), signatures.append(None), bands.append(None)
                    continue
                low = minhash(items)
                powers = np.arange(1, 2 * len(items), 2, dtype=np.uint64)
                classes.append(int(mix(np.array([(mix(items) * powers).sum() + np.uint64(len(items))], np.uint64)).view(np.int64)[0]))
                signatures.append((low >> np.uint64(56)).astype(np.uint8).tobytes())
                keys = low.reshape(BANDS, BAND_ROWS)
                band = np.arange(BANDS, dtype=np.uint64)
                for i in range(BAND_ROWS):
                    band = mix(band * _SEEDS[0, 0] + keys[:, i])
                bands.append(band.view(np.int64))
            yield out.assign(**{"class": pd.array(classes, "Int64"), "signature": signatures, "bands": bands})

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInPandas(read, f"{fields}, class long, signature binary, bands array<long>")


def _comparison(bounds: list[tuple[int, int]], threshold: float | None = None):
    """What a task does with a block: links (a, b, similarity) between classes that are not connected yet.

    A block has the columns class, root (equal for connected classes), side and signature. Rows of side 0 meet those
    of side 1, or each other if there are none. With ``threshold``, pairs are verified on the column items (packed
    shingles); otherwise the similarity is 0.
    """
    def similarities(items: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = np.zeros(len(a))
        for i in np.unique(a):
            at = np.flatnonzero(a == i)
            for part in np.array_split(at, 1 + sum(len(items[j]) for j in b[at]) // 1_000_000):
                if len(part):
                    others = [items[j] for j in b[part]]
                    sizes = np.array([len(x) for x in others])
                    found = np.isin(np.concatenate(others), items[i]).astype(np.int64)
                    shared = np.add.reduceat(found, np.append(0, np.cumsum(sizes)[:-1]))
                    out[part] = shared / (len(items[i]) + sizes - shared)
        return out

    def compare(block: dict[str, np.ndarray]) -> list[tuple]:
        names, roots = block["class"], block["root"]
        first, second = np.flatnonzero(block["side"] == 0), np.flatnonzero(block["side"] == 1)
        apart = roots[first, None] != roots[None, second if len(second) else first]
        if not len(second):
            second, apart = first, np.triu(apart, 1)
        if not apart.any():
            return []
        signatures = _signatures(block["signature"])
        a, b = likely_pairs(signatures[first], signatures[second], apart, bounds)
        a, b = first[a], second[b]
        similarity = np.zeros(len(a))
        if threshold is not None and len(a):
            similarity = similarities([np.frombuffer(x, np.uint64) for x in block["items"]], a, b)
            real = similarity >= threshold
            a, b, similarity = a[real], b[real], similarity[real]
        return _spanning(names[a], names[b], similarity)

    return compare


def _link_groups(members: DataFrame, group: str, about: DataFrame, compare) -> tuple[DataFrame, DataFrame]:
    """Connect the similar classes of each group.

    ``members`` has the columns of ``group`` and class, ``about`` what ``compare`` needs of each class. Returns the
    links found, and for every linked class (node) one of the classes it is connected with (root).
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("n")).where("n > 1").select(group, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    rows = reuse(members.join(sizes, group).select(group, "class", "blocks", F.col("class").alias("root")))
    large, links, roots = rows.where("blocks > 1"), None, None

    def compared(cells: DataFrame) -> tuple[DataFrame, DataFrame, bool]:
        """All links and roots after comparing the given blocks, and whether these added any."""
        found = reuse(map_runs(cells.join(about, "class"), [group, "first", "second"], compare, "a long, b long, similarity double"))
        if links is None:
            return found, connected(found), True
        if not found.limit(1).count():
            return links, roots, False
        # What was connected before takes one edge per class.
        known = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
        return links.union(found), connected(found.select("a", "b").union(known)), True

    for deal in range(DEALS):
        own = F.pmod(F.xxhash64(F.lit(deal), "class"), F.col("blocks")).cast("int")
        links, roots, helped = compared(rows.withColumns({"first": own, "second": F.lit(0), "side": F.lit(0)}))
        if not helped:
            break
        now = large.drop("root").join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
        # The largest connected part of each large group, and how many members are not in it.
        parts = now.groupBy(group, "root").agg(F.count("*").alias("n"))
        main = parts.groupBy(group).agg(F.max_by("root", F.struct("n", "root")).alias("main"), (F.sum("n") - F.max("n")).alias("others"))
        rows = reuse(now.join(main.where("others > 0"), group))
        if not rows.where(F.col("others") > BLOCK).limit(1).count():
            break
    if not rows.limit(1).count():
        return links, roots

    # The largest part stays in its blocks; all others pass by each of them.
    rows = rows.withColumn("turns", F.ceil(F.col("others") / BLOCK).cast("int"))
    place = F.xxhash64(F.lit("all"), "class")
    own, other = F.pmod(place, F.col("blocks")).cast("int"), F.pmod(place, F.col("turns")).cast("int")
    waiting = rows.withColumns({"first": own, "second": F.explode(F.sequence(F.lit(0), F.col("turns") - 1)), "side": F.lit(1)})
    passing = rows.where("root <> main").withColumns(
        {"first": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "second": other, "side": F.lit(0)})
    return compared(waiting.unionByName(passing))[:2]


def shared_shingles(items: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many shingles each class of ``first`` shares with each of ``second``, both given as places in ``items``."""
    _, codes, counts = np.unique(np.concatenate(items), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(items)), [len(x) for x in items])
    # A shingle of a single class is shared with none.
    rows, codes = rows[counts[codes] > 1], (np.cumsum(counts > 1) - 1)[codes[counts[codes] > 1]]
    order = np.argsort(codes, kind="stable")
    rows, codes = rows[order], codes[order]
    shared = np.zeros((len(first), len(second)), np.float32)
    for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, TILE_STEP):
        a, b = np.searchsorted(codes, (low, low + TILE_STEP))
        has = np.zeros((len(items), codes[b - 1] - low + 1), np.float32)
        has[rows[a:b], codes[a:b] - low] = 1
        across = has[second].T
        for at in range(0, len(first), TILE_STEP):
            shared[at:at + TILE_STEP] += has[first[at:at + TILE_STEP]] @ across
    return shared


def _link_counts(groups: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    """Columns class and others: with how many documents of other classes in its group a class is linked.

    ``groups`` has the columns root, class and copies (documents of the class), ``items`` class and packed shingles.
    """
    def count(tile: dict[str, np.ndarray]) -> list[tuple]:
        first, second = np.flatnonzero(tile["side"] == 0), np.flatnonzero(tile["side"] == 1)
        same = tile["first"][0] == tile["second"][0]
        if same:
            second = first
        if not len(first) or not len(second):
            return []
        items, copies = [np.frombuffer(x, np.uint64) for x in tile["items"]], tile["copies"]
        sizes, others = np.array([len(x) for x in items]), np.zeros(len(items), np.int64)
        shared = shared_shingles(items, first, second)
        for at in range(0, len(first), TILE_STEP):
            part = first[at:at + TILE_STEP]
            both = shared[at:at + TILE_STEP].astype(np.float64)
            linked = both / (sizes[part, None] + sizes[second] - both) >= threshold
            if same:
                linked &= part[:, None] != second
            else:
                others[second] += copies[part] @ linked
            others[part] += linked @ copies[second]
        return [(tile["class"][i], int(others[i])) for i in np.flatnonzero(others)]

    rows = reuse(groups.join(items, "class"))
    sizes = rows.groupBy("root").agg(F.ceil(F.greatest(F.count("*") / TILE, F.sum(F.length("items")) / TILE_BYTES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(F.lit("count"), "class"), F.col("blocks")).cast("int")
    tiles = (rows.join(sizes, "root").withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))})
             .select("root", "class", "copies", "items", F.least("own", "other").alias("first"),
                     F.greatest("own", "other").alias("second"), (F.col("own") > F.col("other")).cast("int").alias("side")))
    return (map_runs(tiles, ["root", "first", "second"], count, "class long, others long")
            .groupBy("class").agg(F.sum("others").alias("others")))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6, count_links: bool = True) -> DataFrame:
    """Groups of documents connected by links of at least ``threshold`` similarity.

    ``docs`` has doc_id, text and the row key of ``with_row_key``. Returns every row without its text, with
    ``class_id`` (smallest id among documents with the same shingles), ``group_id`` (smallest id of the group),
    ``near_id`` (class_id of a similar text with other shingles that connects it to its group; null if there is none),
    ``similarity`` (to that text), ``group`` (a number of the group) and, with ``count_links``, ``links`` (number of all
    other documents at least that similar, copies included). Fewer than five words make one shingle. A text without
    words is similar to nothing: its group is null and its own id stands in for class_id and group_id.
    """
    bounds = least_matches(threshold, tolerance)
    read = reuse(shingle_classes(docs))
    known = read.where("class IS NOT NULL")
    classes = reuse(known.groupBy("class").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("copies"), F.min(F.struct(*ROW_KEY)).alias("row"),
        F.first("signature").alias("signature"), F.first("bands").alias("bands")))

    buckets = classes.select("class", F.explode("bands").alias("bucket"))
    # Bands often bring the same classes together; each set of classes is compared in one bucket only.
    shared = (buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("class")).alias("set"))
              .where("n > 1").groupBy("n", "set").agg(F.min("bucket").alias("bucket")).select("bucket"))
    signatures = classes.select("class", "signature")
    _, likely = _link_groups(buckets.join(shared, "bucket"), "bucket", signatures, _comparison(bounds))
    clusters = likely.select(F.col("node").alias("class"), F.col("root").alias("cluster"))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t).tobytes() for t in texts], dtype=object)

    # One document of each clustered class is read again for its exact shingles.
    chosen = reuse(clusters.join(classes, "class").select("class", "row.*"))
    items = docs.join(broadcast_if_small(chosen), ROW_KEY).select("class", packed("text").alias("items")).dropDuplicates(["class"])
    members = reuse(items.join(signatures, "class"))
    links, roots = _link_groups(clusters, "cluster", members, _comparison(bounds, threshold))
    roots = roots.withColumnRenamed("node", "class")

    ends = F.array(F.struct(F.col("a").alias("class"), F.col("b").alias("near")), F.struct(F.col("b").alias("class"), F.col("a").alias("near")))
    near = (links.select(F.explode(ends).alias("end"), "similarity").groupBy("end.class")
            .agg(F.max(F.struct("similarity", "end.near")).alias("best")).select("class", "best.*")
            .join(classes.select(F.col("class").alias("near"), F.col("class_id").alias("near_id")), "near").drop("near"))
    named = (classes.select("class", "class_id", "copies").join(roots, "class", "left").join(near, "class", "left")
             .withColumn("group", F.coalesce("root", "class")).drop("root"))
    own = {c: F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col(c)) for c in ("class_id", "group_id")}
    counted = []
    if count_links:
        others = _link_counts(roots.join(classes.select("class", "copies"), "class"), members.select("class", "items"), threshold)
        named = named.join(others, "class", "left").withColumn("links", F.col("copies") - 1 + F.coalesce("others", F.lit(0)))
        own["links"], counted = F.coalesce("links", F.lit(0)), ["links"]
    groups = named.groupBy("group").agg(F.min("class_id").alias("group_id"))
    named = reuse(named.join(groups, "group").select("class", "class_id", "group_id", "near_id", "similarity", "group", *counted))
    return read.drop("signature", "bands").join(named, "class", "left").drop("class").withColumns(own)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the one with the smallest id stays."""
    keyed = with_row_key(docs).select("doc_id", "text", *ROW_KEY)
    found = near_duplicates(keyed, count_links=False)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *ROW_KEY)).alias("kept")
    kept = found.where("group IS NOT NULL").groupBy("group").agg(first).select("kept._row_a", "kept._row_b", F.lit(1).alias("copies"))
    empty = found.where("group IS NULL").groupBy(*ROW_KEY).agg(F.count("*").cast("int").alias("copies"))
    return take_rows(docs, kept.union(empty))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents, one row each: doc_id, class_id, group_id, near_id, similarity and links."""
    docs = with_row_key(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return near_duplicates(docs).select("doc_id", "class_id", "group_id", "near_id", "similarity", "links")
