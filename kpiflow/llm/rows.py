"""Steps that several operators share: row keys, running totals, runs of equal keys, connected groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.plans.common import reuse

ROW_KEY = ["_row_a", "_row_b"]


def with_row_key(df: DataFrame) -> DataFrame:
    """Add a 128-bit hash of the whole row; only rows equal in every column share it."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    return df.withColumns({"_row_a": F.xxhash64(F.lit(1), *columns), "_row_b": F.xxhash64(F.lit(2), *columns[::-1])})


def take_rows(df: DataFrame, copies: DataFrame) -> DataFrame:
    """Each distinct row of ``df`` as often as ``copies`` (row key, copies) says; rows it lacks go."""
    one = (with_row_key(df).groupBy(*ROW_KEY).agg(F.first(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("_row"))
           .join(copies.where("copies > 0"), ROW_KEY))
    return one.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")


def running_total(df: DataFrame, group: str, pieces: Column, order: list[Column], amount: Column, name: str) -> DataFrame:
    """Add the total of ``amount`` over all earlier rows of the same group (a non-null column).

    Rows are dealt over ``pieces`` (a row's piece number), each ordered on its own; the totals of earlier
    pieces come from a table with one row per piece. So a group may hold any share of all rows. ``df`` is
    read twice and must give the same rows each time.
    """
    df = df.withColumn("_piece", pieces)
    earlier = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    before = (df.groupBy(group, "_piece").agg(F.sum(amount).alias("_sum"))
              .select(group, "_piece", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy(group, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(before, [group, "_piece"])
            .withColumn(name, F.col("_before") + F.col("_within")).drop("_piece", "_before", "_within"))


def map_runs(df: DataFrame, keys: list[str], work: Callable[[dict[str, np.ndarray]], list[tuple]], schema: str) -> DataFrame:
    """Call ``work`` with the columns of all rows of each distinct ``keys`` at once; it returns a list of rows.

    Meant for very many small groups: they share batches, instead of one Arrow batch for each.
    Every group must fit in memory.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: pd.DataFrame | None = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            starts = (rest[keys] != rest[keys].shift()).any(axis=1).to_numpy().nonzero()[0]
            if len(starts) > 1:
                yield results(rest, starts)
                rest = rest.iloc[starts[-1]:].reset_index(drop=True)
        if rest is not None and len(rest):
            yield results(rest, [0, len(rest)])

    def results(rows: pd.DataFrame, bounds) -> pd.DataFrame:
        columns = {c: rows[c].to_numpy() for c in rows}
        found = [row for a, b in zip(bounds[:-1], bounds[1:]) for row in work({c: v[a:b] for c, v in columns.items()})]
        return pd.DataFrame(found, columns=names)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(runs, schema)


def broadcast_if_small(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Mark a materialised table of a few numbers per row for a broadcast join, unless it has more rows."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def connected(edges: DataFrame) -> DataFrame:
    """A common root for all nodes that can reach each other: columns node, root, for every node with an edge.

    ``edges`` has the columns a and b; the root is one of the nodes. Each pass merges every node into the smallest
    among itself and its neighbours and keeps only edges between different merged nodes, so passes soon get small.
    """
    edges, roots = reuse(edges.select("a", "b").where("a <> b").distinct()), None
    while True:
        ends = F.explode(F.array(F.struct(F.col("a").alias("node"), "b"), F.struct(F.col("b").alias("node"), F.col("a").alias("b"))))
        merged = (edges.select(ends.alias("end")).groupBy("end.node").agg(F.min("end.b").alias("low"))
                  .select("node", F.least("node", "low").alias("root")))
        if roots is None:
            roots = merged
        else:
            onward = merged.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        into = [merged.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab"]
        edges = reuse(edges.join(into[0], "a").join(into[1], "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
                      .where("a <> b").distinct())
        if not edges.limit(1).count():
            return reuse(roots)
