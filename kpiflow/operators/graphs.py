"""Operators on links between rows: the root of every tree and ranks by followers.

Links stay a table throughout. Passes end when nothing changes any more, and only that one value reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.plans.common import reuse


def roots(parents: DataFrame) -> DataFrame:
    """The root of every node and the steps to it: columns node, root, depth.

    ``parents`` has one row per node: node and parent (null for a root). A parent without a row of its own is a
    root, too. In each pass a node takes over its ancestor's ancestor, so a chain of n links takes about log2(n)
    passes. Nodes in a circle, or below one, have no root: root and depth are null.
    """
    known = parents.where("node IS NOT NULL")
    linked = known.where("parent IS NOT NULL").select("node", F.col("parent").alias("up"), F.lit(1).cast("long").alias("steps"), F.lit(False).alias("done"))
    tops = known.where("parent IS NULL").select("node").union(
        linked.select(F.col("up").alias("node")).distinct().join(known, "node", "left_anti"))
    nodes = reuse(linked.unionByName(tops.select("node", F.col("node").alias("up"), F.lit(0).cast("long").alias("steps"), F.lit(True).alias("done"))))
    while True:
        ahead = nodes.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("done").alias("arrived"))
        moved = nodes.where("NOT done").join(ahead, "up").select(
            "node", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), F.col("arrived").alias("done"), F.lit(True).alias("moved"))
        stepped = reuse(nodes.where("done").withColumn("moved", F.lit(False)).unionByName(moved))
        nodes = stepped.drop("moved")
        # Every depth up to the greatest occurs in a tree: a pass in which no node arrives leaves only circles.
        if not stepped.where("moved AND done").limit(1).count():
            return nodes.select("node", *[F.when(F.col("done"), F.col(c)).alias(name) for c, name in (("up", "root"), ("steps", "depth"))])


def rank_by_followers(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, steps: int = 4) -> DataFrame:
    """PageRank of every node: columns node, rank (summing to 1).

    ``links`` has distinct rows of follower and followed. A node passes its rank on to those it follows in equal
    shares. The rank of nodes that follow nobody goes to all alike, which only scales every rank by the same
    number; so it is left out of the passes and made up for at the end. They end when no rank moves by more than
    ``tolerance`` of itself in one step; that is looked at every ``steps`` steps.
    """
    shares = links.groupBy("follower").agg((F.lit(float(damping)) / F.count("*")).alias("share"))
    links = reuse(links.join(shares, "follower"))
    nodes = links.select(F.col("follower").alias("node")).union(links.select("followed")).distinct()
    ranks = reuse(nodes.withColumns({"rank": F.lit(1.0), "change": F.lit(1.0)}))
    while ranks.where(F.col("change") > tolerance).limit(1).count():
        for _ in range(steps):
            given = (links.join(ranks.select(F.col("node").alias("follower"), "rank"), "follower")
                     .groupBy(F.col("followed").alias("node")).agg(F.sum(F.col("rank") * F.col("share")).alias("given")))
            rank = F.lit(1.0 - damping) + F.coalesce("given", F.lit(0.0))
            ranks = ranks.join(given, "node", "left").select("node", rank.alias("rank"), F.abs(rank / F.col("rank") - 1).alias("change"))
        ranks = reuse(ranks)
    total = ranks.agg(F.sum("rank").alias("total"))
    return ranks.join(F.broadcast(total)).select("node", (F.col("rank") / F.col("total")).alias("rank"))


def circles_of_three(legs: DataFrame, by: str, sums: list[str]) -> DataFrame:
    """Circles source -> target -> third -> source within each value of ``by``: by, node_1 to node_3 and ``sums``.

    ``legs`` has one row per ``by``, source and target; the columns ``sums`` are added up over a circle's three legs.
    node_1 is the smallest; a circle in the other direction is one of its own.

    Two nodes count as a pair whatever the direction, and each pair hangs on the one with fewer partners. A node
    then has few pairs, even the busiest, whose partners hold them instead; only these are matched with each other.
    """
    there = F.col("source") < F.col("target")
    legs = legs.where("source <> target")
    leg = F.struct(*sums)
    pairs = reuse(legs.groupBy(by, F.least("source", "target").alias("u"), F.greatest("source", "target").alias("v")).agg(
        F.max(F.when(there, leg)).alias("out"), F.max(F.when(~there, leg)).alias("back")))
    partners = pairs.select(by, F.explode(F.array("u", "v")).alias("node")).groupBy(by, "node").agg(F.count("*").alias("n"))
    for end in "uv":
        pairs = pairs.join(partners.select(by, F.col("node").alias(end), F.struct("n", "node").alias(f"{end}_rank")), [by, end])
    turn = F.col("u_rank") > F.col("v_rank")
    hung = reuse(pairs.select(by, *[F.when(turn, F.col(b)).otherwise(F.col(a)).alias(name) for name, a, b in (
        ("low", "u_rank", "v_rank"), ("high", "v_rank", "u_rank"), ("up", "out", "back"), ("down", "back", "out"))]))

    def side(*names: str) -> DataFrame:
        return hung.select(by, *[F.col(c).alias(n) for c, n in zip(("low", "high", "up", "down"), names)])

    # a hangs below b and c, and b below c.
    corners = side("a", "b", "ab", "ba").join(side("a", "c", "ac", "ca"), [by, "a"]).where(
        (F.col("b") < F.col("c")) & ((F.col("ab").isNotNull() & F.col("ca").isNotNull()) | (F.col("ac").isNotNull() & F.col("ba").isNotNull())))
    closed = corners.join(side("b", "c", "bc", "cb"), [by, "b", "c"])
    ways = F.array(*[F.struct(F.array(*[F.col(f"{n}.node") for n in way]).alias("nodes"), F.array(*[F.col(x) for x in steps]).alias("legs"))
                     for way, steps in (("abc", ("ab", "bc", "ca")), ("acb", ("ac", "cb", "ba")))])
    circles = closed.select(by, F.explode(ways).alias("way")).select(by, "way.*").where(F.forall("legs", lambda x: x.isNotNull()))
    first = F.array_position("nodes", F.array_min("nodes")).cast("int") - 1
    return circles.select(by, *[F.get("nodes", (first + i) % 3).alias(f"node_{i + 1}") for i in range(3)],
                          *[(F.get("legs", F.lit(0))[c] + F.get("legs", F.lit(1))[c] + F.get("legs", F.lit(2))[c]).alias(c) for c in sums])
