"""Reply threads, author ranks and settled returns against SQL, plain walks and queues run by hand."""

import datetime as dt
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiflow.operators import graphs
from kpiflow.operators.settle import settle_oldest_first
from kpiflow.plans import network, returns
from tests.conftest import assert_matches_sql, sf_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(network.reply_threads, network.REPLY_THREADS_SQL),
                                      (returns.returns_to_deliveries, returns.RETURNS_SETTLED_OLDEST_FIRST_SQL)],
                         ids=["reply_threads", "returns_to_deliveries"])
def test_job_matches_reference_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, sf_dir(scale)), sql, sf_dir(scale))


def test_roots_of_chains_stars_and_circles(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(graphs, "reuse", lambda df, real=graphs.reuse: passes.append(1) or real(df))
    parent = {i: i - 1 for i in range(1, 1001)} | {i: 500 for i in range(2000, 2300)} | {3000: None}
    parent |= {4000: 4001, 4001: 4002, 4002: 4000, 4003: 4001, 4004: 4004}
    rows = spark.createDataFrame([*parent.items(), (None, 3)], "node long, parent long")
    got = {r.node: (r.root, r.depth) for r in graphs.roots(rows).collect()}

    def walk(node):
        steps, start = 0, node
        while parent.get(node) is not None:
            node, steps = parent[node], steps + 1
            if steps > len(parent):
                return None, None
        return node, steps

    assert got == {n: walk(n) for n in {*parent, 0}}
    assert len(passes) <= 13


def test_ranks_equal_a_dense_calculation(spark):
    rng = np.random.default_rng(2)
    links = {(int(a), int(b)) for a, b in rng.integers(0, 40, (150, 2)) if a != b and a % 7} | {(i, 0) for i in range(1, 40) if i % 7}
    nodes = sorted({n for link in links for n in link})
    moves = np.zeros((len(nodes), len(nodes)))
    for a, b in links:
        moves[nodes.index(b), nodes.index(a)] = 1
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / len(nodes))
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * moves, np.full(len(nodes), 0.15 / len(nodes)))
    got = {r.node: r["rank"] for r in graphs.rank_by_followers(spark.createDataFrame(list(links), "follower long, followed long")).collect()}
    assert [got[n] for n in nodes] == pytest.approx(exact, rel=1e-3) and sum(got.values()) == pytest.approx(1)
    assert graphs.rank_by_followers(spark.createDataFrame([], "follower long, followed long")).count() == 0


def test_author_ranks_obey_their_laws(spark, small):
    rows = network.author_rank(spark, small).collect()
    assert sum(r.author_rank for r in rows) == pytest.approx(1)
    unfollowed = {r.author_rank for r in rows if r.followers == 0}
    assert not unfollowed or max(unfollowed) == pytest.approx(min(r.author_rank for r in rows))


def queue_by_hand(rows):
    """Settle (series, order, id, amount) one by one."""
    stock, out = defaultdict(deque), defaultdict(int)
    for series, _, own, amount in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if amount > 0:
            stock[series].append([own, amount])
            continue
        left = -amount
        while left and stock[series]:
            first = stock[series][0]
            took = min(left, first[1])
            out[series, own, first[0]] += took
            left, first[1] = left - took, first[1] - took
            if not first[1]:
                stock[series].popleft()
        if left:
            out[series, own, None] += left
    return dict(out)


@pytest.mark.parametrize("seed, share", [(1, 0.5), (2, 0.7), (3, 0.2)])
def test_settling_equals_a_queue(spark, seed, share):
    rng = np.random.default_rng(seed)
    base = dt.datetime(2020, 1, 1)
    rows = [("ab"[int(rng.random() < 0.1)], base + dt.timedelta(hours=int(rng.integers(0, 60))), i,
             int(rng.integers(1, 9)) * (-1 if rng.random() < share else 1)) for i in range(300)]
    frame = spark.createDataFrame(rows, "w string, t timestamp_ntz, id long, amount int").withColumn("amount", F.col("amount").cast("decimal(28,2)"))
    got = {(r.w, r.taker, r.giver): int(r.amount) for r in settle_oldest_first(frame, ["w"], ["t", "id"]).collect()}
    assert got == queue_by_hand(rows)
    assert settle_oldest_first(frame.where("amount > 0"), ["w"], ["t", "id"]).count() == 0
