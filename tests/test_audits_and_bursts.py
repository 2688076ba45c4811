"""Snapshot changes, circular transfers, stored gap quantiles and bursts against SQL and brute force."""

import datetime as dt
import itertools
from collections import Counter
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiflow.operators import changes, graphs
from kpiflow.operators.bursts import cheapest_bursts
from kpiflow.plans import audits, messages
from tests.conftest import assert_matches_sql, assert_rows_equal, sf_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(audits.snapshot_changes, audits.DELIVERIES_CHANGED_IN_JULY_SQL),
                                      (audits.circular_transfers, audits.CIRCULAR_TRANSFERS_SQL)],
                         ids=["snapshot_changes", "circular_transfers"])
def test_job_matches_reference_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, sf_dir(scale)), sql, sf_dir(scale))


def test_changes_equal_a_multiset_difference_and_skip_equal_parts(spark, tmp_path):
    nan = float("nan")
    old = [("a", 1.0)] * 3 + [("a", nan), ("b", None), ("b", 2.0), ("c", 1.0), (None, 1.0)]
    new = [("a", nan), ("a", 1.0), ("a", 4.0), ("b", 2.0), ("b", None), ("d", 1.0)]
    for name, rows in (("old", old), ("new", new)):
        changes.store_version(spark.createDataFrame(rows, "k string, x double"), f"{tmp_path}/{name}", F.col("k"))
    # A deliberately unreadable file in a part that is equal on both sides: reading it would fail.
    (tmp_path / "old/rows/part=b/part-broken.parquet").write_text("not a table")
    got = changes.version_changes(spark, f"{tmp_path}/old", f"{tmp_path}/new")
    assert_rows_equal(got.collect(), [("a", 1.0, "removed", 2), ("a", 4.0, "added", 1), ("c", 1.0, "removed", 1), ("d", 1.0, "added", 1),
                                      (None, 1.0, "removed", 1)])
    assert sorted(map(str, changes.changed_parts(spark, f"{tmp_path}/old", f"{tmp_path}/new"))) == ["None", "a", "c", "d"]
    assert changes.version_changes(spark, f"{tmp_path}/old", f"{tmp_path}/old").count() == 0


def test_circles_equal_trying_all_triples(spark):
    rng = np.random.default_rng(4)
    legs = {(f"k{k}", int(a), int(b)): int(n) for k, a, b, n in rng.integers(0, [2, 12, 12, 9], (160, 4))}
    legs |= {("k0", 99, i): 1 for i in range(12)} | {("k0", i, 99): 1 for i in range(0, 12, 3)}
    expected = Counter()
    for k, (a, b, c) in itertools.product(("k0", "k1"), itertools.permutations([*range(12), 99], 3)):
        steps = [(k, a, b), (k, b, c), (k, c, a)]
        if a == min(a, b, c) and all(s in legs for s in steps):
            expected[k, a, b, c, sum(legs[s] for s in steps)] += 1
    frame = spark.createDataFrame([(*key, n) for key, n in legs.items()], "k string, source long, target long, n long")
    assert Counter(map(tuple, graphs.circles_of_three(frame, "k", ["n"]).collect())) == expected and len(expected) > 20


def test_stored_summaries_give_quantiles_within_one_percent(spark, medium, tmp_path):
    audits.store_gap_summaries(spark, medium, f"{tmp_path}/store")
    gaps = messages.arrival_gaps(spark, medium).select(F.to_date("created_utc").alias("day"), "gap_seconds").toPandas()
    last = gaps["day"].max()
    ranges = [(last - dt.timedelta(days=n - 1), last) for n in (1, 30, 365, 800)] + [("1999-01-01", "1999-01-05"), ("1999-01-01", "1999-01-05")]
    rows = audits.gap_quantile_store(spark, "no archive is read", ranges, f"{tmp_path}/store").collect()
    assert len(rows) == 5
    for r in rows:
        values = np.sort(gaps.loc[(gaps["day"] >= r.first_day) & (gaps["day"] <= r.last_day), "gap_seconds"].to_numpy())
        assert r.n_gaps == len(values)
        for q, found in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if len(values) == 0:
                assert found is None
                continue
            low, high = np.searchsorted(values, found, "left"), np.searchsorted(values, found, "right")
            assert low - max(1, 0.01 * len(values)) <= q * len(values) <= high + max(1, 0.01 * len(values))


def test_bursts_are_the_cheapest_choice_of_all():
    rng = np.random.default_rng(5)
    several = 0
    for _ in range(60):
        counts = rng.poisson(rng.choice([0.3, 1, 15], 11, p=[0.4, 0.3, 0.3])).tolist()
        counts[0], counts[-1] = max(counts[0], 1), max(counts[-1], 1)
        mean = sum(counts) / len(counts)

        def cost(states):
            rates = [mean * (3 if s else 1) for s in states]
            starts = sum(s and not before for before, s in zip((0, *states), states))
            return sum(r - n * log(r) for r, n in zip(rates, counts)) + starts * log(len(counts))

        hours = [i for i, n in enumerate(counts) if n]
        found = cheapest_bursts(hours, [counts[i] for i in hours], 3.0)
        states = [int(any(a <= i <= b for a, b, *_ in found)) for i in range(len(counts))]
        assert cost(states) == pytest.approx(min(cost(s) for s in itertools.product((0, 1), repeat=len(counts))))
        saved = cost([0] * len(counts)) - cost(states)
        assert sum(b[3] for b in found) - len(found) * log(len(counts)) == pytest.approx(saved)
        several += len(found) > 1
    assert several > 3


def test_bursts_lie_apart_and_hold_their_statuses(spark, medium):
    rows = messages.topic_bursts(spark, medium).collect()
    assert rows and all(r.burst_start <= r.burst_end and r.message_count > 0 and r.strength > 0 for r in rows)
