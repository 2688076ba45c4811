"""Approximate queries stay within their stated error bounds against exact answers."""

import math

from tests.conftest import duck_for, sf_dir

from kpiflow.plans import messages as M
from kpiflow.plans.messages import _MESSAGES_SQL

EXACT_GAPS_SQL = f"""
WITH {_MESSAGES_SQL},
g AS (SELECT created_utc, lead(created_utc) OVER (ORDER BY created_utc, message_ID) AS nxt
      FROM msgs WHERE created_utc IS NOT NULL)
SELECT CAST(created_utc AS DATE) AS day, date_diff('microsecond', created_utc, nxt) / 1000000.0 AS gap
FROM g WHERE nxt IS NOT NULL
"""

EXACT_AUTHORS_SQL = f"""
WITH {_MESSAGES_SQL}
SELECT CAST(created_utc AS DATE) AS day, count(*) AS messages, count(DISTINCT user_ID) AS authors
FROM msgs WHERE created_utc IS NOT NULL GROUP BY 1
"""


def test_gap_quantiles_within_rank_error(spark):
    folder = sf_dir("sf0.01")
    got = {r.day: r for r in M.approx_arrival_gap_quantiles(spark, folder).collect()}
    gaps = {}
    for day, gap in duck_for(folder).sql(EXACT_GAPS_SQL).fetchall():
        gaps.setdefault(day, []).append(gap)
    assert set(got) == set(gaps)
    for day, values in gaps.items():
        values.sort()
        n = len(values)
        assert got[day].n_gaps == n
        for q, v in ((0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)):
            below = sum(x < v for x in values)
            at_or_below = sum(x <= v for x in values)
            target = q * n
            slack = 0.01 * n + 1
            assert below <= target + slack and at_or_below >= target - slack, (day, q, v)


def test_distinct_authors_within_five_percent(spark):
    folder = sf_dir("sf0.01")
    got = {r.day: r for r in M.approx_distinct_users_per_bucket(spark, folder).collect()}
    exact = {d: (m, a) for d, m, a in duck_for(folder).sql(EXACT_AUTHORS_SQL).fetchall()}
    assert set(got) == set(exact)
    for day, (messages, authors) in exact.items():
        assert got[day].message_count == messages
        assert math.isclose(got[day].approx_authors, authors, rel_tol=0.05)


def test_distinct_authors_of_busy_days(spark):
    many = spark.range(60_000).selectExpr("date'2024-01-01' AS day", "id % 50000 AS user_ID")
    some = spark.range(9_000).selectExpr("date'2024-01-02' AS day", "id % 3000 AS user_ID")
    got = {str(r.day): r for r in M.author_estimates(many.union(some)).collect()}
    assert got["2024-01-01"].message_count == 60_000
    assert math.isclose(got["2024-01-01"].approx_authors, 50_000, rel_tol=0.05)
    assert math.isclose(got["2024-01-02"].approx_authors, 3_000, rel_tol=0.05)
