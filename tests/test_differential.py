"""Differential tests against plain pandas on generated inputs, plus the time and page helpers."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.functions import times as TX
from kpiflow.operators import resample as R
from kpiflow.operators.search import union_batches
from kpiflow.operators.sequences import next_in_series, rolling_mean_dense

BASE = dt.datetime(2024, 3, 9, 0, 0)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
offsets = st.lists(st.integers(min_value=0, max_value=3 * 86400), min_size=1, max_size=40)


@SETTINGS
@given(seconds=offsets, width=st.sampled_from([300, 900, 2300, 3600, 7000]))
def test_fixed_buckets_match_pandas_resample(spark, seconds, width):
    times = [BASE + dt.timedelta(seconds=s) for s in seconds]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    origin = min(times).replace(hour=0, minute=0, second=0)
    got = R.resample_fixed(df, "ts", width, [F.count(F.lit(1)).alias("n")], str(origin), fill={"n": 0})
    got = sorted((r.bucket_start, r.n) for r in got.collect())
    s = pd.Series(1, index=pd.DatetimeIndex(times)).sort_index()
    expected = s.resample(f"{width}s", origin=pd.Timestamp(origin), closed="left", label="left").count()
    assert got == [(ts.to_pydatetime(), int(v)) for ts, v in expected.items()]


@SETTINGS
@given(seconds=offsets)
def test_next_gaps_match_pandas_diff(spark, seconds):
    times = sorted(BASE + dt.timedelta(seconds=s) for s in seconds)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id long, t timestamp_ntz")
    out = next_in_series(df, [], ["t", "id"], "t", F.to_date("t"), out="nxt").where("nxt IS NOT NULL")
    got = sorted((r.id, (r.nxt - r.t).total_seconds()) for r in out.collect())
    diffs = pd.Series(times).diff().shift(-1).dropna().dt.total_seconds()
    assert got == [(i, float(v)) for i, v in diffs.items()]


@SETTINGS
@given(counts=st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=30),
       window=st.sampled_from([1, 3, 5, 7]))
def test_rolling_mean_matches_pandas_rolling(spark, counts, window):
    df = spark.createDataFrame([(i, float(c)) for i, c in enumerate(counts)], "k long, n double")
    got = [r.rolling_mean for r in rolling_mean_dense(df, [], "k", "n", window).orderBy("k").collect()]
    expected = pd.Series(counts, dtype=float).rolling(window).mean()
    assert [None if pd.isna(e) else round(e, 9) for e in expected] == [None if g is None else round(g, 9) for g in got]


@SETTINGS
@given(days=st.lists(st.integers(min_value=0, max_value=400), min_size=1, max_size=30), period=st.sampled_from(["W", "M", "Q"]))
def test_calendar_rollup_matches_pandas(spark, days, period):
    stamps = [BASE + dt.timedelta(days=d, hours=d % 24) for d in days]
    df = spark.createDataFrame([(t,) for t in stamps], "ts timestamp_ntz")
    got = R.resample_calendar(df, "ts", period, [F.count(F.lit(1)).alias("n")], fill={"n": 0})
    got = sorted((r.period_end, r.n) for r in got.collect())
    rule = {"W": "W-SUN", "M": "ME", "Q": "QE"}[period]
    expected = pd.Series(1, index=pd.DatetimeIndex(stamps)).sort_index().resample(rule).count()
    assert got == [(ts.date(), int(v)) for ts, v in expected.items()]


def test_to_utc_time_dispatches_on_type(spark):
    df = spark.createDataFrame([(1569438531999, "2019-09-25 19:08:51", "bad")], "e long, s string, b string")
    row = df.select(TX.to_utc_time("e", T.LongType()).alias("e"), TX.to_utc_time("s", T.StringType()).alias("s"),
                    TX.to_utc_time("b", T.StringType()).alias("b"),
                    TX.epoch_seconds_whole(TX.to_utc_time("s", T.StringType())).alias("x")).first()
    assert row.e == row.s == dt.datetime(2019, 9, 25, 19, 8, 51) and row.b is None and row.x == 1569438531


def test_union_batches_by_name_and_key(spark):
    a = spark.createDataFrame([(1, "x")], "id long, text string")
    b = spark.createDataFrame([("y", 2), ("x", 1)], "text string, id long")
    c = spark.createDataFrame([(3,)], "id long")
    rows = sorted(union_batches([a, b, c], key="id").collect())
    assert [r.id for r in rows] == [1, 2, 3] and rows[2].text is None


def test_to_utc_time_on_dates_timestamps_and_bad_types(spark):
    import pytest

    df = spark.createDataFrame([(dt.date(2024, 2, 29), dt.datetime(2024, 2, 29, 13, 5))], "d date, t timestamp_ntz")
    row = df.select(TX.to_utc_time("d", T.DateType()).alias("d"), TX.to_utc_time("t", T.TimestampNTZType()).alias("t")).first()
    assert row.d == dt.datetime(2024, 2, 29) and row.t == dt.datetime(2024, 2, 29, 13, 5)
    with pytest.raises(TypeError):
        TX.to_utc_time("d", T.BooleanType())
