"""Edge cases of the operators on small made-up rows (odd values included)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiflow.functions import numbers as N
from kpiflow.functions import times as T
from kpiflow.operators import filters as FL
from kpiflow.operators import kpi
from kpiflow.operators import resample as R
from kpiflow.operators import search as S
from kpiflow.operators import sentiment as SE
from kpiflow.functions import text as X
from kpiflow.operators.sequences import global_positions, in_ranges, next_in_series, rolling_mean_dense, row_shift_comparison
from kpiflow.plans import social
from kpiflow.plans.transfers import with_latest_price
from kpiflow.sources.tables import read_table

D = dt.datetime


def ts_frame(spark, values, name="ts"):
    return spark.createDataFrame([(v,) for v in values], f"{name} timestamp_ntz")


def test_day_range_exact_padded_and_swapped(spark):
    df = ts_frame(spark, [D(2024, 1, d, 12) for d in range(1, 6)])
    days = lambda out: sorted(r.ts.day for r in out.collect())
    assert days(FL.day_range(df, "ts", "2024-01-02", "2024-01-03")) == [2, 3]
    assert days(FL.day_range(df, "ts", "2024-01-02", "2024-01-03", pad_days=1)) == [2, 3, 4]
    assert days(FL.day_range(df, "ts", "2024-01-04", "2024-01-02")) == [2]


def test_week_start_keeps_time_of_day(spark):
    row = ts_frame(spark, [D(2019, 10, 10, 11, 26)]).select(
        T.week_start("ts").alias("w"), T.week_start("ts", midnight=True).alias("m")).first()
    assert row.w == D(2019, 10, 7, 11, 26) and row.m == D(2019, 10, 7)


def test_year_end_row_counts_only_in_the_week(spark):
    df = spark.createDataFrame([(D(2024, 12, 31, 9), 5.0)], "ts timestamp_ntz, x double")
    got = {r.period: r.value for r in kpi.period_to_date(df, "ts", "x", "2025-01-02 00:00:00", dedup_on=["x", "ts"]).collect()}
    assert got == {"week": 5, "month": 0, "quarter": 0, "year": 0}


def test_equal_amount_and_instant_count_once(spark):
    t = D(2024, 5, 6, 10)
    df = spark.createDataFrame([(1, t, 5.0), (2, t, 5.0), (3, t, 2.9), (4, t, float("nan")), (5, t, None)],
                               "id long, ts timestamp_ntz, x double")
    deduped = {r.period: r.value for r in kpi.period_to_date(df, "ts", "x", "2024-05-07 00:00:00", dedup_on=["x", "ts"]).collect()}
    every = {r.period: r.value for r in kpi.period_to_date(df, "ts", "x", "2024-05-07 00:00:00", dedup_on=None).collect()}
    assert deduped["week"] == 7 and every["week"] == 12


def test_row_shift_weeks(spark):
    df = spark.createDataFrame([(D(2024, 1, 1) + dt.timedelta(hours=i), float(i + 1)) for i in range(16)],
                               "ts timestamp_ntz, v double")
    out = row_shift_comparison(df, [F.col("ts")], "v", 7, 2)
    rows = sorted(out.collect(), key=lambda r: r.row_position)
    assert [r["1_periods_prev"] for r in rows] == [0.0] * 7 + [float(i) for i in range(1, 10)]
    assert [r["2_periods_prev"] for r in rows] == [0.0] * 14 + [1.0, 2.0]


def test_dimension_filter_and_menu(spark):
    df = spark.createDataFrame([("Male",), ("Female",), ("Male",), (None,)], "gender string")
    assert kpi.filter_dimensions(df, {"gender": "all"}).count() == 4
    assert kpi.filter_dimensions(df, {"gender": "Male"}).count() == 2
    assert [r.value for r in kpi.dimension_values(df, ["gender"]).collect()] == ["Female", "Male", "all"]


def test_buckets_from_first_midnight_with_an_empty_one(spark):
    df = ts_frame(spark, [D(2019, 9, 25, 12, 21), D(2019, 9, 25, 13, 30)])
    out = R.resample_fixed(df, "ts", 2300, [F.count(F.lit(1)).alias("n")], "2019-09-25 00:00:00", fill={"n": 0})
    rows = sorted((r.bucket_start, r.n) for r in out.collect())
    assert rows == [(D(2019, 9, 25, 12, 8, 20), 1), (D(2019, 9, 25, 12, 46, 40), 0), (D(2019, 9, 25, 13, 25), 1)]


def test_five_minute_grid_over_events(spark, medium):
    events = spark.read.parquet(f"{medium}/events.parquet").select(F.col("ts").cast("timestamp_ntz").alias("ts"))
    out = R.resample_fixed(events, "ts", 300, [F.count(F.lit(1)).alias("n")], R.origin_of(events, "ts"), fill={"n": 0})
    assert out.count() == 8640
    assert out.where("n = 0").count() == 2696
    assert out.agg(F.sum("n")).first()[0] == events.count()


def test_weekly_labels_are_sundays(spark):
    df = ts_frame(spark, [D(2024, 1, 7, 23), D(2024, 1, 8, 0)])
    out = R.resample_calendar(df, "ts", "W", [F.count(F.lit(1)).alias("n")])
    assert sorted(r.period_end for r in out.collect()) == [dt.date(2024, 1, 7), dt.date(2024, 1, 14)]


def test_ratio_cards_zero_and_null(spark):
    df = spark.createDataFrame([(0, 0, 4, 0, 3)], "i long, a long, b long, c long, d long")
    for interest, feature, expected in [("i", "a", 0.0), ("i", "b", 0.0)]:
        assert kpi.ratio_cards(df, interest, [feature]).first().ratio == expected
    df2 = spark.createDataFrame([(3, 0, 1, 3)], "i long, f long, j long, g long")
    assert kpi.ratio_cards(df2, "i", ["f"]).first().ratio is None
    assert kpi.ratio_cards(df2, "j", ["g"]).first().ratio == 0.333
    assert kpi.ratio_title("tw_watch", "tw_reply_hashtags") == "watches per hashtags"


@pytest.mark.parametrize("descending,expected", [(False, [3.0, 7.0]), (True, [-7.0, -3.0])])
def test_arrival_gaps(spark, descending, expected):
    df = spark.createDataFrame([(i, D(2024, 1, 1, 0, 0, s)) for i, s in enumerate([10, 13, 20])], "id long, t timestamp_ntz")
    out = next_in_series(df, [], ["t", "id"], "t", F.to_date("t"), out="nxt", descending=descending)
    gaps = out.where("nxt IS NOT NULL").select(T.micros_between("t", "nxt") / 1e6)
    assert sorted(r[0] for r in gaps.collect()) == sorted(expected)


def test_gaps_cross_day_edges_and_match_a_plain_window(spark):
    from pyspark.sql import Window
    rows = [(i, i % 3, D(2024, 1, 1) + dt.timedelta(hours=7 * i)) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, u long, t timestamp_ntz")
    got = next_in_series(df, ["u"], ["t", "id"], "t", F.to_date("t"), out="nxt")
    expected = df.withColumn("nxt", F.lead("t").over(Window.partitionBy("u").orderBy("t", "id")))
    assert sorted(got.select("id", "nxt").collect()) == sorted(expected.select("id", "nxt").collect())


def test_rolling_mean_nulls_for_the_first_window(spark):
    df = spark.createDataFrame([(i, float(n)) for i, n in enumerate([1, 0, 2, 4])], "k long, n double")
    out = rolling_mean_dense(df, [], "k", "n", 3)
    assert [r.rolling_mean for r in out.orderBy("k").collect()] == [None, None, 1.0, 2.0]


def test_topic_terms_match_whole_tokens(spark):
    # made-up message texts for the test
    df = spark.createDataFrame([(1, "Red car!"), (2, "red carpet"), (3, "car"), (4, None)], "message_ID long, message_text string")
    assert [r.message_ID for r in S.search_messages(df, "red,car").collect()] == [1]
    assert S.search_messages(df, " , ").count() == 0


def test_epoch_units_and_status_times(spark):
    e = spark.createDataFrame([(1569438531,), (1569438531999,), (16307632000,), (16307632001,)], "x long")
    got = [r.t for r in e.select(T.normalize_epoch("x").alias("t")).collect()]
    assert got == [D(2019, 9, 25, 19, 8, 51), D(2019, 9, 25, 19, 8, 51), D(2486, 10, 7, 17, 46, 40), D(1970, 7, 8, 17, 53, 52)]
    s = spark.createDataFrame([("Wed Sep 25 19:08:51 +0000 2019",), ("Wed Sep 25 19:08:51 +0200 2019",),
                               ("2019-09-25T19:08:51.000Z",), (None,)], "s string")
    rows = s.select(T.status_wall_clock("s").alias("w"), T.status_epoch_seconds("s").alias("e")).collect()
    assert rows[0].w == D(2019, 9, 25, 19, 8, 51) and rows[0].e == 1569438531
    assert rows[1].w == D(2019, 9, 25, 19, 8, 51) and rows[1].e == 1569438531 - 7200
    assert rows[2].w is None and rows[3].e is None


def test_quarter_offsets_month_clamp_and_half_up(spark):
    df = ts_frame(spark, [D(2024, 4, 1, 10), D(2024, 6, 30), D(2024, 3, 31, 10)])
    rows = df.select(T.day_of_quarter("ts").alias("q"), T.shift_back("ts", "month").alias("m")).collect()
    assert [r.q for r in rows[:2]] == [0, 90] and rows[2].m == D(2024, 2, 29, 10)
    assert spark.range(1).select(N.round_half_up(F.lit(0.125), 2)).first()[0] == 0.13


def test_sentiment_shares(spark):
    lexicon = spark.createDataFrame([("good", 2.0)], "token string, valence double")
    texts = spark.createDataFrame([(1, "good day"), (2, "day"), (3, ""), (4, None), (5, "  GOOD!!  ")],
                                  "message_ID long, message_text string")
    got = {r.message_ID: (r.pos, r.neg, r.neu) for r in SE.score_texts(texts, lexicon).collect()}
    assert got == {1: (0.75, 0.0, 0.25), 2: (0.0, 0.0, 1.0), 3: (0.0, 0.0, 0.0), 4: (0.0, 0.0, 0.0), 5: (1.0, 0.0, 0.0)}


def test_rule_scorer_negation_flips_and_caps_boost(spark):
    lexicon = spark.createDataFrame([("good", 2.0)], "token string, valence double")
    texts = spark.createDataFrame([(1, "this is good"), (2, "this is not good"), (3, "this is GOOD")],
                                  "message_ID long, message_text string")
    modifiers = spark.createDataFrame([("not", "negation", -0.74)], "token string, kind string, weight double")
    got = {r.message_ID: (r.pos, r.neg) for r in SE.score_texts_with_rules(texts, lexicon, modifiers).collect()}
    assert got[1][0] > 0 and got[1][1] == 0
    assert got[2][0] == 0 and got[2][1] > 0
    assert got[3][0] > got[1][0]


def test_positions_do_not_depend_on_bucket_count(spark):
    rows = [(i, D(2024, 1, 1) + dt.timedelta(minutes=(i * 37) % 500)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, t timestamp_ntz")
    a = global_positions(df, [F.col("t"), F.col("id")], ranges=1).select("id", "position").collect()
    b = global_positions(df, [F.col("t"), F.col("id")], ranges=7).select("id", "position").collect()
    assert sorted(a) == sorted(b)
    assert sorted(r.position for r in b) == list(range(1, 301))


def test_ties_on_the_first_key_spread_over_ranges(spark):
    rows = [(i, D(2024, 1, 1, 12)) for i in range(400)] + [(400 + i, D(2024, 1, 2)) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, t timestamp_ntz")
    order = [F.col("t"), F.col("id")]
    sizes = [r["count"] for r in in_ranges(df, order, 8).groupBy("_range").count().collect()]
    assert len(sizes) >= 6 and max(sizes) < 200
    got = global_positions(df, order, ranges=8).collect()
    assert sorted((r.position, r.id) for r in got) == [(i + 1, i) for i in range(440)]


def test_neighbouring_large_ids_keep_their_order(spark):
    ids = [1_300_000_000_000_000_000 + i for i in range(400)]
    df = spark.createDataFrame([(i, D(2024, 1, 1)) for i in reversed(ids)], "id long, t timestamp_ntz")
    got = {r.id: r.position for r in global_positions(df, [F.col("t"), F.col("id")], ranges=16).collect()}
    assert [got[i] for i in ids] == list(range(1, 401))


def test_text_faults_at_the_edges(spark):
    row = spark.range(1).select(
        X.matches_topic(F.lit("solar power now"), "solar\u00a0power").alias("topic"),
        T.status_time_utc(F.lit("Wed Sep 25 19:08:51 +0000 2019\n")).alias("time")).first()
    assert row.topic and row.time is None
    lexicon = spark.createDataFrame([("good", 2.0)], "token string, valence double")
    texts = spark.createDataFrame([(1, "\u24b6good")], "message_ID long, message_text string")
    assert SE.score_texts(texts, lexicon).first().pos == 1.0


def test_paging_law(spark):
    df = spark.createDataFrame([(i, f"m{i}") for i in range(1, 251)], "message_ID long, text string")
    pages = S.page_all(df, 100).collect()
    for r in pages:
        rank = 251 - r.message_ID
        assert r.page_number == (rank - 1) // 100 + 1 and r.position == (rank - 1) % 100 + 1
    first = S.page_before(df, 250, 100).collect()
    second = S.page_before(df, min(r.message_ID for r in first) - 1, 100).collect()
    assert not {r.message_ID for r in first} & {r.message_ID for r in second}


def test_lexicon_tokens_match_in_any_case(spark):
    lexicon = spark.createDataFrame([(":D", 2.0), ("Good", 1.0), ("good", 3.0)], "token string, valence double")
    texts = spark.createDataFrame([(1, ":D day"), (2, "GOOD")], "message_ID long, message_text string")
    got = {r.message_ID: (r.pos, r.neu) for r in SE.score_texts(texts, lexicon).collect()}
    assert got == {1: (0.75, 0.25), 2: (1.0, 0.0)}


def test_a_price_counts_from_its_own_time_on(spark):
    prices = spark.createDataFrame([("A", 100, 1.0), ("A", 9000, 2.0)], "token_symbol string, second long, price double")
    asked = spark.createDataFrame([("A", 99), ("A", 100), ("A", 8999), ("A", 9000), ("A", 90000), ("B", 100)],
                                  "token_symbol string, second long")
    got = {(r.token_symbol, r.second): r.price for r in with_latest_price(asked, prices).collect()}
    assert got == {("A", 99): None, ("A", 100): 1.0, ("A", 8999): 1.0, ("A", 9000): 2.0, ("A", 90000): 2.0, ("B", 100): None}


def test_correlation_of_a_metric_that_never_changes_is_null(spark, small, tmp_path):
    metrics = read_table(spark, small, "social_metrics").where("tw_mentions IS NOT NULL").limit(40)
    flat = metrics.withColumns({"topic": F.lit("flat"), "tw_positive": F.lit(0.25), "tw_neutral": F.col("tw_mentions") / 1000})
    metrics.withColumn("topic", F.lit("usual")).union(flat).write.parquet(f"{tmp_path}/social_metrics.parquet")
    got = {(r.topic, r.feature): r for r in social.significant_metrics(spark, str(tmp_path)).collect()}
    assert len(got) == 22
    assert got["flat", "tw_positive"].n == 40 and got["flat", "tw_positive"].correlation is None
    assert not got["flat", "tw_positive"].significant
    assert got["flat", "tw_neutral"].correlation == 1.0 and got["flat", "tw_neutral"].significant


def test_topics_are_looked_up_in_one_pass_over_the_tokens(spark):
    texts = ["Solar power, now!", "power to the SOLAR roof", "solar", "Élan7 vital", "", None, "solar"]
    messages = spark.createDataFrame(list(enumerate(texts)), "id long, message_text string")
    topics = ["solar", "solar power", "Solar,\u00a0POWER solar", "élan7", "elan7", ", ", "", "solar"]
    got = {r.id: r._topics for r in S.tag_topics(messages, topics).collect()}
    both = ["Solar,\u00a0POWER solar", "solar", "solar power"]
    assert got == {0: both, 1: both, 2: ["solar"], 3: ["élan7"], 6: ["solar"]}
    assert S.tag_topics(messages, []).collect() == []

    def passes(n):
        plan = S.tag_topics(messages, [f"topic {i}" for i in range(n)])._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("regexp_extract_all")

    assert passes(200) == passes(1)
