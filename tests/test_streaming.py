"""Streaming jobs: each file once, resume after a stop, reruns add nothing, and batch equivalence."""

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from kpiflow.plans import messages as M
from kpiflow.plans import streams as P
from kpiflow.sources.tables import STATUSES, read_table
from kpiflow.streaming import common as C
from kpiflow.streaming import jobs as J
from tests.conftest import assert_rows_equal, duck_for


def _split_into_files(spark, df, order, parts, folder):
    """Write ``df`` as ``parts`` files named in ``order`` (the arrival order of a growing archive)."""
    staged = tempfile.mkdtemp(prefix="split-")
    df.repartitionByRange(parts, order).sortWithinPartitions(order).write.parquet(staged + "/all")
    files = sorted(glob.glob(staged + "/all/*.parquet"))
    return files


def _arrive(files, folder, upto):
    for i, f in enumerate(files[:upto]):
        target = os.path.join(folder, f"part-{i:04d}.parquet")
        if not os.path.exists(target):
            shutil.copy(f, target)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-")


def test_archive_ingest_resumes_without_loss_or_repeats(spark, small, scratch):
    statuses = read_table(spark, small, "statuses")
    files = _split_into_files(spark, statuses, "fetched_at", 4, scratch)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    sink, cp = os.path.join(scratch, "sink"), os.path.join(scratch, "cp")
    _arrive(files, src, 2)
    J.ingest_archive(spark, src, sink, cp, max_files_per_trigger=1)
    first = spark.read.parquet(sink).count()
    _arrive(files, src, len(files))
    J.ingest_archive(spark, src, sink, cp, max_files_per_trigger=1)
    J.ingest_archive(spark, src, sink, cp)  # no new files: adds nothing
    out = spark.read.parquet(sink)
    assert 0 < first < statuses.count()
    assert out.count() == statuses.count()
    assert out.select("message_ID").exceptAll(statuses.select(F.col("id").alias("message_ID"))).count() == 0


def test_status_dedup_keeps_first_fetch_across_batches(spark, small, scratch):
    statuses = read_table(spark, small, "statuses")
    files = _split_into_files(spark, statuses, "fetched_at", 3, scratch)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    sink, cp = os.path.join(scratch, "sink"), os.path.join(scratch, "cp")
    _arrive(files, src, 1)
    J.dedup_first_arrival(spark, src, sink, cp, max_files_per_trigger=1)
    _arrive(files, src, 3)
    J.dedup_first_arrival(spark, src, sink, cp, max_files_per_trigger=1)
    out = C.read_batch_sink(spark, sink, statuses.schema).drop("batch_id")
    cols = statuses.columns
    expected = (statuses.groupBy("id").agg(F.min_by(F.struct(*cols), "fetched_at").alias("r")).select("r.*"))
    assert out.count() == statuses.select("id").distinct().count()
    assert_rows_equal(out.select("id", "fetched_at").collect(), expected.select("id", "fetched_at").collect())


def test_delivery_totals_match_batch_and_do_not_double_count(spark, small, scratch):
    deliveries = read_table(spark, small, "deliveries")
    files = _split_into_files(spark, deliveries, "loaded_at", 3, scratch)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    sink, cp = os.path.join(scratch, "sink"), os.path.join(scratch, "cp")
    _arrive(files, src, 2)
    J.delivery_daily_totals(spark, src, sink, cp, max_files_per_trigger=1)
    _arrive(files, src, 3)
    J.delivery_daily_totals(spark, src, sink, cp, max_files_per_trigger=1)
    J.delivery_daily_totals(spark, src, sink, cp)
    got = J.read_delivery_daily_totals(spark, sink)
    once = deliveries.dropDuplicates(["delivery_id"])
    v = F.when(~F.isnan("delivery_amount"), F.col("delivery_amount"))
    expected = once.groupBy(F.to_date("timestamp_delivered").alias("delivery_date")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum(v.cast("decimal(38,10)")).cast("double").alias("amount"))
    assert_rows_equal(got.collect(), expected.collect())


def test_topic_timeline_stream_equals_batch_buckets(spark, small, scratch):
    topic = M.default_topic(spark, small)
    lexicon = read_table(spark, small, "lexicon")
    sink, cp = os.path.join(scratch, "sink"), os.path.join(scratch, "cp")
    J.topic_timeline(spark, small, lexicon, sink, cp, topic, 3600, pattern="statuses.parquet")
    got = J.read_topic_timeline(spark, sink)
    batch = M.topic_comparison_sentiment(spark, small, topics=[topic], width_seconds=3600)
    expected = batch.where("message_count > 0").drop("topic")
    assert_rows_equal(got.collect(), expected.collect(), tol=1e-9)


def test_late_message_stays_in_the_timeline(spark, scratch):
    src = os.path.join(scratch, "src")
    lexicon = spark.createDataFrame([("good", 2.0)], "token string, valence double")

    def arrive(name, rows):
        read = spark.createDataFrame([(i, at, "solar is good", None, None, None, "solar", None) for i, at in rows], STATUSES)
        read.coalesce(1).write.parquet(f"{src}/{name}.parquet")

    # Made-up statuses: the second file holds one written five days before all of the first.
    arrive("a", [(1, "Wed Sep 25 19:08:51 +0000 2019"), (2, "Wed Sep 25 20:08:51 +0000 2019")])
    sink, cp = os.path.join(scratch, "sink"), os.path.join(scratch, "cp")
    for _ in range(2):
        J.topic_timeline(spark, f"{src}/*", lexicon, sink, cp, "solar", 3600)
        if not os.path.exists(f"{src}/b.parquet"):
            arrive("b", [(3, "Fri Sep 20 19:08:51 +0000 2019")])
    assert sum(r.message_count for r in J.read_topic_timeline(spark, sink).collect()) == 3


def test_block_ingest_keeps_each_block_once_in_any_order(spark, small, scratch):
    blocks = read_table(spark, small, "chain_blocks")
    files = _split_into_files(spark, blocks, "block_number", 3, scratch)[::-1]
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    sink, cp = os.path.join(scratch, "sink"), os.path.join(scratch, "cp")
    for upto in (2, 3, 3):
        _arrive(files, src, upto)
        J.ingest_blocks(spark, src, sink, cp, max_files_per_trigger=1)
    out = J.read_blocks(spark, sink)
    assert out.count() == blocks.select("block_number").distinct().count()
    assert out.select("block_number").distinct().count() == out.count()


@pytest.mark.parametrize("job, table", [(P.message_archive_ingest_stream, "statuses"), (P.stream_status_dedup, "statuses"),
                                        (P.stream_delivery_daily_totals, "deliveries"), (P.stream_chain_blocks_ingest, "chain_blocks")])
def test_streams_read_tables_of_several_files(spark, small, scratch, job, table):
    read_table(spark, small, table).repartition(3).write.parquet(f"{scratch}/tables/{table}.parquet")
    assert job(spark, f"{scratch}/tables").count() == job(spark, small).count() > 0


# Made-up statuses (id, author, day of September 2019 and time, day of arrival) for the jobs below.
MADE_UP = [(1, 7, "02 10:00:00", 2), (2, 7, "02 10:50:00", 2), (3, 7, "02 10:30:00", 2), (3, 7, "02 10:30:00", 3), (4, 8, "02 10:00:00", 3),
           (5, 7, "02 10:25:00", 8), (6, 8, "02 10:30:00", 9), (7, 8, "09 10:00:00", 9), (8, None, "09 10:00:00", 9), (9, 8, None, 9),
           (1, 7, "02 10:00:00", 20), (10, 7, "20 10:00:00", 20), (11, 7, "02 10:00:01", 20)]


def _arrived(spark, folder, days):
    """One file per day of arrival, as a growing archive would receive them."""
    os.makedirs(folder, exist_ok=True)
    for day in days:
        rows = [(i, at and f"Mon Sep {at} +0000 2019", None, None, None, (user, None, None, None), "solar", dt.datetime(2019, 9, day, 12))
                for i, user, at, arrived in MADE_UP if arrived == day]
        spark.createDataFrame(rows, STATUSES).coalesce(1).write.mode("ignore").parquet(f"{folder}/{day:02}.parquet")


def _minute(t):
    return t.day * 1440 + t.hour * 60 + t.minute


def test_late_status_joins_two_sessions_and_copies_count_once(spark, scratch):
    src, folders = os.path.join(scratch, "src"), [os.path.join(scratch, x) for x in ("sink", "state", "cp")]
    sessions = []
    for days in ([2], [3, 8], [9], [20], []):
        _arrived(spark, src, days)
        J.author_sessions(spark, f"{src}/*", *folders, max_files_per_trigger=1)
        rows = J.read_author_sessions(spark, folders[0]).collect()
        sessions.append(sorted((r.user_ID, _minute(r.session_start) - 3480, _minute(r.session_end) - 3480, r.message_count) for r in rows))
    assert sessions[0] == [(7, 0, 0, 1), (7, 30, 50, 2)]
    assert sessions[1] == [(7, 0, 50, 4), (8, 0, 0, 1)]
    assert sessions[2] == [(7, 0, 50, 4), (8, 0, 0, 1), (8, 30, 30, 1), (8, 10080, 10080, 1)]
    # Status 11 is too late to count; the sessions of the 2nd are closed by now.
    assert sessions[3] == sessions[4] == sorted([*sessions[2], (7, 25920, 25920, 1)])
    assert spark.read.parquet(f"{folders[0]}/batch_id=4").where("open = 'true'").count() == 1


def test_sessions_and_reply_delays_equal_the_batch_result_after_restarts(spark, small, scratch):
    files = _split_into_files(spark, read_table(spark, small, "statuses"), "fetched_at", 4, scratch)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    a, b = ([os.path.join(scratch, x + y) for y in ("sink", "state", "cp")] for x in "ab")
    for upto in (1, 3, 4, 4):
        _arrive(files, src, upto)
        J.author_sessions(spark, src, *a, max_files_per_trigger=1)
        J.reply_delays(spark, src, read_table(spark, small, "replies"), *b, max_files_per_trigger=1)
    con = duck_for(small)
    assert_rows_equal(J.read_author_sessions(spark, a[0]).collect(), con.sql(P.HALF_HOUR_AUTHOR_SESSIONS_SQL).fetchall())
    assert_rows_equal(C.read_batch_sink(spark, b[0], J.REPLY_DELAYS).drop("batch_id").collect(),
                      con.sql(P.REPLY_DELAYS_WITHIN_A_WEEK_SQL).fetchall())


def test_replies_may_arrive_before_what_they_answer(spark, scratch):
    src, folders = os.path.join(scratch, "src"), [os.path.join(scratch, x) for x in ("sink", "state", "cp")]
    replies = spark.createDataFrame([(2, 5), (2, 5), (7, 4), (10, 7), (3, 1), (6, None), (1, 3)], "status_id long, in_reply_to_status_id long")
    for days in ([2, 3], [8], [9], [20]):
        _arrived(spark, src, days)
        J.reply_delays(spark, f"{src}/*", replies, *folders, max_files_per_trigger=1)
    got = {(r.status_id, r.in_reply_to_status_id, r.delay_seconds) for r in C.read_batch_sink(spark, folders[0], J.REPLY_DELAYS).collect()}
    assert got == {(2, 5, 1500.0), (7, 4, 7 * 86400.0), (3, 1, 1800.0)}


def test_dedup_reads_only_days_within_its_lateness(spark, scratch):
    src, sink, cp = (os.path.join(scratch, x) for x in ("src", "sink", "cp"))
    _arrived(spark, src, [2, 3])
    J.dedup_first_arrival(spark, f"{src}/*", sink, cp)
    # A deliberately unreadable file: reading the day again would fail.
    with open(f"{sink}/day=2019-09-02/batch_id=0/part-broken.parquet", "w") as f:
        f.write("not a table")
    _arrived(spark, src, [20])
    J.dedup_first_arrival(spark, f"{src}/*", sink, cp)
    assert spark.read.parquet(f"{sink}/day=2019-09-20").count() == 3


def test_blocks_are_stored_in_few_files_per_day(spark, small, scratch):
    blocks = read_table(spark, small, "chain_blocks").repartition(16)
    blocks.write.parquet(f"{scratch}/src")
    J.ingest_blocks(spark, f"{scratch}/src", f"{scratch}/sink", f"{scratch}/cp")
    days = glob.glob(f"{scratch}/sink/batch_id=0/block_date=*")
    files = glob.glob(f"{scratch}/sink/batch_id=0/block_date=*/*.parquet")
    assert len(days) <= len(files) <= len(days) + 16
