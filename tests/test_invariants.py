"""Invariants: results do not depend on partitioning, counts add up, series stay dense."""

import pytest
from pyspark.sql import functions as F

from kpiflow.plans import chain, inventory, messages
from tests.conftest import assert_rows_equal


@pytest.mark.parametrize("job", [messages.messages_by_time, messages.user_arrival_gaps, messages.topic_volume_rolling,
                                 inventory.inventory_period_over_period, chain.token_transfer_timeline,
                                 messages.score_message_sentiment],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partition_count(spark, small, job):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "3")
        three = job(spark, small).collect()
        spark.conf.set(key, "17")
        seventeen = job(spark, small).collect()
    finally:
        spark.conf.set(key, before)
    assert_rows_equal(three, seventeen)


def test_volume_counts_add_up_to_matches(spark, small):
    topic = messages.default_topic(spark, small)
    rolled = messages.topic_volume_rolling(spark, small, topic=topic)
    matches = messages.search_messages(spark, small, topic=topic).where(F.col("created_at").isNotNull()).count()
    assert rolled.agg(F.sum("message_count")).first()[0] == matches


def test_author_series_sum_to_their_statuses(spark, small):
    volume = messages.user_message_volume(spark, small).groupBy("user_ID").agg(F.sum("message_count").alias("n"))
    msgs = messages._messages(spark, small, ["created_at", "user"]).where("created_utc IS NOT NULL AND user_ID IS NOT NULL")
    expected = msgs.groupBy("user_ID").count()
    assert_rows_equal(volume.collect(), expected.collect())


def test_daily_grid_is_dense(spark, small):
    days = [r.day for r in inventory.delivery_rolling_mean(spark, small).orderBy("day").collect()]
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))


def test_descending_gaps_mirror_ascending_ones(spark, small):
    up = messages.topic_arrival_gaps(spark, small)
    down = messages.topic_arrival_gaps(spark, small, descending=True)
    assert sorted(r.gap_seconds for r in up.collect()) == sorted(-r.gap_seconds for r in down.collect())
    assert up.where("gap_seconds < 0").count() == 0
