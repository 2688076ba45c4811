"""Hourly social metrics per topic, rebuilt from the message archive, its replies and the follow graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.functions import times as T
from kpiflow.operators import resample as R
from kpiflow.operators import sentiment as SE
from kpiflow.plans.common import reuse
from kpiflow.plans.messages import _MESSAGES_SQL, _SCORES_SQL
from kpiflow.sources import archive as A
from kpiflow.sources.tables import read_table

# Pictographs, and the older symbols and dingbats.
EMOJI_REGEX = r"[\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}]"
HASHTAG_REGEX = r"#[\p{L}\p{N}]"
SERIES = ["metric_ts", "topic"]


def _occurrences(text: str, pattern: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0))


def reply_metrics(messages: DataFrame, replies: DataFrame, follows: DataFrame) -> DataFrame:
    """Replies per hour and topic: from followers of the person answered, from people they follow, and hashtags.

    Copies in ``replies`` and ``follows`` count once; a reply without an author matches nobody.
    """
    answers = messages.join(replies.dropDuplicates(["status_id"]), F.col("message_ID") == F.col("status_id"))
    pairs = follows.select("follower_id", "followed_id").distinct()
    follower = pairs.select(F.col("follower_id").alias("user_ID"), F.col("followed_id").alias("in_reply_to_user_id"),
                            F.lit(1).alias("follows"))
    followed = pairs.select(F.col("followed_id").alias("user_ID"), F.col("follower_id").alias("in_reply_to_user_id"),
                            F.lit(1).alias("followed"))
    people = ["user_ID", "in_reply_to_user_id"]
    return answers.join(follower, people, "left").join(followed, people, "left").groupBy(*SERIES).agg(
        F.count("follows").alias("tw_replies_from_followers"), F.count("followed").alias("tw_replies_from_following"),
        F.sum(_occurrences("message_text", HASHTAG_REGEX)).alias("tw_reply_hashtags"))


def social_metrics_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """One row per UTC hour and search term with a status: mentions, mean sentiment, emojis and reply counts.

    Every status counts once, by its latest fetch; those without a readable
    time are left out, those without a text score 0.
    """
    found = A.read_messages(spark, root, ["created_at", "text", "full_text", "user", "query"]).where("created_utc IS NOT NULL")
    messages = reuse(found.select("message_ID", T.hour_start("created_utc").alias("metric_ts"), F.col("query").alias("topic"),
                                  "user_ID", "message_text"))
    emojis = messages.withColumn("emojis", _occurrences("message_text", EMOJI_REGEX))
    scored = SE.score_texts(emojis, read_table(spark, root, "lexicon"), carry=[*SERIES, "emojis"])
    mentions = scored.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("tw_mentions"), R.exact_mean("pos").alias("tw_positive"), R.exact_mean("neg").alias("tw_negative"),
        R.exact_mean("neu").alias("tw_neutral"), F.sum("emojis").alias("tw_emojis_count"))
    answers = reply_metrics(messages, read_table(spark, root, "replies"), read_table(spark, root, "follows"))
    counts = ["tw_replies_from_followers", "tw_replies_from_following", "tw_reply_hashtags"]
    return mentions.join(answers, SERIES, "left").na.fill(0, counts)


# Reference SQL (DuckDB, tables registered as views under their names).
SOCIAL_METRICS_FROM_ARCHIVE_SQL = f"""
WITH {_MESSAGES_SQL}, scored_input AS (SELECT message_ID, message_text FROM msgs), {_SCORES_SQL},
m AS (SELECT date_trunc('hour', created_utc) AS metric_ts, latest.query AS topic, msgs.*, pos, neg, neu
      FROM msgs JOIN latest ON latest.id = message_ID JOIN scores USING (message_ID) WHERE created_utc IS NOT NULL),
r AS (SELECT DISTINCT status_id, in_reply_to_user_id AS target FROM replies),
a AS (SELECT metric_ts, topic,
             count(*) FILTER (EXISTS (SELECT 1 FROM follows WHERE follower_id = user_ID AND followed_id = target)) AS followers,
             count(*) FILTER (EXISTS (SELECT 1 FROM follows WHERE follower_id = target AND followed_id = user_ID)) AS following,
             sum(coalesce(len(regexp_extract_all(message_text, '{HASHTAG_REGEX}')), 0)) AS hashtags
      FROM m JOIN r ON status_id = message_ID GROUP BY ALL)
SELECT metric_ts, topic, count(*) AS tw_mentions, CAST(sum(CAST(pos AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS tw_positive,
       CAST(sum(CAST(neg AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS tw_negative,
       CAST(sum(CAST(neu AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS tw_neutral,
       CAST(sum(coalesce(len(regexp_extract_all(message_text, '{EMOJI_REGEX}')), 0)) AS BIGINT) AS tw_emojis_count,
       coalesce(any_value(followers), 0) AS tw_replies_from_followers,
       coalesce(any_value(following), 0) AS tw_replies_from_following,
       CAST(coalesce(any_value(hashtags), 0) AS BIGINT) AS tw_reply_hashtags
FROM m LEFT JOIN a USING (metric_ts, topic) GROUP BY metric_ts, topic
"""
