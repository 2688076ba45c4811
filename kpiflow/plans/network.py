"""Who answers and follows whom: reply threads and the authors' influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.operators import graphs
from kpiflow.plans.common import reuse
from kpiflow.sources.tables import read_table


def reply_threads(spark: SparkSession, root: str) -> DataFrame:
    """The thread of every status that answers another or is answered: its root, depth and the thread's size.

    Copies of a reply count once. Statuses that answer each other in a circle, and those below them, have no
    root; their other columns are null.
    """
    replies = read_table(spark, root, "replies", ["status_id", "in_reply_to_status_id"])
    parents = replies.groupBy(F.col("status_id").alias("node")).agg(F.max("in_reply_to_status_id").alias("parent"))
    found = reuse(graphs.roots(parents))
    threads = found.where("root IS NOT NULL").groupBy("root").agg(F.count("*").alias("thread_size"), F.max("depth").alias("thread_depth"))
    return found.join(threads, "root", "left").select(
        F.col("node").alias("status_id"), F.col("root").alias("root_id"), "depth", "thread_size", "thread_depth")


def author_rank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """Followers and influence of every author: an author counts for more the more influential their followers are.

    Repeated follows count once, following oneself not at all. The ranks of all authors add up to 1.
    """
    follows = read_table(spark, root, "follows", ["follower_id", "followed_id"]).where("follower_id <> followed_id")
    links = reuse(follows.select(F.col("follower_id").alias("follower"), F.col("followed_id").alias("followed")).distinct())
    followers = links.groupBy(F.col("followed").alias("node")).agg(F.count("*").alias("followers"))
    ranks = graphs.rank_by_followers(links, damping)
    return ranks.join(followers, "node", "left").select(
        F.col("node").alias("user_ID"), F.coalesce("followers", F.lit(0)).alias("followers"), F.col("rank").alias("author_rank"))


# Reference SQL (DuckDB, tables registered as views under their names) stating what the jobs return.

REPLY_THREADS_SQL = """
WITH RECURSIVE r AS (SELECT status_id AS id, max(in_reply_to_status_id) AS parent FROM replies WHERE status_id IS NOT NULL GROUP BY 1),
nodes AS (SELECT id, parent FROM r UNION ALL
          SELECT DISTINCT parent, CAST(NULL AS BIGINT) FROM r WHERE parent IS NOT NULL AND parent NOT IN (SELECT id FROM r)),
tree AS (SELECT id, id AS root, CAST(0 AS BIGINT) AS depth FROM nodes WHERE parent IS NULL
         UNION ALL SELECT n.id, t.root, t.depth + 1 FROM nodes AS n JOIN tree AS t ON n.parent = t.id),
sizes AS (SELECT root, count(*) AS thread_size, max(depth) AS thread_depth FROM tree GROUP BY 1)
SELECT n.id AS status_id, t.root AS root_id, t.depth, s.thread_size, s.thread_depth
FROM nodes AS n LEFT JOIN tree AS t USING (id) LEFT JOIN sizes AS s USING (root)
"""
