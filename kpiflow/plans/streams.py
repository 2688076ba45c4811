"""Streaming jobs run on a folder of tables: each processes every file present and reads its sink back.

Sinks and checkpoints go to a fresh folder under the session's shared work
folder unless given; run a job again with the same folders to continue it. A first
run over a large backlog should set ``max_files_per_trigger``, which bounds what
one micro-batch holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiflow.plans.messages import _MESSAGES_SQL, _SCORES_SQL, _TOPIC_SQL, _instant_sql, _wall_clock_sql, default_topic
from kpiflow.session import fresh_folder
from kpiflow.sources.tables import STATUSES, read_table
from kpiflow.streaming import common as C
from kpiflow.streaming import jobs as J


def _folders(spark, label, sink, checkpoint):
    base = fresh_folder(spark, label) if sink is None or checkpoint is None else None
    return sink or f"{base}/sink", checkpoint or f"{base}/checkpoint"


def message_archive_ingest_stream(spark: SparkSession, root: str, sink: str | None = None,
                                  checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the status archive incrementally into a flat message table."""
    sink, checkpoint = _folders(spark, "ingest", sink, checkpoint)
    source, pattern = C.table_files(spark, root, "statuses")
    J.ingest_archive(spark, source, sink, checkpoint, pattern, max_files_per_trigger)
    return spark.read.parquet(sink).select(*J.FLAT_MESSAGE_COLUMNS)


def stream_status_dedup(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None,
                        lateness_days: int = 7, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the archive keeping each status's first-fetched copy."""
    sink, checkpoint = _folders(spark, "dedup", sink, checkpoint)
    source, pattern = C.table_files(spark, root, "statuses")
    J.dedup_first_arrival(spark, source, sink, checkpoint, lateness_days, pattern, max_files_per_trigger)
    return C.read_batch_sink(spark, sink, STATUSES).select(*STATUSES.names)


def topic_timeline_stream(spark: SparkSession, root: str, topic: str | None = None, width_seconds: int = 1800,
                          origin: str = "1970-01-01 00:00:00", lateness_hours: int = 192, sink: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic's message count and mean sentiment per bucket, kept current from the archive stream."""
    topic = topic if topic is not None else default_topic(spark, root)
    sink, checkpoint = _folders(spark, "timeline", sink, checkpoint)
    source, pattern = C.table_files(spark, root, "statuses")
    J.topic_timeline(spark, source, read_table(spark, root, "lexicon"), sink, checkpoint, topic, width_seconds, origin,
                     lateness_hours, pattern, max_files_per_trigger)
    return J.read_topic_timeline(spark, sink)


def reply_delay_stream(spark: SparkSession, root: str, longest_seconds: int = 7 * 86400, lateness_days: int = 8,
                       sink: str | None = None, state: str | None = None, checkpoint: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Seconds from each status to its replies (up to seven days later), kept current as both arrive."""
    sink, checkpoint = _folders(spark, "delays", sink, checkpoint)
    source, pattern = C.table_files(spark, root, "statuses")
    J.reply_delays(spark, source, read_table(spark, root, "replies"), sink, state or f"{checkpoint}-state", checkpoint,
                   longest_seconds, lateness_days, pattern, max_files_per_trigger)
    return C.read_batch_sink(spark, sink, J.REPLY_DELAYS).drop("batch_id")


def author_sessions_stream(spark: SparkSession, root: str, quiet_seconds: int = 1800, lateness_days: int = 8,
                           sink: str | None = None, state: str | None = None, checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each author's posting sessions, split at 30 quiet minutes, kept current as statuses arrive."""
    sink, checkpoint = _folders(spark, "sessions", sink, checkpoint)
    source, pattern = C.table_files(spark, root, "statuses")
    J.author_sessions(spark, source, sink, state or f"{checkpoint}-state", checkpoint, quiet_seconds, lateness_days, pattern,
                      max_files_per_trigger)
    return J.read_author_sessions(spark, sink)


def stream_delivery_daily_totals(spark: SparkSession, root: str, lateness_days: int = 90, sink: str | None = None,
                                 checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily delivered totals maintained from the deliveries feed."""
    sink, checkpoint = _folders(spark, "daily", sink, checkpoint)
    source, pattern = C.table_files(spark, root, "deliveries")
    J.delivery_daily_totals(spark, source, sink, checkpoint, lateness_days, pattern, max_files_per_trigger)
    return J.read_delivery_daily_totals(spark, sink)


def stream_chain_blocks_ingest(spark: SparkSession, root: str, sink: str | None = None,
                               checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw blocks into a clean, day-partitioned block table."""
    sink, checkpoint = _folders(spark, "blocks", sink, checkpoint)
    source, pattern = C.table_files(spark, root, "chain_blocks")
    J.ingest_blocks(spark, source, sink, checkpoint, pattern, max_files_per_trigger)
    return J.read_blocks(spark, sink)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# the final result of each stream once every file is processed.


INGESTED_ARCHIVE_SQL = f"""
SELECT id AS message_ID, {_wall_clock_sql('created_at')} AS wall_clock,
       epoch_us({_instant_sql('created_at')}) / 1000000.0 AS creation_date, coalesce(full_text, text) AS text,
       "user".id AS user_ID, fetched_at
FROM statuses
"""

FIRST_FETCHED_STATUSES_SQL = """
SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1
"""

DAILY_DELIVERY_TOTALS_SQL = """
SELECT CAST(timestamp_delivered AS DATE) AS delivery_date, count(*) AS deliveries,
       CAST(sum(CAST(CASE WHEN isnan(delivery_amount) THEN NULL ELSE delivery_amount END AS DECIMAL(38,10))) AS DOUBLE) AS amount
FROM (SELECT DISTINCT ON (delivery_id) * FROM deliveries) GROUP BY 1
"""

CLEAN_BLOCKS_SQL = """
SELECT block_number,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CASE WHEN block_timestamp > 16307632000 THEN block_timestamp // 1000
                                                         ELSE block_timestamp END) AS block_time,
       miner_address, num_transactions, nrg_consumed AS block_nrg_consumed, nrg_limit, approx_nrg_reward AS nrg_reward,
       block_size, year AS block_year, month AS block_month, day AS block_day
FROM (SELECT DISTINCT ON (block_number) * FROM chain_blocks)
"""


TOP_TOPIC_HALF_HOUR_STREAM_SQL = f"""
WITH {_MESSAGES_SQL}, {_TOPIC_SQL},
scored_input AS (SELECT * FROM matches WHERE created_utc IS NOT NULL AND message_text IS NOT NULL), {_SCORES_SQL},
kept AS (SELECT s.created_utc, sc.pos, sc.neg, sc.neu FROM scored_input AS s JOIN scores AS sc USING (message_ID))
SELECT TIMESTAMP '1970-01-01 00:00:00' + to_seconds((epoch_us(created_utc) // 1800000000) * 1800) AS bucket_start,
       count(*) AS message_count,
       CAST(sum(CAST(pos AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS pos,
       CAST(sum(CAST(neg AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS neg,
       CAST(sum(CAST(neu AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS neu
FROM kept GROUP BY 1
"""


_FIRST_COPIES_SQL = f"""
first AS (SELECT id, "user".id AS user_ID, timezone('UTC', {_instant_sql('created_at')}) AS t FROM statuses
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1)"""

REPLY_DELAYS_WITHIN_A_WEEK_SQL = f"""
WITH {_FIRST_COPIES_SQL},
links AS (SELECT DISTINCT status_id, in_reply_to_status_id FROM replies WHERE in_reply_to_status_id IS NOT NULL)
SELECT l.status_id, l.in_reply_to_status_id, r.t AS reply_time, date_diff('microsecond', a.t, r.t) / 1000000.0 AS delay_seconds
FROM links AS l JOIN first AS r ON r.id = l.status_id JOIN first AS a ON a.id = l.in_reply_to_status_id
WHERE r.t BETWEEN a.t AND a.t + INTERVAL 7 DAY
"""

HALF_HOUR_AUTHOR_SESSIONS_SQL = f"""
WITH {_FIRST_COPIES_SQL},
marked AS (SELECT *, coalesce(t - lag(t) OVER w >= INTERVAL 30 MINUTE, FALSE) AS begins FROM first
           WHERE t IS NOT NULL AND user_ID IS NOT NULL WINDOW w AS (PARTITION BY user_ID ORDER BY t, id)),
numbered AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY user_ID ORDER BY t, id) AS n FROM marked)
SELECT user_ID, min(t) AS session_start, max(t) AS session_end, count(*) AS message_count FROM numbered GROUP BY user_ID, n
"""
