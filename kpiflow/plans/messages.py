"""Message jobs over the status archive: search, newest tables, gaps, volumes and sentiment.

Every job reads the archive through one copy per status (the latest fetch).
Message time is the creation string read as a UTC instant (offset applied),
shown as a naive UTC wall clock; text is the full text when present.
When no topic is given, the archive's most frequent search term is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.functions import text as X
from kpiflow.functions import times as T
from kpiflow.operators import resample as R
from kpiflow.operators import search as S
from kpiflow.operators import sentiment as SE
from kpiflow.operators.bursts import bursts
from kpiflow.operators.sequences import (check_rolling_window, global_positions, in_ranges, next_in_series,
                                         rolling_mean_dense)
from kpiflow.plans.common import most_frequent, reuse, scalar
from kpiflow.sources import archive as A
from kpiflow.sources.sinks import write_delimited, read_delimited
from kpiflow.sources.tables import read_table
from kpiflow.session import fresh_folder

TEXT_COLUMNS = ["created_at", "text", "full_text"]


def default_topic(spark: SparkSession, root: str) -> str:
    """The search term that fetched the most archive rows."""
    return most_frequent(read_table(spark, root, "statuses", ["query"]), "query")


def _messages(spark: SparkSession, root: str, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    return A.read_messages(spark, root, list(columns))


def _timed_matches(spark, root, topic, require_text=True, columns=TEXT_COLUMNS):
    msgs = _messages(spark, root, columns).where(F.col("created_utc").isNotNull())
    if require_text:
        msgs = msgs.where(F.col("message_text").isNotNull())
    return S.search_messages(msgs, topic)


def search_messages(spark: SparkSession, root: str, topic: str | None = None, since=None) -> DataFrame:
    """Statuses containing every term of the topic as whole words, optionally since an instant."""
    topic = topic if topic is not None else default_topic(spark, root)
    found = S.search_messages(_messages(spark, root), topic, since=since)
    return found.select("message_ID", F.col("created_utc").alias("created_at"), F.col("message_text").alias("text"))


def latest_messages(spark: SparkSession, root: str, n: int | None = None, topic: str | None = None) -> DataFrame:
    """The n newest statuses (all without n), overall or for a topic, ranked from 1."""
    msgs = _messages(spark, root).where(F.col("created_utc").isNotNull())
    if topic is not None:
        msgs = S.search_messages(msgs, topic)
    ranked = S.newest(msgs, n)
    return ranked.select("rank", "message_ID", F.col("created_utc").alias("created_at"),
                         F.col("message_text").alias("text"))


def topic_message_table(spark: SparkSession, root: str, topic: str | None = None, n: int = 10) -> DataFrame:
    """The newest n matches of a topic as a (time, text) table."""
    topic = topic if topic is not None else default_topic(spark, root)
    ranked = S.newest(_timed_matches(spark, root, topic), n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "message_ID",
                         F.col("created_utc").alias("created_at"), F.col("message_text").alias("text"))


def messages_page_before(spark: SparkSession, root: str, topic: str | None = None, max_id: int | None = None,
                         n: int = 100) -> DataFrame:
    """One keyset page of topic matches with ids at or below ``max_id`` (no bound when None)."""
    topic = topic if topic is not None else default_topic(spark, root)
    found = S.search_messages(_messages(spark, root), topic)
    if max_id is None:
        max_id = 2**63 - 1
    page = S.page_before(found, max_id, n)
    return page.select(F.col("rank").cast("int").alias("rank"), "message_ID",
                       F.col("created_utc").alias("created_at"), F.col("message_text").alias("text"))


def page_all_matches(spark: SparkSession, root: str, topic: str | None = None, page_size: int = 100) -> DataFrame:
    """Every topic match numbered into newest-id-first pages of ``page_size``."""
    topic = topic if topic is not None else default_topic(spark, root)
    found = S.search_messages(_messages(spark, root), topic).select("message_ID", F.col("message_text").alias("text"))
    return S.page_all(found, page_size)


def messages_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Every status positioned by (time, author id, id), nulls first, as the message table shows them."""
    msgs = _messages(spark, root, ["created_at", "user"])
    order = [F.col("created_utc").asc_nulls_first(), F.col("user_ID").asc_nulls_first(), F.col("message_ID").asc()]
    ranked = global_positions(msgs, order)
    return ranked.select("position", "message_ID",
                         F.round(T.ntz_to_epoch_seconds(F.col("created_utc")), 3).alias("creation_date"), "user_ID")


def message_lookback_table(spark: SparkSession, root: str, as_of=None, lookback_seconds: int = 40000) -> DataFrame:
    """Statuses from the ``lookback_seconds`` before ``as_of`` (default: the newest status time)."""
    # The archive is deduplicated once, on its narrow columns; only texts in range are moved.
    known = reuse(_messages(spark, root, ["created_at"]).select("id", "fetched_at", "created_utc"))
    as_of = as_of if as_of is not None else scalar(known, F.max("created_utc"))
    end = F.lit(str(as_of)).cast("timestamp_ntz")
    start = F.timestamp_add("SECOND", F.lit(-int(lookback_seconds)), end)
    wanted = known.where(F.col("created_utc").between(start, end)).select("id", "fetched_at")
    copies = read_table(spark, root, "statuses").join(wanted, ["id", "fetched_at"])
    rows = A.with_message_fields(copies.dropDuplicates(["id"]))
    return (rows.orderBy("created_utc", "user_ID", "message_ID")
            .select("message_ID", F.col("created_utc").alias("created_at"), F.col("message_text").alias("text"),
                    F.col("user.screen_name").alias("user_screen_name")))


def parse_status_times(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct creation string with its wall clock (offset ignored) and epoch seconds."""
    strings = read_table(spark, root, "statuses", ["created_at"]).where(F.col("created_at").isNotNull()).distinct()
    return strings.select("created_at", T.status_wall_clock("created_at").alias("wall_clock"),
                          F.unix_seconds(T.status_instant("created_at")).alias("epoch_seconds"))


def _arrival_gaps(matches: DataFrame, by: Sequence[str] = (), descending: bool = False) -> DataFrame:
    """Seconds to the next status in (time, id) order within each series.

    Per-author series run in (author, UTC day) blocks. One global series runs
    in balanced ranges of (time, id), so a burst on one day is still split.
    """
    if by:
        block = F.to_date("created_utc")
    else:
        matches = in_ranges(matches, [F.col("created_utc"), F.col("message_ID")])
        block = F.col("_range")
    with_next = next_in_series(matches, by, ["created_utc", "message_ID"], "created_utc", block, out="_next",
                               descending=descending)
    gaps = with_next.where(F.col("_next").isNotNull())
    return gaps.withColumn("gap_seconds", T.micros_between("created_utc", "_next") / F.lit(1_000_000.0))


def topic_arrival_gaps(spark: SparkSession, root: str, topic: str | None = None, n: int | None = None,
                       descending: bool = False) -> DataFrame:
    """Seconds between consecutive kept matches of a topic (the arrival jitter line)."""
    topic = topic if topic is not None else default_topic(spark, root)
    matches = _timed_matches(spark, root, topic)
    if n is not None:
        matches = S.newest(matches, n).drop("rank")
    gaps = _arrival_gaps(matches.select("message_ID", "created_utc"), descending=descending)
    return gaps.select("message_ID", F.col("created_utc").alias("created_at"), "gap_seconds")


def user_arrival_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Seconds between each author's consecutive statuses, for every author."""
    msgs = _messages(spark, root, ["created_at", "user"]).where(
        F.col("created_utc").isNotNull() & F.col("user_ID").isNotNull())
    gaps = _arrival_gaps(msgs.select("user_ID", "message_ID", "created_utc"), by=["user_ID"])
    return gaps.select("user_ID", "message_ID", F.col("created_utc").alias("created_at"), "gap_seconds")


def user_message_volume(spark: SparkSession, root: str, width_seconds: int = 86400) -> DataFrame:
    """Statuses per author per bucket on one shared grid, each author's series gap-filled."""
    msgs = reuse(_messages(spark, root, ["created_at", "user"]).where(
        F.col("created_utc").isNotNull() & F.col("user_ID").isNotNull()).select("user_ID", "message_ID", "created_utc"))
    origin = R.origin_of(msgs, "created_utc")
    if origin is None:
        return msgs.select("user_ID", F.col("created_utc").alias("bucket_start"), F.lit(0).cast("long").alias("message_count")).limit(0)
    out = R.resample_fixed(msgs, "created_utc", width_seconds, [F.count(F.lit(1)).alias("message_count")], origin,
                           by=["user_ID"], fill={"message_count": 0})
    return out.select("user_ID", "bucket_start", F.col("message_count").cast("long").alias("message_count"))


def topic_volume_rolling(spark: SparkSession, root: str, topic: str | None = None, width_seconds: int = 900,
                         window: int = 3) -> DataFrame:
    """Topic matches per bucket (from the first match day's midnight) with a trailing rolling mean."""
    check_rolling_window(window)
    if not 300 <= width_seconds <= 2900:
        raise ValueError("width_seconds must lie in 300..2900")
    topic = topic if topic is not None else default_topic(spark, root)
    matches = reuse(_timed_matches(spark, root, topic, require_text=False).select("message_ID", "created_utc"))
    origin = R.origin_of(matches, "created_utc")
    if origin is None:
        return matches.select(F.col("created_utc").alias("bucket_start"), F.lit(0).cast("long").alias("message_count"),
                              F.lit(None).cast("double").alias("rolling_mean")).limit(0)
    counts = R.resample_fixed(matches, "created_utc", width_seconds, [F.count(F.lit(1)).alias("message_count")],
                              origin, fill={"message_count": 0}, keep_index=True)
    rolled = rolling_mean_dense(counts, [], "bucket_index", "message_count", window)
    return rolled.select("bucket_start", F.col("message_count").cast("long").alias("message_count"), "rolling_mean")


def message_volume_calendar(spark: SparkSession, root: str, period: str = "W") -> DataFrame:
    """Statuses per week (Monday to Sunday), month or quarter, labelled by the last day, gaps filled with 0."""
    msgs = _messages(spark, root, ["created_at"]).where(F.col("created_utc").isNotNull())
    out = R.resample_calendar(msgs, "created_utc", period, [F.count(F.lit(1)).alias("message_count")],
                              fill={"message_count": 0})
    return out.select("period_end", "period_start", F.col("message_count").cast("long").alias("message_count"))


def _lexicon(spark, root):
    return read_table(spark, root, "lexicon")


def score_message_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Positive, negative and neutral shares of every status's text."""
    msgs = _messages(spark, root, ["text", "full_text"])
    return SE.score_texts(msgs, _lexicon(spark, root)).select("message_ID", "pos", "neg", "neu")


def score_message_sentiment_rules(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment shares with the capitals, 'but' and exclamation rules and the degree and negation words of a table."""
    msgs = _messages(spark, root, ["text", "full_text"])
    return SE.score_texts_with_rules(msgs, _lexicon(spark, root), read_table(spark, root, "modifiers")).select(
        "message_ID", "pos", "neg", "neu")


def _bucket_means(scored: DataFrame, width_seconds: int, origin, by: Sequence[str] = (),
                  with_count: bool = False) -> DataFrame:
    aggs = ([F.count(F.lit(1)).alias("message_count")] if with_count else []) + [
        R.exact_mean(c).alias(c) for c in ("pos", "neg", "neu")]
    fill = {"pos": 0.0, "neg": 0.0, "neu": 0.0, "message_count": 0}
    return R.resample_fixed(scored, "created_utc", width_seconds, aggs, origin, by=by, fill=fill)


def topic_sentiment_timeline(spark: SparkSession, root: str, topic: str | None = None, n: int | None = None,
                             width_seconds: int = 1800) -> DataFrame:
    """Mean sentiment of a topic's newest matches per fixed-width bucket, empty buckets 0."""
    topic = topic if topic is not None else default_topic(spark, root)
    matches = _timed_matches(spark, root, topic)
    if n is not None:
        matches = S.newest(matches, n).drop("rank")
    matches = reuse(matches.select("message_ID", "created_utc", "message_text"))
    scored = SE.score_texts(matches, _lexicon(spark, root), carry=["created_utc"])
    origin = R.origin_of(matches, "created_utc")
    if origin is None:
        return scored.select(F.col("created_utc").alias("bucket_start"), "pos", "neg", "neu").limit(0)
    return _bucket_means(scored, width_seconds, origin).select("bucket_start", "pos", "neg", "neu")


def search_terms(spark: SparkSession, root: str) -> list[str]:
    """Every search term that fetched a row; people chose them, so they are few."""
    terms = read_table(spark, root, "statuses", ["query"]).where("query IS NOT NULL").distinct().orderBy("query")
    return [r["query"] for r in terms.collect()]


def topic_comparison_sentiment(spark: SparkSession, root: str, topics: Sequence[str] | None = None,
                               width_seconds: int = 3600) -> DataFrame:
    """Sentiment timelines for several topics (by default every search term) on one bucket grid, one series each."""
    topics = list(topics) if topics is not None else search_terms(spark, root)
    msgs = _messages(spark, root).where(F.col("created_utc").isNotNull() & F.col("message_text").isNotNull())
    tagged = reuse(S.tag_topics(msgs.select("message_ID", "created_utc", "message_text"), topics))
    scored = SE.score_texts(tagged, _lexicon(spark, root), carry=["created_utc", "_topics"])
    per_topic = scored.select(F.explode("_topics").alias("topic"), "message_ID", "created_utc", "pos", "neg", "neu")
    origin = R.origin_of(tagged, "created_utc")
    if origin is None:
        return per_topic.select("topic", F.col("created_utc").alias("bucket_start"),
                                F.lit(0).cast("long").alias("message_count"), "pos", "neg", "neu").limit(0)
    out = _bucket_means(per_topic, width_seconds, origin, by=["topic"], with_count=True)
    return out.select("topic", "bucket_start", F.col("message_count").cast("long").alias("message_count"),
                      "pos", "neg", "neu")


def approx_distinct_users_per_bucket(spark: SparkSession, root: str, log_buckets: int = 14) -> DataFrame:
    """Statuses per UTC day with an estimate of distinct authors within a few percent.

    Each task keeps one sketch per day of at most ``2 ** log_buckets`` counters,
    so authors are never shuffled.
    """
    msgs = _messages(spark, root, ["created_at", "user"]).where(F.col("created_utc").isNotNull())
    return author_estimates(msgs.select(F.to_date("created_utc").alias("day"), "user_ID"), log_buckets)


def author_estimates(messages: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Rows and estimated distinct authors per day, from columns day and user_ID."""
    sketch = F.hll_sketch_agg("user_ID", F.lit(log_buckets))
    authors = F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))
    return messages.groupBy("day").agg(F.count(F.lit(1)).alias("message_count"), authors.cast("double").alias("approx_authors"))


def topic_bursts(spark: SparkSession, root: str, factor: float = 3.0) -> DataFrame:
    """When each search term was suddenly talked about: first and last hour, statuses and strength of every burst."""
    msgs = _messages(spark, root, ["created_at", "query"]).where("created_utc IS NOT NULL")
    hour = F.floor(T.ntz_to_epoch_micros("created_utc") / F.lit(3_600_000_000))
    hourly = msgs.groupBy(F.col("query").alias("topic"), hour.alias("hour")).agg(F.count("*").alias("n"))
    found = bursts(hourly, "topic", factor)
    return found.select("topic", *[T.seconds_to_ntz(F.col(c) * 3600).alias(f"burst_{end}") for c, end in (("first", "start"), ("last", "end"))],
                        F.col("events").alias("message_count"), "strength")


def arrival_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each status with the seconds to the next one of the whole archive (gap_seconds)."""
    msgs = _messages(spark, root, ["created_at"]).where(F.col("created_utc").isNotNull())
    return _arrival_gaps(msgs.select("message_ID", "created_utc"))


def approx_arrival_gap_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per UTC day: count and approximate 50th, 90th and 99th percentiles of the gaps to the next status."""
    gaps = arrival_gaps(spark, root)
    q = F.percentile_approx("gap_seconds", [0.5, 0.9, 0.99], accuracy)
    daily = gaps.groupBy(F.to_date("created_utc").alias("day")).agg(F.count(F.lit(1)).alias("n_gaps"), q.alias("_q"))
    return daily.select("day", "n_gaps", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                        F.col("_q")[2].alias("p99"))


def flatten_archive(spark: SparkSession, root: str) -> DataFrame:
    """The eight-column message table, one row per status."""
    return A.flatten_statuses(A.latest_statuses(read_table(spark, root, "statuses"),
                                                ["created_at", "text", "full_text", "user"]))


def message_archive_flatten(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the eight-column message table as Parquet and return it read back."""
    output = output or fresh_folder(spark, "messages")
    flatten_archive(spark, root).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def message_export_tsv(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Export the message table as tab-separated text with a header; return it read back."""
    output = output or fresh_folder(spark, "messages-tsv")
    table = flatten_archive(spark, root)
    write_delimited(table, output, sep="\t")
    return read_delimited(spark, output, table.schema, sep="\t")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return with their default parameters.

_STATUS_SHAPE = T.STATUS_TIME_REGEX.strip("^$")


def _instant_sql(s: str) -> str:
    return (f"(CASE WHEN regexp_full_match({s}, '{_STATUS_SHAPE}') "
            f"THEN try_strptime(substr({s}, 5), '%b %d %H:%M:%S %z %Y') END)")


def _wall_clock_sql(s: str) -> str:
    return (f"(CASE WHEN regexp_full_match({s}, '{_STATUS_SHAPE}') "
            f"THEN try_strptime(substr({s}, 5, 15) || ' ' || substr({s}, 27, 4), '%b %d %H:%M:%S %Y') END)")


_MESSAGES_SQL = f"""
latest AS (SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
msgs AS (SELECT id AS message_ID, timezone('UTC', {_instant_sql('created_at')}) AS created_utc,
                coalesce(full_text, text) AS message_text, "user".id AS user_ID, "user".screen_name AS screen_name
         FROM latest)"""

_TOPIC_SQL = r"""
topic AS (SELECT query AS topic FROM statuses GROUP BY query ORDER BY count(*) DESC, query LIMIT 1),
terms AS (SELECT list_filter(string_split_regex(lower(topic), '[,\s]+'), lambda x: x <> '') AS terms FROM topic),
matches AS (SELECT m.* FROM msgs AS m, terms
            WHERE len(terms) > 0
              AND list_has_all(list_transform(regexp_extract_all(m.message_text, '[\p{L}\p{N}]+'), lambda x: lower(x)), terms))"""

SEARCH_TOP_TOPIC_SQL = f"""
WITH {_MESSAGES_SQL}, {_TOPIC_SQL}
SELECT message_ID, created_utc AS created_at, message_text AS text FROM matches
"""

LATEST_MESSAGES_SQL = f"""
WITH {_MESSAGES_SQL}
SELECT row_number() OVER (ORDER BY created_utc DESC, message_ID DESC) AS rank, message_ID, created_utc AS created_at,
       message_text AS text
FROM msgs WHERE created_utc IS NOT NULL
"""

TOP_TOPIC_MESSAGE_TABLE_SQL = f"""
WITH {_MESSAGES_SQL}, {_TOPIC_SQL}
SELECT CAST(row_number() OVER (ORDER BY created_utc DESC, message_ID DESC) AS INTEGER) AS rank, message_ID,
       created_utc AS created_at, message_text AS text
FROM matches WHERE created_utc IS NOT NULL AND message_text IS NOT NULL
ORDER BY created_utc DESC, message_ID DESC LIMIT 10
"""

FIRST_PAGE_OF_TOP_TOPIC_SQL = f"""
WITH {_MESSAGES_SQL}, {_TOPIC_SQL}
SELECT CAST(row_number() OVER (ORDER BY message_ID DESC) AS INTEGER) AS rank, message_ID, created_utc AS created_at,
       message_text AS text
FROM matches ORDER BY message_ID DESC LIMIT 100
"""

ALL_PAGES_OF_TOP_TOPIC_SQL = f"""
WITH {_MESSAGES_SQL}, {_TOPIC_SQL},
ranked AS (SELECT row_number() OVER (ORDER BY message_ID DESC) AS r, message_ID, message_text FROM matches)
SELECT (r - 1) // 100 + 1 AS page_number, CAST((r - 1) % 100 + 1 AS INTEGER) AS position, message_ID,
       message_text AS text
FROM ranked
"""

MESSAGES_BY_TIME_SQL = f"""
WITH {_MESSAGES_SQL}
SELECT row_number() OVER (ORDER BY created_utc ASC NULLS FIRST, user_ID ASC NULLS FIRST, message_ID) AS position,
       message_ID, round(epoch_us(created_utc) / 1000000.0, 3) AS creation_date, user_ID
FROM msgs
"""

LOOKBACK_40000_SECONDS_SQL = f"""
WITH {_MESSAGES_SQL}, b AS (SELECT max(created_utc) AS hi FROM msgs)
SELECT message_ID, created_utc AS created_at, message_text AS text, screen_name AS user_screen_name
FROM msgs, b WHERE created_utc BETWEEN b.hi - INTERVAL 40000 SECOND AND b.hi
"""

PARSED_STATUS_TIMES_SQL = f"""
SELECT created_at, {_wall_clock_sql('created_at')} AS wall_clock,
       CAST(epoch({_instant_sql('created_at')}) AS BIGINT) AS epoch_seconds
FROM (SELECT DISTINCT created_at FROM statuses WHERE created_at IS NOT NULL)
"""

TOP_TOPIC_ARRIVAL_GAPS_SQL = f"""
WITH {_MESSAGES_SQL}, {_TOPIC_SQL},
kept AS (SELECT * FROM matches WHERE created_utc IS NOT NULL AND message_text IS NOT NULL),
g AS (SELECT message_ID, created_utc, lead(created_utc) OVER (ORDER BY created_utc, message_ID) AS nxt FROM kept)
SELECT message_ID, created_utc AS created_at, date_diff('microsecond', created_utc, nxt) / 1000000.0 AS gap_seconds
FROM g WHERE nxt IS NOT NULL
"""

USER_ARRIVAL_GAPS_SQL = f"""
WITH {_MESSAGES_SQL},
g AS (SELECT user_ID, message_ID, created_utc,
             lead(created_utc) OVER (PARTITION BY user_ID ORDER BY created_utc, message_ID) AS nxt
      FROM msgs WHERE created_utc IS NOT NULL AND user_ID IS NOT NULL)
SELECT user_ID, message_ID, created_utc AS created_at, date_diff('microsecond', created_utc, nxt) / 1000000.0 AS gap_seconds
FROM g WHERE nxt IS NOT NULL
"""

DAILY_MESSAGES_PER_USER_SQL = f"""
WITH {_MESSAGES_SQL},
kept AS (SELECT * FROM msgs WHERE created_utc IS NOT NULL AND user_ID IS NOT NULL),
o AS (SELECT date_trunc('day', min(created_utc)) AS origin FROM kept),
agg AS (SELECT user_ID, date_diff('microsecond', o.origin, created_utc) // 86400000000 AS k, count(*) AS n
        FROM kept, o GROUP BY ALL),
grid AS (SELECT user_ID, unnest(generate_series(min(k), max(k))) AS k FROM agg GROUP BY user_ID)
SELECT g.user_ID, o.origin + to_seconds(g.k * 86400) AS bucket_start, coalesce(a.n, 0) AS message_count
FROM grid AS g LEFT JOIN agg AS a USING (user_ID, k), o
"""

TOP_TOPIC_VOLUME_ROLLING_SQL = f"""
WITH {_MESSAGES_SQL}, {_TOPIC_SQL},
kept AS (SELECT * FROM matches WHERE created_utc IS NOT NULL),
o AS (SELECT date_trunc('day', min(created_utc)) AS origin FROM kept),
agg AS (SELECT date_diff('microsecond', o.origin, created_utc) // 900000000 AS k, count(*) AS n FROM kept, o GROUP BY 1),
grid AS (SELECT unnest(generate_series(min(k), max(k))) AS k FROM agg),
f AS (SELECT g.k, coalesce(a.n, 0) AS n FROM grid AS g LEFT JOIN agg AS a USING (k))
SELECT o.origin + to_seconds(f.k * 900) AS bucket_start, n AS message_count,
       CASE WHEN count(*) OVER w = 3 THEN CAST(sum(n) OVER w AS DOUBLE) / 3 END AS rolling_mean
FROM f, o WINDOW w AS (ORDER BY f.k ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

WEEKLY_MESSAGE_VOLUME_SQL = f"""
WITH {_MESSAGES_SQL},
agg AS (SELECT CAST(date_trunc('week', created_utc) AS DATE) AS period_start, count(*) AS n
        FROM msgs WHERE created_utc IS NOT NULL GROUP BY 1),
grid AS (SELECT CAST(unnest(generate_series(CAST(min(period_start) AS TIMESTAMP), CAST(max(period_start) AS TIMESTAMP),
                                            INTERVAL 7 DAY)) AS DATE) AS period_start FROM agg)
SELECT g.period_start + 6 AS period_end, g.period_start, coalesce(a.n, 0) AS message_count
FROM grid AS g LEFT JOIN agg AS a USING (period_start)
"""

_SCORES_SQL = r"""
lower_lexicon AS (SELECT lower(token) AS token, max(valence) AS valence FROM lexicon GROUP BY 1),
pieces AS (SELECT s.message_ID, p.piece
           FROM scored_input AS s
           LEFT JOIN LATERAL (SELECT unnest(list_filter(string_split_regex(s.message_text, '[\s\p{Z}\x{85}\x{0B}]+'),
                                                        lambda x: x <> '')) AS piece) AS p ON TRUE),
valued AS (SELECT pc.message_ID, pc.piece,
                  CAST(coalesce(a.valence, b.valence) AS DECIMAL(20,6)) AS v
           FROM pieces AS pc
           LEFT JOIN lower_lexicon AS a ON a.token = lower(pc.piece)
           LEFT JOIN lower_lexicon AS b
             ON b.token = lower(regexp_replace(pc.piece, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))),
sums AS (SELECT message_ID,
                sum(CASE WHEN piece IS NOT NULL AND v > 0 THEN abs(v) + 1 ELSE 0 END) AS p,
                sum(CASE WHEN piece IS NOT NULL AND v < 0 THEN abs(v) + 1 ELSE 0 END) AS n,
                sum(CASE WHEN piece IS NOT NULL AND (v IS NULL OR v = 0) THEN 1 ELSE 0 END) AS u
         FROM valued GROUP BY message_ID),
ints AS (SELECT message_ID, CAST(p * 1000000 AS HUGEINT) AS p, CAST(n * 1000000 AS HUGEINT) AS n,
                CAST(u * 1000000 AS HUGEINT) AS u FROM sums),
scores AS (SELECT message_ID,
                  CASE WHEN p + n + u > 0 THEN CAST((p * 200 + (p + n + u)) // ((p + n + u) * 2) AS DOUBLE) / 100 ELSE 0.0 END AS pos,
                  CASE WHEN p + n + u > 0 THEN CAST((n * 200 + (p + n + u)) // ((p + n + u) * 2) AS DOUBLE) / 100 ELSE 0.0 END AS neg,
                  CASE WHEN p + n + u > 0 THEN CAST((u * 200 + (p + n + u)) // ((p + n + u) * 2) AS DOUBLE) / 100 ELSE 0.0 END AS neu
           FROM ints)"""

MESSAGE_SENTIMENT_SHARES_SQL = f"""
WITH {_MESSAGES_SQL}, scored_input AS (SELECT message_ID, message_text FROM msgs), {_SCORES_SQL}
SELECT message_ID, pos, neg, neu FROM scores
"""

TOP_TOPIC_HALF_HOUR_SENTIMENT_SQL = f"""
WITH {_MESSAGES_SQL}, {_TOPIC_SQL},
scored_input AS (SELECT * FROM matches WHERE created_utc IS NOT NULL AND message_text IS NOT NULL), {_SCORES_SQL},
kept AS (SELECT s.created_utc, sc.pos, sc.neg, sc.neu FROM scored_input AS s JOIN scores AS sc USING (message_ID)),
o AS (SELECT date_trunc('day', min(created_utc)) AS origin FROM kept),
agg AS (SELECT date_diff('microsecond', o.origin, created_utc) // 1800000000 AS k,
               CAST(sum(CAST(pos AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS pos,
               CAST(sum(CAST(neg AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS neg,
               CAST(sum(CAST(neu AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS neu
        FROM kept, o GROUP BY 1),
grid AS (SELECT unnest(generate_series(min(k), max(k))) AS k FROM agg)
SELECT o.origin + to_seconds(g.k * 1800) AS bucket_start, coalesce(a.pos, 0.0) AS pos, coalesce(a.neg, 0.0) AS neg,
       coalesce(a.neu, 0.0) AS neu
FROM grid AS g LEFT JOIN agg AS a USING (k), o
"""

FLAT_MESSAGE_TABLE_SQL = f"""
WITH latest AS (SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT id AS message_ID, {_wall_clock_sql('created_at')} AS human_readable_creation_date,
       epoch_us({_instant_sql('created_at')}) / 1000000.0 AS creation_date, coalesce(full_text, text) AS text,
       "user".id AS user_ID, epoch_us({_instant_sql('"user".created_at')}) / 1000000.0 AS user_creation_date,
       "user".name AS user_name, "user".screen_name AS user_screen_name
FROM latest
"""


def forecast_message_volume(spark: SparkSession, root: str, horizon_days: int = 14) -> DataFrame:
    """Daily message volume per search term, forecast ``horizon_days`` ahead with an interval.

    History is the count of distinct statuses per term and UTC day, empty days
    counted as 0 between a term's first and last day.
    """
    from kpiflow.operators.forecast import forecast_series

    msgs = reuse(_messages(spark, root, ["created_at", "query"]).where(F.col("created_utc").isNotNull())
                 .select("query", "created_utc"))
    origin = R.origin_of(msgs, "created_utc")
    if origin is None:
        return spark.createDataFrame([], "topic string, day date, forecast double, lower double, upper double")
    daily = R.resample_fixed(msgs, "created_utc", 86400, [F.count(F.lit(1)).alias("messages")], origin,
                             by=["query"], fill={"messages": 0})
    daily = daily.select("query", F.to_date("bucket_start").alias("day"), F.col("messages").cast("double"))
    out = forecast_series(daily, "query", "day", "messages", horizon_days)
    return out.withColumnRenamed("series", "topic")

ALL_TOPICS_HOURLY_SENTIMENT_SQL = f"""
WITH {_MESSAGES_SQL},
topics AS (SELECT query AS topic FROM statuses WHERE query IS NOT NULL GROUP BY query),
tt AS (SELECT topic, list_filter(string_split_regex(lower(topic), '[,\\s]+'), lambda x: x <> '') AS terms FROM topics),
tagged AS (SELECT tt.topic, m.* FROM msgs AS m, tt
           WHERE m.created_utc IS NOT NULL AND m.message_text IS NOT NULL AND len(tt.terms) > 0
             AND list_has_all(list_transform(regexp_extract_all(m.message_text, '[\\p{{L}}\\p{{N}}]+'), lambda x: lower(x)), tt.terms)),
scored_input AS (SELECT DISTINCT message_ID, message_text FROM tagged), {_SCORES_SQL},
kept AS (SELECT t.topic, t.created_utc, s.pos, s.neg, s.neu FROM tagged AS t JOIN scores AS s USING (message_ID)),
o AS (SELECT date_trunc('day', min(created_utc)) AS origin FROM kept),
agg AS (SELECT topic, date_diff('microsecond', o.origin, created_utc) // 3600000000 AS k, count(*) AS n,
               CAST(sum(CAST(pos AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS pos,
               CAST(sum(CAST(neg AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS neg,
               CAST(sum(CAST(neu AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS neu
        FROM kept, o GROUP BY ALL),
grid AS (SELECT topic, unnest(generate_series(min(k), max(k))) AS k FROM agg GROUP BY topic)
SELECT g.topic, o.origin + to_seconds(g.k * 3600) AS bucket_start, coalesce(a.n, 0) AS message_count,
       coalesce(a.pos, 0.0) AS pos, coalesce(a.neg, 0.0) AS neg, coalesce(a.neu, 0.0) AS neu
FROM grid AS g LEFT JOIN agg AS a USING (topic, k), o
"""
