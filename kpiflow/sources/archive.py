"""The status archive: one copy per status and the flat message views built on it.

The archive repeats statuses (exact copies and later re-fetches). Every job
reads it through :func:`latest_statuses`, a hash aggregate on ``id`` that keeps
the copy with the latest ``fetched_at``. Partial aggregation happens before
the shuffle, and the result is hash-partitioned by ``id``, which later
per-status work reuses without another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.functions import text as X
from kpiflow.functions import times as T
from kpiflow.sources.tables import read_table

STATUS_COLUMNS = ["id", "created_at", "text", "full_text", "lang", "user", "query", "fetched_at"]


def latest_statuses(statuses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per status id: the copy with the latest ``fetched_at``.

    ``columns`` limits the carried columns (``id`` is always kept), so the
    shuffle moves only what the job needs.
    """
    keep = [c for c in (columns or STATUS_COLUMNS) if c not in ("id", "fetched_at")]
    payload = F.struct(*[F.col(c) for c in keep + ["fetched_at"]])
    latest = statuses.groupBy("id").agg(F.max_by(payload, F.col("fetched_at")).alias("s"))
    return latest.select("id", *[F.col("s")[c].alias(c) for c in keep + ["fetched_at"]])


def with_message_fields(statuses: DataFrame) -> DataFrame:
    """Add ``message_ID``, ``created_utc`` (naive UTC), ``creation_epoch`` and ``message_text``."""
    out = statuses.withColumn("message_ID", F.col("id"))
    if "created_at" in statuses.columns:
        out = out.withColumn("created_utc", T.status_time_utc("created_at"))
        out = out.withColumn("creation_epoch", T.status_epoch_seconds("created_at"))
    if "text" in statuses.columns and "full_text" in statuses.columns:
        out = out.withColumn("message_text", X.message_text("full_text", "text"))
    if "user" in statuses.columns:
        out = out.withColumn("user_ID", F.col("user.id"))
    return out


def read_messages(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Latest copy of every status with the derived message fields."""
    raw = read_table(spark, root, "statuses")
    return with_message_fields(latest_statuses(raw, columns))


def flatten_statuses(statuses: DataFrame) -> DataFrame:
    """The eight-column message table of a deduplicated archive.

    ``human_readable_creation_date`` is the wall clock written in the string
    (offset ignored); ``creation_date`` is the instant in epoch seconds.
    """
    return statuses.select(
        F.col("id").alias("message_ID"),
        T.status_wall_clock("created_at").alias("human_readable_creation_date"),
        T.status_epoch_seconds("created_at").alias("creation_date"),
        X.message_text("full_text", "text").alias("text"),
        F.col("user.id").alias("user_ID"),
        T.status_epoch_seconds(F.col("user.created_at")).alias("user_creation_date"),
        F.col("user.name").alias("user_name"),
        F.col("user.screen_name").alias("user_screen_name"),
    )
