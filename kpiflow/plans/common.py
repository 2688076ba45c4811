"""Small helpers shared by the jobs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scalar(df: DataFrame, expr):
    """Evaluate one aggregate over ``df`` and return it to the driver (a single value)."""
    return df.agg(expr.alias("v")).first()["v"]


def latest_time(df: DataFrame, column: str):
    """The largest value of a time column, used as the default anchor of dashboard cards."""
    return scalar(df, F.max(column))


def most_frequent(df: DataFrame, column: str) -> str | None:
    """The most frequent non-null value of a column (ties broken by the smaller value)."""
    top = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.desc("count"), F.asc(column)).limit(1).collect())
    return top[0][column] if top else None


def to_datetime(value) -> datetime:
    """A ``datetime`` from a datetime, a date or an ISO string."""
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value))


def to_date(value) -> date:
    """A ``date`` from a datetime, a date or an ISO string."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def reuse(df: DataFrame) -> DataFrame:
    """Materialise an intermediate once, in the session's shared checkpoint folder.

    Used where a small bound (a bucket origin, quantile cut points) must be
    collected before the main plan runs over the same expensive input
    (deduplicated statuses, topic matches): both then read the written copy
    instead of recomputing the shuffle, and the copy also cuts the lineage a
    lost executor would otherwise have to replay.
    """
    from kpiflow.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
