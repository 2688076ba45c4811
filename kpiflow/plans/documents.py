"""Market document jobs: instant-range scans, calendar columns and flattening."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.operators import filters as FL
from kpiflow.plans.common import scalar, to_datetime
from kpiflow.sources.tables import read_table


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_documents")


def flatten_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with nested fields as one column per leaf; lists kept whole."""
    return FL.flatten_structs(_documents(spark, root))


def document_range_scan(spark: SparkSession, root: str, start=None, end=None,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Documents in an inclusive instant range, id dropped, flattened, then projected.

    With a bound the rows come ascending by timestamp; without, in any order.
    """
    docs = FL.instant_range(_documents(spark, root), "timestamp", start, end)
    if start is not None or end is not None:
        docs = docs.orderBy("timestamp")
    return FL.select_columns(FL.flatten_structs(docs, drop=["_id"]), columns)


def document_calendar_scan(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Documents in an inclusive instant range, unflattened, with month, day and year of ``date``.

    Without bounds the range is the 90 days up to the latest document.
    """
    docs = _documents(spark, root)
    if end is None:
        end = scalar(docs, F.max("timestamp"))
    if start is None:
        start = to_datetime(end) - timedelta(days=90)
    picked = FL.instant_range(docs, "timestamp", start, end)
    return picked.withColumns({
        "block_month": F.month("date"),
        "block_day": F.dayofmonth("date"),
        "block_year": F.year("date"),
    })


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return with their default parameters.

_LEAVES_SQL = """market.name AS market_name, market.pair AS market_pair, market.exchange.id AS market_exchange_id,
       market.exchange.region AS market_exchange_region, price.usd AS price_usd, price.btc AS price_btc"""

FLATTENED_DOCUMENTS_SQL = f"""
SELECT _id, timestamp, date, source, {_LEAVES_SQL}, volume, tags FROM market_documents
"""

FLATTENED_DOCUMENTS_WITHOUT_ID_SQL = f"""
SELECT timestamp, date, source, {_LEAVES_SQL}, volume, tags FROM market_documents
"""

DOCUMENTS_LAST_90_DAYS_WITH_CALENDAR_SQL = """
WITH b AS (SELECT max(timestamp) AS hi FROM market_documents)
SELECT d.*, CAST(month(d.date) AS INTEGER) AS block_month, CAST(day(d.date) AS INTEGER) AS block_day,
       CAST(year(d.date) AS INTEGER) AS block_year
FROM market_documents AS d, b WHERE d.timestamp BETWEEN b.hi - INTERVAL 90 DAY AND b.hi
"""
