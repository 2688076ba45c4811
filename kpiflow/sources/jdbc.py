"""Partitioned JDBC reads of an epoch-keyed table restricted to a time range.

A database table keyed by an integer epoch column is read in parallel: the
range bounds split the key space into ``partitions`` strides (the bounds only
split the work, they do not filter), and the exact inclusive range is applied
as a predicate that the JDBC source sends to the database.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from kpiflow.operators.filters import epoch_range


def read_epoch_range(spark: SparkSession, url: str, table: str, column: str, start_seconds: int, end_seconds: int,
                     partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Rows of ``table`` whose ``column`` (epoch seconds, or milliseconds above the size threshold) lies in range."""
    lo, hi = sorted((int(start_seconds), int(end_seconds)))
    df = spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, int(partitions)), properties=properties or {})
    base = datetime(1970, 1, 1)
    return epoch_range(df, column, base + timedelta(seconds=lo), base + timedelta(seconds=hi))
