"""Sessions: runs of a key's events without a long quiet time between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_stretches(events: DataFrame, key: str, micros: Column, quiet_micros: int) -> DataFrame:
    """Events (``micros`` since the epoch) as stretches: key, first, last, events.

    Events of one key within the same slot of ``quiet_micros`` always share a session, so each slot becomes one
    row before anything is shuffled: a busy key has as many rows as slots, however many events it has.
    """
    return (events.select(key, micros.alias("_at")).groupBy(key, F.floor(F.col("_at") / quiet_micros).alias("_slot"))
            .agg(F.min("_at").alias("first"), F.max("_at").alias("last"), F.count("*").alias("events")).drop("_slot"))


def join_stretches(stretches: DataFrame, key: str, quiet_micros: int) -> DataFrame:
    """Join a key's stretches (first, last, events) that lie less than ``quiet_micros`` apart."""
    order = Window.partitionBy(key).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = stretches.withColumn("_new", F.coalesce((F.col("first") - before >= quiet_micros).cast("int"), F.lit(0)))
    numbered = begins.withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy(key, "_session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"))
            .drop("_session"))
