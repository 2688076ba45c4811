"""Incremental jobs: archive ingest, first-arrival dedup, topic timeline, reply delays, author sessions, daily
delivery totals, block ingest.

Each job takes the folder of source files, a sink folder and a checkpoint
folder. A plan wrapper in :mod:`kpiflow.plans.streams` runs them on a table
folder and reads the sink back.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.functions import numbers as N
from kpiflow.functions import text as X
from kpiflow.functions import times as TX
from kpiflow.operators import filters as FL
from kpiflow.operators import resample as R
from kpiflow.operators import sentiment as SE
from kpiflow.operators import sessions as SN
from kpiflow.sources.tables import CHAIN_BLOCKS, DELIVERIES, STATUSES
from kpiflow.plans.common import reuse
from kpiflow.streaming import common as C

FLAT_MESSAGE_COLUMNS = ["message_ID", "wall_clock", "creation_date", "text", "user_ID", "fetched_at"]


def ingest_archive(spark: SparkSession, source: str, sink: str, checkpoint: str, pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> None:
    """Append every new archive file's rows, flattened, to a Parquet sink (each file exactly once)."""
    stream = C.read_stream(spark, source, STATUSES, pattern, max_files_per_trigger)
    flat = stream.select(
        F.col("id").alias("message_ID"),
        TX.status_wall_clock("created_at").alias("wall_clock"),
        TX.status_epoch_seconds("created_at").alias("creation_date"),
        X.message_text("full_text", "text").alias("text"),
        F.col("user.id").alias("user_ID"),
        "fetched_at",
    )
    C.run_to_end(flat.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint))


def _first_copies(batch: DataFrame, columns: list[str]) -> DataFrame:
    """The earliest fetched copy of every status of a micro-batch."""
    return batch.groupBy("id").agg(F.min_by(F.struct(*columns), F.col("fetched_at")).alias("r")).select("r.*")


def _fetch_days(batch: DataFrame) -> tuple | None:
    """First and last day on which the statuses of a micro-batch were fetched."""
    days = batch.agg(F.to_date(F.min("fetched_at")), F.to_date(F.max("fetched_at"))).first()
    return tuple(days) if days[0] else None


def dedup_first_arrival(spark: SparkSession, source: str, sink: str, checkpoint: str, lateness_days: int = 7,
                        pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Keep the first-fetched copy of every status id; later copies within the lateness are dropped.

    Files arrive in ``fetched_at`` order. Each micro-batch keeps the earliest
    copy per id, then drops ids the sink already holds from the last
    ``lateness_days`` before the batch's first fetch. The sink has a folder per
    fetch day, and only those days are listed and read.
    """
    columns = [f.name for f in STATUSES.fields]
    known = T.StructType([f for f in STATUSES.fields if f.name == "id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = _fetch_days(batch)
        if days is None:
            return
        seen = C.read_days(spark, sink, known, days[0] - timedelta(days=int(lateness_days)), days[1], batch_id)
        new = _first_copies(batch, columns).join(seen, "id", "left_anti").select(*columns)
        C.write_days(new, sink, batch_id, F.to_date("fetched_at"), "fetched_at", "id")

    C.ensure_batch_sink(spark, sink, STATUSES)
    stream = C.read_stream(spark, source, STATUSES, pattern, max_files_per_trigger)
    C.run_to_end(stream.writeStream.foreachBatch(C.batch_writer(handle)).option("checkpointLocation", checkpoint))


TIMELINE_PARTIALS = T.StructType([
    T.StructField("bucket_start", T.TimestampNTZType()),
    T.StructField("message_count", T.LongType()),
    *[T.StructField(c, T.DecimalType(38, 10)) for c in ("pos", "neg", "neu")],
])


def topic_timeline(spark: SparkSession, source: str, lexicon: DataFrame, sink: str, checkpoint: str, topic: str,
                   width_seconds: int = 1800, origin: str = "1970-01-01 00:00:00", lateness_hours: int = 192,
                   pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Per-bucket match counts and sentiment sums for a topic, kept current as files arrive.

    Each status id counts once. Messages fetched more than ``lateness_hours``
    after newer ones are left out, which bounds the ids to remember; the
    default of 8 days covers an archive that runs up to 7 days late. Every micro-batch scores its new matches and writes per-bucket
    partial sums; :func:`read_topic_timeline` adds the partials up.
    """
    C.ensure_batch_sink(spark, sink, TIMELINE_PARTIALS)
    o = F.lit(origin).cast("timestamp_ntz")

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = SE.score_texts(batch, lexicon, carry=["created_utc"])
        k = R.bucket_index("created_utc", o, width_seconds)
        partial = scored.groupBy(R.bucket_start(k, o, width_seconds).alias("bucket_start")).agg(
            F.count(F.lit(1)).alias("message_count"),
            *[F.sum(F.col(c).cast("decimal(38,10)")).alias(c) for c in ("pos", "neg", "neu")])
        C.write_batch(partial, sink, batch_id)

    stream = C.read_stream(spark, source, STATUSES, pattern, max_files_per_trigger)
    msgs = stream.select(
        F.col("id").alias("message_ID"),
        TX.status_time_utc("created_at").alias("created_utc"),
        X.message_text("full_text", "text").alias("message_text"),
    ).where(F.col("created_utc").isNotNull() & F.col("message_text").isNotNull()
            & X.matches_topic(F.col("message_text"), topic))
    msgs = msgs.withColumn("_event", C.event_time("created_utc")).withWatermark("_event", f"{int(lateness_hours)} hours")
    unique = msgs.dropDuplicatesWithinWatermark(["message_ID"]).drop("_event")
    C.run_to_end(unique.writeStream.foreachBatch(C.batch_writer(handle)).option("checkpointLocation", checkpoint))


def read_topic_timeline(spark: SparkSession, sink: str) -> DataFrame:
    """The current timeline: partial sums of all batches added up per bucket."""
    parts = C.read_batch_sink(spark, sink, TIMELINE_PARTIALS)
    totals = parts.groupBy("bucket_start").agg(F.sum("message_count").alias("message_count"),
                                               *[F.sum(c).alias(c) for c in ("pos", "neg", "neu")])
    return totals.select("bucket_start", F.col("message_count").cast("long").alias("message_count"),
                         *[(F.col(c).cast("double") / F.col("message_count")).alias(c) for c in ("pos", "neg", "neu")])


KNOWN_STATUSES = T.StructType([T.StructField("id", T.LongType()), T.StructField("user_ID", T.LongType()),
                               T.StructField("at", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType())])


def _new_statuses(batch: DataFrame, seen: DataFrame, lateness_days: int) -> DataFrame:
    """The statuses of a micro-batch that none before it held: id, user_ID, at (microseconds since the epoch), fetched_at.

    A status counts by its earliest copy, even if that has no readable time. Copies fetched more than
    ``lateness_days`` after they were written are left out, so no id has to be remembered for longer.
    """
    flat = batch.select("id", F.col("user.id").alias("user_ID"), F.unix_micros(TX.status_instant("created_at")).alias("at"), "fetched_at")
    late = TX.ntz_to_epoch_micros("fetched_at") - F.col("at") > int(lateness_days) * 86_400_000_000
    return _first_copies(flat.where(~F.coalesce(late, F.lit(False))), KNOWN_STATUSES.names).join(seen, "id", "left_anti")


REPLY_DELAYS = T.StructType([
    T.StructField("status_id", T.LongType()), T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("reply_time", T.TimestampNTZType()), T.StructField("delay_seconds", T.DoubleType())])


def reply_delays(spark: SparkSession, source: str, replies: DataFrame, sink: str, state: str, checkpoint: str,
                 longest_seconds: int = 7 * 86400, lateness_days: int = 8, pattern: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> None:
    """Append the time from a status to each reply once both have arrived, in either order.

    ``replies`` (status_id, in_reply_to_status_id) tells which status answers which. Statuses that take part in a
    reply wait in ``state``, a folder per fetch day. A micro-batch reads back only the days from which a partner can
    still matter: ``longest_seconds`` plus ``lateness_days``.
    """
    links = reuse(replies.where("in_reply_to_status_id IS NOT NULL").groupBy("status_id")
                  .agg(F.max("in_reply_to_status_id").alias("in_reply_to_status_id")))
    involved = reuse(links.select(F.col("status_id").alias("id")).union(links.select("in_reply_to_status_id")).distinct())
    reach = timedelta(days=int(lateness_days), seconds=int(longest_seconds))
    C.ensure_batch_sink(spark, sink, REPLY_DELAYS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = _fetch_days(batch)
        if days is None:
            return
        waiting = C.read_days(spark, state, KNOWN_STATUSES, days[0] - reach - timedelta(days=1), days[1] + reach, batch_id)
        new = reuse(_new_statuses(batch.join(involved, "id", "left_semi"), waiting.select("id"), lateness_days))
        C.write_days(new, state, batch_id, F.to_date("fetched_at"), "id")
        both = new.withColumn("new", F.lit(True)).unionByName(waiting.withColumn("new", F.lit(False))).where("at IS NOT NULL")
        reply, answered = (both.select(F.col("id").alias(key), F.col("at").alias(f"{name}_at"), F.col("new").alias(f"{name}_new"))
                           for key, name in (("status_id", "reply"), ("in_reply_to_status_id", "answered")))
        delay = F.col("reply_at") - F.col("answered_at")
        pairs = (links.join(reply, "status_id").join(answered, "in_reply_to_status_id")
                 .where((F.col("reply_new") | F.col("answered_new")) & delay.between(0, int(longest_seconds) * 1_000_000)))
        C.write_batch(pairs.select("status_id", "in_reply_to_status_id", TX.instant_to_ntz(F.timestamp_micros("reply_at")).alias("reply_time"),
                                   (delay / F.lit(1_000_000.0)).alias("delay_seconds")), sink, batch_id)

    stream = C.read_stream(spark, source, STATUSES, pattern, max_files_per_trigger)
    C.run_to_end(stream.writeStream.foreachBatch(C.batch_writer(handle)).option("checkpointLocation", checkpoint))


SESSIONS = T.StructType([T.StructField(c, T.LongType()) for c in ("user_ID", "first", "last", "events")]
                        + [T.StructField("open", T.BooleanType())])


def author_sessions(spark: SparkSession, source: str, sink: str, state: str, checkpoint: str, quiet_seconds: int = 1800,
                    lateness_days: int = 8, pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Keep every author's sessions current: runs of statuses less than ``quiet_seconds`` apart.

    Each micro-batch joins its new statuses to the sessions that the one before left open and writes them to its
    own folder, in two parts: open sessions, and those that no status within the lateness can reach any more. Only
    the open ones are read again. A late status may extend them or join two of them. ``state`` holds the ids
    already counted, a folder per fetch day, of which the last ``lateness_days`` are read.
    """
    quiet, lateness = int(quiet_seconds) * 1_000_000, int(lateness_days) * 86_400_000_000
    C.ensure_batch_sink(spark, sink, SESSIONS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = _fetch_days(batch)
        around = timedelta(days=int(lateness_days))
        before = spark.read.schema(SESSIONS).parquet(f"{sink}/batch_id={batch_id - 1}") if batch_id else spark.createDataFrame([], SESSIONS)
        sessions = before.where("open").drop("open")
        if days is not None:
            seen = C.read_days(spark, state, KNOWN_STATUSES, days[0] - around, days[1] + around, batch_id).select("id")
            new = reuse(_new_statuses(batch, seen, lateness_days))
            C.write_days(new, state, batch_id, F.to_date("fetched_at"), "id")
            stretches = SN.as_stretches(new.where("at IS NOT NULL AND user_ID IS NOT NULL"), "user_ID", F.col("at"), quiet)
            sessions = reuse(SN.join_stretches(stretches.unionByName(sessions), "user_ID", quiet))
        newest = sessions.agg(F.max("last")).first()[0] or 0
        still_open = F.col("last") + quiet > newest - lateness
        sessions.withColumn("open", still_open).write.mode("overwrite").partitionBy("open").parquet(f"{sink}/batch_id={batch_id}")

    stream = C.read_stream(spark, source, STATUSES, pattern, max_files_per_trigger)
    C.run_to_end(stream.writeStream.foreachBatch(C.batch_writer(handle)).option("checkpointLocation", checkpoint))


def read_author_sessions(spark: SparkSession, sink: str) -> DataFrame:
    """All sessions so far: the closed ones of every batch and the open ones of the last."""
    rows = C.read_batch_sink(spark, sink, SESSIONS)
    last = rows.agg(F.max("batch_id")).first()[0]
    kept = rows.where(~F.col("open") | (F.col("batch_id") == F.lit(last)))
    return kept.select("user_ID", *[TX.instant_to_ntz(F.timestamp_micros(c)).alias(name) for c, name in (("first", "session_start"), ("last", "session_end"))],
                       F.col("events").alias("message_count"))


DAILY_PARTIALS = T.StructType([
    T.StructField("delivery_date", T.DateType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("amount", T.DecimalType(38, 10)),
    T.StructField("amounts", T.LongType()),
])


def delivery_daily_totals(spark: SparkSession, source: str, sink: str, checkpoint: str, lateness_days: int = 90,
                          pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Daily delivery counts and amounts as rows are loaded; each delivery id counts once.

    Deduplication state is bounded by ``lateness_days`` on delivery time; each
    micro-batch writes per-day partial sums.
    """
    C.ensure_batch_sink(spark, sink, DAILY_PARTIALS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        v = N.clean(F.col("delivery_amount"))
        partial = batch.groupBy(F.to_date("timestamp_delivered").alias("delivery_date")).agg(
            F.count(F.lit(1)).alias("deliveries"), F.sum(v.cast("decimal(38,10)")).alias("amount"),
            F.count(v).alias("amounts"))
        C.write_batch(partial, sink, batch_id)

    stream = C.read_stream(spark, source, DELIVERIES, pattern, max_files_per_trigger)
    stream = stream.withColumn("_event", C.event_time("timestamp_delivered"))
    stream = stream.withWatermark("_event", f"{int(lateness_days)} days")
    unique = stream.dropDuplicatesWithinWatermark(["delivery_id"]).drop("_event")
    C.run_to_end(unique.writeStream.foreachBatch(C.batch_writer(handle)).option("checkpointLocation", checkpoint))


def read_delivery_daily_totals(spark: SparkSession, sink: str) -> DataFrame:
    parts = C.read_batch_sink(spark, sink, DAILY_PARTIALS)
    totals = parts.groupBy("delivery_date").agg(F.sum("deliveries").alias("deliveries"), F.sum("amount").alias("amount"),
                                                F.sum("amounts").alias("amounts"))
    return totals.select("delivery_date", F.col("deliveries").cast("long").alias("deliveries"),
                         F.when(F.col("amounts") > 0, F.col("amount").cast("double")).alias("amount"))


BLOCK_COLUMNS = ["block_number", "block_time", "miner_address", "num_transactions", "block_nrg_consumed", "nrg_limit",
                 "nrg_reward", "block_size", "block_year", "block_month", "block_day"]


BLOCKS = T.StructType([
    T.StructField("block_number", T.LongType()), T.StructField("block_time", T.TimestampNTZType()),
    T.StructField("miner_address", T.StringType()), T.StructField("num_transactions", T.IntegerType()),
    T.StructField("block_nrg_consumed", T.LongType()), T.StructField("nrg_limit", T.LongType()),
    T.StructField("nrg_reward", T.DoubleType()), T.StructField("block_size", T.IntegerType()),
    *[T.StructField(f"block_{part}", T.IntegerType()) for part in ("year", "month", "day")],
])


def ingest_blocks(spark: SparkSession, source: str, sink: str, checkpoint: str, pattern: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> None:
    """Clean block rows into a Parquet table partitioned by batch and block day, each block number once.

    Blocks may arrive in any order and any time late: a micro-batch leaves out
    the numbers that earlier ones stored. Copies of a block share its day, so
    only the batch's own days of the table are read.
    """
    C.ensure_batch_sink(spark, sink, BLOCKS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        blocks = batch.dropDuplicates(["block_number"])
        # One value per calendar day.
        days = [r["block_date"] for r in blocks.select("block_date").distinct().collect()]
        stored = C.read_batch_sink(spark, sink, T.StructType([*BLOCKS, T.StructField("block_date", T.DateType())]))
        same_day = F.col("block_date").isin([d for d in days if d is not None]) | F.col("block_date").isNull()
        seen = stored.where((F.col("batch_id") < batch_id) & same_day).select("block_number")
        new = blocks.join(seen, "block_number", "left_anti").select(*BLOCK_COLUMNS, "block_date")
        # Dealt by day and number, a day gets few files and a busy one still spreads over several tasks.
        (new.repartitionByRange("block_date", "block_number").write.mode("overwrite").partitionBy("block_date")
         .parquet(f"{sink}/batch_id={batch_id}"))

    stream = C.read_stream(spark, source, CHAIN_BLOCKS, pattern, max_files_per_trigger)
    blocks = stream.withColumn("block_time", TX.normalize_epoch("block_timestamp"))
    blocks = FL.rename_present(blocks, FL.CHAIN_RENAMES["chain_blocks"])
    out = blocks.select(*BLOCK_COLUMNS, F.to_date("block_time").alias("block_date"))
    C.run_to_end(out.writeStream.foreachBatch(C.batch_writer(handle)).option("checkpointLocation", checkpoint))


def read_blocks(spark: SparkSession, sink: str) -> DataFrame:
    """Every ingested block."""
    return C.read_batch_sink(spark, sink, BLOCKS).select(*BLOCK_COLUMNS)
