"""Table maintenance jobs: stored delivery tables, range deletes and upserts, exports and snapshots.

Each job keeps what it writes under a fresh folder of the session's shared
work folder (``spark.checkpoint.dir``), so runs never collide, and returns the
resulting table as a DataFrame.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.operators import kpi
from kpiflow.plans.common import scalar, to_date, to_datetime
from kpiflow.session import fresh_folder
from kpiflow.sources import storage as ST
from kpiflow.sources.sinks import read_delimited, snapshot_tables, write_delimited
from kpiflow.sources.tables import DELIVERIES, read_table

DELIVERED = "timestamp_delivered"
DAY = "delivery_day"
SNAPSHOT_TABLES = ["statuses", "deliveries", "social_metrics", "market_documents", "chain_blocks",
                   "chain_transactions", "token_transfers"]


def _deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "deliveries")


def new_database(spark: SparkSession, label: str = "kpiflow") -> str:
    """A new database stored under the shared work folder."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    ST.create_database(spark, name, fresh_folder(spark, name))
    return name


def create_partitioned_table(spark: SparkSession, root: str, database: str | None = None,
                             table: str = "deliveries", sort_key: str = DELIVERED) -> DataFrame:
    """Create a database and a deliveries table partitioned by delivery day, unless they exist."""
    database = database or new_database(spark)
    ST.create_database(spark, database)
    schema = _deliveries(spark, root).schema
    return ST.create_day_partitioned_table(spark, f"{database}.{table}", schema, DELIVERED, DAY, sort_key)


def _stored_deliveries(spark: SparkSession, root: str, rows: DataFrame | None = None) -> str:
    database = new_database(spark)
    name = f"{database}.deliveries"
    ST.create_day_partitioned_table(spark, name, _deliveries(spark, root).schema, DELIVERED, DAY)
    if rows is not None:
        ST.append_rows(spark, name, rows)
    return name


def drop_table_if_exists(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Drop a stored table with its files if it exists (by default a stored copy of deliveries)."""
    if name is None:
        name = _stored_deliveries(spark, root, _deliveries(spark, root))
    return ST.drop_table(spark, name)


def _default_cutoff(spark: SparkSession, root: str, days_back: int = 60) -> datetime:
    last = to_date(scalar(_deliveries(spark, root), F.max(F.to_date(DELIVERED))))
    return datetime.combine(last - timedelta(days=days_back), datetime.min.time())


def append_deliveries(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Store deliveries loaded before ``cutoff``, then append the later loads as one batch.

    The batch is matched to the table by column name and written into the
    table's day partitions, sorted by time within files.
    """
    deliveries = _deliveries(spark, root)
    cutoff = F.lit(str(cutoff if cutoff is not None else _default_cutoff(spark, root))).cast("timestamp_ntz")
    name = _stored_deliveries(spark, root, deliveries.where(F.col("loaded_at") < cutoff))
    ST.append_rows(spark, name, deliveries.where(F.col("loaded_at") >= cutoff))
    return ST.read_stored(spark, name)


def delete_delivery_range(spark: SparkSession, root: str, column: str = DELIVERED, lo=None, hi=None,
                          mode: str | None = None) -> DataFrame:
    """Store deliveries, delete an inclusive range (whole days for a time column) and return the table.

    Without bounds the last 30 days up to the latest delivery day are deleted.
    """
    if lo is None or hi is None:
        last = to_date(scalar(_deliveries(spark, root), F.max(F.to_date(DELIVERED))))
        lo, hi = last - timedelta(days=29), last
    name = _stored_deliveries(spark, root, _deliveries(spark, root))
    ST.delete_range(spark, name, column, lo, hi, mode)
    return ST.read_stored(spark, name)


def delivery_range_upsert(spark: SparkSession, root: str, cutoff=None, window_days: int = 30) -> DataFrame:
    """Store deliveries loaded before ``cutoff``, then replace the re-read days before it with a fresh batch.

    The batch is every delivery dated in ``[cutoff - window_days, cutoff - 1 day]``,
    late rows included; the replaced range runs from its first to last day.
    """
    deliveries = _deliveries(spark, root)
    cutoff = to_datetime(cutoff) if cutoff is not None else _default_cutoff(spark, root)
    c = F.lit(str(cutoff)).cast("timestamp_ntz")
    name = _stored_deliveries(spark, root, deliveries.where(F.col("loaded_at") < c))
    first = (cutoff - timedelta(days=window_days)).date()
    batch = deliveries.where((F.col(DELIVERED) >= F.lit(first).cast("timestamp_ntz"))
                             & (F.col(DELIVERED) < F.lit(cutoff.date()).cast("timestamp_ntz")))
    ST.replace_day_range(spark, name, batch)
    return ST.read_stored(spark, name)


def _month_starts(first, last) -> list:
    months, d = [], first.replace(day=1)
    while d <= last:
        months.append(d)
        d = (d.replace(day=28) + timedelta(days=4)).replace(day=1)
    return months


REPLAYED_THROUGH = "kpiflow.replayed_through"


def sequential_range_upserts(spark: SparkSession, root: str, database: str | None = None,
                             lookback_days: int = 7) -> DataFrame:
    """Replay month-end reloads into a stored table, resuming after the last recorded month.

    Batch M holds deliveries dated from ``lookback_days`` before M's first day
    to M's last day and loaded before the next month began. Each non-empty
    batch replaces its first-to-last day range. After each month the table
    records that month as a table property; run again with the same
    database, the job continues with the month after the recorded one.
    """
    deliveries = _deliveries(spark, root)
    database = database or new_database(spark)
    name = f"{database}.deliveries"
    if not spark.catalog.tableExists(name):
        ST.create_day_partitioned_table(spark, name, deliveries.schema, DELIVERED, DAY)
    recorded = ST.get_property(spark, name, REPLAYED_THROUGH)
    done = to_date(recorded) if recorded else None
    span = deliveries.agg(F.min(F.to_date(DELIVERED)).alias("a"), F.max(F.to_date(DELIVERED)).alias("b")).first()
    if span["a"] is None:
        return ST.read_stored(spark, name)
    batches = _stage_month_batches(spark, deliveries, lookback_days)
    for month in _month_starts(span["a"], span["b"]):
        if done is not None and month <= done:
            continue
        batch = batches.where(F.col("batch_month") == F.lit(month)).drop("batch_month")
        ST.replace_day_range(spark, name, batch, stage=False)
        ST.set_property(spark, name, REPLAYED_THROUGH, month.isoformat())
    return ST.read_stored(spark, name)


def _stage_month_batches(spark: SparkSession, deliveries: DataFrame, lookback_days: int) -> DataFrame:
    """Every month's reload batch, written once, partitioned by batch month.

    A row belongs to the batch of each month M with ``M - lookback_days <= its
    day <= last day of M`` (its own month and the months its day falls in the
    look-back of) and only if it was loaded before M ended. One scan tags the
    rows; each month then reads its own partition only.
    """
    day = F.to_date(DELIVERED)
    first = F.trunc(day, "month")
    last = F.trunc(F.date_add(day, int(lookback_days)), "month")
    tagged = deliveries.withColumn("batch_month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
    tagged = tagged.where(F.col("loaded_at") < F.add_months(F.col("batch_month"), 1).cast("timestamp_ntz"))
    folder = fresh_folder(spark, "replay-batches")
    tagged.write.partitionBy("batch_month").parquet(folder)
    schema = T.StructType(deliveries.schema.fields + [T.StructField("batch_month", T.DateType())])
    return spark.read.schema(schema).parquet(folder)


def table_export_csv(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Export deliveries as CSV with a header to a fresh folder; return the files read back."""
    output = output or fresh_folder(spark, "deliveries-csv")
    write_delimited(_deliveries(spark, root), output, sep=",")
    return read_delimited(spark, output, DELIVERIES, sep=",")


def collection_snapshots(spark: SparkSession, root: str, snapshot_root: str | None = None, at=None,
                         tables: Sequence[str] = tuple(SNAPSHOT_TABLES)) -> DataFrame:
    """Copy each listed table to ``<root>/<name>_YYYY-MM-DD~HH:MM:SS`` and return the manifest."""
    snapshot_root = snapshot_root or fresh_folder(spark, "snapshots")
    at = to_datetime(at) if at is not None else datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
    return snapshot_tables(spark, {t: read_table(spark, root, t) for t in tables}, snapshot_root, at)


def snapshot_freshness(spark: SparkSession, root: str, expected: Sequence[str] = tuple(SNAPSHOT_TABLES),
                       as_of=None) -> DataFrame:
    """Whether each expected collection has a successful backup since yesterday's midnight.

    ``as_of`` defaults to the latest recorded backup time.
    """
    snaps = read_table(spark, root, "backup_snapshots")
    if as_of is None:
        as_of = scalar(snaps, F.max("snapshot_ts"))
    return kpi.freshness(snaps, list(expected), as_of, ok=F.col("status") == F.lit("ok"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# the stored table each job leaves behind with its default parameters.

ALL_DELIVERIES_SQL = "SELECT * FROM deliveries"

DELIVERIES_WITHOUT_LAST_30_DAYS_SQL = """
WITH b AS (SELECT max(CAST(timestamp_delivered AS DATE)) AS e FROM deliveries)
SELECT d.* FROM deliveries AS d, b WHERE NOT (CAST(d.timestamp_delivered AS DATE) BETWEEN b.e - 29 AND b.e)
"""

UPSERTED_LAST_30_DAYS_SQL = """
WITH c AS (SELECT CAST(max(CAST(timestamp_delivered AS DATE)) - 60 AS TIMESTAMP) AS cutoff FROM deliveries),
target AS (SELECT d.* FROM deliveries AS d, c WHERE d.loaded_at < c.cutoff),
batch AS (SELECT d.* FROM deliveries AS d, c
          WHERE CAST(d.timestamp_delivered AS DATE) BETWEEN CAST(c.cutoff AS DATE) - 30 AND CAST(c.cutoff AS DATE) - 1),
r AS (SELECT min(CAST(timestamp_delivered AS DATE)) AS lo, max(CAST(timestamp_delivered AS DATE)) AS hi FROM batch)
SELECT t.* FROM target AS t, r WHERE r.lo IS NULL OR NOT (CAST(t.timestamp_delivered AS DATE) BETWEEN r.lo AND r.hi)
UNION ALL SELECT * FROM batch
"""

REPLAYED_MONTH_END_RELOADS_SQL = """
WITH months AS (SELECT unnest(generate_series(date_trunc('month', min(timestamp_delivered)),
                                              date_trunc('month', max(timestamp_delivered)), INTERVAL 1 MONTH)) AS m
                FROM deliveries),
batches AS (SELECT months.m, d.* FROM months JOIN deliveries AS d
              ON CAST(d.timestamp_delivered AS DATE) BETWEEN CAST(months.m AS DATE) - 7
                                                        AND CAST(months.m + INTERVAL 1 MONTH AS DATE) - 1
             AND d.loaded_at < months.m + INTERVAL 1 MONTH),
bounds AS (SELECT m, min(CAST(timestamp_delivered AS DATE)) AS lo, max(CAST(timestamp_delivered AS DATE)) AS hi
           FROM batches GROUP BY m),
winner AS (SELECT x.day, max(b.m) AS m
           FROM (SELECT DISTINCT CAST(timestamp_delivered AS DATE) AS day FROM deliveries) AS x
           JOIN bounds AS b ON x.day BETWEEN b.lo AND b.hi GROUP BY x.day)
SELECT bt.delivery_id, bt.timestamp_delivered, bt.delivery_amount, bt.gender, bt.warehouse, bt.loaded_at
FROM batches AS bt JOIN winner AS w ON CAST(bt.timestamp_delivered AS DATE) = w.day AND bt.m = w.m
"""

DELIVERIES_TABLE_COLUMNS_SQL = """
SELECT * FROM (VALUES ('delivery_id', 'bigint', false), ('timestamp_delivered', 'timestamp_ntz', false),
                      ('delivery_amount', 'double', false), ('gender', 'string', false), ('warehouse', 'string', false),
                      ('loaded_at', 'timestamp_ntz', false), ('delivery_day', 'date', true))
       AS t(column_name, data_type, is_partition)
"""

FRESHNESS_OF_DASHBOARD_TABLES_SQL = """
WITH a AS (SELECT CAST(CAST(max(snapshot_ts) AS DATE) - 1 AS TIMESTAMP) AS cutoff FROM backup_snapshots),
names AS (SELECT * FROM (VALUES ('statuses'), ('deliveries'), ('social_metrics'), ('market_documents'),
                                ('chain_blocks'), ('chain_transactions'), ('token_transfers')) AS v(collection)),
latest AS (SELECT collection, max(snapshot_ts) AS latest_snapshot FROM backup_snapshots WHERE status = 'ok' GROUP BY 1)
SELECT n.collection, l.latest_snapshot, coalesce(l.latest_snapshot >= a.cutoff, false) AS fresh
FROM names AS n LEFT JOIN latest AS l USING (collection), a
"""
