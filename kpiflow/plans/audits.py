"""Audits and stored summaries: what changed between snapshots, circular transfers, gap quantiles for any days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.functions import numbers as N
from kpiflow.functions import times as T
from kpiflow.operators import changes, graphs
from kpiflow.plans.common import reuse, scalar, to_date, to_datetime
from kpiflow.plans.messages import arrival_gaps
from kpiflow.session import fresh_folder
from kpiflow.sources.tables import read_table

#: Accuracy of the stored quantile sketches: a rank error of about 0.4%, however many are merged.
SKETCH_SIZE = 800


def snapshot_changes(spark: SparkSession, root: str, earlier="2020-06-30 00:00:00", later="2020-07-31 00:00:00", days: int = 365) -> DataFrame:
    """Deliveries added and removed between two snapshots of the last ``days`` days.

    A snapshot taken at an instant holds the rows loaded by then. Both are stored by month of delivery with a digest
    per month; months with equal digests are not read again.
    """
    deliveries, folder = read_table(spark, root, "deliveries"), fresh_folder(spark, "versions")
    for name, at in (("earlier", to_datetime(earlier)), ("later", to_datetime(later))):
        held = (F.col("loaded_at") <= F.lit(at).cast("timestamp_ntz")) & (
            F.col("timestamp_delivered") > F.lit(at - timedelta(days=days)).cast("timestamp_ntz"))
        changes.store_version(deliveries.where(held), f"{folder}/{name}", F.date_format("timestamp_delivered", "yyyy-MM"))
    return changes.version_changes(spark, f"{folder}/earlier", f"{folder}/later")


def circular_transfers(spark: SparkSession, root: str, first_day=None, last_day=None) -> DataFrame:
    """Tokens sent in a circle between three addresses on the given UTC days, a sign of faked trading volume.

    One row per circle and direction, from its smallest address on, with the transfers on its three legs and their
    summed value.
    """
    transfers = read_table(spark, root, "token_transfers", ["token_symbol", "from_addr", "to_addr", "transfer_timestamp", "approx_value"])
    day = F.to_date(T.normalize_epoch("transfer_timestamp"))
    if first_day is not None:
        transfers = transfers.where(day >= F.lit(to_date(first_day)))
    if last_day is not None:
        transfers = transfers.where(day <= F.lit(to_date(last_day)))
    value = F.coalesce(N.clean(F.col("approx_value")), F.lit(0.0))
    legs = transfers.groupBy("token_symbol", F.col("from_addr").alias("source"), F.col("to_addr").alias("target")).agg(
        F.count("*").alias("transfers"), F.sum(value).alias("value"))
    return graphs.circles_of_three(legs, "token_symbol", ["transfers", "value"]).select(
        "token_symbol", *[F.col(f"node_{i}").alias(f"address_{i}") for i in (1, 2, 3)], "transfers", "value")


def store_gap_summaries(spark: SparkSession, root: str, path: str) -> None:
    """Write one row per UTC day to ``path``: its number of gaps between statuses and a sketch of their lengths."""
    sketch = F.kll_sketch_agg_double("gap_seconds", SKETCH_SIZE)
    (arrival_gaps(spark, root).groupBy(F.to_date("created_utc").alias("day"))
     .agg(F.count("*").alias("n_gaps"), sketch.alias("sketch")).write.parquet(path))


def gap_quantiles(summaries: DataFrame, ranges: Sequence[tuple]) -> DataFrame:
    """Gap quantiles for ranges of days (both ends included), from the stored summaries alone."""
    spark = summaries.sparkSession
    asked = spark.createDataFrame(sorted({(to_date(a), to_date(b)) for a, b in ranges}), "first_day date, last_day date")
    # One row per day of each range; a range whose ends are swapped has none.
    days = asked.where("first_day <= last_day").withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = days.join(summaries, "day").groupBy("first_day", "last_day").agg(
        F.sum("n_gaps").alias("n_gaps"), F.kll_merge_agg_double("sketch").alias("sketch"))
    found = asked.join(merged, ["first_day", "last_day"], "left")
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(100 * q)}") for q in (0.5, 0.9, 0.99)]
    return found.select("first_day", "last_day", F.coalesce("n_gaps", F.lit(0)).alias("n_gaps"), *quantiles)


def gap_quantile_store(spark: SparkSession, root: str, ranges: Sequence[tuple] | None = None, store: str | None = None) -> DataFrame:
    """Median, 90th and 99th percentile of the gaps between statuses for any ranges of days, within 1% in rank.

    ``store`` names summaries written before; without it they are written first. The ranges default to the last 1,
    30 and 365 days.
    """
    if store is None:
        store = fresh_folder(spark, "gap-summaries")
        store_gap_summaries(spark, root, store)
    summaries = spark.read.parquet(store)
    if ranges is None:
        last = scalar(summaries, F.max("day"))
        ranges = [(last - timedelta(days=n - 1), last) for n in (1, 30, 365)] if last else []
    return gap_quantiles(summaries, ranges)


# Reference SQL (DuckDB, tables registered as views under their names).

DELIVERIES_CHANGED_IN_JULY_SQL = """
WITH held AS (SELECT -1 AS n, * FROM deliveries WHERE loaded_at <= TIMESTAMP '2020-06-30' AND timestamp_delivered > TIMESTAMP '2020-06-30' - INTERVAL 365 DAY
              UNION ALL
              SELECT 1, * FROM deliveries WHERE loaded_at <= TIMESTAMP '2020-07-31' AND timestamp_delivered > TIMESTAMP '2020-07-31' - INTERVAL 365 DAY)
SELECT * EXCLUDE (n), CASE WHEN sum(n) > 0 THEN 'added' ELSE 'removed' END AS change, CAST(abs(sum(n)) AS BIGINT) AS copies
FROM held GROUP BY ALL HAVING sum(n) <> 0
"""

CIRCULAR_TRANSFERS_SQL = """
WITH legs AS (SELECT token_symbol AS k, from_addr AS s, to_addr AS t, count(*) AS n,
                     sum(CASE WHEN approx_value IS NULL OR isnan(approx_value) THEN 0 ELSE approx_value END) AS v
              FROM token_transfers WHERE from_addr <> to_addr GROUP BY ALL)
SELECT a.k AS token_symbol, a.s AS address_1, b.s AS address_2, c.s AS address_3, a.n + b.n + c.n AS transfers, a.v + b.v + c.v AS value
FROM legs AS a JOIN legs AS b ON a.k = b.k AND a.t = b.s JOIN legs AS c ON b.k = c.k AND b.t = c.s AND c.t = a.s
WHERE a.s < b.s AND a.s < c.s
"""
