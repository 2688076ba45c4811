"""Chain jobs: epoch range scans, renamed columns and daily block and transfer series.

Epoch columns mix seconds and milliseconds; values above the size threshold
are milliseconds. Defaults that need a time take the data's own latest time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiflow.functions import times as T
from kpiflow.operators import filters as FL
from kpiflow.operators import resample as R
from kpiflow.operators.sequences import check_rolling_window, rolling_mean_dense
from kpiflow.plans.common import reuse, scalar, to_datetime
from kpiflow.sources.tables import read_table


def chain_epoch_range_scan(spark: SparkSession, root: str, start=None, end=None,
                           table: str = "token_transfers") -> DataFrame:
    """Rows of a chain table in an inclusive instant range on its epoch column, renamed and time-formatted.

    Without bounds the range is the last 30 days up to the table's latest time.
    """
    ts = FL.CHAIN_TIME_COLUMN[table]
    rows = read_table(spark, root, table)
    if end is None:
        end = scalar(rows, F.max(T.normalize_epoch(ts)))
    if start is None:
        start = to_datetime(end) - timedelta(days=30)
    picked = FL.epoch_range(rows, ts, start, end)
    picked = picked.withColumn("_t", T.normalize_epoch(ts)).orderBy("_t")
    picked = picked.withColumn(ts, T.format_seconds("_t")).drop("_t")
    return FL.rename_present(picked, FL.CHAIN_RENAMES[table])


def normalize_epoch_times(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct block epoch value as a UTC time and its day's midnight."""
    xs = read_table(spark, root, "chain_blocks", ["block_timestamp"]).where(F.col("block_timestamp").isNotNull())
    xs = xs.select(F.col("block_timestamp").alias("x")).distinct()
    return xs.select("x", T.normalize_epoch("x").alias("ts"), T.day_start(T.normalize_epoch("x")).alias("day_start"))


def rename_chain_columns(spark: SparkSession, root: str, table: str = "chain_blocks") -> DataFrame:
    """A chain table with its per-table rename map applied."""
    return FL.rename_present(read_table(spark, root, table), FL.CHAIN_RENAMES[table])


def relative_day_strings(spark: SparkSession, root: str, delta: int = -1) -> DataFrame:
    """The 'YYYY-MM-DD' day ``delta`` days from each distinct block time."""
    xs = read_table(spark, root, "chain_blocks", ["block_timestamp"]).where(F.col("block_timestamp").isNotNull())
    xs = xs.select(F.col("block_timestamp").alias("x")).distinct()
    return xs.select("x", T.relative_day(T.normalize_epoch("x"), delta).alias("day"))


def chain_daily_block_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: blocks, transactions, energy, rewards and distinct miners (each block once)."""
    blocks = read_table(spark, root, "chain_blocks", ["block_number", "block_timestamp", "miner_address",
                                                      "num_transactions", "nrg_consumed", "approx_nrg_reward"])
    blocks = blocks.where(F.col("block_timestamp").isNotNull()).dropDuplicates(["block_number"])
    day = F.to_date(T.normalize_epoch("block_timestamp")).alias("day")
    return blocks.groupBy(day).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum("num_transactions").cast("long").alias("transactions"),
        F.sum("nrg_consumed").cast("long").alias("nrg_consumed"),
        R.exact_sum("approx_nrg_reward").alias("nrg_reward"),
        F.count_distinct("miner_address").alias("miners"),
    )


def token_transfer_timeline(spark: SparkSession, root: str, width_seconds: int = 3600) -> DataFrame:
    """Transfers and value per token per bucket on one grid, each token's series gap-filled with 0."""
    rows = read_table(spark, root, "token_transfers", ["token_symbol", "transfer_timestamp", "approx_value"])
    rows = rows.withColumn("_t", T.normalize_epoch("transfer_timestamp")).where(F.col("_t").isNotNull())
    origin = R.origin_of(rows, "_t")
    if origin is None:
        return rows.select("token_symbol", F.col("_t").alias("bucket_start"), F.lit(0).cast("long").alias("transfers"),
                           F.col("approx_value").alias("value")).limit(0)
    out = R.resample_fixed(rows, "_t", width_seconds,
                           [F.count(F.lit(1)).alias("transfers"), R.exact_sum("approx_value").alias("value")],
                           origin, by=["token_symbol"], fill={"transfers": 0, "value": 0.0})
    return out.select("token_symbol", "bucket_start", F.col("transfers").cast("long").alias("transfers"), "value")


def transaction_rolling_volume(spark: SparkSession, root: str, window: int = 7) -> DataFrame:
    """Distinct transactions per UTC day, empty days included, with a trailing rolling mean."""
    check_rolling_window(window)
    rows = read_table(spark, root, "chain_transactions", ["transaction_hash", "block_timestamp"])
    once = rows.dropDuplicates(["transaction_hash"])
    # One row per day, read again for the first day and the grid.
    rows = reuse(once.groupBy(T.day_start(T.normalize_epoch("block_timestamp")).alias("_t"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    origin = R.origin_of(rows, "_t")
    if origin is None:
        return rows.select(F.to_date("_t").alias("day"), F.lit(0).cast("long").alias("transactions"),
                           F.lit(None).cast("double").alias("rolling_mean")).limit(0)
    daily = R.resample_fixed(rows, "_t", 86400, [F.sum("_n").alias("transactions")], origin,
                             fill={"transactions": 0}, keep_index=True)
    rolled = rolling_mean_dense(daily, [], "bucket_index", "transactions", window)
    return rolled.select(F.to_date("bucket_start").alias("day"), F.col("transactions").cast("long").alias("transactions"),
                         "rolling_mean")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return with their default parameters.


def _seconds_sql(x: str) -> str:
    return f"(CASE WHEN {x} > 16307632000 THEN {x} // 1000 ELSE {x} END)"


def _time_sql(x: str) -> str:
    return f"(TIMESTAMP '1970-01-01 00:00:00' + to_seconds({_seconds_sql(x)}))"


NORMALIZE_EPOCH_TIMES_SQL = f"""
SELECT x, {_time_sql('x')} AS ts, date_trunc('day', {_time_sql('x')}) AS day_start
FROM (SELECT DISTINCT block_timestamp AS x FROM chain_blocks WHERE block_timestamp IS NOT NULL)
"""

RELATIVE_DAY_STRINGS_SQL = f"""
SELECT x, strftime(CAST({_time_sql('x')} AS DATE) - 1, '%Y-%m-%d') AS day
FROM (SELECT DISTINCT block_timestamp AS x FROM chain_blocks WHERE block_timestamp IS NOT NULL)
"""

RENAMED_CHAIN_BLOCKS_SQL = """
SELECT block_number, block_timestamp, miner_address, num_transactions, nrg_consumed AS block_nrg_consumed, nrg_limit,
       approx_nrg_reward AS nrg_reward, block_size, year AS block_year, month AS block_month, day AS block_day
FROM chain_blocks
"""

CHAIN_DAILY_BLOCK_KPIS_SQL = f"""
WITH b AS (SELECT DISTINCT ON (block_number) * FROM chain_blocks WHERE block_timestamp IS NOT NULL)
SELECT CAST({_time_sql('block_timestamp')} AS DATE) AS day, count(*) AS blocks,
       CAST(sum(num_transactions) AS BIGINT) AS transactions, CAST(sum(nrg_consumed) AS BIGINT) AS nrg_consumed,
       CAST(sum(CAST(CASE WHEN isnan(approx_nrg_reward) THEN NULL ELSE approx_nrg_reward END AS DECIMAL(38,10))) AS DOUBLE) AS nrg_reward,
       count(DISTINCT miner_address) AS miners
FROM b GROUP BY 1
"""

TRANSFERS_LAST_30_DAYS_SQL = f"""
WITH t AS (SELECT *, {_seconds_sql('transfer_timestamp')} AS s FROM token_transfers),
b AS (SELECT max(s) AS hi FROM t)
SELECT transaction_hash, strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(s), '%Y-%m-%d %H:%M:%S') AS block_timestamp,
       block_number, token_symbol, from_addr, to_addr, approx_value AS value
FROM t, b WHERE s BETWEEN hi - 30 * 86400 AND hi
"""

HOURLY_TRANSFER_TIMELINE_SQL = f"""
WITH t AS (SELECT token_symbol, {_time_sql('transfer_timestamp')} AS ts,
                  CASE WHEN isnan(approx_value) THEN NULL ELSE approx_value END AS v FROM token_transfers),
o AS (SELECT date_trunc('day', min(ts)) AS origin FROM t),
b AS (SELECT token_symbol, date_diff('microsecond', origin, ts) // 3600000000 AS k, v FROM t, o),
agg AS (SELECT token_symbol, k, count(*) AS n, sum(CAST(v AS DECIMAL(38,10))) AS s FROM b GROUP BY ALL),
grid AS (SELECT token_symbol, unnest(generate_series(min(k), max(k))) AS k FROM agg GROUP BY token_symbol)
SELECT g.token_symbol, o.origin + to_seconds(g.k * 3600) AS bucket_start, coalesce(a.n, 0) AS transfers,
       coalesce(CAST(a.s AS DOUBLE), 0.0) AS value
FROM grid AS g LEFT JOIN agg AS a USING (token_symbol, k), o
"""

DAILY_TRANSACTIONS_ROLLING_SQL = f"""
WITH once AS (SELECT DISTINCT ON (transaction_hash) transaction_hash, block_timestamp FROM chain_transactions),
daily AS (SELECT CAST({_time_sql('block_timestamp')} AS DATE) AS day, count(*) AS n FROM once GROUP BY 1),
grid AS (SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
f AS (SELECT g.day, coalesce(d.n, 0) AS transactions FROM grid AS g LEFT JOIN daily AS d USING (day))
SELECT day, transactions,
       CASE WHEN count(*) OVER w = 7 THEN CAST(sum(transactions) OVER w AS DOUBLE) / 7 END AS rolling_mean
FROM f WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def top_miners(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` miners with the most blocks: blocks, share of all blocks and rewards, ranked from 1.

    Each block number counts once; ties rank by address. A top-N report, so
    the limit is the point of the query.
    """
    blocks = read_table(spark, root, "chain_blocks", ["block_number", "miner_address", "approx_nrg_reward"])
    blocks = blocks.dropDuplicates(["block_number"])
    per_miner = blocks.groupBy("miner_address").agg(F.count(F.lit(1)).alias("blocks"),
                                                   R.exact_sum("approx_nrg_reward").alias("nrg_reward"))
    total = scalar(blocks, F.count(F.lit(1)))
    top = per_miner.orderBy(F.desc("blocks"), F.asc("miner_address")).limit(int(n))
    # At most n rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("blocks"), F.asc("miner_address"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "miner_address", "blocks",
                         (F.col("blocks") / F.lit(float(max(total, 1)))).alias("share"), "nrg_reward")


TOP_20_MINERS_SQL = """
WITH b AS (SELECT DISTINCT ON (block_number) * FROM chain_blocks),
m AS (SELECT miner_address, count(*) AS blocks,
             CAST(sum(CAST(CASE WHEN isnan(approx_nrg_reward) THEN NULL ELSE approx_nrg_reward END AS DECIMAL(38,10))) AS DOUBLE) AS nrg_reward
      FROM b GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY blocks DESC, miner_address) AS INTEGER) AS rank, miner_address, blocks,
       blocks / (SELECT count(*) FROM b) AS share, nrg_reward
FROM m ORDER BY blocks DESC, miner_address LIMIT 20
"""
