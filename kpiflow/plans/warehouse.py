"""Chain warehouse jobs: transactions beside their blocks, and how addresses come and go from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiflow.functions import times as T
from kpiflow.plans.common import reuse
from kpiflow.session import fresh_folder
from kpiflow.sources.tables import read_table

BLOCK_DAY = ["block_year", "block_month", "block_day"]


def store_block_transactions(transactions: DataFrame, blocks: DataFrame, path: str) -> DataFrame:
    """Write every transaction beside its block's fields to ``path``/transactions, split by block day, and read it back.

    Transactions whose block is not in ``blocks`` go to ``path``/without_block, so that they can be joined once the
    block arrives. Repeated hashes and block numbers count once. ``block_complete`` tells whether all transactions
    that a block announces are there.
    """
    # Read three times: to count each block's transactions, to join them, and to set aside the rest.
    once = reuse(transactions.dropDuplicates(["transaction_hash"]))
    present = once.groupBy("block_number").agg(F.count("*").alias("_present"))
    known = blocks.dropDuplicates(["block_number"]).select(
        "block_number", "miner_address", "num_transactions", F.col("nrg_consumed").alias("block_nrg_consumed"), "nrg_limit",
        F.col("approx_nrg_reward").alias("nrg_reward"), "block_size", F.col("year").alias("block_year"),
        F.col("month").alias("block_month"), F.col("day").alias("block_day"))
    known = known.join(present, "block_number").withColumn(
        "block_complete", F.coalesce(F.col("num_transactions") == F.col("_present"), F.lit(False))).drop("_present")
    moved = once.select("transaction_hash", "block_number", T.normalize_epoch("block_timestamp").alias("block_time"),
                        "transaction_index", "from_addr", "to_addr", F.col("approx_value").alias("value"),
                        F.col("nrg_consumed").alias("transaction_nrg_consumed"), "nrg_price")
    rows = moved.join(known, "block_number").select(*moved.columns, *[c for c in known.columns if c != "block_number"])
    # Ranges give a day few files, and a busy day several tasks.
    rows.repartitionByRange(*BLOCK_DAY, "transaction_hash").write.partitionBy(*BLOCK_DAY).parquet(f"{path}/transactions")
    once.join(known.select("block_number"), "block_number", "left_anti").write.parquet(f"{path}/without_block")
    # The schema is given, so that an empty warehouse can be read too.
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/transactions").select(*rows.columns)


def block_tx_warehouse(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every transaction beside its block's fields, read from the stored warehouse (default: a new folder)."""
    return store_block_transactions(read_table(spark, root, "chain_transactions"), read_table(spark, root, "chain_blocks"),
                                    path or fresh_folder(spark, "block_transactions"))


def _month_start(number) -> F.Column:
    """The first day of a month counted from January of year 0."""
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def address_churn(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Per UTC month: sending addresses that are active, new, retained, returned, and churned since the month before.

    The churned addresses themselves are written to ``path`` (default: a new folder), one part per month. An
    address has one row per active month, however many transactions it sends.
    """
    path = path or fresh_folder(spark, "churned_addresses")
    time = T.normalize_epoch("block_timestamp")
    number = (F.year(time) * 12 + F.month(time) - 1).alias("number")
    active = read_table(spark, root, "chain_transactions", ["from_addr", "block_timestamp"]).select(
        F.col("from_addr").alias("address"), number).where("address IS NOT NULL AND number IS NOT NULL").distinct()
    history = Window.partitionBy("address").orderBy("number")
    active = reuse(active.select("*", F.lag("number").over(history).alias("before"), F.lead("number").over(history).alias("after")))
    span = active.agg(F.min("number").alias("first"), F.max("number").alias("last")).first()
    lost = (active.where((F.coalesce("after", F.lit(0)) != F.col("number") + 1) & (F.col("number") < F.lit(span["last"])))
            .select("address", _month_start(F.col("number") + 1).alias("month")))
    lost.repartitionByRange("month", "address").write.partitionBy("month").parquet(path)
    gap = F.col("number") - F.col("before")
    counts = active.groupBy(_month_start(F.col("number")).alias("month")).agg(
        F.count("*").alias("active"), F.count_if(F.col("before").isNull()).alias("new"),
        F.count_if(gap == 1).alias("retained"), F.count_if(gap > 1).alias("returned"))
    churned = lost.groupBy("month").agg(F.count("*").alias("churned"))
    months = spark.range(span["first"] or 0, (span["last"] or -1) + 1).select(_month_start(F.col("id")).alias("month"))
    return months.join(counts, "month", "left").join(churned, "month", "left").na.fill(0)


# Reference SQL (DuckDB, tables registered as views under their names).

_TIME_SQL = ("(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CASE WHEN block_timestamp > 16307632000 "
             "THEN block_timestamp // 1000 ELSE block_timestamp END))")

BLOCK_TRANSACTIONS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (transaction_hash) *, {_TIME_SQL} AS block_time FROM chain_transactions),
b AS (SELECT DISTINCT ON (block_number) * FROM chain_blocks),
n AS (SELECT block_number, count(*) AS present FROM t GROUP BY 1)
SELECT transaction_hash, t.block_number, block_time, transaction_index, from_addr, to_addr, approx_value AS value,
       t.nrg_consumed AS transaction_nrg_consumed, nrg_price, miner_address, num_transactions,
       b.nrg_consumed AS block_nrg_consumed, nrg_limit, approx_nrg_reward AS nrg_reward, block_size,
       b.year AS block_year, b.month AS block_month, b.day AS block_day, num_transactions = present AS block_complete
FROM t JOIN b USING (block_number) JOIN n USING (block_number)
"""

ADDRESS_CHURN_SQL = f"""
WITH a AS (SELECT DISTINCT from_addr, CAST(date_trunc('month', {_TIME_SQL}) AS DATE) AS month FROM chain_transactions),
months AS (SELECT CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP), CAST(max(month) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month FROM a),
firsts AS (SELECT from_addr, min(month) AS first FROM a GROUP BY 1),
now AS (SELECT a.month, count(*) AS active, count(*) FILTER (first = a.month) AS new, count(p.month) AS retained
        FROM a JOIN firsts USING (from_addr)
        LEFT JOIN a AS p ON p.from_addr = a.from_addr AND p.month = a.month - INTERVAL 1 MONTH GROUP BY 1)
SELECT m.month, coalesce(n.active, 0) AS active, coalesce(n.new, 0) AS new, coalesce(n.retained, 0) AS retained,
       coalesce(n.active - n.new - n.retained, 0) AS returned, coalesce(b.active, 0) - coalesce(n.retained, 0) AS churned
FROM months AS m LEFT JOIN now AS n USING (month) LEFT JOIN now AS b ON b.month = m.month - INTERVAL 1 MONTH
"""
