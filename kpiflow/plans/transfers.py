"""Token transfer jobs: daily volume in US dollars and running balances of every address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiflow.functions import numbers as N
from kpiflow.functions import times as T
from kpiflow.plans.common import reuse
from kpiflow.sources.tables import read_table

BLOCK_SECONDS = 3600


def market_prices(documents: DataFrame) -> DataFrame:
    """The newest US dollar price of each token known at a whole second: token_symbol, second, price.

    The token is the part of the market's pair before the first '/'. Of equal times the largest ``_id`` wins.
    """
    known = documents.select(F.substring_index("market.pair", "/", 1).alias("token_symbol"), "timestamp", "_id",
                             N.clean(F.col("price.usd")).alias("price"))
    # A price observed within a second is known from the next whole second on.
    second = F.ceil(T.ntz_to_epoch_micros("timestamp") / F.lit(1_000_000)).cast("long")
    return (known.where("token_symbol IS NOT NULL AND price IS NOT NULL").groupBy("token_symbol", second.alias("second"))
            .agg(F.max_by("price", F.struct("timestamp", "_id")).alias("price")))


def with_latest_price(seconds: DataFrame, prices: DataFrame) -> DataFrame:
    """Add to rows of (token_symbol, second) the latest price at or before that second, null if there is none.

    Both inputs have one row per token and second, so an hour of a token is a
    bounded piece of work however busy the token is. The last price of earlier
    hours comes from a table with one row per token and hour.
    """
    hour = F.floor(F.col("second") / BLOCK_SECONDS).alias("_hour")
    asked = seconds.withColumn("_asked", F.lit(True))
    rows = reuse(asked.unionByName(prices, allowMissingColumns=True).select("*", hour))
    earlier = Window.partitionBy("token_symbol").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    last_in_hour = F.max_by("price", F.when(F.col("price").isNotNull(), F.col("second")))
    carried = (rows.groupBy("token_symbol", "_hour").agg(last_in_hour.alias("_last"))
               .select("token_symbol", "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_carried")))
    within = Window.partitionBy("token_symbol", "_hour").orderBy("second", F.col("price").isNull())
    found = rows.withColumn("price", F.last("price", ignorenulls=True).over(
        within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (found.where("_asked").join(carried, ["token_symbol", "_hour"])
            .withColumn("price", F.coalesce("price", "_carried")).drop("_asked", "_hour", "_carried"))


def token_usd_volume(spark: SparkSession, root: str) -> DataFrame:
    """Transfers per token and UTC day, how many could be priced, and their value in US dollars.

    Each transfer is valued at the latest market price known at its time; days
    without a priced transfer have a volume of 0.
    """
    transfers = read_table(spark, root, "token_transfers", ["token_symbol", "transfer_timestamp", "approx_value"])
    value = N.clean(F.col("approx_value"))
    seconds = transfers.groupBy("token_symbol", T.epoch_to_seconds("transfer_timestamp").alias("second")).agg(
        F.count(F.lit(1)).alias("transfers"), F.count(value).alias("valued"), F.sum(value).alias("value"))
    prices = market_prices(read_table(spark, root, "market_documents", ["_id", "timestamp", "market", "price"]))
    priced = with_latest_price(seconds, prices)
    return priced.groupBy("token_symbol", F.to_date(T.seconds_to_ntz("second")).alias("day")).agg(
        F.sum("transfers").alias("transfers"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("valued")).otherwise(0)).alias("priced_transfers"),
        F.coalesce(F.sum(F.col("value") * F.col("price")), F.lit(0.0)).alias("usd_volume"))


def token_holder_balances(spark: SparkSession, root: str) -> DataFrame:
    """What every address received, sent and held of every token on each UTC day on which it moved.

    Balances start at 0 before the first transfer in the table, so they may be
    negative. A missing value counts as 0. Sums run on decimals: a token's
    balances add up to 0.
    """
    transfers = read_table(spark, root, "token_transfers",
                           ["token_symbol", "transfer_timestamp", "from_addr", "to_addr", "approx_value"])
    value = F.coalesce(N.clean(F.col("approx_value")).cast("decimal(38,10)"), F.lit(0).cast("decimal(38,10)"))
    sides = F.explode(F.array(
        F.struct(F.col("to_addr").alias("address"), F.lit(True).alias("incoming")),
        F.struct(F.col("from_addr").alias("address"), F.lit(False).alias("incoming"))))
    moves = (transfers.select("token_symbol", F.to_date(T.normalize_epoch("transfer_timestamp")).alias("day"),
                              value.alias("value"), sides.alias("side"))
             .select("token_symbol", "side.address", "day", "value", "side.incoming").where("address IS NOT NULL"))
    nothing = F.lit(0).cast("decimal(38,10)")
    daily = moves.groupBy("token_symbol", "address", "day").agg(
        F.sum(F.when(F.col("incoming"), F.col("value")).otherwise(nothing)).alias("received"),
        F.sum(F.when(F.col("incoming"), nothing).otherwise(F.col("value"))).alias("sent"),
        F.sum(F.when(F.col("incoming"), F.col("value")).otherwise(-F.col("value"))).alias("change"))
    # One row per day at most, so the history of a busy address stays small.
    so_far = Window.partitionBy("token_symbol", "address").orderBy("day")
    return daily.select("token_symbol", "address", "day", *[
        F.round(c, 6).cast("double").alias(name)
        for c, name in ((F.col("received"), "received"), (F.col("sent"), "sent"), (F.sum("change").over(so_far), "balance"))])


# Reference SQL (DuckDB, tables registered as views under their names).

_TRANSFERS_SQL = """
t AS (SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CASE WHEN transfer_timestamp > 16307632000
                  THEN transfer_timestamp // 1000 ELSE transfer_timestamp END) AS ts,
             CASE WHEN isnan(approx_value) THEN NULL ELSE approx_value END AS v
      FROM token_transfers)"""

DAILY_USD_VOLUME_SQL = f"""
WITH {_TRANSFERS_SQL},
prices AS (SELECT split_part(market.pair, '/', 1) AS token, timestamp AS known, price.usd AS usd FROM market_documents
           WHERE price.usd IS NOT NULL AND NOT isnan(price.usd)
           QUALIFY row_number() OVER (PARTITION BY token, known ORDER BY _id DESC) = 1)
SELECT token_symbol, CAST(ts AS DATE) AS day, count(*) AS transfers, count(v * usd) AS priced_transfers,
       coalesce(sum(v * usd), 0.0) AS usd_volume
FROM t ASOF LEFT JOIN prices ON t.token_symbol = prices.token AND t.ts >= prices.known
GROUP BY ALL
"""

HOLDER_BALANCES_SQL = f"""
WITH {_TRANSFERS_SQL},
moves AS (SELECT token_symbol, to_addr AS address, CAST(ts AS DATE) AS day, coalesce(CAST(v AS DECIMAL(38,10)), 0) AS i, 0 AS o FROM t
          UNION ALL
          SELECT token_symbol, from_addr, CAST(ts AS DATE), 0, coalesce(CAST(v AS DECIMAL(38,10)), 0) FROM t),
daily AS (SELECT token_symbol, address, day, sum(i) AS i, sum(o) AS o FROM moves WHERE address IS NOT NULL GROUP BY ALL)
SELECT token_symbol, address, day, CAST(round(i, 6) AS DOUBLE) AS received, CAST(round(o, 6) AS DOUBLE) AS sent,
       CAST(round(sum(i - o) OVER (PARTITION BY token_symbol, address ORDER BY day), 6) AS DOUBLE) AS balance
FROM daily
"""
