"""Returned goods settled against the deliveries they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.operators.settle import settle_oldest_first
from kpiflow.sources.tables import read_table


def returns_to_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Which earlier deliveries each return (a negative amount) uses up, oldest first, per warehouse.

    Copies of a delivery count once; amounts are rounded to two places, those without a finite value are left
    out. Units that a return finds no stock for give a row without a delivery.
    """
    rows = read_table(spark, root, "deliveries", ["delivery_id", "warehouse", "timestamp_delivered", "delivery_amount"])
    rows = rows.dropDuplicates(["delivery_id"]).withColumn("amount", F.col("delivery_amount").try_cast("decimal(28,2)"))
    settled = settle_oldest_first(rows.where("amount <> 0").select("warehouse", "timestamp_delivered", F.col("delivery_id").alias("id"), "amount"),
                                  ["warehouse"], ["timestamp_delivered", "id"])
    return settled.select(F.col("taker").alias("return_id"), F.col("giver").alias("delivery_id"), "warehouse",
                          F.col("amount").cast("double").alias("amount"))


# Reference SQL (DuckDB, tables registered as views under their names).

RETURNS_SETTLED_OLDEST_FIRST_SQL = """
WITH once AS (SELECT DISTINCT ON (delivery_id) delivery_id AS id, warehouse, timestamp_delivered AS t,
                     CASE WHEN isfinite(delivery_amount) THEN CAST(delivery_amount AS DECIMAL(28,2)) END AS a FROM deliveries),
summed AS (SELECT *, sum(greatest(a, 0)) OVER w AS stock, sum(greatest(-a, 0)) OVER w AS wanted FROM once WHERE a <> 0
           WINDOW w AS (PARTITION BY warehouse ORDER BY t, id)),
given AS (SELECT id, warehouse, stock - a AS b, stock AS e FROM summed WHERE a > 0),
ends AS (SELECT *, wanted + least(0, min(stock - wanted) OVER (PARTITION BY warehouse ORDER BY t, id)) AS e FROM summed WHERE a < 0),
taken AS (SELECT *, coalesce(lag(e) OVER (PARTITION BY warehouse ORDER BY t, id), 0) AS b FROM ends)
SELECT t.id AS return_id, g.id AS delivery_id, t.warehouse, CAST(least(t.e, g.e) - greatest(t.b, g.b) AS DOUBLE) AS amount
FROM taken AS t JOIN given AS g ON t.warehouse = g.warehouse AND t.b < g.e AND g.b < t.e
UNION ALL
SELECT id, NULL, warehouse, CAST(-a - (e - b) AS DOUBLE) FROM taken WHERE -a > e - b
"""
