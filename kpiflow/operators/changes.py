"""Compare two versions of a table, row by row but without their order, reading only the parts that differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def store_version(df: DataFrame, path: str, part: Column) -> None:
    """Write a version of a table to ``path``: its rows by ``part``, and a digest with one row per part.

    The digest holds the number of rows and two sums of row hashes. They do not depend on the order of the rows and
    differ for different rows, but for a chance of about 1 in 2**128.
    """
    columns = [F.col(c) for c in df.columns]
    df.withColumn("part", part).repartitionByRange("part", *columns[:1]).write.partitionBy("part").parquet(f"{path}/rows")
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")).alias(f"hash_{seed}") for seed in (1, 2)]
    df.groupBy(part.alias("part")).agg(F.count("*").alias("n"), *sums).write.parquet(f"{path}/digest")


def changed_parts(spark: SparkSession, earlier: str, later: str) -> list:
    """Parts whose digests differ between two stored versions."""
    a, b = (spark.read.parquet(f"{path}/digest") for path in (earlier, later))
    # A part that either side lacks, or whose digest differs, is in one difference at least. One value per part.
    return [r["part"] for r in a.exceptAll(b).union(b.exceptAll(a)).select("part").distinct().collect()]


def version_changes(spark: SparkSession, earlier: str, later: str) -> DataFrame:
    """Rows that one stored version holds more often than the other: their columns, change and copies.

    ``change`` says whether the later version has more of them (added) or fewer (removed). Null equals null and NaN
    equals NaN. Parts with equal digests are not read.
    """
    parts = changed_parts(spark, earlier, later)
    wanted = F.col("part").isin([p for p in parts if p is not None]) | (F.col("part").isNull() & F.lit(None in parts))
    old, new = (spark.read.parquet(f"{path}/rows").where(wanted).drop("part") for path in (earlier, later))
    signed = old.withColumn("_n", F.lit(-1)).unionByName(new.withColumn("_n", F.lit(1)))
    counted = signed.groupBy(*old.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return counted.select(*old.columns, F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"), F.abs("_n").alias("copies"))
