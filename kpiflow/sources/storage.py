"""Stored tables partitioned by day: create, drop, append, delete a range and replace a range.

Tables are managed Parquet tables in the session catalog, partitioned by a
date column derived from a time column and sorted by time within files.
Parquet has no row-level delete, so deletes and replacements rewrite whole
day partitions: rows to keep are staged first, then the affected partitions
are dropped or overwritten one by one (dynamic partition overwrite). Inputs
are validated before anything changes; the swap is not atomic across
partitions but every step can simply be run again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.session import fresh_folder

SORT_KEY_PROPERTY = "kpiflow.sort_key"
SOURCE_PROPERTY = "kpiflow.partition_source"


def _q(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a database if it is absent (optionally at a shared location)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_day_partitioned_table(spark: SparkSession, name: str, schema: T.StructType, time_column: str,
                                 partition_column: str = "delivery_day", sort_key: str | None = None) -> DataFrame:
    """Create ``name`` with ``schema`` plus ``partition_column`` (date of ``time_column``) if absent.

    Returns the table's columns: column_name, data_type and is_partition.
    """
    sort_key = sort_key or time_column
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_q(name)} ({cols}, `{partition_column}` date) USING parquet "
        f"PARTITIONED BY (`{partition_column}`) "
        f"TBLPROPERTIES ('{SORT_KEY_PROPERTY}' = '{sort_key}', '{SOURCE_PROPERTY}' = '{time_column}')"
    )
    return describe_columns(spark, name)


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """One row per column of a stored table: name, type name and whether it partitions the table."""
    rows = [(c.name, c.dataType, bool(c.isPartition)) for c in spark.catalog.listColumns(name)]
    return spark.createDataFrame(rows, "column_name string, data_type string, is_partition boolean")


def drop_table(spark: SparkSession, name: str) -> DataFrame:
    """Drop a stored table and its files if it exists; report whether it existed."""
    existed = spark.catalog.tableExists(name)
    spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
    after = spark.catalog.tableExists(name)
    return spark.createDataFrame([(name, existed, after)], "table_name string, existed boolean, exists_after boolean")


def _layout(spark: SparkSession, name: str) -> tuple[list[str], str, str, str]:
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_q(name)}").collect()}
    columns = spark.table(name).columns
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    return columns, parts[0], props[SOURCE_PROPERTY], props.get(SORT_KEY_PROPERTY, props[SOURCE_PROPERTY])


def _prepared(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    columns, part, source, sort_key = _layout(spark, name)
    missing = [c for c in columns if c != part and c not in rows.columns]
    if missing:
        raise ValueError(f"rows lack columns of {name}: {missing}")
    shaped = rows.withColumn(part, F.to_date(source)).select(*columns)
    # Range partitioning on (day, time) gives each task a contiguous stretch of
    # time: a day's rows land in one or a few files, and a busy day is split
    # across tasks instead of falling to one.
    return shaped.repartitionByRange(part, sort_key).sortWithinPartitions(part, sort_key)


def append_rows(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append rows to a stored table, matching columns by name, keeping its partitioning and sort."""
    _prepared(spark, name, rows).write.insertInto(name)


def _overwrite_partitions(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Overwrite only the partitions that ``rows`` touch."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        _prepared(spark, name, rows).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, before)


def _drop_partitions(spark: SparkSession, name: str, part: str, days) -> None:
    for day in days:
        spark.sql(f"ALTER TABLE {_q(name)} DROP IF EXISTS PARTITION (`{part}` = DATE'{day.isoformat()}')")


def _partition_days(spark: SparkSession, name: str) -> list:
    _, part, _, _ = _layout(spark, name)
    return [r[part] for r in spark.table(name).select(part).distinct().collect()]


def range_condition(column: Column, dtype: T.DataType, lo, hi, mode: str | None = None) -> tuple[Column, str]:
    """The rows a range delete removes: whole days for a time column, exact values otherwise."""
    if mode is None:
        mode = "days" if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)) else "values"
    if mode == "days":
        a = F.to_date(F.lit(str(lo)[:10]))
        b = F.to_date(F.lit(str(hi)[:10]))
        return F.to_date(column).between(a, b), mode
    if mode == "values":
        return column.between(F.lit(lo).cast(dtype), F.lit(hi).cast(dtype)), mode
    raise ValueError("mode must be 'days' or 'values'")


def delete_range(spark: SparkSession, name: str, column: str, lo, hi, mode: str | None = None) -> None:
    """Delete the rows of an inclusive range, rewriting only the day partitions that held them."""
    table = spark.table(name)
    if column not in table.columns:
        raise ValueError(f"{name} has no column {column}")
    if lo is None or hi is None:
        raise ValueError("both bounds are required")
    dtype = table.schema[column].dataType
    in_range, mode = range_condition(F.col(column), dtype, lo, hi, mode)
    if mode == "values" and isinstance(lo, (int, float)) and isinstance(hi, (int, float)) and lo > hi:
        return
    if mode == "days" and str(lo)[:10] > str(hi)[:10]:
        return
    _, part, source, _ = _layout(spark, name)
    if mode == "days" and column == source:
        # Whole days of the partitioning column: the affected partitions are
        # known from the catalog and only they are read.
        a, b = date.fromisoformat(str(lo)[:10]), date.fromisoformat(str(hi)[:10])
        affected = [d for d in stored_partitions(spark, name) if d is not None and a <= d <= b]
    else:
        affected = [r[part] for r in table.where(in_range).select(part).distinct().collect()]
    if not affected:
        return
    staging = fresh_folder(spark, "staging")
    survivors = table.where(F.col(part).isin(affected) & ~F.coalesce(in_range, F.lit(False)))
    survivors.drop(part).write.parquet(staging)
    staged = spark.read.parquet(staging)
    kept_days = {r[part] for r in staged.select(F.to_date(_layout(spark, name)[2]).alias(part)).distinct().collect()}
    _drop_partitions(spark, name, part, [d for d in affected if d not in kept_days])
    if kept_days:
        _overwrite_partitions(spark, name, staged)


def replace_day_range(spark: SparkSession, name: str, batch: DataFrame, stage: bool = True) -> tuple | None:
    """Replace every day from the batch's first to last day with the batch's rows.

    Days in that range without batch rows end up empty. An empty batch
    changes nothing. Running it again with the same batch gives the same
    table. The batch is staged first unless ``stage`` is False, which is only
    safe when the batch does not read the table itself. Returns the replaced
    (first, last) day, or None.
    """
    _, part, source, _ = _layout(spark, name)
    if stage:
        folder = fresh_folder(spark, "staging")
        batch.write.parquet(folder)
        batch = spark.read.parquet(folder)
    # The batch's days (one row per day, so bounded by its date span) give both
    # the range to replace and the partitions it refills.
    batch_days = sorted(r["d"] for r in batch.select(F.to_date(source).alias("d")).distinct().collect()
                        if r["d"] is not None)
    if not batch_days:
        return None
    lo, hi = batch_days[0], batch_days[-1]
    stored_days = [d for d in stored_partitions(spark, name) if d is not None and lo <= d <= hi]
    _overwrite_partitions(spark, name, batch)
    keep = set(batch_days)
    _drop_partitions(spark, name, part, [d for d in stored_days if d not in keep])
    return lo, hi


def stored_partitions(spark: SparkSession, name: str) -> list:
    """The day partitions a stored table holds, from the catalog (no data is read)."""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {_q(name)}").collect():
        value = row[0].split("=", 1)[1]
        out.append(None if value == "__HIVE_DEFAULT_PARTITION__" else date.fromisoformat(value))
    return out


def set_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    """Record a value on a stored table (a catalog update; no data is written)."""
    spark.sql(f"ALTER TABLE {_q(name)} SET TBLPROPERTIES ('{key}' = '{value}')")


def get_property(spark: SparkSession, name: str, key: str) -> str | None:
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_q(name)}").collect()}
    return props.get(key)


def read_stored(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A stored table without its partition column (or with the given columns)."""
    table = spark.table(name)
    if columns is None:
        _, part, _, _ = _layout(spark, name)
        columns = [c for c in table.columns if c != part]
    return table.select(*columns)
