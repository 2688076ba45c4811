"""Stream sources and sinks shared by the incremental jobs.

Sources are folders of Parquet files read with a declared schema; a file
name pattern picks the files of one table. Every job runs with
``availableNow``: it processes what is there, in as many micro-batches as
``max_files_per_trigger`` asks for, commits its progress to the checkpoint and
stops. Running it again picks up only new files.

Sinks written from ``foreachBatch`` put each micro-batch in its own folder
``batch_id=<n>`` and overwrite that folder if the batch is replayed after a
failure, so a replay never doubles rows. Where later batches look back at
earlier ones, a folder per day holds these, so that only the days asked for
are listed and read.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.functions import times as TX


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files in ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def table_files(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file name pattern that stream a table of ``root``, be it one file or a folder of part files."""
    path = f"{root}/{name}.parquet"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path, "*.parquet") if files.getFileStatus(hadoop_path).isDirectory() else (root, f"{name}.parquet")


def event_time(ntz) -> Column:
    """An instant (``TIMESTAMP``) for a naive UTC time, as watermarks require."""
    col = F.col(ntz) if isinstance(ntz, str) else ntz
    return F.timestamp_micros(TX.ntz_to_epoch_micros(col))


def run_to_end(writer) -> None:
    """Start a stream writer with ``availableNow``, wait until it has processed everything, raise on failure."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ensure_batch_sink(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty batch-folder sink with ``schema`` (plus ``batch_id``) unless it exists."""
    empty = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("long")).limit(0)
    empty.write.mode("ignore").partitionBy("batch_id").parquet(path)


def read_batch_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every committed batch folder of a sink, with its ``batch_id``."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


def write_days(df: DataFrame, path: str, batch_id: int, day: Column, *order: str) -> None:
    """Write one micro-batch below a folder per ``day``, replacing an earlier attempt.

    Rows are dealt by day and ``order``, so a day gets few files and a busy one still spreads over several tasks.
    """
    rows = df.withColumns({"day": day, "batch_id": F.lit(int(batch_id))})
    (rows.repartitionByRange("day", *order).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(path))


def read_days(spark: SparkSession, path: str, schema: T.StructType, first: date, last: date, before_batch: int) -> DataFrame:
    """Rows that batches before ``before_batch`` wrote for the days ``first`` to ``last``."""
    days = [f"{path}/day={first + timedelta(days=i)}" for i in range((last - first).days + 1)]
    files = spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [d for d in days if files.exists(spark._jvm.org.apache.hadoop.fs.Path(d))]
    if not found:
        return spark.createDataFrame([], schema)
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(full).option("basePath", path).parquet(*found)
    return rows.where(F.col("batch_id") < before_batch).select(*schema.names)


def batch_writer(fn: Callable[[DataFrame, int], None]):
    """Adapter so ``foreachBatch`` handlers receive an int batch id."""
    def handle(batch: DataFrame, batch_id) -> None:
        fn(batch, int(batch_id))
    return handle
