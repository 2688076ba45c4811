"""File sinks: delimited text exports that read back unchanged, and table snapshots."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options that make delimited text round-trip exactly: quoting with doubled
# quotes, no whitespace trimming, null written unquoted and the empty string
# quoted, NaN spelled out and times with microseconds.
_DELIMITED_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


_NULL_MARKER = "\u0000null\u0000"


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as delimited text with one header row to a folder that must not exist."""
    df.write.mode("errorifexists").options(**_DELIMITED_OPTIONS).option("sep", sep).option("quoteAll", "false").csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read text written by :func:`write_delimited` with the given schema."""
    opts = dict(_DELIMITED_OPTIONS)
    # A quoted empty field is the empty string; an unquoted empty field is
    # null. The reader reports the latter as its null marker, so the marker
    # is a string that cannot occur in written text.
    opts["emptyValue"] = ""
    opts["nullValue"] = _NULL_MARKER
    return (spark.read.options(**opts).option("sep", sep).option("multiLine", "true")
            .option("mode", "FAILFAST").schema(schema).csv(path))


def snapshot_location(root: str, name: str, at) -> str:
    """``<root>/<name>_YYYY-MM-DD~HH:MM:SS`` for a snapshot taken at ``at``."""
    stamp = at.strftime("%Y-%m-%d~%H:%M:%S")
    return f"{root.rstrip('/')}/{name}_{stamp}"


def snapshot_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, at) -> DataFrame:
    """Copy each table whole to its snapshot folder as Parquet; return a manifest.

    The manifest has one row per table: collection, snapshot_ts, location and
    the number of rows copied (counted from the written copy).
    """
    rows = []
    for name, df in tables.items():
        location = snapshot_location(root, name, at)
        df.write.mode("errorifexists").parquet(location)
        rows.append((name, at, location, spark.read.parquet(location).count()))
    schema = "collection string, snapshot_ts timestamp_ntz, location string, row_count bigint"
    return spark.createDataFrame(rows, schema)
