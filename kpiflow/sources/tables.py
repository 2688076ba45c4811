"""Explicit schemas of the input tables and a reader that applies them.

Tables live in one folder as ``<name>.parquet``. Reading with a declared
schema keeps types stable across files and lets Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("screen_name", T.StringType()),
])

STATUSES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", USER),
    T.StructField("query", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("timestamp_delivered", T.TimestampNTZType()),
    T.StructField("delivery_amount", T.DoubleType()),
    T.StructField("gender", T.StringType()),
    T.StructField("warehouse", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

SUMMED_METRICS = ["tw_mentions", "tw_emojis_count", "tw_replies_from_followers", "tw_replies_from_following", "tw_reply_hashtags"]
AVERAGED_METRICS = ["tw_positive", "tw_compound", "tw_neutral", "tw_negative", "tw_emojis_positive", "tw_emojis_compound", "tw_emojis_negative"]
SOCIAL_METRIC_SPEC = {**{c: "sum" for c in SUMMED_METRICS}, **{c: "mean" for c in AVERAGED_METRICS}}

SOCIAL_METRICS = T.StructType(
    [T.StructField("metric_ts", T.TimestampNTZType()), T.StructField("topic", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in SUMMED_METRICS]
    + [T.StructField(c, T.DoubleType()) for c in AVERAGED_METRICS]
)

CHAIN_BLOCKS = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("block_timestamp", T.LongType()),
    T.StructField("miner_address", T.StringType()),
    T.StructField("num_transactions", T.IntegerType()),
    T.StructField("nrg_consumed", T.LongType()),
    T.StructField("nrg_limit", T.LongType()),
    T.StructField("approx_nrg_reward", T.DoubleType()),
    T.StructField("block_size", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

CHAIN_TRANSACTIONS = T.StructType([
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_timestamp", T.LongType()),
    T.StructField("transaction_index", T.IntegerType()),
    T.StructField("from_addr", T.StringType()),
    T.StructField("to_addr", T.StringType()),
    T.StructField("approx_value", T.DoubleType()),
    T.StructField("nrg_consumed", T.LongType()),
    T.StructField("nrg_price", T.LongType()),
])

TOKEN_TRANSFERS = T.StructType([
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("transfer_timestamp", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("token_symbol", T.StringType()),
    T.StructField("from_addr", T.StringType()),
    T.StructField("to_addr", T.StringType()),
    T.StructField("approx_value", T.DoubleType()),
])

MARKET_DOCUMENTS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("market", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("pair", T.StringType()),
        T.StructField("exchange", T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("region", T.StringType()),
        ])),
    ])),
    T.StructField("price", T.StructType([
        T.StructField("usd", T.DoubleType()),
        T.StructField("btc", T.DoubleType()),
    ])),
    T.StructField("volume", T.DoubleType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

BACKUP_SNAPSHOTS = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampNTZType()),
    T.StructField("location", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
])

LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

MODIFIERS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

REPLIES = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("in_reply_to_user_id", T.LongType()),
])

FOLLOWS = T.StructType([
    T.StructField("follower_id", T.LongType()),
    T.StructField("followed_id", T.LongType()),
])

LINEITEM = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
    T.StructField("l_tax", T.DoubleType()),
    T.StructField("l_returnflag", T.StringType()),
    T.StructField("l_linestatus", T.StringType()),
    T.StructField("l_shipdate", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "statuses": STATUSES,
    "deliveries": DELIVERIES,
    "social_metrics": SOCIAL_METRICS,
    "chain_blocks": CHAIN_BLOCKS,
    "chain_transactions": CHAIN_TRANSACTIONS,
    "token_transfers": TOKEN_TRANSFERS,
    "market_documents": MARKET_DOCUMENTS,
    "backup_snapshots": BACKUP_SNAPSHOTS,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
    "replies": REPLIES,
    "follows": FOLLOWS,
    "lineitem": LINEITEM,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema, optionally projected."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def read_files(spark: SparkSession, path: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read a folder of ``fmt`` files (parquet, json or csv) holding table ``name`` with its declared schema.

    Archives of fetched statuses or exported documents often arrive as JSON
    lines; a declared schema keeps nested fields typed and skips inference.
    """
    reader = spark.read.schema(SCHEMAS[name]).options(**options)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.json(path)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    raise ValueError(f"unsupported format {fmt!r}")
