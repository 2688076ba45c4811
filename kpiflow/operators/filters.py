"""Projection, range, rename, fill and flatten operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.functions import times as TX

# Per-table rename maps that give the chain tables common column names.
CHAIN_RENAMES: dict[str, dict[str, str]] = {
    "token_transfers": {"transfer_timestamp": "block_timestamp", "approx_value": "value"},
    "internal_transfer": {"approx_value": "value"},
    "chain_blocks": {"nrg_consumed": "block_nrg_consumed", "month": "block_month", "day": "block_day",
                     "year": "block_year", "approx_nrg_reward": "nrg_reward"},
    "chain_transactions": {"nrg_consumed": "transaction_nrg_consumed", "approx_value": "value"},
}
# The epoch column each chain table is filtered and ordered on.
CHAIN_TIME_COLUMN = {"token_transfers": "transfer_timestamp", "chain_blocks": "block_timestamp",
                     "chain_transactions": "block_timestamp"}


def select_columns(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Project the listed columns; an empty or missing list keeps all."""
    return df.select(*columns) if columns else df


def rename_present(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Apply a rename map to the columns that exist."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def instant_range(df: DataFrame, ts: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= ts <= end`` (either bound optional)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= F.lit(str(start)).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col(ts) <= F.lit(str(end)).cast("timestamp_ntz"))
    return df.where(cond)


def day_range(df: DataFrame, ts: str, start, end, pad_days: int = 0) -> DataFrame:
    """Rows whose date of ``ts`` lies in ``[start, end + pad_days]``; a start after the end becomes the end.

    The bounds are written as a range on ``ts`` itself so the scan can skip
    files and row groups.
    """
    s = F.to_date(F.lit(str(start)[:10]))
    e = F.to_date(F.lit(str(end)[:10]))
    s = F.least(s, e)
    last = F.date_add(e, int(pad_days) + 1).cast("timestamp_ntz")
    return df.where((F.col(ts) >= s.cast("timestamp_ntz")) & (F.col(ts) < last))


def epoch_range(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows whose epoch value (seconds, or milliseconds above the size threshold) lies in ``[start, end]``.

    Bounds are instants truncated to whole seconds; a start after the end
    becomes the end. The predicate is stated on the raw integer column (one
    range per unit) so it reaches the Parquet scan.
    """
    a = TX.ntz_to_epoch_micros(F.lit(str(start)).cast("timestamp_ntz"))
    b = TX.ntz_to_epoch_micros(F.lit(str(end)).cast("timestamp_ntz"))
    a_s = F.floor(a / 1_000_000).cast("long")
    b_s = F.floor(b / 1_000_000).cast("long")
    a_s = F.least(a_s, b_s)
    x = F.col(column)
    limit = F.lit(TX.MILLISECONDS_ABOVE)
    seconds = (x <= limit) & x.between(a_s, b_s)
    millis = (x > limit) & x.between(a_s * 1000, b_s * 1000 + 999)
    return df.where(seconds | millis)


def fill_missing(df: DataFrame, columns: Sequence[str], mode: str = "fill") -> DataFrame:
    """``fill``: null and NaN in ``columns`` become 0. ``drop``: rows with a null or NaN anywhere go."""
    if mode == "fill":
        return df.withColumns({c: F.coalesce(F.nanvl(F.col(c), F.lit(0)) if _is_float(df, c) else F.col(c),
                                             F.lit(0).cast(df.schema[c].dataType)) for c in columns})
    if mode == "drop":
        return df.na.drop(how="any")
    raise ValueError("mode must be 'fill' or 'drop'")


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType))


def flatten_structs(df: DataFrame, sep: str = "_", drop: Sequence[str] = ()) -> DataFrame:
    """One column per leaf of every nested struct, named by its path joined with ``sep``.

    Arrays and maps stay whole; a null struct gives nulls in its leaves.
    """
    cols: list[Column] = []

    def walk(path: list[str], dtype: T.DataType) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(path + [f.name], f.dataType)
        else:
            ref = F.col(".".join(f"`{p}`" for p in path))
            cols.append(ref.alias(sep.join(path)))

    for f in df.schema.fields:
        if f.name in drop:
            continue
        walk([f.name], f.dataType)
    return df.select(*cols)
