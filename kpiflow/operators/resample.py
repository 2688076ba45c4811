"""Gap-filled resampling on fixed-width and calendar buckets.

Rows are aggregated per bucket first; only the (much smaller) aggregates are
joined to a dense grid of buckets. Grids are built per series from each
series' first and last bucket, in blocks, so no single array grows with the
length of a series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiflow.functions import numbers as N
from kpiflow.functions import times as T

GRID_BLOCK = 4096


def exact_sum(x) -> Column:
    """Sum of a floating-point column on decimals, so addition order cannot change the result."""
    x = N.clean(x if isinstance(x, Column) else F.col(x))
    return F.sum(x.cast("decimal(38,10)")).cast("double")


def exact_mean(x) -> Column:
    """Mean of a column (null and NaN skipped) from an order-independent sum."""
    x = N.clean(x if isinstance(x, Column) else F.col(x))
    return F.sum(x.cast("decimal(38,10)")).cast("double") / F.count(x)


def spec_aggregates(spec: Mapping[str, str], types: Mapping[str, str]) -> list[Column]:
    """Aggregates from a column -> 'sum' | 'mean' | 'count' spec; NaN and null skipped."""
    out = []
    for c, how in spec.items():
        if how == "sum":
            if types.get(c) in ("float", "double"):
                out.append(exact_sum(c).alias(c))
            else:
                out.append(F.sum(c).cast("long").alias(c))
        elif how == "mean":
            out.append(exact_mean(c).alias(c))
        elif how == "count":
            out.append(F.count(N.clean(F.col(c)) if types.get(c) in ("float", "double") else F.col(c)).alias(c))
        else:
            raise ValueError(f"unknown aggregate {how!r} for column {c}")
    return out


def bucket_index(ts, origin: Column, width_seconds: int) -> Column:
    """Index of the left-closed ``width_seconds`` bucket counted from ``origin``."""
    micros = T.micros_between(origin, ts if isinstance(ts, Column) else F.col(ts))
    return F.floor(micros / F.lit(int(width_seconds) * 1_000_000)).cast("long")


def bucket_start(index, origin: Column, width_seconds: int) -> Column:
    idx = index if isinstance(index, Column) else F.col(index)
    return F.timestamp_add("SECOND", idx * F.lit(int(width_seconds)), origin)




def fill_grid(keys: DataFrame, by: Sequence[str], lo: str = "_lo", hi: str = "_hi", out: str = "_k") -> DataFrame:
    """One row per series and integer from ``lo`` to ``hi``, built block by block."""
    block = F.lit(GRID_BLOCK)
    with_blocks = keys.select(*by, lo, hi, F.explode(F.sequence(F.floor(F.col(lo) / block).cast("long"),
                                                                F.floor(F.col(hi) / block).cast("long"))).alias("_b"))
    first = F.greatest(F.col(lo), F.col("_b") * block)
    last = F.least(F.col(hi), F.col("_b") * block + block - 1)
    return with_blocks.select(*by, F.explode(F.sequence(first, last)).alias(out))


def resample_fixed(
    df: DataFrame,
    ts: str,
    width_seconds: int,
    aggregates: Sequence[Column],
    origin,
    by: Sequence[str] = (),
    fill: Mapping[str, object] | None = None,
    keep_index: bool = False,
) -> DataFrame:
    """Aggregate into buckets of ``width_seconds`` from ``origin`` and emit empty buckets too.

    Each series (``by``) runs from its first to its last non-empty bucket.
    ``fill`` gives values for empty buckets (default: null for every aggregate).
    Output: ``by..., bucket_start, <aggregates>``.
    """
    o = origin if isinstance(origin, Column) else F.lit(str(origin)).cast("timestamp_ntz")
    keyed = df.where(F.col(ts).isNotNull()).withColumn("_k", bucket_index(ts, o, width_seconds))
    agg = keyed.groupBy(*by, "_k").agg(*aggregates)
    names = [c for c in agg.columns if c not in (*by, "_k")]
    bounds = agg.groupBy(*by).agg(F.min("_k").alias("_lo"), F.max("_k").alias("_hi")) if by else \
        agg.agg(F.min("_k").alias("_lo"), F.max("_k").alias("_hi")).where(F.col("_lo").isNotNull())
    grid = fill_grid(bounds, by)
    out = grid.join(agg, [*by, "_k"], "left")
    fill = fill or {}
    cols = [F.coalesce(F.col(c), F.lit(fill[c])).alias(c) if c in fill else F.col(c) for c in names]
    index = [F.col("_k").alias("bucket_index")] if keep_index else []
    return out.select(*by, bucket_start("_k", o, width_seconds).alias("bucket_start"), *index, *cols)


def resample_calendar(
    df: DataFrame,
    ts: str,
    period: str,
    aggregates: Sequence[Column],
    by: Sequence[str] = (),
    fill: Mapping[str, object] | None = None,
) -> DataFrame:
    """Weekly (Monday to Sunday), monthly or quarterly rollup labelled by the period's last day.

    Periods come from the date of ``ts``. Each series runs from its first to
    its last period, empty periods included. Output: ``by..., period_end,
    period_start, <aggregates>``.
    """
    keyed = df.where(F.col(ts).isNotNull()).withColumn("period_start", T.calendar_period_start(ts, period))
    agg = keyed.groupBy(*by, "period_start").agg(*aggregates)
    names = [c for c in agg.columns if c not in (*by, "period_start")]
    bounds = agg.groupBy(*by).agg(F.min("period_start").alias("_lo"), F.max("period_start").alias("_hi")) if by else \
        agg.agg(F.min("period_start").alias("_lo"), F.max("period_start").alias("_hi")).where(F.col("_lo").isNotNull())
    grid = bounds.select(*by, F.explode(F.sequence("_lo", "_hi", T.calendar_step(period))).alias("period_start"))
    out = grid.join(agg, [*by, "period_start"], "left")
    fill = fill or {}
    cols = [F.coalesce(F.col(c), F.lit(fill[c])).alias(c) if c in fill else F.col(c) for c in names]
    return out.select(*by, T.calendar_period_end("period_start", period).alias("period_end"), "period_start", *cols)


def origin_of(df: DataFrame, ts: str):
    """00:00 of the earliest value's day (a driver-side literal), the default bucket origin."""
    first = df.agg(F.min(F.to_date(ts)).alias("d")).first()["d"]
    return None if first is None else f"{first.isoformat()} 00:00:00"
