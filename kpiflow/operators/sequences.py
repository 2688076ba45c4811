"""Operators on ordered series: positions, next-row gaps, row shifts and rolling means.

None of them runs a window over unpartitioned raw rows. Global positions come
from Spark's range partitions, numbered independently and offset by the counts
of earlier ones; next-row gaps are computed within time blocks and
patched at block edges from a small per-block table; rolling means spread each
value to the r following slots and sum per slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.session import checkpoint_root

# Trailing windows the charts offer: odd lengths from 1 to 19 slots.
ROLLING_WINDOWS = tuple(range(1, 20, 2))


def check_rolling_window(window: int) -> int:
    """Reject a trailing window the charts do not offer."""
    if window not in ROLLING_WINDOWS:
        raise ValueError(f"window must be one of {ROLLING_WINDOWS}")
    return window


def in_ranges(df: DataFrame, order: Sequence[Column], ranges: int | None = None, name: str = "_range") -> DataFrame:
    """Deal rows to ranges of about equal size along ``order`` and add the range's number, which never decreases.

    The ranges are those of Spark's range partitioning over the whole tuple of
    keys, so rows that tie on the first key still spread over several. The
    result is written once, which fixes each row's range.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(ranges, *order).withColumn(name, F.spark_partition_id()).checkpoint(eager=True)


def global_positions(df: DataFrame, order: Sequence[Column], ranges: int | None = None, name: str = "position") -> DataFrame:
    """1-based position of every row in ``order``, computed in parallel.

    Each range of rows is numbered on its own and shifted by the number of
    rows in earlier ranges (a table with one row per range).
    """
    dealt = in_ranges(df, order, ranges)
    local = dealt.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    counts = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_offset"))
    # One row per range, so the broadcast is bounded by the number of ranges.
    out = local.join(F.broadcast(offsets), "_range")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop("_range", "_local", "_offset")


#: How a running value takes over the one that earlier ranges ended with.
_CARRIED_ON = {
    F.sum: lambda before, value: F.coalesce(before, F.lit(0)) + F.coalesce(value, F.lit(0)),
    F.min: F.least,
    F.max: F.greatest,
}


def running(dealt: DataFrame, by: Sequence[str], order: Sequence[Column], values: dict[str, tuple], inclusive: bool = True) -> DataFrame:
    """Add running sums, minima and maxima along each series of a table dealt by :func:`in_ranges`.

    ``dealt`` must be dealt by the series' columns ``by`` and then ``order``. ``values`` maps each new column
    to a pair of ``F.sum``, ``F.min`` or ``F.max`` and what it runs over; without ``inclusive`` a row's own value is left out.
    Ranges run on their own and take over what earlier ranges of the series ended with, so a series may hold any
    share of the rows.
    """
    within = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("_range", *by).agg(*[fn(c).alias(f"_{name}") for name, (fn, c) in values.items()])
    before = totals.select("_range", *by, *[fn(f"_{name}").over(earlier).alias(f"_{name}") for name, (fn, _) in values.items()])
    own = dealt.select("*", *[fn(c).over(within).alias(name) for name, (fn, c) in values.items()])
    joined = own.join(before, ["_range", *by])
    return joined.withColumns({name: _CARRIED_ON[fn](F.col(f"_{name}"), F.col(name)) for name, (fn, _) in values.items()}
                              ).drop(*[f"_{name}" for name in values])


def next_in_series(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, block: Column,
                   out: str = "next_value", descending: bool = False) -> DataFrame:
    """Attach the (non-null) ``value`` of the next row in each series ordered by ``order``.

    The window runs per (series, block), so a hot series is spread over its
    blocks; the last row of a block takes the first row of the series' next
    non-empty block from a per-block table. ``block`` must not decrease along
    the ascending order. The last row of a series gets null.
    """
    with_block = df.withColumn("_blk", block)
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    w = Window.partitionBy(*by, "_blk").orderBy(*cols)
    inner = with_block.withColumn(out, F.lead(value).over(w))
    ordering = F.struct(*[F.col(c) for c in order])
    first = F.max_by(F.col(value), ordering) if descending else F.min_by(F.col(value), ordering)
    firsts = with_block.groupBy(*by, "_blk").agg(first.alias("_first"))
    blk = F.col("_blk").desc() if descending else F.col("_blk").asc()
    # One row per (series, block): the per-series window over blocks is small.
    nexts = firsts.withColumn("_next_first", F.lead("_first").over(Window.partitionBy(*by).orderBy(blk)))
    joined = inner.join(nexts.select(*by, "_blk", "_next_first"), [*by, "_blk"], "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_next_first"))).drop("_blk", "_next_first")


def rolling_mean_dense(df: DataFrame, by: Sequence[str], index: str, value: str, window: int,
                       out: str = "rolling_mean") -> DataFrame:
    """Trailing mean of ``value`` over ``window`` consecutive slots of a dense grid.

    ``index`` is an integer slot number with no gaps within a series. Each row
    sends its value to itself and the ``window - 1`` following slots; a slot's
    mean is the sum it receives over ``window``. A slot that receives fewer
    than ``window`` values (a series' first ``window - 1`` slots) gets null.
    Sums run on decimals so the result does not depend on addition order.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    spread = df.select(*by, index, F.col(value).cast("decimal(38,10)").alias("_v"),
                       F.explode(F.sequence(F.lit(0), F.lit(window - 1))).alias("_j"))
    spread = spread.select(*by, (F.col(index) + F.col("_j")).alias(index), "_v")
    sums = spread.groupBy(*by, index).agg(F.sum("_v").alias("_s"), F.count(F.lit(1)).alias("_n"))
    joined = df.join(sums, [*by, index], "left")
    mean = F.when(F.col("_n") == window, (F.col("_s") / F.lit(window)).cast("double"))
    return joined.withColumn(out, mean).drop("_s", "_n")


def row_shift_comparison(df: DataFrame, order: Sequence[Column], value: str, step: int, k: int,
                         prefix: str = "periods_prev") -> DataFrame:
    """Each row beside the ``value`` of the rows ``i * step`` positions earlier, for i = 1..k.

    Adds ``row_position`` (1-based, see :func:`global_positions`) and columns
    ``0_<prefix>`` (the row's own value) to ``k_<prefix>``; a position before
    the first row gives 0. Each row sends its value forward to the k rows
    that compare against it, so the work is one shuffle of k copies.
    """
    ranked = global_positions(df, order, name="row_position")
    sent = ranked.select(F.explode(F.sequence(F.lit(1), F.lit(k))).alias("_i"), "row_position", F.col(value).alias("_sv"))
    sent = sent.select((F.col("row_position") + F.col("_i") * F.lit(step)).alias("row_position"), "_i", "_sv")
    received = sent.groupBy("row_position").pivot("_i", list(range(1, k + 1))).agg(F.first("_sv"))
    out = ranked.join(received, "row_position", "left")
    shifted = [F.col(value).alias(f"0_{prefix}")] + [
        F.coalesce(F.col(f"`{i}`"), F.lit(0.0)).alias(f"{i}_{prefix}") for i in range(1, k + 1)]
    return out.select(*[c for c in ranked.columns], *shifted).drop(*[str(i) for i in range(1, k + 1)])
