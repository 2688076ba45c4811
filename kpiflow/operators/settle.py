"""Settle withdrawals against earlier stock, oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.operators.sequences import in_ranges, running
from kpiflow.plans.common import reuse


def settle_oldest_first(rows: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """Which additions each withdrawal uses up: columns of ``by``, taker, giver and amount.

    ``rows`` has ``by``, ``order``, id and amount (a decimal other than 0; withdrawals are negative). A withdrawal
    takes the oldest units added before it that are still there; what it can't take stays open as a row with a
    null giver.

    All units of a series lie on a line in the order in which they were added. Each addition covers a stretch of
    it. So does each withdrawal: it starts where the one before it ended and never passes the units added so far,
    which makes its end a running sum less a running minimum. The stretches are then laid over each other by one
    pass along the line. Nothing is joined by range, and a series may hold any share of the rows.
    """
    keys = [*by, *order]
    dealt = in_ranges(rows, [F.col(c) for c in keys])
    columns = [F.col(c) for c in order]
    added, asked = F.greatest("amount", F.lit(0)), F.greatest(-F.col("amount"), F.lit(0))
    sums = running(dealt, by, columns, {"stock": (F.sum, added), "wanted": (F.sum, asked)}, inclusive=False)
    # How far the stock lies above what all withdrawals up to this one want; below 0 something stays open.
    sums = reuse(sums.withColumn("spare", F.when(F.col("amount") < 0, F.col("stock") - F.col("wanted") + F.col("amount"))))
    lows = running(sums, by, columns, {"low": (F.min, F.col("spare"))}, inclusive=False)
    nothing = F.lit(0).cast("decimal(38,2)")
    begin = F.when(F.col("amount") > 0, F.col("stock")).otherwise(F.col("wanted") + F.least("low", nothing))
    end = F.when(F.col("amount") > 0, F.col("stock") + F.col("amount")).otherwise(
        F.col("wanted") - F.col("amount") + F.least("low", "spare", nothing))
    pieces = reuse(lows.select(*by, "id", "amount", begin.cast("decimal(38,2)").alias("begin"), end.cast("decimal(38,2)").alias("end")))

    line = [F.col("begin"), F.col("amount") < 0]
    laid = in_ranges(pieces.where(F.col("end") > F.col("begin")), [*[F.col(c) for c in by], *line])
    piece = F.struct("begin", "end", "id")
    covering = running(laid, by, line, {"giver": (F.max, F.when(F.col("amount") > 0, piece)),
                                        "taker": (F.max, F.when(F.col("amount") < 0, piece))})
    # A stretch shared by both starts where the later of the two does.
    shared = F.least("giver.end", "taker.end") - F.col("begin")
    given = covering.where("giver IS NOT NULL AND taker IS NOT NULL").select(
        *by, F.col("taker.id").alias("taker"), F.col("giver.id").alias("giver"), shared.alias("amount")).where("amount > 0")
    left = -F.col("amount") - (F.col("end") - F.col("begin"))
    still_open = pieces.where("amount < 0").select(*by, F.col("id").alias("taker"), F.lit(None).cast("long").alias("giver"), left.alias("amount"))
    return given.unionByName(still_open.where("amount > 0"))
