"""Period-to-date cards, dimension menus, bounds, ratio cards and card formatting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiflow.functions import numbers as N
from kpiflow.functions import times as T

ALL = "all"


def as_timestamp(value) -> Column:
    """A literal naive timestamp from a ``datetime`` or an ISO string."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def as_date(value) -> Column:
    if isinstance(value, Column):
        return F.to_date(value)
    return F.lit(str(value)[:10]).cast("date")


def dedup_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows equal in ``columns`` (all when None) count once; null equals null and NaN equals NaN."""
    if columns is None:
        return df.distinct()
    return df.select(*columns).distinct()


def period_to_date(
    df: DataFrame,
    ts: str,
    value: str,
    anchor,
    by: Sequence[str] = (),
    week_midnight: bool = False,
    dedup_on: Sequence[str] | None = None,
    periods: Sequence[str] = T.PERIODS,
) -> DataFrame:
    """Sum of ``value`` from each period's start to the anchor, one pass for all periods.

    Rows after the anchor or before the earliest period start are filtered in
    the scan. Rows equal in ``by + dedup_on`` count once (pass ``dedup_on=None``
    to count every row). The result has ``by..., period, period_start, value``
    with the sum skipping null and NaN, truncated toward zero, 0 when empty.
    Groups are only those present in ``df``; see :func:`complete_groups`.
    """
    a = as_timestamp(anchor)
    starts = {p: T.period_start(a, p, week_midnight) for p in periods}
    earliest = F.least(*starts.values()) if len(starts) > 1 else next(iter(starts.values()))
    rows = df.where((F.col(ts) <= a) & (F.col(ts) >= earliest))
    if dedup_on is not None:
        rows = rows.select(*by, *dedup_on).distinct()
    # Decimal sums: the total, and so its truncation, cannot depend on addition order.
    v = N.clean(F.col(value)).cast("decimal(38,10)")
    sums = [F.sum(F.when(F.col(ts) >= starts[p], v)).alias(f"_sum_{p}") for p in periods]
    agg = rows.groupBy(*by).agg(*sums) if by else rows.agg(*sums)
    cards = F.explode(F.array(*[
        F.struct(
            F.lit(p).alias("period"),
            starts[p].alias("period_start"),
            F.coalesce(N.truncate_to_long(F.col(f"_sum_{p}")), F.lit(0).cast("long")).alias("value"),
        )
        for p in periods
    ])).alias("card")
    return agg.select(*by, cards).select(*by, "card.*")


def metric_cards(df: DataFrame, ts: str, spec: Mapping[str, str], anchor, week_midnight: bool = False,
                 periods: Sequence[str] = T.PERIODS) -> DataFrame:
    """Sum, mean or count of several columns from each period's start to the anchor: metric, period, period_start, value.

    Rows equal in every column count once; null and NaN are skipped. Sums are
    truncated toward zero and means rounded to 3 places; without values, sums
    and counts are 0 and means null.
    """
    a = as_timestamp(anchor)
    starts = {p: T.period_start(a, p, week_midnight) for p in periods}
    rows = df.where((F.col(ts) <= a) & (F.col(ts) >= F.array_min(F.array(*starts.values())))).distinct()
    numeric = {c for c, t in df.dtypes if t != "string"}

    def card(column: str, how: str, start: Column) -> Column:
        value = F.when(F.col(ts) >= start, N.clean(F.col(column)) if column in numeric else F.col(column))
        if how == "count":
            return F.count(value).cast("double")
        total = F.sum(value.cast("decimal(38,10)"))
        if how == "sum":
            return F.coalesce(N.truncate_to_long(total).cast("double"), F.lit(0.0))
        if how == "mean":
            return N.round_half_up(total.cast("double") / F.count(value), 3)
        raise ValueError(f"unknown aggregate {how!r} for {column}")

    cards = [(c, how, p) for c, how in spec.items() for p in periods]
    wide = rows.agg(*[card(c, how, starts[p]).alias(f"_{i}") for i, (c, how, p) in enumerate(cards)])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.lit(p).alias("period"), starts[p].alias("period_start"), F.col(f"_{i}").alias("value"))
        for i, (c, _, p) in enumerate(cards)])).alias("card")).select("card.*")


def complete_groups(cards: DataFrame, groups: DataFrame, key: str, periods: Sequence[str] = T.PERIODS, anchor=None,
                    week_midnight: bool = False) -> DataFrame:
    """Give every group in ``groups`` its period rows, with 0 where it had no data."""
    a = as_timestamp(anchor)
    grid = groups.select(key).distinct().withColumn("card", F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), T.period_start(a, p, week_midnight).alias("period_start")) for p in periods
    ]))).select(key, "card.*")
    joined = grid.join(cards.select(key, "period", "value"), [key, "period"], "left")
    return joined.select(key, "period", "period_start", F.coalesce("value", F.lit(0).cast("long")).alias("value"))


def filter_dimensions(df: DataFrame, choices: Mapping[str, str]) -> DataFrame:
    """Keep rows equal to the chosen value of each dimension; ``'all'`` lifts that filter."""
    for column, value in choices.items():
        if value != ALL:
            df = df.where(F.col(column) == F.lit(value))
    return df


def dimension_values(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Each dimension's distinct non-null values plus ``'all'``, sorted by dimension then value."""
    melted = df.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions
    ])).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    alls = df.sparkSession.createDataFrame([(d, ALL) for d in dimensions], "dimension string, value string")
    return melted.union(alls).distinct().orderBy("dimension", "value")


def column_bounds(df: DataFrame, column: str) -> DataFrame:
    """One row: minimum and maximum of the column's non-null values."""
    return df.agg(F.min(column).alias("min_value"), F.max(column).alias("max_value"))


def ratio_title(interest: str, feature: str) -> str:
    """'<x>s per <y>' from the last underscore tokens; 'watch' reads 'watche'."""
    x = N.last_token(interest)
    if x == "watch":
        x = "watche"
    return f"{x}s per {N.last_token(feature)}"


def ratio_cards(df: DataFrame, interest: str, features: Sequence[str], places: int = 3) -> DataFrame:
    """``sum(interest) / sum(feature)`` per feature: 0 when the interest sums to 0, null on a zero denominator."""
    sums = df.agg(
        F.coalesce(F.sum(N.clean(F.col(interest))), F.lit(0)).alias("_i"),
        *[F.coalesce(F.sum(N.clean(F.col(f))), F.lit(0)).alias(f"_f{n}") for n, f in enumerate(features)],
    )
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(f).alias("feature"),
            F.when(F.col("_i") == 0, F.lit(0.0))
            .otherwise(N.round_half_up(F.try_divide(F.col("_i").cast("double"), F.col(f"_f{n}").cast("double")), places))
            .alias("ratio"),
            F.lit(ratio_title(interest, f)).alias("title"),
        )
        for n, f in enumerate(features)
    ])).alias("r")
    return sums.select(rows).select("r.*")


def format_metrics(df: DataFrame, spec: Mapping[str, str], places: int = 3) -> DataFrame:
    """Whole-table card values: sums truncated, means rounded half up with '%' appended."""
    aggs = []
    for c, how in spec.items():
        v = N.clean(F.col(c))
        if how == "sum":
            aggs.append(N.truncate_to_long(F.sum(v)).cast("double").alias(c))
        elif how == "mean":
            aggs.append(N.round_half_up(F.avg(v), places).alias(c))
        else:
            raise ValueError(f"unknown aggregate {how!r} for {c}")
    wide = df.agg(*aggs)
    rows = []
    for c, how in spec.items():
        value = F.col(c)
        label = value.cast("long").cast("string") if how == "sum" else F.concat(value.cast("string"), F.lit("%"))
        rows.append(F.struct(F.lit(c).alias("metric"), value.alias("value"), label.alias("label")))
    return wide.select(F.explode(F.array(*rows)).alias("m")).select("m.*")


def freshness(snapshots: DataFrame, expected: Sequence[str], as_of, key: str = "collection", ts: str = "snapshot_ts",
              ok: Column | None = None) -> DataFrame:
    """Latest successful snapshot per expected name and whether it is from yesterday's midnight on."""
    cutoff = F.date_sub(F.to_date(as_timestamp(as_of)), 1).cast("timestamp_ntz")
    rows = snapshots if ok is None else snapshots.where(ok)
    latest = rows.where(F.col(key).isin(list(expected))).groupBy(key).agg(F.max(ts).alias("latest_snapshot"))
    names = snapshots.sparkSession.createDataFrame([(n,) for n in dict.fromkeys(expected)], f"{key} string")
    out = names.join(latest, key, "left")
    return out.select(key, "latest_snapshot", F.coalesce(F.col("latest_snapshot") >= cutoff, F.lit(False)).alias("fresh"))
