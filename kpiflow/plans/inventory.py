"""Inventory KPI jobs over the deliveries table (and the flagship over line items).

Defaults that depend on time take the data's own latest delivery as "now",
the way a dashboard shows the most recent state of its table.
"""

from __future__ import annotations

import calendar
from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiflow.functions import numbers as N
from kpiflow.functions import times as T
from kpiflow.operators import filters as FL
from kpiflow.operators import kpi
from kpiflow.operators import resample as R
from kpiflow.operators.sequences import rolling_mean_dense, row_shift_comparison
from kpiflow.plans.common import latest_time, reuse, scalar, to_date, to_datetime
from kpiflow.sources.tables import read_table

AMOUNT = "delivery_amount"
DELIVERED = "timestamp_delivered"
CARD_COLUMNS = [AMOUNT, DELIVERED]

FLAGSHIP_ANCHOR = "1998-08-20 00:00:00"
# Rows between compared values in the row-shift comparison, per period.
SEQUENCE_STEPS = {"week": 7, "month": 30, "quarter": 90, "year": 365}


def flagship_kpi_cards(spark: SparkSession, root: str, anchor: str = FLAGSHIP_ANCHOR) -> DataFrame:
    """Quantity shipped this week, month, quarter and year to date, on line items."""
    items = read_table(spark, root, "lineitem", ["l_quantity", "l_shipdate"])
    return kpi.period_to_date(items, "l_shipdate", "l_quantity", anchor, week_midnight=True,
                              dedup_on=["l_quantity", "l_shipdate"])


def _deliveries(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, root, "deliveries", columns)


def _anchor(spark, root, anchor):
    return anchor if anchor is not None else latest_time(_deliveries(spark, root, [DELIVERED]), DELIVERED)


def inventory_kpi_cards(spark: SparkSession, root: str, anchor=None, gender: str = kpi.ALL,
                        week_midnight: bool = False) -> DataFrame:
    """Delivered amount this week, month, quarter and year to date, optionally for one gender."""
    anchor = _anchor(spark, root, anchor)
    rows = kpi.filter_dimensions(_deliveries(spark, root, ["gender", *CARD_COLUMNS]), {"gender": gender})
    return kpi.period_to_date(rows, DELIVERED, AMOUNT, anchor, week_midnight=week_midnight, dedup_on=CARD_COLUMNS)


def inventory_kpi_cards_by_dimension(spark: SparkSession, root: str, anchor=None, week_midnight: bool = False,
                                     dimension: str = "gender") -> DataFrame:
    """The four period-to-date totals for every menu value of a dimension, 'all' included."""
    anchor = _anchor(spark, root, anchor)
    deliveries = _deliveries(spark, root, [dimension, *CARD_COLUMNS])
    # Every row counts for its own value and for 'all', so one read serves both.
    counted_for = F.array_distinct(F.array_compact(F.array(F.col(dimension), F.lit(kpi.ALL))))
    cards = kpi.period_to_date(deliveries.withColumn(dimension, F.explode(counted_for)), DELIVERED, AMOUNT, anchor,
                               by=[dimension], week_midnight=week_midnight, dedup_on=CARD_COLUMNS)
    values = kpi.dimension_values(deliveries, [dimension]).select(F.col("value").alias(dimension))
    cards = kpi.complete_groups(cards, values, dimension, anchor=anchor, week_midnight=week_midnight)
    return cards.withColumnRenamed(dimension, f"{dimension}_value")


def warehouse_kpi_cards(spark: SparkSession, root: str, anchor=None, week_midnight: bool = False) -> DataFrame:
    """The four period-to-date totals for every warehouse; warehouses without rows get zeros."""
    anchor = _anchor(spark, root, anchor)
    deliveries = _deliveries(spark, root, ["warehouse", *CARD_COLUMNS])
    cards = kpi.period_to_date(deliveries, DELIVERED, AMOUNT, anchor, by=["warehouse"],
                               week_midnight=week_midnight, dedup_on=CARD_COLUMNS)
    return kpi.complete_groups(cards, deliveries.select("warehouse").distinct(), "warehouse", anchor=anchor,
                               week_midnight=week_midnight)


def dedup_deliveries(spark: SparkSession, root: str, columns: Sequence[str] = tuple(CARD_COLUMNS)) -> DataFrame:
    """Deliveries rows equal in ``columns`` counted once, projected to those columns."""
    return kpi.dedup_rows(_deliveries(spark, root), list(columns))


def filter_deliveries(spark: SparkSession, root: str, choices: Mapping[str, str] | None = None) -> DataFrame:
    """Deliveries matching one value per dimension; 'all' lifts a dimension's filter."""
    return kpi.filter_dimensions(_deliveries(spark, root), choices or {"gender": kpi.ALL})


def dimension_menu_values(spark: SparkSession, root: str, dimensions: Sequence[str] = ("gender",)) -> DataFrame:
    """Selectable values of each dimension plus 'all', for filter menus."""
    return kpi.dimension_values(_deliveries(spark, root, list(dimensions)), list(dimensions))


def delivery_time_bounds(spark: SparkSession, root: str, column: str = DELIVERED) -> DataFrame:
    """Minimum and maximum of a deliveries column."""
    return kpi.column_bounds(_deliveries(spark, root, [column]), column)


def period_labels(spark: SparkSession, root: str) -> DataFrame:
    """Year, quarter, month, week and weekday labels of every delivery date."""
    days = _deliveries(spark, root, [DELIVERED]).select(F.to_date(DELIVERED).alias("day")).distinct()
    return days.select(
        "day",
        T.year_label("day").alias("year_label"),
        T.quarter_label("day").alias("quarter_label"),
        T.month_label("day").alias("month_label"),
        T.week_label("day").alias("week_label"),
        T.day_name("day").alias("day_name"),
    )


def period_starts(spark: SparkSession, root: str) -> DataFrame:
    """Week (time of day kept, and at midnight), month, quarter and year start of every delivery time."""
    times = _deliveries(spark, root, [DELIVERED]).select(F.col(DELIVERED).alias("t")).distinct()
    return times.select(
        "t",
        T.period_start("t", "week").alias("week_start"),
        T.period_start("t", "week", week_midnight=True).alias("week_start_midnight"),
        T.period_start("t", "month").alias("month_start"),
        T.period_start("t", "quarter").alias("quarter_start"),
        T.period_start("t", "year").alias("year_start"),
    )


def floor_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Load times floored to the hour and to midnight, staying naive."""
    times = _deliveries(spark, root, ["loaded_at"]).select(F.col("loaded_at").alias("t")).distinct()
    return times.select("t", T.hour_start("t").alias("hour_floor"), T.day_start("t").alias("day_floor"))


def quarter_day_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Days since the quarter began for every delivery date."""
    days = _deliveries(spark, root, [DELIVERED]).select(F.to_date(DELIVERED).alias("day")).distinct()
    return days.select("day", T.day_of_quarter("day").alias("day_of_quarter"))


def shift_period_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery time moved back one week, month, quarter and year."""
    times = _deliveries(spark, root, [DELIVERED]).select(F.col(DELIVERED).alias("t")).distinct()
    shifted = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), T.shift_back("t", p).alias("shifted")) for p in T.PERIODS
    ])).alias("s")
    return times.select("t", shifted).select("t", "s.period", "s.shifted")


def inventory_weekday_profile(spark: SparkSession, root: str, period: str = "month") -> DataFrame:
    """Mean delivery amount per weekday name and calendar period label."""
    rows = _deliveries(spark, root, CARD_COLUMNS)
    day = F.to_date(DELIVERED)
    return (rows.groupBy(T.day_name(day).alias("day_of_week"), T.period_label(day, period).alias("period_label"))
            .agg(R.exact_mean(AMOUNT).alias("mean_amount")))


def _default_range(spark, root, start, end, days: int = 28):
    if end is None:
        end = scalar(_deliveries(spark, root, [DELIVERED]), F.max(F.to_date(DELIVERED)))
    end = to_date(end)
    start = to_date(start) if start is not None else end - timedelta(days=days - 1)
    return start, end


def delivery_day_range(spark: SparkSession, root: str, start=None, end=None, pad_days: int = 0,
                       columns: Sequence[str] = (), where: str | None = None) -> DataFrame:
    """Deliveries whose day lies in ``[start, end + pad_days]``, ordered by time.

    Without bounds the range is the 30 days ending on the latest delivery day.
    ``where`` is a further SQL condition on the rows; ``columns`` lists the
    columns to return (all if empty).
    """
    start, end = _default_range(spark, root, start, end, days=30)
    found = FL.day_range(_deliveries(spark, root), DELIVERED, start, end, pad_days)
    found = (found.where(where) if where else found).orderBy(DELIVERED)
    return found.select(*columns) if columns else found


def delivery_window_load(spark: SparkSession, root: str, start=None, end=None,
                         columns: Sequence[str] = tuple(CARD_COLUMNS), where: str | None = None) -> DataFrame:
    """Chosen columns of the deliveries dated from ``start`` to the day after ``end``, ordered by time.

    The extra day is the dashboard's own margin. ``where`` is a further SQL
    condition on any column, chosen or not; no columns means all. Without
    bounds the range is the 30 days ending on the latest delivery day.
    """
    return delivery_day_range(spark, root, start, end, pad_days=1, columns=columns, where=where)


def delivery_load_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How much of each month's deliveries had been loaded a given number of days after delivery.

    One row per month of delivery and delay that occurs; each delivery counts
    once. The delays at which ``loaded_share`` nears 1 tell how many recent days
    a reload must replace.
    """
    rows = _deliveries(spark, root, ["delivery_id", "loaded_at", *CARD_COLUMNS]).dropDuplicates(["delivery_id"])
    by_delay = rows.groupBy(
        F.trunc(F.to_date(DELIVERED), "month").alias("month"),
        F.datediff(F.to_date("loaded_at"), F.to_date(DELIVERED)).alias("delay_days"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(N.clean(F.col(AMOUNT)).cast("decimal(38,10)")).alias("amount"))
    month = Window.partitionBy("month")
    so_far = month.orderBy("delay_days")
    return by_delay.select(
        "month", "delay_days", F.sum("n").over(so_far).alias("loaded"),
        (F.sum("n").over(so_far) / F.sum("n").over(month)).alias("loaded_share"),
        F.coalesce(F.sum("amount").over(so_far).cast("double"), F.lit(0.0)).alias("loaded_amount"))


def load_window(spark: SparkSession, root: str, start, end, pad_days: int = 1) -> DataFrame:
    """The dashboard's windowed load: whole days from ``start`` to ``end`` plus ``pad_days``."""
    return FL.day_range(_deliveries(spark, root), DELIVERED, start, end, pad_days)


def cached_range_slice(spark: SparkSession, root: str, loaded=None, requested=None) -> DataFrame:
    """Serve ``requested`` from persisted rows of ``loaded`` when they cover it, else re-read.

    Both ranges are inclusive instant pairs. Defaults: the last 60 days are
    loaded and the last 30 requested.
    """
    deliveries = _deliveries(spark, root)
    if loaded is None or requested is None:
        last = to_datetime(scalar(deliveries, F.max(DELIVERED)))
        loaded = loaded or (last - timedelta(days=60), last)
        requested = requested or (last - timedelta(days=30), last)
    held = FL.instant_range(deliveries, DELIVERED, *loaded).persist()
    bounds = held.agg(F.min(DELIVERED).alias("lo"), F.max(DELIVERED).alias("hi")).first()
    a, b = (to_datetime(x) for x in requested)
    if bounds["lo"] is not None and bounds["lo"] <= a and b <= bounds["hi"]:
        return FL.instant_range(held, DELIVERED, a, b)
    return FL.instant_range(deliveries, DELIVERED, a, b)


def daily_zero_series(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """One zero row per day of ``[start, end]`` when no delivery falls in ``[start, end + 1 day]``.

    Without bounds the range is the week that ends eight days before the first
    delivery, a range the comparison chart would find empty.
    """
    deliveries = _deliveries(spark, root, [DELIVERED])
    if start is None or end is None:
        first = to_date(scalar(deliveries, F.min(F.to_date(DELIVERED))))
        start, end = first - timedelta(days=14), first - timedelta(days=8)
    start, end = to_date(start), to_date(end)
    present = FL.day_range(deliveries, DELIVERED, start, end, pad_days=1).limit(1).count() > 0
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d"))
    series = days.select(F.col("d").cast("timestamp_ntz").alias("date"), F.lit(0.0).alias("value"))
    return series.limit(0) if present else series


def inventory_period_over_period(spark: SparkSession, root: str, start=None, end=None, period: str = "week",
                                 k: int = 3) -> DataFrame:
    """Each delivery beside the amounts ``i * step`` rows earlier (step 7, 30, 90 or 365 rows).

    Rows are the deliveries dated in ``[start, end + 1 day]`` ordered by time and
    then amount (nulls first). Column ``i_periods_prev`` holds the amount of the
    row ``i * step`` positions earlier, 0 before the first row. Without rows the
    result is one zero row per day. Defaults: the 28 days ending on the latest
    delivery day.
    """
    step = SEQUENCE_STEPS[period]
    if not 1 <= k <= 10:
        raise ValueError("k must lie in 1..10")
    start, end = _default_range(spark, root, start, end)
    names = [f"{i}_periods_prev" for i in range(0, k + 1)]
    rows = load_window(spark, root, start, end, pad_days=1).select(DELIVERED, AMOUNT)
    if rows.limit(1).count() == 0:
        days = spark.range(0, (end - start).days + 1)
        return days.select((F.col("id") + 1).alias("row_position"),
                           F.date_add(F.lit(start), F.col("id").cast("int")).cast("timestamp_ntz").alias("date"),
                           *[F.lit(0.0).alias(n) for n in names])
    valued = rows.withColumn("_v", F.coalesce(N.clean(F.col(AMOUNT)), F.lit(0.0)))
    order = [F.col(DELIVERED).asc(), F.col(AMOUNT).asc_nulls_first()]
    shifted = row_shift_comparison(valued, order, "_v", step, k)
    return shifted.select("row_position", F.col(DELIVERED).alias("date"), *names)


def calendar_period_over_period(deliveries: DataFrame, start, end, period: str, k: int,
                                keys: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Daily amount over ``[start, end]`` beside the same day offsets ``i`` periods earlier.

    ``S_i`` is ``start`` moved back ``i`` periods (months clamp to the month's
    end) and column ``i_periods_prev`` holds the total of day ``S_i + offset``.
    Only the days some output row reads are scanned and aggregated. With
    ``by``, every key row of ``keys`` gets the full day grid.
    """
    start, end = to_date(start), to_date(end)
    if start > end:
        raise ValueError("start must not be after end")
    if not 0 <= k:
        raise ValueError("k must not be negative")
    n_days = (end - start).days + 1
    spark = deliveries.sparkSession
    base = keys.select(*by) if by else spark.range(1).select()
    grid = base.select(*by, F.explode(F.sequence(F.lit(0), F.lit(n_days - 1))).alias("day_offset"))
    grid = grid.select(*by, "day_offset", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("_i"))
    grid = grid.withColumn("_d", F.date_add(T.shift_date_back(F.lit(start), period, F.col("_i")), F.col("day_offset")))
    firsts = [shift_date_py(start, period, i) for i in range(k + 1)]
    windows = [(F.col(DELIVERED) >= F.lit(first).cast("timestamp_ntz"))
               & (F.col(DELIVERED) < F.lit(first + timedelta(days=n_days)).cast("timestamp_ntz")) for first in firsts]
    needed = deliveries.where(reduce(or_, windows))
    daily = needed.groupBy(*by, F.to_date(DELIVERED).alias("_d")).agg(R.exact_sum(AMOUNT).alias("_amount"))
    filled = grid.join(daily, [*by, "_d"], "left").withColumn("_amount", F.coalesce("_amount", F.lit(0.0)))
    wide = filled.groupBy(*by, "day_offset").pivot("_i", list(range(0, k + 1))).agg(F.first("_amount"))
    names = [F.col(str(i)).alias(f"{i}_periods_prev") for i in range(0, k + 1)]
    return wide.select(*by, F.date_add(F.lit(start), F.col("day_offset")).alias("day"),
                       F.col("day_offset").cast("int").alias("day_offset"), *names)


def inventory_period_over_period_calendar(spark: SparkSession, root: str, start=None, end=None,
                                          period: str = "month", k: int = 3) -> DataFrame:
    """Daily delivered amount over a range beside the same days 1..k calendar periods earlier."""
    start, end = _default_range(spark, root, start, end)
    return calendar_period_over_period(_deliveries(spark, root, CARD_COLUMNS), start, end, period, k)


def warehouse_period_over_period(spark: SparkSession, root: str, start=None, end=None, period: str = "week",
                                 k: int = 3) -> DataFrame:
    """The calendar-aligned comparison for every warehouse at once."""
    start, end = _default_range(spark, root, start, end)
    deliveries = _deliveries(spark, root, ["warehouse", *CARD_COLUMNS])
    warehouses = deliveries.select("warehouse").distinct()
    return calendar_period_over_period(deliveries, start, end, period, k, keys=warehouses, by=["warehouse"])


def delivery_rolling_mean(spark: SparkSession, root: str, window: int = 7) -> DataFrame:
    """Daily delivered totals (each delivery once), empty days 0, with a trailing rolling mean."""
    once = _deliveries(spark, root, ["delivery_id", *CARD_COLUMNS]).dropDuplicates(["delivery_id"])
    # One row per day, read again for the first day and the grid.
    rows = reuse(once.groupBy(T.day_start(DELIVERED).alias(DELIVERED)).agg(R.exact_sum(AMOUNT).alias(AMOUNT)))
    origin = R.origin_of(rows, DELIVERED)
    if origin is None:
        return rows.select(F.to_date(DELIVERED).alias("day"), F.col(AMOUNT).alias("amount"),
                           F.col(AMOUNT).alias("rolling_mean")).limit(0)
    daily = R.resample_fixed(rows, DELIVERED, 86400, [R.exact_sum(AMOUNT).alias("amount")], origin,
                             fill={"amount": 0.0}, keep_index=True)
    daily = daily.withColumn("amount", F.coalesce("amount", F.lit(0.0)))
    rolled = rolling_mean_dense(daily, [], "bucket_index", "amount", window)
    return rolled.select(F.to_date("bucket_start").alias("day"), "amount", "rolling_mean")


def shift_date_py(day, period: str, times: int):
    """A date moved back ``times`` periods on the driver (months clamp to the month's end)."""
    if period == "week":
        return day - timedelta(days=7 * times)
    months = T.PERIOD_MONTHS[period] * times
    y, m = divmod(day.year * 12 + day.month - 1 - months, 12)
    return day.replace(year=y, month=m + 1, day=min(day.day, calendar.monthrange(y, m + 1)[1]))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return with their default parameters.

_CARD_PERIODS_SQL = """
periods AS (
  SELECT v.period,
         CASE WHEN v.period = 'week' THEN a.anchor - to_days(CAST(isodow(a.anchor) - 1 AS INTEGER))
              ELSE date_trunc(v.period, a.anchor) END AS period_start,
         a.anchor
  FROM (VALUES ('week'), ('month'), ('quarter'), ('year')) AS v(period), anchor AS a
)"""

FLAGSHIP_KPI_CARDS_SQL = """
WITH kept AS (SELECT DISTINCT l_quantity AS x, l_shipdate AS ts FROM lineitem)
SELECT p.period, date_trunc(p.period, TIMESTAMP '1998-08-20 00:00:00') AS period_start,
       CAST(trunc(coalesce(sum(CAST(CASE WHEN isnan(k.x) THEN NULL ELSE k.x END AS DECIMAL(38,10))), 0)) AS BIGINT) AS value
FROM (VALUES ('week'), ('month'), ('quarter'), ('year')) AS p(period)
LEFT JOIN kept AS k
  ON k.ts BETWEEN date_trunc(p.period, TIMESTAMP '1998-08-20 00:00:00') AND TIMESTAMP '1998-08-20 00:00:00'
GROUP BY p.period
"""

INVENTORY_KPI_CARDS_SQL = """
WITH anchor AS (SELECT max(timestamp_delivered) AS anchor FROM deliveries),
""" + _CARD_PERIODS_SQL + """,
kept AS (SELECT DISTINCT delivery_amount AS x, timestamp_delivered AS ts FROM deliveries
         WHERE timestamp_delivered <= (SELECT anchor FROM anchor))
SELECT p.period, p.period_start,
       CAST(trunc(coalesce(sum(CAST(CASE WHEN isnan(k.x) THEN NULL ELSE k.x END AS DECIMAL(38,10))), 0)) AS BIGINT) AS value
FROM periods AS p LEFT JOIN kept AS k ON k.ts BETWEEN p.period_start AND p.anchor
GROUP BY p.period, p.period_start
"""

INVENTORY_KPI_CARDS_BY_GENDER_SQL = """
WITH anchor AS (SELECT max(timestamp_delivered) AS anchor FROM deliveries),
""" + _CARD_PERIODS_SQL + """,
kept AS (
  SELECT DISTINCT gender AS v, delivery_amount AS x, timestamp_delivered AS ts FROM deliveries
  WHERE gender IS NOT NULL AND gender <> 'all' AND timestamp_delivered <= (SELECT anchor FROM anchor)
  UNION ALL
  SELECT DISTINCT 'all' AS v, delivery_amount AS x, timestamp_delivered AS ts FROM deliveries
  WHERE timestamp_delivered <= (SELECT anchor FROM anchor)
),
vals AS (SELECT DISTINCT gender AS v FROM deliveries WHERE gender IS NOT NULL AND gender <> 'all'
         UNION SELECT 'all')
SELECT vals.v AS gender_value, p.period, p.period_start,
       CAST(trunc(coalesce(sum(CAST(CASE WHEN isnan(k.x) THEN NULL ELSE k.x END AS DECIMAL(38,10))), 0)) AS BIGINT) AS value
FROM vals CROSS JOIN periods AS p
LEFT JOIN kept AS k ON k.v = vals.v AND k.ts BETWEEN p.period_start AND p.anchor
GROUP BY vals.v, p.period, p.period_start
"""

WAREHOUSE_KPI_CARDS_SQL = """
WITH anchor AS (SELECT max(timestamp_delivered) AS anchor FROM deliveries),
""" + _CARD_PERIODS_SQL + """,
kept AS (SELECT DISTINCT warehouse AS w, delivery_amount AS x, timestamp_delivered AS ts FROM deliveries
         WHERE timestamp_delivered <= (SELECT anchor FROM anchor)),
houses AS (SELECT DISTINCT warehouse AS w FROM deliveries)
SELECT h.w AS warehouse, p.period, p.period_start,
       CAST(trunc(coalesce(sum(CAST(CASE WHEN isnan(k.x) THEN NULL ELSE k.x END AS DECIMAL(38,10))), 0)) AS BIGINT) AS value
FROM houses AS h CROSS JOIN periods AS p
LEFT JOIN kept AS k ON k.w IS NOT DISTINCT FROM h.w AND k.ts BETWEEN p.period_start AND p.anchor
GROUP BY h.w, p.period, p.period_start
"""

DEDUP_DELIVERIES_SQL = "SELECT DISTINCT delivery_amount, timestamp_delivered FROM deliveries"

FILTER_DELIVERIES_SQL = "SELECT * FROM deliveries"

DIMENSION_MENU_SQL = """
SELECT 'gender' AS dimension, v AS value
FROM (SELECT DISTINCT gender AS v FROM deliveries WHERE gender IS NOT NULL UNION SELECT 'all')
"""

DELIVERY_TIME_BOUNDS_SQL = """
SELECT min(timestamp_delivered) AS min_value, max(timestamp_delivered) AS max_value FROM deliveries
"""

PERIOD_LABELS_SQL = """
SELECT d AS day, strftime(d, '%Y') AS year_label, strftime(d, '%Y') || 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_label,
       strftime(d, '%Y-%m') AS month_label,
       strftime(d - CAST(isodow(d) - 1 AS INTEGER), '%Y-%m-%d') || '/' || strftime(d - CAST(isodow(d) - 1 AS INTEGER) + 6, '%Y-%m-%d') AS week_label,
       dayname(d) AS day_name
FROM (SELECT DISTINCT CAST(timestamp_delivered AS DATE) AS d FROM deliveries)
"""

PERIOD_STARTS_SQL = """
SELECT t, t - to_days(CAST(isodow(t) - 1 AS INTEGER)) AS week_start, date_trunc('week', t) AS week_start_midnight,
       date_trunc('month', t) AS month_start, date_trunc('quarter', t) AS quarter_start, date_trunc('year', t) AS year_start
FROM (SELECT DISTINCT timestamp_delivered AS t FROM deliveries)
"""

FLOOR_TIMESTAMPS_SQL = """
SELECT t, date_trunc('hour', t) AS hour_floor, date_trunc('day', t) AS day_floor
FROM (SELECT DISTINCT loaded_at AS t FROM deliveries)
"""

QUARTER_DAY_OFFSETS_SQL = """
SELECT d AS day, CAST(date_diff('day', CAST(date_trunc('quarter', d) AS DATE), d) AS INTEGER) AS day_of_quarter
FROM (SELECT DISTINCT CAST(timestamp_delivered AS DATE) AS d FROM deliveries)
"""

SHIFT_PERIOD_BOUNDS_SQL = """
SELECT t, p.period,
       CASE p.period WHEN 'week' THEN t - INTERVAL 7 DAY WHEN 'month' THEN t - INTERVAL 1 MONTH
                     WHEN 'quarter' THEN t - INTERVAL 3 MONTH ELSE t - INTERVAL 12 MONTH END AS shifted
FROM (SELECT DISTINCT timestamp_delivered AS t FROM deliveries)
CROSS JOIN (VALUES ('week'), ('month'), ('quarter'), ('year')) AS p(period)
"""

WEEKDAY_PROFILE_BY_MONTH_SQL = """
SELECT dayname(timestamp_delivered) AS day_of_week, strftime(timestamp_delivered, '%Y-%m') AS period_label,
       CAST(sum(CAST(CASE WHEN isnan(delivery_amount) THEN NULL ELSE delivery_amount END AS DECIMAL(38,10))) AS DOUBLE)
         / count(CASE WHEN isnan(delivery_amount) THEN NULL ELSE delivery_amount END) AS mean_amount
FROM deliveries GROUP BY 1, 2
"""

DELIVERY_DAY_RANGE_SQL = """
WITH b AS (SELECT max(CAST(timestamp_delivered AS DATE)) AS e FROM deliveries)
SELECT d.* FROM deliveries AS d, b
WHERE CAST(d.timestamp_delivered AS DATE) BETWEEN b.e - 29 AND b.e
"""

DAILY_ZERO_SERIES_SQL = """
WITH f AS (SELECT min(CAST(timestamp_delivered AS DATE)) AS first_day FROM deliveries)
SELECT CAST(CAST(s AS DATE) AS TIMESTAMP) AS date, 0.0 AS value
FROM f, generate_series(CAST(f.first_day - 14 AS TIMESTAMP), CAST(f.first_day - 8 AS TIMESTAMP), INTERVAL 1 DAY) AS g(s)
WHERE NOT EXISTS (SELECT 1 FROM deliveries
                  WHERE CAST(timestamp_delivered AS DATE) BETWEEN f.first_day - 14 AND f.first_day - 7)
"""

DELIVERY_ROLLING_MEAN_SQL = """
WITH once AS (SELECT DISTINCT ON (delivery_id) delivery_id, timestamp_delivered, delivery_amount FROM deliveries),
daily AS (SELECT CAST(timestamp_delivered AS DATE) AS day,
                 sum(CAST(CASE WHEN isnan(delivery_amount) THEN NULL ELSE delivery_amount END AS DECIMAL(38,10))) AS s
          FROM once GROUP BY 1),
grid AS (SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
filled AS (SELECT g.day, coalesce(CAST(d.s AS DOUBLE), 0.0) AS amount FROM grid AS g LEFT JOIN daily AS d USING (day))
SELECT day, amount,
       CASE WHEN count(*) OVER w = 7 THEN CAST(sum(CAST(amount AS DECIMAL(38,10))) OVER w / 7 AS DOUBLE) END AS rolling_mean
FROM filled WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

DELIVERY_WINDOW_SQL = """
WITH b AS (SELECT max(CAST(timestamp_delivered AS DATE)) AS e FROM deliveries)
SELECT delivery_amount, timestamp_delivered FROM deliveries, b
WHERE CAST(timestamp_delivered AS DATE) BETWEEN b.e - 29 AND b.e + 1
"""

DELIVERY_LOAD_COMPLETENESS_SQL = """
WITH once AS (SELECT DISTINCT ON (delivery_id) * FROM deliveries),
d AS (SELECT CAST(date_trunc('month', timestamp_delivered) AS DATE) AS month,
             CAST(date_diff('day', CAST(timestamp_delivered AS DATE), CAST(loaded_at AS DATE)) AS INTEGER) AS delay_days,
             count(*) AS n,
             sum(CAST(CASE WHEN isnan(delivery_amount) THEN NULL ELSE delivery_amount END AS DECIMAL(38,10))) AS amount
      FROM once GROUP BY ALL)
SELECT month, delay_days, CAST(sum(n) OVER w AS BIGINT) AS loaded,
       CAST(sum(n) OVER w AS DOUBLE) / sum(n) OVER (PARTITION BY month) AS loaded_share,
       coalesce(CAST(sum(amount) OVER w AS DOUBLE), 0.0) AS loaded_amount
FROM d WINDOW w AS (PARTITION BY month ORDER BY delay_days)
"""

WEEKLY_ROW_SHIFT_COMPARISON_SQL = """
WITH b AS (SELECT max(CAST(timestamp_delivered AS DATE)) AS e FROM deliveries),
r AS (SELECT timestamp_delivered, delivery_amount FROM deliveries, b
      WHERE CAST(timestamp_delivered AS DATE) BETWEEN b.e - 27 AND b.e + 1),
p AS (SELECT row_number() OVER (ORDER BY timestamp_delivered, delivery_amount NULLS FIRST) AS row_position,
             timestamp_delivered AS date,
             CASE WHEN delivery_amount IS NULL OR isnan(delivery_amount) THEN 0.0 ELSE delivery_amount END AS v
      FROM r)
SELECT row_position, date, v AS "0_periods_prev", coalesce(lag(v, 7) OVER w, 0.0) AS "1_periods_prev",
       coalesce(lag(v, 14) OVER w, 0.0) AS "2_periods_prev", coalesce(lag(v, 21) OVER w, 0.0) AS "3_periods_prev"
FROM p WINDOW w AS (ORDER BY row_position)
"""

_DAILY_AMOUNTS_SQL = """
daily AS (SELECT {keys}CAST(timestamp_delivered AS DATE) AS d,
                 CAST(sum(CAST(CASE WHEN isnan(delivery_amount) THEN NULL ELSE delivery_amount END AS DECIMAL(38,10))) AS DOUBLE) AS v
          FROM deliveries GROUP BY ALL)"""

MONTHLY_CALENDAR_COMPARISON_SQL = """
WITH b AS (SELECT max(CAST(timestamp_delivered AS DATE)) AS e FROM deliveries),
""" + _DAILY_AMOUNTS_SQL.format(keys="") + """,
grid AS (SELECT o.day_offset, q.i, CAST(CAST(b.e - 27 AS DATE) - to_months(CAST(q.i AS INTEGER)) AS DATE) + CAST(o.day_offset AS INTEGER) AS d
         FROM b, (SELECT range AS day_offset FROM range(0, 28)) AS o, (SELECT range AS i FROM range(0, 4)) AS q),
filled AS (SELECT g.day_offset, g.i, coalesce(daily.v, 0.0) AS v FROM grid AS g LEFT JOIN daily USING (d))
SELECT CAST(b.e - 27 + CAST(day_offset AS INTEGER) AS DATE) AS day, CAST(day_offset AS INTEGER) AS day_offset,
       max(CASE WHEN i = 0 THEN v END) AS "0_periods_prev", max(CASE WHEN i = 1 THEN v END) AS "1_periods_prev",
       max(CASE WHEN i = 2 THEN v END) AS "2_periods_prev", max(CASE WHEN i = 3 THEN v END) AS "3_periods_prev"
FROM filled, b GROUP BY day_offset, b.e
"""

WAREHOUSE_WEEKLY_CALENDAR_COMPARISON_SQL = """
WITH b AS (SELECT max(CAST(timestamp_delivered AS DATE)) AS e FROM deliveries),
""" + _DAILY_AMOUNTS_SQL.format(keys="warehouse, ") + """,
houses AS (SELECT DISTINCT warehouse FROM deliveries),
grid AS (SELECT h.warehouse, o.day_offset, q.i, CAST(b.e - 27 - 7 * q.i + o.day_offset AS DATE) AS d
         FROM houses AS h, b, (SELECT CAST(range AS INTEGER) AS day_offset FROM range(0, 28)) AS o,
              (SELECT CAST(range AS INTEGER) AS i FROM range(0, 4)) AS q),
filled AS (SELECT g.warehouse, g.day_offset, g.i, coalesce(daily.v, 0.0) AS v
           FROM grid AS g LEFT JOIN daily ON daily.warehouse IS NOT DISTINCT FROM g.warehouse AND daily.d = g.d)
SELECT warehouse, CAST(b.e - 27 + day_offset AS DATE) AS day, day_offset,
       max(CASE WHEN i = 0 THEN v END) AS "0_periods_prev", max(CASE WHEN i = 1 THEN v END) AS "1_periods_prev",
       max(CASE WHEN i = 2 THEN v END) AS "2_periods_prev", max(CASE WHEN i = 3 THEN v END) AS "3_periods_prev"
FROM filled, b GROUP BY warehouse, day_offset, b.e
"""

CACHED_LAST_30_DAYS_SQL = """
WITH b AS (SELECT max(timestamp_delivered) AS hi FROM deliveries)
SELECT d.* FROM deliveries AS d, b WHERE d.timestamp_delivered BETWEEN b.hi - INTERVAL 30 DAY AND b.hi
"""
