"""Time expressions: epoch normalisation, message time parsing, calendar periods.

Every expression works on ``TIMESTAMP_NTZ`` values holding UTC wall-clock
time, so results never depend on the session time zone. Conversions between
instants and naive times go through microseconds since the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch integers above this many seconds (about the year 2486) are read as
# milliseconds.
MILLISECONDS_ABOVE = 16307632000

# English day and month abbreviations of status creation strings.
DAY_ABBREVIATIONS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# Shape of a status creation string such as "Wed Sep 25 19:08:51 +0000 2019".
STATUS_TIME_REGEX = (
    "^(" + "|".join(DAY_ABBREVIATIONS) + ") (" + "|".join(MONTH_ABBREVIATIONS) + ")"
    r" [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"
)

PERIODS = ("week", "month", "quarter", "year")
CALENDAR_PERIODS = {"W": "week", "M": "month", "Q": "quarter"}
PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a naive timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_to_seconds(x) -> Column:
    """Whole epoch seconds from an integer in seconds or milliseconds (told apart by size)."""
    x = _c(x)
    millis = F.floor(x.cast("decimal(20,0)") / F.lit(1000)).cast("long")
    return F.when(x > F.lit(MILLISECONDS_ABOVE), millis).otherwise(x.cast("long"))


def seconds_to_ntz(seconds) -> Column:
    """Naive UTC wall clock of whole epoch seconds."""
    return F.timestamp_add("SECOND", _c(seconds), epoch_ntz())


def normalize_epoch(x) -> Column:
    """Naive UTC time of an epoch integer whose unit (s or ms) is unknown."""
    return seconds_to_ntz(epoch_to_seconds(x))


def instant_to_ntz(instant) -> Column:
    """Naive UTC wall clock of an instant (``TIMESTAMP``), independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(instant)), epoch_ntz())


def ntz_to_epoch_micros(ts) -> Column:
    """Microseconds since the epoch of a naive UTC timestamp."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), _c(ts))


def ntz_to_epoch_seconds(ts) -> Column:
    """Epoch seconds (with fractions) of a naive UTC timestamp."""
    return ntz_to_epoch_micros(ts) / F.lit(1_000_000.0)


def status_instant(s) -> Column:
    """Instant written in a status creation string, offset applied; null for any other form."""
    s = _c(s)
    return F.when(
        s.rlike(STATUS_TIME_REGEX),
        F.try_to_timestamp(F.substring(s, 5, 26), F.lit("MMM dd HH:mm:ss Z yyyy")),
    )


def status_time_utc(s) -> Column:
    """Naive UTC wall clock of a status creation string (offset applied)."""
    return instant_to_ntz(status_instant(s))


def status_wall_clock(s) -> Column:
    """The date and time digits written in a status creation string, offset ignored."""
    s = _c(s)
    as_utc = F.concat(F.substring(s, 5, 15), F.lit(" +0000 "), F.substring(s, 27, 4))
    parsed = F.try_to_timestamp(as_utc, F.lit("MMM dd HH:mm:ss Z yyyy"))
    return instant_to_ntz(F.when(s.rlike(STATUS_TIME_REGEX), parsed))


def status_epoch_seconds(s) -> Column:
    """Epoch seconds (double) of a status creation string, offset applied."""
    return F.unix_micros(status_instant(s)) / F.lit(1_000_000.0)


def day_start(ts) -> Column:
    """00:00 of the timestamp's date, as a naive timestamp."""
    return F.to_date(_c(ts)).cast("timestamp_ntz")


def hour_start(ts) -> Column:
    """The timestamp with minutes, seconds and fractions cleared."""
    ts = _c(ts)
    return F.timestamp_add("HOUR", F.hour(ts), day_start(ts))


def week_start(ts, midnight: bool = False) -> Column:
    """Monday of the timestamp's week, at its time of day (or 00:00 with ``midnight``)."""
    ts = _c(ts)
    monday = F.timestamp_add("DAY", -F.weekday(ts), ts)
    return day_start(monday) if midnight else monday


def period_start(ts, period: str, week_midnight: bool = False) -> Column:
    """Start of the week, month, quarter or year containing ``ts``."""
    ts = _c(ts)
    if period == "week":
        return week_start(ts, week_midnight)
    if period in ("month", "quarter", "year"):
        return F.trunc(F.to_date(ts), period).cast("timestamp_ntz")
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def calendar_period_start(day, period: str) -> Column:
    """First day (a date) of the calendar week (Monday), month or quarter of ``day``."""
    period = CALENDAR_PERIODS.get(period, period)
    d = F.to_date(_c(day))
    if period == "week":
        return F.date_sub(d, F.weekday(d))
    if period in ("month", "quarter", "year"):
        return F.trunc(d, period)
    raise ValueError(f"unknown calendar period {period!r}")


def calendar_period_end(start, period: str) -> Column:
    """Last day of the calendar period that begins on ``start``."""
    period = CALENDAR_PERIODS.get(period, period)
    start = _c(start)
    if period == "week":
        return F.date_add(start, 6)
    return F.date_sub(F.add_months(start, {"month": 1, "quarter": 3, "year": 12}[period]), 1)


def calendar_step(period: str) -> Column:
    """The interval between consecutive calendar period starts."""
    period = CALENDAR_PERIODS.get(period, period)
    if period == "week":
        return F.expr("INTERVAL 7 DAYS")
    return F.expr(f"INTERVAL {PERIOD_MONTHS[period]} MONTHS")


def day_of_quarter(day) -> Column:
    """Whole days since the first day of the date's quarter, from 0."""
    d = F.to_date(_c(day))
    return F.datediff(d, F.trunc(d, "quarter"))


def shift_back(ts, period: str, times=1) -> Column:
    """Move a timestamp or date back ``times`` weeks, months, quarters or years.

    Months clamp to the end of the target month and the time of day is kept.
    """
    ts = _c(ts)
    times = times if isinstance(times, Column) else F.lit(int(times))
    if period == "week":
        return F.timestamp_add("DAY", -times * 7, ts)
    months = F.lit(PERIOD_MONTHS[period]) * times
    return ts - F.make_ym_interval(F.lit(0), months.cast("int"))


def shift_date_back(day, period: str, times=1) -> Column:
    """Date version of :func:`shift_back`."""
    day = _c(day)
    times = times if isinstance(times, Column) else F.lit(int(times))
    if period == "week":
        return F.date_sub(day, (times * 7).cast("int"))
    return F.add_months(day, (-F.lit(PERIOD_MONTHS[period]) * times).cast("int"))


def year_label(day) -> Column:
    return F.date_format(_c(day), "yyyy")


def quarter_label(day) -> Column:
    d = _c(day)
    return F.concat(F.date_format(d, "yyyy"), F.lit("Q"), F.quarter(d).cast("string"))


def month_label(day) -> Column:
    return F.date_format(_c(day), "yyyy-MM")


def week_label(day) -> Column:
    """'YYYY-MM-DD/YYYY-MM-DD': the Monday and Sunday of the date's week."""
    monday = calendar_period_start(day, "week")
    return F.concat(F.date_format(monday, "yyyy-MM-dd"), F.lit("/"), F.date_format(F.date_add(monday, 6), "yyyy-MM-dd"))


def day_name(day) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(_c(day), "EEEE")


def period_label(day, period: str) -> Column:
    return {"year": year_label, "quarter": quarter_label, "month": month_label, "week": week_label}[period](day)


def relative_day(ts, delta: int) -> Column:
    """The date ``delta`` days from the timestamp's date, as 'YYYY-MM-DD'."""
    return F.date_format(F.date_add(F.to_date(_c(ts)), int(delta)), "yyyy-MM-dd")


def format_seconds(ts) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text of a timestamp."""
    return F.date_format(_c(ts), "yyyy-MM-dd HH:mm:ss")


def micros_between(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


# Text form accepted for plain date-time strings.
DATETIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def to_utc_time(x, dtype) -> Column:
    """A naive UTC time from an epoch integer (seconds or milliseconds), a date-time string or a timestamp.

    ``dtype`` is the column's Spark type and picks the conversion; text that
    does not parse gives null.
    """
    from pyspark.sql import types as TT

    x = _c(x)
    if isinstance(dtype, (TT.LongType, TT.IntegerType, TT.ShortType, TT.DecimalType)):
        return normalize_epoch(x)
    if isinstance(dtype, TT.StringType):
        as_utc = F.try_to_timestamp(F.concat(x, F.lit(" +0000")), F.lit(DATETIME_TEXT_FORMAT + " Z"))
        return instant_to_ntz(as_utc)
    if isinstance(dtype, TT.TimestampNTZType):
        return x
    if isinstance(dtype, TT.TimestampType):
        return instant_to_ntz(x)
    if isinstance(dtype, TT.DateType):
        return x.cast("timestamp_ntz")
    raise TypeError(f"cannot read {dtype} as a time")


def epoch_seconds_whole(ts) -> Column:
    """Whole epoch seconds of a naive UTC time (fractions dropped toward the past)."""
    return F.floor(ntz_to_epoch_micros(ts) / F.lit(1_000_000)).cast("long")
