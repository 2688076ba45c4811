"""Numeric helpers: NaN handling, truncation, half-up rounding and card labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def clean(x) -> Column:
    """NaN becomes null, so aggregates skip it like a null."""
    x = _c(x)
    return F.when(~F.isnan(x), x)


def nan_to_null(df, columns):
    """Replace NaN by null in the given floating-point columns."""
    return df.withColumns({c: clean(c) for c in columns})


def truncate_to_long(x) -> Column:
    """Truncate toward zero to a whole number."""
    return _c(x).cast("long")


def round_half_up(x, places: int) -> Column:
    """Round half away from zero on the value's shortest decimal form."""
    return F.round(_c(x), places)


def exact_share_half_up(part, total, places: int = 2) -> Column:
    """``part / total`` rounded half up, computed on exact decimals (both non-negative)."""
    scale = 10 ** places
    p = _c(part).cast("decimal(38,6)")
    q = _c(total).cast("decimal(38,6)")
    numerator = p * F.lit(2 * scale) + q
    return (F.floor(numerator / (q * F.lit(2))) / F.lit(scale)).cast("double")


def last_token(name: str) -> str:
    """The part of a column name after its last underscore."""
    return name.rsplit("_", 1)[-1]
