"""Per-series volume forecasts: linear trend plus weekday effects, fitted by least squares.

The input is an aggregated, gap-filled daily series per key (one row per key
and day), so each group handed to pandas holds one value per day of the
series, however many raw rows produced it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

FORECAST_SCHEMA = "series string, day date, forecast double, lower double, upper double"


def _design(days: pd.Series, origin: pd.Timestamp) -> np.ndarray:
    t = (pd.to_datetime(days) - origin).dt.days.to_numpy(dtype=float)
    weekday = pd.to_datetime(days).dt.weekday.to_numpy()
    columns = [np.ones_like(t), t] + [(weekday == d).astype(float) for d in range(1, 7)]
    return np.column_stack(columns)


def fit_and_forecast(history: pd.DataFrame, horizon: int, z: float = 1.96) -> pd.DataFrame:
    """Forecast ``horizon`` days after the last day of one series (columns ``day``, ``value``)."""
    history = history.sort_values("day")
    days = pd.to_datetime(history["day"])
    origin = days.iloc[0]
    y = history["value"].to_numpy(dtype=float)
    x = _design(days, origin)
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ coef
    dof = max(len(y) - np.linalg.matrix_rank(x), 1)
    sigma = float(np.sqrt(np.sum(resid ** 2) / dof)) if len(y) > 1 else 0.0
    future = pd.Series(pd.date_range(days.iloc[-1] + pd.Timedelta(days=1), periods=horizon, freq="D"))
    yhat = np.clip(_design(future, origin) @ coef, 0.0, None)
    return pd.DataFrame({
        "day": future.dt.date,
        "forecast": yhat,
        "lower": np.clip(yhat - z * sigma, 0.0, None),
        "upper": yhat + z * sigma,
    })


def forecast_series(daily: DataFrame, key: str, day: str, value: str, horizon: int = 14) -> DataFrame:
    """Forecasts for every series of a gap-filled daily table, one row per series and future day."""

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        out = fit_and_forecast(pdf.rename(columns={day: "day", value: "value"}), horizon)
        out.insert(0, "series", str(pdf[key].iloc[0]))
        return out

    return daily.select(key, day, value).groupBy(key).applyInPandas(per_series, FORECAST_SCHEMA)
