"""Volume forecasts: exact recovery of a noiseless series and a held-out accuracy check."""

import datetime as dt

import numpy as np
import pandas as pd

from kpiflow.operators.forecast import fit_and_forecast, forecast_series
from kpiflow.plans import messages as M


def test_noiseless_trend_and_weekday_are_recovered():
    days = pd.date_range("2020-01-06", periods=56, freq="D")
    weekday_effect = np.array([0, 5, 3, 2, 1, 8, 4])
    values = 10 + 0.5 * np.arange(56) + weekday_effect[days.weekday]
    out = fit_and_forecast(pd.DataFrame({"day": days.date, "value": values}), horizon=7)
    future = pd.date_range("2020-03-02", periods=7, freq="D")
    expected = 10 + 0.5 * np.arange(56, 63) + weekday_effect[future.weekday]
    assert np.allclose(out["forecast"].to_numpy(), expected)
    assert np.allclose(out["lower"], out["forecast"]) and np.allclose(out["upper"], out["forecast"])


def test_distributed_forecast_matches_local_fit(spark):
    rows = [("a", dt.date(2020, 1, 1) + dt.timedelta(days=i), float(i % 7 + i)) for i in range(30)]
    rows += [("b", dt.date(2020, 2, 1) + dt.timedelta(days=i), 3.0) for i in range(10)]
    df = spark.createDataFrame(rows, "k string, d date, v double")
    got = {(r["series"], r["day"]): r["forecast"] for r in forecast_series(df, "k", "d", "v", horizon=3).collect()}
    local = fit_and_forecast(pd.DataFrame({"day": [r[1] for r in rows[:30]], "value": [r[2] for r in rows[:30]]}), 3)
    for _, r in local.iterrows():
        assert abs(got[("a", r["day"])] - r["forecast"]) < 1e-9
    assert all(abs(got[("b", dt.date(2020, 2, 11) + dt.timedelta(days=i))] - 3.0) < 1e-9 for i in range(3))


def test_held_out_error_is_no_worse_than_flat_mean(spark, medium):
    """Fit on all but the last 28 days of the busiest term, then score the held-out days."""
    daily = (M._messages(spark, medium, ["created_at", "query"]).where("created_utc IS NOT NULL")
             .groupBy("query", M.F.to_date("created_utc").alias("day")).count().toPandas())
    top = daily.groupby("query")["count"].sum().idxmax()
    series = daily[daily["query"] == top].set_index("day")["count"]
    full = pd.Series(0.0, index=pd.date_range(series.index.min(), series.index.max(), freq="D").date)
    full.update(series.astype(float))
    train, test = full.iloc[:-28], full.iloc[-28:]
    fc = fit_and_forecast(pd.DataFrame({"day": train.index, "value": train.values}), horizon=28)
    model_error = np.mean(np.abs(fc["forecast"].to_numpy() - test.to_numpy()))
    flat_error = np.mean(np.abs(train.mean() - test.to_numpy()))
    assert model_error <= flat_error * 1.05
