"""Bursts: stretches of hours in which a series is far busier than usual."""

from __future__ import annotations

from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cheapest_bursts(hours: list[int], counts: list[int], factor: float) -> list[tuple[int, int, int, float]]:
    """The bursts (first hour, last hour, events, strength) of one series, given its hours with events in order.

    Every hour is calm, with the series' mean rate m, or bursting, with ``factor`` times m. An hour with n events
    costs r - n * ln(r) at rate r; each burst costs the logarithm of the number of hours on top. Of all choices the
    cheapest counts. Strength is what a burst's hours save against calm ones.

    One pass keeps the most that can be saved up to an hour, in any way and with that hour bursting. Hours without
    events only lengthen the step between two others.
    """
    total = hours[-1] - hours[0] + 1
    mean, price = sum(counts) / total, log(total)
    idle = (factor - 1) * mean
    any_way, bursting, begins, saved = [], [], [], 0.0
    for i, n in enumerate(counts):
        on = bursting[-1] - (hours[i] - hours[i - 1] - 1) * idle if i else float("-inf")
        anew = saved - price
        begins.append(anew >= on)
        bursting.append(max(on, anew) + n * log(factor) - idle)
        saved = max(saved, bursting[-1])
        any_way.append(saved)
    found, i = [], len(hours) - 1
    while i >= 0:
        if bursting[i] < any_way[i] or any_way[i] <= (any_way[i - 1] if i else 0.0):
            i -= 1
            continue
        last = i
        while not begins[i]:
            i -= 1
        events = sum(counts[i:last + 1])
        found.append((hours[i], hours[last], events, events * log(factor) - idle * (hours[last] - hours[i] + 1)))
        i -= 1
    return found[::-1]


def bursts(hourly: DataFrame, by: str, factor: float) -> DataFrame:
    """Bursts of every series of ``hourly`` (by, hour as a number, n): by, first, last, events, strength.

    A series is one row per hour with events, so a task holds as many rows as there are hours, however many events.
    """
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour")
        found = cheapest_bursts(rows["hour"].tolist(), rows["n"].tolist(), factor)
        return pd.DataFrame([(rows[by].iloc[0], *b) for b in found], columns=[by, "first", "last", "events", "strength"])

    kind = hourly.schema[by].dataType.simpleString()
    return hourly.select(by, "hour", F.col("n")).groupBy(by).applyInPandas(find, f"{by} {kind}, first long, last long, events long, strength double")
