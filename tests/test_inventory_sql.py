"""Inventory jobs against their reference SQL."""

import pytest

from kpiflow.plans import inventory as I
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (I.flagship_kpi_cards, I.FLAGSHIP_KPI_CARDS_SQL),
    (I.inventory_kpi_cards, I.INVENTORY_KPI_CARDS_SQL),
    (I.inventory_kpi_cards_by_dimension, I.INVENTORY_KPI_CARDS_BY_GENDER_SQL),
    (I.warehouse_kpi_cards, I.WAREHOUSE_KPI_CARDS_SQL),
    (I.dedup_deliveries, I.DEDUP_DELIVERIES_SQL),
    (I.filter_deliveries, I.FILTER_DELIVERIES_SQL),
    (I.dimension_menu_values, I.DIMENSION_MENU_SQL),
    (I.delivery_time_bounds, I.DELIVERY_TIME_BOUNDS_SQL),
    (I.period_labels, I.PERIOD_LABELS_SQL),
    (I.period_starts, I.PERIOD_STARTS_SQL),
    (I.floor_timestamps, I.FLOOR_TIMESTAMPS_SQL),
    (I.quarter_day_offsets, I.QUARTER_DAY_OFFSETS_SQL),
    (I.shift_period_bounds, I.SHIFT_PERIOD_BOUNDS_SQL),
    (I.inventory_weekday_profile, I.WEEKDAY_PROFILE_BY_MONTH_SQL),
    (I.delivery_day_range, I.DELIVERY_DAY_RANGE_SQL),
    (I.daily_zero_series, I.DAILY_ZERO_SERIES_SQL),
    (I.delivery_rolling_mean, I.DELIVERY_ROLLING_MEAN_SQL),
    (I.delivery_window_load, I.DELIVERY_WINDOW_SQL),
    (I.delivery_load_completeness, I.DELIVERY_LOAD_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = sf_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)


def test_flagship_values(spark, small):
    got = {r["period"]: r["value"] for r in I.flagship_kpi_cards(spark, small).collect()}
    assert got == {"week": 306, "month": 1345, "quarter": 2943, "year": 13477}


def test_cards_for_one_gender_with_midnight_week(spark, medium):
    anchor = "2020-06-17 15:30:00"
    sql = f"""
    WITH kept AS (SELECT DISTINCT delivery_amount AS x, timestamp_delivered AS ts FROM deliveries
                  WHERE gender = 'Male' AND timestamp_delivered <= TIMESTAMP '{anchor}')
    SELECT p.period, date_trunc(p.period, TIMESTAMP '{anchor}') AS period_start,
           CAST(trunc(coalesce(sum(CAST(CASE WHEN isnan(k.x) THEN NULL ELSE k.x END AS DECIMAL(38,10))), 0)) AS BIGINT) AS value
    FROM (VALUES ('week'), ('month'), ('quarter'), ('year')) AS p(period)
    LEFT JOIN kept AS k ON k.ts BETWEEN date_trunc(p.period, TIMESTAMP '{anchor}') AND TIMESTAMP '{anchor}'
    GROUP BY p.period
    """
    job = I.inventory_kpi_cards(spark, medium, anchor=anchor, gender="Male", week_midnight=True)
    assert_matches_sql(job, sql, medium)


def test_quarterly_calendar_comparison_matches_brute_force(spark, small):
    import calendar
    import datetime as dt
    import math

    from kpiflow.sources.tables import read_table

    daily = {}
    for r in read_table(spark, small, "deliveries").collect():
        if r.delivery_amount is not None and not math.isnan(r.delivery_amount):
            d = r.timestamp_delivered.date()
            daily[d] = daily.get(d, 0.0) + r.delivery_amount

    def back(day, months):
        y, m = divmod(day.year * 12 + day.month - 1 - months, 12)
        return day.replace(year=y, month=m + 1, day=min(day.day, calendar.monthrange(y, m + 1)[1]))

    start, end = dt.date(2019, 3, 31), dt.date(2019, 4, 9)
    got = {r.day: r for r in I.inventory_period_over_period_calendar(spark, small, start=start, end=end,
                                                                      period="quarter", k=2).collect()}
    assert sorted(got) == [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    for day, row in got.items():
        offset = (day - start).days
        for i in range(3):
            expected = daily.get(back(start, 3 * i) + dt.timedelta(days=offset), 0.0)
            assert abs(row[f"{i}_periods_prev"] - expected) < 1e-6
