"""Stored day-partitioned tables: reruns change nothing, deletes keep nulls, a stopped replay resumes."""

import datetime as dt
import os

import pytest

from kpiflow.plans import maintenance as MT
from kpiflow.sources import storage as ST
from kpiflow.sources.tables import DELIVERIES
from tests.conftest import assert_matches_sql, sf_dir

D = dt.datetime


def _table(spark, rows):
    db = MT.new_database(spark, "test")
    name = f"{db}.deliveries"
    ST.create_day_partitioned_table(spark, name, DELIVERIES, "timestamp_delivered", "delivery_day")
    if rows:
        ST.append_rows(spark, name, spark.createDataFrame(rows, DELIVERIES))
    return name


def _row(i, ts, amount=1.0):
    return (i, ts, amount, "Male", "WH-1", ts)


def test_create_is_idempotent_and_keeps_rows(spark):
    name = _table(spark, [_row(1, D(2024, 1, 1, 9))])
    again = ST.create_day_partitioned_table(spark, name, DELIVERIES, "timestamp_delivered", "delivery_day")
    assert [r.column_name for r in again.collect()][-1] == "delivery_day"
    assert spark.table(name).count() == 1


def test_replace_range_drops_gap_days_and_is_idempotent(spark):
    name = _table(spark, [_row(i, D(2024, 1, d, 12)) for i, d in enumerate([1, 2, 3, 4])])
    batch = spark.createDataFrame([_row(10, D(2024, 1, 1, 18)), _row(11, D(2024, 1, 3, 6))], DELIVERIES)
    ST.replace_day_range(spark, name, batch)
    first = sorted(r.delivery_id for r in ST.read_stored(spark, name).collect())
    ST.replace_day_range(spark, name, batch)
    assert first == [3, 10, 11]
    assert sorted(r.delivery_id for r in ST.read_stored(spark, name).collect()) == first
    ST.replace_day_range(spark, name, batch.limit(0))
    assert spark.table(name).count() == 3


def test_delete_by_value_keeps_nulls_and_treats_nan_as_largest(spark):
    rows = [_row(1, D(2024, 1, 1), 1.0), _row(2, D(2024, 1, 1), 5.0), _row(3, D(2024, 1, 2), None),
            _row(4, D(2024, 1, 2), float("nan")), _row(5, D(2024, 1, 3), 9.0)]
    name = _table(spark, rows)
    ST.delete_range(spark, name, "delivery_amount", 2.0, 100.0)
    assert sorted(r.delivery_id for r in ST.read_stored(spark, name).collect()) == [1, 3, 4]
    with pytest.raises(ValueError):
        ST.delete_range(spark, name, "no_such_column", 1, 2)
    assert spark.table(name).count() == 3


def test_delete_whole_days_of_a_time_column(spark):
    name = _table(spark, [_row(i, D(2024, 1, d, 23)) for i, d in enumerate([1, 2, 3, 4])])
    ST.delete_range(spark, name, "timestamp_delivered", "2024-01-02 10:00:00", "2024-01-03 01:00:00")
    assert sorted(r.timestamp_delivered.day for r in ST.read_stored(spark, name).collect()) == [1, 4]


def test_drop_removes_table_and_files(spark):
    name = _table(spark, [_row(1, D(2024, 1, 1))])
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type
    out = ST.drop_table(spark, name).first()
    assert out.existed and not out.exists_after
    assert not os.path.exists(location.replace("file:", ""))
    assert not ST.drop_table(spark, name).first().existed


def test_stopped_replay_resumes_with_the_next_month(spark, monkeypatch):
    folder = sf_dir("sf0.001")
    database = MT.new_database(spark, "replay")
    real = ST.replace_day_range
    calls = {"n": 0}

    def flaky(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 4:
            raise RuntimeError("stopped")
        return real(*args, **kwargs)

    monkeypatch.setattr(ST, "replace_day_range", flaky)
    with pytest.raises(RuntimeError):
        MT.sequential_range_upserts(spark, folder, database=database)
    stopped_after = ST.get_property(spark, f"{database}.deliveries", MT.REPLAYED_THROUGH)
    assert stopped_after is not None and stopped_after.endswith("-01")
    monkeypatch.setattr(ST, "replace_day_range", real)
    result = MT.sequential_range_upserts(spark, folder, database=database)
    assert_matches_sql(result, MT.REPLAYED_MONTH_END_RELOADS_SQL, folder)


def test_append_matches_columns_by_name_and_keeps_copies(spark):
    name = _table(spark, [_row(1, D(2024, 1, 1, 9))])
    batch = spark.createDataFrame([_row(2, D(2024, 1, 2, 9)), _row(2, D(2024, 1, 2, 9))], DELIVERIES)
    ST.append_rows(spark, name, batch.select(*reversed(batch.columns)))
    rows = ST.read_stored(spark, name).collect()
    assert sorted(r.delivery_id for r in rows) == [1, 2, 2]
    assert all(r.gender == "Male" and r.warehouse == "WH-1" for r in rows)
