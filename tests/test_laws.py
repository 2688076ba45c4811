"""Laws the jobs promise: fill keeps rows, drop only removes, labels read as stated, snapshots copy whole tables."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from kpiflow.operators import kpi
from kpiflow.plans import maintenance, social
from kpiflow.sources.tables import read_table
from tests.conftest import assert_rows_equal


def test_fill_keeps_every_row_and_drop_only_removes(spark, small):
    raw = read_table(spark, small, "social_metrics")
    filled = social.fill_missing_metrics(spark, small)
    dropped = social.fill_missing_metrics(spark, small, mode="drop")
    assert filled.count() == raw.count() and dropped.count() <= raw.count()
    nulls = F.lit(False)
    for c in social.METRICS:
        nulls = nulls | F.col(c).isNull() | (F.isnan(F.col(c)) if c in social.AVERAGED_METRICS else F.lit(False))
    assert filled.where(nulls).count() == 0 and dropped.where(nulls).count() == 0


def test_card_labels(spark):
    df = spark.createDataFrame([(3, 0.3), (4, 0.3449), (None, None)], "n long, share double")
    got = {r.metric: (r.value, r.label) for r in kpi.format_metrics(df, {"n": "sum", "share": "mean"}).collect()}
    assert got["n"] == (7.0, "7") and got["share"] == (0.322, "0.322%")
    empty = spark.createDataFrame([(None, None)], "n long, share double")
    got = {r.metric: (r.value, r.label) for r in kpi.format_metrics(empty, {"n": "sum", "share": "mean"}).collect()}
    assert got == {"n": (None, None), "share": (None, None)}


def test_snapshots_copy_whole_tables_to_named_folders(spark, small):
    root = tempfile.mkdtemp(prefix="snapshots-")
    at = dt.datetime(2020, 5, 25, 2, 38, 36)
    manifest = maintenance.collection_snapshots(spark, small, snapshot_root=root, at=at,
                                                tables=["deliveries", "backup_snapshots"]).collect()
    for row in manifest:
        assert row.location == os.path.join(root, f"{row.collection}_2020-05-25~02:38:36")
        assert row.snapshot_ts == at
        original = read_table(spark, small, row.collection)
        copy = spark.read.parquet(row.location)
        assert row.row_count == original.count()
        assert_rows_equal(copy.collect(), original.collect())


def test_dimension_filters_commute(spark, small):
    deliveries = read_table(spark, small, "deliveries")
    one = kpi.filter_dimensions(kpi.filter_dimensions(deliveries, {"gender": "Male"}), {"warehouse": "WH-NORTH-01"})
    other = kpi.filter_dimensions(kpi.filter_dimensions(deliveries, {"warehouse": "WH-NORTH-01"}), {"gender": "Male"})
    assert_rows_equal(one.collect(), other.collect())
    assert kpi.filter_dimensions(deliveries, {"gender": "all", "warehouse": "all"}).count() == deliveries.count()
