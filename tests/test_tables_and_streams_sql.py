"""Comparison, stored-table, export and stream jobs against their reference SQL."""

import pytest

from kpiflow.plans import inventory as I
from kpiflow.plans import maintenance as MT
from kpiflow.plans import messages as M
from kpiflow.plans import streams as ST
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (I.inventory_period_over_period, I.WEEKLY_ROW_SHIFT_COMPARISON_SQL),
    (I.inventory_period_over_period_calendar, I.MONTHLY_CALENDAR_COMPARISON_SQL),
    (I.warehouse_period_over_period, I.WAREHOUSE_WEEKLY_CALENDAR_COMPARISON_SQL),
    (I.cached_range_slice, I.CACHED_LAST_30_DAYS_SQL),
    (MT.append_deliveries, MT.ALL_DELIVERIES_SQL),
    (MT.delete_delivery_range, MT.DELIVERIES_WITHOUT_LAST_30_DAYS_SQL),
    (MT.delivery_range_upsert, MT.UPSERTED_LAST_30_DAYS_SQL),
    (MT.create_partitioned_table, MT.DELIVERIES_TABLE_COLUMNS_SQL),
    (MT.table_export_csv, MT.ALL_DELIVERIES_SQL),
    (MT.snapshot_freshness, MT.FRESHNESS_OF_DASHBOARD_TABLES_SQL),
    (M.message_export_tsv, M.FLAT_MESSAGE_TABLE_SQL),
    (M.message_archive_flatten, M.FLAT_MESSAGE_TABLE_SQL),
    (ST.message_archive_ingest_stream, ST.INGESTED_ARCHIVE_SQL),
    (ST.stream_status_dedup, ST.FIRST_FETCHED_STATUSES_SQL),
    (ST.stream_delivery_daily_totals, ST.DAILY_DELIVERY_TOTALS_SQL),
    (ST.stream_chain_blocks_ingest, ST.CLEAN_BLOCKS_SQL),
    (ST.topic_timeline_stream, ST.TOP_TOPIC_HALF_HOUR_STREAM_SQL),
    (M.topic_comparison_sentiment, M.ALL_TOPICS_HOURLY_SENTIMENT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = sf_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)


def test_month_end_replay_matches_its_law(spark):
    folder = sf_dir("sf0.001")
    assert_matches_sql(MT.sequential_range_upserts(spark, folder), MT.REPLAYED_MONTH_END_RELOADS_SQL, folder)
