"""Chain, social metric and document jobs against their reference SQL."""

import pytest

from kpiflow.plans import archive_metrics as AM
from kpiflow.plans import chain as C
from kpiflow.plans import documents as D
from kpiflow.plans import social as S
from kpiflow.plans import transfers as TR
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (C.normalize_epoch_times, C.NORMALIZE_EPOCH_TIMES_SQL),
    (C.relative_day_strings, C.RELATIVE_DAY_STRINGS_SQL),
    (C.rename_chain_columns, C.RENAMED_CHAIN_BLOCKS_SQL),
    (C.chain_daily_block_kpis, C.CHAIN_DAILY_BLOCK_KPIS_SQL),
    (C.chain_epoch_range_scan, C.TRANSFERS_LAST_30_DAYS_SQL),
    (C.token_transfer_timeline, C.HOURLY_TRANSFER_TIMELINE_SQL),
    (C.transaction_rolling_volume, C.DAILY_TRANSACTIONS_ROLLING_SQL),
    (C.top_miners, C.TOP_20_MINERS_SQL),
    (S.social_metrics_calendar_rollup, S.WEEKLY_METRICS_ROLLUP_SQL),
    (S.social_metrics_rollup_by_topic, S.WEEKLY_METRICS_ROLLUP_BY_TOPIC_SQL),
    (S.social_ratio_timeline, S.MONTHLY_MENTION_RATIOS_SQL),
    (S.social_ratio_timeline_by_topic, S.MONTHLY_MENTION_RATIOS_BY_TOPIC_SQL),
    (S.social_ratio_cards, S.MENTION_RATIO_CARDS_LAST_90_DAYS_SQL),
    (S.resample_metrics, S.RESAMPLE_METRICS_3H_SQL),
    (S.fill_missing_metrics, S.FILLED_METRICS_SQL),
    (S.format_kpi_values, S.METRIC_CARD_VALUES_SQL),
    (S.social_kpi_cards, S.SOCIAL_METRIC_CARDS_SQL),
    (S.significant_metrics, S.METRICS_MOVING_WITH_MENTIONS_SQL),
    (TR.token_usd_volume, TR.DAILY_USD_VOLUME_SQL),
    (TR.token_holder_balances, TR.HOLDER_BALANCES_SQL),
    (AM.social_metrics_from_archive, AM.SOCIAL_METRICS_FROM_ARCHIVE_SQL),
    (D.flatten_documents, D.FLATTENED_DOCUMENTS_SQL),
    (D.document_range_scan, D.FLATTENED_DOCUMENTS_WITHOUT_ID_SQL),
    (D.document_calendar_scan, D.DOCUMENTS_LAST_90_DAYS_WITH_CALENDAR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = sf_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)
