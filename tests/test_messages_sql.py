"""Message jobs against their reference SQL."""

import pytest

from kpiflow.plans import messages as M
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (M.search_messages, M.SEARCH_TOP_TOPIC_SQL),
    (M.latest_messages, M.LATEST_MESSAGES_SQL),
    (M.topic_message_table, M.TOP_TOPIC_MESSAGE_TABLE_SQL),
    (M.messages_page_before, M.FIRST_PAGE_OF_TOP_TOPIC_SQL),
    (M.page_all_matches, M.ALL_PAGES_OF_TOP_TOPIC_SQL),
    (M.messages_by_time, M.MESSAGES_BY_TIME_SQL),
    (M.message_lookback_table, M.LOOKBACK_40000_SECONDS_SQL),
    (M.parse_status_times, M.PARSED_STATUS_TIMES_SQL),
    (M.topic_arrival_gaps, M.TOP_TOPIC_ARRIVAL_GAPS_SQL),
    (M.user_arrival_gaps, M.USER_ARRIVAL_GAPS_SQL),
    (M.user_message_volume, M.DAILY_MESSAGES_PER_USER_SQL),
    (M.topic_volume_rolling, M.TOP_TOPIC_VOLUME_ROLLING_SQL),
    (M.message_volume_calendar, M.WEEKLY_MESSAGE_VOLUME_SQL),
    (M.score_message_sentiment, M.MESSAGE_SENTIMENT_SHARES_SQL),
    (M.topic_sentiment_timeline, M.TOP_TOPIC_HALF_HOUR_SENTIMENT_SQL),
    (M.flatten_archive, M.FLAT_MESSAGE_TABLE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = sf_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)
