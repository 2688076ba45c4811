"""Plan checks: pushed filters and pruned columns, no Python on the row path, no extra shuffles."""

import contextlib
import io
import re

import pytest

from kpiflow.plans import chain, documents, inventory, messages, social


def formatted(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_flagship_pushes_range_and_reads_two_columns(spark, small):
    text = formatted(inventory.flagship_kpi_cards(spark, small))
    assert "LessThanOrEqual(l_shipdate,1998-08-20T00:00)" in text
    assert "GreaterThanOrEqual(l_shipdate,1998-01-01T00:00)" in text
    assert "ReadSchema: struct<l_quantity:double,l_shipdate:timestamp_ntz>" in text


def test_epoch_range_reaches_the_scan(spark, small):
    text = formatted(chain.chain_epoch_range_scan(spark, small))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("transfer_timestamp" in line and "GreaterThanOrEqual" in line for line in pushed)


def test_card_scan_is_pruned_to_the_needed_columns(spark, small):
    text = formatted(inventory.inventory_kpi_cards(spark, small))
    schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema and all("loaded_at" not in line and "warehouse" not in line for line in schema)


ROW_JOBS = [
    inventory.inventory_kpi_cards_by_dimension, inventory.inventory_period_over_period, inventory.delivery_rolling_mean,
    chain.chain_daily_block_kpis, chain.token_transfer_timeline, social.social_metrics_rollup_by_topic,
    documents.flatten_documents, messages.search_messages, messages.messages_by_time, messages.user_arrival_gaps,
    messages.score_message_sentiment, messages.score_message_sentiment_rules, messages.topic_comparison_sentiment,
    messages.approx_arrival_gap_quantiles, messages.page_all_matches,
]


@pytest.mark.parametrize("job", ROW_JOBS, ids=[j.__name__ for j in ROW_JOBS])
def test_no_python_evaluation_in_row_plans(spark, small, job):
    text = formatted(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_sentiment_sums_reuse_the_status_partitioning(spark, small):
    text = formatted(messages.score_message_sentiment(spark, small))
    keys = re.findall(r"Arguments: hashpartitioning\((\w+)#", text)
    # The lexicon is grouped by its lower-cased tokens; statuses move once.
    assert sorted(keys) == ["_groupingexpression", "_groupingexpression", "id"]


def test_positions_window_is_partitioned_by_range(spark, small):
    text = formatted(messages.messages_by_time(spark, small))
    assert "windowspecdefinition(_range" in text


def test_gap_window_is_partitioned_by_author_and_day(spark, small):
    text = formatted(messages.user_arrival_gaps(spark, small))
    assert re.search(r"windowspecdefinition\(user_ID#\d+L, _blk", text)
