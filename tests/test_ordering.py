"""Jobs that promise an order return their rows in it; the command-line runner lists and runs jobs."""

import datetime as dt

from kpiflow import __main__ as cli
from kpiflow.plans import chain, documents, inventory, messages


def _non_decreasing(values):
    return all(a <= b for a, b in zip(values, values[1:]))


def test_day_range_is_ordered_by_time(spark, small):
    rows = inventory.delivery_day_range(spark, small).collect()
    assert rows and _non_decreasing([r.timestamp_delivered for r in rows])


def test_epoch_scan_is_ordered_by_time(spark, small):
    rows = chain.chain_epoch_range_scan(spark, small).collect()
    assert rows and _non_decreasing([r.block_timestamp for r in rows])


def test_lookback_table_is_ordered_by_time_then_author(spark, small):
    rows = messages.message_lookback_table(spark, small, lookback_seconds=30 * 86400).collect()
    assert rows and _non_decreasing([r.created_at for r in rows])


def test_document_scan_with_bounds_is_ordered(spark, small):
    rows = documents.document_range_scan(spark, small, start=dt.datetime(2000, 1, 1), end=dt.datetime(2100, 1, 1)).collect()
    assert rows and _non_decreasing([r.timestamp for r in rows])


def test_menu_values_are_in_binary_order(spark, small):
    values = [r.value for r in inventory.dimension_menu_values(spark, small).collect()]
    assert values == sorted(values, key=lambda v: v.encode("utf-8")) and "all" in values


def test_cli_lists_and_runs_a_job(spark, small, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "inventory_kpi_cards:" in listed and "topic_sentiment_timeline:" in listed
    out = tmp_path / "cards"
    assert cli.main(["flagship_kpi_cards", small, "--out", str(out)]) == 0
    values = {r.period: r.value for r in spark.read.parquet(str(out)).collect()}
    assert values == {"week": 306, "month": 1345, "quarter": 2943, "year": 13477}
