"""The block-transaction warehouse and address churn against SQL, and the tables they write."""

import datetime as dt

import pytest

from kpiflow.plans import warehouse
from tests.conftest import assert_matches_sql, sf_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(warehouse.block_tx_warehouse, warehouse.BLOCK_TRANSACTIONS_SQL),
                                      (warehouse.address_churn, warehouse.ADDRESS_CHURN_SQL)],
                         ids=["block_tx_warehouse", "address_churn"])
def test_job_matches_reference_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, sf_dir(scale)), sql, sf_dir(scale))


def test_transactions_without_a_block_are_set_aside(spark, tmp_path):
    got = warehouse.block_tx_warehouse(spark, sf_dir("sf0.01"), f"{tmp_path}/w")
    aside = spark.read.parquet(f"{tmp_path}/w/without_block")
    hashes = spark.read.parquet(f"{sf_dir('sf0.01')}/chain_transactions.parquet").select("transaction_hash").distinct()
    assert got.count() + aside.count() == hashes.count()
    assert not aside.join(got, "block_number", "left_semi").count()


def test_empty_warehouse_can_be_read(spark, tmp_path):
    transactions, blocks = (spark.read.parquet(f"{sf_dir('odd')}/{t}.parquet") for t in ("chain_transactions", "chain_blocks"))
    assert not warehouse.store_block_transactions(transactions, blocks.limit(0), f"{tmp_path}/w").count()


def test_churned_addresses_are_written_by_month(spark, tmp_path):
    """Made-up addresses: one leaves and returns after a quiet month, one leaves for good, nobody sends in March."""
    rows = [("a", 1546300800), ("a", 1546300800), ("b", 1546300800), ("a", 1549000000000), ("a", 1554100000), ("c", 1554100000)]
    spark.createDataFrame(rows, "from_addr string, block_timestamp long").write.parquet(f"{tmp_path}/in/chain_transactions.parquet")
    got = warehouse.address_churn(spark, f"{tmp_path}/in", f"{tmp_path}/lost").orderBy("month").collect()
    assert [tuple(r) for r in got] == [(dt.date(2019, 1, 1), 2, 2, 0, 0, 0), (dt.date(2019, 2, 1), 1, 0, 1, 0, 1),
                                       (dt.date(2019, 3, 1), 0, 0, 0, 0, 1), (dt.date(2019, 4, 1), 2, 1, 0, 1, 0)]
    lost = spark.read.parquet(f"{tmp_path}/lost").select("month", "address").collect()
    assert sorted(map(tuple, lost)) == [(dt.date(2019, 2, 1), "b"), (dt.date(2019, 3, 1), "a")]
