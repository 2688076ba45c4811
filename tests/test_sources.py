"""Readers: JSON archives with the declared nested schema read back like the Parquet table."""

import tempfile

from kpiflow.sources import archive as A
from kpiflow.sources.tables import read_files, read_table
from tests.conftest import assert_rows_equal

MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def test_json_archive_reads_like_parquet(spark, small):
    statuses = read_table(spark, small, "statuses")
    folder = tempfile.mkdtemp(prefix="archive-") + "/json"
    statuses.write.option("timestampNTZFormat", MICROS).json(folder)
    back = read_files(spark, folder, "statuses", fmt="json", timestampNTZFormat=MICROS)
    assert back.schema == statuses.schema
    assert_rows_equal(back.collect(), statuses.collect())


def test_flat_messages_from_json_match_parquet(spark, small):
    statuses = read_table(spark, small, "statuses")
    folder = tempfile.mkdtemp(prefix="archive-") + "/json"
    statuses.write.option("timestampNTZFormat", MICROS).json(folder)
    cols = ["created_at", "text", "full_text", "user"]
    archive = read_files(spark, folder, "statuses", fmt="json", timestampNTZFormat=MICROS)
    from_json = A.flatten_statuses(A.latest_statuses(archive, cols))
    from_parquet = A.flatten_statuses(A.latest_statuses(statuses, cols))
    assert_rows_equal(from_json.collect(), from_parquet.collect())
