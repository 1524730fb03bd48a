"""Stored tables and the jobs that maintain them tolerate failures, restarts and reruns."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.comparison import count_rows_by_file
from tests.stops import Stopped, stopping_before
from wickline.functions.times import HOUR
from wickline.plans.ingestion import source_snapshots
from wickline.sources import store
from wickline.sources.files import HadoopDirectory
from wickline.sources.store import StoredTable


def numbers(spark, ids, value=0):
    return spark.range(ids.start, ids.stop, numPartitions=1).withColumn(
        "value", lit(value)
    )


def read_sorted_rows(table):
    return sorted(map(tuple, StoredTable(table.spark, table.path).read().collect()))


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(numbers(spark, range(2)))
    previous_df = table.read()
    with stopping_before((tmp_path, 2)), pytest.raises(Stopped):
        table.replace(numbers(spark, range(5)))
    assert read_sorted_rows(table) == [(0, 0), (1, 0)]
    table.replace(numbers(spark, range(1), value=7))
    assert read_sorted_rows(table) == [(0, 7)]
    assert previous_df.count() == 2


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = StoredTable(spark, tmp_path)
    second_writer = StoredTable(spark, tmp_path)
    first_writer.replace(numbers(spark, range(1)))
    with pytest.raises(FileExistsError):
        second_writer.replace(numbers(spark, range(9)))
    assert read_sorted_rows(first_writer) == [(0, 0)]


def test_upsert_changes_only_affected_partitions(spark, tmp_path):
    StoredTable(spark, tmp_path, "id div 10").replace(numbers(spark, range(25)))
    table = StoredTable(spark, tmp_path)
    before = table.folders
    table.upsert(numbers(spark, range(24, 31), value=1), ["id"])
    assert {
        part for part in table.folders if table.folders[part] == before.get(part)
    } == {0, 1}
    assert read_sorted_rows(table) == [(n, int(n >= 24)) for n in range(31)]


def test_merge_first_keeps_earliest_record_regardless_of_arrival_order(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "id div 10")
    for ids, value in ((range(2), 5), (range(3), 6), (range(1), 4)):
        table.merge_first(numbers(spark, ids, value), ["id"], ["value"])
    assert read_sorted_rows(table) == [(0, 4), (1, 5), (2, 6)]


def test_repeated_appends_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "_MOST_APPENDS", 3)
    table = StoredTable(spark, tmp_path, "id div 100")
    for n in range(7):
        table.insert_new(numbers(spark, range(n + 1), value=n), ["id"])
    assert len(table.folders[0]) <= 3
    assert read_sorted_rows(table) == [(n, n) for n in range(7)]


def test_merges_limit_write_amplification_and_vacuum_obsolete_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "_MOST_APPENDS", 4)
    monkeypatch.setattr(store, "_GRACE_COMMITS", 1)
    StoredTable(spark, tmp_path, "id div 10000").replace(numbers(spark, range(20_000)))
    table = StoredTable(spark, tmp_path)
    initial_files = count_rows_by_file(tmp_path)
    written_files = {}
    expected = dict.fromkeys(range(20_000), 0)
    for batch in range(1, 10):
        ids = range(9_970 + 5 * batch, 9_980 + 5 * batch)
        table.merge_latest(numbers(spark, ids, batch), ["id"], ["value"])
        expected |= dict.fromkeys(ids, batch)
        written_files |= count_rows_by_file(tmp_path)
    assert read_sorted_rows(table) == list(expected.items())
    assert sum(written_files.values()) - 20_000 <= 3 * 90
    assert (
        initial_files.keys()
        < count_rows_by_file(tmp_path).keys()
        < written_files.keys()
    )


@pytest.mark.parametrize(
    ("gigabytes", "hours"), [(0, 720), (100, 720), (1_000, 72), (100_000, 1)]
)
def test_partition_period_shrinks_as_raw_table_grows(
    spark, monkeypatch, gigabytes, hours
):
    real_size = HadoopDirectory.size
    # Mock the size of the missing table only; existing tables report their real size.
    monkeypatch.setattr(
        HadoopDirectory, "size", lambda self: real_size(self) or gigabytes * 10**9
    )
    assert store.choose_period(spark, "/no/such/table") == hours * HOUR
