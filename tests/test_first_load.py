"""The initial load of a stored table shuffles only duplicate keys for deduplication."""

from tests.shuffles import watching_writes
from wickline.operators.cleaning import drop_earlier_copies
from wickline.sources.store import StoredTable


def test_initial_load_without_duplicates_shuffles_only_for_partitioning(
    spark, tmp_path
):
    session = spark.newSession()
    table = StoredTable(session, tmp_path, "id div 50")
    with watching_writes(session, "value") as writes:
        table.merge_latest(
            session.range(100).selectExpr("id", "0 as value"), ["id"], ["value"]
        )
    assert list(map(len, writes)) == [1] and table.read().count() == 100


def test_deduplication_keeps_latest_record_including_null_keys(spark):
    df = spark.range(110).selectExpr("nullif(id % 100, 3) as key", "id")
    actual = sorted(
        map(tuple, drop_earlier_copies(df, ["key"], ["id"]).collect()), key=str
    )
    assert actual == sorted(
        ((None if n == 103 else n % 100, n) for n in range(10, 110)), key=str
    )
