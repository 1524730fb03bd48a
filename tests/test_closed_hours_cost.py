"""Test that the closed-hours stream avoids redundant reads, computation and writes on dirty data."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.dataset as ds
import pytest
from pyspark.sql.streaming import StreamingQuery

from tests.comparison import assert_same_rows, query
from tests.live_feed import N_FILES, land_files
from wickline.functions.times import HOUR
from wickline.sources.store import StoredTable
from wickline.statements import render_statement
from wickline.streaming import closed_hours


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Run the stream once on the synthetic feed, which has null symbols and times, and duplicate ids."""
    input_dir = tmp_path_factory.mktemp("inbox")
    output_dir = tmp_path_factory.mktemp("outputs")
    land_files(input_dir, range(N_FILES))
    session = spark.newSession()
    original_stop = StreamingQuery.stop
    input_row_counts = []
    session.conf.set("spark.sql.shuffle.partitions", "3")

    def count_and_stop(stream):
        sources = [
            source for batch in stream.recentProgress for source in batch.sources
        ]
        input_row_counts.extend(
            source.numInputRows
            for source in sources
            if str(input_dir) in source.description
        )
        original_stop(stream)

    with patch.object(StreamingQuery, "stop", count_and_stop):
        hours_df = closed_hours.stream_closed_hours(
            session, str(input_dir), str(output_dir), input_ends=True
        )
    return SimpleNamespace(
        inbox=input_dir,
        outputs=output_dir,
        hours=hours_df,
        rows_read=sum(input_row_counts),
    )


def test_output_matches_reference_sql_with_nulls_and_duplicates(run):
    assert_same_rows(
        run.hours.toArrow(), query(run.inbox, render_statement("stream_closed_hours"))
    )


def test_sources_are_not_reread_for_ticks_without_idle_timeout(run):
    assert run.rows_read == 2 * sum(
        ds.dataset(table).count_rows() for table in run.inbox.iterdir()
    )


@pytest.mark.parametrize("name", ["closed_hours", "untimely_inputs"])
def test_small_batch_writes_one_file_per_partition(spark, run, name):
    table = StoredTable(spark, run.outputs / name)
    partition_dirs = [
        Path(table.path, dir_name)
        for dir_names in table.folders.values()
        for dir_name in dir_names
    ]
    assert {
        len(list(partition_dir.glob("*.parquet"))) for partition_dir in partition_dirs
    } == {1}


def test_filters_do_not_recompute_post_timestamps(spark, run, capsys):
    posts_df = closed_hours._normalize_posts(
        spark.read.parquet(str(run.inbox / "sentiment_posts.parquet"))
    )
    ticks_df = spark.range(1).selectExpr("timestamp_millis(id) as event_time")
    closed_hours._watermark_on_time_rows(
        closed_hours._add_rejection_reason(posts_df, 2 * HOUR), ticks_df, HOUR
    ).explain()
    filters = [
        line for line in capsys.readouterr().out.splitlines() if "Filter " in line
    ]
    assert filters and not any(
        "posted_at" in line or "collected_at" in line for line in filters
    )
