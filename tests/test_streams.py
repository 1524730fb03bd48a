"""Streaming results are independent of micro-batch boundaries, file order and restarts."""

import os
import shutil
import subprocess
import sys
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import load_network_layers
from tests.comparison import assert_same_rows, query, stated
from tests.stops import stopping_before
from wickline.catalog import jobs
from wickline.session import PERIOD_HOURS_KEY
from wickline.sources.store import StoredTable
from wickline.streaming.runner import Pace

RESULT_TABLES = {
    "stream_indicators": "live_features",
    "stream_equity": "run_status",
    "stream_bars_with_inflow": "bars_with_inflow",
    "stream_bars": "live_bars",
    "stream_hourly_bars": "hourly_bars",
    "stream_candle_upsert": "live_history",
    "stream_sentiment": "hourly_sentiment",
}
ARRIVAL_ORDER_COLUMNS = {
    "feed_messages": "message_id",
    "sentiment_posts": "collected_at",
    "forecast_runs": "start_time",
}

# Fractional row ranges of each table, in arrival order. One slice is late and overlaps others.
SLICES = [(0.0, 0.5), (0.6, 0.9), (0.45, 0.65), (0.9, 1.0)]


def land_files(odd_dir, input_dir, slice_ids):
    for name, order_col in ARRIVAL_ORDER_COLUMNS.items():
        table = pq.read_table(odd_dir / f"{name}.parquet").sort_by(order_col)
        (input_dir / f"{name}.parquet").mkdir(exist_ok=True)
        for slice_id in slice_ids:
            start, end = (
                int(fraction * table.num_rows) for fraction in SLICES[slice_id]
            )
            path = input_dir / f"{name}.parquet" / f"{slice_id}.parquet"
            staging_path = path.with_name(f"_{path.name}")
            pq.write_table(table[start:end], staging_path)
            os.utime(staging_path, (1e9 + slice_id, 1e9 + slice_id))
            staging_path.rename(path)


@pytest.fixture(scope="module")
def resumed(spark, odd_dir, tmp_path_factory):
    """Run each stream on the first file, interrupt it during the second, then resume it."""
    input_dir = tmp_path_factory.mktemp("inbox")
    output_dir = tmp_path_factory.mktemp("streams")
    shutil.copyfile(odd_dir / "candles.parquet", input_dir / "candles.parquet")
    session = spark.newSession()
    session.conf.set(PERIOD_HOURS_KEY, "96")

    def run_all():
        with ThreadPoolExecutor(len(RESULT_TABLES)) as pool:
            args = (session, str(input_dir), str(output_dir), Pace(files_per_batch=1))
            return {name: pool.submit(jobs()[name], *args) for name in RESULT_TABLES}

    land_files(odd_dir, input_dir, [])
    assert all(
        run.result().isEmpty()
        for name, run in run_all().items()
        if "upsert" not in name
    )
    land_files(odd_dir, input_dir, [0])
    for name, run in run_all().items():
        assert_same_rows(run.result().toArrow(), stated(input_dir, name))
    land_files(odd_dir, input_dir, [1, 2, 3])
    tables = [StoredTable(spark, output_dir / name) for name in RESULT_TABLES.values()]
    with stopping_before(*((table.path, table.version + 1) for table in tables)):
        for run in run_all().values():
            with pytest.raises(StreamingQueryException, match="Stopped"):
                run.result()
    return run_all(), output_dir


def test_stream_leaves_no_batch_files_in_shared_dir(odd_dir, tmp_path):
    # Use a separate session, because the shared test session enables Spark's checkpoint cleanup.
    script = """if True:
        import sys
        from pathlib import Path
        from pyspark.sql import SparkSession
        from wickline.streaming.candles import Pace, stream_bars, stream_indicators

        inbox, outputs, shared = sys.argv[1:]
        plain = {"spark.ui.enabled": False, "spark.sql.shuffle.partitions": 2}
        plain["spark.checkpoint.dir"] = shared
        spark = SparkSession.builder.config(map=plain).getOrCreate()
        assert stream_bars(spark, inbox, outputs, Pace(1)).count() > 0
        assert stream_indicators(spark, inbox, outputs, Pace(2)).count() > 0
        print(sum(path.is_file() for path in Path(shared).rglob("*")))"""
    land_files(odd_dir, tmp_path, range(len(SLICES)))
    command = [
        sys.executable,
        "-c",
        script,
        tmp_path,
        tmp_path / "outputs",
        tmp_path / "shared",
    ]
    assert (
        subprocess.check_output(command, cwd=Path(__file__).parents[1]).split()[-1]
        == b"0"
    )


def test_stream_with_trigger_interval_ingests_new_files_while_running(
    spark, odd_dir, tmp_path
):
    session = spark.newSession()
    path = tmp_path / "out" / "hourly_sentiment"
    expected = stated(str(odd_dir), "stream_sentiment")

    def wait_for_posts(n_posts):
        deadline = time.monotonic() + 180
        while time.monotonic() < deadline and not run.done():
            table = StoredTable(session, path)
            if (
                table.exists
                and sum(row.n_posts for row in table.read().collect()) >= n_posts
            ):
                return
            time.sleep(0.5)

    land_files(odd_dir, tmp_path, [0])
    with ThreadPoolExecutor(1) as pool:
        trigger = Pace(interval="1 second")
        run = pool.submit(
            jobs()["stream_sentiment"], session, tmp_path, path.parent, trigger
        )
        try:
            wait_for_posts(1)
            land_files(odd_dir, tmp_path, [1, 2, 3])
            wait_for_posts(sum(expected["n_posts"].to_pylist()))
        finally:
            for active_query in session.streams.active:
                active_query.stop()
    assert_same_rows(run.result().toArrow(), expected)
