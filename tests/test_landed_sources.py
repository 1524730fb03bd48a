"""Tests for ingesting source responses as rows or files, and for table range scans.

All providers, symbols and response bodies are synthetic.
"""

import gzip
import json
import re

import pandas as pd
import pyarrow.compute as pc
import pytest

from tests.comparison import assert_same_rows, query
from tests.odd_tables import END
from wickline.functions.times import DAY
from wickline.plans.ingestion import scan_snapshot

SOURCE_KEYS = ["provider", "endpoint", "bar_interval"]


def corrupt_files(directory, unless):
    """Corrupt Parquet files not matching `unless`, so that a scan fails if it opens one."""
    paths = [
        path
        for path in directory.rglob("*.parquet")
        if not re.search(unless, str(path))
    ]
    for path in paths:
        path.write_bytes(b"x" * path.stat().st_size)
    return len(paths)


def test_snapshot_range_scan_prunes_partitions(
    cutting_spark, odd_dir, tmp_path, capsys
):
    def scan_source(source):
        date_range = "2024-12-27 12:00", "2024-12-30"
        return scan_snapshot(
            cutting_spark, odd_dir, tmp_path, source, *date_range, symbol="HALTUSD"
        )

    predicate = f"start_time >= {END - 4.5 * DAY} AND start_time < {END - 2 * DAY}"
    predicate += " AND symbol = 'HALTUSD'"
    expected = query(odd_dir, f"SELECT * FROM open_interest WHERE {predicate}")
    assert_same_rows(scan_source("oi").toArrow(), expected)

    (period,) = {time - time % (4 * DAY) for time in expected["start_time"].to_pylist()}
    assert corrupt_files(tmp_path, unless=f"perp/.*=arvo-linear_1h_.*={period}/") > 20
    scan_source("perp").explain("formatted")
    partition_filters = re.search(r"PartitionFilters: .*", capsys.readouterr().out)[0]
    assert "folder_group" in partition_filters and "folder_start" in partition_filters
    feed_predicate = "provider = 'arvo-linear' AND bar_interval = '1h'"
    expected = query(
        odd_dir, f"SELECT * FROM candles WHERE {feed_predicate} AND {predicate}"
    )
    assert_same_rows(scan_source("perp").toArrow(), expected)
    assert pc.min(expected["start_time"]).as_py() == END - 4.5 * DAY
